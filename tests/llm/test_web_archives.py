import base64
import gzip
import hashlib
import io
import json
import zipfile
from collections import Counter
from datetime import UTC, datetime

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from grandstand.llm import queries
from grandstand.llm.warc_records import Capture, parse_record
from grandstand.llm.web_archives import (
    list_packages,
    read_index,
    read_records,
    write_archives,
)
from grandstand.llm.zip_directory import read_members
from grandstand.session import create_local_df
from tests.llm.corpus import (
    assert_columns_match_sql,
    collect_multiset,
    generate_text,
    read_stored_rows,
)

SCHEMA = "page_id long, url string, html string"
NOON = datetime(2025, 5, 17, 12, tzinfo=UTC)


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def make_zip(members, comment=b""):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as zip_file:
        zip_file.comment = comment
        for member in members:
            zip_file.writestr(*member)
    return buffer.getvalue()


def make_third_party_archive(filename, n_records):
    """Return an uncompressed WARC archive and its CDXJ index lines, mimicking a third-party writer."""
    archive, index_lines = b"", []
    for i in range(n_records):
        body = f"{filename} {i}".encode()
        headers = (
            f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI:\r\n http://a.test/{i}"
        )
        record = (
            f"{headers}\r\nContent-Length: {len(body)}\r\n\r\n".encode()
            + body
            + b"\r\n\r\n"
        )
        entry = {
            "filename": filename,
            "offset": str(len(archive)),
            "length": str(len(record)),
        }
        index_lines.append(f"test,a)/{i} 20250517120000 {json.dumps(entry)}\n".encode())
        archive += record
    return archive, index_lines


@pytest.mark.parametrize("zip64", [False, True])
def test_locates_members_when_zip_comment_contains_eocd_signature(monkeypatch, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 3)
    contents = {"empty": b"", "été/a": b"first member", "b": b"PK\x05\x06" * 9}
    data = make_zip(contents.items(), comment=b"PK\x05\x06" + b"x" * 60_000)
    assert (b"PK\x06\x06" in data) == zip64
    members = read_members(pa.BufferReader(data))
    assert {
        member.name: data[member.start : member.start + member.size]
        for member in members
    } == contents


def test_locates_member_at_offset_beyond_four_gigabytes(tmp_path):
    with open(tmp_path / "sparse.zip", "wb") as file:
        file.seek(5 << 30)
        with zipfile.ZipFile(file, "w") as zip_file:
            zip_file.writestr("far", b"away")
    with pa.OSFile(str(tmp_path / "sparse.zip")) as file:
        (member,) = read_members(file)
        assert (
            member.start > 5 << 30
            and file.read_at(member.size, member.start) == b"away"
        )


def test_rejects_corrupt_zip_files_and_warc_records():
    # The files and records are intentionally corrupted.
    valid_zip = make_zip([("a", b"text")])
    record = Capture(1, "http://a.test", b"text", None, NOON).record()
    for data in (
        b"",
        b"no zip",
        valid_zip[:-5],
        valid_zip.replace(b"PK\x01\x02", b"oops"),
    ):
        with pytest.raises(ValueError):
            list(read_members(pa.BufferReader(data)))
    for data in (
        b"",
        record[:-9],
        gzip.decompress(record)[:-7],
        b"HTTP/1.1 200 OK\r\nContent-Length: 0\r\n\r\n",
    ):
        with pytest.raises(ValueError):
            parse_record(data)


def test_edge_case_pages_round_trip(spark, tmp_path, scattered):
    nested_record = "WARC/1.1\r\nContent-Length: 3\r\n\r\né😀\0\r\n\r\n"
    pages = [
        (1, None, None, 2),
        (2, "", "", None),
        (3, "http://a.test/é", nested_record, None),
    ]
    pages += [(-4, "x", generate_text(0, 200_000), None)]
    pages += [(i, f"http://a.test/{i}", "same", 60) for i in range(10, 60)] + [
        (60, "tie", "same", None)
    ] * 2
    pages += [
        (None, "no id", "same", 60),
        (None, "a\r\nWARC-Type: forged", "alone", None),
    ]
    pages_df = create_local_df(spark, [page[:3] for page in pages], SCHEMA).selectExpr(
        "*", "1 AS payload", "2 AS holder"
    )
    output_dir = tmp_path / "with space"
    write_archives(pages_df, str(output_dir), captured_at=NOON, package_records=20)
    assert all(
        zipfile.ZipFile(path).testzip() is None for path in output_dir.glob("*.wacz")
    )

    (output_dir / "left-by-a-lost-executor.wacz").write_bytes(b"half a package")
    records_df = read_records(
        read_index(list_packages(spark, str(output_dir)), range_bytes=500),
        range_bytes=2_000,
    )
    expected = Counter(
        (
            page_id,
            url and url.replace(" ", "%20").replace("\r\n", "%0D%0A"),
            "revisit" if refers_to else "response",
            refers_to,
            len((html or "").encode()),
            digest(html),
            None if refers_to else html or "",
        )
        for page_id, url, html, refers_to in pages
    )
    columns = (
        "page_id",
        "url",
        "record_type",
        "refers_to",
        "payload_bytes",
        "payload_digest",
        "string(payload)",
    )
    assert (
        collect_multiset(
            records_df.filter(records_df.captured_at == NOON).selectExpr(*columns)
        )
        == expected
    )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages_df = create_local_df(
        spark,
        [(1, "a", "abc"), (2, "b", "abc"), (3, "c", "abcd"), (4, "d", "abcd")],
        SCHEMA,
    )
    revisits_df = read_index(
        write_archives(pages_df, str(tmp_path), min_revisit_bytes=4)
    ).filter("mime = 'warc/revisit'")
    assert collect_multiset(
        read_records(revisits_df).select("page_id", "refers_to")
    ) == {(3, 4): 1}


def test_reads_third_party_packages(spark, tmp_path):
    (a, a_lines), (b, b_lines), (c, c_lines) = (
        make_third_party_archive(f"{name}.warc", 30) for name in "abc"
    )
    members = [("archive/a.warc", a), ("archive/b.warc", b), ("archive/c.warc", c)]
    members.append(
        ("indexes/a.cdxj", b'!meta 0 {"format": "cdxj"}\n' + b"".join(a_lines).rstrip())
    )
    members.append(("indexes/b.cdx.gz", b"".join(map(gzip.compress, b_lines))))
    members.append(("indexes/c.cdx", b"".join(c_lines), zipfile.ZIP_DEFLATED))
    (tmp_path / "a crawl.wacz").write_bytes(make_zip(members))
    records_df = read_records(
        read_index(list_packages(spark, str(tmp_path)), range_bytes=27)
    )
    payloads = [(f"{name}.warc {i}",) for name in "abc" for i in range(30)]
    assert collect_multiset(records_df.selectExpr("string(payload)")) == Counter(
        payloads
    )

    (tmp_path / "squeezed.zip").write_bytes(
        make_zip([("archive/a.warc", a, zipfile.ZIP_DEFLATED)])
    )
    with pytest.raises(PythonException, match="squeezed.zip"):
        read_index(list_packages(spark, str(tmp_path))).count()


def test_empty_input(spark, tmp_path):
    assert read_records(
        read_index(write_archives(create_local_df(spark, [], SCHEMA), str(tmp_path)))
    ).isEmpty()


def test_query_matches_reference_sql(spark, tables):
    records_df = queries.archived_pages(spark, tables)
    assert_columns_match_sql(records_df, queries.ARCHIVED_RECORDS_SQL, tables)
    expected = Counter(
        (row["page_id"], digest(row["html"]))
        for row in read_stored_rows(tables, "pages")
    )
    assert collect_multiset(records_df.select("page_id", "payload_digest")) == expected
