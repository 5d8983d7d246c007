"""Read and write WACZ packages: ZIP files with WARC files under ``archive/`` and CDXJ indexes under ``indexes/``.

Packages are read without extraction in three stages: read each ZIP central directory, read the indexes in byte
ranges, then fetch the records by byte range. Filter the index before the last stage to fetch only matching records.
Work is partitioned by byte range, so one large package parallelizes as well as many small ones.

Tasks open files through PyArrow, which supports local and mounted filesystems, HDFS, S3 and GCS.
"""

import hashlib
import io
import json
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from grandstand.folders import Folder
from grandstand.llm.frames import limit_arrow_batch_size, materialize, text_or_empty
from grandstand.llm.warc_records import GZIP, RECORD_SCHEMA, Capture, parse_record
from grandstand.llm.zip_directory import DEFLATED, STORED, Member, read_members
from grandstand.session import register_pickle_by_value, get_shuffle_partitions

register_pickle_by_value(__name__)

MAX_RECORDS_PER_PACKAGE = 100_000
RANGE_BYTES = 4 << 20

_ARCHIVE = "data.warc.gz"
_INDEX = "indexes/index.cdx"
_PAGES = "pages/pages.jsonl"
_MANIFEST = "manifest"
_INDEX_SUFFIXES = (".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")
_BATCH_ROWS, _BATCH_BYTES = 1_000, 4 << 20

_PACKAGE_SCHEMA = "package string, records long, bytes long"
_INDEX_RANGE_SCHEMA = (
    "package string, archives map<string, long>, member struct<name: string, method: int, start: long, size: long>, "
    "first long, last long"
)
_INDEX_ENTRY_SCHEMA = (
    "package string, offset long, length long, url string, mime string, digest string"
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    package_records: int = MAX_RECORDS_PER_PACKAGE,
) -> DataFrame:
    """Write one record per row of ``pages`` (page_id, url, html) to a new ``folder`` and return the package list.

    The payload is the full UTF-8 encoded html, or empty if html is null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the largest page_id becomes the response record and the rest become
    revisit records. Rows tied for the largest ID are all responses, as are duplicates whose IDs are all null.
    Whitespace and control characters in URLs are percent-encoded, and null URLs and IDs round-trip as null.
    Other columns are ignored, and empty input produces no packages.

    Each task attempt writes to unique file names, and the manifest lists only packages from committed attempts,
    so executor failures cannot drop or duplicate records.
    """
    spark = pages.sparkSession
    output_dir = Folder(spark, folder).create()
    payload = text_or_empty("html").cast("binary").alias("payload")
    hashed_pages = pages.select(
        F.col("page_id").cast("long"), "url", payload
    ).withColumn("sum", F.sha2("payload", 256))
    payload_groups = (
        hashed_pages.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("sum")
        .agg(F.max("page_id").alias("holder"), F.count("*").alias("copies"))
    )
    duplicate_payloads = materialize(
        payload_groups.where(F.col("copies") > 1).drop("copies"), "shared-payloads"
    )
    refers_to = F.when(
        ~F.col("holder").eqNullSafe(F.col("page_id")), F.col("holder")
    ).alias("refers_to")
    captures = hashed_pages.join(duplicate_payloads, "sum", "left").select(
        "page_id", "url", "payload", refers_to
    )
    captured_at_utc = (captured_at or datetime.now()).astimezone(UTC)
    write_partition = partial(
        _write_packages,
        folder=quote(output_dir.path, ":/@"),
        captured_at=captured_at_utc,
        most=package_records,
    )
    _map_rows(captures, write_partition, _PACKAGE_SCHEMA).write.parquet(
        (output_dir / _MANIFEST).path
    )
    return list_packages(spark, folder)


def list_packages(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``package`` URIs in the manifest of ``folder``, falling back to all ``.wacz`` and ``.zip`` files."""
    manifest = Folder(spark, folder) / _MANIFEST
    if manifest.exists():
        base_uri = quote(Folder(spark, folder).path, ":/@")
        packages = spark.read.schema(_PACKAGE_SCHEMA).parquet(manifest.path)
        return packages.withColumn(
            "package", F.concat(F.lit(f"{base_uri}/"), "package")
        )
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{wacz,zip}", recursiveFileLookup=True
    )
    return reader.load(folder).select(F.col("_metadata.file_path").alias("package"))


def read_index(packages: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Return one row per indexed record: ``package``, ``offset`` within it, ``length``, url, mime and digest.

    Uncompressed indexes are split into ranges of ``range_bytes``; compressed ones are read as a single stream. The
    job fails with an error naming the package if it is corrupt, has archives but no index, or has ZIP-compressed
    archives.
    """
    num_partitions = get_shuffle_partitions(packages.sparkSession)
    package_uris = packages.select("package").repartition(num_partitions, "package")
    index_ranges = _map_rows(
        package_uris,
        partial(_plan_index_ranges, range_bytes=range_bytes),
        _INDEX_RANGE_SCHEMA,
    )
    return _map_rows(
        index_ranges.repartition(num_partitions, "package", "member", "first"),
        _read_index_entries,
        _INDEX_ENTRY_SCHEMA,
    )


def read_records(entries: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Fetch the record for each ``read_index`` row, with schema ``warc_records.RECORD_SCHEMA``.

    Records in the same ``range_bytes`` range of a package are read by one task in offset order. A corrupt record
    fails the job with its location. ``page_id`` and ``refers_to`` are null for archives written by other tools.
    """
    range_id = F.floor(F.col("offset") / range_bytes)
    locations = entries.select("package", "offset", "length")
    partitioned = locations.repartition(
        get_shuffle_partitions(entries.sparkSession), "package", range_id
    )
    return _map_rows(
        partitioned.sortWithinPartitions("package", "offset"),
        _fetch_records,
        RECORD_SCHEMA,
    )


def _map_rows(rows: DataFrame, partition_func, schema: str) -> DataFrame:
    """Stream each partition through ``partition_func``, which consumes and yields dicts, in bounded Arrow batches."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[offset : offset + _BATCH_ROWS]
            for batch in batches
            for offset in range(0, len(batch), _BATCH_ROWS)
        )
        results, buffered_bytes = [], 0
        for result in partition_func(
            row for chunk in chunks for row in chunk.to_pylist()
        ):
            results.append(result)
            buffered_bytes += len(result.get("payload") or b"")
            if len(results) == _BATCH_ROWS or buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(results, arrow_schema)
                results, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(results, arrow_schema)

    limit_arrow_batch_size(rows.sparkSession)
    return rows.mapInArrow(map_batches, schema)


def _open(package_uri: str) -> pa.NativeFile:
    filesystem, path = FileSystem.from_uri(package_uri)
    return filesystem.open_input_file(path)


def _write_packages(
    rows: Iterator[dict], folder: str, captured_at: datetime, most: int
) -> Iterator[dict]:
    filesystem, path = FileSystem.from_uri(folder)
    captures = (Capture(**row, captured_at=captured_at) for row in rows)
    for first_capture in captures:
        filename = f"{uuid.uuid4().hex}.wacz"
        with filesystem.open_output_stream(
            f"{path}/{filename}", buffer_size=1 << 20
        ) as file:
            record_count = _write_package(file, chain([first_capture], captures), most)
            size = file.tell()
        yield {"package": filename, "records": record_count, "bytes": size}


def _write_package(file: pa.NativeFile, captures: Iterator[Capture], most: int) -> int:
    """Write up to ``most`` captures with their index, page list and package descriptor; return the record count."""
    index_lines = []
    pages = [{"format": "json-pages-1.0", "id": "pages"}]
    size = 0
    checksum = hashlib.sha256()
    with zipfile.ZipFile(file, "w") as package:
        with package.open(f"archive/{_ARCHIVE}", "w", force_zip64=True) as archive:
            for capture in islice(captures, most):
                record = capture.record()
                index_lines.append(capture.index_line(_ARCHIVE, size, len(record)))
                pages.append(
                    {
                        "url": capture.target,
                        "ts": capture.captured_at.isoformat(timespec="seconds"),
                    }
                )
                checksum.update(record)
                size += archive.write(record)
        resources = [
            _resource_descriptor(f"archive/{_ARCHIVE}", size, checksum.hexdigest())
        ]
        for path, data in (
            (_INDEX, b"".join(sorted(index_lines))),
            (_PAGES, "\n".join(map(json.dumps, pages)).encode()),
        ):
            package.writestr(path, data)
            resources.append(
                _resource_descriptor(path, len(data), hashlib.sha256(data).hexdigest())
            )
        descriptor = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        package.writestr("datapackage.json", json.dumps(descriptor))
    return len(index_lines)


def _resource_descriptor(path: str, size: int, sha256: str) -> dict:
    return {
        "name": path.rpartition("/")[2],
        "path": path,
        "bytes": size,
        "hash": f"sha256:{sha256}",
    }


def _plan_index_ranges(rows: Iterator[dict], range_bytes: int) -> Iterator[dict]:
    for row in rows:
        try:
            with _open(row["package"]) as file:
                archive_offsets, indexes = _find_archives_and_indexes(
                    list(read_members(file))
                )
        except ValueError as error:
            raise ValueError(f"{row['package']}: {error}") from error
        for index in indexes:
            split_size = range_bytes if _is_uncompressed(index) else max(index.size, 1)
            for start in range(0, index.size, split_size):
                yield row | {
                    "archives": archive_offsets,
                    "member": vars(index),
                    "first": start,
                    "last": start + split_size,
                }


def _find_archives_and_indexes(
    members: list[Member],
) -> tuple[dict[str, int], list[Member]]:
    """Return the archives' start offsets, keyed by file name, and the index members."""
    archives = [
        member for member in members if member.name.endswith((".warc", ".warc.gz"))
    ]
    indexes = [member for member in members if member.name.endswith(_INDEX_SUFFIXES)]
    if any(archive.method != STORED for archive in archives):
        raise ValueError("An archive that ZIP has compressed cannot be read by ranges")
    if (
        archives
        and not indexes
        or any(index.method not in (STORED, DEFLATED) for index in indexes)
    ):
        raise ValueError("There is no readable index")
    return {
        archive.name.rpartition("/")[2]: archive.start for archive in archives
    }, indexes


def _is_uncompressed(index: Member) -> bool:
    return index.method == STORED and not index.name.endswith(".gz")


def _read_index_entries(rows: Iterator[dict]) -> Iterator[dict]:
    for row in rows:
        archive_offsets = dict(row["archives"])
        index = Member(**row["member"])
        with _open(row["package"]) as file:
            lines = (
                _read_lines_in_range(file, index, row["first"], row["last"])
                if _is_uncompressed(index)
                else _read_compressed_lines(file, index)
            )
            for line in lines:
                if line.strip() and not line.startswith(b"!meta "):
                    entry = json.loads(line.split(b" ", 2)[2])
                    offset = archive_offsets[
                        entry["filename"].rpartition("/")[2]
                    ] + int(entry["offset"])
                    yield entry | {
                        "package": row["package"],
                        "offset": offset,
                        "length": int(entry["length"]),
                    }


def _read_lines_in_range(
    file: pa.NativeFile, index: Member, start: int, end: int
) -> Iterator[bytes]:
    """Yield the lines of an uncompressed member that begin in the byte range ``[start, end)``."""
    offset = max(start - 1, 0)
    stream = io.BufferedReader(
        file.get_stream(index.start + offset, index.size - offset), 1 << 18
    )
    offset += len(stream.readline()) if start else 0
    while offset < end and (line := stream.readline()):
        offset += len(line)
        yield line


def _read_compressed_lines(file: pa.NativeFile, index: Member) -> Iterator[bytes]:
    """Yield the lines of a member compressed with ZIP deflate, gzip or both."""
    chunks = iter(partial(file.get_stream(index.start, index.size).read, 1 << 16), b"")
    if index.method == DEFLATED:
        chunks = _decompress_chunks(chunks, -zlib.MAX_WBITS)
    if index.name.endswith(".gz"):
        chunks = _decompress_chunks(chunks, GZIP)
    partial_line = b""
    for chunk in chunks:
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from lines
    yield partial_line


def _decompress_chunks(chunks: Iterator[bytes], window_bits: int) -> Iterator[bytes]:
    decompressor = zlib.decompressobj(window_bits)
    for chunk in chunks:
        while chunk:
            decompressor = (
                zlib.decompressobj(window_bits) if decompressor.eof else decompressor
            )
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
    if not decompressor.eof:
        raise ValueError("A compressed index is cut off")


def _fetch_records(rows: Iterator[dict]) -> Iterator[dict]:
    for package, entries in groupby(rows, itemgetter("package")):
        with _open(package) as file:
            for group in _group_contiguous_entries(entries):
                start = group[0]["offset"]
                buffer = io.BytesIO(
                    file.read_at(
                        group[-1]["offset"] + group[-1]["length"] - start, start
                    )
                )
                for entry in group:
                    try:
                        yield parse_record(buffer.read(entry["length"]))
                    except ValueError as error:
                        raise ValueError(
                            f"{package} at {entry['offset']}: {error}"
                        ) from error


def _group_contiguous_entries(entries: Iterator[dict]) -> Iterator[list[dict]]:
    """Group entries with contiguous byte ranges so that each group can be fetched in a single read."""
    group = [next(entries)]
    for entry in entries:
        is_contiguous = entry["offset"] == group[-1]["offset"] + group[-1]["length"]
        if not is_contiguous or entry["offset"] - group[0]["offset"] >= _BATCH_BYTES:
            yield group
            group = []
        group.append(entry)
    yield group
