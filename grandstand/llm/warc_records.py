"""Serialize pages as WARC 1.1 response or revisit records, build their CDXJ index lines, and parse records."""

import base64
import hashlib
import json
import re
import uuid
import zlib
from dataclasses import dataclass
from datetime import datetime
from urllib.parse import quote

from grandstand.session import register_pickle_by_value

register_pickle_by_value(__name__)

GZIP = zlib.MAX_WBITS | 16

RECORD_SCHEMA = (
    "page_id long, url string, record_type string, record_id string, captured_at timestamp, refers_to long, "
    "payload_bytes long, payload_digest string, payload binary"
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PLACEHOLDER_URL = "about:invalid"
_BLANK_LINE = b"\r\n\r\n"
_COMPRESSION_LEVEL = 3


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in uppercase base32, the conventional encoding for web archives."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


@dataclass
class Capture:
    """A page to archive. For a revisit, ``refers_to`` is the ID of the page whose record stores the payload."""

    page_id: int | None
    url: str | None
    payload: bytes
    refers_to: int | None
    captured_at: datetime

    def __post_init__(self) -> None:
        self.digest = payload_digest(self.payload)
        self.target = (
            _PLACEHOLDER_URL
            if self.url is None
            else re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), self.url)
        )

    def record(self) -> bytes:
        """Serialize the record as a standalone gzip member to allow random access."""
        http_headers = {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": len(self.payload),
        }
        block = _encode_headers("HTTP/1.1 200 OK", http_headers) + (
            self.payload if self.refers_to is None else b""
        )
        warc_headers = {
            "WARC-Type": "response" if self.refers_to is None else "revisit",
            "WARC-Record-ID": self._record_id(self.page_id),
            "WARC-Date": f"{self.captured_at:%Y-%m-%dT%H:%M:%SZ}",
            "WARC-Target-URI": self.target,
            "WARC-Payload-Digest": f"sha1:{self.digest}",
            "Page-ID": self.page_id,
        }
        if self.refers_to is not None:
            warc_headers["WARC-Profile"] = _REVISIT_PROFILE
            warc_headers["WARC-Refers-To"] = self._record_id(self.refers_to)
            warc_headers["Refers-To-Page-ID"] = self.refers_to
        warc_headers |= {
            "Content-Type": "application/http; msgtype=response",
            "Content-Length": len(block),
        }
        return zlib.compress(
            _encode_headers("WARC/1.1", warc_headers) + block + _BLANK_LINE,
            _COMPRESSION_LEVEL,
            GZIP,
        )

    def index_line(self, archive_name: str, offset: int, length: int) -> bytes:
        """Build the CDXJ line locating this record in ``archive_name``, keyed by the URL with its host reversed."""
        host, _, path = (
            self.target.lower().partition("#")[0].split("://", 1)[-1].partition("/")
        )
        entry = {
            "url": self.target,
            "mime": "text/html" if self.refers_to is None else "warc/revisit",
            "status": "200",
            "digest": f"sha1:{self.digest}",
            "filename": archive_name,
            "offset": offset,
            "length": length,
        }
        sort_key = ",".join(reversed(host.split(".")))
        return f"{sort_key})/{path} {self.captured_at:%Y%m%d%H%M%S} {json.dumps(entry)}\n".encode()

    def _record_id(self, page_id: int | None) -> str:
        name = f"{page_id}:{self.digest}:{self.captured_at.isoformat()}"
        return f"<{(uuid.uuid4() if page_id is None else uuid.uuid5(uuid.NAMESPACE_URL, name)).urn}>"


def parse_record(data: bytes) -> dict:
    """Parse one WARC record, optionally gzipped, into a dict matching ``RECORD_SCHEMA``.

    Revisit records have no payload, so their size and digest come from the headers. For all other records they are
    computed from the payload. Raises ``ValueError`` if the record is malformed or truncated.
    """
    try:
        data = zlib.decompress(data, GZIP) if data.startswith(b"\x1f\x8b") else data
    except zlib.error as error:
        raise ValueError(f"The record is damaged: {error}") from error
    warc_headers, body = _parse_headers(data)
    length = int(warc_headers.get("content-length", -1))
    if not data.startswith(b"WARC/") or not 0 <= length <= len(body):
        raise ValueError("This is no whole WARC record")
    is_http = warc_headers.get("content-type", "").startswith("application/http")
    http_headers, payload = (
        _parse_headers(body[:length]) if is_http else ({}, body[:length])
    )
    size = len(payload)
    digest = payload_digest(payload)
    if warc_headers.get("warc-type") == "revisit":
        declared_digest = warc_headers.get("warc-payload-digest")
        payload = None
        size = _parse_int(http_headers.get("content-length"))
        digest = declared_digest and declared_digest.removeprefix("sha1:")
    url = warc_headers.get("warc-target-uri", _PLACEHOLDER_URL)
    return {
        "page_id": _parse_int(warc_headers.get("page-id")),
        "url": None if url == _PLACEHOLDER_URL else url,
        "record_type": warc_headers.get("warc-type"),
        "record_id": warc_headers.get("warc-record-id"),
        "captured_at": (
            datetime.fromisoformat(warc_headers["warc-date"])
            if "warc-date" in warc_headers
            else None
        ),
        "refers_to": _parse_int(warc_headers.get("refers-to-page-id")),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and re.fullmatch(r"-?[0-9]+", text) else None


def _encode_headers(start_line: str, headers: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def _parse_headers(data: bytes) -> tuple[dict[str, str], bytes]:
    """Return the WARC or HTTP headers, keyed by lowercase name, and the remaining bytes."""
    header_block, _, body = data.partition(_BLANK_LINE)
    lines = re.sub(r"\r\n[ \t]+", " ", header_block.decode(errors="replace")).split(
        "\r\n"
    )[1:]
    return {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }, body
