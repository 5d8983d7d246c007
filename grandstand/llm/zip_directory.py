"""Read the central directory of a ZIP or ZIP64 file using range reads, without extracting any members."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa

from grandstand.session import register_pickle_by_value

register_pickle_by_value(__name__)

STORED, DEFLATED = 0, 8

# (signature, struct format) for each ZIP structure. Unused fields are skipped as padding.
_EOCD = b"PK\x05\x06", "<12xIIH"
_ZIP64_LOCATOR = b"PK\x06\x07", "<8xQ4x"
_ZIP64_EOCD = b"PK\x06\x06", "<40xQQ"
_CENTRAL_DIRECTORY_HEADER = b"PK\x01\x02", "<8xHH8xIIHHH8xI"
_LOCAL_HEADER = b"PK\x03\x04", "<26xHH"

_ZIP64_EXTRA = 1
_ZIP64_SENTINEL = 0xFFFFFFFF
_MAX_COMMENT_LENGTH = 0xFFFF
_ENCRYPTED, _UTF8_NAME = 1, 1 << 11


@dataclass(frozen=True)
class Member:
    """A ZIP member whose data occupies ``size`` bytes at offset ``start``, compressed with ``method``."""

    name: str
    method: int
    start: int
    size: int


def read_members(file: pa.NativeFile) -> Iterator[Member]:
    """Yield the members in the central directory. Raises ``ValueError`` if the file is corrupt or encrypted."""
    directory_size, directory_offset = _locate_central_directory(file)
    directory = file.read_at(directory_size, directory_offset)
    offset = 0
    while offset < directory_size:
        (
            flags,
            method,
            compressed_size,
            uncompressed_size,
            name_size,
            extra_size,
            comment_size,
            header_offset,
        ) = _unpack_fields(_CENTRAL_DIRECTORY_HEADER, directory, offset)
        name_offset = offset + struct.calcsize(_CENTRAL_DIRECTORY_HEADER[1])
        extra_offset = name_offset + name_size
        name = directory[name_offset:extra_offset].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise ValueError(f"The member {name} is encrypted")
        _, compressed_size, header_offset = _resolve_zip64_values(
            (uncompressed_size, compressed_size, header_offset),
            directory[extra_offset : extra_offset + extra_size],
        )
        # The local header's name and extra field lengths may differ from those in the central directory.
        fixed_header_size = struct.calcsize(_LOCAL_HEADER[1])
        total_header_size = fixed_header_size + sum(
            _unpack_fields(
                _LOCAL_HEADER, file.read_at(fixed_header_size, header_offset)
            )
        )
        yield Member(name, method, header_offset + total_header_size, compressed_size)
        offset = extra_offset + extra_size + comment_size


def _unpack_fields(
    structure: tuple[bytes, str], data: bytes, offset: int = 0
) -> tuple[int, ...]:
    signature, struct_format = structure
    if not data.startswith(signature, offset) or len(data) < offset + struct.calcsize(
        struct_format
    ):
        raise ValueError("The ZIP directory is damaged")
    return struct.unpack_from(struct_format, data, offset)


def _locate_central_directory(file: pa.NativeFile) -> tuple[int, int]:
    """Return the central directory's size and offset from the EOCD record, which only a comment may follow."""
    eocd_size = struct.calcsize(_EOCD[1])
    locator_size = struct.calcsize(_ZIP64_LOCATOR[1])
    tail_size = min(file.size(), locator_size + eocd_size + _MAX_COMMENT_LENGTH)
    tail = file.read_at(tail_size, file.size() - tail_size)
    offset = max(len(tail) - eocd_size + len(_EOCD[0]), 0)
    while (offset := tail.rfind(_EOCD[0], 0, offset)) >= 0:
        directory_size, directory_offset, comment_size = _unpack_fields(
            _EOCD, tail, offset
        )
        if offset + eocd_size + comment_size != len(tail):
            continue
        if offset >= locator_size and tail.startswith(
            _ZIP64_LOCATOR[0], offset - locator_size
        ):
            (zip64_eocd_offset,) = _unpack_fields(
                _ZIP64_LOCATOR, tail, offset - locator_size
            )
            directory_size, directory_offset = _unpack_fields(
                _ZIP64_EOCD,
                file.read_at(struct.calcsize(_ZIP64_EOCD[1]), zip64_eocd_offset),
            )
        return directory_size, directory_offset
    raise ValueError("This is no ZIP file, or its end is missing")


def _resolve_zip64_values(values: tuple[int, ...], extra: bytes) -> tuple[int, ...]:
    """Replace ``values`` that overflowed 32 bits with the 64-bit values from the ZIP64 extra field, in order."""
    if _ZIP64_SENTINEL not in values:
        return values
    offset = 0
    while offset + 4 <= len(extra):
        header_id, size = struct.unpack_from("<HH", extra, offset)
        if header_id == _ZIP64_EXTRA:
            zip64_values = iter(
                struct.unpack_from(
                    f"<{values.count(_ZIP64_SENTINEL)}Q", extra, offset + 4
                )
            )
            return tuple(
                next(zip64_values) if value == _ZIP64_SENTINEL else value
                for value in values
            )
        offset += 4 + size
    raise ValueError("A ZIP64 member lacks its sizes")
