"""Locate the members of a ZIP file using range reads, without extracting them."""

import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa

STORED, DEFLATED = 0, 8

# ZIP record signatures and struct layouts; "x" skips unused fields.
_EOCD = (b"PK\x05\x06", struct.Struct("<4sH6xIIH"))
_ZIP64_LOCATOR = (b"PK\x06\x07", struct.Struct("<4s4xQ4x"))
_ZIP64_EOCD = (b"PK\x06\x06", struct.Struct("<4s12xI20xQQ"))
_CENTRAL_DIRECTORY_HEADER = (b"PK\x01\x02", struct.Struct("<4s4xHH4xIIIHHH8xI"))
_LOCAL_HEADER = (b"PK\x03\x04", struct.Struct("<4s22xHH"))
_ZIP64_EXTRA_FIELD_ID = 1
_ZIP64_SENTINEL = 0xFFFFFFFF
_ENCRYPTED, _UTF8_NAME = 0x1, 0x800
_MAX_COMMENT_BYTES = 0xFFFF

_BLOCK_BYTES = 1 << 20


class CorruptArchiveError(ValueError):
    """Raised when a package or one of its records is malformed."""


@dataclass(frozen=True)
class ZipMember:
    """An entry in the ZIP central directory."""

    name: str
    method: int
    crc: int
    size: int
    stored_size: int
    header_offset: int

    def data_offset(self, file: pa.NativeFile) -> int:
        """Return the offset of the member's data, which requires reading its local header."""
        header = read_range(file, self.header_offset, _LOCAL_HEADER[1].size)
        return self.header_offset + len(header) + sum(_unpack(_LOCAL_HEADER, header))

    def blocks(self, file: pa.NativeFile) -> Iterator[bytes]:
        """Stream the member's content, and verify its checksum at the end."""
        if self.method not in (STORED, DEFLATED):
            raise CorruptArchiveError(
                f"{self.name} uses the unknown compression method {self.method}"
            )
        raw_blocks = read_blocks(file, self.data_offset(file), self.stored_size)
        decompressor = zlib.decompressobj(-zlib.MAX_WBITS)
        crc = 0
        for block in (
            raw_blocks
            if self.method == STORED
            else map(decompressor.decompress, raw_blocks)
        ):
            crc = zlib.crc32(block, crc)
            yield block
        if crc != self.crc:
            raise CorruptArchiveError(f"{self.name} does not match its checksum")


def read_range(file: pa.NativeFile, offset: int, length: int) -> bytes:
    """Read exactly ``length`` bytes starting at ``offset``."""
    if offset < 0 or length < 0 or offset + length > file.size():
        raise CorruptArchiveError(
            f"bytes {offset} to {offset + length} lie outside the file"
        )
    return file.read_at(length, offset)


def read_blocks(file: pa.NativeFile, offset: int, length: int) -> Iterator[bytes]:
    """Stream a byte range of any length in blocks."""
    for start in range(offset, offset + length, _BLOCK_BYTES):
        yield read_range(file, start, min(_BLOCK_BYTES, offset + length - start))


def read_directory(file: pa.NativeFile) -> list[ZipMember]:
    """List the members of a ZIP or ZIP64 archive, reading only the end of the file."""
    directory = read_range(file, *_locate_central_directory(file))
    members, pos = [], 0
    while pos < len(directory):
        flags, method, crc, stored_size, size, *lengths, offset = _unpack(
            _CENTRAL_DIRECTORY_HEADER, directory, pos
        )
        name_start = pos + _CENTRAL_DIRECTORY_HEADER[1].size
        name_end = name_start + lengths[0]
        name = directory[name_start:name_end].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise CorruptArchiveError(f"{name} is encrypted")
        extra_fields = directory[name_end : name_end + lengths[1]]
        members.append(
            ZipMember(
                name,
                method,
                crc,
                *_resolve_zip64_values(extra_fields, size, stored_size, offset),
            )
        )
        pos = name_start + sum(lengths)
    return members


def _locate_central_directory(file: pa.NativeFile) -> tuple[int, int]:
    eocd_size = _EOCD[1].size
    locator_size = _ZIP64_LOCATOR[1].size
    tail_size = min(file.size(), locator_size + eocd_size + _MAX_COMMENT_BYTES)
    tail = read_range(file, file.size() - tail_size, tail_size)
    # The signature can also occur in the archive comment; the real EOCD's comment ends at EOF.
    pos = max(len(tail) - eocd_size + len(_EOCD[0]), 0)
    while (pos := tail.rfind(_EOCD[0], 0, pos)) >= 0:
        disk_number, size, offset, comment_size = _unpack(_EOCD, tail, pos)
        if pos + eocd_size + comment_size == len(tail):
            break
    else:
        raise CorruptArchiveError("the file has no ZIP directory")
    if pos >= locator_size and tail.startswith(_ZIP64_LOCATOR[0], pos - locator_size):
        (zip64_offset,) = _unpack(_ZIP64_LOCATOR, tail, pos - locator_size)
        disk_number, size, offset = _unpack(
            _ZIP64_EOCD, read_range(file, zip64_offset, _ZIP64_EOCD[1].size)
        )
    if disk_number:
        raise CorruptArchiveError("the file is one part of a split ZIP file")
    return offset, size


def _resolve_zip64_values(extra_fields: bytes, *values: int) -> list[int]:
    """Replace 32-bit overflow sentinels with the values from the ZIP64 extra field."""
    pos = 0
    num_sentinels = values.count(_ZIP64_SENTINEL)
    while num_sentinels and pos + 4 <= len(extra_fields):
        field_id, size = struct.unpack_from("<HH", extra_fields, pos)
        if field_id == _ZIP64_EXTRA_FIELD_ID and size >= 8 * num_sentinels:
            zip64_values = iter(
                struct.unpack_from(f"<{num_sentinels}Q", extra_fields, pos + 4)
            )
            return [
                next(zip64_values) if value == _ZIP64_SENTINEL else value
                for value in values
            ]
        pos += 4 + size
    return list(values)


def _unpack(
    record_format: tuple[bytes, struct.Struct], data: bytes, offset: int = 0
) -> tuple:
    signature, layout = record_format
    if not data.startswith(signature, offset) or offset + layout.size > len(data):
        raise CorruptArchiveError(
            f"a ZIP record of kind {signature!r} is missing or cut"
        )
    return layout.unpack_from(data, offset)[1:]
