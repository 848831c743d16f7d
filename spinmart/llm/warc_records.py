"""Encode and decode WARC records (ISO 28500), each compressed as a separate gzip member."""

import gzip
import zlib
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

from spinmart.llm.zip_directory import CorruptArchiveError

HTTP_RESPONSE = "application/http; msgtype=response"

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_CHUNK_BYTES = 1 << 14


@dataclass(frozen=True)
class Record:
    """A WARC record's header fields, keyed by lowercase name, and its content block."""

    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block with any HTTP header removed. The body is not decoded."""
        is_http = (
            self.fields.get("content-type", "").lower().startswith("application/http")
        )
        return self.block.partition(_BLANK_LINE)[2] if is_http else self.block


def encode(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialise and compress a record, omitting fields whose value is ``None``."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
    return gzip.compress(
        header + _BLANK_LINE + block + _BLANK_LINE, compresslevel=4, mtime=0
    )


def decode(data: bytes) -> Record:
    """Parse a single record, decompressing it if necessary."""
    try:
        content = gzip.decompress(data) if data.startswith(_GZIP_MAGIC) else data
    except (EOFError, OSError, zlib.error) as error:
        raise CorruptArchiveError(
            f"a record cannot be decompressed: {error}"
        ) from error
    header, _, body = content.partition(_BLANK_LINE)
    fields = _parse_header(header)
    content_length = int(fields["content-length"])
    if len(body) < content_length:
        raise CorruptArchiveError("a record is shorter than its Content-Length")
    return Record(fields, body[:content_length])


def split(blocks: Iterable[bytes], compressed: bool) -> Iterator[tuple[int, bytes]]:
    """Yield the stored length and content of each record in an archive."""
    return (
        iter_gzip_members(blocks) if compressed else _iter_uncompressed_records(blocks)
    )


def iter_gzip_members(blocks: Iterable[bytes]) -> Iterator[tuple[int, bytes]]:
    """Yield the compressed length and decompressed content of each member of a gzip stream."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    length = 0
    parts = []
    for block in blocks:
        offset = 0
        while offset < len(block):
            chunk = block[offset : offset + _CHUNK_BYTES]
            parts.append(decompressor.decompress(chunk))
            consumed = len(chunk) - len(decompressor.unused_data)
            offset = offset + consumed
            length = length + consumed
            if decompressor.eof:
                yield length, b"".join(parts)
                decompressor = zlib.decompressobj(_GZIP_WBITS)
                length = 0
                parts = []
    if length:
        raise CorruptArchiveError("a gzip stream is cut")


def _iter_uncompressed_records(blocks: Iterable[bytes]) -> Iterator[tuple[int, bytes]]:
    buffer = bytearray()
    for block in blocks:
        buffer += block
        while (header_end := buffer.find(_BLANK_LINE)) >= 0:
            content_length = int(_parse_header(buffer[:header_end])["content-length"])
            record_length = header_end + content_length + 2 * len(_BLANK_LINE)
            if len(buffer) < record_length:
                break
            yield record_length, bytes(buffer[:record_length])
            del buffer[:record_length]
    if buffer:
        raise CorruptArchiveError("an archive ends within a record")


def _parse_header(header: bytes) -> dict[str, str]:
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    version, *lines = unfolded.split("\r\n")
    parts = (line.partition(":") for line in lines)
    fields = {name.lower(): value.strip(" \t") for name, _, value in parts}
    if (
        not version.startswith("WARC/")
        or not fields.get("content-length", "").isdecimal()
    ):
        raise CorruptArchiveError("a record has no WARC header")
    return fields
