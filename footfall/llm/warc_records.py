"""Serialize WARC 1.1 records as gzip members, and read the records that start in a byte range."""

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_VERSION_PREFIX = b"WARC/"
_REQUIRED_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
_READ_BYTES = 1 << 20
_INFLATE_BYTES = 1 << 14
# Maximum size of a stored (uncompressed) deflate block; longer data is split across blocks.
_MAX_STORED_BLOCK_BYTES = 65535


class CorruptArchiveError(ValueError):
    """Raised when no valid record starts where the previous record ends."""


def digest(content: bytes) -> str:
    """Return the SHA-1 digest in uppercase Base32, the usual encoding in WARC files."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def compress_record(fields: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Serialize a record as a standalone gzip member, omitting fields whose value is ``None``."""
    header_fields = {**fields, "Content-Length": len(block)}
    lines = [
        f"{name}: {value}" for name, value in header_fields.items() if value is not None
    ]
    header = "\r\n".join(["WARC/1.1", *lines]).encode()
    return gzip.compress(
        b"".join([header, _BLANK_LINE, block, _BLANK_LINE]), level, mtime=0
    )


@dataclass(frozen=True)
class WarcRecord:
    """A parsed record and the byte range of its gzip member. Field names are lowercase."""

    start: int
    end: int
    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The raw HTTP message body, or the entire block for non-HTTP records."""
        is_http = self.fields.get("content-type", "").startswith("application/http")
        return self.block.partition(_BLANK_LINE)[2] if is_http else self.block


def _parse_record(content: bytes, start: int, end: int) -> WarcRecord | None:
    header, _, rest = content.partition(_BLANK_LINE)
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    field_parts = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    fields = {
        name.strip().lower(): value.strip(" \t") for name, _, value in field_parts
    }
    block = rest[: -len(_BLANK_LINE)]
    if not (_REQUIRED_FIELDS <= fields.keys() and rest.endswith(_BLANK_LINE)):
        return None
    length = fields["content-length"]
    length_matches = length.isdecimal() and int(length) == len(block)
    return WarcRecord(start, end, fields, block) if length_matches else None


class WarcReader:
    """Reads a ``.warc.gz`` file with one record per gzip member, starting at any byte offset."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file, self._size = file, file.size()
        self._buffer, self._buffer_start = b"", 0

    def records(
        self, start: int, end: int, skip_damaged: bool = False
    ) -> Iterator[WarcRecord]:
        """Yield the records that start in the byte range ``[start, end)``.

        Corruption raises ``CorruptArchiveError`` in at least one of the ranges that cover a file.
        With ``skip_damaged``, the scan resumes after the corrupt data; valid records within 64 KB
        of it may also be skipped.
        """
        position = self._first_record(start, end) if start else 0
        found_start = position < end
        while position < end:
            if record := self._record_at(position):
                yield record
                position = record.end
            elif skip_damaged:
                position = self._first_record(position + 1, end)
            else:
                raise CorruptArchiveError(f"no valid record at byte {position}")
        # Look ahead: the next split would mistake corruption near its start for mid-record data.
        if found_start and not skip_damaged and not self._leads_on(position):
            raise CorruptArchiveError(f"no valid record shortly after byte {position}")

    def _read(self, position: int, size: int) -> bytes:
        offset = position - self._buffer_start
        if offset < 0 or offset + min(size, self._size - position) > len(self._buffer):
            self._buffer = self._file.read_at(_READ_BYTES, position)
            self._buffer_start, offset = position, 0
        return self._buffer[offset : offset + size]

    def _first_record(self, position: int, end: int) -> int:
        """Scan for gzip magic bytes; return the first valid record's offset, or ``end`` if none."""
        while position < end:
            magic_offset = self._read(position, _INFLATE_BYTES).find(_GZIP_MAGIC)
            if magic_offset < 0:
                position += _INFLATE_BYTES - len(_GZIP_MAGIC) + 1
            elif position + magic_offset < end and self._leads_on(
                position + magic_offset
            ):
                return position + magic_offset
            else:
                position += magic_offset + 1
        return end

    def _leads_on(self, position: int) -> bool:
        """Return whether consecutive valid records span more than one stored block or reach EOF.

        An archive nested in a record's payload may be stored uncompressed. Its members look valid
        individually, but the sequence breaks within one stored deflate block.
        """
        lookahead_end = min(position + _MAX_STORED_BLOCK_BYTES + 1, self._size)
        while position < lookahead_end:
            if not (record := self._record_at(position)):
                return False
            position = record.end
        return True

    def _record_at(self, start: int) -> WarcRecord | None:
        """Return the record at ``start``, or ``None`` on a bad gzip stream, checksum or header."""
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        content = bytearray()
        position = start
        while not decompressor.eof:
            chunk = self._read(position, _INFLATE_BYTES)
            position += len(chunk)
            try:
                content += decompressor.decompress(chunk)
            except zlib.error:
                return None
            if not chunk or not _VERSION_PREFIX.startswith(
                content[: len(_VERSION_PREFIX)]
            ):
                return None
        return _parse_record(
            bytes(content), start, position - len(decompressor.unused_data)
        )
