"""Read and write WARC records (ISO 28500), each compressed as a separate gzip member."""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 31
_BLANK_LINE = b"\r\n\r\n"
_MAX_HEADER_BYTES = 1 << 20
_MAX_STORED_BLOCK_BYTES = 65_535
_CHUNK_BYTES = 1 << 14
_WINDOW_BYTES = 1 << 22


@dataclass(frozen=True)
class WarcRecord:
    """A record at byte range [offset, end) of a file. ``fields`` is None if it is corrupt."""

    offset: int
    end: int
    fields: dict[str, str] | None = None
    block: bytes = b""


def format_header(start_line: str, fields: Mapping[str, object]) -> bytes:
    """Serialize a WARC or HTTP header, omitting fields whose value is None."""
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def split_header(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC or HTTP message into header fields, keyed by lowercase name, and a body."""
    header, _, body = message.partition(_BLANK_LINE)
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    lines = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}, body


def compress_record(fields: Mapping[str, object], block: bytes) -> bytes:
    record = (
        format_header("WARC/1.1", {**fields, "Content-Length": len(block)})
        + block
        + _BLANK_LINE
    )
    return zlib.compress(record, wbits=_GZIP_WBITS)


class WarcReader:
    """Reads records from any byte range of a file without an index of record offsets."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._size = file.size()
        self._window_start, self._window = 0, b""

    def records(self, start: int, end: int) -> Iterator[WarcRecord]:
        """Yield the records starting in a split. Splits that partition a file yield each record once.

        A corrupt region is reported as one record extending to the next verified record boundary.
        The few records just before it cannot be verified as boundaries, so they belong to the
        split that reaches them by reading sequentially.
        """
        offset = self._next_sure_start(start, end) if start else 0
        if offset >= end:
            return
        while offset < self._size and (offset < end or not self._is_sure_start(offset)):
            record = self._record_at(offset)
            record = record or WarcRecord(
                offset, self._next_sure_start(offset + 1, self._size)
            )
            yield record
            offset = record.end

    def _next_sure_start(self, start: int, end: int) -> int:
        """Scan for gzip magic bytes and return the first verified record boundary, or ``end``."""
        while start < end:
            index = self._read(start, _CHUNK_BYTES + len(_GZIP_MAGIC) - 1).find(
                _GZIP_MAGIC
            )
            if (
                index >= 0
                and start + index < end
                and self._is_sure_start(start + index)
            ):
                return start + index
            start += index + 1 if index >= 0 else _CHUNK_BYTES
        return end

    def _is_sure_start(self, start: int) -> bool:
        """Return whether enough consecutive valid records follow to verify a record boundary.

        An archive nested in a payload appears verbatim in uncompressed (stored) deflate blocks and
        can cause false positives, but such a run never exceeds one stored block.
        """
        offset = start
        while offset < self._size and offset - start <= _MAX_STORED_BLOCK_BYTES:
            if not (record := self._record_at(offset)):
                return False
            offset = record.end
        return True

    def _record_at(self, offset: int) -> WarcRecord | None:
        """Parse the gzip member at ``offset``. Return None if its WARC header or length is invalid."""
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        data = bytearray()
        position = offset
        fields = None
        block_start = 0
        expected_size = _MAX_HEADER_BYTES
        try:
            while not decompressor.eof:
                chunk = self._read(position, _CHUNK_BYTES)
                position += len(chunk)
                data += decompressor.decompress(chunk)
                if not chunk or not b"WARC/".startswith(data[:5]):
                    return None
                if fields is None and _BLANK_LINE in data:
                    block_start = data.index(_BLANK_LINE) + len(_BLANK_LINE)
                    fields, _ = split_header(data[:block_start])
                    expected_size = (
                        block_start + int(fields["content-length"]) + len(_BLANK_LINE)
                    )
                if len(data) > expected_size:
                    return None
        except (zlib.error, KeyError, ValueError):
            return None
        if fields is None or len(data) != expected_size:
            return None
        block = bytes(data[block_start : -len(_BLANK_LINE)])
        return WarcRecord(
            offset, position - len(decompressor.unused_data), fields, block
        )

    def _read(self, position: int, length: int) -> bytes:
        """Read bytes through a large read-ahead buffer, since object store requests are slow."""
        end = min(position + length, self._size)
        if position >= end:
            return b""
        if position < self._window_start or end > self._window_start + len(
            self._window
        ):
            self._window = self._file.read_at(
                min(_WINDOW_BYTES, self._size - position), position
            )
            self._window_start = position
        return self._window[position - self._window_start : end - self._window_start]
