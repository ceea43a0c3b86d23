"""Encode WARC records (ISO 28500) as individual gzip members and locate them from any file offset."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_WINDOW = 16 + zlib.MAX_WBITS
BLANK_LINE = b"\r\n\r\n"

READ_BYTES = 1 << 20
INFLATE_BYTES = 16 << 10

# Maximum size of a stored (uncompressed) deflate block. Longer data is interrupted by a block header.
MAX_STORED_BYTES = 65_535


class CorruptArchive(ValueError):
    """Raised when an archive contains bytes that are not part of a valid record."""


class Record(NamedTuple):
    """A WARC record whose gzip member spans ``offset`` to ``end`` in its file. Header names are lowercase."""

    offset: int
    end: int
    headers: dict[str, str]
    block: bytes


def encode_record(headers: Mapping[str, str], block: bytes, level: int) -> bytes:
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items()),
        f"Content-Length: {len(block)}",
    ]
    compressor = zlib.compressobj(level, wbits=GZIP_WINDOW)
    return (
        compressor.compress(
            "\r\n".join(lines).encode() + BLANK_LINE + block + BLANK_LINE
        )
        + compressor.flush()
    )


def split_message(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC or HTTP message into its headers and body, skipping the start line."""
    head, _, body = message.partition(BLANK_LINE)
    lines = re.sub(r"\r\n[ \t]+", " ", head.decode(errors="replace")).split("\r\n")[1:]
    fields = (line.partition(":") for line in lines)
    return {name.strip().lower(): value.strip(" \t") for name, _, value in fields}, body


class ArchiveReader:
    """Reads WARC records from a seekable file of ``size`` bytes, buffering only a small window in memory."""

    def __init__(self, file: BinaryIO, size: int, name: str):
        self._file = file
        self._size = size
        self._name = name
        self._window, self._window_start = b"", 0

    def records(self, start: int, end: int) -> Iterator[Record]:
        """Yield the records that start in the byte range, even if they end beyond it.

        Validation continues as far as the next split may need to read to find its first record. Corruption
        there would make that split skip valid records, so it is raised here.
        """
        offset = self._first_record(start, end) if start else 0
        if offset is None:
            return
        while offset < end and (record := self._record_at(offset)):
            yield record
            offset = record.end
        if offset < end or not self._starts_chain(offset):
            raise CorruptArchive(
                f"{self._name} is damaged at or soon after byte {offset}."
            )

    def _first_record(self, start: int, end: int) -> int | None:
        for chunk_start in range(start, end, INFLATE_BYTES):
            chunk = self._read(
                chunk_start, min(INFLATE_BYTES, end - chunk_start) + len(GZIP_MAGIC) - 1
            )
            for match in re.finditer(re.escape(GZIP_MAGIC), chunk):
                if self._starts_chain(chunk_start + match.start()):
                    return chunk_start + match.start()
        return None

    def _starts_chain(self, offset: int) -> bool:
        """Return whether consecutive valid records run from ``offset`` for over ``MAX_STORED_BYTES``, or to EOF.

        A payload may be a nested archive, which deflate stores verbatim. Its members look valid, but
        a block header or the end of the outer member soon interrupts the sequence.
        """
        min_end = min(offset + MAX_STORED_BYTES + 1, self._size)
        while offset < min_end and (record := self._record_at(offset)):
            offset = record.end
        return offset >= min_end

    def _record_at(self, offset: int) -> Record | None:
        """Parse the gzip member at ``offset``. Returns None unless its WARC header, length and checksum are valid."""
        decompressor = zlib.decompressobj(GZIP_WINDOW)
        content = bytearray()
        position = offset
        while not decompressor.eof:
            compressed = self._read(position, INFLATE_BYTES)
            position += len(compressed)
            try:
                content += decompressor.decompress(compressed)
            except zlib.error:
                return None
            if not compressed or not b"WARC/".startswith(content[:5]):
                return None
        headers, body = split_message(bytes(content))
        length = headers.get("content-length", "")
        if not length.isdecimal() or body[int(length) :] != BLANK_LINE:
            return None
        return Record(
            offset,
            position - len(decompressor.unused_data),
            headers,
            body[: int(length)],
        )

    def _read(self, offset: int, size: int) -> bytes:
        end = min(offset + size, self._size)
        if offset < self._window_start or end > self._window_start + len(self._window):
            self._file.seek(offset)
            self._window, self._window_start = (
                self._file.read(min(READ_BYTES, self._size - offset)),
                offset,
            )
        return self._window[offset - self._window_start : end - self._window_start]
