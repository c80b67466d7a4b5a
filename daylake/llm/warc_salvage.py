"""Fault-tolerant reader for a single WARC file (ISO 28500), uncompressed or in gzip members."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

# Records or gzip members that exceed this size are quarantined rather than held in memory.
MAX_RECORD_BYTES = 1 << 30

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_ANY_START = re.compile(_GZIP_MAGIC + b"|" + _VERSION_LINE.pattern)
_HEADER_END = re.compile(_BLANK_LINE + b"|" + _VERSION_LINE.pattern)
_LINE_FOLD_PATTERN = re.compile(r"\r\n[ \t]+")
_HEADER_FIELD_PATTERN = re.compile(r"([\w.-]+):[ \t]*(.*)", re.ASCII | re.DOTALL)
_REQUIRED_HEADERS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
_DIGEST_ALGORITHMS = {"md5", "sha1", "sha256", "sha512"}

_CHUNK_BYTES = 1 << 13
_MAX_MATCH_BYTES = 16
_WINDOW_BYTES = 1 << 22


class ArchiveEntry(NamedTuple):
    """A byte range in the file: a valid record, or a quarantined gap if ``problem`` is set."""

    offset: int
    length: int
    problem: str | None = None
    headers: dict[str, str] | None = None
    http_headers: str | None = None
    payload: bytes | None = None


class _CorruptRecordError(Exception):
    """Raised when a record or gzip member fails validation."""


class SalvageReader:
    """Reader that yields a file's entries in order and reports all invalid bytes as gaps.

    After a validation failure, it resynchronizes at the next gzip member or version line that
    starts a valid record. Only one record and a read buffer are held in memory at a time.
    """

    def __init__(self, file: pa.NativeFile, max_record_bytes: int = MAX_RECORD_BYTES):
        self._file = file
        self._size = file.size()
        self._limit = max_record_bytes
        self._window, self._window_start = b"", 0

    def entries(self, members: bool = True) -> Iterator[ArchiveEntry]:
        offset, gap = 0, None
        while offset < self._size:
            is_compressed = (
                members and self._read(offset, len(_GZIP_MAGIC)) == _GZIP_MAGIC
            )
            try:
                parsed_entries, end = (
                    self._member(offset) if is_compressed else self._record(offset)
                )
            except _CorruptRecordError as error:
                gap = gap or ArchiveEntry(offset, 0, str(error))
                offset = self._search(_ANY_START, offset + 1)
                continue
            if gap:
                yield gap._replace(length=offset - gap.offset)
            yield from parsed_entries
            offset, gap = end, None
        if gap:
            yield gap._replace(length=self._size - gap.offset)

    def _read(self, offset: int, length: int) -> bytes:
        end = min(offset + length, self._size)
        if offset >= end:
            return b""
        if offset < self._window_start or end > self._window_start + len(self._window):
            size = min(max(length, _WINDOW_BYTES), self._size - offset)
            self._window, self._window_start = self._file.read_at(size, offset), offset
        return self._window[offset - self._window_start : end - self._window_start]

    def _search(self, pattern: re.Pattern[bytes], start: int) -> int:
        """Return the offset of the next match, or the file size if there is none."""
        for offset in range(start, self._size, _CHUNK_BYTES):
            match = pattern.search(self._read(offset, _CHUNK_BYTES + _MAX_MATCH_BYTES))
            if match and match.start() < _CHUNK_BYTES:
                return offset + match.start()
        return self._size

    def _member(self, offset: int) -> tuple[Iterator[ArchiveEntry], int]:
        """Return a gzip member's entries and end offset. Each entry reports the member's byte range."""
        decompressor, content, end = zlib.decompressobj(wbits=31), bytearray(), offset
        while not decompressor.eof:
            if not (chunk := self._read(end, _CHUNK_BYTES)):
                raise _CorruptRecordError("truncated gzip member")
            try:
                content += decompressor.decompress(chunk)
            except zlib.error:
                raise _CorruptRecordError("corrupt gzip member") from None
            if len(content) > self._limit:
                raise _CorruptRecordError("oversized gzip member")
            end += len(chunk) - len(decompressor.unused_data)
        entries = SalvageReader(pa.BufferReader(content), self._limit).entries(
            members=False
        )
        return (
            entry._replace(offset=offset, length=end - offset) for entry in entries
        ), end

    def _record(self, offset: int) -> tuple[list[ArchiveEntry], int]:
        headers, block_start = self._headers(offset)
        if not re.fullmatch(r"[0-9]{1,18}", headers["content-length"]):
            raise _CorruptRecordError("malformed header")
        length = int(headers["content-length"])
        if self._read(block_start + length, len(_BLANK_LINE)) != _BLANK_LINE:
            raise _CorruptRecordError("wrong content length")
        if length > self._limit:
            raise _CorruptRecordError("oversized record")
        http_headers = None
        payload = self._read(block_start, length)
        _check_digest(headers.get("warc-block-digest", ""), payload)
        if headers.get("content-type", "").startswith("application/http"):
            header_bytes, _, payload = payload.partition(_BLANK_LINE)
            http_headers = header_bytes.decode("latin-1")
        end = block_start + length + len(_BLANK_LINE)
        return [
            ArchiveEntry(offset, end - offset, None, headers, http_headers, payload)
        ], end

    def _headers(self, offset: int) -> tuple[dict[str, str], int]:
        """Return a record's headers, keyed by lowercase name, and the offset of its content block."""
        if not (version := _VERSION_LINE.match(self._read(offset, _MAX_MATCH_BYTES))):
            raise _CorruptRecordError("no version line")
        start = offset + version.end()
        end = self._search(_HEADER_END, start)
        if (
            end - start > self._limit
            or self._read(end, len(_BLANK_LINE)) != _BLANK_LINE
        ):
            raise _CorruptRecordError("truncated header")
        header_text = _LINE_FOLD_PATTERN.sub(
            " ", self._read(start, end - start).decode(errors="replace")
        )
        fields = [
            _HEADER_FIELD_PATTERN.fullmatch(line) for line in header_text.split("\r\n")
        ]
        headers = {
            field[1].lower(): field[2].rstrip(" \t") for field in fields if field
        }
        if not all(fields) or not _REQUIRED_HEADERS <= headers.keys():
            raise _CorruptRecordError("malformed header")
        return headers, end + len(_BLANK_LINE)


def _check_digest(digest_header: str, block: bytes) -> None:
    """Verify a digest such as ``sha1:<base32>`` or ``sha256:<hex>``, skipping unknown algorithms."""
    algorithm, _, expected = digest_header.lower().partition(":")
    if algorithm in _DIGEST_ALGORITHMS:
        digest = hashlib.new(algorithm, block).digest()
        if expected != digest.hex() and expected.rstrip("=") != _base32(digest):
            raise _CorruptRecordError("wrong block digest")


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode().lower().rstrip("=")
