"""Read versions 1 and 2 of ARC, the web archive format that preceded WARC.

A file starts with a ``filedesc://`` record whose content declares the version. Each record is a header line ending
with the content length, followed by that many bytes.
"""

from __future__ import annotations

import gzip
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime
from typing import BinaryIO

DESCRIPTION_SCHEME = "filedesc://"
# Old crawlers left spaces in URLs and content types, so fields are anchored on the date and the end of the line.
_HEADER_PREFIX = rb"(?P<url>[A-Za-z][A-Za-z0-9+.-]*:.*?) (?P<ip>\S+) (?P<date>\d{8}(?:\d\d){0,3}) (?P<content_type>.*?) "
_V2_FIELDS = rb"(?P<status>\d+|-) (?P<checksum>\S+) (?P<location>\S+) (?P<offset>\d+) (?P<file_name>\S+) "
_LENGTH_FIELD = rb"(?P<length>\d{1,18})\r?\n"
_HEADER_PATTERNS = {
    1: re.compile(_HEADER_PREFIX + _LENGTH_FIELD),
    2: re.compile(_HEADER_PREFIX + _V2_FIELDS + _LENGTH_FIELD),
}
_MAX_LINE_BYTES = 1 << 20
_READ_CHUNK_BYTES = 1 << 24


@dataclass(frozen=True)
class ArcRecord:
    """A capture or ``filedesc`` record. ``offset`` is the byte offset of its header line in the uncompressed file."""

    offset: int
    url: str
    ip: str
    captured_at: datetime
    content_type: str
    content: bytes
    truncated: bool


class ArcReader:
    """Streaming reader for ARC records.

    Corrupt input is tolerated: malformed header lines are skipped and counted in ``skipped_bytes``, a final record
    shorter than its declared length is marked as truncated, and a decompression error ends iteration and is reported
    in ``problem``.
    """

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        self.version: int | None = None
        self.skipped_bytes = 0
        self.problem: str | None = None

    def __iter__(self) -> Iterator[ArcRecord]:
        try:
            yield from self._records()
        except (EOFError, gzip.BadGzipFile, zlib.error) as error:
            self.problem = f"broken compression: {error}"
        if self.version is None and self.skipped_bytes:
            self.problem = "no version block"

    def _records(self) -> Iterator[ArcRecord]:
        offset = 0
        while line := self._stream.readline(_MAX_LINE_BYTES):
            record = self._record(line, offset) if line.strip() else None
            offset += len(line)
            if record:
                offset += len(record.content)
                yield record
            elif line.strip():
                self.skipped_bytes += len(line)

    def _record(self, line: bytes, offset: int) -> ArcRecord | None:
        is_filedesc = line.startswith(DESCRIPTION_SCHEME.encode())
        # The more permissive version 1 pattern matches the filedesc header of either version.
        pattern = _HEADER_PATTERNS.get(1 if is_filedesc else self.version)
        header = pattern and pattern.fullmatch(line)
        captured_at = header and _parse_timestamp(header["date"].decode())
        if not captured_at:
            return None
        length = int(header["length"])
        content = read_up_to(self._stream, length)
        if is_filedesc:
            self.version = {b"1 ": 1, b"2 ": 2}.get(content[:2])
        url, ip, content_type = (
            header[name].decode(errors="surrogateescape")
            for name in ("url", "ip", "content_type")
        )
        return ArcRecord(
            offset, url, ip, captured_at, content_type, content, len(content) < length
        )


def read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, so a corrupt length cannot allocate far more than the file size."""
    chunks = []
    while length and (chunk := stream.read(min(length, _READ_CHUNK_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def _parse_timestamp(digits: str) -> datetime | None:
    try:
        return datetime.fromisoformat(f"{digits[:8]}T{digits[8:]:0<6}")
    except ValueError:
        return None
