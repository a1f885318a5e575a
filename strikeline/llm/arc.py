"""Reader for versions 1 and 2 of ARC, the web archive format that preceded WARC.

A record is a space-delimited header line followed by a block whose byte length is the last header field. A file starts
with a ``filedesc:`` record that declares the version, which determines the fields of subsequent headers.
"""

from __future__ import annotations

import io
import re
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from typing import BinaryIO, NamedTuple

from strikeline.llm.gzip_members import GzipMemberReader
from strikeline.llm.staging import open_file

# Accept spaces in URLs and content types, and timestamps of 12 to 17 digits, because some crawlers wrote them.
_SHARED_FIELDS = rb"(?P<url>\S.*?) (?P<ip>\S+) (?P<date>\d{12}(?:\d\d)?)\d{0,3} (?P<content_type>\S.*?)"
_VERSION_2_FIELDS = (
    rb" (?P<result_code>\d{1,3}|-) (?P<checksum>\S+) (?P<location>\S+) (?:\d+|-) \S+"
)
_LENGTH = rb" (?P<length>\d{1,18})\r?\n"
_HEADER_LINES = {
    1: re.compile(_SHARED_FIELDS + _LENGTH),
    2: re.compile(_SHARED_FIELDS + _VERSION_2_FIELDS + _LENGTH),
}
_VERSION_BLOCK = b"filedesc:"
_READ_BYTES = 1 << 20


class ArcRecord(NamedTuple):
    """A capture or a version block. ``offset`` is in uncompressed bytes, and ``fields`` holds the header fields."""

    offset: int
    version: int
    date: datetime
    fields: dict[str, bytes]
    block: bytes

    @property
    def is_version_block(self) -> bool:
        return self.fields["url"].startswith(_VERSION_BLOCK)

    @property
    def is_truncated(self) -> bool:
        return len(self.block) < int(self.fields["length"])


class ArcReader:
    """Iterates over the records of a stream and tracks malformed input.

    After an invalid header, such as one caused by an incorrect length, lines are skipped until the next valid header
    and counted in ``n_skipped_bytes``. A truncated final record is returned as is. Corrupt gzip members are skipped
    and counted in ``n_broken_members``; ``error`` describes the first. Concatenated files may differ in version.
    """

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._offset = 0
        self._versions = (2, 1)
        self.n_skipped_bytes = self.n_broken_members = 0
        self.error: str | None = None

    def __iter__(self) -> Iterator[ArcRecord]:
        while True:
            try:
                yield from self._records()
                return
            except zlib.error as error:
                self.n_broken_members += 1
                self.error = self.error or str(error)

    def _records(self) -> Iterator[ArcRecord]:
        while line := self._stream.readline():
            header = _parse_header(
                line, (2, 1) if line.startswith(_VERSION_BLOCK) else self._versions
            )
            if header:
                record = ArcRecord(
                    self._offset, *header, self._read(int(header[-1]["length"]))
                )
                if record.is_version_block:
                    self._versions = (
                        {b"1": 1, b"2": 2}.get(record.block[:1], record.version),
                    )
                yield record
                self._offset += len(record.block)
            elif line.strip():
                self.n_skipped_bytes += len(line)
            self._offset += len(line)

    def _read(self, length: int) -> bytes:
        """Read up to ``length`` bytes in chunks, so the file size bounds memory use even if the length is corrupt."""
        chunks = []
        while length and (chunk := self._stream.read(min(length, _READ_BYTES))):
            chunks.append(chunk)
            length -= len(chunk)
        return b"".join(chunks)


@contextmanager
def open_archive(location: str) -> Iterator[BinaryIO]:
    """Open an archive as a byte stream, decompressing it if it is gzipped."""
    with open_file(location) as file:
        stream = io.BufferedReader(file, _READ_BYTES)
        yield (
            io.BufferedReader(GzipMemberReader(stream))
            if stream.peek(2)[:2] == b"\x1f\x8b"
            else stream
        )


def _parse_header(
    line: bytes, versions: tuple[int, ...]
) -> tuple[int, datetime, dict[str, bytes]] | None:
    for version in versions:
        if match := _HEADER_LINES[version].fullmatch(line):
            digits = match["date"].decode()
            try:
                return (
                    version,
                    datetime.fromisoformat(f"{digits[:8]}T{digits[8:]}"),
                    match.groupdict(),
                )
            except ValueError:
                return None
    return None
