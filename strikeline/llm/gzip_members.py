"""Read multi-member gzip files, recovering after corrupt members.

Web archives compress each record as a separate member, so the records after a corrupt one are still intact.
"""

from __future__ import annotations

import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

# The fixed 10-byte member header (RFC 1952): magic, method, flags, mtime, extra flags and operating system.
_HEADER = re.compile(
    rb"\x1f\x8b\x08[\x00-\x1f].{4}[\x00\x02\x04][\x00-\x13\xff]", re.DOTALL
)
_HEADER_BYTES = 10
# Deflate's maximum compression ratio is about 1000:1, so one read decompresses to at most 8 MB.
_STEP_BYTES = 1 << 13
# Up to this much of a member's output is buffered until its checksum is verified.
_MAX_BUFFERED_BYTES = 1 << 22


class GzipMemberReader(io.RawIOBase):
    """A stream of decompressed bytes from a seekable gzip file.

    A read that encounters a corrupt member raises ``zlib.error``, and the next read resumes at the following member.
    """

    def __init__(self, file: BinaryIO):
        self._file, self._unread = file, memoryview(b"")
        self._pieces = _inflate(file)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        if not self._unread:
            try:
                self._unread = memoryview(next(filter(None, self._pieces), b""))
            except zlib.error:
                self._pieces = _inflate(self._file)
                raise
        size = min(len(buffer), len(self._unread))
        buffer[:size], self._unread = self._unread[:size], self._unread[size:]
        return size


def _inflate(file: BinaryIO) -> Iterator[bytes]:
    """Yield decompressed chunks from the current position. On a corrupt member, seek to the next header and raise."""
    pending = b""
    while pending := pending or file.read(_STEP_BYTES):
        # Skip the zero padding added to files stored on tape.
        if not (pending := pending.lstrip(b"\0")):
            continue
        start = file.tell() - len(pending)
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
        buffer = bytearray()
        try:
            while not decompressor.eof and (
                pending := pending or file.read(_STEP_BYTES)
            ):
                buffer += decompressor.decompress(pending)
                pending = decompressor.unused_data
                if decompressor.eof or len(buffer) >= _MAX_BUFFERED_BYTES:
                    yield buffer
                    buffer = bytearray()
        except zlib.error as error:
            _seek_header(file, start + 1)
            raise zlib.error(
                f"the gzip member at byte {start} is broken: {error}"
            ) from error
        if not decompressor.eof:
            # If other members follow, their bytes were decoded as part of this one, so the buffer is unreliable.
            if not _seek_header(file, start + 1):
                yield buffer
            raise zlib.error(f"the gzip member at byte {start} is cut off")


def _seek_header(file: BinaryIO, position: int) -> bool:
    """Seek to the first header at or after ``position``, or to EOF if there is none. Return whether one was found."""
    while True:
        file.seek(position)
        window = file.read(_STEP_BYTES + _HEADER_BYTES)
        if header_match := _HEADER.search(window):
            file.seek(position + header_match.start())
            return True
        if len(window) < _STEP_BYTES + _HEADER_BYTES:
            return False
        position += _STEP_BYTES
