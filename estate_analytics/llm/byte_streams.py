"""Byte streams that let archive readers recover from corrupt data."""

import io
import re
import zlib
from collections.abc import Generator, Iterator
from typing import BinaryIO

GZIP_MAGIC = re.compile(rb"\x1f\x8b\x08")
GZIP_WBITS = 16 + zlib.MAX_WBITS
COMPRESSED_CHUNK_BYTES = 8 << 10
READ_CHUNK_BYTES = 4 << 20
# How much of a decompressed gzip member to buffer while its checksum is still unverified.
MAX_BUFFER_BYTES = 32 << 20

_NOT_PADDING = re.compile(rb"[^\0]")


class GzipMemberReader(io.RawIOBase):
    """A stream that decompresses concatenated gzip members, skipping corrupt ones.

    ``gaps`` counts the corrupt regions followed by a valid member. Corruption at the end raises ``EOFError``.
    """

    def __init__(self, content: memoryview):
        self.gaps = 0
        self._content = content
        self._parts = filter(None, self._sound_parts())
        self._pending = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        pending = self._pending or memoryview(next(self._parts, b""))
        size = min(len(buffer), len(pending))
        buffer[:size], self._pending = pending[:size], pending[size:]
        return size

    def _sound_parts(self) -> Iterator[bytes]:
        offset, in_sync = 0, True
        while match := (_NOT_PADDING if in_sync else GZIP_MAGIC).search(
            self._content, offset
        ):
            end = yield from self._member(match.start())
            if end and not in_sync:
                self.gaps += 1
            offset = end or match.start() + 1
            in_sync = end is not None
        if not in_sync:
            raise EOFError("the last gzip member is damaged")

    def _member(self, offset: int) -> Generator[bytes, None, int | None]:
        """Yield a member's decompressed bytes and return its end offset, or None if it is corrupt or truncated."""
        decompressor = zlib.decompressobj(GZIP_WBITS)
        buffer = bytearray()
        while not decompressor.eof and (
            compressed := self._content[offset : offset + COMPRESSED_CHUNK_BYTES]
        ):
            if len(buffer) > MAX_BUFFER_BYTES:
                yield buffer
                buffer = bytearray()
            offset += len(compressed)
            try:
                buffer += decompressor.decompress(compressed)
            except zlib.error:
                return None
        yield buffer
        return offset - len(decompressor.unused_data) if decompressor.eof else None


class PushbackStream:
    """A stream that supports pushing bytes back without seeking. ``position`` counts the bytes consumed."""

    def __init__(self, stream: BinaryIO):
        self.position = 0
        self._stream = stream
        self._returned = io.BytesIO()

    def read(self, length: int) -> bytes:
        """Read ``length`` bytes, or until EOF. Reads in chunks so a corrupt length cannot cause a huge allocation."""
        chunks = []
        while (read_size := min(length, READ_CHUNK_BYTES)) and (
            chunk := self._returned.read(read_size) or self._stream.read(read_size)
        ):
            chunks.append(chunk)
            length -= len(chunk)
            self.position += len(chunk)
        return b"".join(chunks)

    def readline(self) -> bytes:
        """Read the next line, including its newline. Returns empty bytes at EOF."""
        line = self._returned.readline()
        if not line.endswith(b"\n"):
            line += self._stream.readline()
        self.position += len(line)
        return line

    def unread(self, data: bytes) -> None:
        """Push back ``data``, the most recently read bytes, so that the next read returns them."""
        self._returned = io.BytesIO(data + self._returned.read())
        self.position -= len(data)
