"""Random access to a gzip file by uncompressed offset, buffering only a small window of decompressed data."""

import gzip
import io
import zlib
from collections.abc import Iterator

import pyarrow as pa

_CHUNK_BYTES = 1 << 16
_BUFFER_BYTES = 1 << 17


class SeekableGzipReader(io.RawIOBase):
    """A seekable gzip reader. Forward reads are cheap; reading before the buffered window restarts decompression.

    A corrupt or truncated file ends where decompression fails, and reading up to that point sets ``damaged``.
    """

    def __init__(self, compressed_file: pa.NativeFile):
        self.damaged = False
        self._packed = compressed_file
        self._position = 0
        self._rewind()

    def size(self) -> int:
        """Compute the uncompressed size. The size in the gzip trailer is wrong above 4 GB or with multiple members."""
        while self._advance():
            pass
        return self._unpacked

    def read_at(self, n_bytes: int, offset: int) -> bytes:
        """Read up to ``n_bytes`` of decompressed data starting at ``offset``."""
        if offset < self._unpacked - len(self._window):
            self._rewind()
        data = bytearray()
        while len(data) < n_bytes and (
            offset + len(data) < self._unpacked or self._advance()
        ):
            start = offset + len(data) - (self._unpacked - len(self._window))
            data += self._window[start : start + n_bytes - len(data)]
        return bytes(data)

    def readinto(self, buffer: memoryview) -> int:
        data = self.read_at(len(buffer), self._position)
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        if whence != io.SEEK_SET:
            offset += self._position if whence == io.SEEK_CUR else self.size()
        self._position = offset
        return offset

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def close(self) -> None:
        self._packed.close()
        super().close()

    def _rewind(self) -> None:
        self._pieces, self._window, self._unpacked = self._unpack(), b"", 0

    def _advance(self) -> bool:
        if chunk := next(self._pieces, b""):
            self._window = self._window[-_BUFFER_BYTES:] + chunk
            self._unpacked += len(chunk)
        return bool(chunk)

    def _unpack(self) -> Iterator[bytes]:
        """Yield decompressed chunks. Chunking is deterministic, so a corrupt file always ends at the same offset."""
        self._packed.seek(0)
        with gzip.GzipFile(fileobj=self._packed, mode="rb") as gzip_file:
            try:
                while chunk := gzip_file.read1(_CHUNK_BYTES):
                    yield chunk
            except (EOFError, gzip.BadGzipFile, zlib.error):
                self.damaged = True
