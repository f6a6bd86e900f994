"""Read and write the zstandard seekable format: independent frames followed by a seek table.

The seek table is a skippable frame, so any zstandard decoder can still read a file sequentially.
"""

import struct
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

# Seek table layout and magic numbers, as defined by the format specification.
_HEADER = struct.Struct("<II")
_ENTRY = struct.Struct("<III")
_FOOTER = struct.Struct("<IBI")
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80


class CorruptFile(ValueError):
    """Raised when a file is truncated or a frame does not match its seek table entry."""


class FrameWriter:
    def __init__(self, sink: BinaryIO, level: int = 3):
        self._sink = sink
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._entries = bytearray()

    def add(self, content: bytes) -> int:
        """Write one frame and return its index."""
        frame = self._compressor.compress(content)
        self._sink.write(frame)
        self._entries += _ENTRY.pack(len(frame), len(content), _checksum(content))
        return len(self._entries) // _ENTRY.size - 1

    def finish(self) -> None:
        footer = _FOOTER.pack(
            len(self._entries) // _ENTRY.size, _HAS_CHECKSUMS, _SEEKABLE_MAGIC
        )
        header = _HEADER.pack(_SKIPPABLE_MAGIC, len(self._entries) + len(footer))
        self._sink.write(header + self._entries + footer)


class FrameReader:
    """Random-access reader that loads the seek table up front and reads frames on demand."""

    def __init__(self, source: BinaryIO):
        self._source = source
        self._decompressor = zstandard.ZstdDecompressor()
        self._entries = self._read_table()
        sizes = self._entries[:, :2].astype(np.int64)
        self._starts = np.cumsum(sizes, axis=0) - sizes

    def content_start(self, frame_index: int) -> int:
        """Return the frame's byte offset in the decompressed data."""
        return int(self._starts[frame_index, 1])

    def read(self, frame_index: int) -> bytes:
        compressed_size, content_size, checksum = self._entries[frame_index].tolist()
        self._source.seek(int(self._starts[frame_index, 0]))
        try:
            content = self._decompressor.decompress(self._source.read(compressed_size))
        except zstandard.ZstdError as error:
            raise CorruptFile(f"Frame {frame_index} cannot be decompressed.") from error
        if (len(content), _checksum(content)) != (content_size, checksum):
            raise CorruptFile(f"Frame {frame_index} does not match its checksum.")
        return content

    def _read_table(self) -> np.ndarray:
        n_frames, flags, magic = _FOOTER.unpack(self._tail(_FOOTER.size))
        if (flags, magic) != (_HAS_CHECKSUMS, _SEEKABLE_MAGIC):
            raise CorruptFile("The file does not end in a seek table with checksums.")
        table = self._tail(_HEADER.size + n_frames * _ENTRY.size + _FOOTER.size)
        if _HEADER.unpack_from(table) != (_SKIPPABLE_MAGIC, len(table) - _HEADER.size):
            raise CorruptFile("The seek table has the wrong size.")
        return np.frombuffer(table[_HEADER.size : -_FOOTER.size], "<u4").reshape(
            n_frames, 3
        )

    def _tail(self, size: int) -> bytes:
        file_size = self._source.seek(0, 2)
        if size > file_size:
            raise CorruptFile("The file is shorter than its seek table.")
        self._source.seek(file_size - size)
        return self._source.read(size)


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
