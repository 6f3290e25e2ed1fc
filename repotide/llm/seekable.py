"""Read and write the Zstandard seekable format: independent frames followed by a seek table in a skippable frame."""

from __future__ import annotations

import struct
from itertools import accumulate
from typing import BinaryIO

import zstandard

# Magic numbers and struct layouts from the seekable format specification.
_SKIPPABLE_FRAME_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HEADER_FORMAT = "<II"
_ENTRY_FORMAT = "<II"
_FOOTER_FORMAT = "<IBI"
_CHECKSUM_FLAG = 0x80


class FrameWriter:
    """Writes compressed frames to a stream. Call :meth:`finish` to append the seek table."""

    def __init__(self, stream: BinaryIO, level: int):
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._entries: list[bytes] = []

    def write(self, content: bytes) -> int:
        """Append one frame and return its index."""
        frame = self._compressor.compress(content)
        self._stream.write(frame)
        self._entries.append(struct.pack(_ENTRY_FORMAT, len(frame), len(content)))
        return len(self._entries) - 1

    def finish(self) -> None:
        """Append the seek table."""
        seek_table = b"".join(self._entries) + struct.pack(
            _FOOTER_FORMAT, len(self._entries), 0, _SEEKABLE_MAGIC
        )
        self._stream.write(
            struct.pack(_HEADER_FORMAT, _SKIPPABLE_FRAME_MAGIC, len(seek_table))
            + seek_table
        )


class FrameReader:
    """Reads individual frames using the seek table at the end of a file. Raises ``ValueError`` if it is missing."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        footer_size = struct.calcsize(_FOOTER_FORMAT)
        stream.seek(-footer_size, 2)
        num_frames, flags, magic = struct.unpack(
            _FOOTER_FORMAT, stream.read(footer_size)
        )
        if magic != _SEEKABLE_MAGIC:
            raise ValueError(
                "The file has no seek table; it is cut off or not in the seekable format."
            )
        entry = struct.Struct(_ENTRY_FORMAT + ("I" if flags & _CHECKSUM_FLAG else ""))
        stream.seek(-footer_size - num_frames * entry.size, 2)
        self._starts = [
            0,
            *accumulate(
                sizes[0]
                for sizes in entry.iter_unpack(stream.read(num_frames * entry.size))
            ),
        ]

    def __len__(self) -> int:
        return len(self._starts) - 1

    def read(self, frame_index: int) -> bytes:
        """Decompress one frame and verify its checksum."""
        self._stream.seek(self._starts[frame_index])
        return zstandard.decompress(
            self._stream.read(self._starts[frame_index + 1] - self._starts[frame_index])
        )
