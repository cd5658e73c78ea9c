"""Read and write the Zstandard seekable format: independent frames followed by a seek table.

The seek table is a skippable frame, so any Zstandard tool can decompress the whole file.
"""

import struct
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

# The format's magic numbers, checksum flag, and seek table header and footer layouts.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80
TABLE_HEADER, TABLE_FOOTER = "<II", "<IBI"


class FrameEntry(NamedTuple):
    """The seek table entry for one frame."""

    compressed_size: int
    size: int
    checksum: int


def write_frame(
    file: pa.NativeFile, content: bytes, compressor: zstandard.ZstdCompressor
) -> FrameEntry:
    """Append ``content`` as one compressed frame and return its seek table entry."""
    return FrameEntry(
        file.write(compressor.compress(content)), len(content), _checksum(content)
    )


def write_seek_table(file: pa.NativeFile, entries: list[FrameEntry]) -> None:
    """Finalize the file by appending its seek table."""
    footer = struct.pack(TABLE_FOOTER, len(entries), HAS_CHECKSUMS, SEEKABLE_MAGIC)
    table = np.array(entries, "<u4").tobytes() + footer
    file.write(struct.pack(TABLE_HEADER, SKIPPABLE_MAGIC, len(table)) + table)


class FrameReader:
    """Random-access frame reader for files that have a seek table with checksums."""

    def __init__(self, file: pa.NativeFile):
        footer_size = struct.calcsize(TABLE_FOOTER)
        footer_start = max(file.size() - footer_size, 0)
        footer = file.read_at(footer_size, footer_start).ljust(footer_size)
        n_frames, flags, magic = struct.unpack(TABLE_FOOTER, footer)
        if (flags, magic) != (HAS_CHECKSUMS, SEEKABLE_MAGIC):
            raise ValueError("The file does not end with a seek table.")
        table_size = 4 * len(FrameEntry._fields) * n_frames
        table = file.read_at(table_size, footer_start - table_size)
        self._file = file
        self._entries = np.frombuffer(table, "<u4").reshape(
            n_frames, len(FrameEntry._fields)
        )
        self._ends = np.cumsum(self._entries[:, 0], dtype=np.int64)

    def read(self, frame_idx: int) -> bytes:
        """Decompress the frame at ``frame_idx`` and verify its checksum against the seek table."""
        entry = FrameEntry(*self._entries[frame_idx].tolist())
        start = self._ends[frame_idx] - entry.compressed_size
        content = zstandard.decompress(
            self._file.read_at(entry.compressed_size, start), entry.size
        )
        if _checksum(content) != entry.checksum:
            raise ValueError(f"Frame {frame_idx} does not match its checksum.")
        return content


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
