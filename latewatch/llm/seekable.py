"""Read and write token files in the Zstandard seekable format, with one frame per document.

The frames are followed by a skippable frame of document ids and then the seek table, which stores each frame's
compressed size, decompressed size and checksum. Any Zstandard tool can decompress a file to its raw token ids.
"""

from __future__ import annotations

import struct
from array import array
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from latewatch.llm.arrays import lengths_to_offsets

# Seekable format constants, plus the skippable-frame magic number used here for document ids.
SEEK_TABLE_MAGIC = 0x184D2A5E
FOOTER_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80
DOC_IDS_MAGIC = 0x184D2A50
SKIPPABLE_HEADER = struct.Struct("<II")
ENTRY = struct.Struct("<III")
FOOTER = struct.Struct("<IBI")


class CorruptTokenFile(OSError):
    """Raised when a token file is truncated or contains a corrupt frame."""


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def _pack_skippable_frame(magic: int, content: bytes) -> bytes:
    return SKIPPABLE_HEADER.pack(magic, len(content)) + content


def write(
    stream: pa.NativeFile, documents: Iterable[tuple[int, bytes]], level: int
) -> tuple[np.ndarray, int]:
    """Write (id, content) pairs to a single file. Return the ids and the total uncompressed size."""
    compressor = zstandard.ZstdCompressor(level=level)
    doc_ids = array("q")
    seek_table = bytearray()
    total_bytes = 0
    for doc_id, content in documents:
        frame = compressor.compress(content)
        stream.write(frame)
        seek_table += ENTRY.pack(len(frame), len(content), _checksum(content))
        doc_ids.append(doc_id)
        total_bytes += len(content)
    id_array = np.asarray(doc_ids, "<i8")
    id_frame = _pack_skippable_frame(
        DOC_IDS_MAGIC,
        zstandard.ZstdCompressor(write_checksum=True).compress(id_array.tobytes()),
    )
    seek_table += ENTRY.pack(len(id_frame), 0, _checksum(b"")) + FOOTER.pack(
        len(id_array) + 1, HAS_CHECKSUMS, FOOTER_MAGIC
    )
    stream.write(id_frame + _pack_skippable_frame(SEEK_TABLE_MAGIC, seek_table))
    return id_array, total_bytes


class SeekableReader:
    """Random-access reader that loads the seek table and document ids once, then reads frames on demand."""

    def __init__(self, file: pa.NativeFile):
        self.file = file
        self.decompressor = zstandard.ZstdDecompressor()
        table_end = file.size() - FOOTER.size
        n_frames, _, magic = (
            FOOTER.unpack(file.read_at(FOOTER.size, table_end))
            if table_end > 0
            else (0, 0, 0)
        )
        if magic != FOOTER_MAGIC or not 0 < n_frames * ENTRY.size <= table_end:
            raise CorruptTokenFile("the file does not end in a seek table")
        seek_table = file.read_at(
            n_frames * ENTRY.size, table_end - n_frames * ENTRY.size
        )
        compressed_sizes, content_sizes, self.checksums = (
            np.frombuffer(seek_table, "<u4").reshape(-1, 3).T
        )
        self.frame_bounds = lengths_to_offsets(compressed_sizes)
        self.content_bounds = lengths_to_offsets(content_sizes)
        if self.frame_bounds[-1] + SKIPPABLE_HEADER.size + len(seek_table) != table_end:
            raise CorruptTokenFile("the seek table does not match the size of the file")
        self.doc_ids = np.frombuffer(
            self._decompress(n_frames - 1, skip=SKIPPABLE_HEADER.size), "<i8"
        )

    def read(self, frame: int) -> bytes:
        """Return the content of document `doc_ids[frame]` after verifying its size and checksum."""
        content = self._decompress(frame)
        expected_size = self.content_bounds[frame + 1] - self.content_bounds[frame]
        if len(content) != expected_size or _checksum(content) != self.checksums[frame]:
            raise CorruptTokenFile(f"frame {frame} fails its checksum")
        return content

    def _decompress(self, frame: int, skip: int = 0) -> bytes:
        start = int(self.frame_bounds[frame]) + skip
        stop = int(self.frame_bounds[frame + 1])
        try:
            return self.decompressor.decompress(self.file.read_at(stop - start, start))
        except zstandard.ZstdError as error:
            raise CorruptTokenFile(f"frame {frame} can't be decompressed") from error
