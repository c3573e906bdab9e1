"""Reader and writer for the seekable zstandard format, whose files any zstandard tool can also decompress in full.

A file is a sequence of independent frames followed by a skippable frame containing the seek table. The table lists
each frame's compressed size, uncompressed size and checksum, and ends in a footer that locates it from the file's end.
"""

import struct
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

from tallyloom.llm.batches import sizes_to_offsets

# Magic numbers and checksum flag from the format specification.
_SKIPPABLE_FRAME = 0x184D2A5E
_SEEKABLE_FILE = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_HEADER, _ENTRY, _FOOTER = "<II", "<III", "<IBI"


class CorruptFileError(OSError):
    """Raised when a seek table or frame is corrupt or truncated."""


class FrameWriter:
    """Compresses its input in frames of ``frame_bytes`` and appends the seek table on ``finish``."""

    def __init__(self, file: BinaryIO, frame_bytes: int, level: int):
        self._file, self._frame_bytes = file, frame_bytes
        self._compressor = zstandard.ZstdCompressor(level)
        self._waiting, self._entries = bytearray(), []

    def write(self, data: bytes) -> None:
        self._waiting += data
        while len(self._waiting) >= self._frame_bytes:
            self._write_frame()

    def finish(self) -> None:
        if self._waiting:
            self._write_frame()
        seek_table = b"".join(self._entries) + struct.pack(
            _FOOTER, len(self._entries), _HAS_CHECKSUMS, _SEEKABLE_FILE
        )
        self._file.write(
            struct.pack(_HEADER, _SKIPPABLE_FRAME, len(seek_table)) + seek_table
        )

    def _write_frame(self) -> None:
        uncompressed = self._waiting[: self._frame_bytes]
        del self._waiting[: self._frame_bytes]
        frame = self._compressor.compress(uncompressed)
        self._file.write(frame)
        self._entries.append(
            struct.pack(_ENTRY, len(frame), len(uncompressed), _checksum(uncompressed))
        )


class FrameReader:
    """Reads ranges of uncompressed bytes, fetching only the required frames and verifying their checksums."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        self._latest = (None, b"")
        footer_offset = file.seek(0, 2) - struct.calcsize(_FOOTER)
        num_frames, flags, magic = struct.unpack(
            _FOOTER, self._fetch(footer_offset, struct.calcsize(_FOOTER))
        )
        if (flags, magic) != (_HAS_CHECKSUMS, _SEEKABLE_FILE):
            raise CorruptFileError(
                "The file does not end in a seek table with checksums."
            )
        table_size = num_frames * struct.calcsize(_ENTRY)
        self._table = np.frombuffer(
            self._fetch(footer_offset - table_size, table_size), "<u4"
        ).reshape(num_frames, 3)
        self._file_bounds, self._plain_bounds = sizes_to_offsets(
            self._table[:, 0]
        ), sizes_to_offsets(self._table[:, 1])

    def read(self, start: int, size: int) -> bytes:
        if start + size > self._plain_bounds[-1]:
            raise CorruptFileError("The file ends before the requested range.")
        chunks = []
        frame_idx = int(self._plain_bounds.searchsorted(start, "right")) - 1
        offset_in_frame = start - int(self._plain_bounds[frame_idx])
        while size > 0:
            chunks.append(
                self._frame(frame_idx)[offset_in_frame : offset_in_frame + size]
            )
            frame_idx = frame_idx + 1
            offset_in_frame = 0
            size = size - len(chunks[-1])
        return b"".join(chunks)

    def _frame(self, frame_idx: int) -> bytes:
        if self._latest[0] != frame_idx:
            compressed_size, uncompressed_size, checksum = self._table[
                frame_idx
            ].tolist()
            try:
                uncompressed = self._decompressor.decompress(
                    self._fetch(int(self._file_bounds[frame_idx]), compressed_size)
                )
            except zstandard.ZstdError as error:
                raise CorruptFileError(
                    f"Frame {frame_idx} cannot be decompressed."
                ) from error
            if (len(uncompressed), _checksum(uncompressed)) != (
                uncompressed_size,
                checksum,
            ):
                raise CorruptFileError(f"Frame {frame_idx} fails its checksum.")
            self._latest = frame_idx, uncompressed
        return self._latest[1]

    def _fetch(self, start: int, size: int) -> bytes:
        if start < 0:
            raise CorruptFileError("The file is too short for its seek table.")
        self._file.seek(start)
        return self._file.read(size)


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF
