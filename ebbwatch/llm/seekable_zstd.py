"""Reader and writer for the Zstandard seekable format: independent frames, then a seek table in a skippable frame.

Any Zstandard tool can read the file sequentially. The seek table also allows random access to individual frames.
"""

from __future__ import annotations

import struct
from itertools import accumulate

import pyarrow as pa
import zstandard

from ebbwatch.errors import InputError

# Magic numbers and binary layouts defined by the format.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
_HEADER = struct.Struct("<II")
_ENTRY = struct.Struct("<II")
_FOOTER = struct.Struct("<IBI")
_HAS_CHECKSUMS, _CHECKSUM_BYTES = 0x80, 4


class SeekableWriter:
    """Buffers records into frames of about ``frame_bytes``. Records are not split; a larger one gets its own frame."""

    def __init__(self, stream: pa.NativeFile, frame_bytes: int):
        self.stream = stream
        self.frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(write_checksum=True)
        self._pending, self._sizes = bytearray(), []

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset within the decompressed frame."""
        if len(self._pending) + len(record) > self.frame_bytes:
            self._end_frame()
        self._pending += record
        return len(self._sizes), len(self._pending) - len(record)

    def _end_frame(self) -> None:
        if self._pending:
            self._sizes.append(
                (
                    self.stream.write(self._compressor.compress(self._pending)),
                    len(self._pending),
                )
            )
            self._pending = bytearray()

    def finish(self) -> None:
        self._end_frame()
        seek_table = b"".join(_ENTRY.pack(*sizes) for sizes in self._sizes)
        seek_table += _FOOTER.pack(len(self._sizes), 0, SEEKABLE_MAGIC)
        self.stream.write(_HEADER.pack(SKIPPABLE_MAGIC, len(seek_table)) + seek_table)


class SeekableReader:
    def __init__(self, file: pa.NativeFile):
        self.file, file_size = file, file.size()
        if file_size < _HEADER.size + _FOOTER.size:
            raise InputError("the file is too short to have a seek table")
        self.n_frames, flags, magic = _FOOTER.unpack(
            file.read_at(_FOOTER.size, file_size - _FOOTER.size)
        )
        entry_bytes = _ENTRY.size + (_CHECKSUM_BYTES if flags & _HAS_CHECKSUMS else 0)
        table_start = file_size - _FOOTER.size - self.n_frames * entry_bytes
        if magic != SEEKABLE_MAGIC or table_start < _HEADER.size:
            raise InputError("the file does not end in a seek table")
        seek_table = file.read_at(self.n_frames * entry_bytes, table_start)
        self._sizes = [
            _ENTRY.unpack_from(seek_table, offset)
            for offset in range(0, len(seek_table), entry_bytes)
        ]
        self._starts = list(
            accumulate(
                (compressed_size for compressed_size, _ in self._sizes), initial=0
            )
        )
        if self._starts[-1] != table_start - _HEADER.size:
            raise InputError("the seek table does not match the file's length")

    def frame(self, index: int) -> bytes:
        compressed_size, decompressed_size = self._sizes[index]
        try:
            return zstandard.decompress(
                self.file.read_at(compressed_size, self._starts[index]),
                decompressed_size,
            )
        except zstandard.ZstdError as error:
            raise InputError(f"frame {index} is damaged: {error}") from error
