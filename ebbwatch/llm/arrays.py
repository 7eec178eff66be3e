"""NumPy and Arrow helpers for the work inside a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A task works on about this much text at a time, whatever the size of the batches that it is sent.
SLICE_BYTES = 2 * 2**20


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Consecutive rows with at most ``max_bytes`` of text. A longer text has a slice to itself."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    ends, max_bytes + (ends[start - 1] if start else 0), "right"
                )
            ),
        )
        yield slice(start, stop)
        start = stop


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """The texts as bytes. Null is empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it."""
    starts = np.ones(len(columns[0]), bool)
    starts[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return starts


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each of consecutive stretches starts, and where the last ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``range(start, start + count)`` for each pair, one after another."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The bytes of ``values`` as a binary column, cut at the given rows."""
    values = np.ascontiguousarray(values)
    ends = (offsets * (values.nbytes // max(len(values), 1))).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, pa.py_buffer(ends), pa.py_buffer(values)]
    )


def unpack(column: pa.Array, dtype) -> np.ndarray:
    """All values in a binary column that ``pack`` made."""
    column = column.cast(pa.large_binary())
    ends = np.frombuffer(column.buffers()[1], np.int64)[
        [column.offset, column.offset + len(column)]
    ]
    return np.frombuffer(column.buffers()[2] or b"", np.uint8)[ends[0] : ends[1]].view(
        dtype
    )
