"""Vectorized word splitting and hashing for batches of texts, with words stored as offsets into a shared buffer."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from xxhash import xxh64_intdigest

from ebbwatch.llm.arrays import SLICE_BYTES, counts_to_offsets

# The five XXH64 primes, and the minimum input length that XXH64 processes in stripes.
_P1, _P2, _P3, _P4, _P5 = map(
    np.uint64,
    (
        0x9E3779B185EBCA87,
        0xC2B2AE3D27D4EB4F,
        0x165667B19E3779F9,
        0x85EBCA77C2B2AE63,
        0x27D4EB2F165667C5,
    ),
)
_STRIPE_BYTES = 32

# Keep each batch small enough to fit in the CPU cache.
_HASHES_PER_STEP = 2**14

_PADDING = b" " * 8
_WHITESPACE_PATTERN = re.compile(rb"\s")


def chunk_text(text: bytes) -> Iterator[bytes]:
    """Yield the text in chunks, splitting at ASCII whitespace if it is too long to process at once."""
    start = 0
    while start < len(text):
        whitespace_match = _WHITESPACE_PATTERN.search(text, start + SLICE_BYTES)
        stop = whitespace_match.end() if whitespace_match else len(text)
        yield text[start:stop]
        start = stop


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> (64 - bits)


def _short_xxh64(
    data: bytes, starts: np.ndarray, lengths: np.ndarray, seed: int
) -> np.ndarray:
    def read_uint(dtype: str, rows: np.ndarray, offset: np.ndarray | int) -> np.ndarray:
        unaligned_view = np.ndarray(len(data) - 7, dtype, data, strides=(1,))
        return unaligned_view[starts[rows] + offset].astype(np.uint64, copy=False)

    state = lengths.astype(np.uint64) + _P5 + np.uint64(seed)
    for offset in range(0, _STRIPE_BYTES - 8, 8):
        rows = np.flatnonzero(lengths >= offset + 8)
        state[rows] = (
            _rotate_left(
                state[rows]
                ^ _rotate_left(read_uint("<u8", rows, offset) * _P2, 31) * _P1,
                27,
            )
            * _P1
            + _P4
        )
    rows = np.flatnonzero(lengths & 4 > 0)
    state[rows] = (
        _rotate_left(state[rows] ^ read_uint("<u4", rows, lengths[rows] & ~7) * _P1, 23)
        * _P2
        + _P3
    )
    for byte_index in range(3):
        rows = np.flatnonzero(lengths & 3 > byte_index)
        state[rows] = (
            _rotate_left(
                state[rows]
                ^ read_uint("u1", rows, (lengths[rows] & ~3) + byte_index) * _P5,
                11,
            )
            * _P1
        )
    state = (state ^ state >> 33) * _P2
    state = (state ^ state >> 29) * _P3
    return state ^ state >> 32


def xxh64(data: bytes, starts: np.ndarray, stops: np.ndarray, seed: int) -> np.ndarray:
    """Compute the XXH64 hash of each span in a padded buffer.

    Short spans use vectorized arithmetic, which is much faster than one library call per span.
    """
    hashes = np.empty(len(starts), np.uint64)
    lengths = stops - starts
    for batch_start in range(0, len(starts), _HASHES_PER_STEP):
        batch = slice(batch_start, batch_start + _HASHES_PER_STEP)
        hashes[batch] = _short_xxh64(data, starts[batch], lengths[batch], seed)
    long_indices = np.flatnonzero(lengths >= _STRIPE_BYTES)
    hashes[long_indices] = [
        xxh64_intdigest(data[start:stop], seed)
        for start, stop in zip(
            starts[long_indices].tolist(), stops[long_indices].tolist()
        )
    ]
    return hashes


def extend_hash(prefix: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Compute an n-gram hash by combining the hash of its prefix with the hash of its last word."""
    mixed = (prefix ^ prefix >> 29) * _P1
    return (mixed ^ mixed >> 32) + word


def _is_word_byte(data: bytes) -> np.ndarray:
    codes = np.frombuffer(data, np.uint8)
    return (codes != ord(" ")) & ((codes < ord("\t")) | (codes > ord("\r")))


@dataclass(frozen=True)
class WordSpans:
    """Start and stop byte offsets of words delimited by ASCII whitespace, and the word count of each text."""

    data: bytes
    starts: np.ndarray
    stops: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes]) -> WordSpans:
        data = b" ".join([*texts, _PADDING])
        starts, stops = (
            np.flatnonzero(np.diff(_is_word_byte(data), prepend=False)).reshape(-1, 2).T
        )
        return cls(
            data,
            starts,
            stops,
            np.diff(
                np.searchsorted(
                    starts, counts_to_offsets([len(text) + 1 for text in texts])
                )
            ),
        )

    def hashes(self, seed: int = 0) -> np.ndarray:
        return xxh64(self.data, self.starts, self.stops, seed)

    def single_spaced(self) -> WordSpans:
        """Return a copy with whitespace normalized to exactly one space after each word."""
        codes = np.frombuffer(self.data, np.uint8).copy()
        keep_mask = _is_word_byte(self.data)
        codes[self.stops], keep_mask[self.stops] = ord(" "), True
        offsets = counts_to_offsets(self.stops - self.starts + 1)
        return WordSpans(
            codes[keep_mask].tobytes() + _PADDING,
            offsets[:-1],
            offsets[1:] - 1,
            self.counts,
        )
