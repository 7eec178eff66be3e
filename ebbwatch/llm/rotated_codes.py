"""Binary quantization of unit vectors, with unbiased inner product estimates.

Each vector is randomly rotated and stored as sign bits plus a correction factor: the inner product of the vector with
its own code. The code divided by that factor equals the vector plus an orthogonal error with a uniformly random
direction (Gao and Long, "RaBitQ", 2024). Every vector is encoded under two independent rotations, and an estimate pairs
one vector's first code with the other's second. The two errors are then independent, so the estimate is unbiased even
though both sides are quantized, and its variance can be derived from the correction factors.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache
from math import acos, ceil, comb, log2, pi

import numpy as np

from ebbwatch.errors import InputError

MIN_CODE_BITS = 128
MIN_BAND_BITS, MAX_BAND_BITS = 4, 48
MAX_BANDS = 4096

# LSH bands sample only from the bits present in every code, regardless of vector dimension.
_BAND_POOL_BITS = 2 * MIN_CODE_BITS
POOL_WORDS = _BAND_POOL_BITS // 64


def code_bits(dimension: int) -> int:
    """Return the code length in bits. Short vectors are zero-padded because longer codes give better estimates."""
    return max(MIN_CODE_BITS, 8 * ceil(dimension / 8))


@lru_cache(maxsize=4)
def rotations(dimension: int, seed: int) -> np.ndarray:
    """Return two uniformly random orthonormal transforms from ``dimension`` to ``code_bits`` coordinates."""
    q, r = np.linalg.qr(
        np.random.default_rng(seed).standard_normal(
            (2, code_bits(dimension), dimension)
        )
    )
    return (q * np.sign(np.diagonal(r, axis1=1, axis2=2))[:, None, :]).astype(
        np.float32
    )


@dataclass(frozen=True)
class RotatedCodes:
    """Quantized vectors of equal dimension, as ``bits[row, rotation, coordinate]`` and ``factors[row, rotation]``."""

    bits: np.ndarray
    factors: np.ndarray
    dimension: int
    seed: int

    @classmethod
    def of(cls, unit_vectors: np.ndarray, seed: int) -> RotatedCodes:
        rotated = (unit_vectors @ rotations(unit_vectors.shape[1], seed).mT).transpose(
            1, 0, 2
        )
        factors = np.abs(rotated).sum(axis=2) / np.sqrt(rotated.shape[2])
        return cls(
            (rotated > 0).astype(np.uint8),
            factors.astype(np.float32),
            unit_vectors.shape[1],
            seed,
        )

    def _restored(self, indices: np.ndarray) -> np.ndarray:
        """Return both unbiased reconstructions of each selected vector."""
        scaled_signs = (
            (2 * self.bits[indices].astype(np.float32) - 1)
            / self.factors[indices, :, None]
            / self.bits.shape[2] ** 0.5
        )
        return scaled_signs.transpose(1, 0, 2) @ rotations(self.dimension, self.seed)

    def estimates(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate the inner product of each left row with each right row."""
        return (
            np.hstack(self._restored(left))
            @ np.hstack(self._restored(right)[::-1]).T
            / 2
        )

    def deviations(
        self, left: np.ndarray, right: np.ndarray, cosine: float
    ) -> np.ndarray:
        """Return the standard deviation of each pair's estimate, assuming its true inner product is ``cosine``."""
        variances = (1 / self.factors**2 - 1) / (self.bits.shape[2] - 1)
        left_var = variances[left]
        right_var = variances[right, ::-1]
        return (
            np.sqrt(
                (
                    (left_var + right_var) * (1 - cosine**2)
                    + left_var * right_var * self.dimension
                ).sum(axis=1)
            )
            / 2
        )

    def undecided(
        self, left: np.ndarray, right: np.ndarray, threshold: float, z_score: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate pairs whose estimate is at most ``z_score`` standard deviations below the threshold."""
        max_variance = (1 / self.factors.min() ** 2 - 1) / (self.bits.shape[2] - 1)
        max_std = np.sqrt(
            max_variance * (1 - threshold**2) + max_variance**2 * self.dimension / 2
        )
        estimates = self.estimates(left, right)
        rows, columns = np.nonzero(estimates >= threshold - z_score * max_std)
        left_indices = left[rows]
        right_indices = right[columns]
        is_candidate = (
            estimates[rows, columns]
            + z_score * self.deviations(left_indices, right_indices, threshold)
            >= threshold
        )
        return left_indices[is_candidate], right_indices[is_candidate]

    def pool(self) -> np.ndarray:
        """Return the bits that LSH bands sample from, packed into ``POOL_WORDS`` integers per row."""
        return (
            np.packbits(self.bits[:, :, :MIN_CODE_BITS])
            .view(np.int64)
            .reshape(-1, POOL_WORDS)
        )


def choose_bands(
    n_vectors: int, bucket_rows: int, threshold: float, miss_rate: float, seed: int
) -> np.ndarray:
    """Return LSH band masks over the bit pool, sized for buckets of about ``bucket_rows`` vectors. Uses enough
    bands that a pair at the threshold collides in none of them with probability at most ``miss_rate``.
    """
    band_bits = min(
        max(MIN_BAND_BITS, ceil(log2(max(n_vectors, 1) / bucket_rows))), MAX_BAND_BITS
    )
    flip_prob = acos(threshold) / pi
    distances = range(_BAND_POOL_BITS + 1)
    distance_probs = np.array(
        [
            comb(_BAND_POOL_BITS, n)
            * flip_prob**n
            * (1 - flip_prob) ** (_BAND_POOL_BITS - n)
            for n in distances
        ]
    )
    band_miss_probs = np.array(
        [
            1 - comb(_BAND_POOL_BITS - n, band_bits) / comb(_BAND_POOL_BITS, band_bits)
            for n in distances
        ]
    )
    for n_bands in range(1, MAX_BANDS + 1):
        if distance_probs @ band_miss_probs**n_bands <= miss_rate:
            masks = np.random.default_rng(seed).permuted(
                np.tile(np.arange(_BAND_POOL_BITS) < band_bits, (n_bands, 1)), axis=1
            )
            return np.packbits(masks).view(np.int64).reshape(n_bands, POOL_WORDS)
    raise InputError(
        f"{MAX_BANDS} bands are too few for this threshold: raise it or the miss rate"
    )
