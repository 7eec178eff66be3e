"""Exact Hamming-distance search over 64-bit fingerprints, using the generalised pigeonhole principle.

The bits are split into m parts. Each fingerprint assigns every part a search radius of at least -1, with the radii
summing to ``distance - m + 1``. Any fingerprint within ``distance`` is then within the radius in at least one part
(Qin et al., "GPH: Similarity Search in Hamming Space", 2018). Correlated bits are grouped together so that the parts
differ in selectivity, and radii are allocated per fingerprint to minimise the expected number of candidates.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial
from itertools import chain, combinations, pairwise
from math import ceil, comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ebbwatch.errors import InputError
from ebbwatch.llm.arrays import counts_to_offsets, concat_ranges
from ebbwatch.llm.components import find_local_roots
from ebbwatch.llm.tasks import Batches, map_partitions, sum_batches
from ebbwatch.llm.tiles import assign_tiles, map_tiles

N_BITS = 64
HISTOGRAM_BITS = 16
STRIP_ROWS = 4096
PAIRS_PER_STEP = 2**20

# Shuffling one probe costs about as much as verifying this many candidates.
PROBE_COST = 64


def unpack_bits(values: np.ndarray) -> np.ndarray:
    """Unpack each value into a row of 64 bits, least significant first."""
    return np.unpackbits(
        values.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, N_BITS)


def _project_bits(bits: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return bits[:, positions] @ (1 << np.arange(len(positions), dtype=np.int64))


def _hamming_ball_size(n_bits: int, radius: int) -> int:
    return sum(comb(n_bits, n_flips) for n_flips in range(radius + 1))


@cache
def _flip_masks(n_bits: int, radius: int) -> np.ndarray:
    bit_subsets = (
        subset
        for n_flips in range(1, radius + 1)
        for subset in combinations(range(n_bits), n_flips)
    )
    return np.array(
        [sum(1 << bit for bit in subset) for subset in bit_subsets], np.int64
    )


def choose_part_count(n_fingerprints: int, distance: int) -> int:
    """Return the part count with the lowest estimated cost.

    Fewer, wider parts need more probes but keep buckets small on a large corpus.
    """

    def estimate_cost(n_parts: int) -> float:
        width = N_BITS // n_parts
        n_probes = sum(
            _hamming_ball_size(width, (distance + 1 + part) // n_parts - 1)
            for part in range(n_parts)
        )
        return n_probes * (PROBE_COST + n_fingerprints / 2**width)

    return min(range(2, max(2, distance + 1) + 1), key=estimate_cost)


def group_correlated_bits(cooccurrence: np.ndarray, n_parts: int) -> list[np.ndarray]:
    """Group bits into parts of near-equal width by greedily adding the most correlated unassigned bit.

    ``cooccurrence[i, j]`` is the fraction of fingerprints in which both bits are set.
    """
    mean = np.diag(cooccurrence)
    std = np.sqrt(np.maximum(mean * (1 - mean), 1e-12))
    correlation = np.abs(cooccurrence - np.outer(mean, mean)) / np.outer(std, std)
    np.fill_diagonal(correlation, 0)
    unassigned, parts = list(range(N_BITS)), []
    for remaining_parts in range(n_parts, 0, -1):
        part = []
        for _ in range(len(unassigned) // remaining_parts):
            part.append(
                unassigned.pop(
                    int(
                        correlation[np.ix_(unassigned, part or unassigned)]
                        .sum(axis=1)
                        .argmax()
                    )
                )
            )
        parts.append(np.array(part))
    return parts


def allocate_radii(costs: np.ndarray) -> np.ndarray:
    """Find the minimum-cost radii by dynamic programming, given ``costs[part, row, radius + 1]`` for each choice."""
    n_parts, n_rows, n_budgets = costs.shape
    min_costs, choices = costs[0], [
        np.broadcast_to(np.arange(n_budgets), (n_rows, n_budgets))
    ]
    for part_costs in costs[1:]:
        options = [
            part_costs[:, : budget + 1] + min_costs[:, budget::-1]
            for budget in range(n_budgets)
        ]
        min_costs = np.stack([option.min(axis=1) for option in options], axis=1)
        choices.append(np.stack([option.argmin(axis=1) for option in options], axis=1))
    allocation, budget = np.empty((n_parts, n_rows), int), np.full(
        n_rows, n_budgets - 1
    )
    for part in reversed(range(n_parts)):
        allocation[part] = choices[part][np.arange(n_rows), budget]
        budget -= allocation[part]
    return allocation - 1


def _split_part(part: np.ndarray) -> list[np.ndarray]:
    """Split a wide part into histogram-sized sections, which the cost estimates assume are independent."""
    return np.array_split(part, ceil(len(part) / HISTOGRAM_BITS))


def _shares_by_distance(histogram: np.ndarray, distance: int) -> np.ndarray:
    """Return, for each section value, the fraction of fingerprints at each Hamming distance from 0 to ``distance``."""
    shares = np.zeros((len(histogram), distance + 1), np.float32)
    values = np.arange(len(histogram))
    shares[:, 0] = histogram / max(histogram.sum(), 1)
    for bit in range(len(histogram).bit_length() - 1):
        shares[:, 1:] += shares[values ^ (1 << bit), :-1]
    return shares


@dataclass(frozen=True)
class ProbePlan:
    """The bit partitioning and its histograms. Takes a few megabytes regardless of the number of fingerprints."""

    distance: int
    n_fingerprints: int
    parts: list[np.ndarray]
    shares: list[list[np.ndarray]]

    @classmethod
    def fit(cls, nodes: DataFrame, distance: int, n_parts: int | None) -> ProbePlan:
        def count_bit_pairs(batch: pa.RecordBatch) -> np.ndarray:
            bits = unpack_bits(batch["node"].to_numpy()).astype(np.float64)
            return bits.T @ bits

        def build_histograms(batch: pa.RecordBatch) -> np.ndarray:
            bits = unpack_bits(batch["node"].to_numpy())
            return np.concatenate(
                [
                    np.bincount(
                        _project_bits(bits, positions), minlength=2 ** len(positions)
                    )
                    for positions in sections
                ]
            )

        n_fingerprints = nodes.count()
        cooccurrence = sum_batches(nodes, count_bit_pairs, (N_BITS, N_BITS)) / max(
            n_fingerprints, 1
        )
        parts = group_correlated_bits(
            cooccurrence, n_parts or choose_part_count(n_fingerprints, distance)
        )
        sections = [section for part in parts for section in _split_part(part)]
        offsets = counts_to_offsets([2 ** len(section) for section in sections])
        histograms = iter(
            np.split(
                sum_batches(nodes, build_histograms, (offsets[-1],)), offsets[1:-1]
            )
        )
        shares = [
            [_shares_by_distance(next(histograms), distance) for _ in _split_part(part)]
            for part in parts
        ]
        return cls(distance, n_fingerprints, parts, shares)

    def costs(self, bits: np.ndarray) -> np.ndarray:
        """Estimate the candidate count plus probe cost, indexed by ``[part, row, radius + 1]``."""
        radii = range(self.distance + 1)
        costs = np.zeros((len(self.parts), len(bits), len(radii) + 1))
        for part_index, part in enumerate(self.parts):
            joint, *marginals = [
                shares[_project_bits(bits, section)]
                for section, shares in zip(_split_part(part), self.shares[part_index])
            ]
            for marginal in marginals:
                joint = np.stack(
                    [
                        (joint[:, : r + 1] * marginal[:, r::-1]).sum(axis=1)
                        for r in radii
                    ],
                    axis=1,
                )
            n_probes = np.array(
                [_hamming_ball_size(len(part), radius) for radius in radii]
            )
            costs[part_index, :, 1:] = (
                self.n_fingerprints * joint.cumsum(axis=1) + PROBE_COST * n_probes
            )
        return costs

    def entries(self, nodes: np.ndarray) -> Iterator[dict]:
        """Yield, per fingerprint and part, an index entry for its own key and probes for the keys within its radius."""

        def build_batch(
            part: int, keys: np.ndarray, fingerprints: np.ndarray, indexed: bool, probes
        ) -> dict:
            values = {"part": part, "indexed": indexed, "probes": probes}
            return {"key": keys, "node": fingerprints} | {
                name: np.full(len(keys), value) for name, value in values.items()
            }

        bits = unpack_bits(nodes)
        for part_index, (part, radii) in enumerate(
            zip(self.parts, allocate_radii(self.costs(bits)))
        ):
            keys = _project_bits(bits, part)
            yield build_batch(part_index, keys, nodes, True, radii >= 0)
            for radius in np.unique(radii[radii > 0]).tolist():
                masks = _flip_masks(len(part), radius)
                probe_rows = np.flatnonzero(radii == radius)
                for chunk in np.array_split(
                    probe_rows, ceil(len(probe_rows) * len(masks) / PAIRS_PER_STEP)
                ):
                    yield build_batch(
                        part_index,
                        (keys[chunk, None] ^ masks).ravel(),
                        nodes[chunk].repeat(len(masks)),
                        False,
                        True,
                    )


def _candidate_pairs(
    probes: np.ndarray, indexed: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches pairing each row flagged in ``probes`` with every row flagged in ``indexed`` in the same tile."""
    probes = np.flatnonzero(probes)
    indexed = np.flatnonzero(indexed)
    tiles = np.searchsorted(offsets, probes, "right") - 1
    bounds = np.searchsorted(indexed, offsets)
    tile_starts = bounds[tiles]
    counts = np.diff(bounds)[tiles]
    batch_starts = np.searchsorted(
        np.cumsum(counts), np.arange(0, counts.sum(), PAIRS_PER_STEP)
    )
    for start, stop in pairwise([*batch_starts, len(probes)]):
        yield probes[start:stop].repeat(counts[start:stop]), indexed[
            concat_ranges(tile_starts[start:stop], counts[start:stop])
        ]


def _verify_candidates(
    distance: int, rows: pa.RecordBatch, offsets: np.ndarray
) -> Iterator[dict]:
    """Filter candidate pairs by Hamming distance and yield only the edges needed to preserve connectivity."""
    flags = {
        name: rows[name].to_numpy(zero_copy_only=False)
        for name in ("probes", "indexed", "left", "right")
    }
    nodes = rows["node"].to_numpy()
    roots = np.arange(len(rows))
    # Probing within a bucket is asymmetric, so compare distinct strips in both directions and a strip with itself once.
    forward_pairs = _candidate_pairs(
        flags["probes"] & flags["left"], flags["indexed"] & flags["right"], offsets
    )
    reverse_pairs = _candidate_pairs(
        flags["probes"] & ~flags["left"], flags["indexed"] & ~flags["right"], offsets
    )
    for src, dst in chain(forward_pairs, reverse_pairs):
        is_match = (
            np.bitwise_count((nodes[src] ^ nodes[dst]).view(np.uint64)) <= distance
        )
        roots = find_local_roots(len(rows), roots[src[is_match]], roots[dst[is_match]])[
            roots
        ]
    is_non_root = nodes != nodes[roots]
    yield {"node": nodes[is_non_root], "root": nodes[roots[is_non_root]]}


def find_hamming_edges(
    nodes: DataFrame, distance: int, n_parts: int | None = None
) -> DataFrame:
    """Return edges with the same connected components as the graph of all node pairs within ``distance``.

    ``nodes`` must be a materialised table of distinct ``node`` values. ``n_parts`` affects performance only, not the
    result, and by default is chosen from the number of fingerprints.
    """
    if not 0 <= distance < N_BITS or not 2 <= (n_parts or 2) <= N_BITS:
        raise InputError(
            f"the distance must be from 0 to {N_BITS - 1}, and the parts from 2 to {N_BITS} in number"
        )
    nodes = nodes.select("node")
    plan_bc = nodes.sparkSession.sparkContext.broadcast(
        ProbePlan.fit(nodes, distance, n_parts)
    )

    def generate_entries(batches: Batches) -> Iterator[dict]:
        for batch in batches:
            yield from plan_bc.value.entries(batch["node"].to_numpy())

    entries = map_partitions(
        nodes,
        generate_entries,
        "part int, key long, node long, indexed boolean, probes boolean",
    )
    tiled_entries = assign_tiles(entries, ["part", "key"], "node", STRIP_ROWS)
    return map_tiles(
        tiled_entries,
        ["part", "key"],
        partial(_verify_candidates, distance),
        "node long, root long",
    )
