"""Near-duplicate embedding detection using binary codes, with exact verification of candidate pairs.

Identical vectors are deduplicated before the search. Codes that match on an LSH band share a bucket, where confidence
bounds prune nearly all pairs. Full vectors are fetched and compared only for the remaining candidates. Each pair is
assigned to its first matching band so it is counted once, and tasks return counts and spanning edges instead of pairs.
Large tables need many bands, so they are processed a few at a time, each pass cleaning up its shuffle before the next.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.errors import InputError
from ebbwatch.functions.literals import typed_literal
from ebbwatch.llm.arrays import pack, unpack
from ebbwatch.llm.components import min_value_by_component, find_local_roots
from ebbwatch.llm.rotated_codes import POOL_WORDS, RotatedCodes, choose_bands
from ebbwatch.llm.tasks import Batches, map_partitions, materialize_and_clean_shuffle
from ebbwatch.llm.tiles import assign_tiles, map_tiles
from ebbwatch.operators.joins import lookup_join
from ebbwatch.runtime import materialize

BUCKET_ROWS = 512
STRIP_ROWS = 1024
BANDS_PER_PASS = 24
VALUES_PER_STEP = 2**20

_BUCKET = ["dimension", "band", "key"]
_CODED = "node long, dimension int, code binary, factors binary"
_SUSPECTS = f"{_CODED}, band int, key long, tile long, left boolean, right boolean"


def _is_valid_vector(vector: Column) -> Column:
    all_finite = F.forall(
        vector, lambda value: (F.abs(value) < float("inf")).eqNullSafe(True)
    )
    return all_finite & F.exists(vector, lambda value: value != 0)


def _hash_vector(vector: Column) -> Column:
    return F.struct(
        F.xxhash64(vector).alias("first"),
        F.xxhash64(F.size(vector), vector).alias("second"),
    )


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Stack equal-length vectors into a float64 matrix, scaling each by a power of two so its norm cannot overflow."""
    values = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def _cosine_similarities(
    vectors: np.ndarray, one: np.ndarray, other: np.ndarray
) -> np.ndarray:
    squared_norms = np.vecdot(vectors, vectors)
    step = max(1, VALUES_PER_STEP // vectors.shape[1])
    dots = [
        np.vecdot(vectors[one[i : i + step]], vectors[other[i : i + step]])
        for i in range(0, len(one), step)
    ]
    return np.concatenate([[], *dots]) / np.sqrt(
        squared_norms[one] * squared_norms[other]
    )


@dataclass(frozen=True)
class _SimilaritySearch:
    threshold: float
    confidence: float
    bands: np.ndarray
    seed: int

    def encode(self, batches: Batches) -> Iterator[dict]:
        for batch in batches:
            lengths = pc.list_value_length(batch["embedding"])
            for dimension in pc.unique(lengths):
                rows = batch.filter(pc.equal(lengths, dimension))
                vectors = _matrix(rows["embedding"])
                offsets = np.arange(len(rows) + 1)
                codes = RotatedCodes.of(
                    vectors / np.linalg.norm(vectors, axis=1, keepdims=True), self.seed
                )
                yield {
                    "node": rows["node"],
                    "dimension": pa.repeat(dimension, len(rows)),
                    "code": pack(np.packbits(codes.bits, axis=2), offsets),
                    "factors": pack(codes.factors, offsets),
                    "pool": pa.ListArray.from_arrays(
                        offsets * POOL_WORDS, codes.pool().ravel()
                    ),
                }

    def _undecided(self, tile: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the tile's candidate pairs: those the codes cannot prune and that match on no earlier band."""
        bits = np.unpackbits(unpack(tile["code"], np.uint8)).reshape(len(tile), 2, -1)
        codes = RotatedCodes(
            bits,
            unpack(tile["factors"], np.float32).reshape(-1, 2),
            tile["dimension"][0].as_py(),
            self.seed,
        )
        left, right = (
            tile[side].to_numpy(zero_copy_only=False) for side in ("left", "right")
        )
        one, other = codes.undecided(
            np.flatnonzero(left), np.flatnonzero(right), self.threshold, self.confidence
        )
        is_canonical = (one < other) | ~right[one]
        one = one[is_canonical]
        other = other[is_canonical]
        pool = codes.pool()
        for mask in self.bands[: tile["band"][0].as_py()]:
            if not len(one):
                break
            band_differs = ((pool[one] ^ pool[other]) & mask).any(axis=1)
            one = one[band_differs]
            other = other[band_differs]
        return one, other

    def screen(self, rows: pa.RecordBatch, offsets: np.ndarray) -> Iterator[dict]:
        """Yield the rows that belong to at least one candidate pair."""
        is_candidate = np.zeros(len(rows), bool)
        for start, stop in pairwise(offsets):
            is_candidate[start + np.concatenate(self._undecided(rows[start:stop]))] = (
                True
            )
        yield dict(zip(rows.column_names, rows.filter(is_candidate).columns))

    def verify(self, rows: pa.RecordBatch, offsets: np.ndarray) -> Iterator[dict]:
        """Verify candidates by exact cosine similarity and yield each matched row's match count and tile-local root."""
        n_links = np.zeros(len(rows), np.int64)
        roots = np.arange(len(rows))
        copies = rows["copies"].to_numpy()
        for start, stop in pairwise(offsets):
            one, other = self._undecided(rows[start:stop])
            matched = (
                _cosine_similarities(_matrix(rows["embedding"][start:stop]), one, other)
                >= self.threshold
            )
            one, other = one[matched], other[matched]
            np.add.at(
                n_links,
                start + np.concatenate([one, other]),
                copies[start + np.concatenate([other, one])],
            )
            roots[start:stop] = start + find_local_roots(stop - start, one, other)
        nodes = rows["node"].to_numpy()
        matched = n_links > 0
        yield {
            "node": nodes[matched],
            "root": nodes[roots[matched]],
            "n_links": n_links[matched],
        }


def _find_candidate_tiles(
    coded: DataFrame, search: _SimilaritySearch, bands: Sequence[int]
) -> DataFrame:
    """Materialize the tiles for the given bands, keeping only rows that belong to a candidate pair."""
    masks = [{"band": band, "mask": search.bands[band].tolist()} for band in bands]
    bucket_key = F.xxhash64(
        *[
            F.col("pool")[word].bitwiseAND(F.col("mask")[word])
            for word in range(POOL_WORDS)
        ]
    )
    banded = coded.select(
        "*", F.inline(typed_literal(masks, "array<struct<band int, mask array<long>>>"))
    )
    tiled = assign_tiles(
        banded.withColumn("key", bucket_key).drop("pool", "mask"),
        _BUCKET,
        "node",
        STRIP_ROWS,
    )
    return materialize_and_clean_shuffle(
        map_tiles(tiled, _BUCKET, search.screen, _SUSPECTS)
    )


def find_similar_embeddings(
    vectors: DataFrame,
    threshold: float = 0.95,
    miss_rate: float = 1e-5,
    confidence: float = 5.0,
    seed: int = 42,
) -> DataFrame:
    """Cluster rows by ``embedding``, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row.

    Two rows match if their double-precision cosine similarity is at least ``threshold``. There are no false positives.
    A pair exactly at the threshold is missed by the bands with probability ``miss_rate``, or if its estimate is off by
    ``confidence`` standard deviations; more similar pairs are missed far less often. ``n_links`` counts a row's
    matches, ``component_id`` is the smallest id in its connected component, and rows with that id are ``kept``.

    Vectors that are null, empty or all zeros, or contain a null or non-finite value, match nothing, and vectors of
    different dimensions never match. Duplicate rows are all returned and match each other. ``component_id`` is null
    only if the component has no non-null id. Empty input gives an empty result. Other columns are ignored, regardless
    of name.
    """
    if not 0 < threshold <= 1:
        raise InputError("the threshold must be above 0 and at most 1")
    embedding = F.col("embedding")
    nodes = materialize(
        vectors.filter(_is_valid_vector(embedding))
        .groupBy("embedding")
        .agg(F.min("vec_id").alias("value"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    search = _SimilaritySearch(
        threshold,
        confidence,
        choose_bands(nodes.count(), BUCKET_ROWS, threshold, miss_rate, seed),
        seed,
    )
    coded = map_partitions(
        nodes.select("node", "embedding"), search.encode, f"{_CODED}, pool array<long>"
    )
    passes = map(
        partial(_find_candidate_tiles, materialize(coded), search),
        batched(range(len(search.bands)), BANDS_PER_PASS),
    )
    candidates = reduce(lambda acc, df: acc.union(df), passes)
    candidate_vectors = candidates.join(nodes.drop("value").hint("merge"), "node")
    edges = materialize(
        map_tiles(
            candidate_vectors,
            _BUCKET,
            search.verify,
            "node long, root long, n_links long",
        )
    )

    components = min_value_by_component(
        nodes.select("node", "value"),
        edges.filter("node != root").select("node", "root"),
    )
    matched_nodes = (
        edges.groupBy("node")
        .agg(F.sum("n_links").alias("n_links"))
        .join(components, "node")
    )
    assignments = (
        nodes.select("node", "value", "copies", _hash_vector(embedding).alias("digest"))
        .join(matched_nodes, "node", "left")
        .select(
            "digest",
            (F.col("copies") - 1 + F.coalesce("n_links", F.lit(0))).alias("n_links"),
            F.coalesce("smallest", "value").alias("component_id"),
        )
    )
    digests = vectors.select(
        "vec_id",
        F.when(_is_valid_vector(embedding), _hash_vector(embedding)).alias("digest"),
    )
    component_id = F.coalesce("component_id", "vec_id")
    return lookup_join(
        digests, assignments.filter("n_links > 0"), ["digest"], "left"
    ).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )
