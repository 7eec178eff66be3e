"""Skew-tolerant pairwise comparisons within buckets of any size.

An oversized bucket is hash-partitioned into shards, and each pair of shards forms a tile that can run in a separate
task. Every pair of rows in the bucket is compared in exactly one tile, and no tile is much larger than two shards.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.llm.arrays import is_run_start
from ebbwatch.llm.tasks import Batches, map_partitions, get_shuffle_partitions
from ebbwatch.operators.joins import lookup_join


def assign_tiles(
    df: DataFrame, bucket_cols: Sequence[str], id_col: str, rows_per_shard: int
) -> DataFrame:
    """Replicate rows across tiles, adding ``tile`` and the flags ``left`` and ``right``.

    Each tile compares its left rows with its right rows. When a shard is paired with itself, its rows have both flags
    set. ``id_col`` identifies rows within a bucket.
    """
    shard_counts_df = df.groupBy(*bucket_cols).agg(
        F.ceil(F.count("*") / rows_per_shard).alias("n_strips")
    )
    joined_df = lookup_join(
        df, shard_counts_df.filter("n_strips > 1"), bucket_cols, "left"
    ).fillna({"n_strips": 1})
    shard = F.pmod(F.xxhash64(id_col), "n_strips")
    other_shard = F.col("other_strip")
    return joined_df.withColumn(
        "other_strip", F.explode(F.sequence(F.lit(0), F.col("n_strips") - 1))
    ).select(
        *df.columns,
        (
            F.least(shard, other_shard) * F.col("n_strips")
            + F.greatest(shard, other_shard)
        ).alias("tile"),
        (shard <= other_shard).alias("left"),
        (shard >= other_shard).alias("right"),
    )


def map_tiles(
    tiled_df: DataFrame,
    bucket_cols: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Iterable[dict]],
    schema: str,
) -> DataFrame:
    """Call ``func`` on batches of complete tiles, passing each tile's start offset and the last tile's end offset."""
    keys = [*bucket_cols, "tile"]

    def process_partition(batches: Batches) -> Iterator[dict]:
        pending = []
        for batch in batches:
            rows = pa.concat_batches([*pending, batch])
            offsets = np.flatnonzero(
                is_run_start(*[rows[key].to_numpy() for key in keys])
            )
            if len(offsets) > 1:
                yield from func(rows[: offsets[-1]], offsets)
            pending = [rows[offsets[-1] :]]
        for rows in pending:
            yield from func(rows, np.array([0, len(rows)]))

    # Tiles are compute-heavy relative to their size, so adaptive query execution must not coalesce these partitions.
    return map_partitions(
        tiled_df.repartition(
            get_shuffle_partitions(tiled_df), *keys
        ).sortWithinPartitions(*keys),
        process_partition,
        schema,
    )
