"""Skew-tolerant ranks, running sums and previous values over groups of any size.

A window function processes each group in a single task. These operators instead range-partition the rows into
roughly equal partitions, run the window within each one, and then apply each group's offset from earlier partitions.
Only groups that cross a partition boundary need an offset, so the offsets table has at most two rows per partition
and is safe to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbwatch.runtime import materialize

_RANGE_KEYS = ["_group", "_range"]


def _range_partition(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition and materialize ``df``, so that both consumers see the same sampled partition boundaries.

    Pre-sorting on one column uses a cheap radix sort and greatly reduces the work of the window's full sort.
    """
    group_key = F.struct(*keys) if keys else F.lit(0)
    partitioned = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        order_by[0]
    )
    return materialize(
        partitioned.withColumns({"_group": group_key, "_range": F.spark_partition_id()})
    )


def _with_range_offsets(partitioned: DataFrame, offsets: DataFrame) -> DataFrame:
    """Join each range to its offsets. Partitioning by ID gives each range its own task, which hashing would not."""
    n_ranges = partitioned.rdd.getNumPartitions()
    if n_ranges <= 1:
        return partitioned.join(offsets.limit(0), _RANGE_KEYS, "left")
    return partitioned.repartitionById(n_ranges, "_range").join(
        F.broadcast(offsets), _RANGE_KEYS, "left"
    )


def with_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    columns: Sequence[str],
) -> DataFrame:
    """Add the running sum ``<column>_so_far``, including the current row, and the group total ``<column>_total``."""
    partitioned = _range_partition(df, keys, order_by)
    group_window = Window.partitionBy("_group")
    prior_ranges = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        partitioned.groupBy(*_RANGE_KEYS)
        .agg(*[F.sum(name).alias(name) for name in columns])
        .select(
            *_RANGE_KEYS,
            F.count("*").over(group_window).alias("_n_ranges"),
            F.struct(
                *[F.sum(name).over(prior_ranges).alias(name) for name in columns]
            ).alias("_earlier"),
            F.struct(
                *[F.sum(name).over(group_window).alias(name) for name in columns]
            ).alias("_total"),
        )
        .filter(F.col("_n_ranges") > 1)
    )
    local_window = Window.partitionBy(*keys, "_range").orderBy(*order_by)
    running_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sums = {}
    for name in columns:
        sums[f"{name}_so_far"] = F.sum(name).over(running_window) + F.coalesce(
            F.col("_earlier")[name], F.lit(0)
        )
        sums[f"{name}_total"] = F.coalesce(
            F.col("_total")[name], F.sum(name).over(full_window)
        )
    return (
        _with_range_offsets(partitioned, offsets)
        .withColumns(sums)
        .select(*df.columns, *sums)
    )


def with_row_numbers(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add ``ordinal``, the 1-based row number within each group, and the group size ``n_in_group``."""
    numbered = with_running_sums(
        df.withColumn("_row", F.lit(1)), keys, order_by, ["_row"]
    )
    return numbered.withColumnsRenamed(
        {"_row_so_far": "ordinal", "_row_total": "n_in_group"}
    ).drop("_row")


def with_previous(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value: Column
) -> DataFrame:
    """Add ``previous``: the last non-null ``value`` among the group's preceding rows, in ascending order."""
    partitioned = _range_partition(df.withColumn("_value", value), keys, order_by)
    last_value = F.last("_value", ignorenulls=True)
    prior_ranges = (
        Window.partitionBy("_group")
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    boundary_values = (
        partitioned.groupBy(*_RANGE_KEYS)
        .agg(
            F.max_by(
                "_value", F.when(F.col("_value").isNotNull(), F.struct(*order_by))
            ).alias("_value")
        )
        .select(*_RANGE_KEYS, last_value.over(prior_ranges).alias("_earlier"))
        .filter(F.col("_earlier").isNotNull())
    )
    prior_rows = (
        Window.partitionBy(*keys, "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    previous = F.coalesce(last_value.over(prior_rows), "_earlier").alias("previous")
    return _with_range_offsets(partitioned, boundary_values).select(
        *df.columns, previous
    )


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their 1-based rank in ``place``.

    Spark pushes a small ``row_number`` limit below the shuffle, so even a large group shuffles at most ``k``
    rows per map task. Limits above the pushdown threshold fall back to range-partitioned row numbering.
    """
    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        top_k = with_row_numbers(df, keys, order_by).filter(F.col("ordinal") <= k)
        return top_k.select(*df.columns, F.col("ordinal").cast("int").alias("place"))
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).filter(F.col("place") <= k)


def first_row_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    return top_k_per_group(df, keys, order_by, 1).drop("place")
