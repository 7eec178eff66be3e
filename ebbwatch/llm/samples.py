"""Deterministic sampling of training data within a strict byte budget.

Each text is assigned a level from its hash, and each level has about 8% fewer texts than the one below. A sample
consists of all texts at or above a minimum level. One small aggregation finds the lowest level that fits the budget,
and the result is independent of partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbwatch.errors import InputError

LEVELS_PER_HALVING = 8
MAX_STRATA = 1000


def sample_level(text: Column, max_bytes: int) -> Column:
    """Return the sampling level, or null if the text is null or exceeds a quarter of ``max_bytes``."""
    uniform = (F.shiftrightunsigned(F.xxhash64(text), 11) + 1) / 2**53
    return F.when(
        F.octet_length(text) <= max_bytes // 4,
        F.floor(-LEVELS_PER_HALVING * F.log2(uniform)),
    )


def measure_texts(df: DataFrame, max_bytes: int) -> DataFrame:
    """Replace ``text`` with the level, hash and byte length that ``find_min_sample_levels`` needs."""
    text = F.col("text")
    stat_columns = {
        "level": sample_level(text, max_bytes),
        "text_hash": F.xxhash64(text),
        "n_bytes": F.octet_length(text),
    }
    return df.withColumns(stat_columns).drop("text")


def find_min_sample_levels(
    stats_df: DataFrame, stratum: Column, max_bytes: int
) -> dict:
    """Return each stratum's lowest level such that the distinct texts at or above it fit in ``max_bytes``."""
    cumulative_window = Window.partitionBy("stratum").orderBy(F.desc("level"))
    min_levels = (
        stats_df.select(stratum.alias("stratum"), "level", "text_hash", "n_bytes")
        .dropna()
        .distinct()
        .groupBy("stratum", "level")
        .agg(F.sum("n_bytes").alias("n_bytes"))
        .withColumn("n_bytes", F.sum("n_bytes").over(cumulative_window))
        .filter(F.col("n_bytes") <= max_bytes)
        .groupBy("stratum")
        .agg(F.min("level"))
        .orderBy("stratum")
        .take(MAX_STRATA + 1)
    )
    if len(min_levels) > MAX_STRATA:
        raise InputError(
            f"the training rows have more than {MAX_STRATA} different labels"
        )
    return dict(min_levels)
