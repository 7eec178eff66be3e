"""Column statistics used to fit preprocessing.

A profile has one row per categorical value, with its count ``n``, and one row per numeric column, with a null
``category`` and its moments. Per-batch profiles can be merged into a profile of the combined data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbwatch.functions.literals import quoted
from ebbwatch.operators.ordering import with_row_numbers
from ebbwatch.operators.reshaping import melt

PROFILE_KEYS = ["column_name", "category"]
PROFILE_SCHEMA = "column_name string, category string, n bigint, mean double, variance double, low double, high double"

# 2**14 registers give a standard error below 1%.
_SKETCH_BITS = 14


def profile_columns(
    df: DataFrame, categoricals: Sequence[str], numerics: Sequence[str] = ()
) -> DataFrame:
    """Profile the given columns in a single aggregation. Nulls are ignored per column, without dropping the row."""

    def build_observation(category: str, number: str) -> Column:
        return F.expr(
            f"named_struct('category', string({category}), 'number', try_cast({number} AS double))"
        )

    observations = {
        name: build_observation(quoted(name), "null") for name in categoricals
    }
    observations |= {name: build_observation("null", quoted(name)) for name in numerics}
    return (
        melt(df, [], observations, "observation")
        .select("column_name", "observation.*")
        .filter("category IS NOT NULL OR number IS NOT NULL")
        .groupBy(*PROFILE_KEYS)
        .agg(
            F.count("*").alias("n"),
            F.avg("number").alias("mean"),
            F.var_pop("number").alias("variance"),
            F.min("number").alias("low"),
            F.max("number").alias("high"),
        )
    )


def merge_profiles(profiles: DataFrame) -> DataFrame:
    """Merge a small number of profiles, pooling variances around the overall mean to avoid numerical cancellation."""
    n, n_total = F.col("n"), F.sum("n")
    mean = F.sum(n * F.col("mean")) / n_total
    parts = F.collect_list(F.when(F.isnull("category"), F.struct("n", "mean")))
    ss_between = F.aggregate(
        "parts",
        F.lit(0.0),
        lambda acc, part: acc + part.n * (part.mean - F.col("mean")) ** 2,
    )
    merged = profiles.groupBy(*PROFILE_KEYS).agg(
        n_total.alias("n"),
        mean.alias("mean"),
        (F.sum(n * F.col("variance")) / n_total).alias("variance"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
        parts.alias("parts"),
    )
    return merged.withColumn("variance", F.col("variance") + ss_between / n).drop(
        "parts"
    )


def sample_stddev() -> Column:
    """Return the sample standard deviation, or 0 for a constant column, whose variance may be rounding noise."""
    varies = F.col("low") < F.col("high")
    return F.when(
        varies, F.sqrt(F.col("variance") * F.col("n") / (F.col("n") - 1))
    ).when(~varies, 0.0)


def build_vocabularies(profile: DataFrame) -> DataFrame:
    """Index each column's categories from 0 by descending frequency, breaking ties by code point."""
    counts = profile.filter(F.col("category").isNotNull()).select(*PROFILE_KEYS, "n")
    ranked = with_row_numbers(counts, ["column_name"], [F.desc("n"), "category"])
    return ranked.select(
        *counts.columns, (F.col("ordinal") - 1).alias("category_index")
    )


def estimate_cardinality_growth(
    df: DataFrame, period: str, columns: Sequence[str]
) -> DataFrame:
    """Estimate each column's distinct count per period (``n_period``) and cumulatively (``n_so_far``).

    A single scan builds a HyperLogLog sketch per period and column; unlike distinct counts, sketches can be merged.
    Values are hashed first because the sketch ignores empty strings.
    """
    hashed = {name: F.when(F.isnotnull(name), F.xxhash64(name)) for name in columns}
    sketches = df.groupBy(period).agg(
        *[F.hll_sketch_agg(hashed[name], _SKETCH_BITS).alias(name) for name in columns]
    )
    cumulative_sketch = F.hll_union_agg("sketch").over(
        Window.partitionBy("column_name").orderBy(period)
    )
    return sketches.unpivot(period, list(columns), "column_name", "sketch").select(
        period,
        "column_name",
        F.hll_sketch_estimate("sketch").alias("n_period"),
        F.hll_sketch_estimate(cumulative_sketch).alias("n_so_far"),
    )
