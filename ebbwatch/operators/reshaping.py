"""DataFrame reshaping helpers shared across reports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.functions.literals import quoted


def cast_to_string(name: str) -> Column:
    return F.expr(f"CAST({quoted(name)} AS string)")


def melt(
    df: DataFrame,
    id_columns: Sequence[str],
    values: Mapping[str, Column],
    value_name: str,
) -> DataFrame:
    """Unpivot to one row per input row and named value, so that a single aggregation covers every column."""
    pairs = [
        F.struct(F.lit(name).alias("column_name"), value.alias(value_name))
        for name, value in values.items()
    ]
    return df.select(*id_columns, F.inline(F.array(*pairs)))


def deduplicate_by_key(df: DataFrame, key: str, *columns: Column | str) -> DataFrame:
    """Select ``key`` and ``columns``, dropping duplicates caused by redelivery.

    Rows that share a key are exact duplicates, so unused columns can be pruned before the shuffle,
    and any number of duplicates is combined map-side.
    """
    return df.select(key, *columns).distinct()


def filter_without_pushdown(df: DataFrame, condition: str) -> DataFrame:
    """Filter on expensive derived columns. A plain ``where`` would be pushed down and evaluate them twice."""
    return df.selectExpr(
        "*", f"explode(if({condition}, array(true), null)) AS _kept"
    ).drop("_kept")


def slots(df: DataFrame, *keep_columns: Column | str) -> DataFrame:
    """Explode the ``features`` array into one ``slot`` and ``value`` row per element.

    Uses an outer explode because Spark adds a size filter before an inner one, which would evaluate the array twice.
    """
    return df.select(
        *keep_columns, F.posexplode_outer("features").alias("slot", "value")
    ).filter("slot IS NOT NULL")
