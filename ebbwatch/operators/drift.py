"""Drift detection between current data and a baseline."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbwatch.customers import CUSTOMER_SPEC
from ebbwatch.functions import stability
from ebbwatch.functions.literals import typed_literal, index_of
from ebbwatch.operators.cleaning import finite_values
from ebbwatch.operators.histograms import (
    N_BINS,
    Bins,
    bin_counts,
    clamped_counts,
    edges_by_group,
    pooled_counts,
)
from ebbwatch.operators.joins import lookup_join
from ebbwatch.operators.reshaping import cast_to_string, melt, deduplicate_by_key, slots
from ebbwatch.runtime import create_local_df, materialize

# Maximum number of baseline categories collected for dictionary encoding, and the maximum size of each in bytes.
N_NUMBERED_CATEGORIES = 1000
MAX_NUMBERED_BYTES = 256


def numeric_features(
    customers: DataFrame,
    *keep: Column | str,
    names: Sequence[str] = CUSTOMER_SPEC.numeric,
) -> DataFrame:
    """Assemble the raw numeric columns into a ``features`` array, replacing non-finite values with null."""
    return customers.select(
        *keep, F.array(*finite_values(customers, names)).alias("features")
    )


def slot_name(names: Sequence[str]) -> Column:
    """Map the ``slot`` index to its source ``column_name``."""
    return typed_literal(names, "array<string>")[F.col("slot")].alias("column_name")


@dataclass(frozen=True)
class Baseline:
    """Reference distribution for drift checks: bin edges and counts for each feature slot."""

    bins: Bins
    counts: tuple[tuple[int, ...], ...]

    @classmethod
    def fit(cls, rows: DataFrame, width: int, n_bins: int = N_BINS) -> Baseline:
        """Fit a baseline with equal-width bins per slot, using one scan for the ranges and one for the counts."""
        return cls.over(rows, Bins.equal_width(rows, width, n_bins))

    @classmethod
    def over(cls, rows: DataFrame, bins: Bins) -> Baseline:
        """Build a baseline using predefined bins."""
        counts = dict(bins.count(rows).select("slot", "counts").collect())
        return cls(
            bins,
            tuple(
                tuple(counts.get(slot, [0] * bins.n_bins))
                for slot in range(len(bins.edges))
            ),
        )

    def score(self, histograms: DataFrame) -> DataFrame:
        """Add ``expected`` (baseline counts), ``actual`` (clamped current counts), ``n_outside`` and ``psi``."""
        expected = typed_literal(self.counts, "array<array<bigint>>")[F.col("slot")]
        count_cols = {
            "expected": expected,
            "actual": clamped_counts(),
            "n_outside": F.expr("n_below + n_above"),
        }
        return histograms.withColumns(count_cols).withColumn(
            "psi", stability.psi("expected", "actual")
        )

    def compare(
        self,
        rows: DataFrame,
        keys: Sequence[str] = (),
        extra: Sequence[Column] = (),
        keep: Sequence[str] = (),
    ) -> DataFrame:
        """Compute a histogram and its PSI for each group and slot of ``features``."""
        return self.score(self.bins.count(rows, keys, extra, keep))

    def align(self, rows: DataFrame) -> DataFrame:
        """Return a scored histogram for every baseline slot, even if the input is empty."""
        zero_counts = {
            "n": 0,
            "n_below": 0,
            "n_above": 0,
            "counts": [0] * self.bins.n_bins,
        }
        empty_histograms = create_local_df(
            rows.sparkSession,
            [{"slot": slot, **zero_counts} for slot in range(len(self.counts))],
            "slot int, n bigint, n_below bigint, n_above bigint, counts array<bigint>",
        )
        pooled = (
            self.bins.count(rows)
            .unionByName(empty_histograms)
            .groupBy("slot")
            .agg(*pooled_counts(self.bins.n_bins))
        )
        return self.score(pooled)


def drift_within_groups(baseline: DataFrame, current: DataFrame, key: str) -> DataFrame:
    """Compute PSI per group using that group's baseline bins, for every slot with values in both datasets."""
    keys = [key, "slot"]
    baseline_df, current_df = (
        slots(rows, key).dropna() for rows in (baseline, current)
    )
    combined = baseline_df.withColumn("is_current", F.lit(False)).unionByName(
        current_df.withColumn("is_current", F.lit(True))
    )
    histograms = (
        lookup_join(combined, edges_by_group(baseline_df, keys), keys)
        .groupBy(*keys, "is_current")
        .agg(*bin_counts())
    )
    is_current = F.col("is_current")
    pivoted = histograms.groupBy(*keys).agg(
        F.max(F.when(~is_current, F.col("n"))).alias("n_baseline"),
        F.max(F.when(is_current, F.col("n"))).alias("n_current"),
        F.max(F.when(~is_current, clamped_counts())).alias("expected"),
        F.max(F.when(is_current, clamped_counts())).alias("actual"),
    )
    psi = stability.psi("expected", "actual").alias("psi")
    return pivoted.filter("n_current > 0").select(*keys, "n_baseline", "n_current", psi)


def drift_from_trailing_window(
    histograms: DataFrame, date_col: str, n_days: int, n_bins: int = N_BINS
) -> DataFrame:
    """Compare each day's histogram with the summed histograms of the preceding ``n_days`` calendar days.

    The window runs over pre-aggregated daily histograms, so each record is only counted once.
    """
    trailing_window = (
        Window.partitionBy("slot")
        .orderBy(F.unix_date(date_col))
        .rangeBetween(-n_days, -1)
    )
    actual = F.col("actual")
    pooled = histograms.withColumn("actual", clamped_counts()).withColumns(
        {
            "n_baseline": F.sum("n").over(trailing_window),
            "expected": F.array(
                *[
                    F.sum(actual[bin_index]).over(trailing_window)
                    for bin_index in range(n_bins)
                ]
            ),
        }
    )
    psi = stability.psi("expected", "actual").alias("psi")
    comparable = pooled.filter("n > 0 AND n_baseline > 0")
    return comparable.select(
        date_col, "slot", "n_baseline", F.col("n").alias("n_current"), psi
    )


def _top_categories(counts: DataFrame, names: Sequence[str]) -> dict[str, list[str]]:
    """Collect the most frequent categories within the byte limit, grouped by column in descending frequency."""
    eligible = counts.filter(F.octet_length("category") <= MAX_NUMBERED_BYTES)
    top_categories = {name: [] for name in names}
    for row in eligible.orderBy(F.desc("count")).limit(N_NUMBERED_CATEGORIES).collect():
        top_categories[row.column_name].append(row.category)
    return top_categories


def _encode_category(text: Column, top_categories: Sequence[str]) -> Column:
    """Encode a category as a unique string that contains no commas.

    The most frequent category maps to an empty string and the other top categories to their hexadecimal index.
    Rare categories are Base64-encoded in full.
    """
    codes = typed_literal(
        ["", *(f"{index:x}" for index in range(1, len(top_categories)))],
        "array<string>",
    )
    return F.coalesce(
        codes[index_of(top_categories, text)],
        F.concat(F.lit("="), F.base64(text)),
        F.lit("-"),
    )


def categorical_drift(
    baseline: DataFrame,
    current: DataFrame,
    names: Sequence[str],
    key: str | None = None,
) -> DataFrame:
    """Compute PSI per column with one bin per distinct value, including null.

    The bins stay in a DataFrame because there may be billions. If ``key`` is given, ``current`` is deduplicated
    on it. That shuffles every row, so each row's categories are first encoded as a compact list of codes.
    """
    string_cols = {name: cast_to_string(name) for name in names}
    baseline_counts = materialize(
        melt(baseline, [], string_cols, "category")
        .groupBy("column_name", "category")
        .count()
    )
    top_categories = _top_categories(baseline_counts, names)
    code_exprs = [
        F.when(
            F.col("column_name") == name,
            _encode_category(F.col("category"), top_categories[name]),
        )
        for name in names
    ]
    baseline_codes = baseline_counts.withColumns(
        {"slot": index_of(names, F.col("column_name")), "code": F.coalesce(*code_exprs)}
    )

    codes = F.concat_ws(
        ",",
        *[_encode_category(string_cols[name], top_categories[name]) for name in names],
    ).alias("codes")
    # Spark packs more of these narrow rows into a task. Materialize them so no task holds both records and bins.
    records = (
        materialize(deduplicate_by_key(current, key, codes).drop(key))
        if key
        else current.select(codes)
    )
    current_codes = records.select(
        F.posexplode(F.split("codes", ",")).alias("slot", "code")
    )
    counts = materialize(
        baseline_codes.selectExpr("slot", "code", "count AS expected", "0L AS actual")
        .unionByName(
            current_codes.selectExpr("slot", "code", "0L AS expected", "1L AS actual")
        )
        .groupBy("slot", "code")
        .agg(F.sum("expected").alias("expected"), F.sum("actual").alias("actual"))
        .select(slot_name(names), "expected", "actual")
    )
    n_baseline, n_current = (
        counts.filter(F.col("column_name") == names[0])
        .agg(F.sum("expected"), F.sum("actual"))
        .first()
    )
    psi_term = stability.psi_term(
        F.try_divide("expected", F.lit(n_baseline)),
        F.try_divide("actual", F.lit(n_current)),
    )
    return counts.groupBy("column_name").agg(
        F.count("*").alias("n_bins"),
        F.count_if(F.col("expected") == 0).alias("n_new"),
        F.count_if(F.col("actual") == 0).alias("n_gone"),
        F.sum(psi_term).alias("psi"),
    )
