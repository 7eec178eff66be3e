"""Historical replay of the daily drift check, where each retraining replaces the baseline.

A day's bins depend on earlier retraining decisions, so a naive replay would run one Spark job per day. However,
the edges a day would have as a baseline depend only on its own min and max. Spark therefore aggregates a batch
of days once, bucketed by all candidate edges, and a day's histogram for any candidate is a difference of
cumulative counts. Only the sequential decisions run on the driver, on aggregates whose size does not grow with
the number of records.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.functions import stability
from ebbwatch.operators.drift import Baseline
from ebbwatch.operators.histograms import assign_buckets, equal_width_edges
from ebbwatch.operators.reshaping import deduplicate_by_key, slots
from ebbwatch.runtime import create_local_df

# A pass returns at most days * columns * (9 * days + 10) counts.
DAYS_PER_PASS = 64


class _DailyCounts:
    """Cumulative counts per day and column, bucketed by the union of all candidate edges."""

    def __init__(
        self,
        records: DataFrame,
        names: Sequence[str],
        days: list[date],
        edges: list[np.ndarray],
    ):
        self.days = days
        self.cuts = [
            np.unique([candidate[slot, 1:-1] for candidate in edges])
            for slot in range(len(names))
        ]
        records_in_range = records.filter(
            f"changed_at BETWEEN timestamp_ntz'{days[0]}' AND timestamp_ntz'{days[-1]} 23:59:59.999999'"
        )
        bucketed = assign_buckets(
            records_in_range,
            {name: cuts.tolist() for name, cuts in zip(names, self.cuts)},
        )
        deduplicated = deduplicate_by_key(
            bucketed, "record_id", F.to_date("changed_at").alias("day"), *names
        )
        counts_df = (
            slots(deduplicated.withColumn("features", F.array(*names)), "day")
            .groupBy("day", "slot", "value")
            .count()
        )
        day, slot, bucket, n = (
            column.to_numpy() for column in counts_df.toArrow().columns
        )
        counts = np.zeros(
            (len(days), len(names), max(map(len, self.cuts)) + 1), dtype=np.int64
        )
        counts[
            np.searchsorted(np.array(days, dtype="datetime64[D]"), day), slot, bucket
        ] = n
        self.below_cut = counts.cumsum(axis=2)

    def histograms(self, day: date, edges: np.ndarray) -> np.ndarray:
        """Return one row of bin counts per column, clamping out-of-range values to the first and last bins."""
        return np.array(
            [
                np.diff(
                    cumulative[np.searchsorted(cuts, column_edges[1:-1])],
                    prepend=0,
                    append=cumulative[-1],
                )
                for cumulative, cuts, column_edges in zip(
                    self.below_cut[self.days.index(day)], self.cuts, edges
                )
            ]
        )


def _max_psi(expected: np.ndarray, actual: np.ndarray) -> float | None:
    if not expected.any():
        return None
    expected_share, actual_share = (
        np.maximum(n / n.sum(axis=1, keepdims=True), stability.SHARE_FLOOR)
        for n in (expected, actual)
    )
    return float(
        ((expected_share - actual_share) * np.log(expected_share / actual_share))
        .sum(axis=1)
        .max()
    )


def replay_daily_checks(
    initial_baseline: Baseline,
    records: DataFrame,
    names: Sequence[str],
    threshold: float = stability.DRIFT_THRESHOLD,
) -> DataFrame:
    """Replay the drift check and return one row per day in ``records``.

    ``records`` must contain ``record_id``, ``changed_at`` and the columns in ``names`` as finite doubles.
    """
    daily_ranges = records.groupBy(F.to_date("changed_at")).agg(
        *[F.array(F.min(name), F.max(name)) for name in names]
    )
    edges_by_day = {
        day: np.array(
            [
                equal_width_edges(low, high, initial_baseline.bins.n_bins)
                for low, high in ranges
            ]
        )
        for day, *ranges in daily_ranges.collect()
    }
    all_days = sorted(edges_by_day)
    baseline_day = None
    edges = np.array(initial_baseline.bins.edges)
    expected = np.array(initial_baseline.counts)
    checks = []
    for start in range(0, len(all_days), DAYS_PER_PASS):
        days = all_days[start : start + DAYS_PER_PASS]
        counts = _DailyCounts(
            records, names, days, [edges, *(edges_by_day[day] for day in days)]
        )
        for day in days:
            actual = counts.histograms(day, edges)
            psi = _max_psi(expected, actual)
            checks.append(
                {
                    "change_date": day,
                    "n_current": actual[0].sum(),
                    "psi": psi,
                    "baseline_date": baseline_day,
                }
            )
            if psi is not None and psi > threshold:
                baseline_day = day
                edges = edges_by_day[day]
                expected = counts.histograms(day, edges_by_day[day])
    schema = "change_date date, n_current bigint, psi double, baseline_date date"
    checks_df = create_local_df(records.sparkSession, checks, schema)
    return checks_df.withColumn("decision", stability.decision(F.col("psi"), threshold))
