"""Histograms for every slot of a ``features`` array, computed in a single aggregation.

Each histogram is one row: per-bin ``counts``, ``n_below`` and ``n_above`` for out-of-range values, and the total
``n``. Null and NaN are skipped. As in NumPy, each bin includes its lower edge and the last bin also includes its
upper edge. Values are compared directly with the edges, since dividing by the bin width rounds some into the next bin.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.errors import InputError
from ebbwatch.functions.literals import typed_literal
from ebbwatch.operators.reshaping import slots

N_BINS = 10


def equal_width_edges(
    low: float | None, high: float | None, n_bins: int = N_BINS
) -> tuple[float, ...]:
    """Return equal-width bin edges. Empty data uses [0, 1], and a constant value is padded by 0.5 on each side."""
    if n_bins < 2:
        raise InputError(
            f"a histogram needs at least two bins to show any drift, not {n_bins}"
        )
    if low is None:
        low, high = 0.0, 1.0
    elif not (math.isfinite(low) and math.isfinite(high)):
        raise InputError(f"bins need a finite range, not {low} to {high}")
    elif low == high:
        low, high = low - 0.5, high + 0.5
    return (low, *(low + i * ((high - low) / n_bins) for i in range(1, n_bins)), high)


def edges_by_group(
    values: DataFrame, keys: Sequence[str], n_bins: int = N_BINS
) -> DataFrame:
    """Compute ``equal_width_edges`` of ``value`` per group as a DataFrame, as there may be too many to collect."""
    low, high = F.min("value"), F.max("value")
    padding = F.when(low == high, 0.5).otherwise(0.0)
    ranges = values.groupBy(*keys).agg(
        (low - padding).alias("low"), (high + padding).alias("high")
    )
    inner_edges = [f"low + {i} * ((high - low) / {n_bins})" for i in range(1, n_bins)]
    return ranges.select(
        *keys,
        F.expr(f"array({', '.join(['low', *inner_edges, 'high'])})").alias("edges"),
    )


def bin_counts(n_bins: int = N_BINS) -> list[Column]:
    """Return aggregate expressions that build a histogram from the ``value`` and ``edges`` columns."""
    tail_counts = [f"count_if(value >= edges[{i}])" for i in range(n_bins)]
    tail_counts.append(f"count_if(value > edges[{n_bins}])")
    counts = ", ".join(
        f"{tail} - {next_tail}" for tail, next_tail in zip(tail_counts, tail_counts[1:])
    )
    return [
        F.count("value").alias("n"),
        F.expr(f"count(value) - {tail_counts[0]}").alias("n_below"),
        F.expr(tail_counts[-1]).alias("n_above"),
        F.expr(f"array({counts})").alias("counts"),
    ]


def pooled_counts(n_bins: int = N_BINS) -> list[Column]:
    """Return aggregate expressions that sum histograms with identical edges."""
    counts = ", ".join(f"sum(counts[{bin_index}])" for bin_index in range(n_bins))
    totals = [F.sum(name).alias(name) for name in ("n", "n_below", "n_above")]
    return [*totals, F.expr(f"array({counts})").alias("counts")]


def clamped_counts() -> Column:
    """Return ``counts`` with out-of-range values added to the first and last bins, so large shifts are detected."""
    return F.expr(
        "transform(counts, (n, i) -> n + if(i = 0, n_below, 0) + if(i = size(counts) - 1, n_above, 0))"
    )


def assign_buckets(rows: DataFrame, cuts: Mapping[str, Sequence[float]]) -> DataFrame:
    """Replace each column in ``cuts`` with its bucket index, found by binary search over its ascending cut points.

    The index is the number of cut points less than or equal to the value.
    """
    names = list(cuts)
    bucket_cols = [f"_cell_of_{name}" for name in names]
    # Adding zero normalizes -0.0 to 0.0, which the binary search would otherwise treat as distinct.
    splits = [
        [-math.inf, *(cut + 0.0 for cut in cuts[name]), math.inf] for name in names
    ]
    normalized = rows.withColumns({name: F.col(name) + 0.0 for name in names})
    bucketed = Bucketizer(
        splitsArray=splits,
        inputCols=names,
        outputCols=bucket_cols,
        handleInvalid="keep",
    ).transform(normalized)
    return bucketed.withColumns(
        {
            name: F.col(bucket_col).cast("int")
            for name, bucket_col in zip(names, bucket_cols)
        }
    ).drop(*bucket_cols)


@dataclass(frozen=True)
class Bins:
    """Bin edges for each slot. Their size depends only on the vector width, so they are inlined in the query plan."""

    edges: tuple[tuple[float, ...], ...]

    @classmethod
    def given(cls, *edges: Sequence[float]) -> Bins:
        """Create bins from explicit edges, one sequence per slot."""
        if len({len(slot) for slot in edges}) != 1 or any(
            len(slot) < 2 or sorted(slot) != [*slot] for slot in edges
        ):
            raise InputError(
                "every slot needs the same number of edges, at least two, in rising order"
            )
        return cls(tuple(tuple(map(float, slot)) for slot in edges))

    @classmethod
    def equal_width(cls, rows: DataFrame, width: int, n_bins: int = N_BINS) -> Bins:
        ranges_df = slots(rows).groupBy("slot").agg(F.min("value"), F.max("value"))
        ranges = {slot: (low, high) for slot, low, high in ranges_df.collect()}
        return cls(
            tuple(
                equal_width_edges(*ranges.get(slot, (None, None)), n_bins)
                for slot in range(width)
            )
        )

    @classmethod
    def equal_share(cls, rows: DataFrame, width: int, n_bins: int = N_BINS) -> Bins:
        """Create bins from approximate quantiles. Each edge is a data value within 0.1% of the target rank."""
        probabilities = [i / n_bins for i in range(n_bins + 1)]
        quantiles = dict(
            slots(rows)
            .groupBy("slot")
            .agg(F.percentile_approx("value", probabilities, 1000))
            .collect()
        )
        default_edges = equal_width_edges(None, None, n_bins)
        return cls(
            tuple(tuple(quantiles.get(slot) or default_edges) for slot in range(width))
        )

    @property
    def n_bins(self) -> int:
        return len(self.edges[0]) - 1

    def count(
        self,
        rows: DataFrame,
        keys: Sequence[str] = (),
        extra: Sequence[Column] = (),
        keep: Sequence[str] = (),
    ) -> DataFrame:
        """Compute one histogram per group and slot. Map-side aggregation shuffles only counts, not raw values.

        ``extra`` lists additional aggregate expressions over ``value`` and the columns in ``keep``.
        """
        edges = typed_literal(self.edges, "array<array<double>>")[F.col("slot")]
        values = slots(rows, *keys, *keep).withColumns(
            {"edges": edges, "value": F.expr("nanvl(value, null)")}
        )
        return values.groupBy(*keys, "slot").agg(*bin_counts(self.n_bins), *extra)
