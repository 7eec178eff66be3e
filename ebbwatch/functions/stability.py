"""The Population Stability Index (PSI) over two array columns of bin counts, and drift decisions based on it."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# The PSI above which a model is retrained, and the lower bound applied to each bin's proportion.
DRIFT_THRESHOLD = 0.2
SHARE_FLOOR = 1e-6


def _total(counts: str) -> str:
    return f"aggregate({counts}, 0L, (so_far, n) -> so_far + n)"


def total(counts: str) -> Column:
    return F.expr(_total(counts))


def psi_term(
    expected_share: Column, actual_share: Column, floor: float = SHARE_FLOOR
) -> Column:
    """Compute one bin's contribution to the PSI. A null proportion is treated as ``floor``."""
    expected = F.greatest(expected_share, F.lit(floor))
    actual = F.greatest(actual_share, F.lit(floor))
    return (expected - actual) * F.log(F.try_divide(expected, actual))


def psi(expected: str, actual: str, floor: float = SHARE_FLOOR) -> Column:
    """Compute the PSI, clipping proportions at ``floor`` to keep it finite. Return null if either histogram is empty.

    Terms are summed in ascending order, so histograms that differ only in bin order get identical scores.
    """
    shares = [
        F.expr(
            f"zip_with({counts}, array_repeat({_total(counts)}, size({counts})), (n, sum) -> try_divide(n, sum))"
        )
        for counts in (expected, actual)
    ]
    terms = F.sort_array(F.zip_with(*shares, lambda e, a: psi_term(e, a, floor)))
    score = F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)
    return F.when(
        F.expr(f"array_max({expected}) > 0 AND array_max({actual}) > 0"), score
    )


def strict_psi(expected: str, actual: str) -> Column:
    """Compute the unsmoothed PSI: NaN if it involves 0/0, infinite if a bin is empty in only one histogram."""
    has_bin_empty_in_both = (
        F.array_min(F.zip_with(expected, actual, lambda e, a: e + a)) == 0
    )
    return (
        F.when(
            has_bin_empty_in_both | (total(expected) == 0) | (total(actual) == 0),
            math.nan,
        )
        .when(F.array_min(F.concat(expected, actual)) == 0, math.inf)
        .otherwise(psi(expected, actual, floor=0.0))
    )


def has_drifted(score: Column, threshold: float = DRIFT_THRESHOLD) -> Column:
    """Return whether the score exceeds the threshold. Spark orders NaN highest, but NaN is not evidence of drift."""
    return (score > threshold) & ~F.isnan(score)


def decision(score: Column, threshold: float = DRIFT_THRESHOLD) -> Column:
    """Return ``retrain`` if the score indicates drift, ``stop`` if it does not, or null for a null score."""
    return F.when(has_drifted(score, threshold), "retrain").when(
        score.isNotNull(), "stop"
    )
