"""Logistic regression expressions whose results are finite for any finite margin."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Dot products up to this width are unrolled so that they stay within whole-stage codegen.
_MAX_UNROLLED_WIDTH = 32


def dot(left: str, right: str, width: int | None) -> Column:
    """Compute the dot product of two equal-length array columns. ``width`` is their length, if known.

    Terms are always summed in index order, so equal vectors give bit-identical results and tie in rankings.
    """
    if not width or width > _MAX_UNROLLED_WIDTH:
        return F.expr(
            f"aggregate(zip_with({left}, {right}, (x, y) -> x * y), 0D, (total, term) -> total + term)"
        )
    return F.expr(" + ".join(f"{left}[{i}] * {right}[{i}]" for i in range(width)))


def probability(margin: Column) -> Column:
    return 1.0 / (1.0 + F.exp(-margin))


def prediction(margin: Column) -> Column:
    return (margin > 0).cast("double")


def softplus(margin: Column) -> Column:
    """Compute ``ln(1 + e^margin)`` without overflow. This is the log loss for the negative class."""
    return F.greatest(margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(margin)))


def log_loss() -> Column:
    """Compute the per-row log loss from the ``margin`` and boolean ``positive`` columns."""
    return softplus(F.expr("if(positive, -margin, margin)"))
