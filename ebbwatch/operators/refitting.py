"""Experiments that fit one classifier per segment, cross-validation fold or backtest period."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.functions.literals import typed_literal
from ebbwatch.functions.logistic import log_loss
from ebbwatch.operators.curves import quality
from ebbwatch.operators.grouped_training import fit_blocks, fit_by_group, pack_blocks
from ebbwatch.operators.joins import Lookup
from ebbwatch.operators.models import Classifier, apply_weights
from ebbwatch.runtime import create_local_df, materialize


def _has_both_labels(n: Column, n_positive: Column) -> Column:
    return (n_positive > 0) & (n_positive < n)


def refit_segments(
    df: DataFrame, key: str, fallback: Classifier, min_rows: int
) -> DataFrame:
    """Return weights and ``log_loss`` per segment.

    Segments with at least ``min_rows`` rows and both labels are refitted (``own_fit``). The rest use ``fallback``.
    """
    n = F.count("*")
    segments = materialize(
        fallback.score(df)
        .groupBy(key)
        .agg(
            n.alias("n"),
            ((n >= min_rows) & _has_both_labels(n, F.count_if("positive"))).alias(
                "own_fit"
            ),
            F.avg(log_loss()).alias("log_loss"),
        )
    )
    eligible = segments.filter("own_fit").drop("log_loss")
    fits = fit_by_group(
        Lookup(eligible.select(key), [key]).join(df), key, fallback.width
    )
    return eligible.join(fits, key).unionByName(
        segments.filter("NOT own_fit").withColumns(fallback.columns())
    )


def _fit_and_score(
    df: DataFrame, key: str, blocks: DataFrame, initial: Classifier
) -> tuple[DataFrame, DataFrame]:
    """Fit one model per key. Return each key's ``train_loss`` and the rows scored with their key's model."""
    fits = materialize(
        fit_blocks(blocks, initial).withColumnsRenamed(
            {"key": key, "log_loss": "train_loss"}
        )
    )
    weights = Lookup(fits.select(key, "intercept", "coefficients"), [key])
    return fits.select(key, "train_loss"), apply_weights(
        weights.join(df), initial.width
    )


def cross_validate(
    df: DataFrame, fold: str, n_folds: int, initial: Classifier
) -> DataFrame:
    """Return holdout metrics for each 0-based ``fold``, using a model trained on all other folds.

    Rows are packed into blocks once, and each pass over the blocks updates all the models.
    """
    df = df.select(fold, "positive", "features")
    other_folds = F.explode(
        F.array_remove(F.sequence(F.lit(0), F.lit(n_folds - 1)), F.col("key"))
    ).alias("key")
    fits, scored = _fit_and_score(
        df,
        fold,
        materialize(pack_blocks(df, fold)).select(other_folds, "block"),
        initial,
    )
    return fits.join(quality(scored, [fold]), fold)


def _get_testable_periods(df: DataFrame, period: str, label_period: str) -> list[dict]:
    """Return ``n_train`` and ``n_test`` for periods with both labels in both sets. Collects four counts per period."""
    stacked = df.selectExpr(
        "positive",
        f"stack(2, true, {period}, false, {label_period}) AS (tested, start)",
    )
    counts = Counter(
        {
            row[:3]: row[3]
            for row in stacked.groupBy("start", "tested", "positive").count().collect()
        }
    )
    train_counts, periods = Counter(), []
    for start in sorted({start for start, _, _ in counts}):
        if all(
            train_counts[label] and counts[start, True, label]
            for label in (False, True)
        ):
            n_test = counts[start, True, False] + counts[start, True, True]
            periods.append(
                {period: start, "n_train": train_counts.total(), "n_test": n_test}
            )
        train_counts.update(
            {label: counts[start, False, label] for label in (False, True)}
        )
    return periods


def backtest(
    df: DataFrame, period: str, label_period: str, production_model: Classifier
) -> DataFrame:
    """For each ``period`` (a date), train on rows labelled earlier and compare with production on that period's rows.

    The training sets form an expanding window, so rows are packed once by ``label_period``, when their label became
    known, and each block feeds all later fits in the same pass. Every fit warm-starts from the production weights.
    """
    df = materialize(df.select(period, label_period, "positive", "features"))
    periods = _get_testable_periods(df, period, label_period)
    period_starts = typed_literal([str(row[period]) for row in periods], "array<date>")
    later_periods = F.explode(
        F.filter(period_starts, lambda start: start > F.col("key"))
    ).alias("key")
    blocks = materialize(pack_blocks(df, label_period)).select(later_periods, "block")
    fits, retrained = _fit_and_score(df, period, blocks, production_model)
    scored = production_model.score(retrained.withColumnRenamed("margin", "retrained"))
    margins = scored.selectExpr(
        period,
        "positive",
        "stack(2, true, retrained, false, margin) AS (is_retrained, margin)",
    )
    metrics_by_period = quality(margins, [period, "is_retrained"]).groupBy(period)
    auc_comparison = metrics_by_period.agg(
        F.max_by("auc", "is_retrained").alias("auc_retrained"),
        F.min_by("auc", "is_retrained").alias("auc_production"),
    )
    sizes = create_local_df(
        df.sparkSession, periods, f"{period} date, n_train bigint, n_test bigint"
    )
    return sizes.join(fits, period).join(auc_comparison, period)
