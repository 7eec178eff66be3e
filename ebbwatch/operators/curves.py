"""Binary classification metrics: ROC and precision-recall curves, AUC, log loss and confusion matrices.

Input rows have a ``margin`` and a boolean ``positive`` column. As in MLlib, areas use the trapezoidal rule over the
distinct margins. The ROC curve starts at (0, 0), and the precision-recall curve at recall 0 with its first precision.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ebbwatch.functions import logistic
from ebbwatch.functions.literals import typed_literal
from ebbwatch.operators.histograms import assign_buckets
from ebbwatch.operators.ordering import with_row_numbers, with_running_sums
from ebbwatch.runtime import materialize

# A task needs about 350 bytes per row for grouping and sorting.
ROWS_PER_TASK = 500_000
CELLS_PER_TASK = 4
SAMPLES_PER_CELL = 16

_CLASSES = ("positives", "negatives")


def _class_counts() -> list[Column]:
    return [
        F.count_if("positive").alias("positives"),
        F.count_if(~F.col("positive")).alias("negatives"),
    ]


def _bounds_from_quantiles(quantiles: Sequence[float]) -> list[float]:
    """Convert quantiles to bucket bounds. A repeated quantile marks a heavily tied margin, which gets its own bucket."""
    tie_upper_bounds = [
        math.nextafter(low, math.inf)
        for low, high in pairwise(quantiles)
        if low == high
    ]
    return sorted(
        {
            bound
            for bound in (0.0, *quantiles, *tie_upper_bounds)
            if math.isfinite(bound)
        }
    )


def _sample_bucket_bounds(
    df: DataFrame, keys: Sequence[str], rows_per_bucket: float
) -> list[float]:
    """Estimate bucket bounds from a sample, limiting each group to roughly ``rows_per_bucket`` rows per bucket.

    All groups share the bounds, so a bucket ends only when one group fills it. This keeps the bucket totals table small.
    """
    margins = df.select("margin", F.xxhash64(F.lit(0), *keys).alias("group"))
    sample_df = margins.sample(
        SAMPLES_PER_CELL / max(rows_per_bucket, SAMPLES_PER_CELL), seed=0
    ).dropna()
    quantiles, group_counts = [], Counter()
    for margin, group in sorted(sample_df.collect()):
        group_counts[group] += 1
        if group_counts[group] == SAMPLES_PER_CELL:
            quantiles.append(margin)
            group_counts.clear()
    return _bounds_from_quantiles(quantiles)


def _with_buckets(scored: DataFrame, bounds: Sequence[float]) -> DataFrame:
    return assign_buckets(scored.withColumn("cell", F.col("margin")), {"cell": bounds})


def _cumulative_counts(window: WindowSpec) -> dict[str, Column]:
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return {f"{name}_so_far": F.sum(name).over(cumulative_window) for name in _CLASSES}


def _cumulative_counts_by_margin(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute class counts and cumulative counts per group and distinct margin, accumulating from the highest margin.

    Input rows are shuffled only once. Sampled bounds split the margins into buckets of bounded size (the ``cell``
    column). Bucket totals come from a map-side aggregate and provide each bucket's starting counts, as a leading row
    with a null margin. They also replace the individual rows of heavily tied margins. The number of tasks scales with
    the row count, even if the session has few shuffle partitions.
    """
    materialized_df = materialize(scored.select(*keys, "margin", "positive"))
    spark = materialized_df.sparkSession
    n_rows = materialized_df.count()
    n_tasks = max(
        spark.sparkContext.defaultParallelism, math.ceil(n_rows / ROWS_PER_TASK)
    )
    n_buckets = CELLS_PER_TASK * max(
        n_tasks, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    bounds = _sample_bucket_bounds(materialized_df, keys, n_rows / n_buckets)
    tie_buckets = [
        bucket
        for bucket, (low, high) in enumerate(pairwise(bounds), 1)
        if high == math.nextafter(low, math.inf)
    ]

    bucketed_df = _with_buckets(materialized_df, bounds)
    bucket_keys = ["cell", *keys]
    is_tie = F.col("cell").isin(tie_buckets)
    bucket_totals = bucketed_df.groupBy(*bucket_keys).agg(
        F.max("margin").alias("margin"), *_class_counts()
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(F.desc("cell"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_offsets = bucket_totals.withColumns(
        {"margin": F.lit(None)}
        | {name: F.sum(name).over(preceding_window) for name in _CLASSES}
    )
    aggregated_df = bucket_totals.filter(is_tie).unionByName(bucket_offsets)
    # Each shuffled row has one signed count, below zero for the negative class. The margin comes first so that the
    # repetitive columns are adjacent and compress as a single run.
    unaggregated_df = bucketed_df.filter(~is_tie).selectExpr(
        "margin", "2 * bigint(positive) - 1 AS signed", *bucket_keys
    )
    return (
        unaggregated_df.unionByName(
            aggregated_df.selectExpr(
                "margin",
                "explode(array(positives, -negatives)) AS signed",
                *bucket_keys,
            )
        )
        # Assign buckets to partitions round-robin from a per-group offset. Hash partitioning would cause skew.
        .withColumn("cell", F.col("cell") + F.pmod(F.hash(F.lit(0), *keys), n_tasks))
        .repartitionById(n_tasks, "cell")
        .groupBy(*bucket_keys, "margin")
        .agg(
            F.expr("sum(if(signed < 0, 0, signed)) AS positives"),
            F.expr("sum(if(signed > 0, 0, -signed)) AS negatives"),
        )
        .withColumns(
            _cumulative_counts(
                Window.partitionBy(*bucket_keys).orderBy(F.desc_nulls_first("margin"))
            )
        )
        .filter("margin IS NOT NULL")
    )


def _count_and_auc_aggregates() -> list[Column]:
    """Build count and AUC aggregates over curve points that have per-point and cumulative class counts."""
    tp, fp = "positives_so_far", "negatives_so_far"
    precision = f"{tp} / ({tp} + {fp})"
    previous_precision = f"coalesce(try_divide({tp} - positives, {tp} + {fp} - positives - negatives), {precision})"
    # Summing integers makes the result independent of task order, so identical rankings have exactly equal areas.
    twice_concordant_pairs = f"sum(CAST(negatives AS decimal(18, 0)) * CAST(2 * {tp} - positives AS decimal(18, 0)))"

    def area_or_default(area_sql: str) -> Column:
        return F.expr(
            f"CASE WHEN sum(positives) > 0 THEN if(sum(negatives) > 0, {area_sql}, 1D) ELSE 0D END"
        )

    return [
        F.expr("coalesce(sum(positives) + sum(negatives), 0) AS n"),
        F.expr("coalesce(sum(positives), 0) AS n_positive"),
        F.expr("coalesce(sum(negatives), 0) AS n_negative"),
        area_or_default(
            f"double({twice_concordant_pairs}) / 2 / sum(positives) / sum(negatives)"
        ).alias("auc"),
        area_or_default(
            f"sum(positives * ({precision} + {previous_precision})) / 2 / sum(positives)"
        ).alias("pr"),
    ]


def quality(scored: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute counts, exact ``auc`` and ``pr``, ``log_loss``, ``accuracy`` and ``mean_probability`` per group."""
    points = _cumulative_counts_by_margin(scored, keys)
    margin = F.col("margin")
    positives = F.col("positives")
    negatives = F.col("negatives")

    def weighted_mean(positive_value: Column, negative_value: Column) -> Column:
        return F.sum(positives * positive_value + negatives * negative_value) / F.sum(
            positives + negatives
        )

    return points.groupBy(*keys).agg(
        *_count_and_auc_aggregates(),
        weighted_mean(logistic.softplus(-margin), logistic.softplus(margin)).alias(
            "log_loss"
        ),
        weighted_mean(
            logistic.prediction(margin), 1 - logistic.prediction(margin)
        ).alias("accuracy"),
        weighted_mean(logistic.probability(margin), logistic.probability(margin)).alias(
            "mean_probability"
        ),
    )


def approximate_areas(scored: DataFrame, n_thresholds: int = 1000) -> DataFrame:
    """Return one row of exact counts and approximate ROC and PR AUC, using two scans and no shuffle of input rows.

    Both areas are integrals over the positives, so the thresholds are quantiles of their margins. Each bucket then
    spans about ``1 / n_thresholds`` of the recall, however rare positives are. Each quantile also gets its own bucket,
    which keeps heavily tied margins intact and makes the areas exact when there are fewer positives than thresholds.
    """
    quantile_levels = typed_literal(
        [i / n_thresholds for i in range(n_thresholds + 1)], "array<double>"
    )
    quantiles = scored.filter("positive").agg(
        F.percentile_approx("margin", quantile_levels)
    ).first()[0] or [0.0]
    bucketed_df = _with_buckets(
        scored.select("margin", "positive"),
        _bounds_from_quantiles(sorted(quantiles * 2)),
    )
    bucket_totals = bucketed_df.groupBy("cell").agg(*_class_counts())
    # At most two rows per threshold remain, so an unpartitioned window is safe.
    return bucket_totals.withColumns(
        _cumulative_counts(Window.orderBy(F.desc("cell")))
    ).agg(*_count_and_auc_aggregates())


def compute_curve_points(scored: DataFrame) -> DataFrame:
    """Compute every point on the ROC and precision-recall curves, numbered in descending margin order."""
    points = (
        scored.groupBy("margin").agg(*_class_counts()).withColumn("points", F.lit(1))
    )
    cumulative_df = with_running_sums(
        points, [], [F.desc("margin")], ["points", "positives", "negatives"]
    )
    tp = F.col("positives_so_far")
    fp = F.col("negatives_so_far")
    return cumulative_df.select(
        F.col("points_so_far").alias("point_no"),
        "margin",
        tp.alias("tp"),
        fp.alias("fp"),
        F.try_divide(tp, "positives_total").alias("tpr"),
        F.try_divide(fp, "negatives_total").alias("fpr"),
        (tp / (tp + fp)).alias("ppv"),
    )


def compute_confusion_matrices(
    scored: DataFrame, threshold_pcts: Sequence[int] = range(5, 100, 5)
) -> DataFrame:
    """Compute a confusion matrix for each threshold in a single aggregation.

    A row is predicted positive if its ``probability`` is strictly above the threshold.
    """

    def build_confusion_matrix(threshold_pct: int) -> Column:
        predicted_positive = f"probability > {threshold_pct / 100!r}D"
        tp = f"count_if(positive AND {predicted_positive})"
        fp = f"count_if(NOT positive AND {predicted_positive})"
        fn = f"count_if(positive) - {tp}"
        tn = f"count_if(NOT positive) - {fp}"
        return F.expr(
            f"named_struct('threshold_pct', {threshold_pct}, 'tp', {tp}, 'fp', {fp}, 'fn', {fn}, 'tn', {tn})"
        )

    confusion_df = scored.agg(
        F.array(*map(build_confusion_matrix, threshold_pcts)).alias("thresholds")
    ).select(F.inline("thresholds"))
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return confusion_df.withColumns(
        {
            "ppv": F.try_divide(tp, tp + fp),
            "tpr": F.try_divide(tp, tp + fn),
            "f1": F.try_divide(2 * tp, 2 * tp + fp + fn),
        }
    )


def compute_decile_metrics(scored: DataFrame, tie_breaker: str) -> DataFrame:
    """Compute lift and calibration per decile, where decile 1 has the highest risk."""
    ranked_df = with_row_numbers(
        scored.select("margin", tie_breaker, "positive"),
        [],
        [F.desc("margin"), tie_breaker],
    )
    deciles = ranked_df.groupBy(
        "n_in_group", F.expr("int(1 + 10 * (ordinal - 1) div n_in_group) AS decile")
    ).agg(
        F.count("*").alias("n"),
        F.count_if("positive").alias("n_positive"),
        F.avg(logistic.probability(F.col("margin"))).alias("mean_probability"),
    )
    all_deciles_window = Window.partitionBy("n_in_group")
    total_positives = F.sum("n_positive").over(all_deciles_window)
    return deciles.withColumns(
        {
            "lift": F.try_divide(
                F.col("n_positive") / F.col("n"), total_positives / F.col("n_in_group")
            ),
            "captured": F.try_divide(
                F.sum("n_positive").over(all_deciles_window.orderBy("decile")),
                total_positives,
            ),
        }
    ).drop("n_in_group")
