"""Test ROC AUC, PR AUC and log loss against known values and MLlib's evaluator."""

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F
from pytest import approx

from ebbwatch.operators import curves
from ebbwatch.operators.curves import (
    approximate_areas,
    compute_confusion_matrices,
    compute_curve_points,
    compute_decile_metrics,
    quality,
)
from ebbwatch.runtime import create_local_df
from tests import brute_force as brute


def make_scored_df(spark, margins, labels):
    rows = [
        {"id": i, "margin": float(m), "positive": bool(y)}
        for i, (m, y) in enumerate(zip(margins, labels))
    ]
    return create_local_df(spark, rows, "id int, margin double, positive boolean")


def test_auc_matches_known_values_with_tied_margins(spark):
    metrics = quality(
        make_scored_df(spark, [0.9, 0.8, 0.8, 0.4, 0.3, 0.1], [1, 0, 1, 1, 0, 0])
    ).first()
    assert (metrics.auc, metrics.pr) == approx((0.833333, 0.847222), abs=1e-6)


def test_auc_matches_mllib_without_binning(spark):
    rng = np.random.default_rng(8)
    margins = rng.integers(-200, 200, size=3000) / 100
    df = make_scored_df(spark, margins, margins + rng.normal(size=3000) > 1).selectExpr(
        "*", "double(positive) AS label"
    )
    evaluators = [
        BinaryClassificationEvaluator(
            rawPredictionCol="margin", metricName=name, numBins=0
        )
        for name in ("areaUnderROC", "areaUnderPR")
    ]
    metrics = quality(df).first()
    assert [metrics.auc, metrics.pr] == approx(
        [evaluator.evaluate(df) for evaluator in evaluators]
    )


@pytest.mark.parametrize("keys", [[], ["team"]])
def test_partition_size_stays_bounded_for_large_inputs(spark, monkeypatch, keys):
    monkeypatch.setattr(curves, "ROWS_PER_TASK", 1000)
    n_rows = 8000 * max(spark.sparkContext.defaultParallelism, 4)
    df = spark.range(n_rows).selectExpr(
        "id % 5 AS team", "sin(id) AS margin", "id % 3 = 0 AS positive"
    )
    counts_df = curves._cumulative_counts_by_margin(df, keys)
    partition_sizes = [
        size for _, size in counts_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == n_rows
    assert max(partition_sizes) < 4000


def test_group_buckets_are_balanced_across_partitions(spark):
    df = spark.range(20_000).selectExpr(
        "'a' AS team", "sin(id) AS margin", "id % 3 = 0 AS positive"
    )
    assignments_df = curves._cumulative_counts_by_margin(df, ["team"]).select(
        F.spark_partition_id().alias("task"), "cell"
    )
    bucket_counts = [
        n for _, n in assignments_df.distinct().groupBy("task").count().collect()
    ]
    assert (
        len(bucket_counts) == spark.sparkContext.defaultParallelism
        and max(bucket_counts) - min(bucket_counts) <= 1
    )


def test_grouped_auc_is_exact_with_shared_bucket_boundaries(spark, monkeypatch):
    monkeypatch.setattr(curves, "ROWS_PER_TASK", 200)
    rng = np.random.default_rng(10)
    noise = rng.normal(size=(4, 1500))
    margins = np.array(
        [noise[0], 1 + noise[1] * 1e-9, noise[2].round(), np.maximum(noise[3], 0)]
    )
    labels = noise + rng.normal(size=noise.shape) > 0.5
    df = make_scored_df(spark, margins.ravel(), labels.ravel()).withColumn(
        "team", F.expr("nullif(id div 1500, 0)")
    )
    actual = {
        row.team or 0: (row.n, row.auc) for row in quality(df, ["team"]).collect()
    }
    assert actual == {
        team: (1500, approx(brute.roc_auc(margins[team], 1.0 * labels[team])))
        for team in range(4)
    }


@pytest.mark.parametrize("measure", [quality, approximate_areas])
@pytest.mark.parametrize(("labels", "area"), [([], 0), ([0, 0], 0), ([1, 1], 1)])
def test_auc_handles_empty_and_single_class_inputs(spark, measure, labels, area):
    metrics = measure(make_scored_df(spark, [1, 2], labels)).first()
    assert (metrics.n, metrics.auc, metrics.pr) == (len(labels), area, area)


@pytest.mark.parametrize("copies", [1, 500])
def test_counts_both_classes_in_ties_and_ignores_rows_with_nulls(spark, copies):
    pairs = [
        (None, True),
        (3.0, None),
        (2.0, True),
        *[(1.0, True), (1.0, False), (1.0, None)] * copies,
        (-1.0, False),
    ]
    df = create_local_df(
        spark,
        [{"margin": m, "positive": y} for m, y in pairs],
        "margin double, positive boolean",
    )
    metrics, n = quality(df).first(), copies + 1
    assert (metrics.n_positive, metrics.n_negative, metrics.auc) == (
        n,
        n,
        approx(1 - copies**2 / 2 / n**2),
    )


def test_positive_and_negative_zero_margins_tie(spark):
    assert quality(make_scored_df(spark, [0.0, -0.0], [1, 0])).first().auc == 0.5


def test_log_loss_is_not_clipped(spark):
    assert (
        quality(make_scored_df(spark, [-5000, 5000], [1, 1])).first().log_loss == 2500
    )


@pytest.mark.parametrize("case", ["rare positives", "large tie just below the top"])
def test_approximate_auc_is_within_tolerance_on_skewed_data(spark, case):
    rng = np.random.default_rng(9)
    margins = rng.normal(size=40_000)
    labels = margins + rng.normal(size=40_000) > (
        4.2 if case == "rare positives" else 0
    )
    if case != "rare positives":
        margins[:14_000], margins[0], labels[0] = 9, 10, True
    df = make_scored_df(spark, margins, labels)
    exact = quality(df).first()
    estimate = approximate_areas(df).first()
    assert estimate.auc == approx(exact.auc, abs=0.002)
    assert estimate.pr == approx(exact.pr, abs=0.005)


def test_rates_without_positives_are_null(spark):
    df = make_scored_df(spark, [-3, -4, -5], [0, 0, 0]).selectExpr(
        "*", "1 / (1 + exp(-margin)) AS probability"
    )
    assert {(row.tpr, row.ppv) for row in compute_curve_points(df).collect()} == {
        (None, 0)
    }
    assert {
        (row.tn, row.ppv, row.tpr, row.f1)
        for row in compute_confusion_matrices(df).collect()
    } == {(3, None, None, None)}
    deciles = compute_decile_metrics(df, "id").collect()
    assert {(row.decile, row.lift, row.captured) for row in deciles} == {
        (decile, None, None) for decile in (1, 4, 7)
    }
