"""Queries that evaluate stored models against ground-truth labels."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ebbwatch.customers import CUSTOMER_SPEC
from ebbwatch.errors import InputError
from ebbwatch.operators import curves
from ebbwatch.operators.cleaning import filter_labelled_rows
from ebbwatch.operators.model_sets import score_with_all_models, estimate_scoring_tasks
from ebbwatch.operators.models import CLASSIFIER_NAME, STAGE_TAG, STAGING
from ebbwatch.operators.ordering import first_row_per_group
from ebbwatch.operators.outcomes import with_next_label
from ebbwatch.operators.promotion import evaluate_promotion
from ebbwatch.operators.reshaping import deduplicate_by_key
from ebbwatch.queries.inputs import (
    read_dated_feed,
    load_served_model,
    read_feature_split,
)
from ebbwatch.runtime import run_concurrently
from ebbwatch.sources.artifacts import load_available_models
from ebbwatch.sources.feature_tables import labelled
from ebbwatch.sources.tables import read_table


def _read_classifier_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_versions").filter(
        F.col("model_name") == CLASSIFIER_NAME
    )


def _score_split(spark: SparkSession, data_dir: str, split: str = "test") -> DataFrame:
    return load_served_model(spark, data_dir).classifier.score_stored(
        labelled(read_feature_split(spark, data_dir, split))
    )


def roc_pr_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the served model's exact ROC AUC and PR AUC on the test table."""
    return curves.quality(_score_split(spark, data_dir)).select(
        "n_positive", "n_negative", "auc", "pr"
    )


def roc_pr_areas_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ROC AUC and PR AUC on train and test from about 1,000 thresholds each, as a cheap overfitting check."""

    def estimate_aucs(split: str) -> DataFrame:
        metrics_df = curves.approximate_areas(_score_split(spark, data_dir, split))
        return metrics_df.select(
            F.lit(split).alias("split"), "n", "n_positive", "auc", "pr"
        )

    train_metrics_df, test_metrics_df = run_concurrently(
        spark, partial(estimate_aucs, "train"), partial(estimate_aucs, "test")
    )
    return train_metrics_df.unionByName(test_metrics_df)


def roc_pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every point of the served model's ROC and precision-recall curves on the test table."""
    return curves.compute_curve_points(_score_split(spark, data_dir))


def threshold_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the served model's confusion matrices at thresholds from 5% to 95%, for choosing a decision threshold."""
    return curves.compute_confusion_matrices(_score_split(spark, data_dir))


def risk_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual and predicted churn in each risk decile."""
    return curves.compute_decile_metrics(_score_split(spark, data_dir), "row_id")


def version_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every loadable model version, each with its own preprocessing, on the same labelled customers."""
    subscribers_df = read_table(spark, data_dir, "subscribers")
    labelled_df = filter_labelled_rows(subscribers_df)
    if labelled_df.isEmpty():
        raise InputError("no customer row is both complete and labelled")
    models = load_available_models(_read_classifier_versions(spark, data_dir))
    # Count the unfiltered table to avoid scanning any columns.
    n_tasks = estimate_scoring_tasks(subscribers_df.count(), len(models))
    metrics_df = curves.quality(
        score_with_all_models(labelled_df, models, n_tasks), ["version"]
    )
    # All versions have the same n, so this is a single window partition with only one row per version.
    rank = F.row_number().over(
        Window.partitionBy("n").orderBy(F.desc("auc"), F.desc("version"))
    )
    return metrics_df.select(
        "version", "n", "auc", "pr", "log_loss", rank.alias("place")
    )


def area_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the served model's ROC AUC, PR AUC and mean churn probability per area."""
    scored_df = load_served_model(spark, data_dir).score_complete(
        filter_labelled_rows(read_table(spark, data_dir, "subscribers"))
    )
    return curves.quality(scored_df, ["area"]).select(
        "area", "n", "n_positive", "mean_probability", "auc", "pr"
    )


def daily_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the served model's accuracy, ROC AUC and log loss on each day's labelled feed records."""
    scored_df = load_served_model(spark, data_dir).score_complete(
        filter_labelled_rows(read_dated_feed(spark, data_dir))
    )
    metrics_df = curves.quality(
        deduplicate_by_key(scored_df, "record_id", "change_date", "margin", "positive"),
        ["change_date"],
    )
    return metrics_df.select(
        "change_date", "n", "n_positive", "accuracy", "auc", "log_loss"
    )


def promotion_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each Staging version significantly outperforms the served model.

    Only each customer's latest labelled record is used, so frequently updated customers cannot skew the result. A version
    whose feature layout differs from the served model's is always held, since it could not score callers' vectors.
    """
    candidates = load_available_models(
        _read_classifier_versions(spark, data_dir).filter(
            F.col("tags")[STAGE_TAG] == STAGING
        )
    )
    labelled_df = filter_labelled_rows(
        read_dated_feed(spark, data_dir).filter("customer_id IS NOT NULL")
    )
    latest_df = first_row_per_group(
        labelled_df, ["customer_id"], [F.desc("changed_at"), F.desc("record_id")]
    )
    return evaluate_promotion(
        latest_df.select(*CUSTOMER_SPEC.attributes, "positive"),
        load_served_model(spark, data_dir),
        candidates,
    )


def prediction_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each prediction for a customer who has not churned with the next label reported for that customer."""
    feed_df = read_table(spark, data_dir, "subscriber_feed").dropna(
        subset=["customer_id", "changed_at"]
    )
    scored_df = load_served_model(spark, data_dir).score_customers(feed_df)
    records_df = scored_df.select(
        "record_id",
        "customer_id",
        "changed_at",
        CUSTOMER_SPEC.label,
        "probability",
        "prediction",
    )
    is_scored_and_active = F.isnotnull("probability") & ~F.col(
        CUSTOMER_SPEC.label
    ).eqNullSafe(CUSTOMER_SPEC.left)
    outcome = F.col("outcome")
    return with_next_label(records_df, is_scored_and_active).select(
        "record_id",
        "customer_id",
        "probability",
        outcome["record_id"].alias("outcome_record_id"),
        outcome[CUSTOMER_SPEC.label].alias("outcome_churn"),
        "outcome.wait_seconds",
        (
            (F.col("prediction") == 1)
            == (outcome[CUSTOMER_SPEC.label] == CUSTOMER_SPEC.left)
        ).alias("came_true"),
    )
