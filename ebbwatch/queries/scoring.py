"""Queries that score feature vectors, customers and requests with stored models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.customers import CUSTOMER_SPEC
from ebbwatch.errors import ModelUnavailableError
from ebbwatch.functions.logistic import probability
from ebbwatch.operators.attribution import feature_contributions, top_contributions
from ebbwatch.operators.cleaning import filter_complete_rows
from ebbwatch.operators.models import CLASSIFIER_NAME
from ebbwatch.operators.ordering import first_row_per_group, top_k_per_group
from ebbwatch.operators.requests import explode_accepted_requests
from ebbwatch.operators.reshaping import filter_without_pushdown, deduplicate_by_key
from ebbwatch.plans.scoring import DailyScores, run_batch_predict, run_customer_scoring
from ebbwatch.queries.inputs import load_served_model, read_feature_split
from ebbwatch.runtime import create_local_df, new_scratch_path
from ebbwatch.sources.artifacts import load_production_models
from ebbwatch.sources.tables import read_table

CALL_LIST_LENGTH = 20
N_REASONS = 3


def logistic_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the served model's margin, probability and predicted class for every row of the test table."""
    scored = load_served_model(spark, data_dir).classifier.score_stored(
        read_feature_split(spark, data_dir, "test")
    )
    return scored.select("row_id", "churn", "margin", "probability", "prediction")


def batch_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score logged requests with the Production model, returning one row per feature row or rejected request."""
    versions, requests = (
        read_table(spark, data_dir, name)
        for name in ("model_versions", "predict_requests")
    )
    predictions = run_batch_predict(
        versions, requests, new_scratch_path(spark, "answers")
    )
    return predictions.select(
        "request_id", "position", "status", "prediction", "model_version", "model_stage"
    )


def score_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a churn score and a count of unseen categories for every customer row."""
    versions, customers = (
        read_table(spark, data_dir, name) for name in ("model_versions", "subscribers")
    )
    scores = run_customer_scoring(
        versions, customers, new_scratch_path(spark, "scores")
    )
    return scores.select(
        "row_id",
        "customer_id",
        "probability",
        "prediction",
        "n_unseen",
        "model_version",
    )


def _get_active_customers(scored: DataFrame) -> DataFrame:
    """Return each customer's latest row, provided it has a score and is not labelled as churned."""
    is_active = F.isnotnull("margin") & ~F.col(CUSTOMER_SPEC.label).eqNullSafe(
        CUSTOMER_SPEC.left
    )
    customers = scored.filter("customer_id IS NOT NULL").withColumn(
        "remains", is_active
    )
    return (
        first_row_per_group(customers, ["customer_id"], [F.desc("row_id")])
        .filter("remains")
        .drop("remains")
    )


def top_risk_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retention call list: the 20 active customers with the highest churn risk in each area."""
    scored = load_served_model(spark, data_dir).score_customers(
        read_table(spark, data_dir, "subscribers")
    )
    ranked = top_k_per_group(
        _get_active_customers(scored),
        ["area"],
        [F.desc("margin"), "customer_id"],
        CALL_LIST_LENGTH,
    )
    risk = probability(F.col("margin")).alias("probability")
    return ranked.select("area", F.col("place").alias("risk_rank"), "customer_id", risk)


def daily_scoring_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the daily score table from the full feed and summarise it by change date."""
    scores = DailyScores(spark, new_scratch_path(spark, "daily-scores"))
    scores.load(
        load_served_model(spark, data_dir),
        read_table(spark, data_dir, "subscriber_feed"),
    )
    return scores.summary()


def rollback_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise, per caller, how a rollback to the previous Production version would change predictions.

    Returns an empty DataFrame if there is no compatible version to roll back to.
    """
    try:
        current, previous = load_production_models(
            read_table(spark, data_dir, "model_versions"), CLASSIFIER_NAME, 2
        )
    except ModelUnavailableError:
        current = previous = None
    if current is None or current.classifier.width != previous.classifier.width:
        bigint_columns = (
            "caller_id",
            "current_version",
            "previous_version",
            "n_rows",
            "n_to_churn",
            "n_to_stay",
        )
        return create_local_df(
            spark,
            [],
            ", ".join(
                [*(f"{name} bigint" for name in bigint_columns), "mean_shift double"]
            ),
        )

    requests = read_table(spark, data_dir, "predict_requests").filter(
        "caller_id IS NOT NULL"
    )
    current_scores = current.classifier.score(
        explode_accepted_requests(requests, current.classifier.width, "caller_id")
    )
    paired_scores = previous.classifier.score(
        current_scores.withColumn("served", F.struct("probability", "prediction"))
    )
    prediction_diff = (F.col("prediction") - F.col("served.prediction")).alias("flip")
    probability_diff = F.abs(F.col("probability") - F.col("served.probability")).alias(
        "shift"
    )
    by_caller = deduplicate_by_key(
        paired_scores,
        "request_id",
        "position",
        "caller_id",
        prediction_diff,
        probability_diff,
    ).groupBy("caller_id")
    return by_caller.agg(
        F.lit(current.version).cast("bigint").alias("current_version"),
        F.lit(previous.version).cast("bigint").alias("previous_version"),
        F.count("*").alias("n_rows"),
        F.count_if(F.col("flip") > 0).alias("n_to_churn"),
        F.count_if(F.col("flip") < 0).alias("n_to_stay"),
        F.avg("shift").alias("mean_shift"),
    )


def churn_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three features that most increase each predicted churner's risk, to guide retention calls.

    ``effect`` is the feature's contribution to the margin, relative to the average training row.
    """
    model = load_served_model(spark, data_dir)
    reasons = top_contributions(
        feature_contributions(model, read_feature_split(spark, data_dir, "train")),
        N_REASONS,
    )
    encoded = model.encoder.transform(
        filter_complete_rows(read_table(spark, data_dir, "subscribers"))
    )
    at_risk = filter_without_pushdown(model.classifier.score(encoded), "margin > 0")
    exploded = at_risk.select(
        "row_id",
        "customer_id",
        "probability",
        F.posexplode(reasons).alias("place", "reason"),
    )
    return exploded.select(
        "row_id",
        (F.col("place") + 1).alias("place"),
        "customer_id",
        "probability",
        "reason.*",
    )
