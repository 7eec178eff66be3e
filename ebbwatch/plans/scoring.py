"""Batch scoring jobs that write predictions from the Production model."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.operators.models import CLASSIFIER_NAME, Model
from ebbwatch.operators.requests import score_requests_with_classifier
from ebbwatch.operators.reshaping import deduplicate_by_key
from ebbwatch.runtime import materialize, run_concurrently
from ebbwatch.sources.artifacts import load_production_model
from ebbwatch.sources.partitioned_table import PartitionedTable
from ebbwatch.sources.tables import overwrite


def write_predictions(
    scored_df: DataFrame, predictions_path: str, quarantine_path: str
) -> DataFrame:
    """Write predictions and quarantined requests to separate paths, and return the union of the written tables.

    ``scored_df`` should already be materialized, since both writes read it.
    """
    predictions_df, quarantined_df = run_concurrently(
        scored_df.sparkSession,
        lambda: overwrite(
            scored_df.filter("status = 'ok'").drop("reason", "rejected_features"),
            predictions_path,
        ),
        lambda: overwrite(
            scored_df.filter("status != 'ok'").drop("probability", "prediction"),
            quarantine_path,
        ),
    )
    return predictions_df.unionByName(quarantined_df, allowMissingColumns=True)


def run_batch_predict(
    versions_df: DataFrame,
    requests_df: DataFrame,
    output_path: str,
    model_name: str = CLASSIFIER_NAME,
) -> DataFrame:
    """Score and deduplicate encoded requests, writing to ``predictions`` and ``quarantine`` under ``output_path``."""
    model = load_production_model(versions_df, model_name)
    scored_df = materialize(
        score_requests_with_classifier(model.classifier, requests_df).distinct()
    ).withColumns(model.stamp())
    return write_predictions(
        scored_df, f"{output_path}/predictions", f"{output_path}/quarantine"
    )


def run_customer_scoring(
    versions_df: DataFrame,
    customers_df: DataFrame,
    output_path: str,
    model_name: str = CLASSIFIER_NAME,
) -> DataFrame:
    """Score raw customer rows and write them without attribute columns. Rows that cannot be encoded get a null score."""
    model = load_production_model(versions_df, model_name)
    scored_df = model.score_customers(customers_df).drop(*model.encoder.spec.attributes)
    return overwrite(scored_df.withColumns(model.stamp()), output_path)


class DailyScores:
    """A table with one score per feed record, partitioned by ``change_date``."""

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            "record_id bigint, customer_id string, published_date date, probability double, prediction double,"
            " model_version bigint, model_stage string, scored_at timestamp_ntz, change_date date"
        )
        self.table = PartitionedTable(spark, path, schema, "change_date", ["record_id"])

    def load(
        self,
        model: Model,
        feed_df: DataFrame,
        first_day: date = date.min,
        last_day: date = date.max,
    ) -> None:
        """Score the records published from ``first_day`` to ``last_day``, inclusive.

        Late-arriving records are appended to their partition without rewriting it. Reloading a day is idempotent.
        """
        published_filter = f"published_at BETWEEN timestamp_ntz'{first_day}' AND timestamp_ntz'{last_day} 23:59:59.999999'"
        scores_df = deduplicate_by_key(
            model.score_customers(
                feed_df.filter(published_filter).filter("changed_at IS NOT NULL")
            ),
            "record_id",
            "customer_id",
            "probability",
            "prediction",
            F.to_date("published_at").alias("published_date"),
            F.to_date("changed_at").alias("change_date"),
        )
        self.table.append_missing(scores_df.withColumns(model.stamp()))

    def summary(self) -> DataFrame:
        """Return record counts, late-arrival counts and prediction statistics per change date."""
        by_date = self.table.read().groupBy("change_date")
        return by_date.agg(
            F.count("*").alias("n_records"),
            F.count_if(F.col("published_date") > F.col("change_date")).alias("n_late"),
            F.count("probability").alias("n_scored"),
            F.count_if(F.col("prediction") == 1).alias("n_churn"),
            F.avg("probability").alias("mean_probability"),
        )
