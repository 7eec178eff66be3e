"""Streaming scoring of raw customer records across changes to the model and its preprocessing."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ebbwatch.customers import CUSTOMER_SPEC, FeatureSpec
from ebbwatch.operators.cleaning import rejection_reason
from ebbwatch.operators.joins import as_of_join
from ebbwatch.operators.model_sets import score_by_version
from ebbwatch.operators.models import CLASSIFIER_NAME, Model
from ebbwatch.operators.stages import resolve_load_outcomes
from ebbwatch.runtime import run_concurrently
from ebbwatch.sources.artifacts import load_available_models
from ebbwatch.sources.load_log import ATTEMPT_SCHEMA, summarize_serving_status
from ebbwatch.sources.tables import overwrite, read_with_table_schema, read_batches
from ebbwatch.streaming.batches import CATCH_UP_TRIGGER, StreamDeduplicator, Pace
from ebbwatch.streaming.serving import ServedModel, add_serving_metadata

_SCHEMA = (
    "record_id bigint, customer_id string, published_at timestamp_ntz, status string, reason string,"
    " model_version bigint, last_loaded timestamp_ntz, probability double, prediction double, model_stage string,"
    " scored_at timestamp_ntz"
)


def _score(
    records: DataFrame, models: list[Model], spec: FeatureSpec = CUSTOMER_SPEC
) -> DataFrame:
    """Validate and score records that already have ``model_version`` and ``last_loaded`` columns."""
    no_model = F.isnull("model_version")
    is_unscorable = F.isnotnull("reason")
    validated = records.withColumn(
        "reason",
        F.when(no_model, "no_model").otherwise(rejection_reason(records, spec)),
    )

    def null_if_unscorable(name: str) -> Column:
        return F.when(~is_unscorable, F.col(name)).alias(name)

    scored = score_by_version(validated, models, F.col("model_version")).select(
        "record_id",
        "customer_id",
        "published_at",
        F.when(no_model, "no_model")
        .when(is_unscorable, "rejected")
        .otherwise("ok")
        .alias("status"),
        "reason",
        "model_version",
        "last_loaded",
        null_if_unscorable("probability"),
        null_if_unscorable("prediction"),
    )
    return add_serving_metadata(scored)


def score_live(served: ServedModel, records: DataFrame) -> DataFrame:
    """Score a batch with the registry's current Production model."""
    model = served.refresh()
    loaded_at = F.lit(served.last_loaded and served.last_loaded.isoformat()).cast(
        "timestamp_ntz"
    )
    df = records.withColumns(
        {
            "model_version": F.lit(model and model.version).cast("bigint"),
            "last_loaded": loaded_at,
        }
    )
    return (
        _score(df, [model], model.require_encoder().spec) if model else _score(df, [])
    )


@dataclass(frozen=True)
class StageEventScorer:
    """A scorer that starts without a model and tries to load the selected Production version after each stage event.

    Both tables are re-read for every batch, and the full history of load attempts is written to ``attempts_path``.
    """

    versions_path: str
    events_path: str
    attempts_path: str
    model_name: str = CLASSIFIER_NAME

    def score(self, records: DataFrame) -> DataFrame:
        """Score each record with the model loaded as of its ``published_at``, even if the record arrives late."""
        spark = records.sparkSession
        model_filter = F.col("model_name") == self.model_name
        versions = read_with_table_schema(
            spark, self.versions_path, "model_versions"
        ).filter(model_filter)
        events = read_with_table_schema(spark, self.events_path, "stage_events").filter(
            model_filter
        )
        loads = events.selectExpr(
            "model_name AS scorer", "changed_at AS tried_at", "'refresh' AS cause"
        ).distinct()
        error = F.when(
            F.isnull("model_version"), "no version is in Production, or it is lost"
        ).alias("error")
        outcomes = resolve_load_outcomes(loads, versions, events, self.model_name)
        attempts = overwrite(
            outcomes.select("scorer", "tried_at", "cause", "model_version", error),
            self.attempts_path,
        )

        successes = attempts.filter("error IS NULL")
        models = load_available_models(
            versions.join(successes, F.col("version") == F.col("model_version"), "semi")
        )
        history = successes.selectExpr(
            "scorer", "tried_at AS since", "model_version", "tried_at AS last_loaded"
        )
        routed = as_of_join(
            records.withColumn("scorer", F.lit(self.model_name)),
            "published_at",
            history,
            "scorer",
        )
        return _score(routed, models)

    def status(self, spark: SparkSession) -> DataFrame:
        """Return the scorer's health, loaded version and load time. Empty until the first load attempt."""
        return summarize_serving_status(
            read_batches(spark, self.attempts_path, ATTEMPT_SCHEMA)
        )


class RecordScoring:
    """Writes each feed record exactly once, to ``scores`` or, with a reason, ``quarantine``. ``read`` unions both."""

    def __init__(self, spark: SparkSession, output_path: str):
        self.spark, self.path = spark, output_path

    def start(
        self,
        feed_path: str,
        score_batch: Callable[[DataFrame], DataFrame],
        trigger: Pace = CATCH_UP_TRIGGER,
    ) -> StreamingQuery:
        """Start the query. ``score_batch`` is ``score_live`` bound to a served model, or ``StageEventScorer.score``."""
        deduplicator = StreamDeduplicator(
            self.spark, self.path, "record_id", "published_at"
        )

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            scores = batch_df.filter("status = 'ok'").drop("reason")
            errors = batch_df.filter("status != 'ok'").drop("probability", "prediction")
            run_concurrently(
                batch_df.sparkSession,
                lambda: overwrite(scores, f"{self.path}/scores/batch_id={batch_id}"),
                lambda: overwrite(
                    errors, f"{self.path}/quarantine/batch_id={batch_id}"
                ),
            )

        def process_batch(records: DataFrame, batch_id: int) -> None:
            deduplicator.pass_on_new(score_batch(records), batch_id, write_batch)

        return trigger.start(
            trigger.read(self.spark, feed_path, "subscriber_feed"),
            self.path,
            process_batch,
        )

    def read(self) -> DataFrame:
        scores, errors = (
            read_batches(self.spark, f"{self.path}/{name}", _SCHEMA)
            for name in ("scores", "quarantine")
        )
        return scores.unionByName(errors)
