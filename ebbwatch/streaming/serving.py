"""Serving a stream of scoring requests across model version changes.

Scored requests are written to ``predictions`` and rejected requests to ``quarantine``, in one directory per
micro-batch that is overwritten on replay.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ebbwatch.errors import ModelUnavailableError
from ebbwatch.functions.times import utc_now
from ebbwatch.operators.joins import as_of_join
from ebbwatch.operators.models import CLASSIFIER_NAME, PRODUCTION, Model
from ebbwatch.operators.requests import answer, score_requests_with_classifier
from ebbwatch.operators.stages import get_loaded_model_history, resolve_load_outcomes
from ebbwatch.plans.scoring import write_predictions
from ebbwatch.runtime import materialize, now
from ebbwatch.sources.registry import ModelRegistry
from ebbwatch.sources.tables import read_with_table_schema, read_batches
from ebbwatch.streaming.batches import CATCH_UP_TRIGGER, StreamDeduplicator, Pace

log = logging.getLogger(__name__)

PREDICTION_SCHEMA = (
    "request_id bigint, position int, caller_id bigint, server_id bigint, received_at timestamp_ntz, status string,"
    " probability double, prediction double, reason string, rejected_features array<array<double>>,"
    " model_version bigint, model_stage string, scored_at timestamp_ntz"
)


def add_serving_metadata(df: DataFrame) -> DataFrame:
    """Add ``model_stage`` and ``scored_at`` to a DataFrame that has a ``model_version`` column."""
    stage = F.when(F.isnotnull("model_version"), PRODUCTION)
    return df.withColumns({"model_stage": stage, "scored_at": utc_now()})


class ServedModel:
    """A registry's Production model, refreshed on each use.

    Starts without a model if none can be loaded, and keeps the previous model if a reload fails. Each attempt whose
    outcome differs from the previous one is recorded in the registry's load log under the ``scorer`` name.
    """

    def __init__(
        self,
        registry: ModelRegistry,
        name: str = CLASSIFIER_NAME,
        scorer: str = "default",
    ):
        self.registry = registry
        self.name = name
        self.scorer = scorer
        self.model: Model | None = None
        self.last_loaded: datetime | None = None
        self._outcome: dict | None = None
        self.refresh()

    def refresh(self) -> Model | None:
        try:
            model = self.registry.production(self.name)
            outcome = {"model_version": model.version}
        except (ModelUnavailableError, PySparkException, Py4JJavaError) as error:
            model, outcome = None, {"error": str(error)}
        if outcome != self._outcome:
            attempt = {
                "scorer": self.scorer,
                "tried_at": now(),
                "cause": "refresh" if self._outcome else "startup",
            }
            self.registry.loads.record(attempt | outcome)
            self._outcome = outcome
            if model:
                self.model, self.last_loaded = model, attempt["tried_at"]
            else:
                log.warning(
                    "%s keeps version %s: %s",
                    self.scorer,
                    self.model and self.model.version,
                    outcome["error"],
                )
        return self.model

    def current(self) -> Model:
        """Refresh and return the model, raising ``ModelUnavailableError`` if none is loaded."""
        if self.refresh() is None:
            raise ModelUnavailableError(self._outcome["error"])
        return self.model

    def answer(self, requests: DataFrame) -> DataFrame:
        """Score requests with the current model, or reject them all as ``no_model`` if none is loaded."""
        if model := self.refresh():
            return score_requests_with_classifier(
                model.classifier, requests
            ).withColumns(model.stamp())
        types = {
            "model_version": "bigint",
            "intercept": "double",
            "coefficients": "array<double>",
        }
        return add_serving_metadata(
            answer(
                requests.withColumns(
                    {name: F.lit(None).cast(types[name]) for name in types}
                ),
                None,
            )
        )


def in_force(model: Model | ServedModel) -> Model:
    """Return the model for the next micro-batch: a ``ServedModel``'s current version, or a fixed model as is."""
    return model.current() if isinstance(model, ServedModel) else model


@dataclass(frozen=True)
class ServerFleet:
    """A set of servers, each serving the model it last loaded. All three tables are re-read for every batch."""

    versions_path: str
    events_path: str
    loads_path: str
    model_name: str = CLASSIFIER_NAME

    def answer(self, requests: DataFrame) -> DataFrame:
        """Score each request with its server's model as of ``received_at``, even if the request is logged late."""
        spark = requests.sparkSession
        outcomes = resolve_load_outcomes(
            read_with_table_schema(spark, self.loads_path, "server_loads"),
            read_with_table_schema(spark, self.versions_path, "model_versions"),
            read_with_table_schema(spark, self.events_path, "stage_events"),
            self.model_name,
        )
        history = materialize(get_loaded_model_history(outcomes))
        min_width, max_width = history.selectExpr(
            "min(array_size(coefficients))", "max(array_size(coefficients))"
        ).first()
        routed = as_of_join(requests, "received_at", history, "server_id")
        return add_serving_metadata(
            answer(routed, max_width if min_width == max_width else None)
        )


class RequestScoring:
    """Scores each request in a stream exactly once. ``read`` returns the union of predictions and rejections."""

    def __init__(self, spark: SparkSession, output_path: str):
        self.spark, self.path = spark, output_path

    def start(
        self,
        requests_path: str,
        score_batch: Callable[[DataFrame], DataFrame],
        trigger: Pace = CATCH_UP_TRIGGER,
    ) -> StreamingQuery:
        """Start the query. ``score_batch`` is the ``answer`` method of a ``ServedModel`` or a ``ServerFleet``."""
        deduplicator = StreamDeduplicator(
            self.spark, self.path, "request_id", "received_at"
        )

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            partition = f"batch_id={batch_id}"
            write_predictions(
                batch_df,
                f"{self.path}/predictions/{partition}",
                f"{self.path}/quarantine/{partition}",
            )

        def process_batch(requests: DataFrame, batch_id: int) -> None:
            deduplicator.pass_on_new(score_batch(requests), batch_id, write_batch)

        return trigger.start(
            trigger.read(self.spark, requests_path, "predict_requests"),
            self.path,
            process_batch,
        )

    def read(self) -> DataFrame:
        predictions = read_batches(
            self.spark, f"{self.path}/predictions", PREDICTION_SCHEMA
        )
        return predictions.unionByName(
            read_batches(self.spark, f"{self.path}/quarantine", PREDICTION_SCHEMA)
        )
