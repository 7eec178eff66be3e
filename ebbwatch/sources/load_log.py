"""Log of model load attempts. A scorer's loaded model may lag behind the version the registry would select."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.runtime import create_local_df
from ebbwatch.sources import files

ATTEMPT_SCHEMA = "scorer string, tried_at timestamp_ntz, cause string, model_version bigint, error string"


def summarize_serving_status(attempts: DataFrame) -> DataFrame:
    """Return ``healthy``, the current ``model_version``, ``last_loaded`` and ``last_error`` for each scorer.

    A failed refresh keeps the previous model, while a failed startup leaves no model loaded.
    """
    changes_model = F.isnull("error") | (F.col("cause") == "startup")
    status_df = attempts.groupBy("scorer").agg(
        F.max(F.when(changes_model, F.struct("tried_at", "model_version"))).alias(
            "held"
        ),
        F.max(F.struct("tried_at", "error"))["error"].alias("last_error"),
    )
    is_healthy = F.isnotnull("held.model_version")
    last_loaded = F.when(is_healthy, F.col("held.tried_at")).alias("last_loaded")
    return status_df.select(
        "scorer",
        is_healthy.alias("healthy"),
        "held.model_version",
        last_loaded,
        "last_error",
    )


class LoadLog:
    """Stores each load attempt in its own JSON file to avoid write conflicts between scorers."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def record(self, attempt: dict) -> None:
        content = attempt | {"tried_at": attempt["tried_at"].isoformat()}
        files.write_json(self.spark, f"{self.path}/{uuid.uuid4().hex}.json", content)

    def attempts(self) -> DataFrame:
        if not files.exists(self.spark, self.path):
            return create_local_df(self.spark, [], ATTEMPT_SCHEMA)
        return (
            self.spark.read.schema(ATTEMPT_SCHEMA)
            .json(self.path)
            .filter("tried_at IS NOT NULL")
        )
