"""Persistent storage shared across job runs."""

from __future__ import annotations

from pyspark.sql import SparkSession

from ebbwatch.sources.registry import ModelRegistry
from ebbwatch.sources.run_log import RunLog


class Workspace:
    """The model registry, run log and quarantine, under one root directory on shared storage."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.registry = ModelRegistry(spark, f"{root}/registry")
        self.runs = RunLog(spark, f"{root}/runs")

    def quarantine(self, run_id: int) -> str:
        """Return the quarantine directory for a run's rejected lines and rows."""
        return f"{self.root}/quarantine/{run_id}"
