"""History tables for the metrics and parameters reported by runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.operators.runs import explode_metrics, explode_params
from ebbwatch.sources.partitioned_table import PartitionedTable, safe_partition_value

_PARTITION_COLUMN = "experiment_folder"
_METRICS_SCHEMA = "position int, run_name string, metric string, value double, logged_at timestamp_ntz"
_PARAMS_SCHEMA = "param string, started_at timestamp_ntz, value string"


class RunHistory:
    """Metric and parameter tables, partitioned by experiment. Loading reports is idempotent."""

    def __init__(self, spark: SparkSession, root: str):
        def build_table(
            name: str, columns_ddl: str, key_column: str
        ) -> PartitionedTable:
            schema = f"run_id bigint, experiment string, {columns_ddl}, {_PARTITION_COLUMN} string"
            return PartitionedTable(
                spark,
                f"{root}/{name}",
                schema,
                _PARTITION_COLUMN,
                ["run_id", key_column],
            )

        self.metrics = build_table("metrics", _METRICS_SCHEMA, "position")
        self.params = build_table("params", _PARAMS_SCHEMA, "param")

    def load_metrics(self, reports: DataFrame) -> None:
        self.metrics.append_missing(
            explode_metrics(reports).withColumn(
                _PARTITION_COLUMN, safe_partition_value(F.col("experiment"))
            )
        )

    def load_params(self, reports: DataFrame) -> None:
        self.params.append_missing(
            explode_params(reports).withColumn(
                _PARTITION_COLUMN, safe_partition_value(F.col("experiment"))
            )
        )
