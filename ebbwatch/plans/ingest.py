"""Ingest raw input into typed tables. Invalid records are quarantined with a rejection reason."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.customers import COLUMN_NAMES, CUSTOMER_SPEC, CUSTOMER_SCHEMA, FeatureSpec
from ebbwatch.operators.exports import (
    filter_accepted_lines,
    parse_exports,
    rejected_lines,
)
from ebbwatch.operators.ordering import first_row_per_group
from ebbwatch.operators.requests import parse_request_bodies
from ebbwatch.runtime import materialize, run_concurrently
from ebbwatch.sources import files
from ebbwatch.sources.csv_files import read_lines
from ebbwatch.sources.keyed_table import KeyedTable, SummaryTable
from ebbwatch.sources.tables import SCHEMAS, overwrite


def read_customers(
    spark: SparkSession,
    source: str | DataFrame,
    quarantine_path: str,
    spec: FeatureSpec = CUSTOMER_SPEC,
    needs_label: bool = True,
) -> DataFrame:
    """Read customer rows from a table, CSV files with headers, or a table of raw lines from such files.

    CSV files must contain the columns in ``spec``. Rejected files and lines are written to ``quarantine_path``.
    """
    if isinstance(source, str):
        source = (
            spark.read.parquet(source)
            if files.is_parquet_path(spark, source)
            else read_lines(spark, source)
        )
    if set(source.columns) != {"file_id", "line_no", "line"}:
        return source
    spec.require(column.name for column in spec.export_columns)
    parsed = materialize(parse_exports(source, spec, needs_label))
    overwrite(rejected_lines(parsed), quarantine_path)
    return filter_accepted_lines(parsed)


class ExportStore:
    """Storage for the typed rows and rejected lines of all ingested CSV exports."""

    def __init__(self, spark: SparkSession, root: str):
        customers_schema = f"file_id bigint, line_no bigint, {CUSTOMER_SCHEMA}"
        quarantine_schema = f"{SCHEMAS['export_lines']}, reason string"
        self.spark = spark
        self.customers = KeyedTable(
            spark, f"{root}/customers", customers_schema, ["file_id"], hot_keys=True
        )
        self.quarantine = KeyedTable(
            spark, f"{root}/quarantine", quarantine_schema, ["file_id"], hot_keys=True
        )

    def load(self, lines: DataFrame) -> None:
        """Upsert whole files. A file's existing rows are cleared from both tables, even if one gets no new rows."""
        parsed = materialize(parse_exports(lines))
        file_ids = lines.select("file_id").distinct()
        run_concurrently(
            self.spark,
            lambda: self.customers.upsert(
                filter_accepted_lines(parsed), cleared=file_ids
            ),
            lambda: self.quarantine.upsert(rejected_lines(parsed), cleared=file_ids),
        )


class CurrentCustomers:
    """The current record for each customer: their latest change, or their last loaded row if they have no changes.

    Each row stores its ordering key (``changed_at``, ``sequence``), so merges are idempotent, the change feed can
    be merged in arbitrary batches, and each merge only writes its own rows.
    """

    def __init__(self, spark: SparkSession, root: str):
        schema = f"{CUSTOMER_SCHEMA}, changed_at timestamp_ntz, sequence bigint"
        self.spark = spark
        self.table = SummaryTable(
            spark, f"{root}/customers", schema, ["customer_id"], self._latest
        )
        self.quarantine = KeyedTable(
            spark,
            f"{root}/quarantine",
            f"{schema}, reason string",
            ["reason", "sequence"],
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("sequence")

    def load(self, subscribers: DataFrame) -> None:
        snapshot = subscribers.selectExpr(
            *COLUMN_NAMES,
            "CAST(null AS timestamp_ntz) AS changed_at",
            "row_id AS sequence",
        )
        self._merge(
            snapshot, F.when(F.isnull("customer_id"), "loaded row without customer_id")
        )

    def merge_feed(self, feed: DataFrame) -> None:
        """Upsert customers from the change feed. Changes without a customer ID or timestamp are quarantined."""
        changes = feed.selectExpr(*COLUMN_NAMES, "changed_at", "record_id AS sequence")
        reason = F.when(F.isnull("customer_id"), "change without customer_id")
        self._merge(
            changes, reason.when(F.isnull("changed_at"), "change without changed_at")
        )

    def _merge(self, df: DataFrame, reason: Column) -> None:
        run_concurrently(
            self.spark,
            lambda: self.table.add(self._latest(df.filter(reason.isNull()))),
            lambda: self.quarantine.upsert(
                df.withColumn("reason", reason).dropna(subset=["reason"]).distinct()
            ),
        )

    @staticmethod
    def _latest(df: DataFrame) -> DataFrame:
        return first_row_per_group(
            df, ["customer_id"], [F.desc("changed_at"), F.desc("sequence")]
        )


def load_request_bodies(
    bodies: DataFrame, accepted_path: str, quarantine_path: str
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate and parse JSON requests, then write and return the accepted and quarantine tables.

    Accepted requests are stored as typed matrices. Quarantined requests keep their body and status.
    """
    parsed = parse_request_bodies(bodies.distinct())
    parsed = materialize(
        parsed.withColumn("body", F.when(F.col("status") != "ok", F.col("body")))
    )
    accepted, quarantined = run_concurrently(
        bodies.sparkSession,
        lambda: overwrite(
            parsed.filter("status = 'ok'").drop("body", "status"), accepted_path
        ),
        lambda: overwrite(
            parsed.filter("status != 'ok'").drop("features"), quarantine_path
        ),
    )
    return accepted, quarantined
