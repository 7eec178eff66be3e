"""Queries for ingesting and validating raw input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.operators import requests
from ebbwatch.operators.cleaning import cast_numeric_or_drop, build_validation_report
from ebbwatch.operators.exports import infer_columns
from ebbwatch.operators.models import CLASSIFIER_NAME
from ebbwatch.plans.ingest import CurrentCustomers, ExportStore, load_request_bodies
from ebbwatch.runtime import new_scratch_path
from ebbwatch.sources.tables import read_table


def csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV exports into one typed customer table, quarantining invalid files and lines."""
    store = ExportStore(spark, new_scratch_path(spark, "exports"))
    store.load(read_table(spark, data_dir, "export_lines"))
    return store.customers.read()


def csv_schema_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the data type and model role of each column in each CSV export."""
    return infer_columns(read_table(spark, data_dir, "export_lines"))


def clean_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast ``total_charges`` to a number, dropping customers whose value cannot be parsed."""
    customers = read_table(spark, data_dir, "subscribers").select(
        "row_id", "customer_id", "total_charges"
    )
    return cast_numeric_or_drop(customers, "total_charges")


def input_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the null and invalid values in each customer column that would affect training."""
    return build_validation_report(read_table(spark, data_dir, "subscribers"))


def request_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw JSON requests and return their status, plus the shape and sum of absolute values of valid matrices."""
    output_dir = new_scratch_path(spark, "requests")
    bodies = read_table(spark, data_dir, "request_bodies")
    accepted, quarantined = load_request_bodies(
        bodies, f"{output_dir}/accepted", f"{output_dir}/quarantine"
    )
    matrix_stats = accepted.select(
        "body_id",
        F.lit("ok").alias("status"),
        F.size("features").alias("n_rows"),
        F.size(F.col("features")[0]).alias("width"),
        F.aggregate(
            F.flatten("features"), F.lit(0.0), lambda acc, x: acc + F.abs(x)
        ).alias("abs_sum"),
    )
    return matrix_stats.unionByName(
        quarantined.select("body_id", "status"), allowMissingColumns=True
    )


def signature_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the logged requests that match each model version's input signature, as a pre-promotion check."""
    versions = read_table(spark, data_dir, "model_versions").filter(
        F.col("model_name") == CLASSIFIER_NAME
    )
    widths = versions.filter("artifact IS NOT NULL").select(
        "version", F.size("artifact.coefficients").alias("width")
    )
    return requests.check_signatures(
        read_table(spark, data_dir, "predict_requests"), widths
    )


def subscriber_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the change feed into the customer table and return the latest row for each customer."""
    customers = CurrentCustomers(spark, new_scratch_path(spark, "customers"))
    customers.load(read_table(spark, data_dir, "subscribers"))
    customers.merge_feed(read_table(spark, data_dir, "subscriber_feed"))
    return customers.read()
