"""Source table schemas and Parquet read/write helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.customers import CUSTOMER_SCHEMA
from ebbwatch.errors import InputError
from ebbwatch.runtime import create_local_df
from ebbwatch.sources import files

SCHEMAS = {
    "subscribers": f"row_id bigint, {CUSTOMER_SCHEMA}",
    "subscriber_feed": f"record_id bigint, changed_at timestamp_ntz, published_at timestamp_ntz, {CUSTOMER_SCHEMA}",
    "export_lines": "file_id bigint, line_no bigint, line string",
    "predict_requests": (
        "request_id bigint, caller_id bigint, server_id bigint, received_at timestamp_ntz,"
        " features array<array<double>>"
    ),
    "request_bodies": "body_id bigint, received_at timestamp_ntz, body string",
    "model_versions": (
        "model_name string, version bigint, run_id bigint, created_at timestamp_ntz, tags map<string, string>,"
        " artifact struct<intercept double, coefficients array<double>, encoder array<struct<"
        "column_name string, kind string, categories array<string>, mean double, stddev double>>>"
    ),
    "stage_events": "event_id bigint, changed_at timestamp_ntz, model_name string, version bigint, stage string",
    "server_loads": "load_id bigint, tried_at timestamp_ntz, server_id bigint, cause string",
    "run_reports": (
        "run_id bigint, experiment string, run_name string, status string, started_at timestamp_ntz,"
        " ended_at timestamp_ntz, model_name string,"
        " metrics array<struct<name string, value double, logged_at timestamp_ntz>>, params map<string, string>"
    ),
    "drift_results": "result_id bigint, written_at timestamp_ntz, body string",
}


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_with_table_schema(
    spark: SparkSession, path: str, table_name: str
) -> DataFrame:
    """Read Parquet with the named table's schema. Raise on missing columns, which Spark would fill with nulls."""
    df = spark.read.schema(SCHEMAS[table_name]).parquet(path)
    actual_columns = spark.read.parquet(path).columns
    if missing_columns := [
        column for column in df.columns if column not in actual_columns
    ]:
        raise InputError(
            f"{path} is no {table_name} table: it lacks {', '.join(missing_columns)}"
        )
    return df


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Recursively read all Parquet files under ``path``. Return an empty DataFrame if it doesn't exist yet."""
    if not files.exists(spark, path):
        return create_local_df(spark, [], schema)
    return spark.read.schema(schema).parquet(path, recursiveFileLookup=True)


def overwrite(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet table and return a DataFrame backed by the written files."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
