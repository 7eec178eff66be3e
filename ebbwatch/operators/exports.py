"""Parsing of customer CSV exports from a DataFrame of ``file_id``, ``line_no`` and ``line``.

Every file has its own header. Headers are joined to the lines, so a file is parsed in parallel across its
partitions and never has to be moved to a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.customers import CUSTOMER_SPEC, CUSTOMER_COLUMNS, FeatureSpec
from ebbwatch.functions import numbers
from ebbwatch.functions.csv_text import split_fields
from ebbwatch.functions.literals import typed_literal, quoted
from ebbwatch.operators.joins import lookup_join

_PARSERS = {"int": numbers.parse_int, "double": numbers.parse_finite}


def _extract_headers(lines: DataFrame) -> DataFrame:
    """Return each file's first line as ``header``, with its column ``names`` (null if it cannot be parsed)."""
    headers = lines.filter("line_no = 1").select(
        "file_id", F.col("line").alias("header")
    )
    return headers.withColumn(
        "names", F.when(F.col("header") != "", split_fields(F.col("header")))
    )


def _is_data_line() -> Column:
    return (F.col("line") != "") & (F.col("line") != F.col("header"))


def parse_exports(
    lines: DataFrame, spec: FeatureSpec = CUSTOMER_SPEC, require_label: bool = True
) -> DataFrame:
    """Parse each line into typed customer columns, or a rejection ``reason`` and the raw ``line``.

    If a header does not list each customer column exactly once, all lines of that file are rejected. In other
    files, empty lines and repeated headers are skipped. Unparseable numbers become null, as does a missing
    label column when ``require_label`` is false.
    """
    columns = spec.export_columns
    expected_headers = typed_literal(
        [column.header for column in columns], "array<string>"
    )
    required_headers = typed_literal(
        [
            column.header
            for column in columns
            if require_label or column.name != spec.label
        ],
        "array<string>",
    )
    n_matched = F.size(
        F.filter("names", lambda name: F.array_contains(expected_headers, name))
    )
    layouts = _extract_headers(lines).select(
        "file_id",
        "header",
        F.array_size("names").alias("n_fields"),
        F.transform(
            expected_headers,
            lambda name: (F.array_position("names", name) - 1).cast("int"),
        ).alias("positions"),
        F.when(F.isnull("names"), "unreadable header")
        .when(
            F.size(F.array_except(required_headers, "names")) > 0,
            "header lacks a column",
        )
        .when(
            n_matched > F.size(F.array_intersect(expected_headers, "names")),
            "header repeats a column",
        )
        .alias("header_fault"),
    )
    file_error = F.when(F.isnull("header"), "no header").otherwise(
        F.col("header_fault")
    )
    line_error = F.when(F.isnull("fields"), "broken quoting").when(
        F.size("fields") != F.col("n_fields"), "wrong field count"
    )
    validated = (
        lookup_join(lines, layouts, ["file_id"], "left")
        .filter(file_error.isNotNull() | _is_data_line())
        .withColumn("fields", split_fields(F.col("line")))
        .withColumn("reason", F.coalesce(file_error, line_error))
    )
    raw_fields = validated.selectExpr(
        "file_id",
        "line_no",
        "reason",
        "if(reason IS NULL, null, line) AS line",
        *[
            f"nullif(get(fields, get(positions, {i})), '') AS {quoted(column.name)}"
            for i, column in enumerate(columns)
        ],
    )
    typed_cols = {
        name: _PARSERS[dtype](F.col(name))
        for name, _, dtype in columns
        if dtype in _PARSERS
    }
    return raw_fields.withColumns(typed_cols)


def filter_accepted_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter("reason IS NULL").drop("reason", "line")


def rejected_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter("reason IS NOT NULL").select(
        "file_id", "line_no", "line", "reason"
    )


def infer_columns(lines: DataFrame) -> DataFrame:
    """Infer each file's schema: the non-empty value count, narrowest compatible type and role of every column."""
    headers = _extract_headers(lines).filter("names IS NOT NULL")
    layouts = headers.select("file_id", "header", F.size("names").alias("n_fields"))
    value_types = (
        lookup_join(lines, layouts, ["file_id"])
        .filter(_is_data_line())
        .withColumn("fields", split_fields(F.col("line")))
        .selectExpr(
            "file_id",
            "posexplode(if(size(fields) = n_fields, fields, null)) AS (position, text)",
        )
        .filter("text != ''")
        .select(
            "file_id", "position", numbers.narrowest_type(F.col("text")).alias("type")
        )
    )
    header_fields = headers.select(
        "file_id", F.posexplode("names").alias("position", "column_name")
    )
    column_types = value_types.groupBy("file_id", "position").agg(
        F.count("type").alias("n_values"), F.max("type").alias("type")
    )
    roles = {
        column.header: CUSTOMER_SPEC.role_of(column.name) for column in CUSTOMER_COLUMNS
    }
    inferred_type = typed_literal(numbers.TEXT_TYPES, "array<string>")[F.col("type")]
    role = typed_literal(roles, "map<string, string>")[F.col("column_name")]
    return header_fields.join(column_types, ["file_id", "position"], "left").select(
        *header_fields.columns,
        F.coalesce("n_values", F.lit(0)).alias("n_values"),
        F.coalesce(inferred_type, F.lit("string")).alias("inferred_type"),
        F.coalesce(role, F.lit("indexed")).alias("column_role"),
    )
