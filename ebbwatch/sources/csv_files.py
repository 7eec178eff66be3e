"""Readers for folders of CSV files with header rows.

A large export may be split into part files written in parallel. Each part is the only file in its partition folder
``file_id=<id>/from_line=<number>``, and contains the header followed by the export's lines starting at that number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from ebbwatch.customers import CUSTOMER_COLUMNS
from ebbwatch.functions.literals import quoted
from ebbwatch.operators.joins import lookup_join
from ebbwatch.runtime import materialize

_PARTITION_PATH_PATTERN = r"/file_id=(-?\d+)/(?:from_line=(\d+)/)?[^/]+\z"


def _file_id(path: Column) -> Column:
    """Extract the file ID from a name like ``7.csv`` or a folder like ``file_id=7``, falling back to a path hash."""
    candidate_ids = [
        F.regexp_extract(path, pattern, 1)
        for pattern in (_PARTITION_PATH_PATTERN, r"/(\d+)\.csv\z")
    ]
    return F.coalesce(
        *[candidate.try_cast("bigint") for candidate in candidate_ids], F.xxhash64(path)
    )


def scan_text(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read each line of the files under ``path``, with its file metadata and the start offset of its input split."""
    file_path = F.col("_metadata.file_path")
    return reader.text(path, recursiveFileLookup=True).select(
        _file_id(file_path).alias("file_id"),
        F.coalesce(
            F.regexp_extract(file_path, _PARTITION_PATH_PATTERN, 2).try_cast("bigint"),
            F.lit(2),
        ).alias("from_line"),
        F.xxhash64(file_path).alias("path_hash"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").alias("line"),
    )


def add_line_numbers(lines: DataFrame) -> DataFrame:
    """Convert ``scan_text`` output to ``file_id``, ``line_no`` and ``line`` without shuffling the text.

    A large file is read in many splits. Lines are numbered per split, then offset by the line count of earlier splits.
    The scan is checkpointed first because split boundaries may change when the cluster is resized.
    """
    split_keys = ["file_id", "from_line", "split_start"]
    checkpointed = materialize(
        lines.withColumn("position", F.monotonically_increasing_id())
    )
    split_stats = checkpointed.groupBy(*split_keys, "path_hash").agg(
        F.min("position").alias("first"), F.count("*").alias("n")
    )
    part_window = Window.partitionBy("file_id", "from_line")
    lines_before = F.sum("n").over(part_window.orderBy("split_start")) - F.col("n")
    duplicate_id_error = F.raise_error(
        F.format_string("two files claim the id %d", "file_id")
    )
    offset = F.when(
        F.min("path_hash").over(part_window) == F.col("path_hash"),
        lines_before - F.col("first") + 1,
    )
    is_first_part = F.min("from_line").over(Window.partitionBy("file_id")) == F.col(
        "from_line"
    )
    with_offsets = lookup_join(
        checkpointed,
        split_stats.select(
            *split_keys,
            is_first_part.alias("leads"),
            offset.otherwise(duplicate_id_error).alias("shift"),
        ),
        split_keys,
    )
    part_line_no = F.col("position") + F.col("shift")
    line_no = F.when(part_line_no == 1, 1).otherwise(
        F.col("from_line") + part_line_no - 2
    )
    return with_offsets.filter(F.col("leads") | (part_line_no > 1)).select(
        "file_id", line_no.alias("line_no"), "line"
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    return add_line_numbers(scan_text(spark.read, path))


def read_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read CSV files that share an arbitrary header, renaming known columns to their customer table names.

    Columns in ``schema`` are cast to its types, with null for values that fail to cast. The rest stay strings: schema
    inference would turn the category ``01`` into ``1``, but only in files whose values all look numeric.
    """
    df = spark.read.csv(
        path, header=True, escape='"', enforceSchema=False, recursiveFileLookup=True
    )
    df = df.withColumnsRenamed(
        {column.header: column.name for column in CUSTOMER_COLUMNS}
    )
    types = (
        {field.name: field.dataType for field in StructType.fromDDL(schema)}
        if schema
        else {}
    )
    return df.select(
        *[
            F.col(quoted(name)).try_cast(types.get(name, "string")).alias(name)
            for name in df.columns
        ]
    )
