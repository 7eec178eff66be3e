"""Helpers for running NumPy and Arrow code on Spark's Python workers."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ebbwatch.llm.arrays import text_slices
from ebbwatch.runtime import materialize

Batches = Iterator[pa.RecordBatch]

MAX_PARTIAL_SUMS = 16

# Spark's default allows 64 MB batches of long texts, which are copied several times between the JVM and a worker.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
DEFAULT_BATCH_BYTES = 8 * 2**20


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def valid_utf8_text() -> Column:
    """Make ``text`` safe to decode. Spark strings may contain invalid UTF-8, which is replaced with U+FFFD."""
    return F.make_valid_utf8("text").alias("text")


def materialize_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Materialize ``df``, then immediately delete its upstream shuffle files from the executors."""
    materialized_df = materialize(df)
    df.rdd.cleanShuffleDependencies(blocking=True)
    return materialized_df


def release_memory() -> None:
    """Release unused Arrow memory to the OS. Worker processes are reused and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _wrap_arrow_udf(
    func: Callable[[Batches], Iterable[dict]], schema: pa.Schema
) -> Callable[[Batches], Batches]:
    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns, schema)

    return wrapper


def _prepare_arrow_session(spark: SparkSession, schema: str | StructType) -> pa.Schema:
    """Configure the session for Arrow UDFs and convert ``schema`` to an Arrow schema.

    Limits the batch size unless already configured, and adds this package's location to local workers' ``PYTHONPATH``.
    On a cluster, distribute the package with ``--py-files``.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, DEFAULT_BATCH_BYTES)
    sc = spark.sparkContext
    import_root = str(Path(__file__).resolve().parents[2])
    paths = [
        path for path in sc.environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if sc.master.startswith("local") and import_root not in paths:
        sc.environment["PYTHONPATH"] = os.pathsep.join([*paths, import_root])
    use_large_types = (
        spark.conf.get("spark.sql.execution.arrow.useLargeVarTypes") == "true"
    )
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema,
        prefers_large_types=use_large_types,
    )


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Iterable[dict]], schema: str | StructType
) -> DataFrame:
    """Apply ``func``, which yields dicts of columns, to each partition with ``mapInArrow``."""
    return df.mapInArrow(
        _wrap_arrow_udf(func, _prepare_arrow_session(df.sparkSession, schema)), schema
    )


def map_groups(
    df: DataFrame, key: str, func: Callable[[Batches], Iterable[dict]], schema: str
) -> DataFrame:
    """Apply ``func``, which yields dicts of columns, to each group's batch iterator with ``applyInArrow``."""
    return df.groupBy(key).applyInArrow(
        _wrap_arrow_udf(func, _prepare_arrow_session(df.sparkSession, schema)), schema
    )


def map_texts(
    spark: SparkSession, text: Column, func: Callable[[pa.Array], dict], schema: str
) -> Column:
    """Map a text or binary column to a struct column, calling ``func`` on slices of a few megabytes."""
    arrow_schema = _prepare_arrow_session(spark, schema)

    def run(texts: pa.Array) -> pa.Array:
        batches = [
            pa.RecordBatch.from_pydict(func(texts[row_slice]), arrow_schema)
            for row_slice in text_slices(texts)
        ]
        return pa.concat_batches(batches).to_struct_array()

    return F.arrow_udf(run, StructType.fromDDL(schema))(text)


def sum_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], np.ndarray], shape: tuple[int, ...]
) -> np.ndarray:
    """Sum the fixed-shape arrays that ``func`` returns per batch, in two stages to limit what the driver collects."""

    def make_aggregator(batch_to_array: Callable[[pa.RecordBatch], np.ndarray]):
        def sum_partition(batches: Batches) -> Iterator[dict]:
            total = sum(map(batch_to_array, batches))
            if isinstance(total, np.ndarray):
                yield {"total": [total.astype(np.float64).tobytes()]}

        return sum_partition

    def merge_totals(totals: Iterable[bytes]) -> np.ndarray:
        return sum(
            (np.frombuffer(total).reshape(shape) for total in totals), np.zeros(shape)
        )

    n_partitions = min(
        MAX_PARTIAL_SUMS, df.sparkSession.sparkContext.defaultParallelism
    )
    task_sums_df = map_partitions(
        df, make_aggregator(func), "total binary"
    ).repartition(n_partitions)
    partial_sums_df = map_partitions(
        task_sums_df,
        make_aggregator(lambda batch: merge_totals(batch["total"].to_pylist())),
        "total binary",
    )
    return merge_totals(row.total for row in partial_sums_df.collect())
