"""Spark session utilities used by all jobs: shared scratch storage, checkpointing and small local DataFrames."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # The JVM won't JIT-compile larger methods. Whole-stage codegen for a wide model can exceed this limit,
    # in which case Spark runs the operators separately.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Clean up checkpoints so a long-running stream doesn't fill the shared folder.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs and micro-batches run many small plans, so reuse generated classes and skip call-site capture.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(app_name: str) -> SparkSession:
    """Build a session for command-line runs. Master, memory and partition counts are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    checkpoint_dir = sc.getCheckpointDir()
    if configured_dir:
        if checkpoint_dir is None or not checkpoint_dir.rpartition("/")[0].endswith(
            urlsplit(configured_dir).path.rstrip("/")
        ):
            sc.setCheckpointDir(configured_dir)
    elif checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ebbwatch-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder so the result survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def ensure_min_partitions(df: DataFrame, min_partitions: int = 1) -> DataFrame:
    """Repartition ``df`` if it has fewer partitions than cores, so CPU-intensive work uses the whole cluster.

    Operations that multiply the row count can request more partitions with ``min_partitions``.
    """
    n_partitions = max(df.sparkSession.sparkContext.defaultParallelism, min_partitions)
    return (
        df.repartition(n_partitions) if df.rdd.getNumPartitions() < n_partitions else df
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[dict], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows. Arrow embeds them in the plan, so no Python worker starts."""
    struct = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct)), struct
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently so straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def now() -> datetime:
    """Return the current UTC time as a naive datetime, matching the timestamps stored in the tables."""
    return datetime.now(UTC).replace(tzinfo=None)
