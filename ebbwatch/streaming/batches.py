"""Shared streaming utilities: file sources, micro-batch triggers and deduplication."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from ebbwatch.runtime import materialize, run_concurrently
from ebbwatch.sources import files
from ebbwatch.sources.partitioned_table import PartitionedTable
from ebbwatch.sources.tables import SCHEMAS, read_with_table_schema

BYTES_PER_CORE = 512 * 2**20

BatchHandler = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class Pace:
    """Trigger and rate limit settings for a streaming query.

    ``every`` is a processing-time interval, such as "1 minute". If unset, the query processes the available data and
    stops. Each micro-batch is limited to ``max_files``, or by default to a byte size that scales with the cluster.
    """

    every: str | None = None
    max_files: int | None = None

    def reader(self, spark: SparkSession) -> DataStreamReader:
        """Create a rate-limited stream reader.

        The default ``maxFileAge`` would skip backfilled files more than a week older than the newest, so it is raised.
        """
        reader = spark.readStream.option("maxFileAge", "36500d")
        if self.max_files:
            return reader.option("maxFilesPerTrigger", self.max_files)
        return reader.option(
            "maxBytesPerTrigger", BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        )

    def read(self, spark: SparkSession, path: str, table_name: str) -> DataFrame:
        """Stream Parquet with the named table's schema. Existing files must contain all of its columns."""
        if files.is_parquet_path(spark, path):
            read_with_table_schema(spark, path, table_name)
        if files.is_file(spark, path):
            # The file source only accepts directories and globs, so convert the file name to a glob.
            parent_dir, separator, file_name = path.rpartition("/")
            path = f"{parent_dir}{separator}{{{file_name}}}"
        return self.reader(spark).schema(SCHEMAS[table_name]).parquet(path)

    def start(
        self, stream_df: DataFrame, output_path: str, handler: BatchHandler
    ) -> StreamingQuery:
        """Start the query. The checkpoint is stored with the output because their batch IDs must stay in sync."""
        writer = stream_df.writeStream.option(
            "checkpointLocation", f"{output_path}/checkpoint"
        ).foreachBatch(handler)
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return writer.trigger(**trigger).start()


CATCH_UP_TRIGGER = Pace()


class StreamDeduplicator:
    """Deduplicates a stream against a log of seen IDs, regardless of how late a record is redelivered.

    A watermark would drop late records, and ``dropDuplicates`` without one would grow executor state without bound.
    The log is kept on shared storage and partitioned by the date of ``sent_at``, a timestamp shared by all duplicates
    of a record, so each batch reads only the partitions for its own dates.
    """

    def __init__(self, spark: SparkSession, output_path: str, key: str, sent_at: str):
        self.key, self.sent_at = key, sent_at
        schema = f"{key} bigint, batch_id bigint, sent_on date"
        self.log = PartitionedTable(
            spark, f"{output_path}/deliveries", schema, "sent_on", [key]
        )

    def pass_on_new(
        self, batch_df: DataFrame, batch_id: int, handler: BatchHandler
    ) -> None:
        """Call ``handler`` with the materialized, distinct rows not seen in earlier batches.

        Replaying a batch yields the same rows.
        """
        df = materialize(
            batch_df.distinct().withColumn("sent_on", F.to_date(self.sent_at))
        )
        if self.log.partitions():
            seen_ids = self.log.stored_copies(df).filter(F.col("batch_id") < batch_id)
            df = materialize(df.join(seen_ids, self.key, "anti"))
        new_ids = df.select(self.key, "sent_on", F.lit(batch_id).alias("batch_id"))
        run_concurrently(
            batch_df.sparkSession,
            lambda: handler(df.drop("sent_on"), batch_id),
            lambda: self.log.append(new_ids),
        )
