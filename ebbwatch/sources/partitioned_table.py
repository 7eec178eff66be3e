"""An append-only partitioned Parquet table that supports idempotent inserts by key."""

from __future__ import annotations

import secrets
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ebbwatch.operators.joins import Lookup
from ebbwatch.runtime import create_local_df, materialize
from ebbwatch.sources import files


def safe_partition_value(text: Column) -> Column:
    """Keep simple lowercase names, and convert others to a slug plus hash to avoid collisions on any file system."""
    slug = F.substring(F.regexp_replace(F.lower(text), "[^a-z0-9_]+", "-"), 1, 40)
    return F.when(text.rlike(r"\A[a-z][a-z0-9_]{0,79}\z"), text).otherwise(
        F.concat(slug, F.lit("-"), F.md5(text))
    )


class PartitionedTable:
    """A Parquet table partitioned by a single column.

    ``partition_by`` must hold a non-null date or ``safe_partition_value``, equal for rows with the same ``keys``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str,
        keys: Sequence[str],
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = partition_by
        self.keys = list(keys)

    def partitions(self) -> set[str]:
        prefix = f"{self.partition_by}="
        return {
            name[len(prefix) :]
            for name in files.list_child_names(self.spark, self.path)
            if name.startswith(prefix)
        }

    def read(self, partitions: Sequence[object] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing files in the others."""
        existing = self.partitions()
        selected = (
            existing if partitions is None else existing & set(map(str, partitions))
        )
        if not selected:
            return create_local_df(self.spark, [], self.schema)
        partition_paths = [
            f"{self.path}/{self.partition_by}={value}" for value in sorted(selected)
        ]
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(
            *([self.path] if selected == existing else partition_paths)
        )

    def stored_copies(self, df: DataFrame) -> DataFrame:
        """Return existing rows whose key appears in ``df``. Note that ``df`` is evaluated more than once."""
        partition_values = [
            value for (value,) in df.select(self.partition_by).distinct().collect()
        ]
        return Lookup(df.select(*self.keys), self.keys).restrict(
            self.read(partition_values)
        )

    def append(self, df: DataFrame) -> None:
        """Append rows, rebalancing so that small partitions get one file and large ones are split across tasks.

        Hadoop commits all completed task output under the job's attempt ID, which defaults to 0. A random
        attempt ID prevents this job from committing orphaned output from a killed job.
        """
        rebalanced_df = df.to(StructType.fromDDL(self.schema)).hint(
            "rebalance", self.partition_by
        )
        writer = rebalanced_df.write.option(
            "mapreduce.job.application.attempt.id", secrets.randbelow(2**31)
        )
        writer.mode("append").partitionBy(self.partition_by).parquet(self.path)

    def append_missing(self, df: DataFrame) -> None:
        """Append only rows with new keys, so interrupted writes are safe to retry. ``df`` must be unique by key."""
        if self.partitions():
            df = materialize(df)
            df = df.join(self.stored_copies(df), self.keys, "anti")
        self.append(df)
