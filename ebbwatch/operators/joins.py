"""Joins between a large table and a lookup table that is usually, but not always, small enough to broadcast."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ebbwatch.operators.ordering import with_previous
from ebbwatch.runtime import materialize

MAX_BROADCAST_BYTES = 64 * 2**20
ROW_OVERHEAD_BYTES = 64

# A broadcast range join checks each row against every interval for its key, so it is only used for short histories.
MAX_SPANS_PER_KEY = 256


class Lookup:
    """A materialized lookup table with one row per key. Its size is estimated once to choose the join strategy."""

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        self.table, self.keys = table, list(keys)
        row_bytes = F.octet_length(F.to_json(F.struct("*"))) + ROW_OVERHEAD_BYTES
        self.n_bytes = table.agg(F.sum(row_bytes)).first()[0] or 0

    @property
    def is_empty(self) -> bool:
        return self.n_bytes == 0

    @property
    def fits_broadcast(self) -> bool:
        return self.n_bytes <= MAX_BROADCAST_BYTES

    def join(
        self, rows: DataFrame, how: str = "inner", hot_keys: bool = True
    ) -> DataFrame:
        """Inner, left or anti join ``rows`` to the lookup table, handling key skew unless ``hot_keys`` is False.

        Above the broadcast limit, rows are salted with their partition ID and each lookup row is replicated only
        for the partitions that contain its key. This spreads hot keys without replicating rare ones.
        """
        if self.fits_broadcast:
            return rows.join(F.broadcast(self.table), self.keys, how)
        if not hot_keys:
            return rows.join(self.table.hint("merge"), self.keys, how)
        salted = materialize(rows.withColumn("_salt", F.spark_partition_id()))
        salted_lookup = (
            salted.select(*self.keys, "_salt")
            .distinct()
            .join(self.table.hint("merge"), self.keys)
        )
        return salted.join(
            salted_lookup.hint("merge"), [*self.keys, "_salt"], how
        ).drop("_salt")

    def restrict(self, rows: DataFrame) -> DataFrame:
        """Semi join ``rows`` to the lookup table. Assumes each key appears only a few times in ``rows``."""
        lookup_keys = self.table.select(F.struct(*self.keys).alias("_wanted"))
        lookup_keys = F.broadcast(lookup_keys) if self.fits_broadcast else lookup_keys
        return rows.join(lookup_keys, F.struct(*self.keys) == F.col("_wanted"), "semi")


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Materialize ``table`` so that it is not computed twice, then apply ``Lookup.join``."""
    return Lookup(materialize(table), keys).join(rows, how)


def as_of_join(
    rows: DataFrame, time_col: str, changes: DataFrame, key: str
) -> DataFrame:
    """Left join each row to the latest change for its key at or before ``time_col``.

    ``changes`` must be materialized, with one row per ``key`` and ``since``. If it is too large to broadcast, both
    sides are unioned, range-partitioned and forward-filled, which is robust to key skew.
    """
    value_cols = [name for name in changes.columns if name not in (key, "since")]
    max_changes_per_key = (
        changes.groupBy(key).count().agg(F.max("count")).first()[0] or 0
    )
    if (
        max_changes_per_key <= MAX_SPANS_PER_KEY
        and Lookup(changes, [key, "since"]).fits_broadcast
    ):
        until = F.lead("since").over(Window.partitionBy(key).orderBy("since"))
        intervals = changes.select(
            F.col(key).alias("_key"), "since", until.alias("_until"), *value_cols
        )
        ts = F.col(time_col)
        condition = (
            (F.col(key) == F.col("_key"))
            & (ts >= F.col("since"))
            & ~(ts >= F.col("_until")).eqNullSafe(True)
        )
        return rows.join(F.broadcast(intervals), condition, "left").select(
            *rows.columns, *value_cols
        )

    events = changes.select(
        key, F.col("since").alias(time_col), F.struct(*value_cols).alias("_change")
    )
    merged = rows.unionByName(events, allowMissingColumns=True).withColumn(
        "_is_row", F.col("_change").isNull()
    )
    filled = with_previous(merged, [key], [time_col, "_is_row"], F.col("_change"))
    return filled.filter("_is_row").select(*rows.columns, "previous.*")
