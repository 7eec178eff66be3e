"""Keyed tables that either upsert or aggregate rows by key."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.operators.joins import Lookup
from ebbwatch.runtime import materialize
from ebbwatch.sources import files
from ebbwatch.sources.layered_table import Layer, LayeredTable

# For updates below this fraction of the snapshot size, it is cheaper to re-aggregate only the changed keys.
SMALL_UPDATE_RATIO = 0.25


class KeyedTable(LayeredTable):
    """An upsert table with one row per key. With ``hot_keys``, a key can have many rows, all replaced together."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        hot_keys: bool = False,
    ):
        super().__init__(spark, path, schema, keys)
        self.hot_keys = hot_keys

    def append(self, df: DataFrame) -> None:
        """Append rows. Their keys must not already exist in the table."""
        self._commit("append", df)

    def upsert(
        self,
        df: DataFrame,
        cleared: DataFrame | None = None,
        batch_id: int | None = None,
    ) -> None:
        """Delete all existing rows whose key appears in ``df`` or ``cleared``, and insert ``df``."""
        if self.exists():
            tombstones = (df.limit(0) if cleared is None else cleared).select(
                *self.keys, F.lit(True).alias("_cleared")
            )
            df = df.unionByName(tombstones, allowMissingColumns=True)
        self._commit("upsert", df, batch_id)

    def _schema_of(self, layer: Layer) -> str:
        return (
            f"{self.schema}, _cleared boolean"
            if layer.kind == "upsert"
            else self.schema
        )

    def _fold(self, layers: list[Layer]) -> DataFrame:
        """Merge layers, dropping rows superseded by a later upsert. For small upserts, only their keys are shuffled."""

        def union_layers(selected_layers: list[Layer]) -> DataFrame:
            layer_dfs = [
                self._scan(layer).withColumn("_layer", F.lit(layer.last))
                for layer in selected_layers
            ]
            return reduce(
                lambda left, right: left.unionByName(right, allowMissingColumns=True),
                layer_dfs,
            )

        df = union_layers(layers)
        key = F.struct(*self.keys)
        if upserts := [layer for layer in layers if layer.kind == "upsert"]:
            latest_upserts = (
                union_layers(upserts)
                .groupBy(key.alias("_key"))
                .agg(F.max("_layer").alias("_newest"))
            )
            df = Lookup(materialize(latest_upserts), ["_key"]).join(
                df.withColumn("_key", key), "left", self.hot_keys
            )
            df = df.filter("_newest IS NULL OR _layer >= _newest")
        return (
            df.filter("_cleared IS NULL")
            if upserts and layers[0].kind == "snapshot"
            else df
        )


class SummaryTable(LayeredTable):
    """A table that aggregates added rows into one row per key with ``combine``. Updates are blind appends.

    ``combine`` must give the same result regardless of how its input was pre-aggregated, as sum and max do.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        combine: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(spark, path, schema, keys)
        self.combine = combine

    def add(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append partial aggregates. Keys must be unique within ``df``."""
        self._commit("append", df, batch_id)

    def _fold(self, layers: list[Layer]) -> DataFrame:
        paths = list(map(self._path_of, layers))
        base_df = self._scan(layers[0])
        updates_df = self.spark.read.schema(self.schema).parquet(*paths[1:])
        sizes = [files.size(self.spark, path) for path in paths]
        if sum(sizes[1:]) < SMALL_UPDATE_RATIO * sizes[0]:
            key = F.struct(*self.keys).alias("_key")
            changed_keys = Lookup(updates_df.select(key).distinct(), ["_key"])
            keyed_df = base_df.select("*", key)
            if changed_keys.fits_broadcast:
                matched_df, unmatched_df = (
                    changed_keys.join(keyed_df, how).drop("_key")
                    for how in ("inner", "anti")
                )
                return unmatched_df.unionByName(
                    self.combine(matched_df.unionByName(updates_df)).select(
                        *self.columns
                    )
                )
        return self.combine(base_df.unionByName(updates_df))
