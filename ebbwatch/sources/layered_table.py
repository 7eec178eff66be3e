"""Merge-on-read Parquet tables that support incremental writes and stay readable if a writer is interrupted.

A table consists of a base snapshot and delta layers. Each is a numbered directory that is committed once Spark writes
its ``_SUCCESS`` marker. An update only writes a new layer. A layer is compacted with all newer layers once their total
size reaches its own, so both the layer count and write amplification grow logarithmically with table size.
Concurrent writers are not supported. Layers are never deleted, since a reader may still be scanning them;
``superseded`` lists the ones that a retention job may remove.
"""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ebbwatch.runtime import create_local_df
from ebbwatch.sources import files

MIN_LAYERS_TO_MERGE = 4

_LAYER_FOLDER_PATTERN = re.compile(r"(\d+)-(snapshot|append|upsert)(?:-from-(\d+))?")


class Layer(NamedTuple):
    """A layer covering commits ``first`` through ``last``, inclusive. Snapshots start at 0."""

    first: int
    last: int
    kind: str

    @property
    def folder(self) -> str:
        is_merged = self.kind != "snapshot" and self.first < self.last
        return f"{self.last:010d}-{self.kind}" + (
            f"-from-{self.first}" if is_merged else ""
        )


class LayeredTable(ABC):
    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = list(keys)
        self.columns = StructType.fromDDL(schema).names

    @abstractmethod
    def _fold(self, layers: list[Layer]) -> DataFrame:
        """Merge two or more layers, ordered oldest first, into the rows of a single equivalent layer."""

    def exists(self) -> bool:
        return bool(self._live())

    def read(self) -> DataFrame:
        live_layers = self._live()
        if not live_layers:
            return create_local_df(self.spark, [], self.schema)
        return (
            self._fold(live_layers)
            if len(live_layers) > 1
            else self._scan(live_layers[0])
        ).select(*self.columns)

    def replace(self, rows: DataFrame) -> None:
        self._commit("snapshot", rows)

    def has_batch(self, batch_id: int) -> bool:
        """Check whether a micro-batch is already committed. Spark only replays the most recent batch."""
        live_layers = self._live()
        if live_layers and live_layers[-1].last > batch_id:
            raise RuntimeError(
                f"{self.path} is ahead of its stream, whose checkpoint must have been lost"
            )
        return bool(live_layers) and live_layers[-1].last == batch_id

    def folders(self) -> list[str]:
        """Return the paths of the live layers, oldest first."""
        return list(map(self._path_of, self._live()))

    def superseded(self) -> list[str]:
        """Return the paths of superseded layers, which new readers no longer scan."""
        live = self._live()
        covered = [
            layer
            for layer in self._listed()
            if any(lo <= layer.first and layer.last <= hi for lo, hi, _ in live)
        ]
        return [self._path_of(layer) for layer in covered if layer not in live]

    def _path_of(self, layer: Layer) -> str:
        return f"{self.path}/{layer.folder}"

    def _schema_of(self, layer: Layer) -> str:
        return self.schema

    def _listed(self) -> list[Layer]:
        matches = filter(
            None,
            map(
                _LAYER_FOLDER_PATTERN.fullmatch,
                files.list_child_names(self.spark, self.path),
            ),
        )
        parts = (match.groups() for match in matches)
        return [
            Layer(0 if kind == "snapshot" else int(first or last), int(last), kind)
            for last, kind, first in parts
        ]

    def _live(self) -> list[Layer]:
        live_layers = []
        for layer in sorted(
            self._listed(), key=lambda layer: (-layer.last, layer.first)
        ):
            is_uncovered = not live_layers or layer.last < live_layers[0].first
            if is_uncovered and files.exists(
                self.spark, f"{self._path_of(layer)}/_SUCCESS"
            ):
                live_layers.insert(0, layer)
        return live_layers

    def _scan(self, layer: Layer) -> DataFrame:
        return self.spark.read.schema(self._schema_of(layer)).parquet(
            self._path_of(layer)
        )

    def _write(self, layer: Layer, rows: DataFrame) -> None:
        writer = rows.to(StructType.fromDDL(self._schema_of(layer))).write.mode(
            "overwrite"
        )
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
            self._path_of(layer)
        )

    def _commit(self, kind: str, rows: DataFrame, batch_id: int | None = None) -> None:
        """Write a new layer and compact if needed. Streams pass ``batch_id`` to make batch replays idempotent."""
        if batch_id is not None and self.has_batch(batch_id):
            return
        live = self._live()
        version = batch_id if batch_id is not None else live[-1].last + 1 if live else 0
        self._write(
            (
                Layer(version, version, kind)
                if live and kind != "snapshot"
                else Layer(0, version, "snapshot")
            ),
            rows,
        )
        if len(live) + 1 >= MIN_LAYERS_TO_MERGE:
            self._merge_layers()

    def _merge_layers(self) -> None:
        layers = self._live()
        sizes = [files.size(self.spark, self._path_of(layer)) for layer in layers]
        for start in range(len(layers) - MIN_LAYERS_TO_MERGE + 1):
            if sizes[start] <= sum(sizes[start + 1 :]):
                kinds = {layer.kind for layer in layers[start:]}
                kind = next(
                    kind for kind in ("snapshot", "upsert", "append") if kind in kinds
                )
                return self._write(
                    Layer(layers[start].first, layers[-1].last, kind),
                    self._fold(layers[start:]),
                )
