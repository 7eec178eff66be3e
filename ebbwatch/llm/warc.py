"""Web archives stored as seekable Zstandard bundles of WARC records, with an index for random access.

An archive is a folder containing ``bundles/*.warc.zst`` and a Parquet table ``index``. Each task attempt writes bundles
under unique names, and Spark commits the index last. Orphaned bundles from a lost executor are not indexed and are
never read. The folder must be on storage that both Spark and PyArrow can access from every executor.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime
from functools import partial
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.llm.arrays import text_slices
from ebbwatch.llm.seekable_zstd import SeekableReader, SeekableWriter
from ebbwatch.llm.tasks import Batches, map_partitions, get_shuffle_partitions
from ebbwatch.llm.warc_records import (
    RECORD_SCHEMA,
    format_record,
    parse_record,
    parse_records,
)
from ebbwatch.operators.joins import Lookup, lookup_join
from ebbwatch.runtime import materialize, now
from ebbwatch.sources import files

INDEX_SCHEMA = (
    "record_id string, page_id long, bundle string, frame int, offset long, length long"
)
CONSECUTIVE_FRAMES = 8
_INDEX_ROWS_PER_BATCH = 10_000


def _file_system(folder: str) -> tuple[FileSystem, str]:
    if folder.startswith("file:"):
        return LocalFileSystem(), "/" + folder.removeprefix("file:").lstrip("/")
    return FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))


def _records_to_columns(records: Iterable[dict]) -> dict:
    records = list(records)
    return {name: [record[name] for record in records] for name in records[0]}


def _record_id(*parts: Column) -> Column:
    """Build a deterministic, name-based UUID so a revisit can reference its original before either is written."""
    digest = F.sha2(
        F.to_json(F.struct(*[part.alias(f"part{i}") for i, part in enumerate(parts)])),
        256,
    )
    return F.regexp_replace(
        digest, "(.{8})(.{4})(.{3})(.{3})(.{12}).*", "urn:uuid:$1-$2-8$3-8$4-$5"
    )


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add ``record_id`` and, for revisits, ``original``. Only digests are grouped, so duplicates cause no skew."""
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    records = pages.select(
        F.col("page_id").cast("long"), "url", payload.alias("payload")
    )
    records = records.withColumn("digest", F.sha2("payload", 256))
    records = records.withColumn(
        "record_id", _record_id(F.col("page_id"), F.col("url"), F.col("digest"))
    )
    candidates = materialize(
        records.filter(F.length("payload") >= min_revisit_bytes).select(
            "digest", "page_id", "record_id"
        )
    )
    originals = (
        candidates.groupBy("digest")
        .agg(
            F.max(F.struct("page_id", "record_id")).alias("original"),
            F.count("*").alias("n_copies"),
        )
        .filter("n_copies > 1")
    )
    revisits = lookup_join(candidates, originals, ["digest"]).filter(
        "record_id != original.record_id"
    )
    revisits = Lookup(
        materialize(revisits.select("record_id", "original").distinct()), ["record_id"]
    )
    return revisits.join(records.drop("digest"), "left", hot_keys=False)


def _write_bundles(
    folder: str, captured_at: str, frame_bytes: int, bundle_bytes: int, batches: Batches
) -> Iterator:
    file_system, path = _file_system(folder)
    pages = (
        page
        for batch in batches
        for row_slice in text_slices(batch["payload"])
        for page in batch[row_slice].to_pylist()
    )

    def write_bundle(first_page: dict) -> Iterator[dict]:
        bundle_name = f"{uuid.uuid4().hex}.warc.zst"
        file_system.create_dir(path)
        with file_system.open_output_stream(
            f"{path}/{bundle_name}", compression=None
        ) as stream:
            writer = SeekableWriter(stream, frame_bytes)
            for page in chain([first_page], pages):
                record = format_record(page, captured_at)
                frame, offset = writer.add(record)
                location = {
                    "bundle": bundle_name,
                    "frame": frame,
                    "offset": offset,
                    "length": len(record),
                }
                yield {
                    "record_id": page["record_id"],
                    "page_id": page["page_id"],
                } | location
                if stream.tell() >= bundle_bytes:
                    break
            writer.finish()

    return map(
        _records_to_columns,
        batched(chain.from_iterable(map(write_bundle, pages)), _INDEX_ROWS_PER_BATCH),
    )


def _read_frames(folder: str, batches: Batches) -> Iterator[dict]:
    """Read each ``frame``'s records at ``offsets``, or all if none are given. Input must be sorted by ``bundle``."""
    file_system, path = _file_system(folder)
    for bundle_name, frame_requests in groupby(
        chain.from_iterable(map(pa.RecordBatch.to_pylist, batches)),
        itemgetter("bundle"),
    ):
        with file_system.open_input_file(f"{path}/{bundle_name}") as file:
            reader = SeekableReader(file)
            for request in frame_requests:
                data, offsets = reader.frame(request["frame"]), request.get("offsets")
                yield _records_to_columns(
                    (parse_record(data, offset)[0] for offset in offsets)
                    if offsets
                    else parse_records(data)
                )


class WarcArchive:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = files.qualify_path(spark, folder)

    def write(
        self,
        pages: DataFrame,
        min_revisit_bytes: int = 1000,
        frame_bytes: int = 2**20,
        bundle_bytes: int = 2**30,
        captured_at: datetime | None = None,
    ) -> None:
        """Write one record per row of ``page_id``, ``url`` and ``html``. The folder must not contain an archive.

        Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id becomes a response
        record and the others become revisits of it. Null ids sort lowest, and the larger record id breaks ties. Rows
        that match on all three columns are each written, as identical records. Null html becomes an empty payload, and
        a payload larger than ``frame_bytes`` gets its own frame. Whitespace, control and non-ASCII characters in URLs
        are percent-encoded, and a missing URL becomes ``about:blank``. Empty input produces an empty archive.
        ``captured_at`` is in UTC. Other columns are ignored regardless of their names.
        """
        timestamp = (captured_at or now()).strftime("%Y-%m-%dT%H:%M:%SZ")
        write_partition = partial(
            _write_bundles,
            f"{self.folder}/bundles",
            timestamp,
            frame_bytes,
            bundle_bytes,
        )
        index = map_partitions(
            _with_originals(pages, min_revisit_bytes), write_partition, INDEX_SCHEMA
        )
        index.write.parquet(f"{self.folder}/index")

    def index(self) -> DataFrame:
        """Return each record's location: its bundle, frame, and offset and length within the decompressed frame."""
        return self.spark.read.schema(INDEX_SCHEMA).parquet(f"{self.folder}/index")

    def _read(self, frames: DataFrame) -> DataFrame:
        partitioned_frames = frames.repartition(
            get_shuffle_partitions(frames),
            "bundle",
            F.floor(F.col("frame") / CONSECUTIVE_FRAMES),
        )
        sorted_frames = partitioned_frames.sortWithinPartitions("bundle", "frame")
        return map_partitions(
            sorted_frames,
            partial(_read_frames, f"{self.folder}/bundles"),
            RECORD_SCHEMA,
        )

    def read(self) -> DataFrame:
        """Read all records. Large bundles are split across tasks, and a corrupt bundle fails the job.

        ``payload_bytes`` and ``payload_digest`` come from the headers. Revisits have both, but a null ``payload``.
        """
        return self._read(self.index().select("bundle", "frame").distinct())

    def fetch(self, record_ids: DataFrame) -> DataFrame:
        """Fetch the records listed in the ``record_id`` column. Only the frames containing them are read, once each."""
        locations = self.index().join(
            record_ids.select("record_id").distinct(), "record_id"
        )
        return self._read(
            locations.groupBy("bundle", "frame").agg(
                F.collect_list("offset").alias("offsets")
            )
        )
