"""Build training sequences by power-of-two decomposition (Pouransari et al., "Dataset Decomposition", 2024).

Each document is split into chunks following the binary decomposition of its token count. Each chunk is one sequence,
and sequences are bucketed by length for batching, so no padding is needed and no sequence crosses a document boundary.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count
from pathlib import Path

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.errors import InputError
from ebbwatch.llm.arrays import text_slices, to_utf8_bytes
from ebbwatch.llm.tasks import Batches, map_partitions, valid_utf8_text
from ebbwatch.llm.word_tokens import TextTokenizer, pack_ids
from ebbwatch.operators.joins import Lookup
from ebbwatch.operators.ordering import with_running_sums
from ebbwatch.runtime import materialize, new_scratch_path

ID_BYTES = 4
_CHUNK_SCHEMA = "doc_id long, start long, length long, doc_tokens long, task int, ordinal long, ids binary"


def decompose_into_chunks(n_tokens: int, max_length: int) -> Iterator[tuple[int, int]]:
    """Yield ``(start, length)`` for each chunk, longest first."""
    start = 0
    while start < n_tokens:
        length = min(max_length, 1 << ((n_tokens - start).bit_length() - 1))
        yield start, length
        start += length


def _chunk_documents(
    docs: DataFrame, tokenizer_path: str, max_length: int, end_id: int
) -> DataFrame:
    """Tokenise and chunk documents, numbering the chunks by ``ordinal`` within each ``(length, task)`` group."""
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        TextTokenizer(Path(tokenizer_path).read_text("utf-8"))
    )
    column_names = [field.split()[0] for field in _CHUNK_SCHEMA.split(",")]
    end_token = pack_ids([end_id])

    def chunk_partition(batches: Batches) -> Iterator[dict]:
        partition_id = TaskContext.get().partitionId()
        ordinals = defaultdict(count)
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in text_slices(batch["text"])
        ):
            chunks = []
            for doc_id, text in zip(
                rows["doc_id"].to_pylist(), to_utf8_bytes(rows["text"])
            ):
                token_ids = tokenizer_bc.value.packed_ids(text) + end_token
                n_tokens = len(token_ids) // ID_BYTES
                for start, length in decompose_into_chunks(n_tokens, max_length):
                    chunk = token_ids[ID_BYTES * start : ID_BYTES * (start + length)]
                    chunks.append(
                        (
                            doc_id,
                            start,
                            length,
                            n_tokens,
                            partition_id,
                            next(ordinals[length]),
                            chunk,
                        )
                    )
            yield dict(zip(column_names, zip(*chunks)))

    return map_partitions(
        docs.select("doc_id", valid_utf8_text()), chunk_partition, _CHUNK_SCHEMA
    )


def pack_documents(
    docs: DataFrame, tokenizer_path: str, max_length: int = 2048, end_id: int = 1
) -> DataFrame:
    """Pack documents into training sequences, returning one row per sequence.

    The output columns are ``doc_id``, ``start``, ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (always 0) and
    ``ids`` (little-endian unsigned 32-bit integers). Sequence ids are contiguous from 0 and ordered by descending
    length, so an id range within a bucket is a batch of equal-length sequences. Tokens are written once to shared
    storage and never shuffled; only the counts per task and length are shuffled.

    Documents are tokenised without truncation and terminated with ``end_id``; null or blank documents produce only
    that token. Every row is packed, including duplicates and rows with a null id. Empty input returns an empty
    DataFrame. Other columns are ignored regardless of name.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise InputError("the longest sequence must be a power of two")
    spark = docs.sparkSession
    scratch_path = new_scratch_path(docs.sparkSession, "pieces")
    _chunk_documents(docs, tokenizer_path, max_length, end_id).write.parquet(
        scratch_path, compression="zstd"
    )
    chunks = spark.read.schema(_CHUNK_SCHEMA).parquet(scratch_path)

    counts = with_running_sums(
        chunks.groupBy("length", "task").count(),
        [],
        [F.desc("length"), "task"],
        ["count"],
    )
    id_offsets = materialize(
        counts.select(
            "length", "task", (F.col("count_so_far") - F.col("count")).alias("first_id")
        )
    )
    return (
        Lookup(id_offsets, ["length", "task"])
        .join(chunks, hot_keys=False)
        .select(
            "doc_id",
            "start",
            "length",
            "doc_tokens",
            (F.col("first_id") + F.col("ordinal")).alias("sequence_id"),
            F.lit(0).cast("long").alias("offset"),
            "ids",
        )
    )
