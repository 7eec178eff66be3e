"""Near-duplicate document detection using SimHash fingerprints of word shingles.

Exact duplicates share a fingerprint and are searched once. Only ids and fingerprints are shuffled, never texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.errors import InputError
from ebbwatch.llm.arrays import (
    SLICE_BYTES,
    counts_to_offsets,
    concat_ranges,
    to_utf8_bytes,
)
from ebbwatch.llm.components import min_value_by_component
from ebbwatch.llm.pigeonhole import N_BITS, unpack_bits, find_hamming_edges
from ebbwatch.llm.tasks import map_texts
from ebbwatch.llm.words import WordSpans, chunk_text, xxh64
from ebbwatch.operators.joins import Lookup, lookup_join
from ebbwatch.runtime import materialize

HASH_SEED = 42


def _bit_votes(texts: list[bytes], shingle_words: int) -> np.ndarray:
    """Sum the votes for each text and bit: +1 for each shingle hash with the bit set, -1 for each without."""
    words = WordSpans.of(texts).single_spaced()
    shingle_counts = np.maximum(words.counts - shingle_words + 1, 0)
    shingle_starts = concat_ranges(counts_to_offsets(words.counts)[:-1], shingle_counts)
    hashes = xxh64(
        words.data,
        words.starts[shingle_starts],
        words.stops[shingle_starts + shingle_words - 1],
        HASH_SEED,
    )
    bin_offsets = 256 * np.arange(len(texts)).repeat(shingle_counts)
    signs = 2.0 * unpack_bits(np.arange(256))[:, :8] - 1
    histograms = (
        np.bincount(bin_offsets + byte, minlength=256 * len(texts))
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    )
    return np.hstack([histogram.reshape(-1, 256) @ signs for histogram in histograms])


def _bit_votes_by_chunk(text: bytes, shingle_words: int) -> np.ndarray:
    """Sum bit votes chunk by chunk, carrying over trailing words to count shingles that span a chunk boundary."""
    votes, overlap = np.zeros(N_BITS), []
    for chunk in chunk_text(text):
        chunk = b" ".join([*overlap, chunk])
        votes += _bit_votes([chunk], shingle_words)[0]
        last_words = chunk.rsplit(None, shingle_words - 1)
        overlap = last_words[len(last_words) == shingle_words :]
    return votes


def compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute SimHash fingerprints from the bits set in more than half of each text's XXH64 shingle hashes.

    Only ASCII letters are lowercased, and every occurrence of a repeated shingle counts.
    """
    texts = [text.lower() for text in to_utf8_bytes(texts)]
    votes = _bit_votes(
        [text if len(text) <= SLICE_BYTES else b"" for text in texts], shingle_words
    )
    # Handle the remaining cases: oversized texts, and texts with so few words that they form a single, shorter shingle.
    for row in np.flatnonzero(~votes.any(axis=1)):
        if first_words := texts[row].split(None, shingle_words - 1):
            votes[row] = _bit_votes_by_chunk(texts[row], len(first_words))
    return np.packbits(votes > 0, bitorder="little").view("<u8")


def _document_key() -> Column:
    """Build a key that distinguishes documents with duplicate ids and sorts by id, nulls last."""
    return F.struct(
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )


def _with_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int, n_parts: int | None
) -> DataFrame:
    """Return each row's key (``identity``), fingerprint (``node``) and component representative's key (``leader``)."""
    if shingle_words < 1:
        raise InputError("a shingle needs at least one word")

    def fingerprint_batch(texts: pa.Array) -> dict:
        return {"node": compute_fingerprints(texts, shingle_words).view(np.int64)}

    fingerprint = map_texts(
        docs.sparkSession, F.col("text"), fingerprint_batch, "node long"
    )["node"]
    fingerprints_df = materialize(
        docs.select(_document_key().alias("identity"), fingerprint.alias("node"))
    )
    nodes_df = materialize(
        fingerprints_df.groupBy("node").agg(
            F.min("identity").alias("value"), F.count("*").alias("n_rows")
        )
    )
    components_df = min_value_by_component(
        nodes_df.drop("n_rows"), find_hamming_edges(nodes_df, max_distance, n_parts)
    )
    duplicate_nodes_df = nodes_df.filter("n_rows > 1").join(
        components_df, "node", "full"
    )
    representatives_df = duplicate_nodes_df.select(
        "node", F.coalesce("smallest", "value").alias("leader")
    )
    return lookup_join(
        fingerprints_df, representatives_df, ["node"], "left"
    ).withColumn("leader", F.coalesce("leader", "identity"))


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    n_parts: int | None = None,
) -> DataFrame:
    """Return ``doc_id``, hex ``fingerprint`` and ``component_id`` (the connected component's smallest id) per row.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, and every such pair is found.
    Texts are never truncated. A text with fewer than ``shingle_words`` words is treated as a single shingle; a null or
    blank text has fingerprint zero and is matched like any other. Duplicate rows are all returned, and rows that share
    only an id are separate documents. A component with only null ids has a null id. Empty input gives an empty result.
    Other columns are ignored, regardless of name.
    """
    return _with_representatives(docs, shingle_words, max_distance, n_parts).select(
        "identity.doc_id",
        F.lower(F.lpad(F.hex("node"), N_BITS // 4, "0")).alias("fingerprint"),
        F.col("leader.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicates`` component, choosing the smallest id and keeping all columns."""
    duplicates_df = materialize(
        _with_representatives(docs, shingle_words, max_distance, None)
        .groupBy("identity", (F.col("identity") == F.col("leader")).alias("leads"))
        .count()
        .filter(~F.col("leads") | (F.col("count") > 1))
    )
    keyed_df = docs.select(
        F.struct("*").alias("row"), _document_key().alias("identity")
    )
    deduplicated_df = Lookup(duplicates_df.select("identity"), ["identity"]).join(
        keyed_df, "anti", hot_keys=False
    )
    duplicate_representatives = Lookup(
        duplicates_df.filter("leads").select("identity"), ["identity"]
    )
    if not duplicate_representatives.is_empty:
        deduplicated_df = deduplicated_df.unionByName(
            duplicate_representatives.join(keyed_df, hot_keys=False).dropDuplicates(
                ["identity"]
            )
        )
    return deduplicated_df.select("row.*")
