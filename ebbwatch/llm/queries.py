"""Queries that run each corpus operator on a full table in a data directory, reducing large outputs to digests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.llm.byte_bpe import encode_documents
from ebbwatch.llm.embedding_dedup import find_similar_embeddings
from ebbwatch.llm.exact_dedup import find_exact_duplicates
from ebbwatch.llm.language import LanguageClassifier
from ebbwatch.llm.licences import scan_licences
from ebbwatch.llm.packing import pack_documents
from ebbwatch.llm.simhash import find_near_duplicates
from ebbwatch.llm.substring_dedup import find_repeated_passages
from ebbwatch.llm.tables import is_held_out, read_corpus, get_tokenizer_path
from ebbwatch.llm.toxicity import ToxicityScorer
from ebbwatch.llm.warc import WarcArchive
from ebbwatch.runtime import new_scratch_path, ensure_min_partitions


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on the 75% training split and predict the language of every document."""
    docs = read_corpus(spark, data_dir)
    predictions = LanguageClassifier.fit(docs.filter(~is_held_out())).predict(
        ensure_min_partitions(docs)
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash over three-word shingles and cluster fingerprints within Hamming distance 3."""
    return find_near_duplicates(
        ensure_min_partitions(read_corpus(spark, data_dir)),
        shingle_words=3,
        max_distance=3,
    )


def packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into unpadded sequences of at most 2048 tokens and checksum each sequence's token ids."""
    docs = ensure_min_partitions(read_corpus(spark, data_dir))
    sequences = pack_documents(
        docs, get_tokenizer_path("word_bpe_49k.json"), max_length=2048, end_id=1
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return sequences.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and mark the longest to keep, breaking ties by lowest id."""
    return find_exact_duplicates(read_corpus(spark, data_dir), prefer_longest=True)


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each embedding's matches at cosine similarity 0.95 or higher, and the resulting clusters."""
    return find_similar_embeddings(
        read_corpus(spark, data_dir, "embeddings"), threshold=0.95
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word windows seen in an earlier document, returning word counts and a digest of the remaining text."""
    deduplicated = find_repeated_passages(
        ensure_min_partitions(read_corpus(spark, data_dir)), window_words=13
    )
    normalised_text = F.trim(
        F.regexp_replace("kept_text", r"[\t-\r][\t-\r ]*| [\t-\r ]+", " ")
    )
    digest = F.sha2(F.coalesce(normalised_text, F.lit("")), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect known licence texts and notices in each document."""
    return scan_licences(ensure_min_partitions(read_corpus(spark, data_dir)))


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC and read them back, storing duplicates of 1000 bytes or more as revisit records."""
    archive = WarcArchive(spark, new_scratch_path(spark, "archive"))
    archive.write(read_corpus(spark, data_dir, "pages"), min_revisit_bytes=1000)
    return archive.read().select(
        "page_id",
        F.coalesce(F.length("payload"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), "payload_digest").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a scorer on the training split's labels and predict the toxicity probability of every document."""
    docs = read_corpus(spark, data_dir)
    labels = read_corpus(spark, data_dir, "labels")
    scores = ToxicityScorer.fit(docs, labels.filter(~is_held_out())).score(
        ensure_min_partitions(docs), threshold=0.3
    )
    return scores.select("doc_id", is_held_out().alias("held_out"), *scores.columns[1:])


def byte_bpe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document with the 50k byte-level vocabulary, returning digests of both outputs."""
    docs = ensure_min_partitions(read_corpus(spark, data_dir))
    encoded = encode_documents(
        docs, get_tokenizer_path("byte_bpe_50k.tiktoken"), decode_again=True
    )
    digests = [F.sha2(name, 256).alias(f"{name}_sha256") for name in ("ids", "decoded")]
    return encoded.select("doc_id", "n_tokens", *digests)
