"""Build training sequences from raw documents: filter toxic text, deduplicate documents and passages, then pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. Its output is checkpointed
to shared storage as Parquet and read back by the next stage, so losing an executor never recomputes earlier stages.
Every stage returns empty output for empty input. All but the last preserve every column, regardless of name or nulls.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.llm.exact_dedup import drop_exact_duplicates
from ebbwatch.llm.packing import pack_documents
from ebbwatch.llm.simhash import drop_near_duplicates
from ebbwatch.llm.substring_dedup import drop_repeated_passages
from ebbwatch.llm.tables import is_held_out, read_corpus, get_tokenizer_path
from ebbwatch.llm.toxicity import ToxicityScorer
from ebbwatch.runtime import build_session, new_scratch_path, ensure_min_partitions
from ebbwatch.sources import files


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity scorer on labelled documents outside the holdout set, and drop documents scoring 0.3 or more.

    Texts are scored without truncation. Null and empty texts are kept, as are duplicates of non-toxic rows. If there
    are no toxic labels, nothing is dropped.
    """
    train_labels = read_corpus(spark, sf_dir, "labels").filter(~is_held_out())
    return ToxicityScorer.fit(docs, train_labels).drop_toxic(
        ensure_min_partitions(docs), threshold=0.3
    )


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest and breaking ties by id.

    Texts are compared without truncation. Null, empty and blank texts form one group and are reduced to one row, as
    are duplicate rows. Null ids sort last.
    """
    return drop_exact_duplicates(docs, prefer_longest=True)


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (SimHash of 3-word shingles, Hamming distance <= 3).

    Texts are hashed without truncation. Null, empty and blank texts form one cluster and are reduced to one row, as
    are duplicate rows. Null ids sort last, and ties on id are broken by a hash of the text.
    """
    return drop_near_duplicates(
        ensure_min_partitions(docs), shingle_words=3, max_distance=3
    )


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove 13-word windows seen in an earlier document, drop documents emptied as a result, and update ``n_chars``.

    Texts are searched without truncation. Null and empty texts are unchanged. Rows with the same id, including
    duplicate rows, are not deduplicated against each other. Null ids sort last.
    """
    deduped_df = drop_repeated_passages(ensure_min_partitions(docs), window_words=13)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars",
        F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into sequences with power-of-two lengths up to 2048, and add checksums.

    Texts are packed without truncation, and a null or empty text yields only the end-of-document token. Every row is
    packed, including duplicates and rows with a null id.
    """
    sequences = pack_documents(
        ensure_min_partitions(docs),
        get_tokenizer_path("word_bpe_49k.json"),
        max_length=2048,
        end_id=1,
    )
    return sequences.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("toxicity", toxicity),
    ("exact_dedup", exact_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("substring_dedup", substring_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, output_path: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the stored sequences.

    Pass the ``output_path`` of an interrupted run to resume it and skip completed stages. An incomplete stage is
    retried in a new directory, so nothing is ever overwritten.
    """
    df = read_corpus(spark, sf_dir)
    output_dir = output_path or new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        attempt_paths = [
            f"{output_dir}/{name}/{attempt}"
            for attempt in files.list_child_names(spark, f"{output_dir}/{name}")
        ]
        path = next(
            (path for path in attempt_paths if files.exists(spark, f"{path}/_SUCCESS")),
            None,
        )
        if path is None:
            stage(spark, df, sf_dir).write.parquet(
                path := f"{output_dir}/{name}/attempt-{len(attempt_paths)}"
            )
        df = spark.read.parquet(path)
    return df


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="the folder for the result of every stage")
    args = parser.parse_args()
    packed = run(build_session("corpus pipeline"), args.tables, args.output)
    print(
        json.dumps(
            packed.selectExpr("count(*) AS n_sequences", "sum(length) AS n_tokens")
            .first()
            .asDict()
        )
    )
