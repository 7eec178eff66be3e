"""Helpers for reading corpus tables and locating public tokenizer files."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.sources.tables import table_path


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def is_held_out() -> Column:
    """Flag a deterministic 25% holdout by id hash, excluded from classifier training. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a vocabulary's path in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
