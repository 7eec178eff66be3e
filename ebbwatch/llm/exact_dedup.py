"""Sort-based exact deduplication using only DataFrame functions.

Normalised texts are range-partitioned on sampled bounds, each partition is sorted externally, and every row is compared
in full with the previous one. Hashes only break ties between bounds, which avoids skew from a common prefix or a large
duplicate group; they never determine whether two texts are equal. Duplicates can span partitions only if they match a
bound. The first row of each such run retains its content, and those few rows are compared in full across partitions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbwatch.operators.joins import lookup_join
from ebbwatch.runtime import materialize

WHITESPACE = " \t\n\x0b\x0c\r"
SAMPLES_PER_RANGE = 24

# A range bound (splitter) consists of a content prefix, a hash of the full content and a hash of the document id.
_HEAD_BYTES, _HASH_BYTES = 16, 8
_CONTENT_BYTES = _HEAD_BYTES + _HASH_BYTES
_SPLITTER_BYTES = _CONTENT_BYTES + _HASH_BYTES


def normalise(text: Column) -> Column:
    """Remove ASCII whitespace from the text, treating null as an empty string."""
    return reduce(
        lambda acc, char: F.replace(acc, F.lit(char)),
        WHITESPACE,
        F.coalesce(text, F.lit("")),
    )


def _with_sort_key(rows: DataFrame) -> DataFrame:
    prefix = F.rpad(F.col("content").cast("binary"), _HEAD_BYTES, F.lit(b"\0"))
    hashes = [
        F.unhex(F.lpad(F.hex(F.xxhash64(name)), 2 * _HASH_BYTES, "0"))
        for name in ("content", "row.doc_id")
    ]
    return rows.withColumn("content", normalise(F.col("row.text"))).select(
        "row", F.concat(prefix, *hashes).alias("key")
    )


def _sample_range_bounds(rows: DataFrame, n_ranges: int) -> list[bytes]:
    sample_size = SAMPLES_PER_RANGE * n_ranges
    sample = _with_sort_key(
        rows.sample(min(1.0, sample_size / max(rows.count(), 1)), seed=0)
    )
    keys = sorted(bytes(row.key) for row in sample.select("key").collect())
    return (
        sorted({keys[len(keys) * i // n_ranges] for i in range(1, n_ranges)})
        if keys
        else []
    )


def _range_partition(docs: DataFrame, n_ranges: int | None) -> DataFrame:
    """Range-partition the documents, returning each ``row`` with its ``range`` and normalised ``content``.

    ``on_edge`` marks rows that may have duplicates in other partitions.
    """
    n_ranges = n_ranges or int(
        docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    rows = docs.select(F.struct("*").alias("row"))
    bounds = _sample_range_bounds(rows, n_ranges)
    packed_bounds = F.lit(b"".join(bounds))
    key = F.col("key")
    range_id = F.col("range")

    def get_bound(idx: Column, n_bytes: int) -> Column:
        return F.when(
            idx.between(0, len(bounds) - 1),
            F.substring(packed_bounds, idx * _SPLITTER_BYTES + 1, n_bytes),
        )

    def bisect(low: Column, step: Column) -> Column:
        return F.when(
            get_bound(low + step - 1, _SPLITTER_BYTES) <= key, low + step
        ).otherwise(low)

    steps = F.lit([2**power for power in range(len(bounds).bit_length(), -1, -1)])
    on_bound = F.substring(key, 1, _CONTENT_BYTES).isin(
        [get_bound(i, _CONTENT_BYTES) for i in (range_id - 1, range_id)]
    )
    return (
        _with_sort_key(rows)
        .withColumn("range", F.aggregate(steps, F.lit(0), bisect))
        .select("row", "range", on_bound.eqNullSafe(True).alias("on_edge"))
        .repartitionById(n_ranges, "range")
        .withColumn("content", normalise(F.col("row.text")))
    )


def _rank_duplicates(
    docs: DataFrame, prefer_longest: bool, n_ranges: int | None
) -> DataFrame:
    """Rank duplicates within each range partition.

    Adds ``rank`` (the sort key among duplicates), ``place`` (the row number in the partition) and ``leads`` (true for
    the first row of each run of duplicates).
    """
    length = F.coalesce(F.length("row.text"), F.lit(0)) if prefer_longest else F.lit(0)
    doc_id = F.col("row.doc_id")
    rank = F.struct(
        (-length).alias("shortness"),
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        "range",
    )
    range_window = Window.partitionBy("range").orderBy("content", "rank")
    is_run_start = ~F.col("content").eqNullSafe(F.lag("content").over(range_window))
    ranked = _range_partition(docs, n_ranges).withColumn("rank", rank)
    return ranked.withColumns(
        {"leads": is_run_start, "place": F.row_number().over(range_window)}
    )


def find_exact_duplicates(
    docs: DataFrame, prefer_longest: bool = True, n_ranges: int | None = None
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the normalised text's ``text_sha256`` for every row.

    Texts of any length are duplicates if they are identical after removing ASCII whitespace; null, empty and blank
    texts form one group. Each group keeps the text with the most characters if ``prefer_longest``, then the smallest
    id, with null ids last. Identical rows are all counted and returned, and exactly one row per group is ``kept``.
    Empty input gives an empty result. ``n_ranges`` defaults to the session's shuffle partitions. Other columns are
    ignored, regardless of name.
    """
    range_window = Window.partitionBy("range").orderBy("place")
    run_window = Window.partitionBy("range", "run")
    runs = materialize(
        _rank_duplicates(docs, prefer_longest, n_ranges)
        .select(
            "range",
            "place",
            "rank",
            "leads",
            F.sha2("content", 256).alias("text_sha256"),
            F.when(F.col("leads") & F.col("on_edge"), F.col("content")).alias(
                "edge_content"
            ),
        )
        .withColumn("run", F.count_if("leads").over(range_window))
        .withColumns(
            {
                "best": F.min("rank").over(run_window),
                "size": F.count("*").over(run_window),
            }
        )
    )
    boundary_runs = (
        runs.filter(F.col("edge_content").isNotNull())
        .groupBy("edge_content")
        .agg(
            F.min("best").alias("overall_best"),
            F.sum("size").alias("overall_size"),
            F.collect_list(F.struct("range", "run")).alias("parts"),
        )
        .select(F.inline("parts"), "overall_best", "overall_size")
    )
    best_rank = F.coalesce("overall_best", "best")
    return lookup_join(
        runs.drop("edge_content"), boundary_runs, ["range", "run"], "left"
    ).select(
        "rank.doc_id",
        best_rank["doc_id"].alias("keep_id"),
        F.coalesce("overall_size", "size").alias("group_size"),
        (F.col("leads") & (best_rank["range"] == F.col("range"))).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame, prefer_longest: bool = True, n_ranges: int | None = None
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as ``kept``, with all their original columns.

    The columns are carried through the sort, so no join is needed.
    """
    first_rows = _rank_duplicates(docs, prefer_longest, n_ranges).filter("leads")
    boundary_rows = (
        first_rows.filter("on_edge")
        .groupBy("content")
        .agg(F.min_by("row", "rank").alias("row"))
    )
    return (
        first_rows.filter(~F.col("on_edge"))
        .select("row")
        .union(boundary_rows.select("row"))
        .select("row.*")
    )
