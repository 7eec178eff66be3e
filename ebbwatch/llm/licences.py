"""Licence detection by canonical digest, using only built-in DataFrame functions.

Documents and known licence texts are canonicalised based on the SPDX matching guidelines, then hash-joined on their
digests. A known text must match in full, against either a whole document (such as a licence file) or a whole line
(such as a notice). Texts with modified or additional conditions do not match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.llm.licence_texts import build_catalogue_entries
from ebbwatch.operators.joins import Lookup
from ebbwatch.runtime import create_local_df, materialize

# Licence kinds, ordered from least to most restrictive.
KINDS = ("permissive", "copyleft", "restricted")

# Maps spelling variants to their canonical form. Applied after spaces are removed.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
}

# Require a copyright symbol, year or placeholder, because wrapped licence text may begin a line with "copyright".
_COPYRIGHT_LINE = r"(?:copyright\W{0,3}(?:\(c\)|©|\d{4}|[<\[{]y)|©|\(c\) ?\d{4})[^\n]*+"
_CLAUSE_NUMBER = r"(?:\d{1,2}|[a-z]|[ivx]{2,4})[.)][ \t]++(?!\d)"
_LINE_START = r"\n[^\p{L}\p{N}\n©(]*+"


def canonicalise_lines(text: Column) -> Column:
    """Lowercase the text, strip copyright lines, clause numbers, punctuation and spaces, and normalise spelling.

    Line breaks are preserved. Null is treated as an empty string.
    """
    lines = F.concat(
        F.lit("\n"),
        F.replace(F.lower(F.coalesce(text, F.lit(""))), F.lit("\r"), F.lit("\n")),
    )
    lines = F.regexp_replace(
        lines, rf"{_LINE_START}(?:{_COPYRIGHT_LINE}|\(?{_CLAUSE_NUMBER})", "\n"
    )
    lines = F.regexp_replace(F.replace(lines, F.lit(" ")), r"[^\p{L}\p{N}&\n]+", "")
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        lines = F.replace(lines, F.lit(variant), F.lit(canonical))
    return lines


def canonical_digest(lines: Column) -> Column:
    """Return the SHA-256 digest of the ``canonicalise_lines`` output, ignoring line wrapping."""
    return F.sha2(
        F.replace(
            F.replace(lines, F.lit("\n")),
            F.lit("copyrightowner"),
            F.lit("copyrightholder"),
        ),
        256,
    )


def load_builtin_catalogue(spark: SparkSession) -> DataFrame:
    return create_local_df(
        spark,
        build_catalogue_entries(),
        "licence string, kind string, text string, digest string",
    )


def scan_licences(docs: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Return ``doc_id``, ``canonical_sha256`` and the matching catalogue licences for each document.

    ``licence`` is the licence matching the full text, or null; ties are broken by name. ``licences`` is the sorted list
    of all full-text and single-line matches, and ``kind`` is the most restrictive of their kinds, or ``unknown``.
    ``catalogue`` has the columns ``licence``, ``kind`` and ``text``, and defaults to the built-in catalogue. Instead of
    a text, a row may provide a ``digest``: the ``canonical_sha256`` reported by scanning that text.

    Texts are never truncated, and null or empty texts match nothing. Rows are deduplicated by id (including null)
    and canonical text. Empty input returns an empty DataFrame. Other columns are ignored regardless of name.
    """
    catalogue = (
        load_builtin_catalogue(docs.sparkSession) if catalogue is None else catalogue
    )
    lines = F.col("lines")
    strictness = F.array_position(F.lit(list(KINDS)), F.col("kind"))
    provided_digest = (
        F.lower("digest")
        if "digest" in catalogue.columns
        else F.lit(None).cast("string")
    )
    known_digests = materialize(
        catalogue.select(
            "licence",
            "kind",
            provided_digest.alias("digest"),
            canonicalise_lines(F.col("text")).alias("lines"),
        )
        .withColumn(
            "digest",
            F.when(lines.rlike(r"[^\n]"), canonical_digest(lines)).otherwise(
                F.col("digest")
            ),
        )
        .dropna(subset="digest")
        .groupBy("digest")
        .agg(
            F.collect_set("licence").alias("names"),
            F.max(strictness).alias("strictness"),
        )
    )
    # Use an outer explode: Spark adds an array filter before an inner one, which would canonicalise the text twice.
    doc_lines = (
        docs.select("doc_id", canonicalise_lines(F.col("text")).alias("lines"))
        .select(
            "doc_id",
            canonical_digest(lines).alias("canonical_sha256"),
            F.split(lines, "\n").alias("lines"),
        )
        .select(
            "doc_id",
            "canonical_sha256",
            F.posexplode_outer(lines).alias("number", "line"),
        )
    )
    # The canonical form always starts with an empty line, so reuse that row for the full-text match.
    is_full_text = F.col("number") == 0
    digests = doc_lines.withColumn(
        "digest",
        F.when(is_full_text, F.col("canonical_sha256")).otherwise(F.sha2("line", 256)),
    )
    matches = (
        Lookup(known_digests, ["digest"])
        .join(digests.drop("line"), "left")
        .filter(is_full_text | F.col("names").isNotNull())
    )
    strictest_kind = F.get(F.lit(list(KINDS)), (F.max("strictness") - 1).cast("int"))
    return matches.groupBy("doc_id", "canonical_sha256").agg(
        F.min(F.when(is_full_text, F.array_min("names"))).alias("licence"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("names")))).alias(
            "licences"
        ),
        F.coalesce(strictest_kind, F.lit("unknown")).alias("kind"),
    )
