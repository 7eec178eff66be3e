"""Readers and writers for drift baselines and drift results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.functions import json_text, numbers, stability
from ebbwatch.operators.drift import Baseline
from ebbwatch.operators.histograms import Bins
from ebbwatch.runtime import create_local_df
from ebbwatch.sources import files
from ebbwatch.sources.tables import overwrite

_SCHEMA = "slot int, edges array<double>, counts array<bigint>"


def save_baseline(spark: SparkSession, baseline: Baseline, path: str) -> DataFrame:
    """Write one row per slot and return the saved table. A single file keeps the write atomic."""
    histograms = enumerate(zip(baseline.bins.edges, baseline.counts))
    rows = [
        {"slot": slot, "edges": edges, "counts": counts}
        for slot, (edges, counts) in histograms
    ]
    return overwrite(create_local_df(spark, rows, _SCHEMA).coalesce(1), path)


def load_baseline(spark: SparkSession, path: str) -> Baseline | None:
    """Load the saved baseline, or return None if there is none yet."""
    rows = (
        sorted(spark.read.schema(_SCHEMA).parquet(path).collect())
        if files.exists(spark, path)
        else []
    )
    if not rows:
        return None
    return Baseline(
        Bins(tuple(tuple(row.edges) for row in rows)),
        tuple(tuple(row.counts) for row in rows),
    )


def write_drift_result(spark: SparkSession, psi: float, path: str) -> None:
    files.write_json(spark, path, {"psi": psi})


def evaluate_drift_results(
    results: DataFrame, threshold: float = stability.DRIFT_THRESHOLD
) -> DataFrame:
    """Replace each result's JSON ``body`` with its ``status`` (ok, missing or invalid), ``psi`` and ``decision``.

    An object without a ``psi`` key is treated as no drift. An invalid body gets a null decision.
    """
    parsed = F.col("_parsed")
    psi_entry = F.col("_entry")
    psi_text = json_text.string_value(psi_entry["value"])
    quoted_number = F.when(numbers.is_decimal(psi_text), psi_text.try_cast("double"))
    psi_value = F.coalesce(json_text.number_value(psi_entry["value"]), quoted_number)
    parsed_results = (
        results.withColumn(
            "_parsed", json_text.parse_object(F.col("body"), non_finite=True)
        )
        .withColumn("_entry", json_text.get_member(parsed, "psi"))
        .withColumn(
            "psi",
            F.when(
                json_text.is_object(parsed),
                F.when(psi_entry.isNull(), 0.0).otherwise(psi_value),
            ),
        )
    )
    return parsed_results.select(
        *[name for name in results.columns if name != "body"],
        F.when(F.isnull("psi"), "invalid")
        .when(psi_entry.isNull(), "missing")
        .otherwise("ok")
        .alias("status"),
        "psi",
        stability.decision(F.col("psi"), threshold).alias("decision"),
    )


def read_drift_results(
    spark: SparkSession, path: str, threshold: float = stability.DRIFT_THRESHOLD
) -> DataFrame:
    """Read and evaluate a drift result file, or every result file in a folder."""
    results = spark.read.text(path, wholetext=True).select(
        "_metadata.file_path", F.col("value").alias("body")
    )
    return evaluate_drift_results(results, threshold)
