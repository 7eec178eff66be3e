"""Queries over run reports: final metrics, parameter changes, top runs and model version assignment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.functions.numbers import is_finite
from ebbwatch.operators.joins import lookup_join
from ebbwatch.operators.ordering import with_row_numbers, top_k_per_group, with_previous
from ebbwatch.operators.reshaping import deduplicate_by_key

FINISHED = "FINISHED"
FAILED = "FAILED"


def explode_metrics(reports: DataFrame) -> DataFrame:
    """Return one row per logged value. ``position``, its index in the report, distinguishes identical entries."""
    exploded = reports.select(
        "run_id",
        "experiment",
        "run_name",
        F.posexplode("metrics").alias("position", "entry"),
    )
    metric = F.col("entry.name").alias("metric")
    return deduplicate_by_key(
        exploded,
        "run_id",
        "position",
        "experiment",
        "run_name",
        metric,
        "entry.value",
        "entry.logged_at",
    )


def get_final_metrics(entries: DataFrame) -> DataFrame:
    """Return the latest value of each metric per run, breaking timestamp ties by the highest ``position``."""
    return entries.groupBy("run_id", "metric", "experiment", "run_name").agg(
        F.max_by("value", F.struct("logged_at", "position")).alias("value"),
        F.max("logged_at").alias("logged_at"),
        F.count("*").cast("int").alias("n_logged"),
    )


def explode_params(reports: DataFrame) -> DataFrame:
    return deduplicate_by_key(
        reports,
        "run_id",
        "experiment",
        "started_at",
        F.explode("params").alias("param", "value"),
    )


def detect_param_changes(entries: DataFrame) -> DataFrame:
    """Compare each parameter with its value in the most recent earlier run of the experiment that logged it."""
    lagged = with_previous(
        entries,
        ["experiment", "param"],
        ["started_at", "run_id"],
        F.struct("run_id", "value"),
    )
    has_changed = F.isnotnull("previous") & ~F.col("value").eqNullSafe(
        F.col("previous.value")
    )
    previous_run_id = F.col("previous.run_id").alias("previous_run_id")
    return lagged.select(
        "run_id",
        "param",
        "experiment",
        "value",
        previous_run_id,
        has_changed.alias("changed"),
    )


def _final_metric_value(metric: str) -> Column:
    """Return the metric's final value. Each report contains all of its entries, so no shuffle is needed."""
    matching_entries = F.filter("metrics", lambda entry: entry["name"] == metric)
    sortable_entries = F.transform(
        matching_entries,
        lambda entry, i: F.struct(entry["logged_at"], i, entry["value"].alias("value")),
    )
    return F.array_max(sortable_entries)["value"].alias(metric)


def get_top_finished_runs(reports: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` finished runs per experiment by ``auc``, preferring newer runs on ties."""
    finished = reports.filter(F.col("status") == FINISHED)
    runs = deduplicate_by_key(
        finished,
        "run_id",
        "experiment",
        "started_at",
        _final_metric_value("auc"),
        _final_metric_value("pr"),
    )
    order_by = [F.desc("auc"), F.desc("started_at"), F.desc("run_id")]
    return top_k_per_group(
        runs.filter(is_finite(F.col("auc"))), ["experiment"], order_by, k
    )


def assign_new_versions(reports: DataFrame, versions: DataFrame) -> DataFrame:
    """Assign versions to unregistered finished runs by end time, continuing from each model's highest version."""
    finished = reports.filter(F.col("status") == FINISHED).dropna(
        subset=["model_name", "ended_at"]
    )
    runs = deduplicate_by_key(
        finished, "run_id", "model_name", F.col("ended_at").alias("created_at")
    )
    unregistered = runs.join(versions, ["model_name", "run_id"], "anti")
    numbered = with_row_numbers(unregistered, ["model_name"], ["created_at", "run_id"])
    max_versions = versions.groupBy("model_name").agg(F.max("version").alias("highest"))
    version = (F.coalesce("highest", F.lit(0)) + F.col("ordinal")).alias("version")
    return lookup_join(numbered, max_versions, ["model_name"], "left").select(
        "model_name", version, "run_id", "created_at"
    )
