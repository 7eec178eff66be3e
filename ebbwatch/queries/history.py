"""Queries for run history and the model registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.operators import runs, stages
from ebbwatch.operators.cleaning import filter_complete_rows
from ebbwatch.operators.model_sets import score_with_all_models
from ebbwatch.operators.models import CLASSIFIER_NAME
from ebbwatch.plans.history import RunHistory
from ebbwatch.queries.inputs import create_scratch_workspace
from ebbwatch.runtime import create_local_df, new_scratch_path
from ebbwatch.sources.artifacts import load_available_models
from ebbwatch.sources.registry import ModelRegistry
from ebbwatch.sources.tables import read_table

N_CANDIDATES = 3


def run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all reported metrics into the history table and return each run's final values."""
    history = RunHistory(spark, new_scratch_path(spark, "history"))
    history.load_metrics(read_table(spark, data_dir, "run_reports"))
    return runs.get_final_metrics(history.metrics.read())


def run_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every run's hyperparameters into the history table, and flag those that changed."""
    history = RunHistory(spark, new_scratch_path(spark, "history"))
    history.load_params(read_table(spark, data_dir, "run_reports"))
    return runs.detect_param_changes(history.params.read())


def best_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the promotion candidates: the top three finished runs per experiment by ROC AUC."""
    top_runs = runs.get_top_finished_runs(
        read_table(spark, data_dir, "run_reports"), N_CANDIDATES
    )
    return top_runs.select("experiment", "place", "run_id", "auc", "pr")


def model_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register each finished run's model once and return the newly added versions."""
    registry = create_scratch_workspace(spark, data_dir, "registration").registry
    registry.register_runs(read_table(spark, data_dir, "run_reports"))
    new_versions = registry.versions().join(
        read_table(spark, data_dir, "model_versions"), stages.VERSION_KEYS, "anti"
    )
    return new_versions.select("model_name", "version", "run_id", "created_at")


def production_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stage events to the registry and return each model's serving version before and after."""
    registry = create_scratch_workspace(spark, data_dir, "staging").registry
    versions_before = stages.picks(registry.versions()).selectExpr(
        "model_name", "version AS version_before"
    )
    registry.apply_events(read_table(spark, data_dir, "stage_events"))
    return versions_before.join(
        stages.picks(registry.versions()).withColumnRenamed("version", "version_after"),
        "model_name",
    )


def model_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every serving version change caused by stage events: promotions, rollbacks and withdrawals."""
    versions, events = (
        read_table(spark, data_dir, name) for name in ("model_versions", "stage_events")
    )
    return stages.detect_production_changes(versions, events)


def model_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scoring server's currently loaded model and health status."""
    table_names = "server_loads", "model_versions", "stage_events", "predict_requests"
    loads, versions, events, requests = (
        read_table(spark, data_dir, name) for name in table_names
    )
    return stages.summarize_server_status(
        stages.resolve_load_outcomes(loads, versions, events, CLASSIFIER_NAME), requests
    )


def model_save_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save every Production model, reload it by name and version, and score customers with the reloaded model."""
    registry = ModelRegistry(spark, new_scratch_path(spark, "models"))
    production_models = load_available_models(
        read_table(spark, data_dir, "model_versions").filter(stages.in_production())
    )
    for model in production_models:
        registry.save(model)
    reloaded_models = [
        registry.load_saved(model.name, model.version) for model in production_models
    ]

    scored = score_with_all_models(
        filter_complete_rows(read_table(spark, data_dir, "subscribers")),
        reloaded_models,
    )
    score_stats = scored.groupBy(*stages.VERSION_KEYS).agg(
        F.count("*").alias("n_scored"),
        F.count_if(F.col("margin") > 0).alias("n_churn"),
        F.avg("probability").alias("mean_probability"),
    )
    rows = [
        {
            "model_name": model.name,
            "version": model.version,
            "width": model.classifier.width,
        }
        for model in reloaded_models
    ]
    model_metadata = create_local_df(
        spark, rows, "model_name string, version bigint, width int"
    )
    return model_metadata.join(score_stats, stages.VERSION_KEYS, "left").fillna(
        0, ["n_scored", "n_churn"]
    )


def stale_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests each server received while it still had an outdated or rolled-back model loaded."""
    table_names = "server_loads", "model_versions", "stage_events", "predict_requests"
    loads, versions, events, requests = (
        read_table(spark, data_dir, name) for name in table_names
    )
    return stages.summarize_staleness(
        requests, loads, versions, events, CLASSIFIER_NAME
    )
