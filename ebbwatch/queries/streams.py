"""Queries that run a streaming job over all available input and return its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.queries.inputs import load_served_model, create_scratch_workspace
from ebbwatch.runtime import new_scratch_path
from ebbwatch.sources.tables import read_table, table_path
from ebbwatch.streaming.monitors import (
    CustomerRisk,
    DailyDrift,
    EncoderFit,
    HourlyPredictions,
    Monitor,
)
from ebbwatch.streaming.records import StageEventScorer, RecordScoring
from ebbwatch.streaming.retraining import RetrainingLoop
from ebbwatch.streaming.serving import ServerFleet, RequestScoring


def _run_monitor_to_completion(monitor: Monitor, data_dir: str) -> DataFrame:
    monitor.start(table_path(data_dir, monitor.input_table)).awaitTermination()
    return monitor.read()


def stream_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the request stream with each server's loaded model, across restarts, promotions and rollbacks."""
    fleet = ServerFleet(
        *(
            table_path(data_dir, name)
            for name in ("model_versions", "stage_events", "server_loads")
        )
    )
    scoring = RequestScoring(spark, new_scratch_path(spark, "serving"))
    scoring.start(
        table_path(data_dir, "predict_requests"), fleet.answer
    ).awaitTermination()
    return scoring.read().select(
        "request_id", "position", "status", "prediction", "model_version"
    )


def stream_score_and_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each raw feed record with the model version and preprocessing loaded as of its publication time."""
    scoring = RecordScoring(spark, new_scratch_path(spark, "record-scoring"))
    registry_tables = table_path(data_dir, "model_versions"), table_path(
        data_dir, "stage_events"
    )
    scorer = StageEventScorer(*registry_tables, f"{scoring.path}/loads")
    scoring.start(
        table_path(data_dir, "subscriber_feed"), scorer.score
    ).awaitTermination()
    return scoring.read().select(
        "record_id",
        "status",
        "model_version",
        "last_loaded",
        "probability",
        "prediction",
    )


def stream_daily_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the feed's daily drift score per numeric column, using the customer table as the baseline."""
    customers = read_table(spark, data_dir, "subscribers")
    return _run_monitor_to_completion(
        DailyDrift(spark, new_scratch_path(spark, "daily-drift"), customers), data_dir
    )


def stream_customer_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each customer's current and previous churn risk from the feed."""
    return _run_monitor_to_completion(
        CustomerRisk(
            spark, new_scratch_path(spark, "risk"), load_served_model(spark, data_dir)
        ),
        data_dir,
    )


def stream_hourly_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track hourly volume, rejections and predicted churn from the request stream."""
    model = load_served_model(spark, data_dir)
    return _run_monitor_to_completion(
        HourlyPredictions(spark, new_scratch_path(spark, "hourly"), model), data_dir
    )


def stream_encoder_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update vocabularies and scaling statistics from the feed, so a refit needs no full scan."""
    return _run_monitor_to_completion(
        EncoderFit(spark, new_scratch_path(spark, "encoder")), data_dir
    )


def stream_retrain_and_swap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the retraining loop over the feed and requests, and report each week's served model and decision."""
    workspace = create_scratch_workspace(spark, data_dir, "loop")
    loop = RetrainingLoop(
        workspace, f"{workspace.root}/loop", read_table(spark, data_dir, "subscribers")
    )
    for stream in loop.start(
        table_path(data_dir, "subscriber_feed"),
        table_path(data_dir, "predict_requests"),
    ):
        stream.awaitTermination()
    return loop.report()
