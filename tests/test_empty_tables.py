"""Test that queries on empty tables return the expected rows or report the missing input."""

import shutil

import pyarrow.parquet as pq
import pytest

from ebbwatch.errors import InputError, ModelUnavailableError
from ebbwatch.queries import catalogue
from ebbwatch.sources.tables import SCHEMAS, table_path

EXPECTED_ROW_COUNTS = {
    "csv_ingest": 0,
    "subscriber_upsert": 0,
    "feature_job": 0,
    "prediction_outcomes": 0,
    "area_models": 0,
    "weekly_retrain_backtest": 0,
    "daily_scoring_backfill": 0,
    "retrain_calendar": 0,
    "run_params": 0,
    "stream_predict": 0,
    "stream_encoder_fit": 0,
    "roc_pr_areas": 1,
    "input_validation_report": 14,
    "threshold_confusion": 19,
    "aligned_histogram": 30,
}


@pytest.fixture(scope="module")
def empty_dir(awkward_dir, tmp_path_factory):
    """Create a dataset in which every table except the model registry is empty."""
    dataset_dir = str(tmp_path_factory.mktemp("empty"))
    for name in (*SCHEMAS, "train_vectors", "test_vectors"):
        table = pq.read_table(table_path(awkward_dir, name))
        pq.write_table(
            table if name == "model_versions" else table.slice(0, 0),
            table_path(dataset_dir, name),
        )
    return dataset_dir


@pytest.fixture(scope="module")
def no_models_dir(awkward_dir, tmp_path_factory):
    """Create a dataset in which only the model registry is empty."""
    dataset_dir = str(tmp_path_factory.mktemp("no-models"))
    shutil.copytree(awkward_dir, dataset_dir, dirs_exist_ok=True)
    registry_path = table_path(dataset_dir, "model_versions")
    pq.write_table(pq.read_table(registry_path).slice(0, 0), registry_path)
    return dataset_dir


@pytest.mark.parametrize("name", EXPECTED_ROW_COUNTS)
def test_empty_input_returns_expected_row_count(spark, empty_dir, name):
    assert (
        len(catalogue()[name](spark, empty_dir).collect()) == EXPECTED_ROW_COUNTS[name]
    )


@pytest.mark.parametrize(
    "name",
    [
        "training_job",
        "tuning_job",
        "drift_job",
        "export_drift_job",
        "version_leaderboard",
        "caller_drift",
    ],
)
def test_empty_input_raises_input_error(spark, empty_dir, name):
    with pytest.raises(InputError):
        catalogue()[name](spark, empty_dir)


@pytest.mark.parametrize(
    "name",
    ["rollback_impact", "version_leaderboard", "model_save_load", "signature_check"],
)
def test_version_reports_return_no_rows_when_registry_is_empty(
    spark, no_models_dir, name
):
    assert catalogue()[name](spark, no_models_dir).collect() == []


@pytest.mark.parametrize(
    "name",
    ["batch_predict", "score_customers", "roc_pr_areas_approx", "stream_customer_risk"],
)
def test_scoring_raises_without_production_model(spark, no_models_dir, name):
    with pytest.raises(ModelUnavailableError, match="no Production version"):
        catalogue()[name](spark, no_models_dir)


def test_stream_predict_marks_requests_no_model_when_registry_is_empty(
    spark, no_models_dir
):
    responses = catalogue()["stream_predict"](spark, no_models_dir).collect()
    assert [row.status for row in responses] == ["no_model"] * 400


def test_stream_scoring_marks_records_no_model_when_registry_is_empty(
    spark, no_models_dir
):
    records = catalogue()["stream_score_and_refresh"](spark, no_models_dir).collect()
    assert [row.status for row in records] == ["no_model"] * 1500
