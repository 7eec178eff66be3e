"""Tests for model registration, promotion, rollback, saving and loading."""

from datetime import datetime
from pathlib import Path

import pytest

from ebbwatch.errors import InputError, ModelUnavailableError
from ebbwatch.operators.models import Classifier, Model
from ebbwatch.runtime import create_local_df
from ebbwatch.sources import artifacts
from ebbwatch.sources.registry import ModelRegistry
from ebbwatch.sources.tables import SCHEMAS, read_table

MODEL_NAME = "churn_log_reg"
CLASSIFIER = Classifier(0.1, (1 / 3, -2e-300))


@pytest.fixture
def registry(spark, tmp_path):
    return ModelRegistry(spark, str(tmp_path))


@pytest.fixture
def adopted(spark, registry, awkward_dir):
    registry.adopt(read_table(spark, awkward_dir, "model_versions"))
    return registry


def test_registered_model_is_not_served_until_promoted(registry):
    assert [
        registry.register(MODEL_NAME, run_id, CLASSIFIER) for run_id in (11, 12, 11)
    ] == [1, 2, 1]
    with pytest.raises(ModelUnavailableError, match="no Production version"):
        registry.production()
    registry.set_stage(MODEL_NAME, 1, "Production")
    assert registry.production() == Model(MODEL_NAME, 1, CLASSIFIER)
    with pytest.raises(ModelUnavailableError, match="not registered"):
        registry.set_stage(MODEL_NAME, 3, "Production")


def test_highest_numeric_production_version_is_served_until_archived(adopted):
    assert adopted.production().version == 10
    adopted.set_stage(MODEL_NAME, 10, "Archived")
    assert adopted.production().version == 9
    adopted.set_stage(MODEL_NAME, 9, None)
    assert adopted.versions().filter("version = 9").first().tags == {
        "team": "retention"
    }


def test_missing_production_artifact_raises_without_fallback(adopted):
    adopted.set_stage(MODEL_NAME, 13, "Production")
    with pytest.raises(ModelUnavailableError, match="version 13 is lost"):
        adopted.production()


def test_late_event_does_not_overwrite_newer_stage(spark, adopted):
    for day, stage in ((5, "Archived"), (4, "Production")):
        event = dict(
            event_id=9 - day,
            changed_at=datetime(2025, 3, day),
            model_name=MODEL_NAME,
            version=10,
            stage=stage,
        )
        adopted.apply_events(create_local_df(spark, [event], SCHEMAS["stage_events"]))
    assert adopted.production().version == 9


def test_register_runs_is_idempotent_and_preserves_existing_rows(
    spark, adopted, awkward_dir
):
    versions_before = adopted.versions().collect()
    reports_df = read_table(spark, awkward_dir, "run_reports")
    adopted.register_runs(reports_df)
    versions_after = adopted.versions().collect()
    adopted.register_runs(reports_df)
    adopted.adopt(read_table(spark, awkward_dir, "model_versions"))
    assert len(versions_before) < len(versions_after) == adopted.versions().count()
    assert all(row in versions_after for row in versions_before)


def test_model_save_load_round_trip(adopted):
    models = [
        adopted.load(MODEL_NAME, 10),
        adopted.load("Churn_Log_Reg", 10),
        adopted.load("../rüral 100%", 1),
    ]
    model_dirs = [adopted.save(model) for model in models]
    assert [adopted.load_saved(model.name, model.version) for model in models] == models
    assert len({model_dir.lower() for model_dir in model_dirs}) == 3
    assert all(
        Path(model_dir).resolve().is_relative_to(f"{adopted.root}/models")
        for model_dir in model_dirs
    )


def test_unknown_and_partially_written_versions_raise_clear_errors(registry):
    with pytest.raises(ModelUnavailableError, match="does not exist"):
        registry.load_saved(MODEL_NAME, 1)
    manifest_path = Path(registry.folder(MODEL_NAME, 1), "model.json")
    manifest_path.parent.mkdir(parents=True)
    manifest_path.write_text('{"name": "chu')
    with pytest.raises(ModelUnavailableError, match="half written"):
        registry.load_saved(MODEL_NAME, 1)
    with pytest.raises(ModelUnavailableError, match="not registered"):
        registry.load(MODEL_NAME, 1)
    assert registry.load(
        MODEL_NAME, registry.register(MODEL_NAME, 5, CLASSIFIER)
    ) == Model(MODEL_NAME, 1, CLASSIFIER)


def test_loading_models_fails_when_total_size_exceeds_limit(adopted, monkeypatch):
    assert artifacts.load_available_models(adopted.versions())
    monkeypatch.setattr(artifacts, "MAX_LOADED_BYTES", 100)
    with pytest.raises(InputError, match="load fewer"):
        artifacts.load_available_models(adopted.versions())
