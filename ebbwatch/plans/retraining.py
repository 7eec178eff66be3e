"""Scheduled pipelines for daily training and drift-triggered retraining.

To retry an interrupted attempt, reuse its ``run_key``. Completed steps are skipped, the drift decision is reused
even if the baseline has since been overwritten, and nothing is registered twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from ebbwatch.functions.stability import DRIFT_THRESHOLD
from ebbwatch.operators.models import PREPROCESSING_NAME
from ebbwatch.plans.drift import DriftResult, run_drift_job
from ebbwatch.plans.features import FeatureResult, run_feature_job
from ebbwatch.plans.training import TrainingResult, run_training_job
from ebbwatch.plans.workspace import Workspace


@dataclass(frozen=True)
class NewModel:
    features: FeatureResult
    training: TrainingResult


@dataclass(frozen=True)
class DriftOutcome:
    drift: DriftResult
    decision: str
    new_model: NewModel | None = None


def run_daily_training(
    workspace: Workspace,
    source: str | DataFrame,
    train_path: str,
    test_path: str,
    *,
    run_key: str | None = None,
    **preparation_options,
) -> NewModel:
    """Train and register a model from raw customer data, such as a directory of CSV exports.

    ``preparation_options`` are passed to the feature job.
    """
    feature_result = run_feature_job(
        workspace, source, train_path, test_path, run_key=run_key, **preparation_options
    )
    encoder = workspace.registry.load_saved(
        PREPROCESSING_NAME, feature_result.version
    ).encoder
    return NewModel(
        feature_result,
        run_training_job(
            workspace, train_path, test_path, encoder=encoder, run_key=run_key
        ),
    )


def run_retrain_on_drift(
    workspace: Workspace,
    source: str | DataFrame,
    baseline_path: str,
    current_path: str,
    result_path: str,
    *,
    train_path: str | None = None,
    test_path: str | None = None,
    threshold: float = DRIFT_THRESHOLD,
    run_key: str | None = None,
    **preparation_options,
) -> DriftOutcome:
    """Measure drift and, if it exceeds the threshold, rebuild features from ``source`` and retrain.

    By default, the new train and test tables overwrite the baseline and current tables, so the next check compares
    against the new model's training data. Set ``train_path`` and ``test_path`` to write them elsewhere. Raw current
    data is encoded with the baseline's encoder and is never overwritten: in that case, the test path defaults to
    the baseline path with a ``-test`` suffix.
    """
    run_key = run_key and f"retrain {run_key}"
    drift = run_drift_job(
        workspace, baseline_path, current_path, result_path, run_key=run_key
    )
    if not drift.psi > threshold:
        return DriftOutcome(drift, "stop")
    default_test_path = (
        f"{baseline_path.rstrip('/')}-test" if drift.was_raw else current_path
    )
    output_paths = train_path or baseline_path, test_path or default_test_path
    return DriftOutcome(
        drift,
        "retrain",
        run_daily_training(
            workspace, source, *output_paths, run_key=run_key, **preparation_options
        ),
    )
