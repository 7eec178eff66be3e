"""The tuning job: select the regularization penalty on a validation split, keeping the test table held out."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.customers import CUSTOMER_SPEC, LINEAGE_COLUMNS
from ebbwatch.errors import InputError
from ebbwatch.functions.literals import typed_literal
from ebbwatch.operators.curves import quality
from ebbwatch.operators.encoding import Encoder
from ebbwatch.operators.models import CLASSIFIER_NAME, Classifier, apply_weights
from ebbwatch.operators.splitting import split_by_customer
from ebbwatch.operators.training import (
    FitResult,
    validate_labels_and_count,
    fit_converged,
)
from ebbwatch.plans.training import TrainingResult, evaluate_and_register
from ebbwatch.plans.workspace import Workspace
from ebbwatch.runtime import run_concurrently
from ebbwatch.sources import files
from ebbwatch.sources.feature_tables import vectors_to_arrays, labelled, read_vectors
from ebbwatch.sources.run_log import Run

EXPERIMENT = "tuning"
PENALTIES = (0.0, 0.001, 0.01, 0.1, 1.0)


@dataclass(frozen=True)
class Trial:
    reg_param: float
    intercept: float
    coefficients: list[float]
    n_validation: int
    validation_auc: float
    chosen: bool


@dataclass(frozen=True)
class TuningResult:
    winner: TrainingResult
    trials: list[Trial]


def _split_train_validation(train_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into training and validation sets on the first available row key.

    Repeating the original split on customer ID would put every row in the training set again.
    """
    key_cols = [
        name for name in ("row_id", "record_id", "line_no") if name in train_df.columns
    ]
    fallback_cols = [
        name
        for name in train_df.columns
        if name not in ("features", CUSTOMER_SPEC.label, "positive", *LINEAGE_COLUMNS)
    ]
    if not key_cols and not fallback_cols:
        raise InputError("the train table has no column to draw validation rows by")
    split = (
        split_by_customer(key_cols[0])
        if key_cols
        else split_by_customer(fallback_cols[0], seed=0)
    )
    return train_df.filter(split == "train"), train_df.filter(split == "test")


def _compute_roc_aucs(classifiers: Sequence[Classifier], df: DataFrame) -> list[float]:
    weights = [
        {"trial": i, **vars(classifier)} for i, classifier in enumerate(classifiers)
    ]
    exploded_weights = F.inline(
        typed_literal(
            weights,
            "array<struct<trial int, intercept double, coefficients array<double>>>",
        )
    )
    metrics_df = quality(
        apply_weights(
            df.select("features", "positive", exploded_weights), classifiers[0].width
        ),
        ["trial"],
    )
    return [row.auc for row in sorted(metrics_df.select("trial", "auc").collect())]


def run_tuning_job(
    workspace: Workspace,
    train_path: str,
    test_path: str,
    experiment: str = EXPERIMENT,
    penalties: Sequence[float] = PENALTIES,
    *,
    model_name: str = CLASSIFIER_NAME,
    encoder: Encoder | None = None,
    run_key: str | None = None,
) -> TuningResult:
    """Fit a model per penalty on 70% of the train table, and register the one with the best ROC AUC on the other 30%.

    Ties go to the larger penalty. Each trial is logged as a separate run, and only the best model is evaluated
    on the test table.
    """
    spark = workspace.spark

    def get_trials_path(run: Run) -> str:
        return f"{workspace.root}/trials/{run.run_id}.json"

    def log_trial(
        parent_run: Run, trial_number: int, fit: FitResult, auc: float
    ) -> None:
        def set_params_and_metrics(run: Run) -> None:
            run.params = fit.params | {"tuning_run": parent_run.run_id}
            run.metrics = {
                "n_fit": fit.n,
                "objective": fit.log_loss,
                "validation_auc": auc,
            }

        workspace.runs.run_once(
            experiment,
            f"Trial {trial_number}",
            str(parent_run.run_id),
            set_params_and_metrics,
        )

    def tune_and_register(run: Run) -> None:
        train_df, test_df = (
            labelled(read_vectors(spark, path)) for path in (train_path, test_path)
        )
        fit_df, validation_df = _split_train_validation(train_df)
        n_validation = validate_labels_and_count(validation_df, "validation")
        fits = fit_converged(fit_df, penalties)
        aucs = _compute_roc_aucs(
            [fit.classifier for fit in fits], vectors_to_arrays(validation_df)
        )
        best_index = max(range(len(fits)), key=lambda i: (aucs[i], penalties[i]))
        trials = [
            vars(
                Trial(
                    penalties[i],
                    *vars(fit.classifier).values(),
                    n_validation,
                    aucs[i],
                    i == best_index,
                )
            )
            for i, fit in enumerate(fits)
        ]
        files.write_json(spark, get_trials_path(run), {"trials": trials})
        run_concurrently(
            spark,
            *[
                partial(log_trial, run, i + 1, fit, aucs[i])
                for i, fit in enumerate(fits)
            ],
        )
        evaluate_and_register(
            workspace,
            run,
            fits[best_index],
            vectors_to_arrays(fit_df),
            vectors_to_arrays(test_df),
            encoder,
        )

    run = workspace.runs.run_once(
        experiment, "TunedLogisticRegression", run_key, tune_and_register, model_name
    )
    trials = files.read_json(spark, get_trials_path(run))["trials"]
    return TuningResult(
        run.result(TrainingResult), [Trial(**trial) for trial in trials]
    )
