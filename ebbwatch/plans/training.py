"""The training job."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from ebbwatch.operators.curves import approximate_areas
from ebbwatch.operators.encoding import Encoder
from ebbwatch.operators.models import CLASSIFIER_NAME
from ebbwatch.operators.training import FitResult, fit_classifier
from ebbwatch.plans.workspace import Workspace
from ebbwatch.runtime import run_concurrently
from ebbwatch.sources.feature_tables import vectors_to_arrays, labelled, read_vectors
from ebbwatch.sources.run_log import Run

EXPERIMENT = "training"
N_EXAMPLE_ROWS = 5


@dataclass(frozen=True)
class TrainingResult:
    run_id: int
    n_train: int
    n_test: int
    train_loss: float
    auc: float
    pr: float
    version: int


def evaluate_and_register(
    workspace: Workspace,
    run: Run,
    fit: FitResult,
    train: DataFrame,
    test: DataFrame,
    encoder: Encoder | None,
) -> None:
    """Evaluate a fitted model, register it, and log its parameters and metrics on the run.

    ``train`` and ``test`` must hold features as arrays. A few training rows are saved as the model's input example.
    """
    test_metrics, input_example = run_concurrently(
        workspace.spark,
        lambda: approximate_areas(fit.classifier.score_stored(test)).first(),
        lambda: [row.asDict() for row in train.select("features").take(N_EXAMPLE_ROWS)],
    )
    run.params = fit.params
    run.metrics = {
        "n_train": fit.n,
        "n_test": test_metrics.n,
        "train_loss": fit.log_loss,
        "auc": test_metrics.auc,
        "pr": test_metrics.pr,
    }
    run.metrics["version"] = workspace.registry.register(
        run.model_name, run.run_id, fit.classifier, encoder, input_example
    )


def run_training_job(
    workspace: Workspace,
    train_path: str,
    test_path: str,
    experiment: str = EXPERIMENT,
    *,
    model_name: str = CLASSIFIER_NAME,
    encoder: Encoder | None = None,
    run_key: str | None = None,
    **hyperparameters,
) -> TrainingResult:
    """Fit on the train table, evaluate on the test table, and register the model without a stage.

    Pass the ``encoder`` that produced the tables so the saved model can score raw customer rows as well as vectors.
    """

    def train_and_register(run: Run) -> None:
        train_df, test_df = (
            labelled(read_vectors(workspace.spark, path))
            for path in (train_path, test_path)
        )
        fit = fit_classifier(train_df, **hyperparameters)
        evaluate_and_register(
            workspace,
            run,
            fit,
            vectors_to_arrays(train_df),
            vectors_to_arrays(test_df),
            encoder,
        )

    return workspace.runs.run_once(
        experiment, "LogisticRegression", run_key, train_and_register, model_name
    ).result(TrainingResult)
