"""Fit a logistic regression, either with a few MLlib iterations or to convergence with Newton's method."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from ebbwatch.errors import InputError, InsufficientDataError
from ebbwatch.functions.literals import typed_literal
from ebbwatch.operators.grouped_training import fit_blocks, pack_blocks
from ebbwatch.operators.models import Classifier
from ebbwatch.operators.newton import TOLERANCE
from ebbwatch.operators.reshaping import slots
from ebbwatch.runtime import materialize

# The daily fit is capped at ten iterations. Without the cap, it runs until the gradient vanishes.
DAILY_FIT_PARAMS = {"maxIter": 10}
CONVERGED_FIT_PARAMS = {"maxIter": 2**31 - 1, "tol": 1e-7}

# Each Newton step needs a width-by-width Hessian in every task.
MAX_NEWTON_WIDTH = 1024
_NEWTON_PARAMS = {
    "solver": "newton",
    "tol": TOLERANCE,
    "elasticNetParam": 0.0,
    "fitIntercept": True,
    "standardization": True,
}


@dataclass(frozen=True)
class FitResult:
    """A fitted classifier with its training row count, training loss and all hyperparameters, including defaults."""

    classifier: Classifier
    n: int
    log_loss: float
    params: dict[str, object]


def validate_labels_and_count(rows: DataFrame, purpose: str = "training") -> int:
    n_rows, n_positive = rows.agg(F.count("*"), F.count_if("positive")).first()
    if not 0 < n_positive < n_rows:
        raise InsufficientDataError(
            f"{purpose} needs both labels, but {n_positive} of {n_rows} rows are positive"
        )
    return n_rows


def _has_array_features(rows: DataFrame) -> bool:
    return isinstance(rows.schema["features"].dataType, ArrayType)


def fit_classifier(rows: DataFrame, **hyperparameters) -> FitResult:
    """Fit a classifier on ``features`` (an array or vector) and the boolean label ``positive``.

    ``hyperparameters`` are passed to MLlib's LogisticRegression. By default, the fit is unregularised, includes an
    intercept and stops after ten iterations. ``log_loss`` is the final objective value, including any penalty.
    """
    vectors = (
        array_to_vector("features") if _has_array_features(rows) else F.col("features")
    )
    n_rows = validate_labels_and_count(rows)
    estimator = LogisticRegression(**(DAILY_FIT_PARAMS | hyperparameters))
    model = estimator.fit(
        rows.select(
            vectors.alias("features"), F.col("positive").cast("double").alias("label")
        )
    )
    return FitResult(
        Classifier(model.intercept, tuple(model.coefficients.toArray().tolist())),
        n_rows,
        model.summary.objectiveHistory[-1],
        {param.name: value for param, value in estimator.extractParamMap().items()},
    )


def _compute_stddevs(feature_arrays: DataFrame) -> list[float]:
    """Return each slot's sample standard deviation. Values are rescaled first to avoid overflow when squaring."""
    by_slot = slots(feature_arrays).groupBy("slot")
    scales = [
        row[1] or 1.0 for row in sorted(by_slot.agg(F.max(F.abs("value"))).collect())
    ]
    scaled = F.col("value") / typed_literal(scales, "array<double>")[F.col("slot")]
    return [
        scales[slot] * stddev
        for slot, stddev in sorted(by_slot.agg(F.stddev_samp(scaled)).collect())
    ]


def fit_converged(
    rows: DataFrame, penalties: Sequence[float] = (0.0,)
) -> list[FitResult]:
    """Fit to convergence for each L2 penalty. Like MLlib's ``regParam``, penalties apply to standardised features.

    All fits share one pass over the data per iteration. Falls back to MLlib for vectors too wide for Newton's method.
    """
    if not penalties or not all(0 <= penalty < float("inf") for penalty in penalties):
        raise InputError("give at least one penalty, each finite and not negative")
    feature_arrays = (
        rows
        if _has_array_features(rows)
        else rows.withColumn("features", vector_to_array("features"))
    )
    n_rows = validate_labels_and_count(rows)
    width = feature_arrays.select(F.size("features")).first()[0]
    if width > MAX_NEWTON_WIDTH:
        return [
            fit_classifier(rows, regParam=penalty, **CONVERGED_FIT_PARAMS)
            for penalty in penalties
        ]
    stddevs = _compute_stddevs(feature_arrays) if any(penalties) else [0.0] * width
    sqrt_penalties = {
        key: [penalty**0.5 * stddev for stddev in stddevs]
        for key, penalty in enumerate(penalties)
    }
    blocks = materialize(
        pack_blocks(feature_arrays.withColumn("_all", F.lit(0)), "_all")
    )
    replicated_blocks = blocks.select(
        F.explode(typed_literal(list(sqrt_penalties), "array<int>")).alias("key"),
        "block",
    )
    return [
        FitResult(
            Classifier(fit.intercept, tuple(fit.coefficients)),
            n_rows,
            fit.log_loss,
            {"regParam": penalty, **_NEWTON_PARAMS},
        )
        for fit, penalty in zip(
            sorted(
                fit_blocks(
                    replicated_blocks, Classifier.zero(width), sqrt_penalties
                ).collect()
            ),
            penalties,
        )
    ]
