"""Decide whether a candidate model can replace the production model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.functions.logistic import log_loss
from ebbwatch.operators.model_sets import score_with_all_models
from ebbwatch.operators.models import Model

MIN_STANDARD_ERRORS = 2


def paired_gain(min_standard_errors: float = MIN_STANDARD_ERRORS) -> list[Column]:
    """Return aggregate expressions that compare ``served_loss`` with the log loss of the candidate's ``margin``.

    ``gain`` is the mean reduction in log loss. Both models score the same rows, so ``standard_error`` is computed from
    the paired differences. It is null for a single row, in which case ``convincing`` is false.
    """
    loss_reduction = F.col("served_loss") - log_loss()
    gain = F.avg(loss_reduction)
    standard_error = F.try_divide(F.stddev_samp(loss_reduction), F.sqrt(F.count("*")))
    is_significant = (gain > min_standard_errors * standard_error).eqNullSafe(True)
    return [
        gain.alias("gain"),
        standard_error.alias("standard_error"),
        is_significant.alias("convincing"),
    ]


def evaluate_promotion(
    labelled: DataFrame, production_model: Model, candidates: Sequence[Model]
) -> DataFrame:
    """Return the gain, promote-or-hold ``decision`` and hold ``reason`` for each candidate ``version``.

    Clients send vectors in the production model's feature layout, so a candidate with another layout is always held.
    """
    layout = production_model.require_encoder().layout
    incompatible = [
        model.version
        for model in candidates
        if model.require_encoder().layout != layout
    ]
    df = production_model.score_complete(labelled).select(
        labelled["*"], log_loss().alias("served_loss")
    )
    gains = (
        score_with_all_models(df, candidates)
        .groupBy("version")
        .agg(F.count("*").alias("n"), *paired_gain())
    )
    reason = F.when(F.col("version").isin(incompatible), "other_layout").when(
        ~F.col("convincing"), "no_clear_gain"
    )
    decision = F.when(reason.isNull(), "promote").otherwise("hold")
    return gains.withColumns({"decision": decision, "reason": reason}).drop(
        "convincing"
    )
