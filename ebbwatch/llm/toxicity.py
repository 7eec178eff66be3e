"""Toxicity scoring based on the per-word log-likelihood margin between toxic and non-toxic language models."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.llm.kneser_ney import ClassBigramModels
from ebbwatch.llm.samples import find_min_sample_levels, measure_texts, sample_level
from ebbwatch.llm.tasks import (
    map_texts,
    release_memory,
    materialize_and_clean_shuffle,
    valid_utf8_text,
)
from ebbwatch.operators.joins import Lookup
from ebbwatch.runtime import materialize

TOXICITY_THRESHOLD = 0.3

# Margins are a few hundredths for long texts and about 100x larger for short ones, so compress them with asinh first.
MARGIN_SCALE = 0.02
CALIBRATION_STEPS = 50


def _log_likelihoods(spark: SparkSession, models: Broadcast) -> Column:
    schema = "n_words long, ordinary double, flagged double"
    return map_texts(
        spark,
        valid_utf8_text(),
        lambda texts: models.value.log_likelihoods(texts),
        schema,
    )


def _margin(likelihoods: Column) -> Column:
    return F.asinh((likelihoods["flagged"] - likelihoods["ordinary"]) / MARGIN_SCALE)


def fit_platt_scaling(
    margins: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit Platt scaling to a histogram of margins and return the non-negative slope and the intercept.

    Both are finite even if the classes are perfectly separable.
    """
    n_toxic = counts @ labels
    n_non_toxic = counts @ (1 - labels)
    targets = np.where(
        labels == 1, (n_toxic + 1) / (n_toxic + 2), 1 / (n_non_toxic + 2)
    )
    design = np.stack([margins, np.ones_like(margins)], axis=1)
    prior_logit = np.log((n_toxic + 0.01) / (n_non_toxic + 1))

    def loss(weights: np.ndarray) -> float:
        return counts @ (
            np.logaddexp(0, design @ weights) - targets * (design @ weights)
        )

    weights = np.array([0.0, prior_logit])
    for _ in range(CALIBRATION_STEPS if n_toxic and n_non_toxic else 0):
        probabilities = np.exp(-np.logaddexp(0, -design @ weights))
        hessian = (
            design.T * counts * probabilities * (1 - probabilities)
        ) @ design + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (counts * (targets - probabilities)))
        weights = min(
            (weights + step / 2**halvings for halvings in range(20)), key=loss
        )
    return (
        (float(weights[0]), float(weights[1]))
        if weights[0] > 0
        else (0.0, float(prior_logit))
    )


@dataclass(frozen=True)
class ToxicityScorer:
    models: Broadcast
    slope: float
    intercept: float

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, max_training_bytes: int = 128 * 2**20
    ) -> ToxicityScorer:
        """Train on the documents that have a ``toxic`` value of 0 or 1 in ``labels``, joined on ``doc_id``.

        If the labelled texts exceed ``max_training_bytes``, whole texts are sampled to fit, which bounds the model
        size. Rows are deduplicated, an id with conflicting labels is treated as toxic, and rows with a null id, text
        or label are ignored. If there are no toxic examples, every score is close to 0.
        """
        spark = docs.sparkSession
        label = F.col("toxic").cast("int")
        doc_labels = (
            labels.filter(label.isin(0, 1))
            .groupBy("doc_id")
            .agg(F.max(label).alias("label"))
        )
        doc_labels = Lookup(materialize(doc_labels), ["doc_id"])
        texts = docs.select("doc_id", "text")
        text_sizes = doc_labels.join(
            measure_texts(texts, max_training_bytes), hot_keys=False
        )
        min_level = find_min_sample_levels(
            text_sizes, F.lit("all"), max_training_bytes
        ).get("all")
        sampled_texts = texts.filter(
            sample_level(F.col("text"), max_training_bytes) >= F.lit(min_level)
        )
        training_df = materialize_and_clean_shuffle(
            doc_labels.join(sampled_texts, hot_keys=False)
            .select(valid_utf8_text(), "label")
            .distinct()
        )

        models = spark.sparkContext.broadcast(ClassBigramModels.fit(training_df))
        release_memory()
        histogram = (
            training_df.select(
                "label", _log_likelihoods(spark, models).alias("likelihoods")
            )
            .groupBy(F.round(_margin(F.col("likelihoods")), 2), "label")
            .agg(F.count_if(F.col("likelihoods.n_words") > 0))
        )
        return cls(
            models,
            *fit_platt_scaling(
                *np.array(sorted(histogram.collect()), float).reshape(-1, 3).T
            ),
        )

    def _score(self, likelihoods: Column) -> Column:
        probability = 1 / (
            1 + F.exp(-(self.slope * _margin(likelihoods) + self.intercept))
        )
        return F.when(likelihoods["n_words"] > 0, probability).otherwise(0.0)

    def score(
        self, docs: DataFrame, threshold: float = TOXICITY_THRESHOLD
    ) -> DataFrame:
        """Return ``doc_id``, ``score``, ``predicted`` and both per-word log-likelihoods for every input row.

        The score estimates the probability of label 1 using only the full text. Scores at or above the threshold are
        predicted toxic. Text that is null or has no letters or digits scores 0. Duplicates are preserved, and empty
        input produces empty output. Other columns are ignored regardless of their names.
        """
        score = self._score(F.col("likelihoods"))
        return docs.select(
            "doc_id",
            _log_likelihoods(docs.sparkSession, self.models).alias("likelihoods"),
        ).select(
            "doc_id",
            score.alias("score"),
            (score >= threshold).cast("int").alias("predicted"),
            F.col("likelihoods.flagged").alias("toxic_log_likelihood"),
            F.col("likelihoods.ordinary").alias("ordinary_log_likelihood"),
        )

    def drop_toxic(
        self, docs: DataFrame, threshold: float = TOXICITY_THRESHOLD
    ) -> DataFrame:
        """Filter out the rows that ``score`` predicts as toxic, preserving all columns. Requires no shuffle."""
        return docs.filter(
            self._score(_log_likelihoods(docs.sparkSession, self.models)) < threshold
        )
