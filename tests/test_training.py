"""Tests for model fitting and scoring on small datasets with known results."""

import math
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pytest import approx

from ebbwatch.errors import InputError
from ebbwatch.operators import grouped_training
from ebbwatch.operators.grouped_training import fit_blocks, fit_by_group, pack_blocks
from ebbwatch.operators.models import Classifier
from ebbwatch.operators.newton import (
    NewtonState,
    LossStats,
    compute_block_stats,
    dumps,
    loads,
)
from ebbwatch.operators.training import (
    CONVERGED_FIT_PARAMS,
    fit_classifier,
    fit_converged,
)
from ebbwatch.runtime import create_local_df, materialize
from tests import brute_force as brute


def table(spark, features, labels, key="all"):
    rows = [
        {"key": key, "features": list(x), "positive": bool(y)}
        for x, y in zip(features, labels)
    ]
    return create_local_df(
        spark, rows, "key string, features array<double>, positive boolean"
    )


def test_single_binary_feature_recovers_group_log_odds(spark):
    fit = fit_classifier(
        table(spark, [[0.0]] * 4 + [[1.0]] * 4, [0, 0, 0, 1, 1, 1, 1, 0])
    )
    assert (fit.classifier.intercept, *fit.classifier.coefficients) == approx(
        (-math.log(3), 2 * math.log(3)), abs=1e-4
    )
    assert (fit.params["maxIter"], fit.params["regParam"], fit.params["threshold"]) == (
        10,
        0.0,
        0.5,
    )


def test_separable_classes_converge_to_zero_loss(spark):
    features = np.random.default_rng(5).normal(size=(3000, 6))
    train_df = table(spark, features, features.sum(axis=1) > 0.3).coalesce(2)
    assert fit_classifier(train_df, **CONVERGED_FIT_PARAMS).log_loss < 1e-6
    assert fit_converged(train_df)[0].log_loss < 1e-6


@pytest.mark.parametrize(
    ("task_bytes", "distances"), [(2**20, [1e5, 2e9, 1e30, 1e200, 1.7e308]), (0, [1e8])]
)
def test_fit_converges_with_extreme_outlier(spark, monkeypatch, task_bytes, distances):
    """The expected losses come from fits that exclude the outlier.

    An outlier that follows the feature's trend adds no loss. Otherwise, it forces that feature's coefficient to 0.
    """
    monkeypatch.setattr(grouped_training, "MAX_TASK_BYTES", task_bytes)
    rng = np.random.default_rng(7)
    x = rng.normal(size=(2000, 3))
    y = (x[:, 0] + x[:, 1] + rng.normal(size=2000) > 0).astype(float)
    min_loss_by_label = {
        1: brute.min_log_loss(x, y) * 2000 / 2001,
        0: brute.min_log_loss(x[:, 1:], y) * 2000 / 2001,
    }
    train_df, expected = table(spark, [], []), {}
    for distance, label in product(distances, min_loss_by_label):
        train_df = train_df.union(
            table(
                spark,
                np.vstack([x, [distance, 0, 0]]),
                np.append(y, label),
                f"{distance} {label}",
            )
        )
        expected[f"{distance} {label}"] = min_loss_by_label[label]
    fits_df = fit_blocks(
        materialize(pack_blocks(train_df.coalesce(2), "key")),
        Classifier(0.0, (1.0, 1.0, 0.0)),
    )
    assert dict(fits_df.select("key", "log_loss").collect()) == approx(
        expected, abs=2e-5
    )


@pytest.mark.parametrize("labels", [[], [1, 1], [0, 0]])
def test_fit_requires_both_labels(spark, labels):
    with pytest.raises(InputError, match="both labels"):
        fit_classifier(table(spark, [[0.0], [1.0]], labels))


@pytest.mark.parametrize("task_bytes", [2**20, 0])
def test_fit_by_group_handles_degenerate_groups(spark, monkeypatch, task_bytes):
    monkeypatch.setattr(grouped_training, "MAX_TASK_BYTES", task_bytes)
    rng = np.random.default_rng(6)
    x = rng.normal(size=(300, 3))
    y = (x[:, 0] + rng.normal(size=300) > 0).astype(float)
    groups = {
        "plain": (x, y),
        "collinear and constant": (
            np.column_stack([x[:, 0], 2 * x[:, 0], np.full(300, 0.1)]),
            y,
        ),
        "badly scaled": (x * [1e-6, 1e6, 1] + [0, 0, 1e4], y),
        "outlier": (np.vstack([x, [1e4, 0, 0]]), np.append(y, 1)),
        "separable": (x, (x[:, 1] > 0).astype(float)),
    }
    train_df = table(spark, [], [])
    for key, (features, labels) in groups.items():
        train_df = train_df.union(table(spark, features, labels, key))
    fits = {
        row.key: row
        for row in fit_by_group(train_df.repartition(2), "key", 3).collect()
    }
    for key, (features, labels) in groups.items():
        loss = brute.log_loss(
            np.array([fits[key].intercept, *fits[key].coefficients]), features, labels
        )
        assert fits[key].log_loss == approx(loss, abs=1e-9)
        assert (
            loss
            <= brute.min_log_loss(x if key == "badly scaled" else features, labels)
            + 1e-6
        ), key
    assert fits["collinear and constant"].coefficients[2] == 0


def test_large_fit_limits_arrow_batch_size(spark, monkeypatch):
    sum_blocks = grouped_training._sum_blocks
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"

    def check_batch_size(batch):
        if batch.nbytes > 8 * 2**20:
            raise MemoryError(f"a batch of {batch.nbytes} bytes")
        return batch

    monkeypatch.setattr(
        grouped_training,
        "_sum_blocks",
        lambda batches: sum_blocks(map(check_batch_size, batches)),
    )
    session = spark.newSession()
    session.conf.unset(config_key)
    train_df = session.range(0, 10_000, 1, 1).selectExpr(
        "0 AS key", "id % 4 = 0 AS positive", "array(0D, 0D) AS features"
    )
    blocks_df = materialize(pack_blocks(train_df, "key")).selectExpr(
        "key", "explode(array_repeat(block, 150)) AS block"
    )
    assert fit_blocks(
        blocks_df, Classifier(-1.1, (0.0, 0.0))
    ).first().intercept == approx(-math.log(3), abs=1e-4)
    assert session.conf.get(config_key, None) is None


@pytest.mark.parametrize("has_room", [True, False])
def test_sum_blocks_aggregates_interleaved_groups(monkeypatch, has_room):
    if not has_room:
        monkeypatch.setattr(grouped_training, "MAX_HELD_SUMS_BYTES", 0)
    rng = np.random.default_rng(11)
    blocks = [
        np.column_stack((rng.choice([-1, 1], 50), rng.normal(size=(50, 2)))).tobytes()
        for _ in range(20)
    ]
    states = {
        key: NewtonState.starting(rng.normal(size=3), np.zeros(2)) for key in "abc"
    }
    state_columns = {"key": list(states), "search": list(map(dumps, states.values()))}
    batches = (
        pa.record_batch(state_columns | {"block": [block] * 3}) for block in blocks
    )
    partial_sums = pa.Table.from_batches(
        list(grouped_training._sum_blocks(batches))
    ).to_pylist()
    assert len(partial_sums) == (3 if has_room else 60)
    for key, state in states.items():
        actual, _ = grouped_training._sum_partials(
            loads(LossStats, row["sums"]) for row in partial_sums if row["key"] == key
        )
        expected, _ = compute_block_stats(b"".join(blocks), state)
        assert (actual.n, actual.loss, *actual.step()[0]) == approx(
            (1000, expected.loss, *expected.step()[0])
        )


@pytest.mark.parametrize("width", [3, 200])
def test_narrow_and_wide_model_scores_match_numpy(spark, width):
    rng = np.random.default_rng(width)
    weights = rng.normal(size=width + 1)
    features = rng.normal(size=(5, width)) * [[1], [1], [0], [1e6], [-1e6]]
    scored_rows = (
        Classifier(float(weights[0]), tuple(weights[1:]))
        .score_stored(table(spark, features, [0] * 5))
        .collect()
    )
    assert [row.margin for row in scored_rows] == approx(
        brute.compute_margins(weights, features)
    )
    assert [row.probability for row in scored_rows] == approx(
        brute.probabilities(weights, features)
    )


def test_zero_margin_predicts_no_churn(spark):
    assert (
        Classifier(-1.0, (0.5,)).score(table(spark, [[2.0]], [0])).first().prediction
        == 0
    )


@pytest.mark.parametrize("vector", [[1.0], [1.0, 2.0, 3.0]])
def test_score_stored_rejects_wrong_vector_size(spark, vector):
    with pytest.raises(Exception, match="expects 2 slots"):
        Classifier(0.0, (1.0, 1.0)).score_stored(table(spark, [vector], [0])).collect()
