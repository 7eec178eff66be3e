"""Test histograms against NumPy and the population stability index (PSI) against known values."""

import math

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pytest import approx

from ebbwatch.errors import InputError
from ebbwatch.functions import stability
from ebbwatch.operators.drift import Baseline
from ebbwatch.operators.histograms import Bins
from ebbwatch.runtime import create_local_df
from ebbwatch.sources.baselines import (
    load_baseline,
    read_drift_results,
    save_baseline,
    write_drift_result,
)

FEATURE_VALUE_LISTS = st.lists(st.integers(-30, 30).map(lambda n: n / 10), max_size=40)


def make_features_df(spark, values):
    return create_local_df(
        spark, [{"features": [value]} for value in values], "features array<double>"
    )


@settings(max_examples=8, deadline=None, database=None)
@given(FEATURE_VALUE_LISTS, FEATURE_VALUE_LISTS)
@example([0, 0.3, 1], [-1, 0, 0.3, 0.6, 0.7, 1, 2])
@example([5, 5, 5], [4.5, 5.5])
@example([], [0.5])
def test_histograms_match_numpy(spark, old, new):
    counts, edges = np.histogram(old)
    baseline = Baseline.fit(make_features_df(spark, old), 1)
    aligned = baseline.align(make_features_df(spark, new)).first()
    assert (baseline.bins.edges, baseline.counts) == ((tuple(edges),), (tuple(counts),))
    assert aligned.counts == list(np.histogram(new, edges)[0])
    assert aligned.n_outside == len(new) - sum(aligned.counts)
    assert aligned.psi >= 0 if old and new else aligned.psi is None


@pytest.mark.parametrize(
    ("old", "new", "n_bins", "strict", "floored"),
    [
        ([0, 1, 2, 3], [0, 1, 2, 3], 2, 0, 0),
        ([0, 1, 2, 3], [0, 2, 3, 3], 2, 0.274653, 0.274653),
        ([0, 1, 2, 3], [0, 1], 2, math.inf, 6.907742),
        ([0, 1, 2, 3], [0, 3, 9, 9], 2, 0, 0.274653),
        ([0, 1, 2, 3], [8, 9], 2, math.nan, 6.907742),
        ([0, 1], [0, 1], 10, math.nan, 0),
    ],
)
def test_psi_matches_known_values(spark, old, new, n_bins, strict, floored):
    drift_df = Baseline.fit(make_features_df(spark, old), 1, n_bins).compare(
        make_features_df(spark, new)
    )
    row = drift_df.select(stability.strict_psi("expected", "counts"), "psi").first()
    assert tuple(row) == approx((strict, floored), abs=1e-6, nan_ok=True)


def test_retrains_only_when_psi_exceeds_threshold(spark):
    psi_df = create_local_df(
        spark,
        [{"psi": psi} for psi in (0.2, 0.2001, math.inf, math.nan, None)],
        "psi double",
    )
    decisions = [
        decision
        for (decision,) in psi_df.select(stability.decision(F.col("psi"))).collect()
    ]
    assert decisions == ["stop", "retrain", "retrain", "stop", None]


def test_explicit_bin_edges_must_be_ascending():
    with pytest.raises(InputError, match="rising order"):
        Bins.given([0, 12, 6])


def test_baseline_save_load_round_trip(spark, tmp_path):
    baseline = Baseline.fit(make_features_df(spark, [0.1, 0.7, 1 / 3]), 1)
    assert load_baseline(spark, f"{tmp_path}/baseline") is None
    save_baseline(spark, baseline, f"{tmp_path}/baseline")
    assert load_baseline(spark, f"{tmp_path}/baseline") == baseline


def test_drift_result_is_overwritten_and_read_back(spark, tmp_path):
    for psi, decision in ((0.123456789, "stop"), (math.inf, "retrain")):
        write_drift_result(spark, psi, f"{tmp_path}/psi.json")
        assert [
            row[1:] for row in read_drift_results(spark, str(tmp_path)).collect()
        ] == [("ok", psi, decision)]
