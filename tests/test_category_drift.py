"""Test categorical drift on synthetic rows against reference counts computed in Python."""

import random
from collections import Counter
from math import log

import pytest
from pytest import approx

from ebbwatch.operators import drift
from ebbwatch.runtime import create_local_df

COLUMNS = ("id", "plan", "lines")
CATEGORY_COLUMNS = COLUMNS[1:]

# Synthetic edge cases: strings that resemble category codes, contain the code delimiter,
# or differ only in case, whitespace or Unicode normalization form.
PLANS = [
    None,
    "",
    "-",
    "0",
    "1",
    "=",
    "=YQ==",
    "a",
    "A",
    "a ",
    ",",
    "a,0",
    "é",
    "é",
    "long" * 200,
]


def measure(spark, baseline, current, key):
    dfs = [
        create_local_df(
            spark,
            [dict(zip(COLUMNS, row)) for row in rows],
            "id bigint, plan string, lines int",
        )
        for rows in (baseline, current)
    ]
    return {
        name: tuple(metrics)
        for name, *metrics in drift.categorical_drift(
            *dfs, CATEGORY_COLUMNS, key
        ).collect()
    }


def compute_expected_drift(baseline, current, column):
    baseline_counts, current_counts = (
        Counter(row[COLUMNS.index(column)] for row in rows)
        for rows in (baseline, current)
    )
    proportions = [
        [
            max(counts[value] / max(counts.total(), 1), 1e-6)
            for counts in (baseline_counts, current_counts)
        ]
        for value in baseline_counts | current_counts
    ]
    psi = sum(
        (expected - actual) * log(expected / actual) for expected, actual in proportions
    )
    return (
        len(proportions),
        len(current_counts.keys() - baseline_counts.keys()),
        len(baseline_counts.keys() - current_counts.keys()),
        approx(psi),
    )


def generate_rows(plans, seed):
    rng = random.Random(seed)
    return [
        (row_id, rng.choice(plans), rng.choice([None, 0, 1, seed]))
        for row_id in range(200)
    ]


@pytest.mark.parametrize(("key", "n_numbered"), [("id", 2), ("id", 1000), (None, 2)])
def test_each_category_has_distinct_bin_regardless_of_index_limit(
    spark, monkeypatch, key, n_numbered
):
    monkeypatch.setattr(drift, "N_NUMBERED_CATEGORIES", n_numbered)
    baseline = generate_rows([*PLANS, "gone"], 2)
    current = generate_rows([*PLANS, "2", "new,one"], 3)
    current += [
        *current[::3],
        (0, "same id", 0),
        (None, "a", 0),
        (None, "a", 0),
        (None, None, None),
    ]
    expected_rows = set(current) if key else current
    assert measure(spark, baseline, current, key) == {
        name: compute_expected_drift(baseline, expected_rows, name)
        for name in CATEGORY_COLUMNS
    }


@pytest.mark.parametrize(
    ("baseline", "current"),
    [([], generate_rows(PLANS, 2)), (generate_rows(PLANS, 2), [])],
)
def test_handles_empty_baseline_or_current_input(spark, baseline, current):
    assert measure(spark, baseline, current, "id") == {
        name: compute_expected_drift(baseline, current, name)
        for name in CATEGORY_COLUMNS
    }


def test_returns_no_rows_when_both_inputs_are_empty(spark):
    assert measure(spark, [], [], "id") == {}
