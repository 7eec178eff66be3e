"""Test sketch-based and sampling queries against exact results, within their documented error bounds."""

import math
from collections import Counter

import numpy as np
from pytest import approx

from ebbwatch.queries import drift, evaluation, features
from ebbwatch.queries.inputs_sql import (
    CATEGORICALS,
    CUSTOMERS,
    NUMERICS,
    RECORDS,
    evaluation_metrics_sql,
    categories,
    dense_vectors_sql,
    scored_vectors_sql,
)
from tests.brute_force import floored_psi
from tests.comparing import run_duckdb_query


def test_random_split_is_complete_deterministic_and_unbiased(spark, any_dir):
    rows = sorted(features.random_split(spark, any_dir).collect())
    source = run_duckdb_query(
        any_dir, "SELECT row_id, churn FROM subscribers ORDER BY row_id"
    )
    assert [row[:2] for row in rows] == list(zip(*source.to_pydict().values()))
    assert rows == sorted(features.random_split(spark, any_dir).collect())
    for subset in (
        rows,
        rows[:200],
        rows[::7],
        [row for row in rows if row.churn == "Yes"],
    ):
        split_counts = Counter(row.split for row in subset)
        assert split_counts["train"] + split_counts["test"] == len(subset)
        assert split_counts["test"] == approx(
            0.3 * len(subset), abs=4 * math.sqrt(0.21 * len(subset))
        )


def test_vocabulary_growth_is_within_five_percent(spark, any_dir):
    categories_sql = categories(
        f"(FROM {RECORDS} WHERE week_start IS NOT NULL)", [*CATEGORICALS, "customer_id"]
    )
    exact = run_duckdb_query(
        any_dir,
        f"""WITH v AS {categories_sql}
            SELECT week_start, column_name, count(*), count(DISTINCT category), (
                SELECT count(DISTINCT category) FROM v e
                WHERE e.column_name = v.column_name AND e.week_start <= v.week_start)
            FROM v GROUP BY week_start, column_name ORDER BY ALL""",
    )
    rows = sorted(features.vocabulary_growth_approx(spark, any_dir).collect())
    for row, expected in zip(rows, zip(*exact.to_pydict().values()), strict=True):
        assert row[:3] == expected[:3]
        assert row[3:] == approx(expected[3:], rel=0.05, abs=2)


def test_approximate_auc_is_within_tolerance(spark, any_dir):
    rows = evaluation.roc_pr_areas_approx(spark, any_dir).collect()
    assert sorted(row.split for row in rows) == ["test", "train"]
    for row in rows:
        labelled_sql = f"(FROM {scored_vectors_sql(dense_vectors_sql(f'{row.split}_vectors'))} WHERE churn IN (0, 1))"
        [exact] = run_duckdb_query(
            any_dir, f"FROM {evaluation_metrics_sql(labelled_sql, 'true')}"
        ).to_pylist()
        assert (row.n, row.n_positive) == (exact["n"], exact["n_positive"])
        assert row.auc == approx(exact["auc"], abs=0.002)
        assert row.pr == approx(exact["pr"], abs=0.005)


def test_quantile_drift_has_exact_bin_counts_for_approximate_deciles(spark, any_dir):
    result = drift.quantile_drift_approx(spark, any_dir).orderBy("bin").collect()
    for name in NUMERICS:
        rows = [row for row in result if row.column_name == name]
        columns = (
            run_duckdb_query(any_dir, f"SELECT x_{name} FROM {source_sql}")[0]
            for source_sql in (CUSTOMERS, RECORDS)
        )
        baseline, current = (column.drop_null().to_numpy() for column in columns)
        first_edge, *edges = [row.lower_edge for row in rows]
        assert first_edge is None and len(edges) == 9 and edges == sorted(edges)
        for decile, edge in enumerate(edges, 1):
            rank_tolerance = 0.005 * len(baseline) + 1
            assert edge in baseline
            assert (
                (baseline < edge).sum() + 1 - rank_tolerance
                <= decile * len(baseline) / 10
                <= (baseline <= edge).sum() + rank_tolerance
            )
        baseline_counts, current_counts = (
            np.bincount(np.searchsorted(edges, values, "right"), minlength=10)
            for values in (baseline, current)
        )
        assert [(row.n_baseline, row.n_current) for row in rows] == list(
            zip(baseline_counts, current_counts)
        )
        assert {(row.total_baseline, row.total_current) for row in rows} == {
            (len(baseline), len(current))
        }
        assert [row.psi for row in rows] == approx(
            [floored_psi(baseline_counts, current_counts)] * 10
        )
