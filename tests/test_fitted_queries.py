"""Test model training queries against converged NumPy reference models fitted on data prepared in DuckDB."""

import hashlib

import numpy as np
import pyarrow.compute as pc
import pytest
from pytest import approx

from ebbwatch.queries import training
from ebbwatch.queries.drift_sql import DRIFT_JOB
from ebbwatch.queries.features_sql import feature_rows_sql
from ebbwatch.queries.ingest_sql import CSV_INGEST
from ebbwatch.queries.inputs_sql import (
    CUSTOMERS,
    RECORDS,
    SERVED_MODEL,
    validated_customers_sql,
    dense_vectors_sql,
    encoded,
)
from tests import brute_force as brute
from tests.comparing import run_duckdb_query


def to_features_and_labels(table):
    return brute.to_matrix(table["vector"]), brute.to_matrix(table["label"])


def load_stored_examples(folder, table_name):
    return to_features_and_labels(
        run_duckdb_query(
            folder,
            f"SELECT vector, churn AS label FROM {dense_vectors_sql(table_name)} WHERE churn IN (0, 1)",
        )
    )


def prepare_train_test_split(folder, customers_sql):
    table = run_duckdb_query(
        folder, f"FROM {feature_rows_sql(customers_sql)} ORDER BY id"
    )
    return table.filter(pc.field("split") == "train"), table.filter(
        pc.field("split") == "test"
    )


def load_encoded_examples(folder, source_sql):
    return run_duckdb_query(
        folder,
        f"SELECT *, positive AS label FROM {source_sql} JOIN {encoded(source_sql)} USING (id) WHERE labelled",
    )


def load_served_weights(folder):
    return brute.to_matrix(
        run_duckdb_query(
            folder,
            f"SELECT [artifact.intercept] || artifact.coefficients FROM {SERVED_MODEL}",
        )[0]
    )[0]


def get_next_version(folder):
    return run_duckdb_query(
        folder,
        "SELECT max(version) + 1 FROM model_versions WHERE model_name = 'churn_log_reg'",
    )[0][0].as_py()


def extract_weights(rows):
    assert sorted(row.slot for row in rows) == list(range(-1, len(rows) - 1))
    return np.array([row.weight for row in sorted(rows, key=lambda row: row.slot)])


def assert_near_converged(row, train, test):
    weights = brute.fit_optimal_weights(*to_features_and_labels(train))
    features, labels = to_features_and_labels(test)
    assert (row.n_train, row.n_test) == (len(train), len(test))
    assert row.train_loss == approx(
        brute.log_loss(weights, *to_features_and_labels(train)), abs=0.01
    )
    assert row.auc == approx(
        brute.roc_auc(brute.compute_margins(weights, features), labels), abs=0.02
    )
    return brute.pr_auc(brute.compute_margins(weights, features), labels)


def test_training_job_reaches_near_minimum_loss_and_reports_exact_auc(spark, any_dir):
    rows = training.training_job(spark, any_dir).collect()
    train, (features, labels) = load_stored_examples(
        any_dir, "train_vectors"
    ), load_stored_examples(any_dir, "test_vectors")
    weights, row = extract_weights(rows), rows[0]
    assert (row.n_train, row.n_test, row.version) == (
        len(train[1]),
        len(labels),
        get_next_version(any_dir),
    )
    assert brute.log_loss(weights, *train) <= 1.005 * brute.min_log_loss(*train)
    assert row.auc == approx(
        brute.roc_auc(brute.compute_margins(weights, features), labels)
    )
    assert row.pr == approx(
        brute.pr_auc(brute.compute_margins(weights, features), labels)
    )


def test_converged_fit_reaches_minimum_loss(spark, any_dir):
    rows = training.logistic_fit_converged(spark, any_dir).collect()
    features, labels = load_stored_examples(any_dir, "train_vectors")
    weights = extract_weights(rows)
    assert rows[0].n == len(labels)
    assert rows[0].log_loss == approx(
        brute.log_loss(weights, features, labels), rel=1e-9
    )
    assert rows[0].log_loss == approx(brute.min_log_loss(features, labels), rel=1e-6)
    assert not weights[1:][np.ptp(features, axis=0) == 0].any()


def test_tuning_job_minimises_regularised_loss_and_selects_best_trial(spark, any_dir):
    result = training.tuning_job(spark, any_dir).collect()
    examples = run_duckdb_query(
        any_dir,
        f"SELECT row_id, vector, churn AS label FROM {dense_vectors_sql('train_vectors')} WHERE churn IN (0, 1)",
    )
    row_hashes = [
        int(hashlib.md5(f"42:{row_id}".encode()).hexdigest()[:8], 16)
        for row_id in examples["row_id"].to_pylist()
    ]
    is_validation = np.array(row_hashes) % 10_000 < 3000
    (features, labels), validation = to_features_and_labels(
        examples.filter(~is_validation)
    ), to_features_and_labels(examples.filter(is_validation))
    stddevs = features.std(axis=0, ddof=1)
    test = load_stored_examples(any_dir, "test_vectors")
    best_trial = max((row.validation_auc, row.reg_param) for row in result)
    for trial_number, reg_param in enumerate([0, 0.001, 0.01, 0.1, 1], 1):
        trial_rows = [row for row in result if row.trial == trial_number]
        weights, row = extract_weights(trial_rows), trial_rows[0]
        residuals = brute.probabilities(weights, features) - labels
        gradient = (
            residuals @ (features - features.mean(axis=0)) / len(labels)
            + reg_param * stddevs**2 * weights[1:]
        )
        assert (
            abs(residuals.mean()) < 5e-4 and (np.abs(gradient) <= 5e-4 * stddevs).all()
        )
        assert (row.reg_param, row.n_fit, row.n_validation) == (
            reg_param,
            len(labels),
            is_validation.sum(),
        )
        assert row.validation_auc == approx(
            brute.roc_auc(brute.compute_margins(weights, validation[0]), validation[1])
        )
        assert (row.chosen, row.version) == (
            reg_param == best_trial[1],
            get_next_version(any_dir),
        )
        if row.chosen:
            assert row.test_auc == approx(
                brute.roc_auc(brute.compute_margins(weights, test[0]), test[1])
            )


def test_daily_training_job_matches_converged_fit_on_parsed_exports(spark, data_dir):
    [row] = training.daily_training_job(spark, data_dir).collect()
    train, test = prepare_train_test_split(
        data_dir, validated_customers_sql(f"({CSV_INGEST})", "[file_id, line_no]")
    )
    assert row.pr == approx(assert_near_converged(row, train, test), abs=0.04)
    assert (row.n_parsed, row.width) == (
        len(run_duckdb_query(data_dir, CSV_INGEST)),
        len(train["vector"][0]),
    )
    assert row.version == get_next_version(data_dir)


def test_retrain_on_drift_retrains_on_customer_table(spark, any_dir):
    [row] = training.retrain_on_drift(spark, any_dir).collect()
    assert row.psi == approx(
        run_duckdb_query(any_dir, DRIFT_JOB)["overall_psi"][0].as_py()
    )
    assert (row.decision, row.version) == ("retrain", get_next_version(any_dir))
    assert_near_converged(row, *prepare_train_test_split(any_dir, CUSTOMERS))


def test_holdout_ranking_orders_all_test_rows_by_predicted_probability(spark, any_dir):
    rows = sorted(training.holdout_churn_ranking(spark, any_dir).collect())
    train, test = prepare_train_test_split(any_dir, CUSTOMERS)
    weights = brute.fit_optimal_weights(
        brute.to_matrix(train["vector"]), brute.to_matrix(train["positive"])
    )
    expected_probabilities = brute.probabilities(
        weights, brute.to_matrix(test["vector"])
    )
    assert [row[:3] for row in rows] == list(
        zip(*test.select(["row_id", "customer_id", "churn"]).to_pydict().values())
    )
    assert (
        np.abs(expected_probabilities - [row.probability for row in rows]).mean()
        <= 0.02
    )
    assert all(row.prediction == (row.probability > 0.5) for row in rows)
    ranked = sorted(rows, key=lambda row: (-row.probability, row.row_id))
    assert [row.risk_rank for row in ranked] == list(range(1, len(rows) + 1))


def check_area_models(spark, folder):
    result = training.area_models(spark, folder).collect()
    customers = load_encoded_examples(folder, CUSTOMERS)
    production_weights = load_served_weights(folder)
    assert {row.area for row in result} == set(customers["area"].to_pylist())
    assert {row.own_fit for row in result} == {True, False}
    for area in {row.area for row in result}:
        rows = [row for row in result if row.area == area]
        features, labels = to_features_and_labels(
            customers.filter(pc.field("area") == area)
        )
        assert (rows[0].n, rows[0].own_fit) == (
            len(labels),
            len(labels) >= 100 and 0 < labels.mean() < 1,
        )
        assert rows[0].log_loss == approx(
            brute.log_loss(extract_weights(rows), features, labels)
        )
        if rows[0].own_fit:
            assert rows[0].log_loss <= brute.min_log_loss(features, labels) + 1e-5
        else:
            assert (extract_weights(rows) == production_weights).all()


def check_backtest(spark, folder):
    results_by_week = {
        row.week_start: row
        for row in training.weekly_retrain_backtest(spark, folder).collect()
    }
    records = load_encoded_examples(folder, RECORDS)
    production_weights = load_served_weights(folder)
    assert results_by_week
    for week in set(records["week_start"].drop_null().to_pylist()):
        is_before_week = (pc.field("change_date") < week) & (
            pc.field("published_at").cast("date32") < week
        )
        train = to_features_and_labels(records.filter(is_before_week))
        features, labels = to_features_and_labels(
            records.filter(pc.field("week_start") == week)
        )
        if len(set(train[1])) < 2 or len(set(labels)) < 2:
            continue
        row, weights = results_by_week.pop(week), brute.fit_optimal_weights(*train)
        assert (row.n_train, row.n_test) == (len(train[1]), len(labels))
        assert row.train_loss == approx(brute.log_loss(weights, *train), abs=1e-5)
        assert row.auc_retrained == approx(
            brute.roc_auc(brute.compute_margins(weights, features), labels), abs=0.002
        )
        assert row.auc_production == approx(
            brute.roc_auc(brute.compute_margins(production_weights, features), labels)
        )
    assert not results_by_week


def check_cross_validation(spark, folder):
    rows = sorted(training.cross_validation(spark, folder).collect())
    customers = load_encoded_examples(folder, CUSTOMERS)
    digests = [
        hashlib.md5(f"42:{customer_id or ''}".encode()).hexdigest()
        for customer_id in customers["customer_id"].to_pylist()
    ]
    folds, (features, labels) = np.array(
        [int(digest[:8], 16) % 5 for digest in digests]
    ), to_features_and_labels(customers)
    assert [row.fold for row in rows] == list(range(5))
    for row in rows:
        train, test = (
            (features[mask], labels[mask])
            for mask in (folds != row.fold, folds == row.fold)
        )
        weights = brute.fit_optimal_weights(*train)
        assert row.n_test == len(test[1])
        assert row.train_loss == approx(brute.log_loss(weights, *train), abs=1e-5)
        assert row.test_loss == approx(brute.log_loss(weights, *test), abs=1e-3)
        assert row.auc == approx(
            brute.roc_auc(brute.compute_margins(weights, test[0]), test[1]), abs=0.002
        )


@pytest.mark.parametrize(
    "check", [check_area_models, check_backtest, check_cross_validation]
)
def test_grouped_fits_match_reference(spark, any_dir, check):
    check(spark, any_dir)


@pytest.mark.parametrize("check", [check_area_models, check_backtest])
def test_grouped_fits_match_reference_when_groups_exceed_task_size_limit(
    spark, awkward_dir, nothing_is_small, check
):
    check(spark, awkward_dir)
