"""Tests for batch job outputs, input validation and retry behavior."""

import json
import random
from datetime import date
from pathlib import Path

import pytest
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import functions as F

from ebbwatch.customers import CUSTOMER_COLUMNS, FeatureSpec
from ebbwatch.errors import InputError, ModelUnavailableError, InsufficientDataError
from ebbwatch.operators.runs import get_top_finished_runs
from ebbwatch.plans.drift import run_drift_job, run_export_drift_job
from ebbwatch.plans.features import encode_records, run_feature_job
from ebbwatch.plans.history import RunHistory
from ebbwatch.plans.ingest import CurrentCustomers, ExportStore
from ebbwatch.plans.retraining import run_daily_training, run_retrain_on_drift
from ebbwatch.plans.scoring import DailyScores, run_batch_predict
from ebbwatch.plans.training import run_training_job
from ebbwatch.plans.tuning import run_tuning_job
from ebbwatch.queries.ingest_sql import SUBSCRIBER_UPSERT
from ebbwatch.queries.inputs import load_served_model
from ebbwatch.queries.scoring_sql import DAILY_SCORING_BACKFILL
from ebbwatch.runtime import create_local_df
from ebbwatch.sources.artifacts import read_manifest
from ebbwatch.sources.feature_tables import read_arrays, write_vectors
from ebbwatch.sources.registry import ModelRegistry
from ebbwatch.sources.tables import SCHEMAS, read_table, table_path
from tests.awkward_tables import make_export_lines
from tests.comparing import assert_same_rows, run_duckdb_query

HEADERS = [column.header for column in CUSTOMER_COLUMNS]


@pytest.fixture
def tables(tmp_path):
    return f"{tmp_path}/train", f"{tmp_path}/test"


@pytest.fixture
def stored_tables(spark, awkward_dir, tables):
    for split, path in zip(("train", "test"), tables):
        write_vectors(
            read_arrays(spark, table_path(awkward_dir, f"{split}_vectors")), path
        )
    return tables


def get_registered_versions(workspace):
    return sorted(
        map(
            tuple,
            workspace.registry.versions().select("model_name", "version").collect(),
        )
    )


def get_run_statuses(workspace):
    return sorted(
        map(tuple, workspace.runs.reports().select("experiment", "status").collect())
    )


def get_quarantine_reasons(quarantine_df):
    return {row.reason for row in quarantine_df.collect()}


def get_file_mtimes(*directories):
    return {
        (path, path.stat().st_mtime_ns)
        for directory in directories
        for path in Path(directory).rglob("*")
    }


def test_feature_job_accounts_for_all_rows_and_saves_preprocessing(
    spark, workspace, awkward_dir, tables
):
    result = run_feature_job(
        workspace, table_path(awkward_dir, "subscribers"), *tables, 0.5
    )
    train_df, test_df = (spark.read.parquet(path) for path in tables)
    quarantine_df = spark.read.parquet(f"{workspace.quarantine(result.run_id)}/rows")
    ids = [
        row.row_id
        for df in (train_df, test_df, quarantine_df)
        for row in df.select("row_id").collect()
    ]
    assert len(ids) == len(set(ids)) == result.n_input == 900
    assert (
        train_df.columns == ["row_id", "features", "churn"]
        and train_df.schema["features"].dataType == VectorUDT()
    )
    assert get_quarantine_reasons(quarantine_df) >= {
        "missing area",
        "invalid total_charges",
        "invalid churn",
        "unseen category",
    }

    manifest = read_manifest(
        spark, workspace.registry.folder("feature_engineering", result.version)
    )
    assert len(manifest["signature"]["slots"]) == result.width
    assert sorted(manifest["encoder"]["labels"]) == ["No", "Yes"]
    assert get_run_statuses(workspace) == [("feature_engineering", "FINISHED")]


def test_feature_job_fails_on_missing_column(
    spark, workspace, awkward_dir, tables, tmp_path
):
    (tmp_path / "export.csv").write_text(
        "\n".join(make_export_lines(random.Random(0), HEADERS[:-1], 5))
    )
    for source in (
        read_table(spark, awkward_dir, "subscribers").drop("churn"),
        f"{tmp_path}/export.csv",
    ):
        with pytest.raises(InputError, match="lacks required columns"):
            run_feature_job(workspace, source, *tables)
    assert get_registered_versions(workspace) == []
    assert get_run_statuses(workspace) == [("feature_engineering", "FAILED")] * 2


def test_export_without_valid_rows_leaves_tables_and_registry_unchanged(
    spark, workspace, awkward_dir, stored_tables
):
    mtimes_before = get_file_mtimes(*stored_tables)
    customers_df = read_table(spark, awkward_dir, "subscribers")
    with pytest.raises(InsufficientDataError, match="labelled 'No' or 'Yes'"):
        run_feature_job(
            workspace,
            customers_df.withColumn("churn", F.upper("churn")),
            *stored_tables,
        )
    with pytest.raises(Exception, match="unseen in training"):
        run_feature_job(workspace, customers_df, *stored_tables, unseen="error")
    assert (get_file_mtimes(*stored_tables), get_registered_versions(workspace)) == (
        mtimes_before,
        [],
    )


def test_high_cardinality_one_hot_produces_sparse_vectors_with_correct_slot_names(
    spark, workspace, tables
):
    customers_df = spark.range(50_000).selectExpr(
        "id AS row_id",
        "format_string('m%05d', id) AS payment_method",
        "if(id % 3 = 0, 'Yes', 'No') AS churn",
        "id % 2 AS tenure",
        *[
            f"'1' AS {column.name}"
            for column in CUSTOMER_COLUMNS
            if column.name not in ("payment_method", "churn", "tenure")
        ],
    )
    result = run_feature_job(workspace, customers_df, *tables, test_ratio=0)
    slot_names = dict(
        spark.read.parquet(
            f"{workspace.registry.folder('feature_engineering', 1)}/slots"
        ).collect()
    )
    assert (
        sorted(slot_names) == list(range(result.width)) and result.width == 49_999 + 9
    )
    vectors = dict(
        spark.read.parquet(tables[0])
        .filter("row_id IN (7, 49999)")
        .select("row_id", "features")
        .collect()
    )
    assert [slot_names[slot] for slot in vectors[7].indices] == [
        "payment_method=m00007",
        "tenure",
    ]
    assert [slot_names[slot] for slot in vectors[49_999].indices] == ["tenure"]
    assert (vectors[7].size, vectors[7].values) == (
        result.width,
        pytest.approx([1, 1], abs=1e-4),
    )


def test_feature_job_rejects_overlapping_paths(workspace, tables, tmp_path):
    train, test = tables
    for paths in (
        (f"{train}/raw.csv", train, test),
        ("raw.csv", train, train),
        ("raw.csv", str(tmp_path), "test"),
    ):
        with pytest.raises(InputError, match="would destroy"):
            run_feature_job(workspace, *paths)


def test_training_job_logs_run_and_saves_model(spark, workspace, stored_tables):
    result = run_training_job(workspace, *stored_tables, "spring", regParam=0.01)
    [report] = workspace.runs.reports().collect()
    assert (
        report.params.items()
        >= {"regParam": "0.01", "maxIter": "10", "standardization": "True"}.items()
    )
    best = get_top_finished_runs(workspace.runs.reports(), 1).first()
    assert (best.experiment, best.run_id, best.auc, best.pr) == (
        "spring",
        result.run_id,
        result.auc,
        result.pr,
    )

    manifest = read_manifest(spark, workspace.registry.folder("churn_log_reg", 1))
    num_features = workspace.registry.load("churn_log_reg", 1).classifier.width
    assert manifest["signature"]["inputs"]["width"] == num_features
    assert [len(row["features"]) for row in manifest["input_example"]] == [
        num_features
    ] * 5
    assert workspace.registry.versions().first().tags == {}


def test_training_job_does_not_register_model_on_unreadable_input(
    workspace, stored_tables, tmp_path
):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        run_training_job(workspace, stored_tables[0], f"{tmp_path}/absent")
    assert (get_registered_versions(workspace), get_run_statuses(workspace)) == (
        [],
        [("training", "FAILED")],
    )


def test_drift_job_rejects_empty_and_mismatched_tables(
    spark, workspace, stored_tables, tmp_path
):
    baseline_df = read_arrays(spark, stored_tables[0])
    single_feature_df = baseline_df.withColumn("features", F.array(F.lit(1.0)))
    for current_df, error_pattern in (
        (baseline_df.limit(0), "empty"),
        (single_feature_df, "has 1$"),
    ):
        current_df.write.mode("overwrite").parquet(f"{tmp_path}/other")
        with pytest.raises(InputError, match=error_pattern):
            run_drift_job(
                workspace, stored_tables[0], f"{tmp_path}/other", f"{tmp_path}/psi.json"
            )
    assert not (tmp_path / "psi.json").exists()


@pytest.mark.parametrize("failed_step", [1, 2])
def test_daily_training_from_csv_resumes_after_failure(
    spark, workspace, tables, tmp_path, stop_once, failed_step
):
    (export_dir := tmp_path / "exports").mkdir()
    for name, headers in (
        ("monday.csv", HEADERS),
        ("tuesday.csv", HEADERS[::-1]),
        ("other.csv", ["a", "b"]),
    ):
        (export_dir / name).write_text(
            "\n".join(make_export_lines(random.Random(name), headers, 150)),
            encoding="utf-8",
        )
    stop_once(ModelRegistry, "register", call=failed_step)
    with pytest.raises(Exception, match="on purpose"):
        run_daily_training(workspace, str(export_dir), *tables, run_key="2025-03-04")
    rows_before = sorted(spark.read.parquet(tables[0]).collect())
    mtimes_before = get_file_mtimes(*tables)

    result = run_daily_training(
        workspace, str(export_dir), *tables, run_key="2025-03-04"
    )
    assert result == run_daily_training(
        workspace, str(export_dir), *tables, run_key="2025-03-04"
    )
    assert sorted(spark.read.parquet(tables[0]).collect()) == rows_before
    assert (get_file_mtimes(*tables) == mtimes_before) == (failed_step == 2)
    assert get_registered_versions(workspace) == [
        ("churn_log_reg", 1),
        ("feature_engineering", 1),
    ]
    assert [
        name for name, status in get_run_statuses(workspace) if status == "FINISHED"
    ] == ["feature_engineering", "training"]
    assert (
        workspace.registry.load("churn_log_reg", 1).encoder.width
        == result.features.width
    )
    quarantine_df = spark.read.parquet(
        f"{workspace.quarantine(result.features.run_id)}/lines"
    )
    assert get_quarantine_reasons(quarantine_df) == {
        "header lacks a column",
        "broken quoting",
        "wrong field count",
    }


def test_retraining_is_skipped_without_drift(
    workspace, awkward_dir, stored_tables, tmp_path
):
    mtimes_before = get_file_mtimes(*stored_tables)
    baseline_path = stored_tables[0]
    source_path = table_path(awkward_dir, "subscribers")
    result = run_retrain_on_drift(
        workspace, source_path, baseline_path, baseline_path, f"{tmp_path}/psi.json"
    )
    assert (result.decision, result.new_model) == ("stop", None)
    assert json.loads((tmp_path / "psi.json").read_text()) == {"psi": 0}
    assert (get_file_mtimes(*stored_tables), get_registered_versions(workspace)) == (
        mtimes_before,
        [],
    )


def test_raw_data_drift_triggers_retraining_once_and_stale_encodings_are_rejected(
    spark, workspace, data_dir, tables, tmp_path
):
    customers_df = read_table(spark, data_dir, "subscribers")
    result_path = f"{tmp_path}/psi.json"
    run_feature_job(workspace, customers_df, *tables)
    shifted_df = customers_df.withColumn(
        "monthly_charges", F.col("monthly_charges") + 60
    )
    export_df = shifted_df.select(
        *[F.col(column.name).alias(column.header) for column in CUSTOMER_COLUMNS]
    )
    export_df.write.csv(raw_path := f"{tmp_path}/shifted", header=True, escape='"')
    mtimes_before = get_file_mtimes(raw_path)
    assert [
        run_retrain_on_drift(
            workspace, raw_path, tables[0], raw_path, result_path
        ).decision
        for _ in range(2)
    ] == ["retrain", "stop"]
    assert get_file_mtimes(raw_path) == mtimes_before
    with pytest.raises(InputError, match="other preprocessing"):
        run_drift_job(workspace, *tables, result_path)


def test_export_drift_reports_psi_per_file_with_or_without_labels(
    spark, workspace, awkward_dir, tables, tmp_path
):
    (export_dir := tmp_path / "exports").mkdir()
    for file_id, headers in enumerate(
        [HEADERS, HEADERS[-2::-1], HEADERS[1:], [*HEADERS, "Churn"]]
    ):
        (export_dir / f"{file_id}.csv").write_text(
            "\n".join(make_export_lines(random.Random(0), headers, 60, dirt=0)), "utf-8"
        )
    run_feature_job(workspace, table_path(awkward_dir, "subscribers"), *tables)
    report = sorted(
        run_export_drift_job(
            workspace, str(export_dir), tables[0], f"{tmp_path}/result"
        ).collect()
    )
    assert (
        [row[1:] for row in report if row.file_id == 0]
        == [row[1:] for row in report if row.file_id != 0]
        != []
    )

    max_psi = max(row.psi for row in report)
    written = [
        json.loads(line)
        for path in tmp_path.glob("result/files/*.json")
        for line in path.read_text().splitlines()
    ]
    logged_df = (
        workspace.runs.reports()
        .filter("params.file_id >= 0")
        .selectExpr("int(params.file_id)", "metrics[0].value")
    )
    assert (
        {row["file_id"]: row["psi"] for row in written}
        == dict(logged_df.collect())
        == {0: max_psi, 1: max_psi}
    )
    quarantine_df = spark.read.parquet(f"{workspace.root}/quarantine/*/lines")
    assert get_quarantine_reasons(quarantine_df) == {
        "header lacks a column",
        "header repeats a column",
    }
    with pytest.raises(InputError, match="not written by a finished feature job"):
        run_export_drift_job(
            workspace,
            str(export_dir),
            table_path(awkward_dir, "train_vectors"),
            f"{tmp_path}/result",
        )


def test_export_drift_uses_baseline_feature_spec(spark, workspace, tables, tmp_path):
    spec = FeatureSpec(
        "account",
        "gone",
        one_hot=("plan",),
        indexed=(),
        numeric=("fee",),
        stayed="0",
        left="1",
    )
    lines = [f"a{i},{i % 2},0{i % 3},{i % 10}" for i in range(300)]
    (tmp_path / "old.csv").write_text("\n".join(["account,gone,plan,fee", *lines]))
    (tmp_path / "7.csv").write_text("fee,plan,account\n99,01,a\n5,1,b\nx,01,c")
    run_feature_job(workspace, f"{tmp_path}/old.csv", *tables, test_ratio=0, spec=spec)
    report_df = run_export_drift_job(
        workspace, f"{tmp_path}/7.csv", tables[0], f"{tmp_path}/result"
    ).orderBy("slot")
    actual = report_df.select("slot_name", "n_current", "n_outside").collect()
    assert actual == [("plan=00", 2, 0), ("plan=01", 2, 0), ("fee", 2, 1)]


def test_tuning_logs_all_trials_and_retry_registers_best_model_once(
    workspace, stored_tables, stop_once
):
    stop_once(ModelRegistry, "register")
    with pytest.raises(Exception, match="on purpose"):
        run_tuning_job(
            workspace, *stored_tables, "spring", [0.0, 0.5], run_key="monday"
        )
    result = run_tuning_job(
        workspace, *stored_tables, "spring", [0.0, 0.5], run_key="monday"
    )
    assert result == run_tuning_job(
        workspace, *stored_tables, "spring", [0.0, 0.5], run_key="monday"
    )
    assert get_registered_versions(workspace) == [("churn_log_reg", 1)]
    [best_trial] = [trial for trial in result.trials if trial.chosen]
    assert (
        list(workspace.registry.load("churn_log_reg", 1).classifier.coefficients)
        == best_trial.coefficients
    )
    trial_runs = workspace.runs.reports().filter("run_name LIKE 'Trial%'").collect()
    logged_metrics = {
        float(run.params["regParam"]): {m.name: m.value for m in run.metrics}
        for run in trial_runs
    }
    assert [
        logged_metrics[trial.reg_param]["validation_auc"] for trial in result.trials
    ] == [t.validation_auc for t in result.trials]
    assert len(trial_runs) == 2


def test_retry_reuses_drift_decision(
    spark, workspace, awkward_dir, stored_tables, tmp_path, stop_once
):
    paths = (
        table_path(awkward_dir, "subscribers"),
        *stored_tables,
        f"{tmp_path}/psi.json",
    )
    stop_once(ModelRegistry, "register")
    with pytest.raises(Exception, match="on purpose"):
        run_retrain_on_drift(workspace, *paths, run_key="monday")
    first_result = json.loads((tmp_path / "psi.json").read_text())

    retry_result = run_retrain_on_drift(workspace, *paths, run_key="monday")
    assert (retry_result.decision, retry_result.drift.psi) == (
        "retrain",
        first_result["psi"],
    )
    assert (
        spark.read.parquet(stored_tables[0]).count()
        == retry_result.new_model.features.n_train
    )
    assert get_registered_versions(workspace) == [
        ("churn_log_reg", 1),
        ("feature_engineering", 1),
    ]


def test_batch_predict_writes_scoring_metadata_and_quarantine_reasons(
    spark, awkward_dir, tmp_path
):
    versions_df, requests_df = (
        read_table(spark, awkward_dir, name)
        for name in ("model_versions", "predict_requests")
    )
    for name, error_pattern in (("untagged", "no Production"), ("lost", "is lost")):
        with pytest.raises(ModelUnavailableError, match=error_pattern):
            run_batch_predict(versions_df, requests_df, str(tmp_path), name)
    run_batch_predict(versions_df, requests_df, str(tmp_path))
    metadata_df = spark.read.parquet(f"{tmp_path}/predictions").select(
        "model_version", "model_stage", "scored_at"
    )
    [(version, stage, scored_at)] = metadata_df.distinct().collect()
    assert (version, stage) == (10, "Production") and scored_at
    assert get_quarantine_reasons(spark.read.parquet(f"{tmp_path}/quarantine")) == {
        "empty",
        "wrong_width",
        "bad_value",
    }


def test_every_record_is_encoded_or_quarantined_once(spark, awkward_dir, tmp_path):
    feed_df = read_table(spark, awkward_dir, "subscriber_feed")
    encoder = load_served_model(spark, awkward_dir).encoder
    encoded_df = encode_records(
        feed_df, encoder, f"{tmp_path}/features", f"{tmp_path}/quarantine"
    )
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine").filter(
        "reason IS NOT NULL"
    )
    ids = [
        row.record_id
        for df in (encoded_df, quarantine_df)
        for row in df.select("record_id").collect()
    ]
    assert len(ids) == len(set(ids)) == 1500


def test_reingesting_file_replaces_its_valid_and_quarantined_rows(spark, tmp_path):
    def load_and_count(files):
        rows = [
            {"file_id": i, "line_no": n, "line": line}
            for i in files
            for n, line in enumerate(files[i], 1)
        ]
        store.load(create_local_df(spark, rows, SCHEMAS["export_lines"]))
        output_dfs = store.customers.read(), store.quarantine.read()
        return [dict(df.groupBy("file_id").count().collect()) for df in output_dfs]

    store = ExportStore(spark, str(tmp_path))
    valid_lines = make_export_lines(random.Random(1), HEADERS, 3, dirt=0)
    assert load_and_count(
        {1: [*valid_lines, "cut off"], 2: valid_lines, 3: valid_lines}
    ) == [{1: 3, 2: 3, 3: 3}, {1: 1}]
    assert load_and_count({1: valid_lines[:3], 2: valid_lines[:1]}) == [
        {1: 2, 3: 3},
        {},
    ]


def test_merge_feed_is_incremental_and_idempotent(spark, awkward_dir, tmp_path):
    customers = CurrentCustomers(spark, str(tmp_path))
    feed_df = read_table(spark, awkward_dir, "subscriber_feed")
    customers.merge_feed(feed_df.filter("record_id % 2 = 0"))
    customers.load(read_table(spark, awkward_dir, "subscribers"))
    customers.merge_feed(feed_df.filter("record_id % 4 != 0"))
    assert_same_rows(customers.read(), run_duckdb_query(awkward_dir, SUBSCRIBER_UPSERT))
    customers.merge_feed(feed_df.filter("record_id % 3 = 0"))
    assert len(customers.table.folders()) == 1
    assert_same_rows(customers.read(), run_duckdb_query(awkward_dir, SUBSCRIBER_UPSERT))
    invalid_ids_df = (
        feed_df.filter("customer_id IS NULL OR changed_at IS NULL")
        .select("record_id")
        .distinct()
    )
    assert (
        customers.quarantine.read().filter("reason LIKE 'change%'").count()
        == invalid_ids_df.count()
    )


def test_backfill_handles_late_records_reruns_and_partial_commits(
    spark, awkward_dir, tmp_path
):
    scores = DailyScores(spark, str(tmp_path))
    model = load_served_model(spark, awkward_dir)
    feed_df = read_table(spark, awkward_dir, "subscriber_feed")
    scores.load(model, feed_df, last_day=date(2025, 3, 9))
    scores.load(model, feed_df.filter("record_id % 2 = 0"), first_day=date(2025, 3, 9))
    scores.load(model, feed_df, first_day=date(2025, 3, 10))
    assert_same_rows(
        scores.summary(), run_duckdb_query(awkward_dir, DAILY_SCORING_BACKFILL)
    )
    assert (tmp_path / "change_date=2025-03-03").is_dir()


def test_loading_run_reports_is_idempotent(spark, awkward_dir, tmp_path):
    history = RunHistory(spark, str(tmp_path))
    reports_df = read_table(spark, awkward_dir, "run_reports")
    for batch_df in (reports_df.filter("run_id < 120"), reports_df):
        history.load_metrics(batch_df)
        history.load_params(batch_df)
    runs_df = reports_df.dropDuplicates(["run_id"])
    expected = runs_df.selectExpr(
        "sum(array_size(metrics))", "sum(cardinality(params))"
    ).first()
    assert (history.metrics.read().count(), history.params.read().count()) == tuple(
        expected
    )
    assert len({name.lower() for name in history.metrics.partitions()}) == 6
