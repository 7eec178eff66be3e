"""Test that streaming results match batch results with out-of-order input and a restart after a mid-batch failure."""

import random
from dataclasses import replace
from datetime import date, datetime
from functools import partial
from time import monotonic

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ebbwatch.customers import CUSTOMER_COLUMNS
from ebbwatch.operators.exports import (
    filter_accepted_lines,
    parse_exports,
    rejected_lines,
)
from ebbwatch.operators.runs import get_top_finished_runs
from ebbwatch.queries import streams, streams_sql
from ebbwatch.queries.inputs import load_served_model
from ebbwatch.queries.inputs_sql import RECORDS
from ebbwatch.sources.artifacts import load_model, read_manifest
from ebbwatch.sources.csv_files import read_lines
from ebbwatch.sources.keyed_table import SummaryTable
from ebbwatch.sources.load_log import summarize_serving_status
from ebbwatch.sources.partitioned_table import PartitionedTable
from ebbwatch.sources.registry import ModelRegistry
from ebbwatch.sources.tables import read_table, table_path
from ebbwatch.streaming import exports
from ebbwatch.streaming.batches import Pace
from ebbwatch.streaming.monitors import (
    CustomerRisk,
    DailyDrift,
    EncoderFit,
    HourlyPredictions,
)
from ebbwatch.streaming.records import StageEventScorer, RecordScoring, score_live
from ebbwatch.streaming.retraining import RetrainingLoop
from ebbwatch.streaming.serving import ServerFleet, RequestScoring, ServedModel
from tests.awkward_tables import make_export_lines
from tests.comparing import assert_same_rows, run_duckdb_query

ONE_FILE_PER_TRIGGER = Pace(max_files=1)


def write_shuffled_batches(data_dir, table_name, landing_dir, n_batches=3):
    """Shuffle a table into several Parquet files to simulate late records and duplicates across batches."""
    table = pq.read_table(table_path(data_dir, table_name))
    shuffled_indices = random.Random(11).sample(range(len(table)), len(table))
    landing_dir.mkdir()
    for batch_index in range(n_batches):
        pq.write_table(
            table.take(shuffled_indices[batch_index::n_batches]),
            landing_dir / f"{batch_index}.parquet",
        )
    return str(landing_dir)


def run_with_restart(start_query):
    with pytest.raises(StreamingQueryException, match="on purpose"):
        start_query().awaitTermination()
    start_query().awaitTermination()


MONITORS = {
    "STREAM_DAILY_DRIFT": lambda spark, data_dir, output_dir: DailyDrift(
        spark, output_dir, read_table(spark, data_dir, "subscribers")
    ),
    "STREAM_CUSTOMER_RISK": lambda spark, data_dir, output_dir: CustomerRisk(
        spark, output_dir, load_served_model(spark, data_dir)
    ),
    "STREAM_HOURLY_PREDICTIONS": lambda spark, data_dir, output_dir: HourlyPredictions(
        spark, output_dir, load_served_model(spark, data_dir)
    ),
    "STREAM_ENCODER_FIT": lambda spark, data_dir, output_dir: EncoderFit(
        spark, output_dir
    ),
}


@pytest.mark.parametrize(
    ("name", "committed"),
    [*((name, True) for name in MONITORS), ("STREAM_HOURLY_PREDICTIONS", False)],
)
def test_monitors_match_batch_results_after_restart(
    spark, awkward_dir, tmp_path, stop_once, name, committed
):
    monitor = MONITORS[name](spark, awkward_dir, f"{tmp_path}/out")
    landing_dir = write_shuffled_batches(
        awkward_dir, monitor.input_table, tmp_path / "in"
    )
    stop_once(
        *((SummaryTable, "add") if committed else (type(monitor), "summarise")), call=2
    )
    run_with_restart(
        lambda: MONITORS[name](spark, awkward_dir, monitor.path).start(
            landing_dir, ONE_FILE_PER_TRIGGER
        )
    )
    assert_same_rows(
        monitor.read(), run_duckdb_query(awkward_dir, getattr(streams_sql, name))
    )
    if isinstance(monitor, EncoderFit):
        saved_encoder = load_model(spark, f"{monitor.path}/preprocessing/2").encoder
        current_encoder = monitor.encoder()
        # Compare approximately: each encoder merges the stored moments independently, in arbitrary order.
        assert list(saved_encoder.entries) == [
            replace(
                entry,
                mean=pytest.approx(entry.mean, abs=1e-9),
                stddev=pytest.approx(entry.stddev, abs=1e-9),
            )
            for entry in current_encoder.entries
        ]


def test_fleet_serving_matches_batch_results_after_restart(
    spark, awkward_dir, tmp_path, stop_once
):
    fleet = ServerFleet(
        *(
            table_path(awkward_dir, name)
            for name in ("model_versions", "stage_events", "server_loads")
        )
    )
    scoring = RequestScoring(spark, f"{tmp_path}/out")
    landing_dir = write_shuffled_batches(
        awkward_dir, "predict_requests", tmp_path / "in"
    )
    stop_once(PartitionedTable, "append", call=2)
    run_with_restart(
        lambda: scoring.start(landing_dir, fleet.answer, ONE_FILE_PER_TRIGGER)
    )
    expected = run_duckdb_query(awkward_dir, streams_sql.STREAM_PREDICT)
    assert_same_rows(scoring.read().select(expected.column_names), expected)
    assert {row.reason for row in scoring.read().collect()} == {
        None,
        "no_model",
        "empty",
        "wrong_width",
        "bad_value",
    }


def test_running_stream_applies_rollback_and_survives_failed_model_load(
    spark, workspace, awkward_dir, tmp_path
):
    registry = workspace.registry
    requests = pq.read_table(table_path(awkward_dir, "predict_requests"))
    registry.adopt(read_table(spark, awkward_dir, "model_versions"))
    (landing_dir := tmp_path / "in").mkdir()
    scoring = RequestScoring(spark, f"{tmp_path}/out")
    query = scoring.start(
        str(landing_dir), ServedModel(registry).answer, Pace(every="100 milliseconds")
    )
    try:
        for batch_index, (version, stage) in enumerate(
            [(11, "Staging"), (10, "Archived"), (13, "Production")]
        ):
            registry.set_stage("churn_log_reg", version, stage)
            pq.write_table(requests.slice(100 * batch_index, 100), tmp_path / "piece")
            (tmp_path / "piece").rename(landing_dir / f"{batch_index}.parquet")
            query.processAllAvailable()
    finally:
        query.stop()
    assert {
        (row.request_id // 100, row.model_version) for row in scoring.read().collect()
    } == {(0, 10), (1, 9), (2, 9)}


def test_stream_starts_without_model_and_recovers_after_promotion(
    spark, workspace, awkward_dir, tmp_path
):
    def get_status():
        return summarize_serving_status(registry.loads.attempts()).first()

    def process_batch(batch_index):
        for name, scoring, score_fn in (
            ("predict_requests", request_scoring, served_model.answer),
            ("subscriber_feed", record_scoring, score_records),
        ):
            (tmp_path / name).mkdir(exist_ok=True)
            rows = pq.read_table(table_path(awkward_dir, name)).slice(
                50 * batch_index, 50
            )
            pq.write_table(rows, tmp_path / name / f"{batch_index}.parquet")
            scoring.start(f"{tmp_path}/{name}", score_fn).awaitTermination()

    registry = workspace.registry
    request_scoring = RequestScoring(spark, f"{tmp_path}/a")
    record_scoring = RecordScoring(spark, f"{tmp_path}/b")
    score_records = partial(score_live, served_model := ServedModel(registry))
    process_batch(0)
    assert (
        get_status()[1:4] == (False, None, None)
        and "no Production version" in get_status().last_error
    )
    registry.adopt(read_table(spark, awkward_dir, "model_versions"))
    process_batch(1)
    for scoring in (request_scoring, record_scoring):
        outcomes = {(row.status, row.model_version) for row in scoring.read().collect()}
        assert outcomes == {("no_model", None), ("ok", 10), ("rejected", 10)}
    registry.set_stage("churn_log_reg", 13, "Production")
    served_model.refresh()
    assert (
        get_status()[1:4] == (True, 10, served_model.last_loaded)
        and "is lost" in get_status().last_error
    )


def test_monitors_and_export_scoring_apply_rollback(
    spark, workspace, awkward_dir, tmp_path
):
    workspace.registry.adopt(read_table(spark, awkward_dir, "model_versions"))
    served_model = ServedModel(workspace.registry)
    scoring = exports.ExportScoring(spark, f"{tmp_path}/exports")
    monitors = [
        monitor_cls(spark, f"{tmp_path}/{monitor_cls.__name__}", served_model)
        for monitor_cls in (CustomerRisk, HourlyPredictions)
    ]
    workspace.registry.set_stage("churn_log_reg", 10, "Archived")
    for monitor in monitors:
        pinned_monitor = type(monitor)(
            spark, monitor.path, workspace.registry.load("churn_log_reg", 9)
        )
        batch_df = read_table(spark, awkward_dir, monitor.input_table)
        assert_same_rows(
            monitor.prepare(batch_df), pinned_monitor.prepare(batch_df).toArrow()
        )
    (landing_dir := tmp_path / "in").mkdir()
    lines = make_export_lines(
        random.Random(0), [column.header for column in CUSTOMER_COLUMNS], 5, dirt=0
    )
    (landing_dir / "1.csv").write_text("\n".join(lines), encoding="utf-8")
    scoring.start(str(landing_dir), served_model).awaitTermination()
    assert {row.model_version for row in scoring.read().collect()} == {9}


def test_record_scoring_matches_batch_results_after_restart(
    spark, awkward_dir, tmp_path, stop_once
):
    scorer = StageEventScorer(
        *(table_path(awkward_dir, name) for name in ("model_versions", "stage_events")),
        f"{tmp_path}/loads",
    )
    scoring = RecordScoring(spark, f"{tmp_path}/out")
    landing_dir = write_shuffled_batches(
        awkward_dir, "subscriber_feed", tmp_path / "in", 2
    )
    stop_once(PartitionedTable, "append", call=2)
    run_with_restart(
        lambda: scoring.start(landing_dir, scorer.score, ONE_FILE_PER_TRIGGER)
    )
    expected = run_duckdb_query(awkward_dir, streams_sql.STREAM_SCORE_AND_REFRESH)
    assert_same_rows(scoring.read().select(expected.column_names), expected)
    latest_row = (
        expected.drop_null().sort_by([("last_loaded", "descending")]).to_pylist()[0]
    )
    assert scorer.status(spark).first()[1:4] == (
        True,
        latest_row["model_version"],
        latest_row["last_loaded"],
    )
    assert {row.reason for row in scoring.read().collect()} >= {
        None,
        "no_model",
        "missing area",
        "invalid total_charges",
    }


def test_export_scoring_matches_batch_results_after_restart(
    spark, awkward_dir, tmp_path, stop_once
):
    headers = [column.header for column in CUSTOMER_COLUMNS]
    model = load_served_model(spark, awkward_dir)
    (landing_dir := tmp_path / "in").mkdir()
    for file_index, file_headers in enumerate([headers, headers[::-1], headers[1:]]):
        lines = make_export_lines(random.Random(file_index), file_headers, 40)
        (landing_dir / f"{file_index}.csv").write_text(
            "\n".join(lines), encoding="utf-8"
        )
    scoring = exports.ExportScoring(spark, f"{tmp_path}/out")
    stop_once(exports, "overwrite", call=3)
    run_with_restart(
        lambda: scoring.start(str(landing_dir), model, ONE_FILE_PER_TRIGGER)
    )
    parsed_df = parse_exports(read_lines(spark, str(landing_dir)))
    columns = ["file_id", "line_no", "probability"]
    expected_df = model.score_customers(filter_accepted_lines(parsed_df)).select(
        columns
    )
    assert_same_rows(scoring.read().select(columns), expected_df.toArrow())
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/quarantine").drop("batch_id")
    assert_same_rows(quarantine_df, rejected_lines(parsed_df).toArrow())


@pytest.fixture(scope="module")
def shifted_dir(data_dir, tmp_path_factory):
    """Write tables with synthetic concept drift: from the fourth week on, all long-tenure customers churn.

    Without this drift, the weekly samples are too small for retraining to give a significant improvement.
    """
    output_dir = str(tmp_path_factory.mktemp("shifted"))
    for name in ("subscribers", "predict_requests", "model_versions"):
        pq.write_table(
            pq.read_table(table_path(data_dir, name)), table_path(output_dir, name)
        )
    churn_expr = (
        "if(published_at >= '2025-03-24' AND tenure > 30, 'Yes', churn) AS churn"
    )
    feed = run_duckdb_query(
        data_dir, f"SELECT * REPLACE ({churn_expr}) FROM subscriber_feed"
    )
    pq.write_table(feed, table_path(output_dir, "subscriber_feed"))
    return output_dir


@pytest.fixture(scope="module")
def loop_report(spark, shifted_dir):
    return streams.stream_retrain_and_swap(spark, shifted_dir).toArrow()


def test_retraining_loop_promotes_models_with_lower_holdout_loss(
    spark, shifted_dir, loop_report
):
    weeks = loop_report.sort_by("week_start").to_pylist()
    served_version = load_served_model(spark, shifted_dir).version
    for week in weeks:
        assert week["model_version"] == (served_version if week["n_requests"] else None)
        if week["n_stored"]:
            assert week["n_records"] == week["n_stored"] and (
                week["decision"] == "stop"
            ) == (week["psi"] <= 0.2)
        if week["promoted"]:
            assert (
                week["old_version"] == served_version
                and week["new_loss"] < week["old_loss"]
            )
            served_version = week["new_version"]
    assert len({week["model_version"] for week in weeks} - {None}) > 1
    assert (
        min(week["n_records"] for week in weeks if week["decision"] == "retrain") < 200
    )
    assert (
        pc.sum(loop_report["n_records"])
        == run_duckdb_query(
            shifted_dir, f"SELECT count(*) FROM {RECORDS} WHERE complete"
        )[0][0]
    )
    n_requests = run_duckdb_query(
        shifted_dir, "SELECT count(DISTINCT request_id) FROM predict_requests"
    )[0][0]
    assert pc.sum(loop_report["n_requests"]) == n_requests


def test_retraining_loop_keeps_serving_when_drifted_weeks_have_no_labels(
    spark, awkward_dir, workspace, tmp_path
):
    workspace.registry.adopt(read_table(spark, awkward_dir, "model_versions"))
    unlabelled_df = read_table(spark, awkward_dir, "subscriber_feed").replace(
        ["Yes", "No"], "unknown", "churn"
    )
    unlabelled_df.write.parquet(f"{tmp_path}/feed")
    loop = RetrainingLoop(
        workspace,
        f"{tmp_path}/out",
        read_table(spark, awkward_dir, "subscribers"),
        threshold=0,
    )
    [query] = loop.start(
        f"{tmp_path}/feed", table_path(awkward_dir, "predict_requests")
    )
    query.awaitTermination()
    weeks = loop.report().collect()
    assert {week.decision for week in weeks} - {None} == {"cannot_fit"}
    assert sum(week.n_requests for week in weeks if week.model_version == 10) == 400


def test_incremental_retraining_matches_single_run_after_restart(
    spark, shifted_dir, workspace, tmp_path, stop_once, loop_report
):
    def run_loop(now=datetime(2025, 6, 1)):
        loop = RetrainingLoop(
            workspace,
            f"{tmp_path}/out",
            read_table(spark, shifted_dir, "subscribers"),
            clock=lambda: now,
        )
        [query] = loop.start(
            f"{tmp_path}/subscriber_feed", f"{tmp_path}/predict_requests"
        )
        query.awaitTermination()
        return loop

    def write_batch(batch_index, date_filter):
        for name, timestamp_col in (
            ("subscriber_feed", "published_at"),
            ("predict_requests", "received_at"),
        ):
            (tmp_path / name).mkdir(exist_ok=True)
            rows = pq.read_table(table_path(shifted_dir, name)).filter(
                date_filter(pc.field(timestamp_col).cast("date32"))
            )
            pq.write_table(rows, tmp_path / name / f"{batch_index}.parquet")

    workspace.registry.adopt(read_table(spark, shifted_dir, "model_versions"))
    write_batch(0, lambda day: day < date(2025, 3, 20))
    run_loop(datetime(2025, 3, 20))
    write_batch(1, lambda day: day > date(2025, 3, 15))
    stop_once(ModelRegistry, "set_stage")
    with pytest.raises(Exception, match="on purpose"):
        run_loop()
    assert_same_rows(run_loop().report(), loop_report)


def test_drift_checks_are_unaffected_by_batching_file_order_and_future_dates(
    spark, shifted_dir, workspace, tmp_path, loop_report
):
    def run_loop():
        loop = RetrainingLoop(
            workspace, f"{tmp_path}/out", read_table(spark, shifted_dir, "subscribers")
        )
        [query] = loop.start(
            landing_dir,
            table_path(shifted_dir, "predict_requests"),
            ONE_FILE_PER_TRIGGER,
        )
        query.awaitTermination()
        return loop.report()

    def write_batch(file_stem, record_ids, timestamps):
        rows = run_duckdb_query(
            shifted_dir, f"FROM {RECORDS} WHERE complete LIMIT {len(record_ids)}"
        ).select(feed_columns)
        rows = rows.set_column(0, "record_id", pa.array(record_ids)).set_column(
            2, "published_at", pa.array(timestamps)
        )
        pq.write_table(rows, f"{landing_dir}/{file_stem}.parquet")

    workspace.registry.adopt(read_table(spark, shifted_dir, "model_versions"))
    landing_dir = write_shuffled_batches(
        shifted_dir, "subscriber_feed", tmp_path / "in"
    )
    feed_columns = read_table(spark, shifted_dir, "subscriber_feed").columns
    write_batch("future", [-1, -2], [datetime(2130, 1, 1), datetime(2131, 1, 1)])
    report_df = run_loop()
    assert_same_rows(report_df.filter("year(week_start) < 2100"), loop_report)
    assert [
        (row.decision, row.n_stored)
        for row in report_df.filter("year(week_start) > 2100").collect()
    ] == [("open", 1)] * 2
    for row in report_df.filter("decision = 'retrain'").collect():
        manifest = read_manifest(
            spark, workspace.registry.folder("churn_log_reg", row.new_version)
        )
        assert row.auc is not None and row.pr is not None and manifest["input_example"]
    assert (
        get_top_finished_runs(workspace.runs.reports(), 99).count()
        == report_df.filter("decision = 'retrain'").count()
    )

    write_batch(
        "late",
        [-3, -4, -5],
        [datetime(2025, 3, 4), datetime(2025, 3, 5), datetime(2025, 6, 3)],
    )
    weeks = {row.week_start: row for row in run_loop().collect()}
    assert (
        weeks[date(2025, 3, 3)].n_late,
        weeks[date(2025, 6, 2)].n_stored,
        weeks[date(2025, 6, 2)].n_records,
    ) == (2, 1, 3)


def test_retraining_loop_closes_weeks_while_feed_is_idle(
    spark, awkward_dir, workspace, tmp_path
):
    def get_decisions():
        return {week.decision for week in loop.report().collect()} - {None}

    workspace.registry.adopt(read_table(spark, awkward_dir, "model_versions"))
    customers_df = read_table(spark, awkward_dir, "subscribers")
    loop = RetrainingLoop(
        workspace,
        f"{tmp_path}/out",
        customers_df,
        threshold=1e9,
        clock=lambda: datetime(2000, 1, 1),
    )
    input_paths = [
        table_path(awkward_dir, name)
        for name in ("subscriber_feed", "predict_requests")
    ]
    queries = loop.start(*input_paths, Pace(every="1 second"))
    try:
        queries[0].processAllAvailable()
        assert get_decisions() == {"open"}
        loop.clock = lambda: datetime(2030, 1, 1)
        deadline = monotonic() + 120
        while "open" in get_decisions() and monotonic() < deadline:
            queries[-1].awaitTermination(2)
        assert get_decisions() == {"stop"}
    finally:
        for query in queries:
            query.stop()
