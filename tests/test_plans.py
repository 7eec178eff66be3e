"""Tests for physical plan properties that jobs need in order to scale on a large cluster."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from ebbwatch.customers import CUSTOMER_SPEC
from ebbwatch.operators import model_sets
from ebbwatch.plans.scoring import DailyScores
from ebbwatch.queries import catalogue
from ebbwatch.queries.inputs import load_served_model
from ebbwatch.sources.partitioned_table import PartitionedTable
from ebbwatch.sources.tables import read_table

# The JVM interprets methods above this size instead of JIT-compiling them, which is about ten times slower.
JIT_LIMIT_BYTES = 8000


@pytest.fixture
def explain(capsys):
    def get_plan(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return get_plan


@pytest.fixture
def executed(spark, monkeypatch):
    """Capture every DataFrame that is checkpointed or collected after fixture setup."""
    captured_dfs, df_class = [], type(spark.range(0))

    def make_spy(action):
        def wrapper(df):
            captured_dfs.append(df)
            return action(df)

        return wrapper

    for name in ("checkpoint", "collect"):
        monkeypatch.setattr(df_class, name, make_spy(getattr(df_class, name)))
    return captured_dfs


def parse_exchanges(plan):
    """Return the input columns and partitioning of each shuffle in a formatted plan."""
    matches = re.findall(
        r"\) Exchange\nInput \[\d+\]: \[(.*)\]\nArguments: (.*)",
        re.sub(r"#\d+L?", "", plan),
    )
    return [(columns.split(", "), partitioning) for columns, partitioning in matches]


@pytest.mark.parametrize(
    "name",
    [
        "csv_ingest",
        "request_parse",
        "holdout_churn_ranking",
        "batch_predict",
        "top_risk_by_area",
        "rollback_impact",
        "churn_reasons",
        "roc_pr_curve",
        "version_leaderboard",
        "daily_performance",
        "feed_drift_check",
        "score_drift",
        "model_status",
    ],
)
def test_plans_fit_jit_limit_without_python_udfs_cross_joins_or_global_windows(
    spark, small_dir, executed, explain, name
):
    catalogue()[name](spark, small_dir).collect()
    for df in executed:
        plan = explain(df)
        assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)
        assert not re.search(r"windowspecdefinition\(\S+ (ASC|DESC)", plan)
        method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", explain(df, "codegen"))
        assert max(map(int, method_sizes), default=0) <= JIT_LIMIT_BYTES


def test_drift_report_prunes_unused_columns(spark, small_dir, explain):
    [columns] = re.findall(
        r"ReadSchema: struct<(.*)>",
        explain(catalogue()["tenure_band_drift"](spark, small_dir)),
    )
    assert columns == "record_id:bigint,changed_at:timestamp_ntz,tenure:int"


def test_scoring_customers_does_not_shuffle(spark, small_dir, explain):
    scored_df = load_served_model(spark, small_dir).score_customers(
        read_table(spark, small_dir, "subscribers")
    )
    assert "Exchange" not in explain(scored_df)


def test_backfill_pushes_down_date_filter(
    spark, small_dir, tmp_path, explain, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        PartitionedTable, "append", lambda table, df: plans.append(explain(df))
    )
    feed_df = read_table(spark, small_dir, "subscriber_feed")
    day = date(2025, 3, 5)
    DailyScores(spark, str(tmp_path)).load(
        load_served_model(spark, small_dir), feed_df, day, day
    )
    assert "GreaterThanOrEqual(published_at,2025-03-05T00:00)" in plans[0]


def test_leaderboard_scans_customers_once_and_shuffles_scores_once(
    spark, small_dir, executed, explain
):
    leaderboard_df = catalogue()["version_leaderboard"](spark, small_dir)
    assert (
        sum(
            explain(df, "simple").split("Initial Plan")[0].count("subscribers.parquet")
            for df in executed
        )
        == 1
    )
    # The other exchanges follow an aggregate, so they shuffle only counts.
    stages = explain(leaderboard_df, "simple").split("Exchange ")[1:]
    assert (
        len(
            [
                stage
                for stage in stages
                if "Scan ExistingRDD" in stage
                and "partial_" not in stage.split("Scan")[0]
            ]
        )
        == 1
    )
    assert not [stage for stage in stages if stage.startswith("rangepartitioning")]


def test_leaderboard_limits_scores_per_task(spark, small_dir, executed, monkeypatch):
    monkeypatch.setattr(model_sets, "SCORES_PER_TASK", 400)
    catalogue()["version_leaderboard"](spark, small_dir)
    [scores_df] = [
        df for df in executed if df.columns == ["version", "margin", "positive"]
    ]
    partition_sizes = [
        size for _, size in scores_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 500 < sum(partition_sizes) / 10


def test_leaderboard_shuffles_no_raw_attributes_and_one_count_per_score(
    spark, small_dir, executed, explain, monkeypatch
):
    monkeypatch.setattr(model_sets, "SCORES_PER_TASK", 400)
    leaderboard_df = catalogue()["version_leaderboard"](spark, small_dir)
    shuffles = [
        shuffle
        for df in [*executed, leaderboard_df]
        for shuffle in parse_exchanges(explain(df))
    ]
    round_robin_columns = {
        name
        for columns, scheme in shuffles
        if scheme.startswith("RoundRobin")
        for name in columns
    }
    assert "positive" in round_robin_columns and round_robin_columns.isdisjoint(
        CUSTOMER_SPEC.attributes
    )
    [score_columns] = [
        columns
        for columns, scheme in shuffles
        if "margin" in columns and "REPARTITION_BY_NUM" in scheme
    ]
    assert score_columns == ["margin", "signed", "cell", "version"]


def test_category_drift_scans_once_and_shuffles_only_codes_per_record(
    spark, small_dir, executed, explain
):
    catalogue()["category_drift"](spark, small_dir)
    plans = "".join(explain(df, "simple").split("Initial Plan")[0] for df in executed)
    assert (
        plans.count("subscribers.parquet")
        == plans.count("subscriber_feed.parquet")
        == 1
    )
    shuffled_columns = [
        columns for df in executed for columns, _ in parse_exchanges(explain(df))
    ]
    assert {
        tuple(columns) for columns in shuffled_columns if "record_id" in columns
    } == {("record_id", "codes")}
