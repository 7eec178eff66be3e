"""Tests that compare next-label lookups on a synthetic feed with a brute-force reference."""

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from ebbwatch.operators import outcomes
from ebbwatch.operators.ordering import with_previous
from ebbwatch.operators.outcomes import with_next_label
from ebbwatch.runtime import create_local_df

COLUMNS = ("record_id", "customer_id", "changed_at", "churn")
SCHEMA = "record_id bigint, customer_id string, changed_at timestamp_ntz, churn string"
START = datetime(2025, 3, 3)


@pytest.fixture(scope="module")
def records():
    rng = random.Random(3)
    customer_ids = (
        ["reseller"] * 300
        + [None] * 100
        + ["", "c0 ", *(f"c{n}" for n in range(60))] * 6
    )
    base_records = [
        (
            n,
            customer_id,
            START + timedelta(hours=rng.randrange(5)),
            rng.choice(["Yes", "No", "No", "yes", None]),
        )
        for n, customer_id in enumerate(customer_ids)
    ]
    duplicate_id_records = [
        (-1, "c1", START, None),
        (-1, "c1", START + timedelta(hours=9), "No"),
    ]
    return [
        *base_records,
        *base_records[::7],
        *duplicate_id_records,
        *[(-2, "stuck", START, "No")] * 200,
    ]


def make_next_label_df(spark, records):
    feed_df = create_local_df(
        spark, [dict(zip(COLUMNS, record)) for record in records], SCHEMA
    )
    return with_next_label(feed_df, ~F.col("churn").eqNullSafe("Yes"))


def find_expected_next_label(records, customer_id, changed_at):
    candidates = [
        row
        for row in records
        if row[1] == customer_id and row[2] > changed_at and row[3] in ("Yes", "No")
    ]
    next_record = min(candidates, key=lambda row: (row[2], -row[0]), default=None)
    return next_record and (
        next_record[0],
        next_record[3],
        (next_record[2] - changed_at).total_seconds(),
    )


@pytest.mark.parametrize(
    "busy_share",
    [0, outcomes.BUSY_SHARE, 100],
    ids=["all busy", "some busy", "none busy"],
)
def test_next_labels_are_independent_of_hot_key_threshold(
    spark, records, monkeypatch, busy_share
):
    monkeypatch.setattr(outcomes, "BUSY_SHARE", busy_share)
    monkeypatch.setattr(outcomes, "MIN_RECORDS_PER_TASK", 100)
    expected = [
        (*row, find_expected_next_label(records, *row[1:3]))
        for row in set(records)
        if row[3] != "Yes"
    ]
    assert Counter(make_next_label_df(spark, records).collect()) == Counter(expected)


def test_only_hot_keys_are_range_partitioned(spark, records, monkeypatch):
    captured_dfs = []
    monkeypatch.setattr(outcomes, "MIN_RECORDS_PER_TASK", 100)
    monkeypatch.setattr(
        outcomes,
        "with_previous",
        lambda *args: captured_dfs.append(args[0]) or with_previous(*args),
    )
    rows = (
        make_next_label_df(spark, records)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert {row.customer_id for row in captured_dfs[0].collect()} == {
        "reseller",
        "stuck",
        None,
    }
    assert len({row.task for row in rows if row.customer_id == "reseller"}) >= 3


def test_non_hot_keys_are_shuffled_once(spark, records, capsys):
    make_next_label_df(
        spark, [row for row in records if row[1] in ("c1", "c2")]
    ).explain()
    plan = capsys.readouterr().out
    assert (
        plan.partition("HashAggregate")[2].partition("Scan")[0].count("Exchange") == 1
    )
    assert "Exchange" not in plan.partition("HashAggregate")[0]


def test_empty_input(spark):
    assert make_next_label_df(spark, []).collect() == []
