"""Tests that range-partitioned ranks and running sums match standard window functions."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ebbwatch.operators.ordering import (
    with_row_numbers,
    with_running_sums,
    top_k_per_group,
    with_previous,
)
from ebbwatch.runtime import create_local_df


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(1)
    keys = ["hot"] * 12 + [None] * 6 + ["a", "z"]
    records = [
        dict(
            id=i,
            key=rng.choice(keys),
            x=rng.randrange(5),
            y=rng.choice([None, None, i]),
        )
        for i in range(600)
    ]
    return create_local_df(
        spark, records, "id int, key string, x int, y int"
    ).repartition(3)


def same(left_df, right_df):
    return {row.id: tuple(row) for row in left_df.collect()} == {
        row.id: tuple(row) for row in right_df.collect()
    }


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_sums(rows, keys):
    order_by = [F.desc("x"), "id"]
    window = Window.partitionBy(*keys)
    expected_df = rows.select(
        "*", F.sum("x").over(window.orderBy(*order_by)), F.sum("x").over(window)
    )
    assert same(with_running_sums(rows, keys, order_by, ["x"]), expected_df)


def test_previous_value_skips_nulls_across_partitions(rows):
    window = (
        Window.partitionBy("key")
        .orderBy("x", "id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sparse_col = F.when(F.col("x") == 0, F.col("y"))
    assert same(
        with_previous(rows, ["key"], ["x", "id"], sparse_col),
        rows.select("*", F.last(sparse_col, True).over(window)),
    )


def test_row_numbering_splits_hot_key_across_partitions(rows):
    numbered_rows = (
        with_row_numbers(rows, ["key"], ["id"])
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    hot_key_rows = [row for row in numbered_rows if row.key == "hot"]
    assert sorted(row.ordinal for row in hot_key_rows) == list(
        range(1, len(hot_key_rows) + 1)
    )
    assert len({row.task for row in hot_key_rows}) >= 3


def test_top_k_applies_limit_before_shuffle(rows, capsys):
    top_k_per_group(rows, ["key"], ["id"], 2).explain()
    limit_nodes = [
        line
        for line in capsys.readouterr().out.splitlines()
        if "WindowGroupLimit" in line
    ]
    assert "Partial" in limit_nodes[-1]


@pytest.mark.parametrize("k", [3, 5000])
def test_top_k_with_small_and_large_limits(rows, k):
    ranked_df = rows.withColumn(
        "place", F.row_number().over(Window.partitionBy("key").orderBy("x", "id"))
    )
    assert same(
        top_k_per_group(rows, ["key"], ["x", "id"], k),
        ranked_df.filter(F.col("place") <= k),
    )


def test_single_partition_skips_offset_join(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", True)
    numbered_df = with_row_numbers(session.range(5), [], [F.desc("id")])
    assert sorted(numbered_df.collect()) == [(i, 5 - i, 5) for i in range(5)]
    numbered_df.explain()
    assert "Join" not in capsys.readouterr().out


def test_empty_input(rows):
    assert with_row_numbers(rows.filter("id < 0"), [], ["id"]).collect() == []
