"""Tests that size-aware joins return the same rows above and below the broadcast threshold."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ebbwatch.operators import joins
from ebbwatch.operators.intervals import MAX_TICK, max_over_covering_intervals
from ebbwatch.operators.joins import as_of_join, lookup_join
from ebbwatch.runtime import create_local_df


@pytest.fixture(params=["broadcast", "shuffled"])
def either_way(request, monkeypatch):
    if request.param == "shuffled":
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    return request.param


def test_lookup_join(spark, either_way, capsys):
    df = spark.range(0, 400, 1, 16).selectExpr(
        "id", "if(id % 2 = 0, 0, nullif(id % 9, 8)) AS key"
    )
    joined_df = lookup_join(
        df, spark.range(5).selectExpr("id AS key", "id * 10 AS value"), ["key"], "left"
    )
    result = joined_df.collect()
    assert sorted(row.id for row in result) == list(range(400))
    assert all(
        row.value == (row.key * 10 if row.key in range(5) else None) for row in result
    )
    joined_df.explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == (
        either_way == "broadcast"
    )


def test_lookup_join_distributes_duplicate_rows_across_partitions(
    spark, nothing_is_small
):
    duplicates_df = spark.range(0, 3200, 1, 32).select(
        F.lit(0).cast("bigint").alias("key")
    )
    joined_df = lookup_join(
        duplicates_df, spark.range(5).selectExpr("id AS key", "id AS value"), ["key"]
    )
    partition_sizes = Counter(
        partition_id
        for (partition_id,) in joined_df.select(F.spark_partition_id()).collect()
    )
    assert partition_sizes.total() == 3200 and max(partition_sizes.values()) < 1600


def test_as_of_join(spark, either_way):
    rng = random.Random(2)
    changes = {
        (key, since): rng.choice([None, since])
        for key in (1, 2)
        for since in rng.sample(range(5, 40), 8)
    }
    rows = [
        {"id": i, "key": rng.choice([1, 1, 2, 3]), "at": rng.randrange(45)}
        for i in range(300)
    ]
    history_rows = [
        {"key": key, "since": since, "value": value}
        for (key, since), value in changes.items()
    ]
    history_df = create_local_df(spark, history_rows, "key int, since int, value int")
    joined_df = as_of_join(
        create_local_df(spark, rows, "id int, key int, at int"), "at", history_df, "key"
    )

    def get_expected_value(row):
        return changes.get(
            max(
                (c for c in changes if c[0] == row["key"] and c[1] <= row["at"]),
                default=None,
            )
        )

    assert [row.value for row in sorted(joined_df.collect())] == [
        get_expected_value(row) for row in rows
    ]


def test_max_over_covering_intervals(spark, either_way):
    rng = random.Random(3)
    ticks = [0, 1, *(2**55 + offset for offset in range(-40, 40))]
    intervals = [
        dict(
            key="a",
            start=t,
            end=t + rng.choice([0, 1, 2, 7, 16]),
            value=rng.randrange(99),
        )
        for t in ticks[::3]
    ]
    intervals.append({"key": "b", "start": 1, "end": MAX_TICK, "value": 7})
    points_df = create_local_df(
        spark,
        [{"key": key, "tick": t} for key in "abc" for t in ticks],
        "key string, tick bigint",
    )
    intervals_df = create_local_df(
        spark, intervals, "key string, start bigint, end bigint, value int"
    )
    rows = max_over_covering_intervals(
        points_df, intervals_df, "key", "value"
    ).collect()
    assert len(rows) == 3 * len(ticks)
    for key, tick, value in rows:
        covering_values = [
            iv["value"]
            for iv in intervals
            if iv["key"] == key and iv["start"] <= tick < iv["end"]
        ]
        assert value == max(covering_values, default=None)
