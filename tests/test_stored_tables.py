"""Tests for in-place table updates and reading files across input splits."""

import gzip
import random
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ebbwatch.runtime import create_local_df, new_scratch_path
from ebbwatch.sources import files
from ebbwatch.sources.csv_files import read_csv, read_lines
from ebbwatch.sources.keyed_table import KeyedTable, SummaryTable
from ebbwatch.sources.partitioned_table import PartitionedTable

KEY_VALUE_SCHEMA = "key string, value int"


def pairs(spark, mapping):
    return create_local_df(
        spark,
        [{"key": key, "value": value} for key, value in mapping.items()],
        KEY_VALUE_SCHEMA,
    )


def collect_as_dict(rows):
    collected = rows.collect()
    assert len(collected) == len(dict(collected))
    return dict(collected)


def test_keyed_table_matches_reference_dict_across_compactions(spark, tmp_path):
    rng = random.Random(10)
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    expected = {}
    assert collect_as_dict(table.read()) == {}
    for step in range(10):
        if step % 3 == 2:
            changes = {f"new {step}": step}
            table.append(pairs(spark, changes))
        else:
            deleted_key, *upserted_keys = rng.sample(
                [None, "", "a", "b", "new 2" if step > 2 else "c"], 3
            )
            changes = dict.fromkeys(upserted_keys, step)
            expected.pop(deleted_key, None)
            table.upsert(pairs(spark, changes), cleared=pairs(spark, {deleted_key: 0}))
        expected |= changes
        assert collect_as_dict(table.read()) == expected
    assert len(table.folders()) < 4
    assert len(table.superseded()) + len(table.folders()) == len(
        list(tmp_path.iterdir())
    )


def summed(rows):
    return rows.groupBy("key").agg(F.sum("value").cast("int").alias("value"))


@pytest.mark.parametrize("kind", ["replaced", "summed"])
def test_small_batches_do_not_scan_or_rewrite_large_table(
    spark, tmp_path, monkeypatch, kind
):
    table_args = spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"]
    table = (
        KeyedTable(*table_args)
        if kind == "replaced"
        else SummaryTable(*table_args, summed)
    )
    large_df = spark.range(20_000).selectExpr(
        "if(id < 9, string(id), md5(string(id))) AS key", "100 AS value"
    )
    table.replace(large_df)
    scanned_kinds = set()
    original_scan = table._scan
    expected = collect_as_dict(large_df)
    monkeypatch.setattr(
        table,
        "_scan",
        lambda layer: scanned_kinds.add(layer.kind) or original_scan(layer),
    )
    for step in range(20):
        key = str(step % 3) if step % 4 else None
        if kind == "replaced":
            table.upsert(
                pairs(spark, {key: step}),
                cleared=pairs(spark, {"8": 0}) if step == 1 else None,
            )
            expected.pop("8", None)
        else:
            table.add(pairs(spark, {key: step}))
        expected[key] = step + (expected.get(key, 0) if kind == "summed" else 0)
    assert (
        "snapshot" not in scanned_kinds
        and len(list(tmp_path.glob("*snapshot"))) == 1
        and len(table.folders()) < 6
    )
    assert collect_as_dict(table.read()) == expected


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    table.upsert(pairs(spark, {"a": 1}))
    with pytest.raises(Exception, match="stopped"):
        table.upsert(
            spark.range(9).selectExpr(
                "'a' AS key", "int(if(id < 8, id, raise_error('stopped'))) AS value"
            )
        )
    assert collect_as_dict(table.read()) == {"a": 1}
    table.upsert(pairs(spark, {"b": 2}))
    assert collect_as_dict(table.read()) == {"a": 1, "b": 2}


def test_upsert_skips_replayed_batch_and_detects_lost_checkpoint(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    for batch_id, value in ((0, 1), (1, 2), (1, 3)):
        table.upsert(pairs(spark, {"a": value}), batch_id=batch_id)
    assert collect_as_dict(table.read()) == {"a": 2}
    with pytest.raises(RuntimeError, match="ahead of its stream"):
        table.upsert(pairs(spark, {"a": 4}), batch_id=0)


def test_partitioned_table_skips_existing_keys_and_prunes_partitions(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), "id bigint, day date", "day", ["id"])
    df = spark.range(40).selectExpr("id", "date'2025-03-01' + int(id div 10) AS day")
    for predicate in ("id < 0", "id < 25", "id >= 15", "true"):
        table.append_missing(df.filter(predicate))
    assert sorted(spark.read.parquet(str(tmp_path)).collect()) == sorted(df.collect())
    assert {
        Path(file).parent.name for file in table.read([date(2025, 3, 2)]).inputFiles()
    } == {"day=2025-03-02"}


def test_lines_are_numbered_across_splits(spark, tmp_path):
    lines = [f"line {line_no}" if line_no % 50 else "" for line_no in range(1, 3000)]
    (tmp_path / "7.csv").write_text("\r\n".join(lines))
    (tmp_path / "march export.csv.gz").write_bytes(gzip.compress(b"a\nb\n"))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 4000)
    rows = (
        read_lines(session, str(tmp_path))
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert sorted(row[1:3] for row in rows if row.file_id == 7) == list(
        enumerate(lines, 1)
    )
    assert sorted(row[1:3] for row in rows if row.file_id != 7) == [(1, "a"), (2, "b")]
    assert len({row.task for row in rows}) > 5


def test_read_lines_rejects_duplicate_file_ids(spark, tmp_path):
    for name in ("7.csv", "07.csv"):
        (tmp_path / name).write_text("a\n")
    with pytest.raises(Exception, match="two files claim the id 7"):
        read_lines(spark, str(tmp_path))


def test_list_child_names_preserves_special_characters(spark, tmp_path):
    names = ["a,b", "c, d", "e%20f", "{g}"]
    for name in names:
        (tmp_path / name).mkdir()
    assert files.list_child_names(spark, str(tmp_path)) == names
    assert (
        files.list_child_names(spark, f"{tmp_path}/a,b")
        == files.list_child_names(spark, f"{tmp_path}/absent")
        == []
    )


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = new_scratch_path(spark, "trial")
    second_path = new_scratch_path(spark, "trial")
    assert first_path != second_path
    assert first_path.startswith(spark.sparkContext.getCheckpointDir())
    assert spark.conf.get("spark.checkpoint.dir", "") in first_path


def test_append_does_not_commit_task_files_from_killed_job(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), "id bigint, day date", "day", ["id"])
    df = spark.range(10).selectExpr("id", "date'2025-03-01' AS day")
    df.write.partitionBy("day").parquet(
        f"{tmp_path}/_temporary/0/task_202503010000_0001_m_000000"
    )
    table.append_missing(df)
    assert table.read().count() == 10


def test_csv_columns_default_to_string_unless_in_schema(spark, tmp_path):
    (tmp_path / "a.csv").write_text("customerID,Tier,tenure\n007,01,3\n008,02,x\n")
    assert list(map(tuple, read_csv(spark, str(tmp_path), "tenure int").collect())) == [
        ("007", "01", 3),
        ("008", "02", None),
    ]
