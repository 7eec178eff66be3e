from pathlib import Path

import numpy as np

from ebbwatch.llm.tasks import materialize_and_clean_shuffle, sum_batches


def list_shuffle_files(spark):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().getLocalDiskDirs()
    )
    return {
        path
        for local_dir in local_dirs
        for path in Path(local_dir).rglob("shuffle_*.data")
    }


def test_materialize_removes_shuffle_files_and_keeps_result_readable(spark):
    files_before = list_shuffle_files(spark)
    counts_df = spark.range(1000).selectExpr("id % 7 AS key").groupBy("key").count()
    materialized_df = materialize_and_clean_shuffle(counts_df)
    assert list_shuffle_files(spark) <= files_before
    assert sum(row["count"] for row in materialized_df.collect()) == 1000


def test_sum_batches_handles_many_partitions_and_empty_input(spark):
    def count_by_remainder(batch):
        return np.bincount(batch["id"].to_numpy() % 3, minlength=3)

    assert sum_batches(
        spark.range(0, 10, 1, 20), count_by_remainder, (3,)
    ).tolist() == [4, 3, 3]
    assert sum_batches(spark.range(0), count_by_remainder, (3,)).tolist() == [0, 0, 0]
