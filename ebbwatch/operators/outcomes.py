"""Match each prediction to the customer's next observed outcome."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ebbwatch.customers import CUSTOMER_SPEC
from ebbwatch.functions.times import to_ticks
from ebbwatch.operators.cleaning import is_labelled
from ebbwatch.operators.ordering import with_previous
from ebbwatch.operators.reshaping import deduplicate_by_key
from ebbwatch.runtime import materialize

# A customer is a hot key if it has more than this fraction of an average task's records, estimated from a sample.
BUSY_SHARE = 0.25
SAMPLES_PER_TASK = 200
MIN_RECORDS_PER_TASK = 10_000

_ORDER = ["age", "is_outcome", "record_id"]


def _n_tasks(spark: SparkSession, n_records: int) -> int:
    """Return up to twice the shuffle partition count, as tasks buffer records for both deduplication and sorting."""
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(2 * n_partitions, 1 + n_records // MIN_RECORDS_PER_TASK)


def _is_hot_key(records: DataFrame, n_records: int, n_tasks: int) -> Column:
    """Return a non-null flag for hot customer keys. There are at most about four per task, regardless of input size."""
    customer_hash = F.xxhash64(CUSTOMER_SPEC.identifier)
    sampled = records.sample(
        min(1.0, SAMPLES_PER_TASK * n_tasks / max(n_records, 1)), seed=0
    )
    hot_keys = (
        sampled.groupBy(customer_hash)
        .count()
        .filter(F.col("count") > BUSY_SHARE * SAMPLES_PER_TASK)
    )
    return customer_hash.isin([key_hash for key_hash, _ in hot_keys.collect()])


def _build_events(records: DataFrame, needs_outcome: Column) -> DataFrame:
    """Deduplicate records, then emit one event if a record needs an outcome and one if it is labelled."""
    deduped = deduplicate_by_key(
        records, "record_id", *[name for name in records.columns if name != "record_id"]
    )
    flags = F.array_compact(
        F.array(F.when(needs_outcome, False), F.when(is_labelled(), True))
    )
    return deduped.select(
        "*",
        (-to_ticks(F.col("changed_at"))).alias("age"),
        F.explode(flags).alias("is_outcome"),
    )


def with_next_label(records: DataFrame, needs_outcome: Column) -> DataFrame:
    """Return deduplicated feed records matching ``needs_outcome``, each with its ``outcome`` (null if none yet).

    The outcome holds the ``record_id``, label and ``wait_seconds`` of the customer's earliest labelled record with a
    strictly later ``changed_at``, breaking ties by highest ID. Records are sorted newest first, avoiding a self-join.
    One shuffle by customer covers both deduplication and sorting. Hot keys are range-partitioned instead, so even a
    customer with a third of the records does not cause skew.
    """
    materialized = materialize(records)
    n_records = materialized.count()
    n_tasks = _n_tasks(materialized.sparkSession, n_records)
    is_hot = _is_hot_key(materialized, n_records, n_tasks)
    regular_df = _build_events(
        materialized.filter(~is_hot).repartition(n_tasks, CUSTOMER_SPEC.identifier),
        needs_outcome,
    )
    hot_df = _build_events(materialized.filter(is_hot), needs_outcome)

    is_outcome = F.col("is_outcome")
    outcome = F.when(is_outcome, F.struct("record_id", CUSTOMER_SPEC.label, "age"))
    window = (
        Window.partitionBy(CUSTOMER_SPEC.identifier)
        .orderBy(*_ORDER)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    matched = regular_df.withColumn(
        "previous", F.last(outcome, ignorenulls=True).over(window)
    ).unionByName(with_previous(hot_df, [CUSTOMER_SPEC.identifier], _ORDER, outcome))
    result = (
        F.col("previous")
        .withField("wait_seconds", F.expr("(age - previous.age) div 1000000"))
        .dropFields("age")
    )
    return matched.filter(~is_outcome).select(*records.columns, result.alias("outcome"))
