"""Parallel training of one logistic regression model per group.

MLlib fits one model per job, and ``applyInPandas`` alone would send the largest group to a single task. Instead,
rows are packed into numeric blocks within their partitions and each group's size is measured. Groups within the
size limit are each fitted in a single task. Larger groups run distributed Newton iterations together: each pass
joins the weights to the blocks and shuffles back only the partial losses, gradients and Hessians per task and group.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.operators import newton
from ebbwatch.operators.joins import Lookup
from ebbwatch.operators.models import Classifier
from ebbwatch.operators.newton import (
    NewtonState,
    LossStats,
    compute_block_stats,
    dumps,
    loads,
)
from ebbwatch.runtime import materialize

# Pickle the task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(newton)

MAX_TASK_BYTES = 32 * 2**20

# Memory limits for a Python worker during a pass: one batch of blocks, and the buffered partial sums per group.
MAX_BATCH_BYTES = 4 * 2**20
MAX_HELD_SUMS_BYTES = 32 * 2**20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_FIT_FIELDS = "intercept double, coefficients array<double>, log_loss double, done boolean, search binary"


def _state_to_batch(key: pa.Scalar, search: NewtonState) -> pa.RecordBatch:
    model_fields = {
        "intercept": [search.best[0]],
        "coefficients": [search.best[1:]],
        "log_loss": [search.loss],
    }
    return pa.record_batch(
        {
            "key": pa.array([key]),
            **model_fields,
            "done": [search.done],
            "search": [dumps(search)],
        }
    )


def _iter_records(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.Scalar, ...]]:
    for batch in batches:
        yield from zip(*batch.columns)


def _sum_partials(partials: Iterable[Sequence[LossStats]]) -> Sequence[LossStats]:
    return reduce(lambda acc, pair: (acc[0] + pair[0], acc[1] + pair[1]), partials)


def _pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        features = batch["features"].flatten().to_numpy().reshape(len(batch), -1)
        rows = np.column_stack((batch["sign"].to_numpy(), features))
        group_offsets = np.flatnonzero(
            np.diff(batch["key"].dictionary_encode().indices.to_numpy(), prepend=-1)
        )
        blocks = [part.tobytes() for part in np.split(rows, group_offsets[1:])]
        yield pa.record_batch(
            {"key": batch["key"].take(group_offsets), "block": blocks}
        )


def _fit_group(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
    block, [state] = b"".join(group["block"].to_pylist()), loads(
        NewtonState, group["search"][0].as_py()
    )
    while not state.done:
        state = state.advance(*compute_block_stats(block, state))
    return pa.Table.from_batches([_state_to_batch(key[0], state)])


def _sum_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate blocks, in any order, into partial sums per key. Flush early if the buffer exceeds its size limit."""
    buffer: dict[pa.Scalar, tuple[bytes, Sequence[LossStats]]] = {}

    def flush() -> Iterator[pa.RecordBatch]:
        for key, (serialized_state, sums) in buffer.items():
            yield pa.record_batch(
                {
                    "key": pa.array([key]),
                    "search": [serialized_state],
                    "sums": [dumps(*sums)],
                }
            )
        buffer.clear()

    for key, serialized_state, block in _iter_records(batches):
        [state] = loads(NewtonState, serialized_state.as_py())
        sums = compute_block_stats(block.as_py(), state)
        # An Arrow scalar can keep its whole batch in memory, so buffer only copies.
        key = pa.array([key])[0]
        if key in buffer:
            sums = _sum_partials([buffer[key][1], sums])
        elif (
            len(buffer) * sum(stats.hessian.nbytes for stats in sums)
            > MAX_HELD_SUMS_BYTES
        ):
            yield from flush()
        buffer[key] = serialized_state.as_py(), sums
    yield from flush()


def _newton_step(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    records = _iter_records(batches)
    first = next(records)
    [state] = loads(NewtonState, first[1].as_py())
    yield _state_to_batch(
        key[0],
        state.advance(
            *_sum_partials(
                loads(LossStats, record[2].as_py())
                for record in chain([first], records)
            )
        ),
    )


@contextmanager
def _limit_arrow_batch_size(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the Arrow batch size. Spark defaults to 10,000 rows or 64 MB, and each row is a whole block."""
    previous_limit = spark.conf.get(_BATCH_BYTES_SETTING, None)
    spark.conf.set(_BATCH_BYTES_SETTING, MAX_BATCH_BYTES)
    try:
        yield
    finally:
        if previous_limit is None:
            spark.conf.unset(_BATCH_BYTES_SETTING)
        else:
            spark.conf.set(_BATCH_BYTES_SETTING, previous_limit)


def pack_blocks(rows: DataFrame, key: str) -> DataFrame:
    """Pack rows with a non-null ``key``, ``features`` and ``positive`` into (key, block) rows without a shuffle."""
    signed = rows.select(
        F.col(key).alias("key"), F.expr("if(positive, 1D, -1D) AS sign"), "features"
    )
    return signed.sortWithinPartitions("key").mapInArrow(
        _pack_batches, f"key {signed.dtypes[0][1]}, block binary"
    )


def fit_blocks(
    blocks: DataFrame,
    start: Classifier,
    penalty_roots: Mapping[object, Sequence[float]] | None = None,
) -> DataFrame:
    """Fit materialized blocks to convergence. Return ``intercept``, ``coefficients`` and mean ``log_loss`` per ``key``.

    A block may be listed under several keys, so overlapping training sets are stored once. Keys in
    ``penalty_roots`` add the L2 penalty ``sum((root * coefficient) ** 2) / 2`` to their loss.
    """
    key_field = f"key {dict(blocks.dtypes)['key']}"
    weights = np.array([start.intercept, *start.coefficients])
    initial_state = F.lit(dumps(NewtonState.starting(weights, np.zeros(start.width))))
    for key, roots in (penalty_roots or {}).items():
        initial_state = F.when(
            F.col("key") == key, dumps(NewtonState.starting(weights, np.array(roots)))
        ).otherwise(initial_state)

    group_sizes = materialize(
        blocks.groupBy("key").agg(
            (F.sum(F.length("block")) <= MAX_TASK_BYTES).alias("small")
        )
    )
    small_groups = (
        Lookup(group_sizes.where("small"), ["key"])
        .join(blocks)
        .withColumn("search", initial_state)
    )
    # Fitting is compute-heavy relative to its input size, so AQE must not coalesce these partitions.
    small_groups = small_groups.repartition(
        int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions")), "key"
    )
    models = small_groups.groupBy("key").applyInArrow(
        _fit_group, f"{key_field}, {_FIT_FIELDS}"
    )

    active_states = Lookup(
        group_sizes.where("NOT small").select("key", initial_state.alias("search")),
        ["key"],
    )
    while not active_states.is_empty:
        blocks_with_state = active_states.join(blocks).select("key", "search", "block")
        partial_sums = blocks_with_state.mapInArrow(
            _sum_blocks, f"{key_field}, search binary, sums binary"
        )
        with _limit_arrow_batch_size(blocks.sparkSession):
            updated_states = materialize(
                partial_sums.groupBy("key").applyInArrow(
                    _newton_step, f"{key_field}, {_FIT_FIELDS}"
                )
            )
        models = models.unionByName(updated_states.where("done"))
        active_states = Lookup(
            updated_states.where("NOT done").select("key", "search"), ["key"]
        )
    return models.drop("done", "search")


def fit_by_group(rows: DataFrame, key: str, width: int) -> DataFrame:
    """Pack rows into blocks and fit one model per ``key`` with ``fit_blocks``, starting from zero weights."""
    return fit_blocks(
        materialize(pack_blocks(rows, key)), Classifier.zero(width)
    ).withColumnRenamed("key", key)
