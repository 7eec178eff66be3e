"""Maximum value over the intervals that cover a point in time, computed without a range join.

The time axis is recursively halved, as in a segment tree. An interval is covered by its first and last complete
block at each level, and a point falls in one block per level, so an equi-join on the block finds every interval
that covers it. The cost is linear in the number of intervals plus points, regardless of how much intervals overlap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.operators.joins import lookup_join

_TOP_LEVEL = 59
MAX_TICK = 2**_TOP_LEVEL


def max_over_covering_intervals(
    points: DataFrame, intervals: DataFrame, key: str, value_col: str
) -> DataFrame:
    """For each distinct point, add the max ``value_col`` of its key's intervals with ``start <= tick < end``.

    The value is null if no interval covers the point.
    """
    levels = F.explode(F.sequence(F.lit(0), F.lit(_TOP_LEVEL)))
    interval_blocks = (
        intervals.withColumn("level", levels)
        .selectExpr(
            "*",
            "shiftright(start - 1, level) + 1 AS low",
            "shiftright(end, level) - 1 AS high",
        )
        .filter("low <= high")
        .selectExpr(key, value_col, "level", "explode(array(low, high)) AS block")
        .groupBy(key, "level", "block")
        .agg(F.max(value_col).alias(value_col))
    )
    point_blocks = points.withColumn("level", levels).withColumn(
        "block", F.expr("shiftright(tick, level)")
    )
    joined = lookup_join(point_blocks, interval_blocks, [key, "level", "block"], "left")
    return joined.groupBy(*points.columns).agg(F.max(value_col).alias(value_col))
