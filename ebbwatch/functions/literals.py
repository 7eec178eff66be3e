"""Helpers for embedding Python values and column names in a query plan."""

from __future__ import annotations

import json
import zlib
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_MAX_LINEAR_SEARCH_SIZE = 8


def typed_literal(value: object, dtype: str) -> Column:
    """Build a single literal from a nested value. ``F.lit`` would cost one expression and one JVM call per element."""
    return F.from_json(F.lit(json.dumps(value)), dtype)


def index_of(values: Sequence[str], text: Column) -> Column:
    """Return the index of ``text`` in ``values``, which must be distinct, or null if it is not found.

    Spark scans a literal map linearly, so longer lists are hash-bucketed into small maps by CRC32.
    """
    if len(values) <= _MAX_LINEAR_SEARCH_SIZE:
        return typed_literal(
            {value: index for index, value in enumerate(values)}, "map<string, int>"
        )[text]
    buckets = [{} for _ in values]
    for index, value in enumerate(values):
        buckets[zlib.crc32(value.encode()) % len(buckets)][value] = index
    return typed_literal(buckets, "array<map<string, int>>")[
        F.crc32(text) % len(buckets)
    ][text]


def double_sql(value: float) -> str:
    """Return a SQL expression for this exact double. A plain numeric literal would be parsed as a decimal."""
    return f"double('{float(value)!r}')"


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, since CSV headers may contain dots and spaces."""
    return "`" + name.replace("`", "``") + "`"
