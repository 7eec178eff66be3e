"""Built-in reports over a directory that holds the operator's tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. The data directory is treated as read-only:
queries that run a job write to a new scratch directory. Each ``*_sql`` module holds the DuckDB reference SQL
for the matching query module, and the tests compare their results.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib import import_module
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

TOPICS = (
    "ingest",
    "features",
    "training",
    "scoring",
    "evaluation",
    "drift",
    "history",
    "streams",
)


def catalogue() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all queries (the public functions of the topic modules), keyed by name."""
    modules = [import_module(f"{__name__}.{topic}") for topic in TOPICS]
    return {
        name: query
        for module in modules
        for name, query in getmembers(module, isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
