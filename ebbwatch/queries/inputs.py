"""Input helpers shared by the queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.functions.times import week_start
from ebbwatch.operators.models import Model
from ebbwatch.plans.workspace import Workspace
from ebbwatch.runtime import new_scratch_path
from ebbwatch.sources.artifacts import load_production_model
from ebbwatch.sources.feature_tables import read_arrays
from ebbwatch.sources.tables import read_table, table_path


def load_served_model(spark: SparkSession, data_dir: str) -> Model:
    """Load the highest classifier version tagged Production."""
    return load_production_model(read_table(spark, data_dir, "model_versions"))


def read_feature_split(spark: SparkSession, data_dir: str, split: str) -> DataFrame:
    """Read the train or test feature table with vectors as plain arrays."""
    return read_arrays(spark, table_path(data_dir, f"{split}_vectors"))


def read_dated_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read feed records with a non-null ``changed_at``, adding ``change_date`` and ``week_start``. Keeps duplicates."""
    feed = read_table(spark, data_dir, "subscriber_feed").filter(
        "changed_at IS NOT NULL"
    )
    return feed.withColumns(
        {"change_date": F.to_date("changed_at"), "week_start": week_start("changed_at")}
    )


def create_scratch_workspace(
    spark: SparkSession, data_dir: str, purpose: str
) -> Workspace:
    """Create a scratch workspace with its registry seeded from ``model_versions``."""
    workspace = Workspace(spark, new_scratch_path(spark, purpose))
    workspace.registry.adopt(read_table(spark, data_dir, "model_versions"))
    return workspace
