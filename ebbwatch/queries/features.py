"""Queries for train/test splitting, preprocessing and feature encoding."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.customers import CUSTOMER_SPEC
from ebbwatch.errors import InsufficientDataError
from ebbwatch.operators.cleaning import filter_complete_rows, is_finite
from ebbwatch.operators.encoding import Encoder
from ebbwatch.operators.profiles import (
    estimate_cardinality_growth,
    profile_columns,
    build_vocabularies,
)
from ebbwatch.operators.reshaping import cast_to_string, melt, deduplicate_by_key, slots
from ebbwatch.operators.splitting import split_by_row
from ebbwatch.plans.features import encode_records, run_feature_job
from ebbwatch.plans.workspace import Workspace
from ebbwatch.queries.inputs import (
    read_dated_feed,
    load_served_model,
    read_feature_split,
)
from ebbwatch.runtime import create_local_df, new_scratch_path
from ebbwatch.sources.feature_tables import LABEL, vectors_to_arrays, read_arrays
from ebbwatch.sources.tables import overwrite, read_table, table_path


def feature_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feature job on the customer table and return the train and test output, one row per vector slot."""
    workspace = Workspace(spark, new_scratch_path(spark, "features"))
    paths = {split: f"{workspace.root}/{split}" for split in ("train", "test")}
    try:
        run_feature_job(
            workspace,
            table_path(data_dir, "subscribers"),
            paths["train"],
            paths["test"],
        )
    except InsufficientDataError:
        return create_local_df(
            spark,
            [],
            "row_id bigint, slot int, split string, label double, value double",
        )
    train, test = (
        read_arrays(spark, path).withColumn("split", F.lit(split))
        for split, path in paths.items()
    )
    slot_values = slots(
        train.unionByName(test), "row_id", "split", F.col(LABEL).alias("label")
    )
    return slot_values.select("row_id", "slot", "split", "label", "value")


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer row independently to a deterministic 70/30 train/test split."""
    return read_table(spark, data_dir, "subscribers").select(
        "row_id", "churn", split_by_row("row_id").alias("split")
    )


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save frequency-ordered vocabularies for the categoricals and label, using rows with finite total charges."""
    customers = read_table(spark, data_dir, "subscribers")
    counts = profile_columns(
        customers.filter(is_finite(customers, "total_charges")),
        (*CUSTOMER_SPEC.categoricals, CUSTOMER_SPEC.label),
    )
    return overwrite(build_vocabularies(counts), new_scratch_path(spark, "vocabulary"))


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed categories missing from the served model's vocabulary, with counts and first-seen timestamps."""
    encoder = load_served_model(spark, data_dir).require_encoder()
    unseen_exprs = {
        entry.column_name: F.when(
            F.col(entry.index_column) == entry.n_categories,
            cast_to_string(entry.column_name),
        )
        for entry in encoder.categoricals
    }
    indexed = encoder.index(read_table(spark, data_dir, "subscriber_feed"))
    unpivoted = melt(
        indexed, ["record_id", "customer_id", "changed_at"], unseen_exprs, "category"
    )
    by_category = (
        unpivoted.filter("category IS NOT NULL")
        .distinct()
        .groupBy("column_name", "category")
    )
    return by_category.agg(
        F.count("*").alias("n_records"),
        F.count_distinct("customer_id").alias("n_customers"),
        F.min("changed_at").alias("first_seen"),
    )


def vocabulary_growth_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the weekly and cumulative cardinality of each categorical column and the customer ID."""
    feed = read_dated_feed(spark, data_dir)
    growth = estimate_cardinality_growth(
        feed, "week_start", (*CUSTOMER_SPEC.categoricals, CUSTOMER_SPEC.identifier)
    )
    record_counts = feed.groupBy("week_start").agg(
        F.count_distinct("record_id").alias("n_records")
    )
    weekly_stats = growth.join(record_counts, "week_start")
    return weekly_stats.select(
        "week_start",
        "column_name",
        "n_records",
        F.col("n_period").alias("n_week"),
        "n_so_far",
    )


def one_hot_keep_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the feed with one slot per category in the customer table; unseen values encode as all zeros."""
    encoder = Encoder.fit(
        read_table(spark, data_dir, "subscribers"),
        replace(CUSTOMER_SPEC, indexed=(), numeric=()),
    )
    indexed = encoder.index(read_table(spark, data_dir, "subscriber_feed"))
    records = deduplicate_by_key(
        indexed, "record_id", *[entry.index_column for entry in encoder.entries]
    )
    one_hot_exprs = {}
    for entry in encoder.entries:
        width = F.lit(entry.n_categories)
        index = F.col(entry.index_column).cast("int")
        one_hot_exprs[entry.column_name] = F.struct(
            width.alias("width"), F.nullif(index, width).alias("hot_slot")
        )
    return melt(records, ["record_id"], one_hot_exprs, "block").select(
        "record_id", "column_name", "block.*"
    )


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the feed's numeric columns to z-scores using the customer table's means and standard deviations."""
    spec = replace(CUSTOMER_SPEC, one_hot=(), indexed=())
    encoder = Encoder.fit(
        filter_complete_rows(read_table(spark, data_dir, "subscribers"), spec), spec
    )
    scaled = encoder.transform_once(
        filter_complete_rows(read_table(spark, data_dir, "subscriber_feed"), spec),
        "record_id",
    )
    return scaled.select(
        "record_id",
        *[
            F.col("features")[i].alias(f"{name}_z")
            for i, name in enumerate(spec.numeric)
        ],
    )


def encode_with_saved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the feed with the served model's encoder and return the written table, one row per vector slot."""
    output_dir = new_scratch_path(spark, "encoded")
    encoder = load_served_model(spark, data_dir).require_encoder()
    feed = read_table(spark, data_dir, "subscriber_feed")
    return slots(
        vectors_to_arrays(
            encode_records(
                feed, encoder, f"{output_dir}/features", f"{output_dir}/quarantine"
            )
        ),
        "record_id",
    )


def dense_feature_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export train and test features as plain arrays for any Parquet reader, and return one row per vector slot."""
    train, test = (
        read_feature_split(spark, data_dir, split).withColumn("split", F.lit(split))
        for split in ("train", "test")
    )
    exported = overwrite(train.unionByName(test), new_scratch_path(spark, "arrays"))
    return slots(exported, "split", "row_id", LABEL).select(
        "split", "row_id", "slot", "value", LABEL
    )
