"""Streaming jobs that incrementally maintain summary tables.

Each job appends partial aggregates of a batch's new records under the batch ID, without reading existing rows. The
table merges these aggregates, so late records update their own day or hour, and batch replays are idempotent.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ebbwatch.customers import CUSTOMER_SPEC
from ebbwatch.functions.stability import has_drifted
from ebbwatch.functions.times import hour_start
from ebbwatch.operators.cleaning import filter_complete_rows, finite_values
from ebbwatch.operators.drift import Baseline, numeric_features, slot_name
from ebbwatch.operators.encoding import Encoder
from ebbwatch.operators.histograms import pooled_counts
from ebbwatch.operators.models import PREPROCESSING_NAME, Model
from ebbwatch.operators.ordering import top_k_per_group
from ebbwatch.operators.profiles import (
    PROFILE_KEYS,
    PROFILE_SCHEMA,
    merge_profiles,
    profile_columns,
    sample_stddev,
    build_vocabularies,
)
from ebbwatch.operators.requests import score_requests_with_classifier, traffic_counts
from ebbwatch.runtime import materialize
from ebbwatch.sources.artifacts import save_unranked_model
from ebbwatch.sources.baselines import load_baseline, save_baseline
from ebbwatch.sources.keyed_table import SummaryTable
from ebbwatch.streaming.batches import CATCH_UP_TRIGGER, StreamDeduplicator, Pace
from ebbwatch.streaming.serving import ServedModel, in_force

# Deduplication key and timestamp column for each input table. Both are unchanged on redelivery.
_DELIVERY_COLUMNS = {
    "subscriber_feed": ("record_id", "published_at"),
    "predict_requests": ("request_id", "received_at"),
}


class Monitor(ABC):
    """Base class for streams that aggregate ``input_table`` by ``keys`` into a summary table with ``schema``."""

    input_table: str
    schema: str
    keys: list[str]

    def __init__(self, spark: SparkSession, output_path: str):
        self.spark, self.path = spark, output_path
        self.table = SummaryTable(
            spark, f"{output_path}/table", self.schema, self.keys, self.combine
        )

    @abstractmethod
    def prepare(self, batch_df: DataFrame) -> DataFrame:
        """Select the required rows and columns before deduplication, keeping the deduplication key and timestamp."""

    @abstractmethod
    def summarise(self, records: DataFrame) -> DataFrame:
        """Compute partial aggregates for the given records."""

    @abstractmethod
    def combine(self, summaries: DataFrame) -> DataFrame:
        """Merge partial aggregates into one row per key. Each key has only a few input rows."""

    def update(self, records: DataFrame, batch_id: int) -> None:
        self.table.add(self.summarise(records), batch_id)

    def start(
        self, input_path: str, trigger: Pace = CATCH_UP_TRIGGER
    ) -> StreamingQuery:
        deduplicator = StreamDeduplicator(
            self.spark, self.path, *_DELIVERY_COLUMNS[self.input_table]
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            deduplicator.pass_on_new(self.prepare(batch_df), batch_id, self.update)

        return trigger.start(
            trigger.read(self.spark, input_path, self.input_table),
            self.path,
            process_batch,
        )

    def read(self) -> DataFrame:
        return self.table.read()


class DailyDrift(Monitor):
    """Tracks a drift score (PSI) per change date and numeric column.

    The baseline is fitted on the first run and saved, because stored counts can only be summed if the bins match.
    """

    input_table = "subscriber_feed"
    schema = "change_date date, slot int, n bigint, n_below bigint, n_above bigint, counts array<bigint>, psi double"
    keys = ["change_date", "slot"]

    def __init__(
        self, spark: SparkSession, output_path: str, baseline_customers: DataFrame
    ):
        super().__init__(spark, output_path)
        self.baseline = load_baseline(spark, f"{output_path}/baseline")
        if self.baseline is None:
            self.baseline = Baseline.fit(
                numeric_features(baseline_customers), len(CUSTOMER_SPEC.numeric)
            )
            save_baseline(spark, self.baseline, f"{output_path}/baseline")

    def prepare(self, batch_df: DataFrame) -> DataFrame:
        df = batch_df.withColumn("change_date", F.to_date("changed_at")).filter(
            "changed_at IS NOT NULL"
        )
        return df.select(
            "record_id",
            "published_at",
            "change_date",
            *finite_values(batch_df, CUSTOMER_SPEC.numeric),
        )

    def summarise(self, records: DataFrame) -> DataFrame:
        return self.baseline.compare(
            numeric_features(records, "change_date"), ["change_date"]
        )

    def combine(self, summaries: DataFrame) -> DataFrame:
        return self.baseline.score(
            summaries.groupBy(*self.keys).agg(*pooled_counts(self.baseline.bins.n_bins))
        )

    def read(self) -> DataFrame:
        scored_df = self.table.read().filter("psi IS NOT NULL")
        return scored_df.select(
            "change_date",
            slot_name(CUSTOMER_SPEC.numeric),
            F.col("n").alias("n_current"),
            (F.col("n_below") + F.col("n_above")).alias("n_outside"),
            "psi",
            has_drifted(F.col("psi")).alias("drifted"),
        )


class HourlyPredictions(Monitor):
    """Tracks requests, rejections and predicted churn in hourly tumbling windows."""

    input_table = "predict_requests"
    schema = (
        "hour_start timestamp_ntz, n_requests bigint, n_rejected bigint, n_rows bigint, n_churn bigint,"
        " probability_sum double"
    )
    keys = ["hour_start"]

    def __init__(
        self, spark: SparkSession, output_path: str, model: Model | ServedModel
    ):
        super().__init__(spark, output_path)
        self.served = model

    def prepare(self, batch_df: DataFrame) -> DataFrame:
        scored_df = score_requests_with_classifier(
            in_force(self.served).classifier, batch_df
        )
        return scored_df.select(
            "request_id", "received_at", "position", "probability", "prediction"
        )

    def summarise(self, records: DataFrame) -> DataFrame:
        by_hour = records.groupBy(hour_start("received_at").alias("hour_start"))
        return by_hour.agg(
            *traffic_counts(), F.sum("probability").alias("probability_sum")
        )

    def combine(self, summaries: DataFrame) -> DataFrame:
        sum_exprs = [
            F.sum(name).alias(name)
            for name in summaries.columns
            if name not in self.keys
        ]
        return summaries.groupBy(*self.keys).agg(*sum_exprs)

    def read(self) -> DataFrame:
        mean = F.try_divide("probability_sum", "n_rows")
        return (
            self.table.read()
            .withColumn("mean_probability", mean)
            .drop("probability_sum")
        )


class CustomerRisk(Monitor):
    """Tracks churn risk for each customer's two most recent records.

    Both are stored with their event time, so a late record is either inserted in order or ignored if older than both.
    """

    _RECORD = "struct<changed_at timestamp_ntz, record_id bigint, probability double, model_version bigint>"
    input_table = "subscriber_feed"
    schema = (
        f"customer_id string, n_records bigint, latest {_RECORD}, previous {_RECORD}"
    )
    keys = ["customer_id"]

    def __init__(
        self, spark: SparkSession, output_path: str, model: Model | ServedModel
    ):
        super().__init__(spark, output_path)
        self.served = model

    def prepare(self, batch_df: DataFrame) -> DataFrame:
        model = in_force(self.served)
        valid_df = filter_complete_rows(
            batch_df.dropna(subset=["customer_id", "changed_at"]),
            model.require_encoder().spec,
        )
        scored_df = model.score_complete(valid_df).withColumns(model.stamp())
        return scored_df.select(
            "record_id",
            "published_at",
            "customer_id",
            "changed_at",
            "probability",
            "model_version",
        )

    def summarise(self, records: DataFrame) -> DataFrame:
        """Return the record count and latest two records for each customer.

        Each map task shuffles at most two records per customer, even for a hot key such as a reseller with a third
        of the feed.
        """
        record = F.struct("changed_at", "record_id", "probability", "model_version")
        rank = F.col("place")
        ranked_by_customer = top_k_per_group(
            records, ["customer_id"], [F.desc("changed_at"), F.desc("record_id")], 2
        ).groupBy("customer_id")
        latest_two_df = ranked_by_customer.agg(
            F.max(F.when(rank == 1, record)).alias("latest"),
            F.max(F.when(rank == 2, record)).alias("previous"),
        )
        return (
            records.groupBy("customer_id")
            .agg(F.count("*").alias("n_records"))
            .join(latest_two_df, "customer_id")
        )

    def combine(self, summaries: DataFrame) -> DataFrame:
        sorted_records = F.sort_array(
            F.concat(F.collect_list("latest"), F.collect_list("previous")), asc=False
        )
        return summaries.groupBy("customer_id").agg(
            F.sum("n_records").alias("n_records"),
            F.get(sorted_records, 0).alias("latest"),
            F.get(sorted_records, 1).alias("previous"),
        )

    def read(self) -> DataFrame:
        previous_probability = F.col("previous.probability").alias(
            "previous_probability"
        )
        latest_cols = ["latest.record_id", "latest.changed_at", "latest.probability"]
        return self.table.read().select(
            "customer_id", "n_records", *latest_cols, previous_probability
        )


class EncoderFit(Monitor):
    """Maintains vocabularies and scaling statistics over all complete records seen so far.

    After each batch, a preprocessing model is saved under ``preprocessing/<batch_id>``. It references the table's
    counts and ranks categories at load time, so the cost of saving is independent of vocabulary size.
    """

    input_table = "subscriber_feed"
    schema = PROFILE_SCHEMA
    keys = PROFILE_KEYS

    def prepare(self, batch_df: DataFrame) -> DataFrame:
        return filter_complete_rows(batch_df).select(
            "record_id", "published_at", *CUSTOMER_SPEC.attributes
        )

    def summarise(self, records: DataFrame) -> DataFrame:
        return profile_columns(
            records, CUSTOMER_SPEC.categoricals, CUSTOMER_SPEC.numeric
        )

    def combine(self, summaries: DataFrame) -> DataFrame:
        return merge_profiles(summaries)

    def update(self, records: DataFrame, batch_id: int) -> None:
        super().update(records, batch_id)
        model_path = f"{self.path}/preprocessing/{batch_id}"
        save_unranked_model(
            self.spark,
            Model(PREPROCESSING_NAME, batch_id),
            self.table.folders(),
            model_path,
        )

    def encoder(self) -> Encoder:
        return Encoder.from_profile(materialize(self.table.read()))

    def read(self) -> DataFrame:
        profile_df = self.table.read()
        categorical_df = build_vocabularies(profile_df).withColumnRenamed(
            "category_index", "position"
        )
        numeric_df = profile_df.filter("category IS NULL").select(
            "column_name",
            F.lit(0).alias("position"),
            "category",
            "n",
            "mean",
            sample_stddev().alias("stddev"),
        )
        return numeric_df.unionByName(categorical_df, allowMissingColumns=True)
