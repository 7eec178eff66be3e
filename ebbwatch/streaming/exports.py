"""Streaming job that scores customer CSV exports as they arrive in a landing directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ebbwatch.operators.exports import (
    filter_accepted_lines,
    parse_exports,
    rejected_lines,
)
from ebbwatch.operators.models import Model
from ebbwatch.runtime import materialize, run_concurrently
from ebbwatch.sources.csv_files import add_line_numbers, scan_text
from ebbwatch.sources.tables import overwrite, read_batches
from ebbwatch.streaming.batches import CATCH_UP_TRIGGER, Pace
from ebbwatch.streaming.serving import ServedModel, in_force

_SCHEMA = (
    "file_id bigint, line_no bigint, customer_id string, probability double, prediction double,"
    " model_version bigint, model_stage string, scored_at timestamp_ntz"
)


class ExportScoring:
    """Writes ``scores`` and ``quarantine``, partitioned by batch ID. A replayed batch overwrites its partitions."""

    def __init__(self, spark: SparkSession, output_path: str):
        self.spark, self.path = spark, output_path

    def start(
        self,
        landing_path: str,
        served_model: Model | ServedModel,
        trigger: Pace = CATCH_UP_TRIGGER,
    ) -> StreamingQuery:
        """Start the scoring query. Files must be moved into ``landing_path`` atomically.

        Files are never split across micro-batches, so each file's header is always available.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            model = in_force(served_model)
            parsed_df = materialize(
                parse_exports(add_line_numbers(batch_df), model.require_encoder().spec)
            )
            scored_df = model.score_customers(filter_accepted_lines(parsed_df))
            output_df = scored_df.select(
                "file_id", "line_no", "customer_id", "probability", "prediction"
            )
            run_concurrently(
                batch_df.sparkSession,
                lambda: overwrite(
                    output_df.withColumns(model.stamp()),
                    f"{self.path}/scores/batch_id={batch_id}",
                ),
                lambda: overwrite(
                    rejected_lines(parsed_df),
                    f"{self.path}/quarantine/batch_id={batch_id}",
                ),
            )

        return trigger.start(
            scan_text(trigger.reader(self.spark), landing_path),
            self.path,
            process_batch,
        )

    def read(self) -> DataFrame:
        return read_batches(self.spark, f"{self.path}/scores", _SCHEMA)
