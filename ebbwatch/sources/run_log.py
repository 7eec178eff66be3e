"""Job run history, also used to skip completed work on retry."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import datetime
from typing import TypeVar, get_type_hints

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.operators.runs import FAILED, FINISHED
from ebbwatch.runtime import create_local_df, now
from ebbwatch.sources.tables import SCHEMAS, read_batches

Result = TypeVar("Result")


@dataclass
class Run:
    """Metadata, metrics and parameters logged for a single job run."""

    run_id: int
    experiment: str
    run_name: str
    model_name: str | None = None
    metrics: dict[str, float] = field(default_factory=dict)
    params: dict[str, object] = field(default_factory=dict)
    started_at: datetime = field(default_factory=now)

    def result(self, result_type: type[Result]) -> Result:
        """Build a dataclass from the run ID and metrics, casting each metric from double to its field's type."""
        values = {"run_id": self.run_id, **self.metrics}
        return result_type(
            **{
                name: field_type(values[name])
                for name, field_type in get_type_hints(result_type).items()
            }
        )


def _derive_run_id(*parts: str) -> int:
    return int.from_bytes(hashlib.sha256(repr(parts).encode()).digest()[:8]) >> 1


class RunLog:
    """Stores runs with the ``run_reports`` schema, each in its own Parquet directory to avoid write conflicts."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def reports(self) -> DataFrame:
        """Return all logged runs, including failed attempts."""
        return read_batches(self.spark, self.path, SCHEMAS["run_reports"])

    def run_once(
        self,
        experiment: str,
        run_name: str,
        run_key: str | None,
        job_fn: Callable[[Run], None],
        model_name: str | None = None,
    ) -> Run:
        """Call ``job_fn``, which populates the run's metrics and parameters, and log the final status.

        ``run_key`` is an idempotency key, such as a scheduler's logical date. Attempts with the same key share a
        run ID. Once one succeeds, later calls return the logged run without calling ``job_fn`` again.
        """
        run = Run(
            _derive_run_id(experiment, run_name, run_key or uuid.uuid4().hex),
            experiment,
            run_name,
            model_name,
        )
        run_path = f"{self.path}/{run.run_id}"
        if run_key and (
            report := read_batches(self.spark, run_path, SCHEMAS["run_reports"]).first()
        ):
            run.metrics, run.params = {
                metric.name: metric.value for metric in report.metrics
            }, report.params
            return run
        try:
            job_fn(run)
        except Exception as error:
            run.run_id = _derive_run_id(uuid.uuid4().hex)
            run.params["error"] = type(error).__name__
            self._record(run, FAILED)
            raise
        self._record(run, FINISHED)
        return run

    def record_each(self, parent: Run, df: DataFrame, key: str, metric: str) -> None:
        """Log a finished child run for each row, with its ``key`` and ``metric``, in a single distributed write."""
        started_at, ended_at = (
            F.lit(ts.isoformat()).cast("timestamp_ntz")
            for ts in (parent.started_at, now())
        )
        entry = F.struct(
            F.lit(metric).alias("name"),
            F.col(metric).alias("value"),
            ended_at.alias("logged_at"),
        )
        params = (
            F.lit(key),
            F.col(key).cast("string"),
            F.lit("parent_run"),
            F.lit(str(parent.run_id)),
        )
        report_cols = {
            "run_id": F.shiftrightunsigned(F.xxhash64(F.lit(parent.run_id), key), 1),
            "experiment": F.lit(parent.experiment),
            "run_name": F.format_string(f"{parent.run_name} %s", key),
            "status": F.lit(FINISHED),
            "started_at": started_at,
            "ended_at": ended_at,
            "metrics": F.array(entry),
            "params": F.create_map(*params),
        }
        reports_df = df.select(
            *[expr.alias(name) for name, expr in report_cols.items()]
        )
        reports_df.write.mode("overwrite").parquet(f"{self.path}/{parent.run_id}-parts")

    def _record(self, run: Run, status: str) -> None:
        ended_at = now()
        report = vars(run) | {
            "status": status,
            "ended_at": ended_at,
            "metrics": [
                (name, float(value), ended_at) for name, value in run.metrics.items()
            ],
            "params": [
                (name, None if value is None else str(value))
                for name, value in run.params.items()
            ],
        }
        report_df = create_local_df(self.spark, [report], SCHEMAS["run_reports"])
        report_df.write.mode("overwrite").parquet(f"{self.path}/{run.run_id}")
