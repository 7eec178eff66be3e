"""Drift detection jobs.

Feature slots are only comparable when produced by the same fitted encoder. Raw data is therefore always encoded
with the baseline's encoder, and feature tables known to come from different encoders are rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from ebbwatch.errors import InputError
from ebbwatch.functions.stability import DRIFT_THRESHOLD, SHARE_FLOOR, decision
from ebbwatch.operators.cleaning import filter_complete_rows, filter_incomplete_rows
from ebbwatch.operators.drift import Baseline
from ebbwatch.operators.histograms import N_BINS
from ebbwatch.operators.joins import Lookup
from ebbwatch.plans.features import encode_records, load_table_encoder
from ebbwatch.plans.ingest import read_customers
from ebbwatch.plans.workspace import Workspace
from ebbwatch.runtime import new_scratch_path, run_concurrently
from ebbwatch.sources import files
from ebbwatch.sources.baselines import write_drift_result
from ebbwatch.sources.feature_tables import (
    vectors_to_arrays,
    is_feature_table,
    read_provenance,
    read_arrays,
    get_feature_width,
)
from ebbwatch.sources.run_log import Run
from ebbwatch.sources.tables import overwrite

EXPERIMENT = "drift"


@dataclass(frozen=True)
class DriftResult:
    """Drift scores for a run. ``psi`` is the maximum ``slot_psi``, since one drifted feature can degrade a model."""

    run_id: int
    psi: float
    slot_psi: tuple[float, ...]
    n_outside: tuple[int, ...]
    was_raw: bool


def _compute_slot_drift(
    baseline: DataFrame, current: DataFrame, n_bins: int
) -> list[Row]:
    baseline_width = get_feature_width(baseline)
    current_width = get_feature_width(current)
    if not baseline_width or not current_width:
        raise InputError("drift cannot be measured with an empty feature table")
    if baseline_width != current_width:
        raise InputError(
            f"the baseline has {baseline_width} slots, but the current table has {current_width}"
        )
    scores = (
        Baseline.fit(baseline, baseline_width, n_bins)
        .compare(current)
        .select("slot", "psi", "n_outside")
        .collect()
    )
    if any(row.psi is None for row in scores):
        raise InputError("drift cannot be measured: a slot holds no numbers")
    return scores


def _read_compatible_features(
    spark: SparkSession, baseline_path: str, current_path: str
) -> DataFrame:
    digests = {
        read_provenance(spark, path).digest for path in (baseline_path, current_path)
    }
    if len(digests - {None}) > 1:
        raise InputError(
            f"{current_path} was encoded by other preprocessing than the baseline: give the raw data"
        )
    return read_arrays(spark, current_path)


def _encode_with_baseline_encoder(
    workspace: Workspace, baseline_path: str, raw_path: str, run: Run
) -> DataFrame:
    spark = workspace.spark
    quarantine_path = workspace.quarantine(run.run_id)
    encoder = load_table_encoder(workspace, baseline_path)
    customers = read_customers(
        spark, raw_path, f"{quarantine_path}/lines", encoder.spec, needs_label=False
    )
    return vectors_to_arrays(
        encode_records(
            customers,
            encoder,
            new_scratch_path(spark, "encoded"),
            f"{quarantine_path}/rows",
        )
    )


def run_drift_job(
    workspace: Workspace,
    baseline_path: str,
    current_path: str,
    output_path: str,
    *,
    n_bins: int = N_BINS,
    run_key: str | None = None,
) -> DriftResult:
    """Compute per-slot PSI against a baseline feature table, log the scores and write ``{"psi": ...}``.

    The current data can be another feature table or raw customer data in Parquet or CSV format.
    """
    spark = workspace.spark

    def execute(run: Run) -> None:
        paths = (baseline_path, current_path)
        is_raw = not is_feature_table(spark, current_path)
        current = (
            _encode_with_baseline_encoder(workspace, *paths, run)
            if is_raw
            else _read_compatible_features(spark, *paths)
        )
        scores = _compute_slot_drift(read_arrays(spark, baseline_path), current, n_bins)
        run.params = {"bins": n_bins, "share_floor": SHARE_FLOOR}
        run.metrics = {
            "psi": max(row.psi for row in scores),
            "width": len(scores),
            "was_raw": is_raw,
        }
        for row in scores:
            run.metrics |= {
                f"psi_{row.slot}": row.psi,
                f"n_outside_{row.slot}": row.n_outside,
            }
        write_drift_result(spark, run.metrics["psi"], output_path)

    run = workspace.runs.run_once(EXPERIMENT, "DriftCheck", run_key, execute)
    slots = range(int(run.metrics["width"]))
    return DriftResult(
        run.run_id,
        run.metrics["psi"],
        tuple(run.metrics[f"psi_{slot}"] for slot in slots),
        tuple(int(run.metrics[f"n_outside_{slot}"]) for slot in slots),
        bool(run.metrics.get("was_raw")),
    )


def run_export_drift_job(
    workspace: Workspace,
    exports: str | DataFrame,
    baseline_path: str,
    result_path: str,
    *,
    threshold: float = DRIFT_THRESHOLD,
    run_key: str | None = None,
) -> DataFrame:
    """Measure drift for each CSV export against a table written by the feature job. Labels are not required.

    Writes two outputs under ``result_path``: ``slots`` (Parquet, one row per file and slot) and ``files`` (JSON, one
    line per file with its maximum ``psi`` and ``decision``). Logs each file's score as a run and returns ``slots``.
    """
    spark = workspace.spark
    slots_path = f"{result_path}/slots"
    files_path = f"{result_path}/files"
    input_paths = [
        workspace.root,
        baseline_path,
        *([exports] if isinstance(exports, str) else []),
    ]
    files.require_disjoint_paths(spark, [slots_path, files_path], input_paths)

    def execute(run: Run) -> None:
        encoder = load_table_encoder(workspace, baseline_path)
        quarantine_path = workspace.quarantine(run.run_id)
        customers, baseline = run_concurrently(
            spark,
            lambda: read_customers(
                spark,
                exports,
                f"{quarantine_path}/lines",
                encoder.spec,
                needs_label=False,
            ),
            lambda: Baseline.fit(read_arrays(spark, baseline_path), encoder.width),
        )
        if "features" in customers.columns or "file_id" not in customers.columns:
            raise InputError(
                "this check takes CSV exports, not a table that may have been encoded in another way"
            )
        scores = baseline.compare(
            encoder.transform(filter_complete_rows(customers, encoder.spec)),
            ["file_id"],
        )
        file_decision = decision(
            F.max("psi").over(Window.partitionBy("file_id")), threshold
        ).alias("decision")
        with_slot_names = Lookup(encoder.slot_table(spark), ["slot"]).join(
            scores, hot_keys=False
        )
        report = with_slot_names.select(
            "file_id",
            "slot",
            "slot_name",
            F.col("n").alias("n_current"),
            "psi",
            "n_outside",
            file_decision,
        )
        saved_report, _ = run_concurrently(
            spark,
            lambda: overwrite(report, slots_path),
            lambda: overwrite(
                filter_incomplete_rows(customers, encoder.spec),
                f"{quarantine_path}/rows",
            ),
        )

        file_scores = saved_report.groupBy("file_id").agg(
            F.max("psi").alias("psi"), F.max("decision").alias("decision")
        )
        run_concurrently(
            spark,
            lambda: file_scores.write.mode("overwrite").json(files_path),
            lambda: workspace.runs.record_each(run, file_scores, "file_id", "psi"),
        )
        run.params = {
            "bins": N_BINS,
            "share_floor": SHARE_FLOOR,
            "threshold": threshold,
        }

    workspace.runs.run_once(EXPERIMENT, "ExportDriftCheck", run_key, execute)
    return spark.read.parquet(slots_path)
