"""Drift reports. Unless stated otherwise, the population stability index (PSI) uses ten equal-width bins over the
baseline's range, clamps out-of-range values into the end bins, and floors bin proportions at 1e-6.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ebbwatch.customers import CUSTOMER_SPEC
from ebbwatch.errors import InputError
from ebbwatch.functions import stability
from ebbwatch.functions.literals import typed_literal
from ebbwatch.operators import drift
from ebbwatch.operators.attribution import feature_contributions
from ebbwatch.operators.cleaning import all_finite, filter_complete_rows, finite_values
from ebbwatch.operators.drift import Baseline, numeric_features, slot_name
from ebbwatch.operators.drift_replay import replay_daily_checks
from ebbwatch.operators.histograms import Bins
from ebbwatch.operators.requests import explode_accepted_requests
from ebbwatch.operators.reshaping import deduplicate_by_key
from ebbwatch.plans.drift import run_drift_job, run_export_drift_job
from ebbwatch.plans.features import run_feature_job
from ebbwatch.plans.workspace import Workspace
from ebbwatch.queries.inputs import (
    read_dated_feed,
    load_served_model,
    read_feature_split,
)
from ebbwatch.runtime import create_local_df, new_scratch_path
from ebbwatch.sources.baselines import evaluate_drift_results, save_baseline
from ebbwatch.sources.feature_tables import get_feature_width
from ebbwatch.sources.tables import read_table, table_path

NUMERICS = CUSTOMER_SPEC.numeric

# Edges of the tenure bands, in months.
TENURE_BANDS = (0, 6, 12, 24, 48, 84)


def _read_customer_numerics(
    spark: SparkSession, data_dir: str, *keep_cols: str, names: Sequence[str] = NUMERICS
) -> DataFrame:
    return numeric_features(
        read_table(spark, data_dir, "subscribers"), *keep_cols, names=names
    )


def _extract_record_numerics(
    feed_df: DataFrame, *keep_cols: str, names: Sequence[str] = NUMERICS
) -> DataFrame:
    return numeric_features(
        deduplicate_by_key(
            feed_df, "record_id", *keep_cols, *finite_values(feed_df, names)
        ),
        *keep_cols,
        names=names,
    )


def _drift_flag() -> Column:
    return stability.has_drifted(F.col("psi")).alias("drifted")


def _explode_bins(histograms_df: DataFrame) -> DataFrame:
    exploded_df = histograms_df.select(
        "*", F.posexplode("expected").alias("bin", "n_baseline")
    )
    return exploded_df.withColumn("n_current", F.col("counts")[F.col("bin")])


def drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the drift job on the test table with the train table as baseline, and return one row per feature slot."""
    workspace = Workspace(spark, new_scratch_path(spark, "drift"))
    table_paths = table_path(data_dir, "train_vectors"), table_path(
        data_dir, "test_vectors"
    )
    result = run_drift_job(workspace, *table_paths, f"{workspace.root}/drift.json")
    rows = [
        {"slot": slot, "psi": psi, "n_outside": n_outside, "overall_psi": result.psi}
        for slot, (psi, n_outside) in enumerate(zip(result.slot_psi, result.n_outside))
    ]
    return create_local_df(
        spark, rows, "slot int, psi double, n_outside bigint, overall_psi double"
    )


def export_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-slot drift of each CSV export against the customer training split, using that split's encoder."""
    workspace = Workspace(spark, new_scratch_path(spark, "export-drift"))
    train_path, test_path, result_path = (
        f"{workspace.root}/{name}" for name in ("train", "test", "result")
    )
    run_feature_job(
        workspace, table_path(data_dir, "subscribers"), train_path, test_path
    )
    return run_export_drift_job(
        workspace, table_path(data_dir, "export_lines"), train_path, result_path
    )


def baseline_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save baseline histograms of the customer table's numeric columns for later drift checks, and return their bins."""
    baseline = Baseline.fit(_read_customer_numerics(spark, data_dir), len(NUMERICS))
    saved_df = save_baseline(spark, baseline, new_scratch_path(spark, "baseline"))
    bins_df = saved_df.select(
        slot_name(NUMERICS), "edges", F.posexplode("counts").alias("bin", "n")
    )
    return bins_df.selectExpr(
        "column_name",
        "bin",
        "edges[bin] AS lower_edge",
        "edges[bin + 1] AS upper_edge",
        "n",
    )


def aligned_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare feed and customer histograms over the customer table's bins, counting out-of-range values separately."""
    baseline = Baseline.fit(_read_customer_numerics(spark, data_dir), len(NUMERICS))
    bins_df = _explode_bins(
        baseline.align(
            _extract_record_numerics(read_table(spark, data_dir, "subscriber_feed"))
        )
    )
    return bins_df.select(
        slot_name(NUMERICS),
        "bin",
        "n_baseline",
        "n_current",
        F.try_divide("n_baseline", stability.total("expected")).alias("baseline_share"),
        F.try_divide("n_current", stability.total("counts")).alias("current_share"),
        "n_below",
        "n_above",
    )


def psi_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-slot PSI of test against train, with no floor on proportions and out-of-range values dropped."""
    train_df = read_feature_split(spark, data_dir, "train")
    test_df = read_feature_split(spark, data_dir, "test")
    width = get_feature_width(train_df) or get_feature_width(test_df)
    if width is None:
        raise InputError("both feature tables are empty")
    psi = F.col("psi")
    outcome = (
        F.when(F.isnan(psi), "undefined")
        .when(psi == math.inf, "infinite")
        .otherwise("finite")
    )
    aligned_df = Baseline.fit(train_df, width).align(test_df)
    psi_df = aligned_df.withColumn("psi", stability.strict_psi("expected", "counts"))
    return psi_df.select(
        "slot", "psi", outcome.alias("outcome"), "n_outside", _drift_flag()
    )


def tenure_band_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly tenure drift over business-defined bands. Out-of-range values are counted but not binned."""
    baseline = Baseline.over(
        _read_customer_numerics(spark, data_dir, names=["tenure"]),
        Bins.given(TENURE_BANDS),
    )
    records_df = _extract_record_numerics(
        read_dated_feed(spark, data_dir).filter("tenure IS NOT NULL"),
        "week_start",
        names=["tenure"],
    )
    return baseline.compare(records_df, ["week_start"]).select(
        "week_start",
        stability.total("counts").alias("n_inside"),
        "n_outside",
        stability.psi("expected", "counts").alias("psi"),
    )


def quantile_drift_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute drift over the baseline's approximate deciles, which suit skewed columns better than equal-width bins."""
    customers_df = _read_customer_numerics(spark, data_dir)
    baseline = Baseline.over(
        customers_df, Bins.equal_share(customers_df, len(NUMERICS))
    )
    psi_df = baseline.compare(
        _extract_record_numerics(read_table(spark, data_dir, "subscriber_feed"))
    ).filter("psi IS NOT NULL")
    lower_edge = typed_literal(baseline.bins.edges, "array<array<double>>")[
        F.col("slot")
    ][F.col("bin")]
    return _explode_bins(psi_df.withColumn("counts", F.col("actual"))).select(
        slot_name(NUMERICS),
        "bin",
        F.when(F.col("bin") > 0, lower_edge).alias("lower_edge"),
        "n_baseline",
        "n_current",
        stability.total("expected").alias("total_baseline"),
        F.col("n").alias("total_current"),
        "psi",
    )


def category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute categorical drift of the feed against the customer table, with counts of new and missing categories."""
    records_df = read_table(spark, data_dir, "subscriber_feed")
    customers_df = read_table(spark, data_dir, "subscribers")
    return drift.categorical_drift(
        customers_df, records_df, CUSTOMER_SPEC.categoricals, "record_id"
    ).select("*", _drift_flag())


def area_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each area's drift against its own baseline, to detect local shifts that the overall PSI hides."""
    records_df = _extract_record_numerics(
        read_table(spark, data_dir, "subscriber_feed"), "area"
    )
    psi_df = drift.drift_within_groups(
        _read_customer_numerics(spark, data_dir, "area"), records_df, "area"
    )
    return psi_df.select(
        "area", slot_name(NUMERICS), "n_baseline", "n_current", "psi", _drift_flag()
    )


def rolling_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sudden drift by comparing each day with the preceding seven days, using the customer table's bins."""
    bins = Bins.equal_width(_read_customer_numerics(spark, data_dir), len(NUMERICS))
    daily_counts_df = bins.count(
        _extract_record_numerics(read_dated_feed(spark, data_dir), "change_date"),
        ["change_date"],
    )
    psi_df = drift.drift_from_trailing_window(daily_counts_df, "change_date", n_days=7)
    return psi_df.select(
        "change_date",
        slot_name(NUMERICS),
        "n_baseline",
        "n_current",
        "psi",
        _drift_flag(),
    )


def feed_drift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly feed drift against the train table and decide whether to retrain.

    The feed is encoded with the served model's encoder.
    """
    encoder = load_served_model(spark, data_dir).require_encoder()
    train_df = read_feature_split(spark, data_dir, "train")
    if (width := get_feature_width(train_df)) != encoder.width:
        raise InputError(
            f"the preprocessing gives {encoder.width} slots, but the train table has {width}"
        )
    records_df = encoder.transform_once(
        filter_complete_rows(read_dated_feed(spark, data_dir)),
        "record_id",
        "week_start",
    )
    psi_df = Baseline.fit(train_df, width).compare(records_df, ["week_start"])
    decision = stability.decision(F.max("psi").over(Window.partitionBy("week_start")))
    return psi_df.select(
        "week_start",
        "slot",
        F.col("n").alias("n_current"),
        "psi",
        decision.alias("decision"),
    )


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily served probabilities with those for the train table, to detect prediction drift without labels."""
    classifier = load_served_model(spark, data_dir).classifier
    probability_feature = F.array("probability").alias("features")
    baseline = Baseline.fit(
        classifier.score_stored(read_feature_split(spark, data_dir, "train")).select(
            probability_feature
        ),
        width=1,
    )
    requests_df = read_table(spark, data_dir, "predict_requests")
    predictions_df = classifier.score(
        explode_accepted_requests(
            requests_df,
            classifier.width,
            F.to_date("received_at").alias("request_date"),
        )
    )
    scores_df = deduplicate_by_key(
        predictions_df, "request_id", "position", "request_date", "probability"
    ).select("request_date", probability_feature)
    psi_df = baseline.compare(
        scores_df, ["request_date"], [F.avg("value").alias("mean_probability")]
    )
    return psi_df.select(
        "request_date",
        F.col("n").alias("n_rows"),
        "mean_probability",
        "psi",
        _drift_flag(),
    )


def caller_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each caller's highest-PSI slot against the train table, to detect incorrect encoding or missing scaling."""
    train_df = read_feature_split(spark, data_dir, "train")
    if (width := get_feature_width(train_df)) is None:
        raise InputError("the train table is empty")
    requests_df = read_table(spark, data_dir, "predict_requests").filter(
        "caller_id IS NOT NULL"
    )
    psi_df = Baseline.fit(train_df, width).compare(
        explode_accepted_requests(requests_df, width, "caller_id").distinct(),
        ["caller_id"],
    )
    return psi_df.groupBy("caller_id").agg(
        F.max("n").alias("n_rows"),
        F.max("psi").alias("max_psi"),
        F.max_by("slot", F.struct("psi", -F.col("slot"))).alias("worst_slot"),
        F.sum("n_outside").alias("n_outside"),
    )


def drift_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each drift result file and decide whether to retrain or stop."""
    return evaluate_drift_results(
        read_table(spark, data_dir, "drift_results").select("result_id", "body")
    )


def retrain_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the daily drift check. Each day that triggers retraining becomes the new baseline."""
    customers_df = read_table(spark, data_dir, "subscribers")
    feed_df = read_dated_feed(spark, data_dir)
    baseline = Baseline.fit(
        numeric_features(customers_df.filter(all_finite(customers_df, NUMERICS))),
        len(NUMERICS),
    )
    numeric_cols = [F.col(name).try_cast("double") for name in NUMERICS]
    records_df = feed_df.filter(all_finite(feed_df, NUMERICS)).select(
        "record_id", "changed_at", *numeric_cols
    )
    decisions_df = replay_daily_checks(baseline, records_df, NUMERICS)
    return decisions_df.select(
        "change_date", "n_current", "psi", "decision", "baseline_date"
    )


def drift_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each attribute's weekly contribution to the shift in the served model's mean margin.

    PSI responds to any distribution change, even in an attribute that the model ignores. A week's contributions
    sum to the difference between its mean margin and that of the train table.
    """
    model = load_served_model(spark, data_dir)
    contributions = feature_contributions(
        model, read_feature_split(spark, data_dir, "train")
    )
    records_df = model.encoder.transform_once(
        filter_complete_rows(read_dated_feed(spark, data_dir)),
        "record_id",
        "week_start",
    )
    mean_exprs = [
        F.avg(contribution).alias(name) for name, contribution in contributions.items()
    ]
    weekly_df = records_df.groupBy("week_start").agg(
        F.count("*").alias("n_records"), *mean_exprs
    )
    return weekly_df.unpivot(
        ["week_start", "n_records"], list(contributions), "column_name", "margin_shift"
    )
