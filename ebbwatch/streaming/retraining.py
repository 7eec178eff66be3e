"""End-to-end retraining loop: monitor the feed, retrain on drift, and serve requests with each promoted model."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from datetime import date, datetime, time, timedelta
from functools import partial
from threading import Lock

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ebbwatch.functions.logistic import log_loss
from ebbwatch.functions.stability import DRIFT_THRESHOLD
from ebbwatch.functions.times import week_start
from ebbwatch.operators.cleaning import filter_complete_rows
from ebbwatch.operators.drift import Baseline
from ebbwatch.operators.models import CLASSIFIER_NAME, PRODUCTION, Model
from ebbwatch.operators.promotion import MIN_STANDARD_ERRORS, paired_gain
from ebbwatch.operators.requests import answer, traffic_counts
from ebbwatch.operators.splitting import split_by_customer
from ebbwatch.operators.training import fit_classifier
from ebbwatch.plans.training import EXPERIMENT, evaluate_and_register
from ebbwatch.plans.workspace import Workspace
from ebbwatch.runtime import create_local_df, now, run_concurrently
from ebbwatch.sources import files
from ebbwatch.sources.artifacts import load_model, load_available_models, save_model
from ebbwatch.sources.baselines import load_baseline, save_baseline
from ebbwatch.sources.partitioned_table import PartitionedTable
from ebbwatch.sources.run_log import Run
from ebbwatch.streaming.batches import CATCH_UP_TRIGGER, Pace
from ebbwatch.streaming.serving import RequestScoring, ServedModel, add_serving_metadata

# How long to wait for late-arriving records after a week ends.
GRACE_PERIOD = timedelta(hours=6)

_RECORDS_SCHEMA = "record_id bigint, split string, positive boolean, features array<double>, late_for int, week_start date"
_CHECKS_SCHEMA = (
    "week_start date, n_records bigint, psi double, decision string, old_version bigint, new_version bigint,"
    " old_loss double, new_loss double, standard_error double, auc double, pr double, promoted boolean"
)


class RetrainingLoop:
    """Checks each week of the feed (by publication time) for drift, once the clock is ``grace`` past the week's end.

    If a week has drifted from the baseline, regardless of sample size, the classifier is retrained on its labelled
    records and registered. The decision is ``cannot_fit`` only if the training split is missing a class. The new
    version is promoted if its loss on held-out customers is lower than the served model's by ``min_standard_errors``
    and no model from a later week has already been promoted. The week then becomes the baseline, and the new version
    serves requests received after the week's end. Callers send pre-encoded vectors, so preprocessing is pinned to the
    model served on first startup; only the weights change.

    The entire backlog is ingested before any week is checked, so results do not depend on its order or batching. A
    record that arrives after its week's check is included in the next check, and a future-dated record is deferred
    until its own week closes. Every step is idempotent, so the loop can safely be interrupted at any point.
    """

    def __init__(
        self,
        workspace: Workspace,
        output_path: str,
        baseline_customers: DataFrame,
        model_name: str = CLASSIFIER_NAME,
        threshold: float = DRIFT_THRESHOLD,
        grace: timedelta = GRACE_PERIOD,
        min_standard_errors: float = MIN_STANDARD_ERRORS,
        clock: Callable[[], datetime] = now,
    ):
        spark = self.spark = workspace.spark
        self.workspace = workspace
        self.path = output_path
        self.model_name = model_name
        self.threshold = threshold
        self.grace = grace
        self.min_standard_errors = min_standard_errors
        self.clock = clock
        self.served = ServedModel(workspace.registry, model_name, scorer=output_path)
        self.records = PartitionedTable(
            spark,
            f"{output_path}/records",
            _RECORDS_SCHEMA,
            "week_start",
            ["record_id"],
        )
        self.scoring = RequestScoring(spark, f"{output_path}/answers")
        if load_baseline(spark, self._baseline_path(None)):
            self.encoder = load_model(spark, f"{output_path}/first_model").encoder
            return
        model = self.served.model or self.served.current()
        self.encoder = model.require_encoder()
        encoded = self.encoder.transform(
            filter_complete_rows(baseline_customers, self.encoder.spec)
        )
        fit = partial(Baseline.fit, encoded, self.encoder.width)
        baseline, _ = run_concurrently(
            spark, fit, partial(save_model, spark, model, f"{output_path}/first_model")
        )
        save_baseline(spark, baseline, self._baseline_path(None))

    def start(
        self, feed_path: str, requests_path: str, trigger: Pace = CATCH_UP_TRIGGER
    ) -> list[StreamingQuery]:
        """Process the feed backlog before serving, so queued requests use the model active when they were received.

        With a recurring trigger, a rate stream drives the drift checks, so weeks close on time even if the feed is
        idle. A lock serializes ingestion and checks, because flagging late records depends on which weeks are checked.
        """
        lock = Lock()

        def ingest(feed: DataFrame, _batch_id: int) -> None:
            with lock:
                self.records.append_missing(self._encode(feed))

        def check_drift(_tick: DataFrame, _batch_id: int) -> None:
            with lock:
                self._check_closed_weeks()

        feed = trigger.read(self.spark, feed_path, "subscriber_feed")
        replace(trigger, every=None).start(feed, self.path, ingest).awaitTermination()
        self._check_closed_weeks()
        query = self.scoring.start(requests_path, self._answer, trigger)
        if not trigger.every:
            return [query]
        ticks = self.spark.readStream.format("rate").load()
        return [
            query,
            trigger.start(feed, self.path, ingest),
            trigger.start(ticks, f"{self.path}/clock", check_drift),
        ]

    def report(self) -> DataFrame:
        """Return request counts and drift check results per week and served model version.

        Every stored week is included, with decision ``open`` if it has not been checked yet. ``n_stored`` counts the
        week's own records, and ``n_late`` those that arrived after its check. ``n_records`` counts the records used in
        the check, including late records from other weeks.
        """
        responses = self.scoring.read().withColumn(
            "week_start", week_start("received_at")
        )
        traffic = responses.groupBy("week_start", "model_version").agg(
            *traffic_counts()
        )
        counts = F.count("*").alias("n_stored"), F.count("late_for").alias("n_late")
        checks = create_local_df(self.spark, self._checks(), _CHECKS_SCHEMA)
        weeks = (
            self.records.read()
            .groupBy("week_start")
            .agg(*counts)
            .join(checks, "week_start", "left")
        )
        weeks = weeks.fillna({"decision": "open", "promoted": False})
        return traffic.join(weeks, "week_start", "full").fillna(
            0, [*traffic.columns[2:], "n_stored", "n_late"]
        )

    def _baseline_path(self, week: date | None) -> str:
        return f"{self.path}/baselines/{week or 'first'}"

    def _checks(self) -> list[dict]:
        """Load check results, one small file per week. Partially written files are skipped and rewritten later."""
        folder = f"{self.path}/checks"
        saved = (
            files.read_json(self.spark, f"{folder}/{name}")
            for name in files.list_child_names(self.spark, folder)
        )
        return [
            check | {"week_start": date.fromisoformat(check["week_start"])}
            for check in saved
            if check
        ]

    def _encode(self, feed: DataFrame) -> DataFrame:
        """Encode complete records. If a record's week is already checked, ``late_for`` is the next check's index."""
        spec = self.encoder.spec
        labels = self.encoder.labels
        week = week_start("published_at")
        checked_weeks = [check["week_start"] for check in self._checks()]
        return self.encoder.transform_once(
            filter_complete_rows(feed, spec),
            "record_id",
            week.alias("week_start"),
            F.when(week.isin(checked_weeks), len(checked_weeks)).alias("late_for"),
            split_by_customer(spec.identifier).alias("split"),
            F.when(
                F.col(spec.label).isin(*labels), F.col(spec.label) == labels[1]
            ).alias("positive"),
        )

    def _check_closed_weeks(self) -> None:
        promoted = {check["week_start"]: check["promoted"] for check in self._checks()}
        cutoff = self.clock() - self.grace - timedelta(weeks=1)
        unchecked_weeks = sorted(
            set(map(date.fromisoformat, self.records.partitions())) - set(promoted)
        )
        baseline_week = max(filter(promoted.get, promoted), default=None)
        baseline = load_baseline(self.spark, self._baseline_path(baseline_week))
        for index, week in enumerate(
            week for week in unchecked_weeks if datetime.combine(week, time()) <= cutoff
        ):
            records = self.records.read([week])
            if promoted and not index:
                records = records.unionByName(
                    self.records.read(list(promoted)).filter(
                        f"late_for = {len(promoted)}"
                    )
                )
            try:
                result = self._check(week, records.persist(), baseline)
                result["promoted"] = result.pop("convincing", False) and week > (
                    baseline_week or date.min
                )
                if result["promoted"]:
                    baseline_week, baseline = week, self._promote(
                        week, records, result["new_version"]
                    )
            finally:
                records.unpersist()
            files.write_json(
                self.spark,
                f"{self.path}/checks/{week}.json",
                result | {"week_start": str(week)},
            )

    def _check(self, week: date, records: DataFrame, baseline: Baseline) -> dict:
        can_fit = F.expr(
            "any(split = 'train' AND positive) AND any(split = 'train' AND NOT positive)"
        )
        feature_drift = baseline.compare(
            records, extra=[can_fit.alias("can_fit")], keep=["split", "positive"]
        )
        max_drift = max(
            feature_drift.select("n", "psi", "can_fit").collect(),
            key=lambda row: row.psi or 0,
        )
        result = {"n_records": max_drift.n, "psi": max_drift.psi}
        if max_drift.psi is not None and max_drift.psi <= self.threshold:
            return result | {"decision": "stop"}
        if not max_drift.can_fit:
            return result | {"decision": "cannot_fit"}
        return (
            result
            | {"decision": "retrain"}
            | self._retrain(week, records.filter("positive IS NOT NULL"))
        )

    def _retrain(self, week: date, labelled: DataFrame) -> dict:
        train = labelled.filter("split = 'train'")
        test = labelled.filter("split = 'test'")

        def train_challenger(run: Run) -> None:
            champion, fit = run_concurrently(
                self.spark, self.served.current, lambda: fit_classifier(train)
            )
            scored = fit.classifier.score(
                champion.classifier.score_stored(test).withColumn(
                    "served_loss", log_loss()
                )
            )
            mean_losses = F.avg("served_loss").alias("old_loss"), F.avg(
                log_loss()
            ).alias("new_loss")
            losses = scored.agg(*mean_losses, *paired_gain(self.min_standard_errors))
            register = partial(
                evaluate_and_register,
                self.workspace,
                run,
                fit,
                train,
                test,
                self.encoder,
            )
            comparison, _ = run_concurrently(self.spark, losses.first, register)
            run.metrics |= {
                name: value
                for name, value in comparison.asDict().items()
                if value is not None
            }
            run.metrics["old_version"] = champion.version

        run_key = f"{self.path} {week}"
        metrics = self.workspace.runs.run_once(
            EXPERIMENT, "LogisticRegression", run_key, train_challenger, self.model_name
        ).metrics
        versions = {
            "old_version": int(metrics["old_version"]),
            "new_version": int(metrics["version"]),
        }
        return metrics | versions | {"convincing": bool(metrics["convincing"])}

    def _promote(self, week: date, records: DataFrame, version: int) -> Baseline:
        baseline, _ = run_concurrently(
            self.spark,
            lambda: Baseline.fit(records, self.encoder.width),
            lambda: self.workspace.registry.set_stage(
                self.model_name, version, PRODUCTION
            ),
        )
        save_baseline(self.spark, baseline, self._baseline_path(week))
        return baseline

    def _answer(self, requests: DataFrame) -> DataFrame:
        """Score each request with the Production model, or the earlier version active when it was received."""

        def to_model_struct(model: Model) -> Column:
            columns = {
                "model_version": model.stamp()["model_version"],
                **model.classifier.columns(),
            }
            return F.struct(*[column.alias(name) for name, column in columns.items()])

        old_versions = {
            check["week_start"]: check["old_version"]
            for check in self._checks()
            if check["promoted"]
        }
        versions = self.workspace.registry.versions().filter(
            F.col("model_name") == self.model_name
        )
        versions = versions.filter(F.col("version").isin(list(old_versions.values())))
        current = self.served.current()
        retired = {model.version: model for model in load_available_models(versions)}
        active_model = to_model_struct(current)
        for week in sorted(old_versions, reverse=True):
            before_cutover = F.to_date("received_at") < week + timedelta(weeks=1)
            active_model = F.when(
                before_cutover, to_model_struct(retired[old_versions[week]])
            ).otherwise(active_model)
        widths = {model.classifier.width for model in (current, *retired.values())}
        routed = requests.withColumn("in_force", active_model).select(
            *requests.columns, "in_force.*"
        )
        return add_serving_metadata(
            answer(routed, widths.pop() if len(widths) == 1 else None)
        )
