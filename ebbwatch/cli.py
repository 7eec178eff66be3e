"""Churn modelling, scoring and drift monitoring on Spark. Each command runs one job and prints its result as JSON."""

from __future__ import annotations

import argparse
import json
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict, replace
from datetime import date, timedelta
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from ebbwatch.customers import CUSTOMER_SPEC
from ebbwatch.errors import InputError, ModelUnavailableError
from ebbwatch.functions.stability import DRIFT_THRESHOLD
from ebbwatch.operators.histograms import N_BINS
from ebbwatch.operators.models import CLASSIFIER_NAME, PREPROCESSING_NAME, Model
from ebbwatch.operators.preparation import UNSEEN_POLICIES
from ebbwatch.operators.promotion import MIN_STANDARD_ERRORS
from ebbwatch.operators.splitting import TEST_RATIO
from ebbwatch.operators.stages import picks
from ebbwatch.plans import training, tuning
from ebbwatch.plans.drift import run_drift_job, run_export_drift_job
from ebbwatch.plans.features import encode_records, load_table_encoder, run_feature_job
from ebbwatch.plans.history import RunHistory
from ebbwatch.plans.ingest import CurrentCustomers, ExportStore, read_customers
from ebbwatch.plans.retraining import run_daily_training, run_retrain_on_drift
from ebbwatch.plans.scoring import DailyScores, run_batch_predict, run_customer_scoring
from ebbwatch.plans.workspace import Workspace
from ebbwatch.queries import catalogue
from ebbwatch.runtime import build_session
from ebbwatch.sources.baselines import read_drift_results
from ebbwatch.sources.csv_files import read_csv, read_lines
from ebbwatch.sources.load_log import summarize_serving_status
from ebbwatch.sources.tables import read_with_table_schema
from ebbwatch.streaming.batches import Pace
from ebbwatch.streaming.exports import ExportScoring
from ebbwatch.streaming.monitors import (
    CustomerRisk,
    DailyDrift,
    EncoderFit,
    HourlyPredictions,
)
from ebbwatch.streaming.records import RecordScoring, score_live
from ebbwatch.streaming.retraining import GRACE_PERIOD, RetrainingLoop
from ebbwatch.streaming.serving import RequestScoring, ServedModel

_ARGUMENTS = {
    "source": {
        "help": "raw customers: a Parquet table, a headed CSV file or a folder of them"
    },
    "exports": {"help": "a folder of headed CSV files"},
    "feed": {"help": "the customer change feed, as Parquet"},
    "requests": {"help": "encoded scoring requests, as Parquet"},
    "customers": {"help": "the baseline customer table, as Parquet"},
    "train": {"help": "the train feature table"},
    "test": {"help": "the test feature table"},
    "baseline": {"help": "the feature table that the model was trained on"},
    "current": {
        "help": "new data: raw customers, or a feature table that is encoded in the same way"
    },
    "result": {"help": "the JSON file for the drift score"},
    "output": {"help": "the folder to write to"},
    "versions": {"help": "a table of model versions with their artifacts, as Parquet"},
    "version": {"type": int},
    "stage": {
        "nargs": "?",
        "help": "such as Production or Archived; leave it out to remove the tag",
    },
    "query": {"help": "the name of a query; see the queries command"},
    "data_dir": {"help": "the folder that holds the tables"},
    "--workspace": {
        "required": True,
        "help": "the folder of the registry, the run log and the quarantine",
    },
    "--run-key": {
        "help": "names the occasion, such as the date; a retry with the same key resumes"
    },
    "--model": {
        "default": CLASSIFIER_NAME,
        "help": "the registered name (default: %(default)s)",
    },
    "--infer-columns": {
        "action": "store_true",
        "help": "read a CSV with other attributes, and use them all",
    },
    "--test-ratio": {"type": float, "default": TEST_RATIO},
    "--unseen": {
        "choices": UNSEEN_POLICIES,
        "default": "skip",
        "help": "for test rows with an untrained category",
    },
    "--labels": {
        "nargs": 2,
        "metavar": ("STAYED", "LEFT"),
        "default": (CUSTOMER_SPEC.stayed, CUSTOMER_SPEC.left),
    },
    "--positive-label": {"help": "the label of class 1 (default: the rarer one)"},
    "--experiment": {"default": training.EXPERIMENT},
    "--preprocessing": {
        "type": int,
        "help": "the version that made the tables, to be saved with the model",
    },
    "--penalties": {
        "type": float,
        "nargs": "+",
        "default": tuning.PENALTIES,
        "help": "the L2 penalties to try",
    },
    "--like": {
        "help": "use the preprocessing of this feature table (default: the Production model's)"
    },
    "--test": {
        "help": "where the new test table goes (default: in place of current, or beside the baseline)"
    },
    "--grace-hours": {
        "type": float,
        "default": GRACE_PERIOD / timedelta(hours=1),
        "help": "a week's wait for late records",
    },
    "--standard-errors": {
        "type": float,
        "default": MIN_STANDARD_ERRORS,
        "help": "the gain that a promotion needs",
    },
    "--bins": {"type": int, "default": N_BINS},
    "--threshold": {"type": float, "default": DRIFT_THRESHOLD},
    "--events": {"help": "a table of stage changes, as Parquet"},
    "--reports": {
        "help": "a table of run reports, as Parquet (default: the workspace's own runs)"
    },
    "--load": {"help": "a customer table to load before the feed is merged"},
    "--first-day": {"type": date.fromisoformat, "default": date.min},
    "--last-day": {"type": date.fromisoformat, "default": date.max},
    "--every": {
        "help": 'keep running at this interval, such as "1 minute" (default: catch up and end)'
    },
    "--max-files": {"type": int, "help": "the most files in one micro-batch"},
    "--to": {
        "help": "write the result to this new Parquet folder instead of showing its first rows"
    },
}
_FEATURE_RULES = "--workspace --run-key --infer-columns --test-ratio --unseen --labels --positive-label"
_COMMANDS: dict[str, tuple[Callable, list[str]]] = {}


def _register_command(name: str, arguments: str = "") -> Callable:
    def decorator(
        handler: Callable[[SparkSession, Namespace], dict | None],
    ) -> Callable:
        _COMMANDS[name] = handler, arguments.split()
        return handler

    return decorator


def _load_production_model(spark: SparkSession, args: Namespace) -> Model:
    return Workspace(spark, args.workspace).registry.production(args.model)


def _get_served_model(spark: SparkSession, args: Namespace) -> ServedModel:
    return ServedModel(
        Workspace(spark, args.workspace).registry, args.model, scorer=args.output
    )


def _feature_options(spark: SparkSession, args: Namespace) -> dict:
    options = {
        name: getattr(args, name)
        for name in ("test_ratio", "unseen", "positive_label", "run_key")
    }
    spec = replace(CUSTOMER_SPEC, stayed=args.labels[0], left=args.labels[1])
    return options | {
        "spec": (
            spec.for_columns(read_csv(spark, args.source).columns)
            if args.infer_columns
            else spec
        )
    }


def _training_options(workspace: Workspace, args: Namespace) -> dict:
    encoder = (
        workspace.registry.load(PREPROCESSING_NAME, args.preprocessing).encoder
        if args.preprocessing
        else None
    )
    return {"model_name": args.model, "encoder": encoder, "run_key": args.run_key}


def _trigger_options(args: Namespace) -> Pace:
    return Pace(args.every, args.max_files)


def _await_streams(*streams: StreamingQuery) -> None:
    """Poll all streams until they terminate, so that a failure in any of them is raised promptly."""
    while not all([stream.awaitTermination(1) for stream in streams]):
        continue


@_register_command("features", f"source train test {_FEATURE_RULES}")
def _build_features(spark: SparkSession, args: Namespace) -> dict:
    """Build the train and test tables from raw customers, and register the preprocessing."""
    options = _feature_options(spark, args)
    return asdict(
        run_feature_job(
            Workspace(spark, args.workspace),
            args.source,
            args.train,
            args.test,
            **options,
        )
    )


@_register_command(
    "train", "train test --workspace --run-key --experiment --model --preprocessing"
)
def _train(spark: SparkSession, args: Namespace) -> dict:
    """Train, evaluate and register the classifier."""
    workspace = Workspace(spark, args.workspace)
    options = _training_options(workspace, args)
    return asdict(
        training.run_training_job(
            workspace, args.train, args.test, args.experiment, **options
        )
    )


@_register_command(
    "tune",
    "train test --workspace --run-key --experiment --model --preprocessing --penalties",
)
def _tune(spark: SparkSession, args: Namespace) -> dict:
    """Tune the L2 penalty on held-out training rows, then evaluate and register the best model."""
    workspace = Workspace(spark, args.workspace)
    options = _training_options(workspace, args)
    return asdict(
        tuning.run_tuning_job(
            workspace, args.train, args.test, args.experiment, args.penalties, **options
        )
    )


@_register_command("drift", "baseline current result --workspace --run-key --bins")
def _check_drift(spark: SparkSession, args: Namespace) -> dict:
    """Measure the drift of raw customers or of a feature table from the baseline."""
    paths = args.baseline, args.current, args.result
    return asdict(
        run_drift_job(
            Workspace(spark, args.workspace),
            *paths,
            n_bins=args.bins,
            run_key=args.run_key,
        )
    )


@_register_command(
    "drift-exports", "exports baseline output --workspace --run-key --threshold"
)
def _check_export_drift(spark: SparkSession, args: Namespace) -> dict:
    """Measure drift for each CSV export separately, and count the files by decision."""
    workspace = Workspace(spark, args.workspace)
    options = {"threshold": args.threshold, "run_key": args.run_key}
    report = run_export_drift_job(
        workspace, args.exports, args.baseline, args.output, **options
    )
    return dict(report.filter("slot = 0").groupBy("decision").count().collect())


@_register_command("decide", "result --threshold")
def _decide_retraining(spark: SparkSession, args: Namespace) -> dict:
    """Read a drift result file and return the retraining decision for a scheduler to branch on."""
    row = (
        read_drift_results(spark, args.result, args.threshold).drop("file_path").first()
    )
    if row is None or row.decision is None:
        raise InputError(f"{args.result} holds no readable drift result")
    return row.asDict()


@_register_command("daily", f"source train test {_FEATURE_RULES}")
def _run_daily_pipeline(spark: SparkSession, args: Namespace) -> dict:
    """Build features, then train."""
    options = _feature_options(spark, args)
    return asdict(
        run_daily_training(
            Workspace(spark, args.workspace),
            args.source,
            args.train,
            args.test,
            **options,
        )
    )


@_register_command(
    "retrain", f"source baseline current result --threshold --test {_FEATURE_RULES}"
)
def _retrain(spark: SparkSession, args: Namespace) -> dict:
    """Measure drift and, if it exceeds the threshold, overwrite both feature tables and retrain."""
    options = _feature_options(spark, args)
    workspace = Workspace(spark, args.workspace)
    paths = (args.baseline, args.current, args.result)
    options |= {"threshold": args.threshold, "test_path": args.test}
    return asdict(run_retrain_on_drift(workspace, args.source, *paths, **options))


@_register_command("stage", "version stage --workspace --model")
def _set_stage(spark: SparkSession, args: Namespace) -> dict:
    """Promote a version, or archive it to roll back."""
    Workspace(spark, args.workspace).registry.set_stage(
        args.model, args.version, args.stage
    )
    return _show_status(spark, args)


@_register_command("adopt", "versions --events --workspace")
def _import_registry(spark: SparkSession, args: Namespace) -> dict:
    """Import model versions from another registry and apply any later stage transitions."""
    registry = Workspace(spark, args.workspace).registry
    registry.adopt(read_with_table_schema(spark, args.versions, "model_versions"))
    if args.events:
        registry.apply_events(
            read_with_table_schema(spark, args.events, "stage_events")
        )
    return _show_status(spark, args)


@_register_command("history", "output --reports --workspace")
def _load_run_history(spark: SparkSession, args: Namespace) -> None:
    """Load run reports into the metric and parameter history tables."""
    get_workspace_reports = Workspace(spark, args.workspace).runs.reports
    reports = (
        read_with_table_schema(spark, args.reports, "run_reports")
        if args.reports
        else get_workspace_reports()
    )
    history = RunHistory(spark, args.output)
    history.load_metrics(reports)
    history.load_params(reports)


@_register_command("status", "--workspace")
def _show_status(spark: SparkSession, args: Namespace) -> dict:
    """Show the version selected for serving for each model name, and what each scoring stream has loaded."""
    registry = Workspace(spark, args.workspace).registry
    tables = {
        "picks": picks(registry.versions()),
        "scorers": summarize_serving_status(registry.loads.attempts()),
    }
    return {
        section: {row[0]: dict(zip(df.columns[1:], row[1:])) for row in df.collect()}
        for section, df in tables.items()
    }


@_register_command("predict", "requests output --workspace --model")
def _predict(spark: SparkSession, args: Namespace) -> dict:
    """Score encoded requests with the Production model."""
    versions = Workspace(spark, args.workspace).registry.versions()
    responses = run_batch_predict(
        versions,
        read_with_table_schema(spark, args.requests, "predict_requests"),
        args.output,
        args.model,
    )
    return dict(responses.groupBy("status").count().collect())


@_register_command("score", "source output --workspace --model")
def _score(spark: SparkSession, args: Namespace) -> dict:
    """Score raw customers with the Production model, reading the columns that its preprocessing requires."""
    spec = _load_production_model(spark, args).require_encoder().spec
    customers = read_customers(
        spark, args.source, f"{args.output}/quarantine", spec, needs_label=False
    )
    versions = Workspace(spark, args.workspace).registry.versions()
    scores = run_customer_scoring(
        versions, customers, f"{args.output}/scores", args.model
    )
    return (
        scores.selectExpr("count(*) AS n_rows", "count(probability) AS n_scored")
        .first()
        .asDict()
    )


@_register_command("encode", "source output --workspace --model --like")
def _encode(spark: SparkSession, args: Namespace) -> dict:
    """Encode raw customers or feed records with saved preprocessing."""
    workspace = Workspace(spark, args.workspace)
    encoder = (
        load_table_encoder(workspace, args.like)
        if args.like
        else _load_production_model(spark, args).require_encoder()
    )
    df = read_customers(
        spark,
        args.source,
        f"{args.output}/rejected_lines",
        encoder.spec,
        needs_label=False,
    )
    return {
        "n_encoded": encode_records(
            df, encoder, f"{args.output}/features", f"{args.output}/quarantine"
        ).count()
    }


@_register_command("ingest", "exports output")
def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Load CSV exports into the typed table, replacing earlier loads of the same files."""
    ExportStore(spark, args.output).load(read_lines(spark, args.exports))


@_register_command("merge", "feed output --load")
def _merge(spark: SparkSession, args: Namespace) -> None:
    """Merge the change feed into the table of current customers."""
    customers = CurrentCustomers(spark, args.output)
    if args.load:
        customers.load(read_with_table_schema(spark, args.load, "subscribers"))
    customers.merge_feed(read_with_table_schema(spark, args.feed, "subscriber_feed"))


@_register_command("backfill", "feed output --workspace --model --first-day --last-day")
def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill the daily score table for a range of publication dates."""
    feed = read_with_table_schema(spark, args.feed, "subscriber_feed")
    DailyScores(spark, args.output).load(
        _load_production_model(spark, args), feed, args.first_day, args.last_day
    )


@_register_command(
    "stream-requests", "requests output --workspace --model --every --max-files"
)
def _stream_requests(spark: SparkSession, args: Namespace) -> None:
    """Score a request stream, following promotions and rollbacks. Requests are rejected if no model is available."""
    _await_streams(
        RequestScoring(spark, args.output).start(
            args.requests, _get_served_model(spark, args).answer, _trigger_options(args)
        )
    )


@_register_command(
    "stream-records", "feed output --workspace --model --every --max-files"
)
def _stream_records(spark: SparkSession, args: Namespace) -> None:
    """Score a raw feed stream, following promotions and rollbacks. Records are quarantined if no model is available."""
    _await_streams(
        RecordScoring(spark, args.output).start(
            args.feed,
            partial(score_live, _get_served_model(spark, args)),
            _trigger_options(args),
        )
    )


@_register_command(
    "stream-exports", "exports output --workspace --model --every --max-files"
)
def _stream_exports(spark: SparkSession, args: Namespace) -> None:
    """Score CSV exports as they land."""
    _await_streams(
        ExportScoring(spark, args.output).start(
            args.exports, _get_served_model(spark, args), _trigger_options(args)
        )
    )


@_register_command("stream-drift", "feed customers output --every --max-files")
def _stream_drift(spark: SparkSession, args: Namespace) -> None:
    """Maintain a daily drift score per numeric column."""
    monitor = DailyDrift(
        spark, args.output, read_with_table_schema(spark, args.customers, "subscribers")
    )
    _await_streams(monitor.start(args.feed, _trigger_options(args)))


@_register_command("stream-risk", "feed output --workspace --model --every --max-files")
def _stream_risk(spark: SparkSession, args: Namespace) -> None:
    """Track each customer's current and previous churn risk."""
    _await_streams(
        CustomerRisk(spark, args.output, _get_served_model(spark, args)).start(
            args.feed, _trigger_options(args)
        )
    )


@_register_command(
    "stream-hourly", "requests output --workspace --model --every --max-files"
)
def _stream_hourly(spark: SparkSession, args: Namespace) -> None:
    """Maintain hourly totals of requests, rejections and predicted churn."""
    _await_streams(
        HourlyPredictions(spark, args.output, _get_served_model(spark, args)).start(
            args.requests, _trigger_options(args)
        )
    )


@_register_command("stream-encoder", "feed output --every --max-files")
def _stream_encoder(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update vocabularies and scaling statistics."""
    _await_streams(
        EncoderFit(spark, args.output).start(args.feed, _trigger_options(args))
    )


@_register_command(
    "stream-loop",
    "feed requests customers output --workspace --model --threshold --grace-hours --standard-errors"
    " --every --max-files",
)
def _stream_loop(spark: SparkSession, args: Namespace) -> None:
    """Monitor drift, retrain, promote and serve."""
    customers = read_with_table_schema(spark, args.customers, "subscribers")
    loop_args = (
        args.model,
        args.threshold,
        timedelta(hours=args.grace_hours),
        args.standard_errors,
    )
    loop = RetrainingLoop(
        Workspace(spark, args.workspace), args.output, customers, *loop_args
    )
    _await_streams(*loop.start(args.feed, args.requests, _trigger_options(args)))


@_register_command("query", "query data_dir --to")
def _query(spark: SparkSession, args: Namespace) -> dict | None:
    """Run one of the built-in queries."""
    if args.query not in catalogue():
        raise InputError(f"there is no query named {args.query}")
    result = catalogue()[args.query](spark, args.data_dir)
    if not args.to:
        return result.show()
    result.write.parquet(args.to)
    return {"n_rows": spark.read.parquet(args.to).count()}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ebbwatch", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    subparsers.add_parser("queries", help="List the ready-made queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Input errors are printed to stderr without a traceback, with exit status 1."""
    args = _build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query in catalogue().items():
            print(f"{name}: {query.__doc__.splitlines()[0]}")
        return 0
    try:
        result = _COMMANDS[args.command][0](
            build_session(f"ebbwatch {args.command}"), args
        )
    except (InputError, ModelUnavailableError, AnalysisException) as error:
        print(f"ebbwatch {args.command}: {error}", file=sys.stderr)
        return 1
    if result is not None:
        print(json.dumps(result, default=str))
    return 0
