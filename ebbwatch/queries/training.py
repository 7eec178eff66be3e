"""Queries that train classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.customers import CUSTOMER_SPEC
from ebbwatch.functions.times import week_start
from ebbwatch.operators.cleaning import filter_labelled_rows
from ebbwatch.operators.models import CLASSIFIER_NAME
from ebbwatch.operators.ordering import with_row_numbers
from ebbwatch.operators.preparation import PreparationConfig
from ebbwatch.operators.refitting import backtest, cross_validate, refit_segments
from ebbwatch.operators.splitting import assign_fold_by_customer
from ebbwatch.operators.training import fit_classifier, fit_converged
from ebbwatch.plans.retraining import run_daily_training, run_retrain_on_drift
from ebbwatch.plans.training import run_training_job
from ebbwatch.plans.tuning import run_tuning_job
from ebbwatch.queries.inputs import (
    read_dated_feed,
    load_served_model,
    create_scratch_workspace,
)
from ebbwatch.runtime import create_local_df, materialize
from ebbwatch.sources.feature_tables import vectors_to_arrays, labelled, read_vectors
from ebbwatch.sources.tables import read_table, table_path

MIN_AREA_ROWS = 100
N_FOLDS = 5


def _explode_weights(models: DataFrame) -> DataFrame:
    """Explode ``intercept`` and ``coefficients`` into one row per ``weight``, with the intercept at ``slot`` -1."""
    weights = F.array_prepend("coefficients", F.col("intercept"))
    exploded = models.select(F.posexplode(weights).alias("slot", "weight"), "*").drop(
        "intercept", "coefficients"
    )
    return exploded.withColumn("slot", F.col("slot") - 1)


def training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training job on the stored feature tables and return the saved model's weights."""
    workspace = create_scratch_workspace(spark, data_dir, "training")
    result = run_training_job(
        workspace,
        table_path(data_dir, "train_vectors"),
        table_path(data_dir, "test_vectors"),
    )
    saved_model = workspace.registry.load_saved(CLASSIFIER_NAME, result.version)
    summary = create_local_df(
        spark,
        [vars(result)],
        "n_train bigint, n_test bigint, version bigint, auc double, pr double",
    )
    return _explode_weights(summary.withColumns(saved_model.classifier.columns()))


def daily_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily training job, from CSV exports to a registered model, and return a one-row summary."""
    workspace = create_scratch_workspace(spark, data_dir, "daily-training")
    split_paths = f"{workspace.root}/train", f"{workspace.root}/test"
    result = run_daily_training(
        workspace, table_path(data_dir, "export_lines"), *split_paths
    )
    row = vars(result.training) | {
        "n_parsed": result.features.n_input,
        "width": result.features.width,
    }
    counts_schema = "n_parsed bigint, n_train bigint, n_test bigint, width int"
    return create_local_df(
        spark,
        [row],
        f"{counts_schema}, train_loss double, auc double, pr double, version bigint",
    )


def retrain_on_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain on the customer table if the test table has drifted from the train table."""
    workspace = create_scratch_workspace(spark, data_dir, "retraining")
    result = run_retrain_on_drift(
        workspace,
        *(
            table_path(data_dir, name)
            for name in ("subscribers", "train_vectors", "test_vectors")
        ),
        f"{workspace.root}/drift.json",
        train_path=f"{workspace.root}/train",
        test_path=f"{workspace.root}/test",
    )
    row = {"psi": result.drift.psi, "decision": result.decision}
    if result.new_model:
        row |= vars(result.new_model.training)
    training_schema = (
        "n_train bigint, n_test bigint, version bigint, train_loss double, auc double"
    )
    return create_local_df(
        spark, [row], f"psi double, decision string, {training_schema}"
    )


def logistic_fit_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit to convergence and return the weights and loss, for comparison with the ten-iteration fit."""
    [fit] = fit_converged(
        labelled(read_vectors(spark, table_path(data_dir, "train_vectors")))
    )
    summary = create_local_df(spark, [vars(fit)], "n bigint, log_loss double")
    return _explode_weights(summary.withColumns(fit.classifier.columns()))


def holdout_churn_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocess raw customer data, train a classifier and rank the holdout customers by churn risk."""
    customers = read_table(spark, data_dir, "subscribers")
    preparation = PreparationConfig(positive_label=CUSTOMER_SPEC.left)
    prepared = preparation.sort_out(customers, preparation.fit(customers))
    prepared = materialize(
        prepared.select(
            "row_id", "customer_id", "churn", "split", "features", "positive"
        )
    )
    scored = fit_classifier(prepared.filter("split = 'train'")).classifier.score(
        vectors_to_arrays(prepared.filter("split = 'test'"))
    )
    predictions = scored.select(
        "row_id", "customer_id", "churn", "probability", "prediction"
    )
    ranked = with_row_numbers(predictions, [], [F.desc("probability"), "row_id"])
    return ranked.select(*predictions.columns, F.col("ordinal").alias("risk_rank"))


def area_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a classifier per area and return its weights and loss. Small areas fall back to the served model."""
    model = load_served_model(spark, data_dir)
    encoded = model.require_encoder().transform(
        filter_labelled_rows(read_table(spark, data_dir, "subscribers"))
    )
    weights = _explode_weights(
        refit_segments(encoded, "area", model.classifier, MIN_AREA_ROWS)
    )
    return weights.select("area", "slot", "weight", "n", "own_fit", "log_loss")


def weekly_retrain_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest retraining each Monday against the served model, using only records changed and published by then."""
    model = load_served_model(spark, data_dir)
    available_week = F.greatest("week_start", week_start("published_at")).alias(
        "known_in"
    )
    feed = filter_labelled_rows(read_dated_feed(spark, data_dir))
    records = model.require_encoder().transform_once(
        feed, "record_id", "week_start", available_week, "positive"
    )
    return backtest(records, "week_start", "known_in", model.classifier)


def cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation, grouped by customer, to show how much the metrics vary between splits.

    All folds use the served model's preprocessing.
    """
    model = load_served_model(spark, data_dir)
    customers = filter_labelled_rows(read_table(spark, data_dir, "subscribers"))
    records = (
        model.require_encoder()
        .transform(customers)
        .withColumn("fold", assign_fold_by_customer("customer_id", N_FOLDS))
    )
    fold_metrics = cross_validate(records, "fold", N_FOLDS, model.classifier)
    return fold_metrics.selectExpr(
        "fold", "n AS n_test", "train_loss", "log_loss AS test_loss", "auc", "pr"
    )


def tuning_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try five regularisation strengths on the stored train table and register the best model.

    Returns every trial's weights and validation AUC.
    """
    workspace = create_scratch_workspace(spark, data_dir, "tuning")
    result = run_tuning_job(
        workspace,
        table_path(data_dir, "train_vectors"),
        table_path(data_dir, "test_vectors"),
    )
    best_model_summary = {
        "n_fit": result.winner.n_train,
        "test_auc": result.winner.auc,
        "version": result.winner.version,
    }
    trials = create_local_df(
        spark,
        [
            vars(trial) | best_model_summary | {"trial": number}
            for number, trial in enumerate(result.trials, 1)
        ],
        "trial int, reg_param double, intercept double, coefficients array<double>, n_fit bigint, n_validation bigint,"
        " validation_auc double, chosen boolean, test_auc double, version bigint",
    )
    return _explode_weights(trials).select(
        "trial", "slot", "reg_param", "weight", *trials.columns[4:]
    )
