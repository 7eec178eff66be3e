"""Jobs that write feature tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.customers import LINEAGE_COLUMNS, FeatureSpec
from ebbwatch.errors import InputError, InsufficientDataError
from ebbwatch.functions.literals import quoted
from ebbwatch.operators.cleaning import filter_complete_rows, filter_incomplete_rows
from ebbwatch.operators.encoding import Encoder
from ebbwatch.operators.models import PREPROCESSING_NAME
from ebbwatch.operators.preparation import PreparationConfig
from ebbwatch.operators.splitting import TEST_RATIO
from ebbwatch.plans.ingest import read_customers
from ebbwatch.plans.workspace import Workspace
from ebbwatch.runtime import materialize, run_concurrently
from ebbwatch.sources import files
from ebbwatch.sources.feature_tables import (
    LABEL,
    Provenance,
    read_provenance,
    write_vectors,
)
from ebbwatch.sources.run_log import Run
from ebbwatch.sources.tables import overwrite

EXPERIMENT = "feature_engineering"


@dataclass(frozen=True)
class FeatureResult:
    run_id: int
    n_input: int
    n_train: int
    n_test: int
    width: int
    version: int


def _lineage_columns(customers: DataFrame, spec: FeatureSpec) -> list[str]:
    return [name for name in LINEAGE_COLUMNS if name in customers.columns] or [
        quoted(spec.identifier)
    ]


def run_feature_job(
    workspace: Workspace,
    source: str | DataFrame,
    train_path: str,
    test_path: str,
    test_ratio: float = TEST_RATIO,
    *,
    run_key: str | None = None,
    **preparation_options,
) -> FeatureResult:
    """Clean, split and encode raw customer data, overwrite both feature tables and register the encoder.

    ``source`` is any input accepted by ``read_customers``, and ``preparation_options`` are passed to
    ``PreparationConfig``. Rejected lines and rows are written to the run's quarantine directory. Feature rows keep
    their lineage columns, or the customer ID if there are none.

    The source is scanned once to fit and once to encode before any output is overwritten. If there are no valid
    training rows, the job raises ``InsufficientDataError`` and leaves both tables and the registry unchanged.
    """
    spark = workspace.spark
    registry = workspace.registry
    source_paths = [source] if isinstance(source, str) else []
    files.require_disjoint_paths(
        spark, [train_path, test_path], [workspace.root, *source_paths]
    )
    config = PreparationConfig(test_ratio=test_ratio, **preparation_options)

    def execute(run: Run) -> None:
        quarantine_path = workspace.quarantine(run.run_id)
        customers = read_customers(
            spark, source, f"{quarantine_path}/lines", config.spec
        )
        existing_model = run_key and registry.registered_by(
            PREPROCESSING_NAME, run.run_id
        )
        try:
            encoder = (
                existing_model.encoder if existing_model else config.fit(customers)
            )
        except InsufficientDataError as error:
            raise InsufficientDataError(
                f"{error}, or the input is empty or lacks required columns (see {quarantine_path})"
            ) from None
        lineage_columns = _lineage_columns(customers, config.spec)
        quarantine_record = F.struct(*map(quoted, customers.columns), "reason")
        prepared = config.sort_out(customers, encoder).select(
            *lineage_columns,
            "split",
            "features",
            F.col("positive").cast("double").alias(LABEL),
            F.when(F.isnull("split"), quarantine_record).alias("dropped"),
        )
        materialized, digest = run_concurrently(
            spark, lambda: materialize(prepared), lambda: encoder.digest
        )

        def write_split(split: str, path: str) -> int:
            table = materialized.filter(F.col("split") == split).select(
                *lineage_columns, "features", LABEL
            )
            return write_vectors(table, path, Provenance(digest, run.run_id)).count()

        n_train, n_test, n_dropped = run_concurrently(
            spark,
            lambda: write_split("train", train_path),
            lambda: write_split("test", test_path),
            lambda: overwrite(
                materialized.filter("split IS NULL").select("dropped.*"),
                f"{quarantine_path}/rows",
            ).count(),
        )
        run.params = vars(config) | {"positive_label": encoder.labels[1]}
        run.metrics = {
            "n_input": n_train + n_test + n_dropped,
            "n_train": n_train,
            "n_test": n_test,
        }
        run.metrics["width"] = encoder.width
        run.metrics["version"] = registry.register(
            PREPROCESSING_NAME, run.run_id, encoder=encoder
        )

    run = workspace.runs.run_once(
        EXPERIMENT, "FeatureEngineering", run_key, execute, PREPROCESSING_NAME
    )
    return run.result(FeatureResult)


def load_table_encoder(workspace: Workspace, table_path: str) -> Encoder:
    """Load the registered encoder that the feature job used to write the table."""
    provenance = read_provenance(workspace.spark, table_path)
    model = provenance.run_id and workspace.registry.registered_by(
        PREPROCESSING_NAME, provenance.run_id
    )
    if not model:
        raise InputError(
            f"{table_path} was not written by a finished feature job of this workspace"
        )
    return model.encoder


def encode_records(
    records: DataFrame, encoder: Encoder, output_path: str, quarantine_path: str
) -> DataFrame:
    """Encode raw records with a fitted encoder, then write and return the feature table.

    Feed records are deduplicated by ``record_id``.
    """
    spec = encoder.spec
    is_feed = "record_id" in records.columns
    spec.require([*records.columns, spec.label])
    complete = filter_complete_rows(records, spec)
    incomplete = filter_incomplete_rows(records, spec)
    indexed = (
        encoder.index_once(complete, "record_id")
        if is_feed
        else encoder.index(complete)
    )
    encoded = encoder.vectorize(indexed).select(
        *(["record_id"] if is_feed else _lineage_columns(records, spec)), "features"
    )
    vectors, _ = run_concurrently(
        records.sparkSession,
        lambda: write_vectors(encoded, output_path, Provenance(encoder.digest)),
        lambda: overwrite(
            incomplete.distinct() if is_feed else incomplete, quarantine_path
        ),
    )
    return vectors
