"""Save models to folders, and load them from folders or the ``artifact`` column of a model versions table."""

from __future__ import annotations

from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ebbwatch.errors import InputError, ModelUnavailableError
from ebbwatch.operators.encoding import Encoder, ColumnEncoding, fits_inline
from ebbwatch.operators.models import CLASSIFIER_NAME, Classifier, Model
from ebbwatch.operators.profiles import PROFILE_SCHEMA, merge_profiles
from ebbwatch.operators.stages import in_production
from ebbwatch.runtime import materialize, run_concurrently
from ebbwatch.sources import files
from ebbwatch.sources.tables import overwrite

# Maximum combined size of the weights and inline vocabularies of models loaded together.
MAX_LOADED_BYTES = 128 * 2**20

_MANIFEST = "model.json"
_VOCABULARY_SCHEMA = "column_name string, category string, category_index bigint"


def signature(model: Model) -> dict:
    """Describe the model's inputs and outputs for downstream users and tools."""
    spec = {}
    if model.encoder:
        entries = model.encoder.entries
        spec["raw_inputs"] = {
            e.column_name: "string" if e.is_categorical else "double" for e in entries
        }
        spec["slots"] = model.encoder.slot_names or {
            "table": "slots",
            "width": model.encoder.width,
        }
    if model.classifier:
        spec["inputs"] = {"features": "array<double>", "width": model.classifier.width}
        spec["outputs"] = {
            "margin": "double",
            "probability": "double",
            "prediction": "double",
        }
    return spec


def _serialize_encoder(encoder: Encoder) -> dict:
    columns = {"identifier": encoder.identifier, "label": encoder.label}
    return {
        "labels": encoder.labels,
        "columns": columns,
        "entries": [asdict(entry) for entry in encoder.entries],
    }


def save_model(
    spark: SparkSession,
    model: Model,
    folder: str,
    input_example: list[dict] | None = None,
) -> None:
    """Save a model to ``folder``, storing slot names and long vocabularies as Parquet.

    The manifest is written last, so its presence marks the save as complete.
    """
    if encoder := model.encoder:
        tables = {"slots": encoder.slot_table(spark), "vocabulary": encoder.vocabulary}
        run_concurrently(
            spark,
            *[
                partial(overwrite, df, f"{folder}/{name}")
                for name, df in tables.items()
                if df
            ],
        )
    manifest = {
        "name": model.name,
        "version": model.version,
        "signature": signature(model),
        "input_example": input_example,
        "classifier": model.classifier and asdict(model.classifier),
        "encoder": encoder and _serialize_encoder(encoder),
    }
    files.write_json(spark, f"{folder}/{_MANIFEST}", manifest)


def save_unranked_model(
    spark: SparkSession, model: Model, profile_paths: list[str], folder: str
) -> None:
    """Save a preprocessing model as paths to stored profiles, which ``load_model`` merges and ranks."""
    qualified_paths = [files.qualify_path(spark, path) for path in profile_paths]
    manifest = {
        "name": model.name,
        "version": model.version,
        "classifier": None,
        "encoder": None,
        "profiles": qualified_paths,
    }
    files.write_json(spark, f"{folder}/{_MANIFEST}", manifest)


def read_manifest(spark: SparkSession, folder: str) -> dict:
    """Read a saved model's manifest, including its signature and input example."""
    manifest = files.read_json(spark, f"{folder}/{_MANIFEST}")
    if manifest is None:
        reason = (
            "was only half written" if files.exists(spark, folder) else "does not exist"
        )
        raise ModelUnavailableError(f"the model at {folder} {reason}")
    return manifest


def _entry(fields: dict) -> ColumnEncoding:
    categories = fields["categories"]
    return ColumnEncoding(
        **{**fields, "categories": None if categories is None else tuple(categories)}
    )


def load_model(spark: SparkSession, folder: str) -> Model:
    """Load a saved model. Raises ``ModelUnavailableError`` if the folder is missing or partially written."""
    manifest = read_manifest(spark, folder)
    classifier = encoder = None
    if serialized := manifest["classifier"]:
        classifier = Classifier(
            serialized["intercept"], tuple(serialized["coefficients"])
        )
    if serialized := manifest["encoder"]:
        entries = tuple(map(_entry, serialized["entries"]))
        vocabulary = None
        if any(entry.needs_table for entry in entries):
            vocabulary = spark.read.schema(_VOCABULARY_SCHEMA).parquet(
                f"{folder}/vocabulary"
            )
        encoder = Encoder(
            entries,
            vocabulary,
            tuple(serialized["labels"]),
            **serialized.get("columns", {}),
        )
    if paths := manifest.get("profiles"):
        encoder = Encoder.from_profile(
            materialize(
                merge_profiles(spark.read.schema(PROFILE_SCHEMA).parquet(*paths))
            )
        )
    return Model(manifest["name"], manifest["version"], classifier, encoder)


def _drop_long_vocabularies(versions: DataFrame) -> DataFrame:
    """Drop long vocabularies from ``versions`` so each row is small enough to collect to the driver."""

    def compact_entry(entry):
        categories = F.coalesce(entry["categories"], F.array())
        n_categories = F.size(categories)
        inline_categories = F.when(
            fits_inline(n_categories, F.octet_length(F.concat_ws("", categories))),
            entry["categories"],
        )
        return entry.withField("n_categories", n_categories).withField(
            "categories", inline_categories
        )

    return versions.select(
        "model_name",
        "version",
        "artifact.intercept",
        "artifact.coefficients",
        F.isnull("artifact").alias("lost"),
        F.transform("artifact.encoder", compact_entry).alias("entries"),
        (F.col("location") if "location" in versions.columns else F.lit(None)).alias(
            "location"
        ),
    )


def _build_model(versions: DataFrame, row: Row) -> Model:
    if row.lost:
        raise ModelUnavailableError(
            f"the artifact of {row.model_name} version {row.version} is lost"
        )
    if row.location:
        return load_model(versions.sparkSession, row.location)
    entries = tuple(_entry(entry.asDict()) for entry in row.entries)
    vocabulary = None
    if long_vocabulary_columns := [
        entry.column_name for entry in entries if entry.needs_table
    ]:
        vocabulary = (
            versions.filter(
                (F.col("model_name") == row.model_name)
                & (F.col("version") == row.version)
            )
            .select(F.inline("artifact.encoder"))
            .filter(F.col("column_name").isin(long_vocabulary_columns))
            .select(
                "column_name", F.posexplode("categories").alias("position", "category")
            )
            .select(
                "column_name",
                "category",
                F.col("position").cast("bigint").alias("category_index"),
            )
        )
    classifier = Classifier(row.intercept, tuple(row.coefficients))
    return Model(row.model_name, row.version, classifier, Encoder(entries, vocabulary))


def load_available_models(versions: DataFrame) -> list[Model]:
    """Load every version that has an artifact.

    Raises ``InputError`` before collecting them if their combined size exceeds ``MAX_LOADED_BYTES``.
    """
    compact_versions = _drop_long_vocabularies(versions.filter("artifact IS NOT NULL"))
    if (
        compact_versions.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
        or 0
    ) > MAX_LOADED_BYTES:
        raise InputError(
            f"these versions take over {MAX_LOADED_BYTES} bytes together: load fewer at a time"
        )
    return [_build_model(versions, row) for row in compact_versions.collect()]


def load_production_models(versions: DataFrame, name: str, count: int) -> list[Model]:
    """Load the ``count`` highest Production versions in descending order.

    A missing artifact raises ``ModelUnavailableError`` instead of falling back to an older version.
    """
    candidates = versions.filter((F.col("model_name") == name) & in_production())
    rows = (
        _drop_long_vocabularies(candidates)
        .orderBy(F.desc("version"))
        .limit(count)
        .collect()
    )
    if len(rows) < count:
        raise ModelUnavailableError(
            f"{name} has {len(rows) or 'no'} Production version(s), but {count} must be loaded"
        )
    return [_build_model(versions, row) for row in rows]


def load_production_model(versions: DataFrame, name: str = CLASSIFIER_NAME) -> Model:
    """Load the highest Production version for serving.

    Raises ``ModelUnavailableError`` if there is none or its artifact is missing.
    """
    return load_production_models(versions, name, 1)[0]
