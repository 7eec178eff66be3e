"""Model registry backed by a table of versions and tags, plus an artifact directory per saved model."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.errors import ModelUnavailableError
from ebbwatch.operators.encoding import Encoder
from ebbwatch.operators.models import CLASSIFIER_NAME, Classifier, Model
from ebbwatch.operators.runs import assign_new_versions
from ebbwatch.operators.stages import VERSION_KEYS, apply_stage_events
from ebbwatch.runtime import create_local_df, now
from ebbwatch.sources import artifacts
from ebbwatch.sources.keyed_table import KeyedTable
from ebbwatch.sources.load_log import LoadLog
from ebbwatch.sources.tables import SCHEMAS

_SCHEMA = f"{SCHEMAS['model_versions']}, location string, last_event struct<changed_at timestamp_ntz, event_id bigint>"


class ModelRegistry:
    """Manages model versions. New versions have no stage, so they don't affect serving until ``set_stage``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.table = KeyedTable(spark, f"{root}/versions", _SCHEMA, VERSION_KEYS)
        self.loads = LoadLog(spark, f"{root}/loads")

    def versions(self) -> DataFrame:
        return self.table.read()

    def adopt(self, versions: DataFrame) -> None:
        """Import versions from another registry, skipping any that already exist."""
        self.table.append(versions.join(self.versions(), VERSION_KEYS, "anti"))

    def folder(self, name: str, version: int) -> str:
        """Return the artifact path. Names differing only in case or punctuation don't collide on any file system."""
        if not re.fullmatch(r"[a-z][a-z0-9_]{0,79}", name):
            name = f"{re.sub('[^a-z0-9_]+', '-', name.lower())[:40]}-{hashlib.sha256(name.encode()).hexdigest()[:16]}"
        return f"{self.root}/models/{name}/{version}"

    def save(self, model: Model, input_example: list[dict] | None = None) -> str:
        """Save the model artifact without registering a version, and return its path."""
        model_path = self.folder(model.name, model.version)
        artifacts.save_model(self.spark, model, model_path, input_example)
        return model_path

    def load_saved(self, name: str, version: int) -> Model:
        """Load a model directly from its artifact path, whether or not it is registered."""
        return artifacts.load_model(self.spark, self.folder(name, version))

    def _find(self, name: str, condition: Column) -> Model | None:
        models = artifacts.load_available_models(
            self.versions().filter((F.col("model_name") == name) & condition)
        )
        return models[0] if models else None

    def load(self, name: str, version: int) -> Model:
        """Load a registered version, whether it was saved in this registry or imported with its artifact."""
        model = self._find(name, F.col("version") == version)
        if model is None:
            raise ModelUnavailableError(
                f"{name} version {version} is not registered, or its artifact is lost"
            )
        return model

    def registered_by(self, name: str, run_id: int) -> Model | None:
        """Return the model registered by a previous attempt of this run, if any."""
        return self._find(name, F.col("run_id") == run_id)

    def production(self, name: str = CLASSIFIER_NAME) -> Model:
        return artifacts.load_production_model(self.versions(), name)

    def register(
        self,
        name: str,
        run_id: int,
        classifier: Classifier | None = None,
        encoder: Encoder | None = None,
        input_example: list[dict] | None = None,
    ) -> int:
        """Save a run's model before registering it as the next version. Retries return the same version."""
        versions_df = self.versions().filter(F.col("model_name") == name)
        max_version, existing_version = versions_df.agg(
            F.max("version"), F.max(F.when(F.col("run_id") == run_id, F.col("version")))
        ).first()
        if existing_version is not None:
            return existing_version
        version = (max_version or 0) + 1
        row = {
            "model_name": name,
            "version": version,
            "run_id": run_id,
            "created_at": now(),
            "tags": [],
            "artifact": vars(classifier) if classifier else {},
            "location": self.save(
                Model(name, version, classifier, encoder), input_example
            ),
        }
        self.table.append(create_local_df(self.spark, [row], _SCHEMA))
        return version

    def register_runs(self, reports: DataFrame) -> None:
        """Register a version for each finished run that doesn't have one, in a single commit."""
        self.table.append(assign_new_versions(reports, self.versions()))

    def apply_events(self, events: DataFrame) -> None:
        """Merge stage changes into the tags. Rewrites the whole table, since reads far outnumber tag updates."""
        self.table.replace(apply_stage_events(self.versions(), events))

    def set_stage(self, name: str, version: int, stage: str | None) -> None:
        """Promote or archive a version, or clear its stage with None. To roll back, archive the Production version."""
        if (
            self.versions()
            .filter((F.col("model_name") == name) & (F.col("version") == version))
            .isEmpty()
        ):
            raise ModelUnavailableError(f"{name} version {version} is not registered")
        event = {
            "event_id": 0,
            "changed_at": now(),
            "model_name": name,
            "version": version,
            "stage": stage,
        }
        self.apply_events(create_local_df(self.spark, [event], SCHEMAS["stage_events"]))
