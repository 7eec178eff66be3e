"""Track current and historical Production versions, and the version loaded on each server.

A version's initial stage comes from its tag, and its stage events apply in ``changed_at``, then ``event_id``
order. A model's *active version* is its highest version in Production. Model names, tag keys and stages must
match exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbwatch.functions.times import to_ticks
from ebbwatch.operators.intervals import MAX_TICK, max_over_covering_intervals
from ebbwatch.operators.joins import as_of_join
from ebbwatch.operators.models import PRODUCTION, STAGE_TAG
from ebbwatch.operators.reshaping import deduplicate_by_key
from ebbwatch.runtime import materialize, run_concurrently

VERSION_KEYS = ["model_name", "version"]


def in_production() -> Column:
    return F.col("tags")[STAGE_TAG].eqNullSafe(PRODUCTION)


def apply_stage_events(versions: DataFrame, events: DataFrame) -> DataFrame:
    """Update each version's stage tag from its latest event, if any, preserving its other tags.

    ``last_event`` records the latest event applied to each version, so stale and duplicate events are ignored.
    """
    latest_events = events.groupBy(*VERSION_KEYS).agg(
        F.max(F.struct("changed_at", "event_id", "stage")).alias("event")
    )
    stage = F.col("event.stage")
    event_key = F.struct("event.changed_at", "event.event_id")
    other_tags = F.map_filter("tags", lambda key, _: key != STAGE_TAG)
    stage_tag = F.create_map(F.lit(STAGE_TAG), stage)
    tags = F.when(stage.isNull(), other_tags).otherwise(
        F.coalesce(F.map_concat(other_tags, stage_tag), stage_tag)
    )
    is_newer_event = F.isnotnull("event") & (
        F.isnull("last_event") | (event_key > F.col("last_event"))
    )
    updates = {"tags": tags, "last_event": event_key}
    merged_columns = {
        name: F.when(is_newer_event, value).otherwise(F.col(name))
        for name, value in updates.items()
    }
    return (
        versions.join(latest_events, VERSION_KEYS, "left")
        .withColumns(merged_columns)
        .drop("event")
    )


def picks(versions: DataFrame) -> DataFrame:
    """Return each model's active ``version``, its ``n_production`` count and whether that version is ``loadable``."""
    production_version = F.when(in_production(), F.col("version"))
    return versions.groupBy("model_name").agg(
        F.max(production_version).alias("version"),
        F.count(production_version).alias("n_production"),
        F.max_by(F.isnotnull("artifact"), production_version)
        .eqNullSafe(True)
        .alias("loadable"),
    )


def _build_production_intervals(versions: DataFrame, events: DataFrame) -> DataFrame:
    """Return the intervals during which each version was in Production.

    When events share a timestamp, only the last takes effect because the others produce empty intervals.
    """
    initial_states = versions.select(
        *VERSION_KEYS, F.lit(0).alias("start"), in_production().alias("serving")
    )
    transitions = events.join(versions, VERSION_KEYS, "semi").select(
        *VERSION_KEYS,
        to_ticks(F.col("changed_at")).alias("start"),
        F.col("stage").eqNullSafe(PRODUCTION).alias("serving"),
        "event_id",
    )
    next_start = F.lead("start").over(
        Window.partitionBy(*VERSION_KEYS).orderBy("start", "event_id")
    )
    intervals = transitions.unionByName(initial_states, allowMissingColumns=True)
    return intervals.withColumn("end", F.coalesce(next_start, F.lit(MAX_TICK))).filter(
        "serving"
    )


def add_production_version_as_of(
    df: DataFrame, versions: DataFrame, events: DataFrame
) -> DataFrame:
    """Add ``version``, the active version of each row's ``model_name`` as of its ``tick`` (inclusive)."""
    return max_over_covering_intervals(
        df, _build_production_intervals(versions, events), "model_name", "version"
    )


def detect_production_changes(versions: DataFrame, events: DataFrame) -> DataFrame:
    """Return each change to a model's active version, classified as a promotion, rollback or withdrawal."""
    before_and_after = events.selectExpr(
        "model_name", "changed_at", "explode(array(-1, 0)) AS shift"
    )
    active_versions = add_production_version_as_of(
        before_and_after.withColumn(
            "tick", to_ticks(F.col("changed_at")) + F.col("shift")
        ),
        versions,
        events,
    )
    transitions = active_versions.groupBy("model_name", "changed_at").agg(
        F.min_by("version", "shift").alias("old_version"),
        F.max_by("version", "shift").alias("new_version"),
    )
    old_version = F.col("old_version")
    new_version = F.col("new_version")
    change_type = (
        F.when(new_version.isNull(), "withdrawal")
        .when(new_version < old_version, "rollback")
        .otherwise("promotion")
    )
    return transitions.filter(~old_version.eqNullSafe(new_version)).withColumn(
        "kind", change_type
    )


def resolve_load_outcomes(
    loads: DataFrame, versions: DataFrame, events: DataFrame, model_name: str
) -> DataFrame:
    """Add the loaded ``model_version`` and weights to each load attempt, or nulls if the attempt failed.

    ``takes_effect`` is false for a failed refresh, which leaves the server's previous model in place. A failed
    startup does take effect: it leaves the server without a model.
    """
    versions = versions.filter(F.col("model_name") == model_name)
    attempts = loads.withColumns(
        {"model_name": F.lit(model_name), "tick": to_ticks(F.col("tried_at"))}
    )
    loadable = versions.filter("artifact IS NOT NULL").select(
        "version",
        F.col("version").alias("model_version"),
        "artifact.intercept",
        "artifact.coefficients",
    )
    takes_effect = (F.isnotnull("model_version") | (F.col("cause") == "startup")).alias(
        "takes_effect"
    )
    outcomes = add_production_version_as_of(attempts, versions, events).join(
        loadable, "version", "left"
    )
    return outcomes.select(
        *loads.columns, "model_version", "intercept", "coefficients", takes_effect
    )


def get_loaded_model_history(outcomes: DataFrame) -> DataFrame:
    """Return the history of models loaded on each server, where ``since`` is the time each load took effect."""
    loaded_model = F.max_by(
        F.struct("model_version", "intercept", "coefficients"), "load_id"
    ).alias("held")
    grouped_loads = outcomes.filter("takes_effect").groupBy(
        "server_id", F.col("tried_at").alias("since")
    )
    return grouped_loads.agg(loaded_model).select("server_id", "since", "held.*")


def summarize_server_status(outcomes: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each server's health after its latest load, along with its failed load and request counts."""
    effective_load = F.when(
        F.col("takes_effect"), F.struct("tried_at", "load_id", "model_version")
    )
    server_states = outcomes.groupBy("server_id").agg(
        F.max(effective_load).alias("held"),
        F.count_if(F.isnull("model_version")).alias("n_failed"),
    )
    request_counts = requests.groupBy("server_id").agg(
        F.count_distinct("request_id").alias("n_requests")
    )
    is_healthy = F.isnotnull("held.model_version")
    return server_states.join(request_counts, "server_id", "full").select(
        "server_id",
        is_healthy.alias("healthy"),
        F.when(is_healthy, F.col("held.model_version").cast("string"))
        .otherwise("none")
        .alias("model_version"),
        F.when(is_healthy, PRODUCTION).otherwise("none").alias("model_stage"),
        F.when(is_healthy, F.col("held.tried_at")).alias("last_loaded"),
        F.coalesce("n_failed", F.lit(0)).alias("n_failed"),
        F.coalesce("n_requests", F.lit(0)).alias("n_requests"),
    )


def summarize_staleness(
    requests: DataFrame,
    loads: DataFrame,
    versions: DataFrame,
    events: DataFrame,
    model_name: str,
) -> DataFrame:
    """Count each server's requests by how its loaded version compared with the active version at request time.

    The loaded version is current (the active version), outdated (lower), withdrawn (higher, or no version is
    active, so it has left Production) or missing.
    """
    versions = versions.filter(F.col("model_name") == model_name)
    loaded_history = get_loaded_model_history(
        resolve_load_outcomes(loads, versions, events, model_name)
    ).select("server_id", "since", "model_version")
    initial_active = picks(versions).selectExpr(
        "model_name", "timestamp_ntz'0001-01-01' AS since", "version AS pick"
    )
    active_history = initial_active.union(
        detect_production_changes(versions, events).select(
            "model_name", "changed_at", "new_version"
        )
    )
    loaded_history, active_history = run_concurrently(
        requests.sparkSession,
        lambda: materialize(loaded_history.withColumn("model_name", F.lit(model_name))),
        lambda: materialize(active_history),
    )
    unique_requests = deduplicate_by_key(
        requests, "request_id", "server_id", "received_at"
    )
    joined = as_of_join(
        as_of_join(unique_requests, "received_at", loaded_history, "server_id"),
        "received_at",
        active_history,
        "model_name",
    )
    loaded_version = F.col("model_version")
    active_version = F.col("pick")
    return joined.groupBy("server_id").agg(
        F.count("*").alias("n_requests"),
        F.count_if(loaded_version == active_version).alias("n_current"),
        F.count_if(loaded_version < active_version).alias("n_outdated"),
        F.count_if(
            loaded_version.isNotNull()
            & (active_version.isNull() | (loaded_version > active_version))
        ).alias("n_withdrawn"),
        F.count_if(loaded_version.isNull()).alias("n_no_model"),
    )
