"""DuckDB reference SQL for the run history and model registry queries."""

from ebbwatch.queries.inputs_sql import (
    CUSTOMERS,
    LOADS,
    REQUESTS,
    pick,
    scored_customers_sql,
)

_RUNS = "(SELECT DISTINCT ON (run_id) * FROM run_reports)"

RUN_METRICS = f"""
    SELECT run_id, entry.name AS metric, experiment, run_name, entry.value, entry.logged_at,
        count(*) OVER (PARTITION BY run_id, metric)::INT AS n_logged
    FROM (SELECT *, unnest(metrics) AS entry, generate_subscripts(metrics, 1) AS position FROM {_RUNS})
    QUALIFY row_number() OVER (PARTITION BY run_id, metric ORDER BY entry.logged_at DESC, position DESC) = 1"""

RUN_PARAMS = f"""
    SELECT run_id, param, experiment, value, lag(run_id) OVER w AS previous_run_id,
        previous_run_id IS NOT NULL AND value IS DISTINCT FROM lag(value) OVER w AS changed
    FROM (SELECT *, unnest(map_keys(params)) AS param, unnest(map_values(params)) AS value FROM {_RUNS})
    WINDOW w AS (PARTITION BY experiment, param ORDER BY started_at, run_id)"""

BEST_RUNS = f"""
    WITH finals AS ({RUN_METRICS})
    SELECT experiment,
        row_number() OVER (PARTITION BY experiment ORDER BY auc DESC, started_at DESC, run_id DESC)::INT AS place,
        run_id, auc, pr
    FROM {_RUNS} JOIN (SELECT run_id, value AS auc FROM finals WHERE metric = 'auc') USING (run_id)
    LEFT JOIN (SELECT run_id, value AS pr FROM finals WHERE metric = 'pr') USING (run_id)
    WHERE status = 'FINISHED' AND isfinite(auc) QUALIFY place <= 3"""

MODEL_REGISTER = f"""
    SELECT model_name,
        coalesce(highest, 0) + row_number() OVER (PARTITION BY model_name ORDER BY ended_at, run_id) AS version,
        run_id, ended_at AS created_at
    FROM (FROM {_RUNS} ANTI JOIN model_versions USING (model_name, run_id))
    LEFT JOIN (SELECT model_name, max(version) AS highest FROM model_versions GROUP BY ALL) USING (model_name)
    WHERE status = 'FINISHED' AND model_name IS NOT NULL AND ended_at IS NOT NULL"""

PRODUCTION_VERSION = """
    WITH last_events AS (
        FROM stage_events
        QUALIFY row_number() OVER (PARTITION BY model_name, version ORDER BY changed_at DESC, event_id DESC) = 1),
    staged AS (
        SELECT *, if(event_id IS NULL, tags['stage'], stage) = 'Production' AS serving
        FROM model_versions LEFT JOIN last_events USING (model_name, version))
    SELECT model_name, max(version) FILTER (tags['stage'] = 'Production') AS version_before,
        max(version) FILTER (serving) AS version_after, count(*) FILTER (serving) AS n_production,
        coalesce(arg_max(artifact IS NOT NULL, version) FILTER (serving), false) AS loadable
    FROM staged GROUP BY model_name"""

MODEL_ROLLBACK = f"""
    WITH instants AS (
        SELECT *, {pick("i.model_name", "e.changed_at < i.changed_at")} AS old_version,
            {pick("i.model_name", "e.changed_at <= i.changed_at")} AS new_version
        FROM (SELECT DISTINCT model_name, changed_at FROM stage_events) i)
    SELECT *, CASE WHEN new_version IS NULL THEN 'withdrawal' WHEN new_version < old_version THEN 'rollback'
        ELSE 'promotion' END AS kind
    FROM instants WHERE old_version IS DISTINCT FROM new_version"""

MODEL_STATUS = f"""
    WITH loads AS {LOADS},
    held AS (
        FROM loads WHERE version IS NOT NULL OR cause = 'startup'
        QUALIFY row_number() OVER (PARTITION BY server_id ORDER BY tried_at DESC, load_id DESC) = 1)
    SELECT server_id, version IS NOT NULL AS healthy, coalesce(version::VARCHAR, 'none') AS model_version,
        if(healthy, 'Production', 'none') AS model_stage, if(healthy, tried_at, NULL) AS last_loaded,
        (SELECT count(*) FROM loads l WHERE l.server_id = s.server_id AND l.version IS NULL) AS n_failed,
        (SELECT count(*) FROM {REQUESTS} r WHERE r.server_id = s.server_id) AS n_requests
    FROM (SELECT server_id FROM server_loads UNION SELECT server_id FROM predict_requests) s
    LEFT JOIN held USING (server_id)"""

_LOADABLE_PRODUCTION_VERSIONS = (
    "(FROM model_versions WHERE tags['stage'] = 'Production' AND artifact IS NOT NULL)"
)

MODEL_SAVE_LOAD = f"""
    SELECT model_name, version, width, count(margin) AS n_scored, count(*) FILTER (margin > 0) AS n_churn,
        avg(probability) AS mean_probability
    FROM (SELECT model_name, version, len(artifact.coefficients)::INT AS width FROM {_LOADABLE_PRODUCTION_VERSIONS})
    LEFT JOIN {scored_customers_sql(CUSTOMERS, _LOADABLE_PRODUCTION_VERSIONS)} USING (model_name, version) GROUP BY ALL"""

STALE_SERVING = f"""
    WITH placed AS (
        SELECT r.server_id, l.version AS held, {pick("'churn_log_reg'", "e.changed_at <= r.received_at")} AS picked
        FROM {REQUESTS} r LEFT JOIN (FROM {LOADS} WHERE version IS NOT NULL OR cause = 'startup') l
            ON l.server_id = r.server_id AND tried_at <= received_at
        QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY tried_at DESC, load_id DESC) = 1)
    SELECT server_id, count(*) AS n_requests, count(*) FILTER (held = picked) AS n_current,
        count(*) FILTER (held < picked) AS n_outdated, count(held) - n_current - n_outdated AS n_withdrawn,
        count(*) - count(held) AS n_no_model
    FROM placed GROUP BY server_id"""
