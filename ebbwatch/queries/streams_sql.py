"""DuckDB SQL equivalents of the streaming queries' results after all available input is processed."""

from ebbwatch.queries.inputs_sql import (
    CUSTOMERS,
    LOADS,
    RECORDS,
    REQUESTS,
    is_valid_request_sql,
    categories,
    drift,
    numbers,
    pick,
    request_rows_sql,
    scored_vectors_sql,
    scored_customers_sql,
)

STREAM_PREDICT = f"""
    WITH routed AS (
        SELECT request_id, features, version, intercept, coefficients,
            CASE WHEN version IS NULL THEN 'no_model' WHEN {is_valid_request_sql("len(coefficients)")} THEN 'ok'
                ELSE 'rejected' END AS status
        FROM {REQUESTS} r LEFT JOIN (FROM {LOADS} WHERE version IS NOT NULL OR cause = 'startup') l
            ON l.server_id = r.server_id AND tried_at <= received_at
        QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY tried_at DESC, load_id DESC) = 1)
    SELECT request_id, -1 AS position, status, NULL::DOUBLE AS prediction, version AS model_version
    FROM routed WHERE status != 'ok'
    UNION ALL
    SELECT request_id, (n - 1)::INT, status,
        (intercept + list_sum(list_transform(vector, lambda x, i: x * coefficients[i])) > 0)::DOUBLE, version
    FROM (SELECT * EXCLUDE (features), unnest(features) AS vector, generate_subscripts(features, 1) AS n
        FROM routed WHERE status = 'ok')"""

STREAM_DAILY_DRIFT = f"""
    SELECT g AS change_date, column_name, n_current, n_outside, psi, drifted
    FROM {drift(numbers(CUSTOMERS), numbers(RECORDS), "column_name", "change_date")}"""

STREAM_CUSTOMER_RISK = f"""
    SELECT customer_id, count(*) OVER (PARTITION BY customer_id) AS n_records, record_id, changed_at, probability,
        lead(probability) OVER w AS previous_probability
    FROM {scored_customers_sql(RECORDS)} WHERE customer_id IS NOT NULL AND changed_at IS NOT NULL
    WINDOW w AS (PARTITION BY customer_id ORDER BY changed_at DESC, record_id DESC)
    QUALIFY row_number() OVER w = 1"""

STREAM_HOURLY_PREDICTIONS = f"""
    SELECT date_trunc('hour', r.received_at) AS hour_start, count(DISTINCT request_id) AS n_requests,
        count(*) FILTER (margin IS NULL) AS n_rejected, count(margin) AS n_rows,
        count(*) FILTER (margin > 0) AS n_churn, avg(probability) AS mean_probability
    FROM {REQUESTS} r LEFT JOIN {scored_vectors_sql(request_rows_sql())} USING (request_id) GROUP BY hour_start"""

STREAM_ENCODER_FIT = f"""
    SELECT column_name, row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category) - 1 AS position,
        category, count(*) AS n, NULL::DOUBLE AS mean, NULL::DOUBLE AS stddev
    FROM {categories(RECORDS)} WHERE complete GROUP BY column_name, category
    UNION ALL
    SELECT column_name, 0, NULL, count(*), avg(x), coalesce(stddev_samp(x), 0)
    FROM {numbers(RECORDS)} WHERE complete GROUP BY column_name"""

STREAM_SCORE_AND_REFRESH = f"""
    WITH instants AS (SELECT DISTINCT changed_at AS last_loaded FROM stage_events WHERE model_name = 'churn_log_reg'),
    loadable AS (FROM model_versions WHERE model_name = 'churn_log_reg' AND artifact IS NOT NULL),
    loads AS (
        FROM (SELECT *, {pick("'churn_log_reg'", "e.changed_at <= i.last_loaded")} AS version FROM instants i)
        SEMI JOIN loadable USING (version)),
    routed AS (FROM {RECORDS} r ASOF LEFT JOIN loads ON r.published_at >= last_loaded)
    SELECT record_id, CASE WHEN version IS NULL THEN 'no_model' WHEN complete THEN 'ok' ELSE 'rejected' END AS status,
        version AS model_version, last_loaded, probability, prediction
    FROM routed LEFT JOIN (
        SELECT record_id, version, probability, prediction
        FROM {scored_customers_sql(RECORDS, "(FROM loadable SEMI JOIN loads USING (version))")}
    ) USING (record_id, version)"""
