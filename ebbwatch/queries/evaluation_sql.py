"""DuckDB reference SQL for the evaluation queries."""

from ebbwatch.queries.inputs_sql import (
    CUSTOMERS,
    RECORDS,
    SERVED_MODEL,
    SLOT_NAMES,
    evaluation_metrics_sql,
    dense_vectors_sql,
    scored_vectors_sql,
    scored_customers_sql,
)

_SCORED_TEST_ROWS = f"(FROM {scored_vectors_sql(dense_vectors_sql('test_vectors'))} WHERE churn IN (0, 1))"
_LABELLED_CUSTOMERS = f"(FROM {CUSTOMERS} WHERE labelled)"
_LABELLED_RECORDS = f"(FROM {RECORDS} WHERE labelled AND change_date IS NOT NULL)"
_LOADABLE_VERSIONS = (
    "(FROM model_versions WHERE model_name = 'churn_log_reg' AND artifact IS NOT NULL)"
)

ROC_PR_AREAS = f"SELECT n_positive, n_negative, auc, pr FROM {evaluation_metrics_sql(_SCORED_TEST_ROWS, 'true')}"

ROC_PR_CURVE = f"""
    WITH points AS (
        SELECT DISTINCT dense_rank() OVER w AS point_no, margin, count(*) FILTER (positive) OVER w AS tp,
            count(*) FILTER (NOT positive) OVER w AS fp
        FROM {_SCORED_TEST_ROWS} WINDOW w AS (ORDER BY margin DESC))
    SELECT *, tp / nullif(max(tp) OVER (), 0) AS tpr, fp / nullif(max(fp) OVER (), 0) AS fpr, tp / (tp + fp) AS ppv
    FROM points"""

THRESHOLD_CONFUSION = f"""
    SELECT threshold_pct,
        count(*) FILTER (flagged AND positive) AS tp, count(*) FILTER (flagged AND NOT positive) AS fp,
        count(*) FILTER (NOT flagged AND positive) AS fn, count(*) FILTER (NOT flagged AND NOT positive) AS tn,
        tp / nullif(tp + fp, 0) AS ppv, tp / nullif(tp + fn, 0) AS tpr, 2 * tp / nullif(2 * tp + fp + fn, 0) AS f1
    FROM (SELECT range::INT AS threshold_pct, positive, probability > range / 100 AS flagged
        FROM {_SCORED_TEST_ROWS}, range(5, 100, 5))
    GROUP BY threshold_pct"""

RISK_DECILES = f"""
    WITH ranked AS (
        SELECT *, 1 + 10 * (row_number() OVER (ORDER BY margin DESC, row_id) - 1) // count(*) OVER () AS decile
        FROM {_SCORED_TEST_ROWS}),
    tenths AS (
        SELECT decile::INT AS decile, count(*) AS n, count(*) FILTER (positive) AS n_positive,
            avg(probability) AS mean_probability
        FROM ranked GROUP BY ALL)
    SELECT *, (n_positive / n) / (nullif(sum(n_positive) OVER (), 0) / sum(n) OVER ()) AS lift,
        sum(n_positive) OVER (ORDER BY decile) / nullif(sum(n_positive) OVER (), 0) AS captured
    FROM tenths"""

VERSION_LEADERBOARD = f"""
    SELECT g AS version, n, auc, pr, log_loss, row_number() OVER (ORDER BY auc DESC, g DESC)::INT AS place
    FROM {evaluation_metrics_sql(scored_customers_sql(_LABELLED_CUSTOMERS, _LOADABLE_VERSIONS), "version")}"""

AREA_PERFORMANCE = f"""
    SELECT g AS area, n, n_positive, mean_probability, auc, pr FROM {evaluation_metrics_sql(scored_customers_sql(_LABELLED_CUSTOMERS), "area")}"""

DAILY_PERFORMANCE = f"""
    SELECT g AS change_date, n, n_positive, accuracy, auc, log_loss
    FROM {evaluation_metrics_sql(scored_customers_sql(_LABELLED_RECORDS), "change_date")}"""

_STAGING_VERSIONS = f"(FROM {_LOADABLE_VERSIONS} WHERE tags['stage'] = 'Staging')"
_LOG_LOSS = "greatest(if(positive, -margin, margin), 0) + ln(1 + exp(-abs(margin)))"

PROMOTION_GATE = f"""
    WITH latest AS (
        FROM {_LABELLED_RECORDS} WHERE customer_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, record_id DESC) = 1)
    SELECT version, count(*) AS n, avg(served_loss - loss) AS gain,
        stddev_samp(served_loss - loss) / sqrt(n) AS standard_error,
        if(bool_and(fits) AND gain > 2 * standard_error, 'promote', 'hold') AS decision,
        CASE WHEN NOT bool_and(fits) THEN 'other_layout' WHEN decision = 'hold' THEN 'no_clear_gain' END AS reason
    FROM (SELECT id, {_LOG_LOSS} AS served_loss FROM {scored_customers_sql("latest")})
    JOIN (SELECT id, version, {_LOG_LOSS} AS loss FROM {scored_customers_sql("latest", _STAGING_VERSIONS)}) USING (id)
    JOIN (SELECT version, {SLOT_NAMES} = (SELECT {SLOT_NAMES} FROM {SERVED_MODEL}) AS fits FROM {_STAGING_VERSIONS}) USING (version)
    GROUP BY version"""

PREDICTION_OUTCOMES = f"""
    WITH placed AS (FROM {RECORDS} WHERE customer_id IS NOT NULL AND changed_at IS NOT NULL),
    outcomes AS (
        SELECT customer_id, changed_at, max(record_id) AS record_id, arg_max(churn, record_id) AS churn
        FROM placed WHERE churn IN ('Yes', 'No') GROUP BY ALL)
    SELECT s.record_id, s.customer_id, probability, o.record_id AS outcome_record_id, o.churn AS outcome_churn,
        (epoch_us(o.changed_at) - epoch_us(s.changed_at)) // 1000000 AS wait_seconds,
        (margin > 0) = (o.churn = 'Yes') AS came_true
    FROM {scored_customers_sql("placed")} s
    ASOF LEFT JOIN outcomes o ON s.customer_id = o.customer_id AND s.changed_at < o.changed_at
    WHERE s.churn IS DISTINCT FROM 'Yes'"""
