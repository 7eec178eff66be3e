"""DuckDB SQL equivalents of the scoring queries."""

from ebbwatch.queries.inputs_sql import (
    CUSTOMERS,
    PRODUCTION_VERSIONS,
    RECORDS,
    REQUESTS,
    SERVED_MODEL,
    dense_vectors_sql,
    feature_contributions_sql,
    request_rows_sql,
    scored_vectors_sql,
    scored_customers_sql,
)

LOGISTIC_SCORE = f"SELECT row_id, churn, margin, probability, prediction FROM {scored_vectors_sql(dense_vectors_sql('test_vectors'))}"

BATCH_PREDICT = f"""
    SELECT request_id, coalesce(position, -1) AS position, if(prediction IS NULL, 'rejected', 'ok') AS status,
        prediction, (SELECT version FROM {SERVED_MODEL}) AS model_version, 'Production' AS model_stage
    FROM {REQUESTS} LEFT JOIN {scored_vectors_sql(request_rows_sql())} USING (request_id)"""

SCORE_CUSTOMERS = f"""
    SELECT row_id, s.customer_id, probability, prediction, n_unseen, (SELECT version FROM {SERVED_MODEL}) AS model_version
    FROM subscribers s LEFT JOIN {scored_customers_sql(CUSTOMERS)} USING (row_id)"""

TOP_RISK_BY_AREA = f"""
    SELECT area, row_number() OVER (PARTITION BY area ORDER BY margin DESC, customer_id)::INT AS risk_rank,
        customer_id, probability
    FROM {scored_customers_sql(CUSTOMERS)}
    WHERE churn IS DISTINCT FROM 'Yes'
        AND row_id IN (SELECT max(row_id) FROM subscribers WHERE customer_id IS NOT NULL GROUP BY customer_id)
    QUALIFY risk_rank <= 20"""

DAILY_SCORING_BACKFILL = f"""
    SELECT r.change_date, count(*) AS n_records, count(*) FILTER (r.published_at::DATE > r.change_date) AS n_late,
        count(margin) AS n_scored, count(*) FILTER (margin > 0) AS n_churn, avg(probability) AS mean_probability
    FROM {RECORDS} r LEFT JOIN {scored_customers_sql(RECORDS)} USING (id)
    WHERE r.change_date IS NOT NULL GROUP BY r.change_date"""

_PREVIOUS_MODEL = f"""(
    FROM (FROM {PRODUCTION_VERSIONS} ORDER BY version DESC LIMIT 1 OFFSET 1)
    WHERE len(artifact.coefficients) = (SELECT len(artifact.coefficients) FROM {SERVED_MODEL}))"""

ROLLBACK_IMPACT = f"""
    SELECT caller_id, c.version AS current_version, p.version AS previous_version, count(*) AS n_rows,
        count(*) FILTER (p.margin > 0 AND c.margin <= 0) AS n_to_churn,
        count(*) FILTER (c.margin > 0 AND p.margin <= 0) AS n_to_stay,
        avg(abs(c.probability - p.probability)) AS mean_shift
    FROM {scored_vectors_sql(request_rows_sql())} c JOIN {scored_vectors_sql(request_rows_sql(), _PREVIOUS_MODEL)} p USING (caller_id, request_id, position)
    GROUP BY ALL"""

CHURN_REASONS = f"""
    SELECT row_id, row_number() OVER (PARTITION BY row_id ORDER BY effect DESC, column_name)::INT AS place,
        customer_id, probability, column_name, effect
    FROM {scored_customers_sql(CUSTOMERS)} JOIN {feature_contributions_sql(CUSTOMERS)} USING (id)
    WHERE margin > 0 AND effect > 0 QUALIFY place <= 3"""
