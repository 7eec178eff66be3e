"""DuckDB reference SQL for the drift queries."""

from ebbwatch.queries.features_sql import encoder_fit_ctes
from ebbwatch.queries.ingest_sql import LINES_WITH_OPTIONAL_LABEL
from ebbwatch.queries.inputs_sql import (
    BIN_INDEX,
    CUSTOMERS,
    DECIMAL_PATTERN,
    NUMERICS,
    RECORDS,
    SLOT_NAMES,
    TEN_BINS,
    categories,
    validated_customers_sql,
    dense_vectors_sql,
    drift,
    feature_contributions_sql,
    encoded,
    last_json_member_sql,
    numbers,
    psi_sum_sql,
    bin_bounds_sql,
    request_rows_sql,
    scored_vectors_sql,
    slot_values_sql,
)

_TRAIN_SLOTS = slot_values_sql(dense_vectors_sql("train_vectors"))
_TEST_SLOTS = slot_values_sql(dense_vectors_sql("test_vectors"))
_NUMERIC_BIN_BOUNDS = f"""(
    SELECT column_name, coalesce(lo, 0) AS lo, coalesce(hi, 1) AS hi
    FROM (SELECT unnest({NUMERICS}) AS column_name)
    LEFT JOIN {bin_bounds_sql(numbers(CUSTOMERS), "column_name")} USING (column_name))"""


def _aligned_histogram_sql(baseline: str, current: str, key: str, bounds: str) -> str:
    return f"""(
        WITH bounds AS {bounds},
        placed AS (
            SELECT {key}, is_new, {BIN_INDEX} AS bin, x < lo AS below, x > hi AS above
            FROM (SELECT {key}, x, false AS is_new FROM {baseline} UNION ALL SELECT {key}, x, true FROM {current})
            JOIN bounds USING ({key}))
        SELECT {key}, bin, count(*) FILTER (NOT is_new) AS n_baseline,
            count(*) FILTER (is_new AND NOT below AND NOT above) AS n_current,
            n_baseline / nullif(sum(n_baseline) OVER w, 0) AS baseline_share,
            n_current / nullif(sum(n_current) OVER w, 0) AS current_share,
            sum(count(*) FILTER (below)) OVER w::BIGINT AS n_below,
            sum(count(*) FILTER (above)) OVER w::BIGINT AS n_above
        FROM (FROM bounds, {TEN_BINS}) LEFT JOIN placed USING ({key}, bin)
        GROUP BY {key}, bin WINDOW w AS (PARTITION BY {key}))"""


DRIFT_JOB = f"""
    SELECT slot, psi, n_outside, max(psi) OVER () AS overall_psi FROM {drift(_TRAIN_SLOTS, _TEST_SLOTS, "slot")}"""

BASELINE_HISTOGRAM = f"""
    WITH bins AS (
        SELECT column_name, bin, lo + bin * ((hi - lo) / 10) AS lower_edge,
            if(bin = 9, hi, lo + (bin + 1) * ((hi - lo) / 10)) AS upper_edge
        FROM {_NUMERIC_BIN_BOUNDS}, {TEN_BINS})
    SELECT bins.*, count(x) FILTER (x >= lower_edge AND (x < upper_edge OR bin = 9)) AS n
    FROM bins LEFT JOIN {numbers(CUSTOMERS)} USING (column_name) GROUP BY ALL"""

ALIGNED_HISTOGRAM = "FROM " + _aligned_histogram_sql(
    numbers(CUSTOMERS), numbers(RECORDS), "column_name", _NUMERIC_BIN_BOUNDS
)

PSI_STRICT = f"""
    WITH classified AS (
        SELECT slot, max(n_below + n_above) AS n_outside,
            CASE WHEN min(n_baseline + n_current) = 0 OR sum(n_current) = 0 THEN 'undefined'
                WHEN min(least(n_baseline, n_current)) = 0 THEN 'infinite' ELSE 'finite' END AS outcome,
            sum((baseline_share - current_share) * ln(nullif(baseline_share, 0) / nullif(current_share, 0))) AS plain
        FROM {_aligned_histogram_sql(_TRAIN_SLOTS, _TEST_SLOTS, "slot", bin_bounds_sql(_TRAIN_SLOTS, "slot"))} GROUP BY slot)
    SELECT slot, CASE outcome WHEN 'undefined' THEN 'NaN' WHEN 'infinite' THEN 'Infinity' ELSE plain END AS psi,
        outcome, n_outside, outcome != 'undefined' AND psi > 0.2 AS drifted
    FROM classified"""

_TENURE_BAND = "CASE WHEN tenure BETWEEN 0 AND 84 THEN len(list_filter([6, 12, 24, 48], lambda edge: tenure >= edge)) END"

TENURE_BAND_DRIFT = f"""
    WITH old_bands AS (
        SELECT {_TENURE_BAND} AS band, count(*) / sum(count(*)) OVER () AS e
        FROM subscribers WHERE band IS NOT NULL GROUP BY band),
    dated AS (SELECT week_start, {_TENURE_BAND} AS band FROM {RECORDS} WHERE tenure IS NOT NULL AND week_start IS NOT NULL),
    weeks AS (SELECT week_start, count(band) AS n_inside, count(*) - count(band) AS n_outside FROM dated GROUP BY ALL)
    SELECT week_start, n_inside, n_outside,
        CASE WHEN n_inside > 0 AND count(e) > 0 THEN {psi_sum_sql("e", "a / n_inside")} END AS psi
    FROM (FROM weeks, range(5) bands(band)) LEFT JOIN old_bands USING (band)
    LEFT JOIN (SELECT week_start, band, count(*) AS a FROM dated GROUP BY ALL) USING (week_start, band)
    GROUP BY week_start, n_inside, n_outside"""

CATEGORY_DRIFT = f"""
    WITH both_sides AS (
        SELECT *, false AS is_new FROM subscribers UNION ALL BY NAME SELECT *, true AS is_new FROM {RECORDS}),
    bins AS (
        SELECT column_name, count(*) FILTER (NOT is_new) AS e, count(*) FILTER (is_new) AS a,
            e / nullif(sum(e) OVER w, 0) AS old_share, a / nullif(sum(a) OVER w, 0) AS new_share
        FROM {categories("both_sides")} GROUP BY column_name, category WINDOW w AS (PARTITION BY column_name))
    SELECT column_name, count(*) AS n_bins, count(*) FILTER (e = 0) AS n_new, count(*) FILTER (a = 0) AS n_gone,
        {psi_sum_sql("old_share", "new_share")} AS psi, psi > 0.2 AS drifted
    FROM bins GROUP BY column_name"""

AREA_DRIFT = f"""
    SELECT area, column_name, n_baseline, n_current, psi, drifted
    FROM {drift(numbers(CUSTOMERS), numbers(RECORDS), "area, column_name")}"""

ROLLING_DRIFT = f"""
    WITH bins AS (
        SELECT change_date + days_later::INT AS day, column_name, {BIN_INDEX} AS bin,
            count(*) FILTER (days_later > 0) AS e, count(*) FILTER (days_later = 0) AS a
        FROM {numbers(RECORDS)} JOIN {_NUMERIC_BIN_BOUNDS} USING (column_name), range(8) offsets(days_later)
        WHERE change_date IS NOT NULL GROUP BY ALL),
    totals AS (
        SELECT day, column_name, sum(e)::BIGINT AS n_baseline, sum(a)::BIGINT AS n_current FROM bins GROUP BY ALL)
    SELECT day AS change_date, column_name, n_baseline, n_current,
        {psi_sum_sql("e / n_baseline", "a / n_current")} AS psi, psi > 0.2 AS drifted
    FROM bins JOIN totals USING (day, column_name) WHERE n_baseline > 0 AND n_current > 0
    GROUP BY day, column_name, n_baseline, n_current"""

_FEED_SLOTS = slot_values_sql(
    f"(SELECT week_start, vector FROM {RECORDS} JOIN {encoded(RECORDS)} USING (id))"
)

FEED_DRIFT_CHECK = f"""
    SELECT g AS week_start, slot, n_current, psi,
        if(max(psi) OVER (PARTITION BY g) > 0.2, 'retrain', 'stop') AS decision
    FROM {drift(_TRAIN_SLOTS, _FEED_SLOTS, "slot", "week_start")}"""

SCORE_DRIFT = f"""
    WITH trained AS (SELECT 0 AS slot, probability AS x FROM {scored_vectors_sql(dense_vectors_sql("train_vectors"))}),
    answered AS (SELECT 0 AS slot, probability AS x, received_at::DATE AS request_date FROM {scored_vectors_sql(request_rows_sql())})
    SELECT request_date, n_current AS n_rows, mean_probability, psi, drifted
    FROM {drift("trained", "answered", "slot", "request_date")}
    JOIN (SELECT request_date, avg(x) AS mean_probability FROM answered GROUP BY ALL) ON g = request_date"""

_REQUEST_SLOTS = slot_values_sql(
    request_rows_sql(
        f"SELECT max(len(vector)) FROM {dense_vectors_sql('train_vectors')}"
    )
)

CALLER_DRIFT = f"""
    SELECT g AS caller_id, max(n_current) AS n_rows, max(psi) AS max_psi,
        first(slot ORDER BY psi DESC, slot) AS worst_slot, sum(n_outside)::BIGINT AS n_outside
    FROM {drift(_TRAIN_SLOTS, _REQUEST_SLOTS, "slot", "caller_id")} GROUP BY g"""

DRIFT_DECISION = f"""
    WITH scores AS (
        SELECT result_id, member, CASE WHEN is_object AND member IS NULL THEN 0
            WHEN member.kind IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN TRY_CAST(member.text AS DOUBLE)
            WHEN member.kind = 'VARCHAR' AND regexp_full_match(member.text ->> '$', {DECIMAL_PATTERN})
                THEN TRY_CAST(trim(member.text ->> '$', ' ') AS DOUBLE) END AS psi
        FROM {last_json_member_sql("drift_results", "psi", non_finite=True)})
    SELECT result_id, CASE WHEN psi IS NULL THEN 'invalid' WHEN member IS NULL THEN 'missing' ELSE 'ok' END AS status,
        psi, CASE WHEN psi > 0.2 AND NOT isnan(psi) THEN 'retrain' WHEN psi IS NOT NULL THEN 'stop' END AS decision
    FROM scores"""

RETRAIN_CALENDAR = f"""
    WITH RECURSIVE daily AS (
        SELECT change_date, column_name, x, dense_rank() OVER (ORDER BY change_date) AS day_no
        FROM {numbers(RECORDS)} WHERE finite AND change_date IS NOT NULL),
    days AS (SELECT DISTINCT day_no, change_date FROM daily),
    baselines AS (
        SELECT day_no AS base, column_name, x FROM daily
        UNION ALL SELECT 0, column_name, x FROM {numbers(CUSTOMERS)} WHERE finite),
    scores AS MATERIALIZED (
        SELECT base, g AS day_no, max(n_current) AS n_current, max(psi) AS psi
        FROM {drift("baselines", "(SELECT *, unnest(range(day_no)) AS base FROM daily)", "base, column_name", "day_no")}
        GROUP BY ALL),
    chain AS (
        FROM scores WHERE day_no = 1
        UNION ALL
        SELECT s.* FROM chain c JOIN scores s ON s.day_no = c.day_no + 1 AND s.base = if(c.psi > 0.2, c.day_no, c.base))
    SELECT d.change_date, n_current, psi, if(psi > 0.2, 'retrain', 'stop') AS decision, b.change_date AS baseline_date
    FROM chain JOIN days d USING (day_no) LEFT JOIN days b ON b.day_no = base"""

DRIFT_ATTRIBUTION = f"""
    SELECT week_start, count(*) AS n_records, column_name, avg(effect) AS margin_shift
    FROM {RECORDS} JOIN {feature_contributions_sql(RECORDS)} USING (id) WHERE week_start IS NOT NULL GROUP BY ALL"""

EXPORT_DRIFT_JOB = f"""
    WITH {encoder_fit_ctes(CUSTOMERS)},
    lines AS {validated_customers_sql(f"({LINES_WITH_OPTIONAL_LABEL})", "[file_id, line_no]")}
    SELECT g AS file_id, slot, (SELECT {SLOT_NAMES} FROM model)[slot + 1] AS slot_name, n_current, psi, n_outside,
        if(max(psi) OVER (PARTITION BY g) > 0.2, 'retrain', 'stop') AS decision
    FROM {drift(slot_values_sql(encoded("train", "model")), slot_values_sql(encoded("lines", "model")), "slot", "id[1]")}"""
