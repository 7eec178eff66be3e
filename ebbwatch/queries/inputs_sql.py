"""Shared fragments for the DuckDB reference SQL. Subqueries are parenthesised so they can be inlined."""

from __future__ import annotations

CATEGORICALS = "payment_method contract internet_service area senior household phone_lines support_plan handset".split()
NUMERICS = ["tenure", "monthly_charges", "total_charges"]
DECIMAL_PATTERN = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"


def finite_decimal_sql(expr: str) -> str:
    cast_expr = f"TRY_CAST(trim({expr}, ' ') AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({expr}, {DECIMAL_PATTERN}) AND isfinite({cast_expr}) THEN {cast_expr} END"


def validated_customers_sql(relation: str, id_column: str) -> str:
    """Build a subquery that adds ``id``, finite numeric values as ``x_<name>`` and validity flags to customer rows."""
    return f"""(
        SELECT *, {id_column} AS id, tenure::DOUBLE AS x_tenure,
            CASE WHEN isfinite(monthly_charges) THEN monthly_charges END AS x_monthly_charges,
            {finite_decimal_sql("total_charges")} AS x_total_charges,
            {" AND ".join(f"x_{name} IS NOT NULL" for name in NUMERICS)} AS finite,
            finite AND {" AND ".join(f"{name} IS NOT NULL" for name in CATEGORICALS)} AS complete,
            complete AND coalesce(churn IN ('Yes', 'No'), false) AS labelled, churn = 'Yes' AS positive
        FROM {relation})"""


CUSTOMERS = validated_customers_sql("subscribers", "row_id")
RECORDS = validated_customers_sql(
    """(SELECT DISTINCT *, changed_at::DATE AS change_date, date_trunc('week', changed_at)::DATE AS week_start
        FROM subscriber_feed)""",
    "record_id",
)
REQUESTS = "(SELECT DISTINCT ON (request_id) * FROM predict_requests)"
PRODUCTION_VERSIONS = "(FROM model_versions WHERE model_name = 'churn_log_reg' AND tags['stage'] = 'Production')"
SERVED_MODEL = f"(FROM {PRODUCTION_VERSIONS} ORDER BY version DESC LIMIT 1)"
SLOT_NAMES = """flatten(list_transform(artifact.encoder, lambda e:
    if(e.kind = 'one_hot', list_transform(e.categories[:-2], lambda c: e.column_name || '=' || c), [e.column_name])))"""


def categories(relation: str, columns: list[str] = CATEGORICALS) -> str:
    pairs = ", ".join(
        f"{{'column_name': '{name}', 'category': {name}::VARCHAR}}" for name in columns
    )
    return f"(SELECT *, unnest([{pairs}], recursive := true) FROM {relation})"


def numbers(relation: str) -> str:
    pairs = ", ".join(
        f"{{'column_name': '{name}', 'x': x_{name}}}" for name in NUMERICS
    )
    return f"(FROM (SELECT *, unnest([{pairs}], recursive := true) FROM {relation}) WHERE x IS NOT NULL)"


def dense_vectors_sql(table: str) -> str:
    return f"""(
        SELECT row_id, churn, churn = 1 AS positive,
            CASE WHEN features.type = 1 THEN features.values ELSE list_transform(
                range(features.size), lambda i: coalesce(features.values[list_position(features.indices, i)], 0)
            ) END AS vector
        FROM {table})"""


def slot_values_sql(vectors: str) -> str:
    return f"(SELECT *, (generate_subscripts(vector, 1) - 1)::INT AS slot, unnest(vector) AS x FROM {vectors})"


def scored_vectors_sql(vectors: str, models: str = SERVED_MODEL) -> str:
    return f"""(
        SELECT v.*, m.version,
            m.artifact.intercept
                + list_sum(list_transform(vector, lambda x, i: x * m.artifact.coefficients[i])) AS margin,
            1 / (1 + exp(-margin)) AS probability, (margin > 0)::DOUBLE AS prediction
        FROM {vectors} v, {models} m)"""


def encoded(relation: str, models: str = SERVED_MODEL) -> str:
    """Build a subquery that encodes complete rows, returning ``vector`` and ``n_unseen`` per model and ``id``."""
    return f"""(
        WITH usable AS (FROM {relation} WHERE complete),
        entries AS (
            SELECT model_name, version, generate_subscripts(artifact.encoder, 1) AS entry_no,
                unnest(artifact.encoder, max_depth := 2)
            FROM {models}),
        known AS (
            SELECT model_name, version, column_name, unnest(categories) AS category,
                generate_subscripts(categories, 1) - 1 AS code
            FROM entries),
        cells AS MATERIALIZED (
            SELECT id, column_name, category, NULL AS x FROM {categories("usable")}
            UNION ALL SELECT id, column_name, NULL, x FROM {numbers("usable")})
        SELECT model_name, version, id, count(*) FILTER (kind != 'numeric' AND code IS NULL)::INT AS n_unseen,
            flatten(list(CASE kind
                WHEN 'one_hot' THEN list_transform(range(k - 1), lambda i: (i = coalesce(code, k))::DOUBLE)
                WHEN 'indexed' THEN [coalesce(code, k)::DOUBLE]
                ELSE [CASE WHEN stddev = 0 THEN 0 ELSE (x - mean) / stddev END] END ORDER BY entry_no)) AS vector
        FROM cells
        JOIN (SELECT * EXCLUDE (categories), len(categories) AS k FROM entries) USING (column_name)
        LEFT JOIN known USING (model_name, version, column_name, category)
        GROUP BY model_name, version, id)"""


def scored_customers_sql(relation: str, models: str = SERVED_MODEL) -> str:
    return f"""(
        SELECT r.*, model_name, version, n_unseen,
            intercept + list_sum(list_transform(vector, lambda x, i: x * coefficients[i])) AS margin,
            1 / (1 + exp(-margin)) AS probability, (margin > 0)::DOUBLE AS prediction
        FROM {relation} r JOIN {encoded(relation, models)} USING (id)
        JOIN (SELECT model_name, version, artifact.intercept, artifact.coefficients FROM {models})
            USING (model_name, version))"""


def feature_contributions_sql(relation: str) -> str:
    """Build a subquery for each feature's contribution to the served model's margin.

    Contributions are computed per complete row, relative to the training mean.
    """
    return f"""(
        WITH weights AS (
            SELECT generate_subscripts(artifact.coefficients, 1) - 1 AS slot, unnest(artifact.coefficients) AS weight,
                unnest(flatten(list_transform(artifact.encoder,
                    lambda e: repeat([e.column_name], if(e.kind = 'one_hot', len(e.categories) - 1, 1))
                ))) AS column_name
            FROM {SERVED_MODEL}),
        means AS (SELECT slot, avg(x) AS mean FROM {slot_values_sql(dense_vectors_sql("train_vectors"))} GROUP BY slot)
        SELECT id, column_name, sum(weight * (x - mean)) AS effect
        FROM {slot_values_sql(encoded(relation))} JOIN weights USING (slot) JOIN means USING (slot) GROUP BY ALL)"""


def is_valid_request_sql(width: str) -> str:
    is_valid_row = (
        f"len(r) = {width} AND len(list_filter(r, lambda x: isfinite(x))) = {width}"
    )
    return f"coalesce(len(features) > 0 AND len(list_filter(features, lambda r: {is_valid_row})) = len(features), false)"


def request_rows_sql(
    width_query: str = f"SELECT len(artifact.coefficients) FROM {SERVED_MODEL}",
) -> str:
    """Build a subquery for the feature rows of requests that are valid for the given model width."""
    return f"""(
        SELECT request_id, caller_id, received_at, (generate_subscripts(features, 1) - 1)::INT AS position,
            unnest(features) AS vector
        FROM {REQUESTS}, ({width_query}) w(width) WHERE {is_valid_request_sql("width")})"""


def evaluation_metrics_sql(scored_rows: str, group_key: str) -> str:
    """Build a subquery for ``auc``, ``pr`` and other evaluation metrics per ``group_key``, aliased as ``g``."""
    return f"""(
        WITH points AS (
            SELECT {group_key} AS g, margin, count(*) FILTER (positive) AS pos, count(*) FILTER (NOT positive) AS neg
            FROM {scored_rows} GROUP BY 1, 2),
        running AS (
            SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp
            FROM points WINDOW w AS (PARTITION BY g ORDER BY margin DESC)),
        steps AS (
            SELECT *, lag(tp, 1, 0) OVER w AS last_tp, coalesce(lag(tp / (tp + fp)) OVER w, tp / (tp + fp)) AS last_ppv
            FROM running WINDOW w AS (PARTITION BY g ORDER BY margin DESC))
        SELECT g, sum(pos)::BIGINT AS n_positive, sum(neg)::BIGINT AS n_negative, n_positive + n_negative AS n,
            CASE WHEN n_positive = 0 THEN 0 WHEN n_negative = 0 THEN 1
                ELSE sum(neg * (tp + last_tp)) / 2 / n_positive / n_negative END AS auc,
            CASE WHEN n_positive = 0 THEN 0 WHEN n_negative = 0 THEN 1
                ELSE sum(pos * (tp / (tp + fp) + last_ppv)) / 2 / n_positive END AS pr,
            sum(pos * greatest(-margin, 0) + neg * greatest(margin, 0) + (pos + neg) * ln(1 + exp(-abs(margin))))
                / n AS log_loss,
            sum(CASE WHEN margin > 0 THEN pos ELSE neg END) / n AS accuracy,
            sum((pos + neg) / (1 + exp(-margin))) / n AS mean_probability
        FROM steps GROUP BY g)"""


def psi_sum_sql(expected: str, actual: str) -> str:
    e = f"greatest({expected}, 1e-6)"
    a = f"greatest({actual}, 1e-6)"
    return f"list_sum(list_sort(list(({e} - {a}) * ln({e} / {a}))))"


def bin_bounds_sql(relation: str, keys: str) -> str:
    return f"""(
        SELECT {keys}, min(x) - (min(x) = max(x))::DOUBLE / 2 AS lo, max(x) + (min(x) = max(x))::DOUBLE / 2 AS hi
        FROM {relation} GROUP BY ALL)"""


BIN_INDEX = (
    "len(list_filter(range(1, 10), lambda i: x >= lo + i * ((hi - lo) / 10)))::INT"
)
TEN_BINS = "(SELECT range::INT AS bin FROM range(10))"


def drift(baseline: str, current: str, keys: str, group_key: str = "0") -> str:
    """Build a subquery for the population stability index (``psi``) of ``x`` per ``keys`` and ``group_key``.

    ``group_key`` applies only to ``current`` and is aliased as ``g``. Bin proportions are floored at 1e-6, and
    out-of-range values are clamped to the edge bins.
    """
    return f"""(
        WITH old_values AS (FROM {baseline}), new_values AS MATERIALIZED (FROM {current}),
        bounds AS {bin_bounds_sql("old_values", keys)},
        old_bins AS (
            SELECT {keys}, {BIN_INDEX} AS bin, count(*) AS e FROM old_values JOIN bounds USING ({keys}) GROUP BY ALL),
        new_bins AS (
            SELECT {keys}, {group_key} AS g, {BIN_INDEX} AS bin, count(*) AS a, count(*) FILTER (x < lo OR x > hi) AS outside
            FROM new_values JOIN bounds USING ({keys}) WHERE g IS NOT NULL GROUP BY {keys}, g, bin),
        totals AS (
            FROM (SELECT {keys}, g, sum(a)::BIGINT AS n_current, sum(outside)::BIGINT AS n_outside
                FROM new_bins GROUP BY ALL)
            JOIN (SELECT {keys}, sum(e)::BIGINT AS n_baseline FROM old_bins GROUP BY ALL) USING ({keys}))
        SELECT {keys}, g, n_baseline, n_current, n_outside, {psi_sum_sql("e / n_baseline", "a / n_current")} AS psi,
            psi > 0.2 AS drifted
        FROM (FROM totals, {TEN_BINS}) LEFT JOIN old_bins USING ({keys}, bin) LEFT JOIN new_bins USING ({keys}, g, bin)
        GROUP BY {keys}, g, n_baseline, n_current, n_outside)"""


def pick(model_name: str, event_filter: str) -> str:
    """Build a subquery for a model's highest Production version after applying events ``e`` matching ``event_filter``."""
    return f"""(
        SELECT max(v.version) FROM model_versions v
        WHERE v.model_name = {model_name} AND 'Production' = coalesce((
            SELECT arg_max(coalesce(e.stage, ''), (e.changed_at, e.event_id)) FROM stage_events e
            WHERE e.model_name = v.model_name AND e.version = v.version AND {event_filter}), v.tags['stage']))"""


LOADS = f"""(
    SELECT l.*, m.version, m.artifact.intercept, m.artifact.coefficients
    FROM (SELECT *, {pick("'churn_log_reg'", "e.changed_at <= s.tried_at")} AS wanted FROM server_loads s) l
    LEFT JOIN (FROM model_versions WHERE model_name = 'churn_log_reg' AND artifact IS NOT NULL) m
        ON m.version = wanted)"""


def last_json_member_sql(bodies: str, key: str, non_finite: bool = False) -> str:
    """Build a subquery that validates each JSON body and extracts the last member named ``key``.

    DuckDB accepts trailing commas and any spelling of NaN, so these are checked for separately outside string literals.
    """
    tokens_expr = (
        r"regexp_replace(bare, '([^-])NaN|Infinity', '\1 0', 'g')"
        if non_finite
        else "bare"
    )
    return rf"""(
        SELECT *, regexp_replace(body, '"([^"\\]|\\.)*"', '""', 'g') AS bare,
            CASE WHEN json_valid(body) AND NOT regexp_matches({tokens_expr}, '(?i)nan|inf|,\s*[\]}}]') THEN body END AS doc,
            json_type(doc) = 'OBJECT' AS is_object,
            (SELECT arg_max({{'kind': e.type, 'text': e.value::VARCHAR}}, e.id) FROM json_each(doc) e
                WHERE e.key = '{key}') AS member
        FROM {bodies})"""
