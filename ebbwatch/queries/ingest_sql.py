"""DuckDB reference SQL for the ingestion queries."""

from ebbwatch.customers import COLUMN_NAMES, CUSTOMER_COLUMNS
from ebbwatch.queries.inputs_sql import (
    CUSTOMERS,
    DECIMAL_PATTERN,
    REQUESTS,
    categories,
    finite_decimal_sql,
    last_json_member_sql,
)

_CSV_FIELD_PATTERN = '("([^"]|"")*"|[^",]*)'
_SPLIT_LINES = f"""
    split_lines AS (
        SELECT *, list_transform(
            regexp_extract_all(line || ',', '{_CSV_FIELD_PATTERN},', 1),
            lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END) AS fields
        FROM export_lines WHERE line != '' AND regexp_full_match(line, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*')),
    headers AS (SELECT file_id, line AS header, fields AS names FROM split_lines WHERE line_no = 1),
    data_lines AS (FROM split_lines JOIN headers USING (file_id) WHERE line != header AND len(fields) = len(names))"""


def _cast_field_sql(header: str, dtype: str) -> str:
    expr = f"nullif(fields[list_position(names, '{header}')], '')"
    if dtype == "int":
        return f"CASE WHEN regexp_full_match({expr}, ' *[+-]?[0-9]+ *') THEN TRY_CAST({expr} AS INT) END"
    return finite_decimal_sql(expr) if dtype == "double" else expr


_TYPED_COLUMNS = [
    f"{_cast_field_sql(header, dtype)} AS {name}"
    for name, header, dtype in CUSTOMER_COLUMNS
]
_UNIQUE_HEADER_CHECKS = [
    f"len(list_filter(names, lambda n: n = '{column.header}')) = 1"
    for column in CUSTOMER_COLUMNS
]

CSV_INGEST = f"""
    WITH {_SPLIT_LINES}
    SELECT file_id, line_no, {", ".join(_TYPED_COLUMNS)} FROM data_lines WHERE {" AND ".join(_UNIQUE_HEADER_CHECKS)}"""

# The label is the last column, so skipping the last header check makes it optional.
LINES_WITH_OPTIONAL_LABEL = f"""
    WITH {_SPLIT_LINES}
    SELECT file_id, line_no, {", ".join(_TYPED_COLUMNS)} FROM data_lines
    WHERE {" AND ".join(_UNIQUE_HEADER_CHECKS[:-1])} AND len(list_filter(names, lambda n: n = 'Churn')) <= 1"""

CSV_SCHEMA_ROLES = f"""
    WITH {_SPLIT_LINES},
    cells AS (SELECT file_id, generate_subscripts(fields, 1) - 1 AS position, unnest(fields) AS cell FROM data_lines),
    named AS (SELECT file_id, generate_subscripts(names, 1) - 1 AS position, unnest(names) AS column_name FROM headers)
    SELECT file_id, position::INT AS position, column_name, count(cell) AS n_values,
        CASE WHEN count(cell) = 0 THEN 'string'
            WHEN bool_and(regexp_full_match(cell, '[+-]?[0-9]+') AND TRY_CAST(cell AS INT) IS NOT NULL) THEN 'int'
            WHEN bool_and(regexp_full_match(cell, '[+-]?[0-9]+') AND TRY_CAST(cell AS BIGINT) IS NOT NULL) THEN 'bigint'
            WHEN bool_and(regexp_full_match(cell, {DECIMAL_PATTERN}) OR cell IN ('NaN', 'Infinity', '-Infinity')) THEN 'double'
            ELSE 'string' END AS inferred_type,
        CASE WHEN column_name = 'customerID' THEN 'identifier' WHEN column_name = 'Churn' THEN 'label'
            WHEN column_name IN ('tenure', 'MonthlyCharges', 'TotalCharges') THEN 'numeric'
            WHEN column_name IN ('PaymentMethod', 'Contract', 'InternetService') THEN 'one_hot'
            ELSE 'indexed' END AS column_role
    FROM named LEFT JOIN (FROM cells WHERE cell != '') USING (file_id, position)
    GROUP BY file_id, position, column_name"""

CLEAN_CHARGES = f"""
    SELECT row_id, customer_id, TRY_CAST(trim(total_charges, ' ') AS DOUBLE) AS total_charges FROM subscribers
    WHERE regexp_full_match(total_charges, {DECIMAL_PATTERN}) OR regexp_full_match(total_charges, '(?i) *[+-]?inf(inity)? *')"""

INPUT_VALIDATION_REPORT = f"""
    WITH classified AS (
        SELECT row_id, column_name, category, category IS NOT NULL AND CASE column_name
            WHEN 'monthly_charges' THEN x_monthly_charges IS NULL WHEN 'total_charges' THEN x_total_charges IS NULL
            WHEN 'churn' THEN churn NOT IN ('Yes', 'No')
            WHEN 'customer_id' THEN count(*) OVER (PARTITION BY column_name, category) > 1 ELSE false END AS invalid
        FROM {categories(CUSTOMERS, list(COLUMN_NAMES))})
    SELECT column_name, count(*) AS n_rows, count(*) - count(category) AS n_null,
        count(*) FILTER (invalid) AS n_invalid,
        CASE WHEN column_name NOT IN ('tenure', 'monthly_charges', 'total_charges')
            THEN count(DISTINCT category) END AS n_distinct,
        min(row_id) FILTER (invalid OR category IS NULL) AS first_bad_row
    FROM classified GROUP BY column_name"""

REQUEST_PARSE = rf"""
    WITH matrices AS (
        SELECT body_id, doc,
            CASE WHEN regexp_full_match(member.text, '\[(\[[-+0-9.eE,]*\],?)*\]')
                THEN TRY_CAST(member.text AS DOUBLE[][]) END AS matrix
        FROM {last_json_member_sql("(SELECT DISTINCT body_id, body FROM request_bodies)", "features")})
    SELECT body_id,
        CASE WHEN doc IS NULL THEN 'bad_json' WHEN matrix IS NULL THEN 'bad_schema'
            WHEN len(matrix[1]) > 0 AND list_unique(list_transform(matrix, lambda r: len(r))) = 1 THEN 'ok'
            ELSE 'bad_shape' END AS status,
        CASE WHEN status = 'ok' THEN len(matrix)::INT END AS n_rows,
        CASE WHEN status = 'ok' THEN len(matrix[1])::INT END AS width,
        CASE WHEN status = 'ok' THEN list_sum(list_transform(flatten(matrix), lambda x: abs(x))) END AS abs_sum
    FROM matrices"""

SIGNATURE_CHECK = f"""
    WITH classified AS (
        SELECT version, width, CASE WHEN coalesce(len(features), 0) = 0 THEN 'empty'
            WHEN len(list_filter(features, lambda r: len(r) = width)) < len(features) THEN 'wrong_width'
            WHEN len(list_filter(flatten(features), lambda x: isfinite(x))) < width * len(features) THEN 'bad_value'
            END AS fault
        FROM {REQUESTS}, (
            SELECT version, len(artifact.coefficients)::INT AS width FROM model_versions
            WHERE model_name = 'churn_log_reg' AND artifact IS NOT NULL))
    SELECT version, width, count(*) FILTER (fault = 'empty') AS n_empty,
        count(*) FILTER (fault = 'wrong_width') AS n_wrong_width, count(*) FILTER (fault = 'bad_value') AS n_bad_value,
        count(*) FILTER (fault IS NULL) AS n_accepted
    FROM classified GROUP BY ALL"""

SUBSCRIBER_UPSERT = f"""
    SELECT {", ".join(COLUMN_NAMES)}, changed_at
    FROM (FROM subscriber_feed WHERE changed_at IS NOT NULL UNION ALL BY NAME FROM subscribers)
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY changed_at DESC NULLS LAST, record_id DESC, row_id DESC) = 1"""
