"""DuckDB reference SQL for the feature queries."""

from ebbwatch.queries.inputs_sql import (
    CATEGORICALS,
    CUSTOMERS,
    NUMERICS,
    RECORDS,
    SERVED_MODEL,
    categories,
    dense_vectors_sql,
    encoded,
    numbers,
    slot_values_sql,
)


def _vocabulary_sql(relation: str, columns: list[str]) -> str:
    return f"""(
        SELECT column_name, category, count(*) AS n,
            row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category) - 1 AS category_index
        FROM {categories(relation, columns)} WHERE category IS NOT NULL GROUP BY column_name, category)"""


def _stddev_sql(column: str) -> str:
    return (
        f"CASE WHEN min({column}) < max({column}) THEN stddev_samp({column}) ELSE 0 END"
    )


def encoder_fit_ctes(customers: str) -> str:
    """Build CTEs for the labelled rows (``kept``), their ``train`` split and the encoder fitted on it (``model``)."""
    return f"""
        kept AS (
            SELECT *, CASE WHEN ('0x' || md5('42:' || coalesce(customer_id, ''))[:8])::BIGINT % 10000 < 3000
                THEN 'test' ELSE 'train' END AS split
            FROM {customers} WHERE labelled),
        train AS (FROM kept WHERE split = 'train'),
        fitted AS (
            SELECT column_name, if(column_name IN {tuple(CATEGORICALS[:3])}, 'one_hot', 'indexed') AS kind,
                list(category ORDER BY category_index) AS categories, NULL AS mean, NULL AS stddev
            FROM {_vocabulary_sql("train", CATEGORICALS)} GROUP BY column_name
            UNION ALL
            SELECT column_name, 'numeric', NULL, avg(x), {_stddev_sql("x")}
            FROM {numbers("train")} GROUP BY column_name),
        model AS (
            SELECT '' AS model_name, 0 AS version,
                {{'encoder': list(fitted ORDER BY list_position({CATEGORICALS + NUMERICS}, column_name))}} AS artifact
            FROM fitted)"""


def feature_rows_sql(customers: str) -> str:
    """Build a subquery for the feature job's output rows, with their ``split``, ``label`` and ``vector``."""
    return f"""(
        WITH {encoder_fit_ctes(customers)}
        SELECT kept.*, vector,
            (churn != (SELECT churn FROM kept GROUP BY churn ORDER BY count(*) DESC, churn LIMIT 1))::DOUBLE AS label
        FROM kept JOIN {encoded("kept", "model")} USING (id) WHERE n_unseen = 0)"""


FEATURE_JOB = f"SELECT row_id, slot, split, label, x AS value FROM {slot_values_sql(feature_rows_sql(CUSTOMERS))}"

CATEGORY_VOCABULARY = "FROM " + _vocabulary_sql(
    f"(FROM {CUSTOMERS} WHERE x_total_charges IS NOT NULL)", [*CATEGORICALS, "churn"]
)

UNSEEN_CATEGORIES = f"""
    SELECT column_name, category, count(*) AS n_records, count(DISTINCT customer_id) AS n_customers,
        min(changed_at) AS first_seen
    FROM {categories(RECORDS)} JOIN (SELECT unnest(artifact.encoder, max_depth := 2) FROM {SERVED_MODEL}) USING (column_name)
    WHERE NOT list_contains(categories, category) GROUP BY ALL"""

ONE_HOT_KEEP_UNSEEN = f"""
    WITH vocabulary AS {_vocabulary_sql("subscribers", CATEGORICALS[:3])}
    SELECT record_id, column_name, coalesce(k, 0)::INT AS width, category_index::INT AS hot_slot
    FROM {categories(RECORDS, CATEGORICALS[:3])} LEFT JOIN vocabulary USING (column_name, category)
    LEFT JOIN (SELECT column_name, count(*) AS k FROM vocabulary GROUP BY ALL) USING (column_name)"""

STANDARD_SCALE = f"""
    SELECT record_id, {", ".join(f"if(sd_{n} = 0, 0, (x_{n} - mean_{n}) / sd_{n}) AS {n}_z" for n in NUMERICS)}
    FROM {RECORDS}, (
        SELECT {", ".join(f"avg(x_{n}) AS mean_{n}, {_stddev_sql(f'x_{n}')} AS sd_{n}" for n in NUMERICS)}
        FROM {CUSTOMERS} WHERE finite)
    WHERE finite"""

ENCODE_WITH_SAVED = (
    f"SELECT id AS record_id, slot, x AS value FROM {slot_values_sql(encoded(RECORDS))}"
)

DENSE_FEATURE_EXPORT = f"""
    SELECT 'train' AS split, row_id, slot, x AS value, churn FROM {slot_values_sql(dense_vectors_sql("train_vectors"))}
    UNION ALL SELECT 'test', row_id, slot, x, churn FROM {slot_values_sql(dense_vectors_sql("test_vectors"))}"""
