"""Tests that each query with reference SQL returns exactly the same rows as that SQL."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from operator import itemgetter

import pytest

from ebbwatch.queries import catalogue
from tests.comparing import assert_same_rows, run_duckdb_query

CASES = {
    name: (query, sql)
    for name, query in catalogue().items()
    if not query.__module__.endswith("training")
    and (sql := getattr(import_module(f"{query.__module__}_sql"), name.upper(), None))
}

QUERIES_WITH_LARGE_TABLE_PATH = [
    "csv_ingest",
    "csv_schema_roles",
    "feature_job",
    "unseen_categories",
    "encode_with_saved",
    "score_customers",
    "area_drift",
    "retrain_calendar",
    "model_register",
    "model_save_load",
    "stale_serving",
    "stream_predict",
    "stream_score_and_refresh",
    "export_drift_job",
    "stream_customer_risk",
    "stream_encoder_fit",
]


def check(spark, name, folder):
    query, sql = CASES[name]
    assert_same_rows(query(spark, folder), run_duckdb_query(folder, sql))


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected comparisons concurrently, since a single query on tables this small leaves most cores idle."""
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            (name, fixture_name): pool.submit(
                check, spark, name, request.getfixturevalue(fixture_name)
            )
            for name, fixture_name in map(itemgetter("name", "tables"), selected_params)
        }


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_query_matches_sql(comparisons, name, tables):
    comparisons[name, tables].result()


@pytest.mark.parametrize("name", QUERIES_WITH_LARGE_TABLE_PATH)
def test_query_matches_sql_without_broadcast_or_collect(
    spark, awkward_dir, nothing_is_small, name
):
    check(spark, name, awkward_dir)
