from collections import defaultdict
from hashlib import sha256

import pytest

from ebbwatch.llm import exact_dedup, queries, queries_sql
from ebbwatch.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.comparing import assert_same_rows, run_duckdb_query
from tests.llm.corpora import (
    documents,
    get_final_plan,
    id_order,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    split_words,
)

LONG_TEXT = generate_text("long", 600_000)
ROWS = [
    *make_edge_case_rows(),
    *[
        (i, "the same beginning of many texts " + generate_text(i % 40, 5))
        for i in range(100)
    ],
    *[(i, "a hot" + " " * (i % 3) + "text") for i in range(100, 300)],
    (300, LONG_TEXT),
    (301, LONG_TEXT + "\n"),
    (302, LONG_TEXT + "."),
]


def expected(rows, prefer_longest=True):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups["".join(split_words(text))].append((doc_id, text))
    for dedup_key, group in groups.items():
        group.sort(
            key=lambda row: (-len(row[1] or "") * prefer_longest, id_order(row[0]))
        )
        for rank, (doc_id, text) in enumerate(group):
            yield (
                doc_id,
                group[0][0],
                len(group),
                rank == 0,
                sha256(dedup_key.encode()).hexdigest(),
            ), text


@pytest.mark.parametrize(
    "n_ranges, prefer_longest", [(1, True), (5, False), (23, True)]
)
def test_duplicate_groups_match_reference_regardless_of_partitioning(
    spark, n_ranges, prefer_longest
):
    actual = find_exact_duplicates(
        documents(spark, ROWS), prefer_longest, n_ranges
    ).collect()
    assert sort_rows(actual) == sort_rows(
        row for row, _ in expected(ROWS, prefer_longest)
    )


def test_drop_duplicates_keeps_one_full_row_per_group(spark):
    docs = documents(spark, ROWS)
    deduped_df = drop_exact_duplicates(docs, n_ranges=11)
    assert deduped_df.dtypes == docs.dtypes
    assert sort_rows(row[:2] for row in deduped_df.collect()) == sort_rows(
        (row[0], text) for row, text in expected(ROWS) if row[3]
    )
    plan = get_final_plan(deduped_df)
    assert "ReusedExchange" in plan and "Python" not in plan and "Arrow" not in plan


def test_hot_key_is_spread_across_range_partitions(spark):
    docs = documents(
        spark, [(i, "hot" if i % 2 else generate_text(i, 8)) for i in range(2000)]
    )
    sizes = [
        row["count"]
        for row in exact_dedup._range_partition(docs, 20)
        .groupBy("range")
        .count()
        .collect()
    ]
    assert len(sizes) == 20 and max(sizes) < 200


def test_empty_input_returns_no_rows(spark):
    assert (
        find_exact_duplicates(documents(spark, [])).count()
        == drop_exact_duplicates(documents(spark, [])).count()
        == 0
    )


def test_query_matches_reference_sql(spark, data_dir):
    assert_same_rows(
        queries.exact_dedup(spark, data_dir),
        run_duckdb_query(data_dir, queries_sql.EXACT_DEDUP),
    )
