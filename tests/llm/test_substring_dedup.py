import random

import pytest

from ebbwatch.llm import queries, queries_sql, substring_dedup
from ebbwatch.llm.substring_dedup import (
    doubling_levels,
    drop_repeated_passages,
    find_repeated_passages,
)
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

SHARED_PASSAGE = generate_text("passage", 60)


def expected(rows, window_size):
    def enumerate_ngrams(words):
        return enumerate(zip(*(words[offset:] for offset in range(window_size))))

    first_doc_by_ngram = {}
    for doc_id, text in sorted(rows, key=lambda row: id_order(row[0])):
        for _, words in enumerate_ngrams(split_words(text)):
            first_doc_by_ngram.setdefault(words, doc_id)
    for doc_id, text in rows:
        words = split_words(text)
        removed_positions = {
            start + offset
            for start, ngram in enumerate_ngrams(words)
            if first_doc_by_ngram[ngram] != doc_id
            for offset in range(window_size)
        }
        yield doc_id, len(words), sorted(removed_positions), [
            word for i, word in enumerate(words) if i not in removed_positions
        ]


def collect_repeated_passages(spark, rows, **options):
    for row in find_repeated_passages(documents(spark, rows), **options).collect():
        removed_positions = [
            span.start + offset for span in row.removed for offset in range(span.length)
        ]
        assert row.n_removed == len(removed_positions)
        yield row.doc_id, row.n_words, removed_positions, split_words(row.kept_text)


@pytest.mark.parametrize(
    "window, first_length, block_bytes",
    [(13, 4, 700), (13, 1, 10**6), (5, 8, 1), (1, 1, 700)],
)
def test_removed_spans_match_brute_force(spark, window, first_length, block_bytes):
    rng = random.Random(0)
    passage = SHARED_PASSAGE.split()
    rows = [
        *make_edge_case_rows(),
        *[(i, " ".join(rng.choices("ab", k=rng.randrange(60)))) for i in range(60)],
        *[
            (
                100 + n,
                f"{generate_text(n, n)}\n{' '.join(passage[n : 2 * n])}\t{generate_text(-n, n % 3)}",
            )
            for n in range(30)
        ],
        *[(200 + n, "spam " * (10 + 3 * n)) for n in range(8)],
        (90, f"{SHARED_PASSAGE} and again {SHARED_PASSAGE}"),
        (300, SHARED_PASSAGE.upper()),
    ]
    actual = collect_repeated_passages(
        spark,
        rows,
        window_words=window,
        first_length=first_length,
        block_bytes=block_bytes,
    )
    assert sort_rows(actual) == sort_rows(expected(rows, window))


def test_batched_bucket_processing_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "ENTRIES_PER_STEP", 20)
    rows = [
        (30 - i // 2, f"{generate_text(i, 15)} {SHARED_PASSAGE} {SHARED_PASSAGE}")
        for i in range(30)
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    assert sort_rows(
        collect_repeated_passages(session, rows, block_bytes=1)
    ) == sort_rows(expected(rows, 13))


def test_finds_repeated_passage_at_end_of_long_text(spark):
    rows = [
        (1, SHARED_PASSAGE),
        (2, " ".join(f"w{i}" for i in range(700_000)) + " " + SHARED_PASSAGE),
    ]
    result = (
        find_repeated_passages(documents(spark, rows))
        .orderBy("doc_id")
        .select("n_words", "removed")
        .collect()
    )
    assert [(row.n_words, list(map(tuple, row.removed))) for row in result] == [
        (60, []),
        (700_060, [(700_000, 60)]),
    ]


def test_drop_passages_preserves_whitespace_and_columns_and_shuffles_text_once(spark):
    rows = [
        (1, f" {SHARED_PASSAGE}\n"),
        (2, f"Title\n\n{SHARED_PASSAGE}\nEnd  here"),
        (3, SHARED_PASSAGE),
        (4, None),
        (5, f"Hi {SHARED_PASSAGE}\n"),
    ]
    docs = documents(spark, rows)
    deduped_df = drop_repeated_passages(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert {row.doc_id: row.text for row in deduped_df.collect()} == {
        1: rows[0][1],
        2: "Title\n\nEnd  here",
        4: None,
        5: "Hi",
    }
    assert {row[2:] for row in deduped_df.collect()} == {docs.first()[2:]}
    # The first level scans the materialized blocks; the other two levels and the removal step share one block shuffle.
    plan = get_final_plan(deduped_df)
    assert (plan.count("Scan ExistingRDD"), plan.count("ReusedExchange")) == (2, 2)


def test_level_lengths_double_up_to_window_size():
    assert [level.length for level in doubling_levels(4, 50)] == [4, 8, 16, 32, 50]


def test_empty_input_returns_no_rows(spark):
    assert find_repeated_passages(documents(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, data_dir):
    assert_same_rows(
        queries.substring_dedup(spark, data_dir),
        run_duckdb_query(data_dir, queries_sql.SUBSTRING_DEDUP),
    )
