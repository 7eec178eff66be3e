import random

import pytest

import corpus_pipeline
from ebbwatch.llm import queries
from ebbwatch.runtime import create_local_df
from tests.llm.corpora import documents, make_edge_case_rows, generate_text

SHARED_PASSAGE = generate_text("shared passage", 60)
ORIGINAL_TEXT = generate_text("original", 3000)


def make_toxic_text(seed):
    """Generate text containing a synthetic toxic term."""
    words = generate_text(seed, 60).split() + ["grelk"] * 3
    random.Random(seed).shuffle(words)
    return " ".join(words)


def write_tables(spark, output_dir, rows, labels):
    documents(spark, rows).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    ).write.parquet(f"{output_dir}/documents.parquet")
    create_local_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{output_dir}/labels.parquet"
    )


def test_each_stage_removes_only_expected_content(spark, tmp_path):
    rows = [
        (i, make_toxic_text(i) if i % 5 == 0 else generate_text(i, 60))
        for i in range(200)
    ]
    labels = [{"doc_id": i, "toxic": int(i % 5 == 0)} for i in range(180)]
    rows += [
        (300, ORIGINAL_TEXT),
        (301, ORIGINAL_TEXT),
        (302, ORIGINAL_TEXT + " more"),
        *make_edge_case_rows()[:3],
    ]
    rows += [
        (310, f"{generate_text('a', 200)} {SHARED_PASSAGE}"),
        (311, f"{SHARED_PASSAGE}\n{generate_text('b', 200)}"),
    ]
    write_tables(spark, tmp_path, rows, labels)

    docs, dropped_ids = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        input_df, docs = docs, spark.read.parquet(f"{tmp_path}/{name}")
        dropped_ids[name] = {row.doc_id for row in input_df.collect()} - {
            row.doc_id for row in docs.collect()
        }
        assert name == "packing" or docs.dtypes == input_df.dtypes
    assert dropped_ids == {
        "toxicity": set(range(0, 200, 5)),
        "exact_dedup": {301, 1000, 1001},
        "simhash_near_dedup": {302},
        "substring_dedup": set(),
        "packing": set(),
    }
    modified_docs = {
        row.doc_id: (row.text, row.n_chars)
        for row in input_df.collect()
        if row.text != dict(rows)[row.doc_id]
    }
    assert modified_docs == {
        311: (generate_text("b", 200), len(generate_text("b", 200)))
    }


@pytest.mark.parametrize("rows, n_documents", [([], 0), (make_edge_case_rows(), 13)])
def test_pipeline_handles_empty_and_edge_case_input(spark, tmp_path, rows, n_documents):
    write_tables(spark, tmp_path, rows, [])
    assert (
        corpus_pipeline.run(spark, str(tmp_path)).filter("start = 0").count()
        == n_documents
    )


@pytest.mark.parametrize(
    "name, n_dropped",
    [
        ("toxicity", 0),
        ("exact_dedup", 5),
        ("simhash_near_dedup", 6),
        ("substring_dedup", 1),
        ("packing", 0),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(
    spark, tmp_path, name, n_dropped
):
    """The input has three blank texts, four identical texts (one with a null ID) and two that differ only in case."""
    write_tables(
        spark,
        tmp_path,
        rows := [*make_edge_case_rows(), (1, generate_text("long", 450_000))],
        [],
    )
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, spark.read.parquet(f"{tmp_path}/documents.parquet"), str(tmp_path)
    )
    assert (
        result_df.filter("start = 0") if name == "packing" else result_df
    ).count() == len(rows) - n_dropped


def test_operators_handle_invalid_utf8(spark, tmp_path):
    """The input texts intentionally contain invalid UTF-8."""
    docs = spark.range(8).selectExpr(
        "id AS doc_id", "concat('caf', string(X'E9'), ' ', id) AS text", "'fr' AS lang"
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    docs.selectExpr("doc_id", "0 AS toxic").write.parquet(f"{tmp_path}/labels.parquet")
    for query in (
        corpus_pipeline.run,
        queries.language_id,
        queries.byte_bpe,
        queries.licence_scan,
    ):
        assert {row.doc_id for row in query(spark, str(tmp_path)).collect()} == set(
            range(8)
        )


def test_rerun_resumes_from_failed_stage(spark, tmp_path, monkeypatch):
    def make_stage(name, condition):
        return name, lambda spark, docs, sf_dir: started_stages.append(
            name
        ) or docs.filter(condition)

    write_tables(spark, tmp_path, [(1, "a"), (2, "b"), (3, "c")], [])
    started_stages = []
    first_stage = make_stage("first", "doc_id > 1")
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [first_stage, make_stage("second", "doc_id < 3 OR raise_error('stopped')")],
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [first_stage, make_stage("second", "doc_id < 3")]
    )
    assert [
        row.doc_id
        for row in corpus_pipeline.run(
            spark, str(tmp_path), f"{tmp_path}/out"
        ).collect()
    ] == [2]
    assert started_stages == ["first", "second", "second"]
