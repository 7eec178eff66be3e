import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ebbwatch.llm import language, queries
from ebbwatch.llm.language import Landmarks, LanguageClassifier
from ebbwatch.llm.samples import find_min_sample_levels, measure_texts, sample_level
from ebbwatch.llm.tables import read_corpus
from ebbwatch.runtime import create_local_df
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)

# Syllables for three synthetic languages.
SYLLABLES = {"aa": "ba de ki lo mu", "bb": "sch tz ung ei ba", "cc": "да не ко ми ры"}


def labelled(spark, rows):
    df = create_local_df(
        spark,
        [{"text": text, "lang": lang} for text, lang in rows],
        "text string, lang string",
    )
    return with_clashing_columns(df)


def grams(text):
    data = "".join(
        char if char.isalpha() or not char.isascii() else " " for char in text.lower()
    ).encode()
    return {data[i : i + n] for n in range(1, 5) for i in range(len(data) - n + 1)}


def reference_kernel(texts, landmarks):
    return np.array(
        [
            [
                len(grams(a) & grams(b)) / max(len(grams(a)) * len(grams(b)), 1) ** 0.5
                for b in landmarks
            ]
            for a in texts
        ]
    )


@pytest.mark.parametrize("cells", [7, 2**22])
def test_kernel_counts_shared_distinct_ngrams(monkeypatch, cells):
    monkeypatch.setattr(language, "MATRIX_CELLS", cells)
    landmarks = ["banana band", "Über-all 12", "x"]
    texts = ["BANANA", "", "über", "a", "band of bananas!", "x"]
    kernel = Landmarks.of(pa.array(landmarks)).kernel(pa.array(texts))
    np.testing.assert_allclose(kernel, reference_kernel(texts, landmarks), atol=1e-6)


def test_fit_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks(spark):
    rows = [
        (generate_text(seed, 12, SYLLABLES[lang]), lang)
        for lang in SYLLABLES
        for seed in range(6)
    ]
    model = LanguageClassifier.fit(
        labelled(spark, [*rows, *rows[:3], (None, "aa"), ("123", "dd"), ("abc", None)])
    )
    train_texts = [text for text, _ in rows]
    test_texts = [
        generate_text("new", 9, syllables) for syllables in SYLLABLES.values()
    ]
    dual_coef = np.linalg.solve(
        reference_kernel(train_texts, train_texts) + 0.1 * np.eye(len(rows)),
        np.eye(3).repeat(6, axis=0),
    )
    scores = (
        next(language.ngram_feature_batches(pa.array(test_texts), model.grams))
        @ model.weights
    )
    assert model.languages == ["aa", "bb", "cc"]
    np.testing.assert_allclose(
        scores, reference_kernel(test_texts, train_texts) @ dual_coef, atol=1e-3
    )

    long_text = "ba de " + "1 " * 1_500_000 + generate_text("end", 300, SYLLABLES["cc"])
    docs = [*make_edge_case_rows(), (1, long_text)]
    predictions = model.predict(documents(spark, docs)).collect()
    expected_undetermined = [
        (doc_id, not any(map(str.isalpha, text or ""))) for doc_id, text in docs
    ]
    assert sort_rows(
        (row.doc_id, row.lang_pred == "und") for row in predictions
    ) == sort_rows(expected_undetermined)
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0 < row.score <= 1
        for row in predictions
    )
    assert [row.lang_pred for row in predictions if row.doc_id == 1] == ["cc"]


def test_empty_training_set_predicts_undetermined(spark):
    model = LanguageClassifier.fit(labelled(spark, []))
    assert sort_rows(model.predict(documents(spark, [(1, "text")])).collect()) == [
        (1, "und", 0.0)
    ]
    assert model.predict(documents(spark, [])).count() == 0


def test_sampling_respects_size_limit_and_keeps_small_strata_in_full(spark):
    df = labelled(
        spark,
        [
            (generate_text(seed, 20), "large" if seed > 9 else "small")
            for seed in range(2000)
        ]
        * 2,
    )
    levels = find_min_sample_levels(
        measure_texts(df.select("lang", "text"), 20_000), F.col("lang"), 20_000
    )
    samples = {
        lang: df.filter(
            (F.col("lang") == lang) & (sample_level(F.col("text"), 20_000) >= level)
        )
        .distinct()
        .collect()
        for lang, level in levels.items()
    }
    assert (
        len(samples["small"]) == 10
        and 16_000 < sum(len(row.text) for row in samples["large"]) <= 20_000
    )


def test_predicts_language_of_held_out_documents(spark, data_dir):
    result = (
        queries.language_id(spark, data_dir)
        .join(read_corpus(spark, data_dir), "doc_id")
        .collect()
    )
    is_correct = [row.lang_pred == row.lang for row in result if row.held_out]
    assert 0.2 < len(is_correct) / len(result) < 0.3 and np.mean(is_correct) > 0.95
