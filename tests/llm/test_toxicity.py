import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ebbwatch.llm import kneser_ney, queries
from ebbwatch.llm.kneser_ney import ClassBigramModels
from ebbwatch.llm.tables import read_corpus
from ebbwatch.llm.toxicity import ToxicityScorer
from ebbwatch.runtime import create_local_df
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)

# Synthetic toxic terms. The last is toxic only as a bigram: both of its words also appear in non-toxic texts.
TOXIC_EXPRESSIONS = ["grelk", "snorv", "wet sock"]


def text_with(seed, expressions, n_words=80):
    rng = random.Random(seed)
    words = generate_text(seed, n_words).split()
    for expression in expressions:
        words.insert(rng.randrange(len(words)), expression)
    return " ".join(words)


def labels(spark, rows):
    df = create_local_df(
        spark,
        [{"doc_id": doc_id, "toxic": toxic} for doc_id, toxic in rows],
        "doc_id long, toxic int",
    )
    return with_clashing_columns(df)


@pytest.fixture(scope="module")
def scorer(spark):
    rows = [
        (
            n,
            text_with(
                n,
                [
                    "wet",
                    "sock",
                    *([TOXIC_EXPRESSIONS[n % 3]] * 2 if n % 5 == 0 else []),
                ],
            ),
        )
        for n in range(600)
    ]
    label_rows = [(n, int(n % 5 == 0)) for n in range(600)] + [
        (0, 0),
        (1, 0),
        (2, None),
        (None, 1),
        (7777, 1),
        (1000, 1),
    ]
    return ToxicityScorer.fit(
        documents(spark, rows + make_edge_case_rows()), labels(spark, label_rows)
    )


def test_probabilities_sum_to_one_per_class_and_context(scorer):
    models = scorer.models.value
    words = np.append(models.words, 12345).view(np.uint64)
    for context in [*words[::150], words[-1], np.uint64(kneser_ney.START_KEY)]:
        totals = models.probabilities(np.full(len(words), context), words).sum(axis=0)
        np.testing.assert_allclose(totals, 1, atol=1e-4)


def test_both_models_reduce_to_kneser_ney_with_single_class_training_data(spark):
    texts = [generate_text(seed, 30, "a b c") for seed in range(20)]
    train_df = create_local_df(
        spark, [{"text": text, "label": 0} for text in texts], "text string, label int"
    )
    padded = [[text.split()[1], "<s>", *text.split()] for text in texts]
    counts = Counter(
        trigram[1:]
        for trigram in {
            ngram for words in padded for ngram in zip(words, words[1:], words[2:])
        }
    )
    continuation_counts = Counter(word for _, word in counts)

    def reference_probability(context, word):
        successor_counts = [
            n for (prev_word, _), n in counts.items() if prev_word == context
        ]
        continuation_prob = continuation_counts[word] / (
            len(counts) + 1
        )  # Reserve one count for unknown words.
        return (
            max(counts[context, word] - 1, 0)
            + len(successor_counts) * continuation_prob
        ) / sum(successor_counts)

    words = generate_text("new", 25, "a b c").split()
    expected = np.mean(
        np.log(
            [reference_probability(*bigram) for bigram in zip(["<s>", *words], words)]
        )
    )
    scores = ClassBigramModels.fit(train_df).log_likelihoods(
        pa.array([", ".join(words).upper()])
    )
    np.testing.assert_allclose(
        [scores["ordinary"][0], scores["flagged"][0]], expected, rtol=1e-5
    )


def test_flags_toxic_words_and_bigrams_at_any_position_but_not_partial_matches(
    spark, scorer
):
    toxic_rows = [
        (n, text_with(f"new{n}", [term] * 2))
        for n, term in enumerate([*TOXIC_EXPRESSIONS, "“GRELK”!"])
    ]
    toxic_rows.append(
        (
            4,
            generate_text("long", 500_000)
            + " "
            + text_with("end", ["snorv"] * 15_000, 1000),
        )
    )
    clean_rows = [
        (10 + n, text_with(f"new{n}", ["wet ba", "sock"])) for n in range(20)
    ] + [(30, "never seen before")]
    docs = documents(spark, toxic_rows + clean_rows)
    assert {row.doc_id for row in scorer.score(docs).collect() if row.predicted} == {
        0,
        1,
        2,
        3,
        4,
    }
    filtered_df = scorer.drop_toxic(docs)
    assert filtered_df.dtypes == docs.dtypes and sort_rows(
        row[:2] for row in filtered_df.collect()
    ) == sort_rows(clean_rows)


def test_edge_case_rows_have_low_scores(spark, scorer):
    scored_rows = scorer.score(documents(spark, make_edge_case_rows())).collect()
    assert sort_rows(row[:1] for row in scored_rows) == sort_rows(
        row[:1] for row in make_edge_case_rows()
    )
    assert all(0 <= row.score < 0.3 for row in scored_rows)
    assert [row.score for row in scored_rows if row.doc_id in (1000, 1001, 1002)] == [
        0,
        0,
        0,
    ]
    assert scorer.score(documents(spark, [])).count() == 0


def test_toxic_near_duplicates_in_training_cause_no_false_positives_or_negatives(spark):
    rows = [(n, text_with(n, ["grelk"] * 2 if n % 5 == 0 else [])) for n in range(300)]
    rows += [
        (300 + 5 * n, f"{text_with('copied', ['grelk'] * 2)} variant{n}")
        for n in range(300)
    ]
    scorer = ToxicityScorer.fit(
        documents(spark, rows), labels(spark, [(n, int(n % 5 == 0)) for n, _ in rows])
    )
    test_df = documents(
        spark, [(1, text_with("copied", [])), (2, text_with("new", ["grelk"] * 2))]
    )
    assert {row.doc_id: row.predicted for row in scorer.score(test_df).collect()} == {
        1: 0,
        2: 1,
    }


def test_drops_no_rows_when_trained_without_labels(spark):
    docs = documents(spark, make_edge_case_rows())
    assert ToxicityScorer.fit(docs, labels(spark, [])).drop_toxic(docs).count() == len(
        make_edge_case_rows()
    )


def test_held_out_precision_and_recall_exceed_90_percent(spark, data_root):
    sf_dir = f"{data_root}/sf0.1"
    scored_df = (
        queries.toxicity(spark, sf_dir)
        .filter("held_out")
        .join(read_corpus(spark, sf_dir, "labels"), "doc_id")
    )
    confusion_matrix = Counter(
        (row.toxic, row.predicted) for row in scored_df.collect()
    )
    assert (
        confusion_matrix[1, 1] > 9 * confusion_matrix[1, 0]
        and confusion_matrix[1, 1] > 9 * confusion_matrix[0, 1]
    )


def test_rare_toxic_inflections_are_pooled_without_flagging_common_words(spark):
    # Synthetic toxic terms: one with a unique suffix on every occurrence and one with a fixed suffix.
    def make_toxic_terms(n):
        return [f"жрёлк{n}а", f"жрёлк{n}б", "snorvel"]

    rows = [
        (n, text_with(n, ["жрёлковый", *(make_toxic_terms(n) if n % 5 == 0 else [])]))
        for n in range(300)
    ]
    scorer = ToxicityScorer.fit(
        documents(spark, rows), labels(spark, [(n, int(n % 5 == 0)) for n, _ in rows])
    )
    cases = {"ЖРЁЛКАМИ": 1, "snorvel": 1, "жрёлковый": 0, "жрёлами": 0, "snorving": 0}
    test_df = documents(
        spark, [(n, text_with("new", [word] * 3)) for n, word in enumerate(cases)]
    )
    assert [
        row.predicted for row in scorer.score(test_df).orderBy("doc_id").collect()
    ] == list(cases.values())
