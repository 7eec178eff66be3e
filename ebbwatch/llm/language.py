"""Language identification by kernel ridge regression with a string kernel.

The kernel is the blended-spectrum presence kernel: the number of distinct byte n-grams (lengths 1 to 4) shared by two
texts, normalised so that self-similarity is 1. The Nyström method approximates each language's one-versus-rest
function using a few landmark texts, so training only needs to sum small matrices across tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.errors import InputError
from ebbwatch.llm.arrays import SLICE_BYTES, is_run_start, text_slices, to_utf8_bytes
from ebbwatch.llm.samples import find_min_sample_levels, measure_texts, sample_level
from ebbwatch.llm.tasks import map_texts, sum_batches, valid_utf8_text
from ebbwatch.operators.ordering import top_k_per_group
from ebbwatch.runtime import create_local_df, materialize

UNDETERMINED = "und"
LETTER = r"\p{L}"
MAX_GRAM_BYTES = 4
MIN_LANDMARKS_PER_LANGUAGE = 4
PREFERRED_LANDMARK_BYTES = 4096
MAX_LANDMARK_BYTES = 16 * 2**20
MATRIX_CELLS = 2**22

# This byte never occurs in UTF-8, so it is safe as a text terminator and as padding for short n-grams.
_FILLER = b"\xff"
_BLANK_NON_LETTERS = bytes(
    byte if byte >= 128 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)


def extract_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct n-grams as parallel arrays of row indices and n-grams.

    Texts are lowercased and ASCII non-letters are replaced with spaces first.
    """
    padded = [
        text + _FILLER * (MAX_GRAM_BYTES - 1)
        for text in to_utf8_bytes(pc.utf8_lower(texts))
    ]
    data = b"".join([*padded, _FILLER * MAX_GRAM_BYTES]).translate(_BLANK_NON_LETTERS)
    rows = np.arange(len(padded), dtype=np.int64).repeat([len(text) for text in padded])
    four_grams = np.ndarray(len(rows), ">u4", data, strides=(1,))
    pairs = np.sort((rows << 32 | four_grams)[four_grams >> 24 != _FILLER[0]])
    pairs_by_length = []
    for dropped_bits in range(0, 32, 8):
        pairs = pairs | (2**dropped_bits - 1)
        pairs = pairs[is_run_start(pairs)]
        pairs_by_length.append(
            pairs[(pairs >> dropped_bits).astype(np.uint8) != _FILLER[0]]
        )
    pairs = np.sort(np.concatenate(pairs_by_length), kind="stable")
    return pairs >> 32, pairs.astype(np.uint32)


def ngram_feature_batches(
    texts: pa.Array, vocabulary: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield normalised feature matrices with one row per text and one column per n-gram in ``vocabulary``."""
    rows, ngrams = extract_ngrams(texts)
    scale = 1 / np.sqrt(
        np.maximum(np.bincount(rows, minlength=len(texts)), 1), dtype=np.float32
    )
    columns = pc.index_in(ngrams, pa.array(vocabulary)).fill_null(-1).to_numpy()
    rows = rows[columns >= 0]
    columns = columns[columns >= 0]
    batch_size = max(1, MATRIX_CELLS // len(vocabulary))
    for start in range(0, len(texts), batch_size):
        cells = slice(*np.searchsorted(rows, [start, start + batch_size]))
        matrix = np.zeros(
            (min(batch_size, len(texts) - start), len(vocabulary)), np.float32
        )
        matrix[rows[cells] - start, columns[cells]] = scale[rows[cells]]
        yield matrix


@dataclass(frozen=True)
class Landmarks:
    """Landmark features stored as a sparse matrix with one row per n-gram, sorted by row."""

    count: int
    grams: np.ndarray
    gram_of: np.ndarray
    landmark_of: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Landmarks:
        landmarks, ngrams = extract_ngrams(texts)
        order = np.argsort(ngrams, kind="stable")
        vocabulary, ngram_ids = np.unique(ngrams[order], return_inverse=True)
        return cls(
            len(texts),
            vocabulary,
            ngram_ids,
            landmarks[order],
            np.bincount(landmarks)[landmarks[order]] ** -0.5,
        )

    def _blocks(self) -> Iterator[tuple[slice, np.ndarray]]:
        block_size = max(1, MATRIX_CELLS // self.count)
        for start in range(0, len(self.grams), block_size):
            cells = slice(*np.searchsorted(self.gram_of, [start, start + block_size]))
            block = np.zeros(
                (min(block_size, len(self.grams) - start), self.count), np.float32
            )
            block[self.gram_of[cells] - start, self.landmark_of[cells]] = self.values[
                cells
            ]
            yield slice(start, start + block_size), block

    def kernel(self, texts: pa.Array) -> np.ndarray:
        """Compute the kernel matrix between the texts and the landmarks."""
        batches = (
            batch
            for rows in text_slices(texts)
            for batch in ngram_feature_batches(texts[rows], self.grams)
        )
        products = [
            sum(batch[:, columns] @ block for columns, block in self._blocks())
            for batch in batches
        ]
        return np.concatenate(products).astype(np.float64)

    def times(self, coefficients: np.ndarray) -> np.ndarray:
        """Convert landmark coefficients to n-gram weights.

        ``features @ weights`` equals ``kernel(texts) @ coefficients`` but is much cheaper to compute.
        """
        return np.concatenate(
            [block @ coefficients for _, block in self._blocks()]
        ).astype(np.float32)


def _choose_landmarks(sample: DataFrame, n_per_language: int) -> pa.Array:
    """Select untruncated landmark texts for each language in hash order, ranking oversized texts last."""
    order_by = [
        F.greatest(F.octet_length("text"), F.lit(PREFERRED_LANDMARK_BYTES)),
        F.hash("text"),
        "text",
    ]
    landmarks = materialize(top_k_per_group(sample, ["lang"], order_by, n_per_language))
    if landmarks.agg(F.sum(F.octet_length("text"))).first()[0] > MAX_LANDMARK_BYTES:
        raise InputError(
            "the landmark texts are too long to send to every task: ask for fewer landmarks"
        )
    return pa.array(sorted({row.text for row in landmarks.collect()}))


@dataclass(frozen=True)
class LanguageClassifier:
    languages: list[str]
    grams: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        labelled_docs: DataFrame,
        n_landmarks: int = 384,
        ridge: float = 0.1,
        max_bytes_per_language: int = 8 * 2**20,
    ) -> LanguageClassifier:
        """Train on ``text`` and ``lang``, sampling up to ``max_bytes_per_language`` of whole texts per language.

        Rows with a null language or no letters are dropped, and the sample is deduplicated. If no rows remain,
        the returned classifier has no languages.
        """
        spark = labelled_docs.sparkSession
        text = F.col("text")
        docs = (
            labelled_docs.select(valid_utf8_text(), F.col("lang").cast("string"))
            .dropna()
            .filter(text.rlike(LETTER))
        )
        levels = find_min_sample_levels(
            measure_texts(docs, max_bytes_per_language),
            F.col("lang"),
            max_bytes_per_language,
        )
        if not levels:
            return cls([], np.empty(0, np.uint32), np.empty((0, 0), np.float32))
        languages = sorted(levels)
        thresholds = [
            {"lang": language, "floor": level} for language, level in levels.items()
        ]
        docs = docs.join(
            F.broadcast(create_local_df(spark, thresholds, "lang string, floor long")),
            "lang",
        )
        sampled_docs = docs.filter(
            sample_level(text, max_bytes_per_language) >= F.col("floor")
        )
        # Every task returns landmarks and a matrix, so give each enough text to amortise that overhead.
        n_tasks = ceil(len(languages) * max_bytes_per_language / SLICE_BYTES)
        train_docs = materialize(
            sampled_docs.select("lang", "text").distinct().coalesce(n_tasks)
        )

        landmark_texts = _choose_landmarks(
            train_docs, max(MIN_LANDMARKS_PER_LANGUAGE, n_landmarks // len(languages))
        )
        landmarks = Landmarks.of(landmark_texts)
        landmarks_bc = spark.sparkContext.broadcast(landmarks)

        def compute_moments(batch: pa.RecordBatch) -> np.ndarray:
            kernel = landmarks_bc.value.kernel(batch["text"])
            targets = np.eye(len(languages))[
                pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
            ]
            return kernel.T @ np.hstack([kernel, targets])

        moments = sum_batches(
            train_docs,
            compute_moments,
            (landmarks.count, landmarks.count + len(languages)),
        )
        landmarks_bc.unpersist()
        gram_matrix, correlations = np.hsplit(moments, [landmarks.count])
        penalty = ridge * landmarks.kernel(landmark_texts) + 1e-6 * np.eye(
            landmarks.count
        )
        return cls(
            languages,
            landmarks.grams,
            landmarks.times(np.linalg.solve(gram_matrix + penalty, correlations)),
        )

    def classify(self, texts: pa.Array) -> dict:
        if not self.languages:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
            }
        scores = np.concatenate(
            [batch @ self.weights for batch in ngram_feature_batches(texts, self.grams)]
        )
        clipped_scores = np.maximum(scores, 1e-9, dtype=np.float64)
        has_letter = (
            pc.match_substring_regex(texts, LETTER)
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        return {
            "lang_pred": np.where(
                has_letter,
                np.array(self.languages, object)[scores.argmax(axis=1)],
                UNDETERMINED,
            ),
            "score": np.where(
                has_letter,
                np.round(clipped_scores.max(axis=1) / clipped_scores.sum(axis=1), 4),
                0.0,
            ),
        }

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred`` and ``score`` for every row, including duplicates.

        Each prediction uses only the row's full text. The score is the top language's share of the positive
        one-versus-rest scores, with ties broken by language sort order. Null texts and texts without letters get
        ``und`` with score 0, as do all texts if the classifier has no languages. Empty input returns an empty
        DataFrame. Other columns are ignored regardless of name.
        """
        model_bc = docs.sparkSession.sparkContext.broadcast(self)
        schema = "lang_pred string, score double"
        prediction = map_texts(
            docs.sparkSession,
            valid_utf8_text(),
            lambda texts: model_bc.value.classify(texts),
            schema,
        )
        return docs.select("doc_id", prediction.alias("guess")).select(
            "doc_id", "guess.*"
        )
