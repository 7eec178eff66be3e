"""A pair of interpolated Kneser-Ney bigram models, one for flagged texts and one for ordinary ones.

Fitted independently, the models would differ by chance on every rare word, and that noise would outweigh the few
discriminative n-grams. Instead, both start from the same pooled counts, and each count is split between the classes.
An n-gram inherits the split of its backoff (bigram to last word, word to stem, stem to the whole sample) unless it is
significantly overrepresented in flagged texts.

All levels use continuation counts. A word or bigram counts once per distinct preceding word, so a repeated line, a
shared passage or a thousand near-duplicates of one text carry no more weight than a single occurrence. A stem counts
once per distinct word form, so the rare variants of an insult add up, but a single insult does not bias its stem.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.llm.arrays import counts_to_offsets, text_slices, to_utf8_bytes
from ebbwatch.llm.tasks import Batches, map_partitions, materialize_and_clean_shuffle
from ebbwatch.llm.words import WordSpans, extend_hash, xxh64

# With a discount of 1, a singleton bigram gives all its probability mass to the backoff and need not be stored.
DISCOUNT = 1

# Language and topic also vary within a class, which may raise a benign n-gram's odds by this factor.
CHANCE_ODDS = 1.5

# The log-likelihood ratio at which an n-gram's own counts and its backoff are weighted equally.
EVEN_EVIDENCE = 8.0

# A stem is a fixed-length word prefix, in any language. Its hash fills the upper 32 bits of the word's key, and the key
# with all lower bits set represents the stem's forms that are too rare to have their own entry.
STEM_LETTERS = 5
RARE_FORMS_KEY = 2**32 - 1

START_KEY = 0
_CHARACTER_BYTES = np.searchsorted([0, 0xC0, 0xE0, 0xF0], np.arange(256), "right")
_OTHER_SEPARATORS = r"[^\x00-\x7f\pL\pM\pN]"
_SEPARATORS_TO_SPACES = bytes(
    byte if byte >= 128 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)


def _word_keys(words: WordSpans) -> np.ndarray:
    keys = words.hashes()
    utf8_bytes = np.frombuffer(words.data, np.uint8)
    long_indices = np.flatnonzero(words.stops - words.starts > STEM_LETTERS)
    starts = ends = words.starts[long_indices]
    for _ in range(STEM_LETTERS):
        ends = ends + _CHARACTER_BYTES[utf8_bytes[ends]]
    stem_hashes = xxh64(
        words.data, starts, np.minimum(ends, words.stops[long_indices]), seed=0
    )
    keys[long_indices] = (
        stem_hashes & ~np.uint64(RARE_FORMS_KEY) | keys[long_indices] & RARE_FORMS_KEY
    )
    return keys


def extract_bigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, preceding word key and word key for each lowercased alphanumeric token."""
    normalised = to_utf8_bytes(
        pc.replace_substring_regex(pc.utf8_lower(texts), _OTHER_SEPARATORS, " ")
    )
    spans = WordSpans.of([text.translate(_SEPARATORS_TO_SPACES) for text in normalised])
    words, counts = _word_keys(spans), spans.counts
    contexts = np.roll(words, 1)
    contexts[counts_to_offsets(counts)[:-1][counts > 0]] = START_KEY
    return np.arange(len(counts)).repeat(counts), contexts, words


def _count_partition_bigrams(batches: Batches) -> Iterator[dict]:
    """Count bigrams by ``before``, a 16-bit hash of the preceding word (or the next word for a text's first bigram)."""
    for batch in batches:
        for text_slice in text_slices(batch["text"]):
            rows, contexts, words = extract_bigrams(batch["text"][text_slice])
            next_words = np.where(
                np.roll(contexts, -1) == START_KEY, contexts, np.roll(words, -1)
            )
            predecessors = np.where(
                contexts == START_KEY, next_words, np.roll(contexts, 1)
            ).astype(np.int16)
            keys = extend_hash(
                extend_hash(contexts, words), predecessors.astype(np.uint64)
            )
            _, first_indices, group_ids = np.unique(
                keys, return_index=True, return_inverse=True
            )
            yield {
                "context": contexts[first_indices].view(np.int64),
                "word": words[first_indices].view(np.int64),
                "before": predecessors[first_indices],
                "n": np.bincount(group_ids),
                "flagged": np.bincount(
                    group_ids, batch["label"][text_slice].to_numpy()[rows]
                ).astype(np.int32),
            }


def count_ngrams(sample: DataFrame) -> pa.Table:
    """Return continuation counts for the bigrams and unigrams (null ``context``) seen more than once.

    Each distinct predecessor adds one count, split between the classes in proportion to its occurrences.
    Singleton words are aggregated as the rare forms of their stem, or under a null ``word`` if the stem has only one.
    """
    bigrams = (
        map_partitions(
            sample,
            _count_partition_bigrams,
            "context long, word long, before short, n int, flagged int",
        )
        .repartition("context", "word")
        .groupBy("context", "word", "before")
        .agg((F.sum("flagged") / F.sum("n")).alias("share"))
        .groupBy("context", "word")
        .agg(F.count("*").alias("n"), F.sum("share").alias("flagged"))
    )

    def make_entry(context, word, seen, n, flagged, followers):
        values = {
            "context": context,
            "word": word,
            "seen": seen,
            "n": n,
            "flagged": flagged,
            "followers": followers,
        }
        return F.struct(*[F.lit(value).alias(name) for name, value in values.items()])

    context, word, n, flagged = map(F.col, bigrams.columns)
    entries = F.array(
        F.when(n > DISCOUNT, make_entry(context, word, n, n, flagged, 0)),
        make_entry(None, word, n, 1, flagged / n, 0),
        make_entry(
            None, context, F.when(context == START_KEY, 2).otherwise(0), 0, 0, 1
        ),
    )
    sums = [
        F.sum(name).cast("float").alias(name) for name in ("n", "flagged", "followers")
    ]
    seen = F.sum("seen").alias("seen")
    is_repeated = F.col("seen") > 1
    counts = materialize_and_clean_shuffle(
        bigrams.select(F.inline(entries))
        .filter(word.isNotNull())
        .groupBy("context", "word")
        .agg(seen, *sums)
        .groupBy(
            "context",
            F.when(is_repeated, word)
            .otherwise(word.bitwiseOR(RARE_FORMS_KEY))
            .alias("word"),
        )
        .agg(seen, *sums)
    )
    oov_counts = counts.filter(~is_repeated).agg(*sums).dropna()
    return (
        counts.filter(is_repeated)
        .drop("seen")
        .unionByName(oov_counts, allowMissingColumns=True)
        .toArrow()
    )


def smoothed_share(
    flagged: np.ndarray, n: np.ndarray, backoff: np.ndarray | float
) -> np.ndarray:
    """Return the flagged class's share of each count, smoothed towards ``backoff``.

    The share is floored at ``backoff`` so that benign text cannot offset flagged content.
    """
    chance_rate = CHANCE_ODDS * backoff / (CHANCE_ODDS * backoff + 1 - backoff)
    rate = np.clip(flagged / np.maximum(n, 1), chance_rate, 1 - 1e-12)
    log_ratio = n * (
        rate * np.log(rate / chance_rate)
        + (1 - rate) * np.log((1 - rate) / (1 - chance_rate))
    )
    weight = 1 / (1 + np.exp(EVEN_EVIDENCE - log_ratio))
    return backoff + weight * np.maximum(np.minimum(rate, 0.95) - backoff, 0) * (
        rate > chance_rate
    )


def stem_backoff(
    words: np.ndarray, n: np.ndarray, flagged: np.ndarray, prior: float
) -> np.ndarray:
    """Return each word's backoff share, interpolated between its stem's share and ``prior``.

    The two are weighted by the likelihood of the word's own counts under each.
    """
    stem_ids = np.unique(words | RARE_FORMS_KEY, return_inverse=True)[1]
    n_forms = np.where(words == words | RARE_FORMS_KEY, n, np.minimum(n, 1))
    flagged_forms = np.bincount(stem_ids, n_forms * flagged / np.maximum(n, 1))
    stem_share = smoothed_share(flagged_forms, np.bincount(stem_ids, n_forms), prior)[
        stem_ids
    ]
    log_ratio = flagged * np.log(stem_share / prior) + (n - flagged) * np.log(
        (1 - stem_share) / (1 - prior)
    )
    return prior + (stem_share - prior) * np.exp(-np.logaddexp(0, -log_ratio))


def _lookup_indices(keys: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return each query's index in the sorted ``keys``, or -1 if absent. Queries are sorted for CPU cache locality."""
    order = np.argsort(queries)
    indices = np.full(len(queries), -1)
    if len(keys):
        positions = np.searchsorted(keys, queries[order]) % len(keys)
        indices[order] = np.where(keys[positions] == queries[order], positions, -1)
    return indices


def _split_counts_by_class(counts: np.ndarray, share: np.ndarray) -> np.ndarray:
    return np.stack([counts * (1 - share), counts * share], axis=1)


@dataclass(frozen=True)
class ClassBigramModels:
    """Per-class bigram models: ``P(word | context) = direct[context, word] + backoff[context] * continuation[word]``.

    Each probability table has one column per class (ordinary, flagged) and a final row for unknown words or bigrams.
    """

    words: np.ndarray
    pairs: np.ndarray
    continuation: np.ndarray
    backoff: np.ndarray
    direct: np.ndarray

    @classmethod
    def fit(cls, sample: DataFrame) -> ClassBigramModels:
        """Fit both models on ``text`` and ``label`` (0 or 1). They have at most one entry per word of the sample."""
        counts = count_ngrams(sample)

        def get_columns(predicate: pc.Expression, *names: str) -> list[np.ndarray]:
            filtered = counts.filter(predicate).sort_by("word")
            return [filtered[name].to_numpy() for name in names]

        is_bigram = pc.field("context").is_valid()
        in_vocab = pc.field("word").is_valid()
        words, n, flagged, n_successors = get_columns(
            ~is_bigram & in_vocab, "word", "n", "flagged", "followers"
        )
        n_oov, flagged_oov = (
            column.sum(dtype=float) for column in get_columns(~in_vocab, "n", "flagged")
        )
        prior = (flagged.sum(dtype=float) + flagged_oov + 0.5) / (
            n.sum(dtype=float) + n_oov + 1
        )
        backoff_share = stem_backoff(words, n, flagged, prior)
        word_share = np.append(
            smoothed_share(flagged.astype(float), n, backoff_share), prior
        )
        continuation = _split_counts_by_class(np.append(n, n_oov + 1), word_share)
        class_totals = continuation.sum(axis=0)

        contexts, targets, n, flagged = get_columns(
            is_bigram, "context", "word", "n", "flagged"
        )
        direct = _split_counts_by_class(
            n - DISCOUNT,
            smoothed_share(
                flagged.astype(float), n, word_share[_lookup_indices(words, targets)]
            ),
        )
        backoff_mass = np.outer(
            DISCOUNT * np.maximum(np.append(n_successors, 1), 1),
            class_totals / class_totals.sum(),
        )
        totals = backoff_mass.copy()
        context_rows = _lookup_indices(words, contexts)
        np.add.at(totals, context_rows, direct)
        bigrams, order = np.unique(
            extend_hash(contexts.view(np.uint64), targets.view(np.uint64)),
            return_index=True,
        )
        direct = np.vstack([(direct / totals[context_rows])[order], [0, 0]])
        tables = continuation / class_totals, backoff_mass / totals, direct
        return cls(words, bigrams, *(table.astype(np.float32) for table in tables))

    def probabilities(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        context_rows, word_rows = (
            _lookup_indices(self.words, hashes.view(np.int64))
            for hashes in (contexts, words)
        )
        is_oov = word_rows < 0
        word_rows[is_oov] = _lookup_indices(
            self.words, words.view(np.int64)[is_oov] | RARE_FORMS_KEY
        )
        backoff_probs = self.backoff.take(
            context_rows, axis=0
        ) * self.continuation.take(word_rows, axis=0)
        return (
            self.direct.take(
                _lookup_indices(self.pairs, extend_hash(contexts, words)), axis=0
            )
            + backoff_probs
        )

    def log_likelihoods(self, texts: pa.Array) -> dict:
        """Return each text's ``n_words`` and per-word log-likelihood under the ``ordinary`` and ``flagged`` models."""
        rows, contexts, words = extract_bigrams(texts)
        n_words = np.bincount(rows, minlength=len(texts))
        log_probs = np.log(self.probabilities(contexts, words))
        ordinary, flagged = (
            np.bincount(rows, column, len(texts)) / np.maximum(n_words, 1)
            for column in log_probs.T
        )
        return {"n_words": n_words, "ordinary": ordinary, "flagged": flagged}
