"""Substring deduplication by window doubling: removes passages that already appear in an earlier document.

A long window can repeat only if the shorter windows inside it do. All short windows are therefore counted first, and
only the repeated ones are extended to twice the length, until the full length is reached. A block of documents is
skipped once it has no candidates left.

Each level is a request/response exchange between blocks, which hold the texts, and buckets, which partition the window
hashes. A block deduplicates locally and sends each window once, so even a passage found in a third of all documents
costs one entry per block. Levels before the last send three-byte hashes, because a false positive there only adds a
candidate for the next level. The last level compares 96 bits within a bucket. The first level's shuffle is by far the
largest and is cleaned up as soon as its responses are materialized. The other levels reuse one shuffle of the
compressed texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from ebbwatch.errors import InputError
from ebbwatch.llm.arrays import (
    counts_to_offsets,
    pack,
    concat_ranges,
    is_run_start,
    text_slices,
    unpack,
    to_utf8_bytes,
)
from ebbwatch.llm.tasks import (
    Batches,
    map_groups,
    map_partitions,
    get_shuffle_partitions,
    materialize_and_clean_shuffle,
)
from ebbwatch.llm.words import WordSpans, extend_hash, xxh64
from ebbwatch.runtime import materialize

BLOCK_BYTES = 4 * 2**20
BLOCKS_PER_BUCKET = 2
ENTRIES_PER_STEP = 2**21

# Positions are shuffled as two 16-bit halves, because the high half rarely changes and compresses very well.
_QUESTIONS = "bucket int, block long, low binary, high binary, key binary, check binary, owner binary"
_ANSWERS = "block long, low binary, high binary, back binary"
_RESULT = "n_words long, n_removed long, removed array<struct<start: long, length: long>>, kept_text string"
_SHORT_KEY_BYTES = 3
_NOTE_ENTRIES = 2048
_NO_OWNER = np.iinfo(np.int64).max

Entries = dict[str, np.ndarray]


@dataclass(frozen=True)
class DoublingLevel:
    """One doubling step, which extends windows from ``previous`` to ``length`` words. ``full`` is the target length."""

    previous: int | None
    length: int
    full: int

    @property
    def is_last(self) -> bool:
        return self.length == self.full


def doubling_levels(first_length: int, full_length: int) -> list[DoublingLevel]:
    levels = [DoublingLevel(None, min(first_length, full_length), full_length)]
    while not levels[-1].is_last:
        levels.append(
            DoublingLevel(
                levels[-1].length, min(2 * levels[-1].length, full_length), full_length
            )
        )
    return levels


def _rebatch_into_blocks(block_bytes: int, batches: Batches) -> Batches:
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        blocks = [
            rows[row_slice] for row_slice in text_slices(rows["text"], block_bytes)
        ]
        yield from blocks[:-1]
        pending = blocks[-1:]
        if pending and pending[0].nbytes >= block_bytes:
            yield pending.pop()
    yield from pending


def _serialise_blocks(block_bytes: int, batches: Batches) -> Iterator[dict]:
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3), use_threads=False)
    for rows in _rebatch_into_blocks(block_bytes, batches):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
            writer.write_batch(rows)
        yield {"rows": [sink.getvalue().to_pybytes()], "n_bytes": [rows["text"].nbytes]}


def _deserialise_block(payload: pa.Scalar) -> pa.RecordBatch:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(payload.as_py(), options=options).read_next_batch()


def _take(entries: Entries, rows: np.ndarray) -> Entries:
    return {name: column[rows] for name, column in entries.items()}


def _pack_positions(positions: np.ndarray, offsets: np.ndarray) -> dict:
    halves = {"low": positions, "high": positions >> 16}
    return {
        name: pack(half.astype(np.uint16), offsets) for name, half in halves.items()
    }


def _unpack_positions(packets: pa.RecordBatch) -> np.ndarray:
    return unpack(packets["high"], np.uint16).astype(np.int32) << 16 | unpack(
        packets["low"], np.uint16
    )


def _resolve_matched_positions(responses: pa.ListScalar) -> np.ndarray:
    """Return the positions matched at a level. A back-reference (``back``) matches if its target window matched."""
    if not responses.is_valid:
        return np.empty(0, np.int32)
    packets = pa.RecordBatch.from_struct_array(responses.values)
    positions = _unpack_positions(packets)
    back_offsets = unpack(packets["back"], np.int32)
    is_match = np.zeros(positions.max() + 1, bool)
    is_match[positions[back_offsets == 0]] = True
    is_match[positions] = is_match[positions - back_offsets]
    return np.flatnonzero(is_match)


def _covered_positions(starts: np.ndarray, length: int) -> np.ndarray:
    """Return the positions covered by windows of ``length`` at ``starts``, which must be in ascending order."""
    return concat_ranges(
        starts, np.minimum(np.diff(starts, append=np.iinfo(np.int32).max), length)
    ).astype(np.int32)


def _candidate_window_starts(
    matched_starts: np.ndarray, level: DoublingLevel
) -> np.ndarray:
    """Return the starts of full-length windows in which every sub-window of the previous length repeats."""
    max_offset = level.full - level.previous
    return matched_starts[:-max_offset][
        matched_starts[max_offset:] - matched_starts[:-max_offset] == max_offset
    ]


def _window_hashes(
    words: WordSpans, starts: np.ndarray, length: int, seed: int
) -> np.ndarray:
    """Hash the windows at ``starts``, skipping words that fall outside all of them."""
    word_indices = _covered_positions(starts, length)
    word_hashes = np.empty(len(words.starts), np.uint64)
    word_hashes[word_indices] = xxh64(
        words.data, words.starts[word_indices], words.stops[word_indices], seed
    )
    return reduce(
        extend_hash, (word_hashes[offset:].take(starts) for offset in range(length))
    )


def _build_candidate_entries(
    rows: pa.RecordBatch, candidates: np.ndarray | None, level: DoublingLevel
) -> Entries:
    words = WordSpans.of(to_utf8_bytes(rows["text"]))
    offsets = counts_to_offsets(words.counts)
    if candidates is None:
        candidates = concat_ranges(
            offsets[:-1], np.maximum(words.counts - level.full + 1, 0)
        )
    else:
        candidates = candidates[
            candidates + level.full
            <= offsets[np.searchsorted(offsets, candidates, "right")]
        ]
    starts = _covered_positions(candidates, level.full - level.length + 1)
    entries = {
        "position": starts,
        "key": _window_hashes(words, starts, level.length, seed=0),
    }
    if level.is_last:
        doc_ids = rows["doc_id"].cast(pa.int64()).fill_null(_NO_OWNER).to_numpy()
        entries["check"] = _window_hashes(words, starts, level.length, seed=1)
        entries["owner"] = doc_ids[np.searchsorted(offsets, starts, "right") - 1]
    return entries


def _match_windows(
    entries: Entries, level: DoublingLevel
) -> tuple[np.ndarray, np.ndarray]:
    """Return a match mask and, for each entry, the index of the first entry with the same window.

    Before the last level, a window matches if it occurs more than once. At the last level, it matches if it also occurs
    with a smaller document id (``owner``).
    """
    key_columns = (
        [entries["key"], entries["check"]] if level.is_last else [entries["key"]]
    )
    order = (
        np.lexsort([entries["owner"], *key_columns])
        if level.is_last
        else np.argsort(entries["key"])
    )
    is_group_start = is_run_start(*[column[order] for column in key_columns])
    first_indices = np.empty_like(order)
    first_indices[order] = order[is_group_start][is_group_start.cumsum() - 1]
    is_match = (
        entries["owner"] > entries["owner"][first_indices]
        if level.is_last
        else np.bincount(first_indices)[first_indices] > 1
    )
    return is_match, first_indices


def _build_packets(
    block: int,
    buckets: np.ndarray,
    offsets: np.ndarray,
    positions: np.ndarray,
    payload: Entries,
) -> dict:
    packets = dict.fromkeys(
        ["key", "check", "owner"], pa.nulls(len(buckets), pa.binary())
    )
    packets |= {name: pack(values, offsets) for name, values in payload.items()}
    return (
        {"bucket": buckets, "block": np.full(len(buckets), block)}
        | packets
        | _pack_positions(positions, offsets)
    )


def _build_block_requests(
    block: int, entries: Entries, level: DoublingLevel, n_buckets: int
) -> Iterator[dict]:
    """Yield null-key packets of local matches and back-references, then one packet of distinct windows per bucket."""
    is_match, first_indices = _match_windows(entries, level)
    is_first = first_indices == np.arange(len(first_indices))
    positions = entries["position"]
    if (is_local_duplicate := is_match | ~is_first).any():
        back_offsets = np.where(is_match, 0, positions - positions[first_indices])[
            is_local_duplicate
        ].astype(np.int32)
        offsets = np.append(
            np.arange(0, len(back_offsets), _NOTE_ENTRIES), len(back_offsets)
        )
        buckets = (block + np.arange(len(offsets) - 1)) % n_buckets
        yield _build_packets(
            block,
            buckets,
            offsets,
            positions[is_local_duplicate],
            {"check": back_offsets},
        )

    entries = _take(entries, is_first)
    buckets = (
        entries["check" if level.is_last else "key"] >> np.uint64(32)
    ) % np.uint64(n_buckets)
    order = np.argsort(buckets.astype(np.min_scalar_type(n_buckets)), kind="stable")
    entries = _take(entries, order)
    buckets = buckets[order]
    offsets = np.append(np.flatnonzero(is_run_start(buckets)), len(buckets))
    if level.is_last:
        payload = {
            "key": entries["key"],
            "check": entries["check"].astype(np.uint32),
            "owner": entries["owner"],
        }
    else:
        payload = {
            "key": entries["key"]
            .astype("<u4")
            .view(np.uint8)
            .reshape(-1, 4)[:, :_SHORT_KEY_BYTES]
        }
    yield _build_packets(
        block, buckets[offsets[:-1]], offsets, entries["position"], payload
    )


def _emit_requests(
    level: DoublingLevel, n_buckets: int, batches: Batches
) -> Iterator[dict]:
    for batch in batches:
        for row, block in enumerate(batch["block"].to_pylist()):
            candidates = (
                _candidate_window_starts(
                    _resolve_matched_positions(batch["answers"][row]), level
                )
                if level.previous
                else None
            )
            if candidates is None or len(candidates):
                entries = _build_candidate_entries(
                    _deserialise_block(batch["rows"][row]), candidates, level
                )
                yield from _build_block_requests(block, entries, level, n_buckets)


def _unpack_requests(packets: pa.RecordBatch, level: DoublingLevel) -> Entries:
    counts = pc.binary_length(packets["low"]).to_numpy() // 2
    entries = {
        "block": packets["block"].to_numpy().repeat(counts),
        "position": _unpack_positions(packets),
    }
    if level.is_last:
        dtypes = {"key": np.uint64, "check": np.uint32, "owner": np.int64}
        return entries | {
            name: unpack(packets[name], dtype) for name, dtype in dtypes.items()
        }
    keys = np.zeros((counts.sum(), 4), np.uint8)
    keys[:, :_SHORT_KEY_BYTES] = unpack(packets["key"], np.uint8).reshape(
        -1, _SHORT_KEY_BYTES
    )
    return entries | {"key": keys.view("<u4").ravel()}


def _resolve_requests(
    chunks: list[Entries], level: DoublingLevel
) -> tuple[dict, Entries]:
    """Return responses for the matches so far, and the entries to retain for comparison with later requests."""
    entries = {
        name: np.concatenate([chunk[name] for chunk in chunks]) for name in chunks[0]
    }
    is_match, first_indices = _match_windows(entries, level)
    blocks = entries["block"][is_match]
    positions = entries["position"][is_match]
    offsets = np.append(np.flatnonzero(is_run_start(blocks)), len(blocks))
    responses = {
        "block": blocks[offsets[:-1]],
        "back": pack(np.zeros_like(positions), offsets),
    }
    return responses | _pack_positions(positions, offsets), _take(
        entries, ~is_match | (first_indices == np.arange(len(first_indices)))
    )


def _answer(
    level: DoublingLevel, entries_per_step: int, batches: Batches
) -> Iterator[dict]:
    """Resolve one bucket's requests incrementally, so memory scales with distinct windows rather than occurrences."""
    chunks, n_pending = [], 0
    for batch in batches:
        local_results = batch.filter(batch["key"].is_null())
        requests = batch.filter(batch["key"].is_valid())
        yield {
            "block": local_results["block"],
            "low": local_results["low"],
            "high": local_results["high"],
            "back": local_results["check"],
        }
        chunks.append(_unpack_requests(requests, level))
        n_pending += len(chunks[-1]["block"])
        if n_pending >= entries_per_step:
            responses, retained_entries = _resolve_requests(chunks, level)
            chunks, n_pending = [retained_entries], 0
            yield responses
    if n_pending:
        yield _resolve_requests(chunks, level)[0]


def _remove_spans(text: bytes, spans: np.ndarray) -> bytes:
    """Remove each word span and its trailing whitespace, plus its leading whitespace if the span ends the text."""
    word_starts = np.append(WordSpans.of([text]).starts, len(text))
    boundaries = [0, *word_starts[spans.ravel()].tolist(), len(text)]
    kept_text = b"".join(
        text[start:stop] for start, stop in zip(boundaries[::2], boundaries[1::2])
    )
    return kept_text.rstrip() if boundaries[-2] == len(text) else kept_text


def _remove_matched_passages(window_words: int, batches: Batches) -> Iterator[dict]:
    for batch in batches:
        for payload, responses in zip(batch["rows"], batch["answers"]):
            rows = _deserialise_block(payload)
            texts = to_utf8_bytes(rows["text"])
            word_counts = WordSpans.of(texts).counts
            offsets = counts_to_offsets(word_counts)
            is_removed = np.zeros(word_counts.sum(), bool)
            is_removed[
                _covered_positions(_resolve_matched_positions(responses), window_words)
            ] = True
            n_removed = np.diff(counts_to_offsets(is_removed)[offsets])
            spans = [[] for _ in texts]
            for row in np.flatnonzero(n_removed):
                is_boundary = np.diff(
                    is_removed[offsets[row] : offsets[row + 1]],
                    prepend=False,
                    append=False,
                )
                bounds = np.flatnonzero(is_boundary).reshape(-1, 2)
                texts[row] = _remove_spans(texts[row], bounds)
                spans[row] = [(start, stop - start) for start, stop in bounds.tolist()]
            kept_text = pc.if_else(
                rows["text"].is_valid(), pa.array(texts, pa.binary()), None
            ).view(pa.string())
            result = {
                "n_words": word_counts,
                "n_removed": n_removed,
                "removed": spans,
                "kept_text": kept_text,
            }
            yield {"doc_id": rows["doc_id"], "row": rows["row"]} | result


def _deduplicate_passages(
    docs: DataFrame, window_words: int, first_length: int, block_bytes: int
) -> DataFrame:
    """Return the ``find_repeated_passages`` columns plus each input row as the struct ``row``.

    ``row.text`` is blanked to avoid storing the text twice.
    """
    if min(window_words, first_length) < 1:
        raise InputError("a window needs at least one word")
    input_df = docs.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("row")
    )
    serialised_df = map_partitions(
        input_df, partial(_serialise_blocks, block_bytes), "rows binary, n_bytes long"
    )
    serialised_df = materialize(
        serialised_df.withColumn("block", F.monotonically_increasing_id())
    )
    n_bytes = serialised_df.agg(F.sum("n_bytes")).first()[0] or 0
    n_buckets = max(
        get_shuffle_partitions(docs),
        ceil(n_bytes / max(block_bytes, BLOCK_BYTES) / BLOCKS_PER_BUCKET),
    )

    blocks_df = joined_df = serialised_df.select("block", "rows")
    for level in doubling_levels(first_length, window_words):
        requests_df = map_partitions(
            joined_df, partial(_emit_requests, level, n_buckets), _QUESTIONS
        )
        responses_df = map_groups(
            requests_df, "bucket", partial(_answer, level, ENTRIES_PER_STEP), _ANSWERS
        )
        if level.previous is None:
            responses_df = materialize_and_clean_shuffle(responses_df)
        by_block = responses_df.repartition("block").groupBy("block")
        block_responses_df = by_block.agg(
            F.collect_list(F.struct("low", "high", "back")).alias("answers")
        )
        joined_df = blocks_df.join(block_responses_df.hint("merge"), "block", "left")
        if level.previous is None and responses_df.isEmpty():
            break
    passthrough_fields = [
        StructField(name, input_df.schema[name].dataType) for name in ("doc_id", "row")
    ]
    return map_partitions(
        joined_df,
        partial(_remove_matched_passages, window_words),
        StructType([*passthrough_fields, *StructType.fromDDL(_RESULT)]),
    )


def find_repeated_passages(
    docs: DataFrame,
    window_words: int = 13,
    first_length: int = 4,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` word spans and ``kept_text`` for each row.

    Words are split on ASCII whitespace and compared exactly. A word is removed if it is in a window of ``window_words``
    that also appears in the original text of a document with a smaller id. Repeats within one document, or among rows
    that share an id, are therefore kept; null ids sort last. Texts are never truncated. The remaining text keeps its
    whitespace, a null text stays null with zero words, and empty input gives an empty result. Other columns are
    ignored, regardless of name.

    ``first_length`` and ``block_bytes`` affect only performance. Larger blocks use more memory and send fewer packets.
    """
    return _deduplicate_passages(
        docs.select("doc_id", "text"), window_words, first_length, block_bytes
    ).drop("row")


def drop_repeated_passages(
    docs: DataFrame,
    window_words: int = 13,
    first_length: int = 4,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove the passages found by ``find_repeated_passages`` from ``text``, preserving all other columns.

    Documents that lose all their words are dropped. Documents that had no words in the input are kept.
    """
    deduplicated_df = _deduplicate_passages(
        docs, window_words, first_length, block_bytes
    )
    filtered_df = deduplicated_df.filter("n_removed = 0 or n_removed < n_words")
    return filtered_df.select(
        F.col("row").withField("text", F.col("kept_text")).alias("row")
    ).select("row.*")
