"""Byte-level BPE tokenization in SQL, run by an in-memory DuckDB database inside each task.

Encoding is a recursive CTE over one row per token and position: adjacent tokens are joined to the merge table, and each
word's leftmost lowest-rank pair is merged until no mergeable pairs remain. Decoding is an ordered aggregation. Each
distinct word is encoded once and cached. Token ids are little-endian unsigned 32-bit integers in a binary column.
"""

from __future__ import annotations

import re
from base64 import b64decode
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import batched, chain
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.errors import InputError
from ebbwatch.llm.arrays import SLICE_BYTES, counts_to_offsets, pack, unpack
from ebbwatch.llm.split_pattern import split_words
from ebbwatch.llm.tasks import map_texts, valid_utf8_text

ID_BYTES = 4
WORDS_PER_QUERY = 20_000
TOKENS_PER_QUERY = 2**18
MAX_REMEMBERED_WORDS = 600_000

# The query recurses once per merge, so longer words are encoded in chunks of this size that overlap by a few tokens.
STRETCH_BYTES = 48
OVERLAP_TOKENS = 3

ENCODE_WORDS = """
WITH RECURSIVE tokens(word, position, width, token, next_token, done) AS (
    SELECT word, position, 1, token, next_token, false FROM word_bytes
    UNION ALL (
        WITH open AS MATERIALIZED (SELECT * FROM tokens WHERE NOT done),
        best AS (
            SELECT word, min((rank::BIGINT << 32) + (position << 16) + (position + width)) AS choice
            FROM open JOIN merges ON token = left_token AND next_token = right_token
            GROUP BY word
        ),
        marked AS (
            SELECT open.*, (choice >> 32)::INTEGER AS merged,
                   (choice >> 16 & 65535)::INTEGER AS left_at, (choice & 65535)::INTEGER AS right_at
            FROM open LEFT JOIN best USING (word)
        )
        SELECT word,
               CASE WHEN position = right_at THEN left_at ELSE position END,
               CASE WHEN position = right_at THEN width + right_at - left_at ELSE width END,
               CASE WHEN position = right_at THEN merged ELSE token END,
               CASE WHEN position + width = left_at THEN merged ELSE next_token END,
               merged IS NULL
        FROM marked
        WHERE position IS DISTINCT FROM left_at
    )
)
SELECT word, token FROM tokens WHERE done ORDER BY word, position
"""

DECODE_TOKENS = """
SELECT unhex(string_agg(hex, '' ORDER BY position)) AS bytes FROM text_tokens JOIN vocabulary USING (token)
"""

# A space between two non-whitespace characters is a safe boundary: no match of the split pattern spans it.
_SAFE_CUT = re.compile(r"(?<=\S) \S")


class BytePairCodec:
    """Batch BPE encoder and decoder built from a ranks file. Matches tiktoken without special tokens."""

    def __init__(self, ranks_file: str):
        lines = (
            line.rpartition(b" ")
            for line in Path(ranks_file).read_bytes().splitlines()
            if line
        )
        self.ranks = {b64decode(token): int(rank) for token, _, rank in lines}
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise InputError("a byte-level vocabulary needs a token for every byte")
        self._known: dict[bytes, bytes] = {}

    @cached_property
    def _widths(self) -> np.ndarray:
        """Token byte lengths indexed by id, with -1 for unused ids and for the trailing out-of-range sentinel."""
        widths = np.full(max(self.ranks.values()) + 2, -1)
        widths[list(self.ranks.values())] = list(map(len, self.ranks))
        return widths

    @cached_property
    def _database(self) -> duckdb.DuckDBPyConnection:
        """DuckDB connection holding the merge and vocabulary tables.

        Two tokens can merge if their concatenation is also a token, whose id is the rank of that merge.
        """
        ranks = self.ranks
        splits = (
            (token[:i], token[i:], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
        )
        merges = [
            (ranks[left], ranks[right], rank)
            for left, right, rank in splits
            if left in ranks and right in ranks
        ]
        merges = np.array(merges, np.int32).reshape(-1, 3)
        tables = {
            "merges": pa.table(list(merges.T), ["left_token", "right_token", "rank"]),
            "vocabulary": pa.table(
                {
                    "token": np.int32(list(ranks.values())),
                    "hex": [token.hex() for token in ranks],
                }
            ),
        }
        connection = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        for name, table in tables.items():
            connection.register("given", table)
            connection.sql(f"CREATE TABLE {name} AS FROM given")
        return connection

    def _query(self, sql: str, name: str, columns: dict) -> pa.Table:
        self._database.register(name, pa.table(columns))
        return self._database.sql(sql).to_arrow_table()

    def _learn(self, words: Iterable[bytes]) -> None:
        byte_ids = np.array(
            [self.ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        for batch in batched(
            sorted(set(words).difference(self._known), key=len), WORDS_PER_QUERY
        ):
            lengths = np.fromiter(map(len, batch), np.int32, len(batch))
            ends = lengths.cumsum(dtype=np.int32)
            tokens = byte_ids[np.frombuffer(b"".join(batch), np.uint8)]
            next_tokens = np.roll(tokens, -1)
            next_tokens[ends - 1] = -1
            columns = {
                "word": np.arange(len(batch), dtype=np.int32).repeat(lengths),
                "position": np.arange(len(tokens), dtype=np.int32)
                - (ends - lengths).repeat(lengths),
                "token": tokens,
                "next_token": next_tokens,
            }
            encoded = self._query(ENCODE_WORDS, "word_bytes", columns)
            offsets = np.searchsorted(
                encoded["word"].to_numpy(), np.arange(len(batch) + 1)
            )
            self._known.update(
                zip(
                    batch,
                    pack(
                        encoded["token"].to_numpy().astype("<u4"), offsets
                    ).to_pylist(),
                )
            )

    def _width(self, ids: bytes) -> int:
        return int(self._widths[np.frombuffer(ids, "<u4")].sum())

    def _encode_long(self, word: bytes) -> tuple[bytes, set[bytes]]:
        """Encode a long word in overlapping chunks, returning its token ids and any chunks missing from the cache.

        Each chunk is encoded together with the last few tokens before it. If the first of those tokens is unchanged, no
        merge could have crossed it and the ids match those of the whole word. Otherwise the overlap is doubled. On a
        cache miss the overlap is skipped and the remaining ids are provisional, so later misses are only reported if
        they would not make the query recurse much deeper.
        """
        ids, missing = bytearray(), []
        for start in range(0, len(word), STRETCH_BYTES):
            overlap = ID_BYTES * OVERLAP_TOKENS
            stop = start + STRETCH_BYTES
            while True:
                tail = bytes(ids[-overlap:])
                chunk = word[start - self._width(tail) : stop]
                if chunk not in self._known:
                    missing.append(chunk)
                    ids += self._known[word[start:stop]]
                    break
                if len(tail) == len(ids) or self._known[chunk].startswith(
                    tail[:ID_BYTES]
                ):
                    ids[-overlap:] = self._known[chunk]
                    break
                overlap *= 2
        return bytes(ids), {
            miss for miss in missing if len(miss) <= len(missing[0]) + STRETCH_BYTES
        }

    def _encode_long_words(self, words: list[bytes]) -> dict[bytes, bytes]:
        """Encode long words in rounds, batching the cache misses of all words in each round.

        The overlap rarely changes a chunk's final tokens, so a few rounds are enough.
        """
        encoded = {}
        chunks = {
            word[start : start + STRETCH_BYTES]
            for word in words
            for start in range(0, len(word), STRETCH_BYTES)
        }
        while chunks:
            self._learn(chunks)
            attempts = {
                word: self._encode_long(word) for word in words if word not in encoded
            }
            encoded |= {
                word: ids for word, (ids, missing) in attempts.items() if not missing
            }
            chunks = set().union(*(missing for _, missing in attempts.values()))
        return encoded

    def _encode_sections(self, sections: list[str]) -> list[bytes]:
        if len(self._known) > MAX_REMEMBERED_WORDS:
            self._known.clear()
        section_words = [
            list(map(str.encode, split_words(section))) for section in sections
        ]
        uncached = set(chain.from_iterable(section_words)).difference(self._known)
        self._learn(word for word in uncached if len(word) <= STRETCH_BYTES)
        long_words = self._encode_long_words(
            [word for word in uncached if len(word) > STRETCH_BYTES]
        )
        self._known.update(long_words)
        encoded = [
            b"".join(map(self._known.__getitem__, words)) for words in section_words
        ]
        for word in long_words:
            del self._known[word]
        return encoded

    def encode(self, texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("").to_pylist()
        short_ids = iter(
            self._encode_sections([text for text in texts if len(text) <= SLICE_BYTES])
        )

        def encode_long_text(text: str) -> Iterator[bytes]:
            start = 0
            while start < len(text):
                boundary = _SAFE_CUT.search(text, start + SLICE_BYTES)
                stop = boundary.start() if boundary else len(text)
                yield self._encode_sections([text[start:stop]])[0]
                start = stop

        ids = [
            (
                next(short_ids)
                if len(text) <= SLICE_BYTES
                else b"".join(encode_long_text(text))
            )
            for text in texts
        ]
        return pa.array(ids, pa.binary())

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode the batch as one token sequence, then split it into texts using the token byte lengths."""
        ids = ids.fill_null(b"")
        counts, remainders = np.divmod(pc.binary_length(ids).to_numpy(), ID_BYTES)
        if (
            remainders.any()
            or (
                (widths := self._widths.take(unpack(ids, "<u4"), mode="clip")) < 0
            ).any()
        ):
            raise InputError("some ids are cut off or are not in the vocabulary")
        tokens, decoded = unpack(ids, "<i4"), bytearray()
        for start in range(0, len(tokens), TOKENS_PER_QUERY):
            batch = tokens[start : start + TOKENS_PER_QUERY]
            columns = {
                "position": np.arange(len(batch), dtype=np.int32),
                "token": batch,
            }
            decoded += self._query(DECODE_TOKENS, "text_tokens", columns)["bytes"][
                0
            ].as_py()
        return pack(
            np.frombuffer(decoded, np.uint8),
            counts_to_offsets(widths)[counts_to_offsets(counts)],
        )


def encode_documents(
    docs: DataFrame, ranks_file: str, decode_again: bool = False
) -> DataFrame:
    """Tokenize documents, returning ``doc_id``, ``ids`` and ``n_tokens`` for every row, including duplicates.

    Texts and words are never truncated, and a null or empty text has no ids. Ties in merge rank go to the leftmost
    pair. With ``decode_again``, the same tasks also decode the ids into the binary column ``decoded``. Empty input
    gives an empty result. Other columns are ignored, regardless of name.
    """
    codec = docs.sparkSession.sparkContext.broadcast(BytePairCodec(ranks_file))

    def encode(texts: pa.Array) -> dict:
        ids = codec.value.encode(texts)
        return (
            {"ids": ids, "decoded": codec.value.decode(ids)}
            if decode_again
            else {"ids": ids}
        )

    encoded = map_texts(
        docs.sparkSession,
        valid_utf8_text(),
        encode,
        "ids binary" + ", decoded binary" * decode_again,
    )
    n_tokens = (F.length("coded.ids") / ID_BYTES).cast("long").alias("n_tokens")
    return docs.select("doc_id", encoded.alias("coded")).select(
        "doc_id", "coded.*", n_tokens
    )


def decode_documents(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """Decode each row's ``ids``, returning ``doc_id`` and the binary column ``decoded``.

    Null ``ids`` are treated as empty. Ids outside the vocabulary fail the job.
    """
    codec = encoded.sparkSession.sparkContext.broadcast(BytePairCodec(ranks_file))
    decoded = map_texts(
        encoded.sparkSession,
        F.col("ids"),
        lambda ids: {"bytes": codec.value.decode(ids)},
        "bytes binary",
    )
    return encoded.select("doc_id", decoded["bytes"].alias("decoded"))
