import random
import struct
import unicodedata
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from ebbwatch.errors import InputError
from ebbwatch.llm import byte_bpe, queries
from ebbwatch.llm.byte_bpe import BytePairCodec, decode_documents, encode_documents
from ebbwatch.llm.split_pattern import split_words
from ebbwatch.llm.tables import read_corpus, get_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
TOKENIZER_PATH = get_tokenizer_path("byte_bpe_50k.tiktoken")
CODEC = BytePairCodec(TOKENIZER_PATH)


def make_reference_encoding(codec):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=codec.ranks, special_tokens={}
    )


REFERENCE_ENCODING = make_reference_encoding(CODEC)


def reference_token_ids(text, encoding=REFERENCE_ENCODING):
    ids = encoding.encode_ordinary(text or "")
    return struct.pack(f"<{len(ids)}I", *ids)


def assert_round_trip(texts, codec=CODEC, encoding=REFERENCE_ENCODING):
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [reference_token_ids(text, encoding) for text in texts]
    assert codec.decode(ids).to_pylist() == [(text or "").encode() for text in texts]


@settings(max_examples=25, deadline=None)
@given(
    st.lists(
        st.text(
            st.one_of(st.sampled_from("ab' \n\ts1=é"), st.characters(codec="utf-8"))
        )
    )
)
def test_token_ids_match_tiktoken_for_arbitrary_text(texts):
    assert_round_trip(texts)


def test_character_classes_match_tiktoken_for_all_code_points():
    text = "".join(
        chr(code)
        for code in range(0x110000)
        if not 0xD800 <= code < 0xE000 and code != ord(" ")
    )
    byte_ranks, char_classes = {bytes([byte]): byte for byte in range(256)}, {}
    for pattern in (r"\p{L}+", r"\p{N}+", r"\s+"):
        matcher = tiktoken.Encoding(
            "class", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        char_classes |= dict.fromkeys(
            bytes(matcher.encode_ordinary(text)).decode(), pattern
        )
    # A word is a run of one character class, except that the last character of a whitespace run is split off.
    runs = [
        (pattern, len(list(run))) for pattern, run in groupby(text, char_classes.get)
    ]
    expected = [
        length
        for pattern, n in runs
        for length in ([n - 1, 1] if pattern == r"\s+" and n > 1 else [n])
    ]
    assert list(map(len, split_words(text))) == expected


def test_whitespace_and_control_character_splits_match_tiktoken():
    chars = [
        chr(code)
        for code in range(0x10000)
        if unicodedata.category(chr(code)) in ("Zs", "Zl", "Zp", "Cc", "Cf")
    ]
    assert_round_trip([f"a{char}b {char}{char}'s  {char}.\n\n{char}" for char in chars])


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_all_vocabulary_tokens_round_trip(name):
    codec = BytePairCodec(get_tokenizer_path(name))
    assert_round_trip(
        [token.decode(errors="ignore") for token in codec.ranks],
        codec,
        make_reference_encoding(codec),
    )


def test_merges_match_tiktoken_for_long_words_and_rank_ties():
    rng = random.Random(0)
    random_words = [
        "".join(rng.choices(letters, k=5000))
        for letters in ("etaoinshr", "ab", "汉字没有", "=-")
    ]
    runs = [
        "b" + "a" * 20_001,
        "=" * 1003,
        "-" * 777,
        " " * 3000 + "x",
        "0" * 999,
        "ÃÂ" * 300,
        "abc" * 900,
        "\n" * 501,
    ]
    assert_round_trip(
        [*random_words, *runs, *["a" * length for length in range(1, 60)]]
    )


def test_long_texts_are_sliced_only_at_match_boundaries(monkeypatch):
    for name in ("SLICE_BYTES", "TOKENS_PER_QUERY", "MAX_REMEMBERED_WORDS"):
        monkeypatch.setattr(byte_bpe, name, 9)
    assert_round_trip(
        [*EDGE_CASE_TEXTS, "some   words \n and  'll more ,, of them  " * 3]
    )


@pytest.mark.parametrize(
    "ids", [struct.pack("<I", 50256), struct.pack("<I", 2**32 - 1), b"\0\0\0"]
)
def test_decode_rejects_unknown_and_truncated_ids(ids):
    with pytest.raises(InputError):
        CODEC.decode(pa.array([ids]))


def test_edge_case_rows_round_trip_across_separate_jobs(spark):
    rows = [*make_edge_case_rows(), (1, generate_text("long", 500_000))]
    encoded_df = encode_documents(documents(spark, rows), TOKENIZER_PATH)
    expected = [
        (doc_id, ids := reference_token_ids(text), len(ids) // 4)
        for doc_id, text in rows
    ]
    assert sort_rows(encoded_df.collect()) == sort_rows(expected)
    decoded_rows = decode_documents(encoded_df, TOKENIZER_PATH).collect()
    assert sort_rows(decoded_rows) == sort_rows(
        (doc_id, (text or "").encode()) for doc_id, text in rows
    )
    assert (
        decode_documents(
            encode_documents(documents(spark, []), TOKENIZER_PATH), TOKENIZER_PATH
        ).count()
        == 0
    )


def test_query_hashes_match_reference_ids_and_original_text(spark, small_dir):
    expected = [
        (
            row.doc_id,
            len(ids := reference_token_ids(row.text)) // 4,
            sha256(ids).hexdigest(),
            sha256(row.text.encode()).hexdigest(),
        )
        for row in read_corpus(spark, small_dir).collect()
    ]
    assert sort_rows(queries.byte_bpe(spark, small_dir).collect()) == sort_rows(
        expected
    )


def test_long_words_are_batched_into_few_queries(monkeypatch):
    rng = random.Random(1)
    calls = []
    original_query = CODEC._query
    monkeypatch.setattr(
        CODEC, "_query", lambda *args: calls.append(args[0]) or original_query(*args)
    )
    assert_round_trip(["".join(rng.choices("acgt", k=2000)) for _ in range(30)])
    assert calls.count(byte_bpe.ENCODE_WORDS) <= 6
