import struct
import zlib
from collections import defaultdict
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ebbwatch.errors import InputError
from ebbwatch.llm import queries, word_tokens
from ebbwatch.llm.packing import decompose_into_chunks, pack_documents
from ebbwatch.llm.tables import read_corpus, get_tokenizer_path
from ebbwatch.llm.word_tokens import TextTokenizer
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)

TOKENIZER_PATH = get_tokenizer_path("word_bpe_49k.json")
LIBRARY = Tokenizer.from_file(TOKENIZER_PATH)
OWN = TextTokenizer(Path(TOKENIZER_PATH).read_text())


def reference_token_ids(text, tokenizer=LIBRARY, end=()):
    ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, *end]
    return struct.pack(f"<{len(ids)}I", *ids)


@settings(max_examples=500, deadline=None)
@given(
    st.text(
        st.one_of(
            st.characters(max_codepoint=0x17F),
            st.sampled_from("'sStTdlvre .́Σ"),
            st.characters(codec="utf-8"),
        )
    )
)
def test_cached_word_tokenization_matches_reference(text):
    assert OWN.is_wordwise and OWN.packed_ids(text.encode()) == reference_token_ids(
        text
    )


def test_latin_characters_match_reference_when_cache_is_full(monkeypatch):
    monkeypatch.setattr(word_tokens, "MAX_REMEMBERED_BYTES", 1000)
    text = " ".join(
        f"{chr(code)} a{chr(code)}b {chr(code) * 2}1" for code in range(0x250)
    )
    assert TextTokenizer(OWN.definition).packed_ids(
        text.encode()
    ) == reference_token_ids(text)


def test_whitespace_preserving_tokenizer_encodes_full_texts():
    path = get_tokenizer_path("byte_bpe_50k.json")
    tokenizer = TextTokenizer(Path(path).read_text())
    reference_tokenizer = Tokenizer.from_file(path)
    assert [tokenizer.packed_ids(text.encode()) for text in EDGE_CASE_TEXTS[1:]] == [
        reference_token_ids(text, reference_tokenizer) for text in EDGE_CASE_TEXTS[1:]
    ]


def test_chunk_lengths_follow_binary_decomposition():
    assert list(decompose_into_chunks(21, 8)) == [(0, 8), (8, 8), (16, 4), (20, 1)]


def test_tokens_are_packed_once_and_length_buckets_have_contiguous_sequence_ids(spark):
    rows = [
        *make_edge_case_rows(),
        *[(i, generate_text(i, 7 * i)) for i in range(30)],
        (50, generate_text("long", 450_000)),
    ]
    chunks = (
        pack_documents(documents(spark, rows), TOKENIZER_PATH, max_length=64)
        .orderBy("sequence_id")
        .collect()
    )
    expected = [
        (doc_id, start, length, len(ids) // 4, ids[4 * start : 4 * (start + length)])
        for doc_id, ids in [
            (doc_id, reference_token_ids(text, end=[1])) for doc_id, text in rows
        ]
        for start, length in decompose_into_chunks(len(ids) // 4, 64)
    ]
    assert sort_rows((*chunk[:4], chunk.ids) for chunk in chunks) == sort_rows(expected)
    assert [(chunk.sequence_id, chunk.offset) for chunk in chunks] == [
        (i, 0) for i in range(len(chunks))
    ]
    assert [chunk.length for chunk in chunks] == sorted(
        (chunk.length for chunk in chunks), reverse=True
    )


def test_handles_empty_input_and_rejects_non_power_of_two_max_length(spark):
    assert pack_documents(documents(spark, []), TOKENIZER_PATH).count() == 0
    with pytest.raises(InputError):
        pack_documents(documents(spark, []), TOKENIZER_PATH, max_length=1000)


def test_query_covers_every_document(spark, small_dir):
    ids_by_doc = {
        row.doc_id: reference_token_ids(row.text, end=[1])
        for row in read_corpus(spark, small_dir).collect()
    }
    token_counts = defaultdict(int)
    for chunk in queries.packing(spark, small_dir).orderBy("start").collect():
        assert (
            chunk.start == token_counts[chunk.doc_id]
            and chunk.length.bit_count() == 1
            and chunk.length <= 2048
        )
        assert chunk.ids_crc32 == zlib.crc32(
            ids_by_doc[chunk.doc_id][4 * chunk.start :][: 4 * chunk.length]
        )
        token_counts[chunk.doc_id] += chunk.length
    assert token_counts == {
        doc_id: len(packed_ids) // 4 for doc_id, packed_ids in ids_by_doc.items()
    }
