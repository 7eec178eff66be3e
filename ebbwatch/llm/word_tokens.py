"""Tokenization with the ``tokenizers`` library, caching token ids per word when the tokenizer supports it."""

from __future__ import annotations

import json
import re
import struct
from collections.abc import Callable
from functools import cached_property

from tokenizers import Tokenizer

from ebbwatch.llm.words import chunk_text

MAX_REMEMBERED_BYTES = 64 * 2**20
_ENTRY_OVERHEAD_BYTES = 110

# A tokenizer pipeline that lowercases text and drops whitespace, so each word can be encoded independently.
_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORDWISE_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {"Regex": _SPLIT_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Latin-1 character ranges: visible characters, lowercase letters and numbers.
_VISIBLE = "!-~¡-¬®-ÿ"
_LETTERS = "a-zªµºß-öø-ÿ"
_NUMBERS = "0-9²³¹¼-¾"
_split_latin = re.compile(
    _SPLIT_PATTERN.replace(r"\p{L}", _LETTERS).replace(r"\p{N}", _NUMBERS), re.ASCII
).findall

# Byte-level vocabularies map visible bytes to themselves and the rest to code points starting at U+0100.
_INVISIBLE_BYTES = [
    byte for byte in range(256) if not re.match(f"[{_VISIBLE}]", chr(byte))
]
_SPELLING = [
    256 + _INVISIBLE_BYTES.index(byte) if byte in _INVISIBLE_BYTES else byte
    for byte in range(256)
]


def pack_ids(ids: list[int]) -> bytes:
    """Pack token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


def _supports_wordwise_encoding(definition: dict) -> bool:
    stages = definition["normalizer"] or {}, definition["pre_tokenizer"] or {}
    steps = [
        step
        for stage in stages
        for step in stage.get("normalizers") or stage.get("pretokenizers") or [stage]
    ]
    added_tokens = definition["added_tokens"]
    added_tokens_within_words = all(
        re.fullmatch(f"[{_VISIBLE}]+", token["content"]) and not token["normalized"]
        for token in added_tokens
    )
    return (
        steps == _WORDWISE_STEPS
        and added_tokens_within_words
        and not definition["model"].get("dropout")
    )


class _MemoCache(dict):
    """Memoization cache in which hits are plain dict lookups. All entries are evicted when it is full."""

    def __init__(self, compute: Callable):
        self.compute, self.n_bytes = compute, 0

    def __missing__(self, key: str | bytes) -> bytes:
        if self.n_bytes > MAX_REMEMBERED_BYTES:
            self.clear()
            self.n_bytes = 0
        ids = self[key] = self.compute(key)
        self.n_bytes += len(key) + len(ids) + _ENTRY_OVERHEAD_BYTES
        return ids


def _build_wordwise_encoder(tokenizer: Tokenizer) -> Callable[[bytes], bytes]:
    """Build a caching encoder with a fast path for visible Latin-1 text.

    Such text only needs lowercasing and splitting before the library's BPE merges. All other words, and those
    containing an added token, go through the full tokenizer pipeline.
    """
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    is_latin = re.compile(rf"[\s{_VISIBLE}]*+", re.ASCII).fullmatch
    tokenize = tokenizer.model.tokenize

    def encode_pretoken(pretoken: str) -> bytes:
        byte_level_text = (
            pretoken
            if pretoken.isascii()
            else pretoken.encode().decode("latin-1").translate(_SPELLING)
        )
        return pack_ids([token.id for token in tokenize(byte_level_text)])

    def can_use_fast_path(text: str) -> bool:
        return bool(is_latin(text)) and not any(token in text for token in added_tokens)

    def encode_fast_path(text: str) -> bytes:
        return b"".join(map(pretoken_cache.__getitem__, _split_latin(text.lower())))

    def encode_word(word: bytes) -> bytes:
        text = word.decode()
        return (
            encode_fast_path(text)
            if can_use_fast_path(text)
            else pack_ids(tokenizer.encode(text, add_special_tokens=False).ids)
        )

    def encode_chunk(chunk: bytes) -> bytes:
        text = chunk.decode()
        return (
            encode_fast_path(text)
            if can_use_fast_path(text)
            else b"".join(map(word_cache.__getitem__, chunk.split()))
        )

    pretoken_cache = _MemoCache(encode_pretoken)
    word_cache = _MemoCache(encode_word)
    return lambda text: b"".join(map(encode_chunk, chunk_text(text)))


class TextTokenizer:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    It is pickled as its JSON definition, so executors do not need access to the tokenizer file.
    """

    def __init__(self, definition: str):
        self.definition = definition
        self.is_wordwise = _supports_wordwise_encoding(json.loads(definition))

    @cached_property
    def packed_ids(self) -> Callable[[bytes], bytes]:
        """Return a function that encodes UTF-8 text as packed token ids."""
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if self.is_wordwise:
            return _build_wordwise_encoder(tokenizer)
        return lambda text: pack_ids(
            tokenizer.encode(text.decode(), add_special_tokens=False).ids
        )
