"""Pre-tokenization for byte-level BPE, using the same character classes as the public tokenizer libraries.

Which characters count as letters depends on the Unicode version, and Python's regex engines use different versions from
those libraries. The classes are therefore read from ``tokenizers`` and expanded into explicit ranges for ``re``.
"""

from __future__ import annotations

import re
import sys
from functools import cache
from itertools import chain, groupby

from tokenizers import Regex
from tokenizers.normalizers import Replace

# Split pattern of the public 50k byte-level vocabularies, with placeholders for letters, numbers and whitespace.
_PATTERN = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
_CHARACTER_CLASSES = {"L": r"\p{L}", "N": r"\p{N}", "S": r"\s"}

_SURROGATES = range(0xD800, 0xE000)
_LAST_BASIC = 0xFFFF
_NON_BMP_PATTERN = re.compile("[\U00010000-\U0010ffff]")


def _expand_character_class(character_class: str, characters: str) -> str:
    code_points = map(
        ord, Replace(Regex(f"[^{character_class}]+"), "").normalize_str(characters)
    )
    runs = (
        [code_point for _, code_point in run]
        for _, run in groupby(enumerate(code_points), lambda pair: pair[1] - pair[0])
    )
    return "".join(rf"\U{run[0]:08x}-\U{run[-1]:08x}" for run in runs)


@cache
def _compile_pattern(last_code: int) -> re.Pattern:
    characters = "".join(
        map(
            chr, chain(range(_SURROGATES.start), range(_SURROGATES.stop, last_code + 1))
        )
    )
    return re.compile(
        _PATTERN.format_map(
            {
                name: _expand_character_class(pattern, characters)
                for name, pattern in _CHARACTER_CLASSES.items()
            }
        )
    )


def split_words(text: str) -> list[str]:
    """Split text losslessly into pre-tokens. Uses BMP-only character classes when possible, as they are much faster."""
    return _compile_pattern(
        sys.maxunicode if _NON_BMP_PATTERN.search(text) else _LAST_BASIC
    ).findall(text)
