"""Strict parsing of JSON bodies with Spark's built-in parser.

``from_json`` is lenient in two ways that matter for validation: it ignores trailing content after the first value,
and it returns the same text for the string ``"[1]"`` and the array ``[1]``. To work around this, every string in
the body is prefixed to distinguish it from other types, and a sentinel object is appended before parsing.
The sentinel's key has no prefix, so a body cannot spoof it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_PREFIX = "~"
_STRING_PATTERN = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
_NO_LIMIT = str(2**31 - 1)


def _parse(body: Column, dtype: str, non_finite: bool) -> Column:
    prefixed = F.regexp_replace(body, _STRING_PATTERN, f'"{_PREFIX}$1')
    options = {
        "allowSingleQuotes": "false",
        "allowNonNumericNumbers": str(non_finite),
        "maxNumLen": _NO_LIMIT,
        "maxStringLen": _NO_LIMIT,
        "maxNestingDepth": _NO_LIMIT,
    }
    return F.from_json(
        F.concat(F.lit("["), prefixed, F.lit(',{"end":0}]')), f"array<{dtype}>", options
    )


def is_json(body: Column) -> Column:
    """Return whether the body is exactly one standard JSON value."""
    return F.array_position(_parse(body, "string", False), '{"end":0}').eqNullSafe(2)


def parse_object(body: Column, non_finite: bool = False) -> Column:
    """Parse a body for ``is_object`` and ``get_member``. ``non_finite`` allows unquoted NaN, Infinity and -Infinity."""
    parsed = _parse(body, "map<string, string>", non_finite)
    if not non_finite:
        return parsed
    has_unsupported_infinity = F.regexp_replace(body, _STRING_PATTERN, "").rlike(
        r"INF|\+Infinity"
    )
    return F.when(~has_unsupported_infinity, parsed)


def is_object(parsed: Column) -> Column:
    """Return whether the body was exactly one JSON object."""
    return F.get(parsed, 0).isNotNull() & F.get(parsed, 1)["end"].isNotNull()


def get_member(parsed: Column, key: str) -> Column:
    """Return the last top-level entry for ``key``, or null if absent. Its ``value`` field is null for a JSON null."""
    entries = F.filter(
        F.map_entries(F.get(parsed, 0)), lambda entry: entry["key"] == _PREFIX + key
    )
    return F.try_element_at(entries, F.lit(-1))


def string_value(value: Column) -> Column:
    """Return a member's value if it is a JSON string, otherwise null."""
    return F.when(value.startswith(_PREFIX), F.substr(value, F.lit(len(_PREFIX) + 1)))


def number_value(value: Column) -> Column:
    """Return a member's value if it is a JSON number, otherwise null. The parser quotes non-finite numbers."""
    return F.when(
        ~value.startswith(_PREFIX), F.btrim(value, F.lit('"')).try_cast("double")
    )


def matrix_value(value: Column) -> Column:
    """Return a member's value if it is an array of arrays of JSON numbers, otherwise null."""
    row_pattern = r'\[(?:[-+0-9.eE,\s]++|"-?Infinity")*+\]'
    return F.when(
        value.rlike(rf"\A\[\s*+(?:{row_pattern}[,\s]*+)*+\]\z"),
        F.from_json(value, "array<array<double>>"),
    )
