"""Numeric parsing that never raises on malformed strings.

Spark's casts are too permissive for billing exports (they accept ``1d`` and ``0x1p3`` as doubles),
so strings are validated against a regex first.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_INFINITY_PATTERN = r"(?i)\A *+[+-]?inf(?:inity)? *+\z"

# Candidate types for schema inference, narrowest first. Each accepts every value of the types before it.
TEXT_TYPES = ("int", "bigint", "double", "string")


def is_finite(number: Column) -> Column:
    """Return whether a number is finite. Spark orders NaN above infinity, so one comparison excludes both."""
    return F.abs(number) < math.inf


def is_decimal(text: Column) -> Column:
    """Return whether the text is digits with an optional sign, decimal point, exponent and surrounding spaces."""
    return text.rlike(_DECIMAL_PATTERN)


def is_finite_decimal(text: Column) -> Column:
    return is_decimal(text) & is_finite(text.try_cast("double"))


def parse_finite(text: Column) -> Column:
    """Parse a decimal string as a double, or return null if it is invalid or not finite."""
    return F.when(is_finite_decimal(text), text.try_cast("double"))


def parse_amount(text: Column) -> Column:
    """Parse a decimal string or infinity literal as a double. Return null for anything else, including NaN."""
    return F.when(
        is_decimal(text) | text.rlike(_INFINITY_PATTERN), text.try_cast("double")
    )


def parse_int(text: Column) -> Column:
    """Parse a 32-bit integer with an optional sign and surrounding spaces, or return null if it is invalid."""
    return F.when(F.trim(text).rlike(_INTEGER_PATTERN), text.try_cast("int"))


def narrowest_type(text: Column) -> Column:
    """Return the ``TEXT_TYPES`` index of the narrowest type that fits the text. The maximum gives a column's type."""
    bigint_value = F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))
    return (
        F.when(bigint_value.between(-(2**31), 2**31 - 1), 0)
        .when(bigint_value.isNotNull(), 1)
        .when(is_decimal(text) | text.isin("NaN", "Infinity", "-Infinity"), 2)
        .when(text.isNotNull(), 3)
    )
