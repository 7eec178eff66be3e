"""Strict RFC 4180 parsing of a single CSV line.

``from_csv`` needs the schema in advance and silently repairs malformed quoting. Each export has its own
header, and malformed lines must be detected.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a comma and the field after it. Possessive quantifiers keep matching linear-time and avoid recursion.
_FIELD_PATTERN = r',(?:"((?:[^"]++|"")*+)"|([^",]*+))'


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields, or return null if its quoting is malformed.

    A line cannot contain a newline, so newline serves as a temporary delimiter while the quotes are stripped.
    """
    padded = F.concat(F.lit(","), line)
    unquoted = F.replace(
        F.regexp_replace(padded, _FIELD_PATTERN, "\n$1$2"), F.lit('""'), F.lit('"')
    )
    quoted_fields = F.when(
        padded.rlike(rf"\A(?:{_FIELD_PATTERN})++\z"),
        F.split(F.substr(unquoted, F.lit(2)), "\n"),
    )
    return F.when(line.contains('"'), quoted_fields).otherwise(F.split(line, ","))
