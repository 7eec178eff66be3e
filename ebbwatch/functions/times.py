"""Date and time arithmetic on ``timestamp_ntz``.

``date_trunc`` and ``timestampdiff`` convert through the session time zone and shift timestamps that fall in a
daylight saving time (DST) gap. These helpers avoid that conversion.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def week_start(timestamp: Column | str) -> Column:
    """Return the date of the Monday on or before ``timestamp``."""
    return F.trunc(F.to_date(timestamp), "week")


def hour_start(timestamp: Column | str) -> Column:
    return F.to_date(timestamp).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def to_ticks(timestamp: Column) -> Column:
    """Convert a timestamp to microseconds since 0001-01-01. The result is non-negative and below 2**59."""
    seconds = (timestamp - F.expr("timestamp_ntz'0001-01-01 00:00:00'")).cast(
        "decimal(20, 6)"
    )
    return (seconds * 1_000_000).cast("bigint")


def utc_now() -> Column:
    return F.convert_timezone(None, F.lit("UTC"), F.localtimestamp())
