"""Date and timestamp expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    floor,
    lit,
    timestamp_seconds,
    unix_date,
    unix_micros,
    unix_seconds,
)

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(date: Column) -> Column:
    """Return the timestamp for the start of ``date`` in UTC."""
    return timestamp_seconds(unix_date(date).cast("bigint") * SECONDS_PER_DAY)


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds elapsed from ``start`` to ``end``, truncated toward zero."""
    micros = unix_micros(end) - unix_micros(start)
    return call_function("div", micros, lit(MICROS_PER_SECOND))
