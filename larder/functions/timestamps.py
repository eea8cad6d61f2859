"""Timestamp expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, functions as F

# Text to the minute: four-digit year, two-digit month, day, hour and minute,
# one space between date and time, nothing before or after.
MINUTE_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}\z"


def local_timestamp(value: dt.datetime | dt.date | str) -> Column:
    """``value`` as a timestamp without time zone, whatever the session's time zone is."""
    return F.lit(str(value)).cast("timestamp_ntz")


def parse_minute_timestamp(col: Column | str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm`` text into a timestamp without time zone.

    Text of any other shape, an impossible date (February 30) or an hour past
    23 gives null, as does null text.
    """
    c = F.col(col) if isinstance(col, str) else col
    def part(start: int, n: int) -> Column:
        return F.substring(c, start, n).try_cast("int")

    ts = F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2),
                                  F.lit(0))
    return F.when(c.rlike(MINUTE_TEXT_PATTERN), ts)


def minute_timestamp_ok(col: Column | str) -> Column:
    """False exactly when the text is not null and does not parse as ``yyyy-MM-dd HH:mm``."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | parse_minute_timestamp(c).isNotNull()


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Microseconds from ``start`` to ``end``, both without time zone, as the clock on the wall counts them."""
    a, b = (F.col(c) if isinstance(c, str) else c for c in (start, end))
    return ((b - a).cast("interval second").cast("decimal(20,6)") * 1_000_000).cast("bigint")
