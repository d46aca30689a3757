"""Time conversions.  Stored times are UTC timestamps without a zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

def epoch_to_utc(seconds: Column | str) -> Column:
    """Epoch seconds to a UTC timestamp without zone, independent of the session zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", F.col(seconds) if isinstance(seconds, str) else seconds, epoch)


def utc_date(ts: Column | str) -> Column:
    """Calendar day of a zone-less UTC timestamp."""
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)


def epoch_day(seconds: Column | str) -> Column:
    """UTC calendar day of epoch seconds."""
    return utc_date(epoch_to_utc(seconds))


def to_day(value: str | dt.date) -> dt.date:
    """Parse an ISO date (``YYYY-MM-DD``) once, on the driver."""
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def in_half_open(c: Column, start, end) -> Column:
    """``start <= c < end``; ``between`` would include the end day."""
    return (c >= F.lit(to_day(start))) & (c < F.lit(to_day(end)))


def epoch_bounds(start, end) -> tuple[int, int]:
    """Half-open UTC epoch-second bounds of a date range."""
    s, e = to_day(start), to_day(end)
    utc = dt.timezone.utc
    return (int(dt.datetime(s.year, s.month, s.day, tzinfo=utc).timestamp()),
            int(dt.datetime(e.year, e.month, e.day, tzinfo=utc).timestamp()))
