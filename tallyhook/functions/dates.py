"""Date bounds used by reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def day_start(value) -> Column:
    """Literal TIMESTAMP_NTZ at 00:00:00 of the given date."""
    d = _as_date(value)
    return F.lit(dt.datetime(d.year, d.month, d.day)).cast("timestamp_ntz")


def day_end(value) -> Column:
    """Literal TIMESTAMP_NTZ at 23:59:59 of the given date (whole-second times)."""
    d = _as_date(value)
    return F.lit(dt.datetime(d.year, d.month, d.day, 23, 59, 59)).cast("timestamp_ntz")


def month_before(as_of) -> dt.date:
    """Default report start: first day of the previous month plus (day - 1) days.

    This is how a naive "one month back" overflows: 2023-03-31 gives 2023-03-03.
    """
    d = _as_date(as_of)
    year, month = (d.year - 1, 12) if d.month == 1 else (d.year, d.month - 1)
    return dt.date(year, month, 1) + dt.timedelta(days=d.day - 1)
