"""Date helpers that do not depend on the session time zone.

Capture instants are UTC; the capture day is the UTC calendar day whatever
``spark.sql.session.timeZone`` says, so days are derived from epoch
microseconds rather than through ``to_date``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def as_date(value: str | dt.date) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def utc_midnight(day: dt.date) -> dt.datetime:
    """Timezone-aware UTC midnight, so literals compare as instants."""
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


def utc_day(ts: Column) -> Column:
    """UTC calendar day of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def week_start(day: Column) -> Column:
    """Monday on or before a date."""
    return F.date_sub(day, F.weekday(day))


def month_start(day: Column) -> Column:
    return F.trunc(day, "month")


def captured_between(ts: Column, first_day: dt.date, last_day: dt.date) -> Column:
    """Rows whose UTC capture day lies in [first_day, last_day].

    Written as a half-open instant range on the stored column so that the
    predicate reaches the Parquet reader as a pushed filter.
    """
    lo = utc_midnight(first_day)
    hi = utc_midnight(last_day + dt.timedelta(days=1))
    return (ts >= F.lit(lo)) & (ts < F.lit(hi))
