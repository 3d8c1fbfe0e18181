"""Clock and calendar expressions.

Jobs take an explicit ``as_of`` instead of reading the wall clock, so a
report can be rerun for any moment and gives the same answer every time.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoptide.config import AS_OF


def as_utc(as_of: _dt.datetime | None) -> _dt.datetime:
    """The given instant (default: the reference clock) as an aware UTC datetime."""
    moment = AS_OF if as_of is None else as_of
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=_dt.timezone.utc)
    return moment.astimezone(_dt.timezone.utc)


def ts_lit(moment: _dt.datetime) -> Column:
    """A TIMESTAMP literal of an instant."""
    text = as_utc(moment).strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(text).cast("timestamp")


def date_lit(day: _dt.date) -> Column:
    return F.lit(day.isoformat()).cast("date")


def hours_before(as_of: _dt.datetime | None, hours: int) -> Column:
    return ts_lit(as_utc(as_of) - _dt.timedelta(hours=hours))


def today(as_of: _dt.datetime | None) -> _dt.date:
    return as_utc(as_of).date()


def days_before(as_of: _dt.datetime | None, days: int) -> Column:
    """``today() - days`` as a DATE literal (inclusive lower bound)."""
    return date_lit(today(as_of) - _dt.timedelta(days=days))


def epoch_millis(moment: _dt.datetime | None) -> int:
    return int(as_utc(moment).timestamp() * 1000)


def iso_millis(ts: Column) -> Column:
    """ISO-8601 UTC text with milliseconds and Z, as JavaScript prints dates."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")


def iso_millis_text(moment: _dt.datetime | None) -> str:
    m = as_utc(moment)
    return m.strftime("%Y-%m-%dT%H:%M:%S.") + f"{m.microsecond // 1000:03d}Z"


def floor_second(ts: Column) -> Column:
    return F.date_trunc("second", ts)


def order_month(ts: Column) -> Column:
    """``yyyyMM`` of a timestamp, the partition column of the fact log."""
    return (F.year(ts) * 100 + F.month(ts)).cast("int")
