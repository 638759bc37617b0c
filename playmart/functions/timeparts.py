"""Epoch conversions and calendar parts, independent of the session time zone.

Event times are epoch milliseconds.  Everything stays in ``TIMESTAMP_NTZ``
(wall clock in UTC), so no result changes with ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def int_divide(num: Column | str, den: int) -> Column:
    """Integer division truncating toward zero, as SQL ``div``."""
    return F.call_function("div", _col(num), F.lit(den))


def ms_to_second_ts(ms: Column | str) -> Column:
    """Epoch milliseconds to a timestamp with the milliseconds dropped."""
    return F.timestamp_add("SECOND", int_divide(ms, 1000), epoch())


def ms_to_ts(ms: Column | str) -> Column:
    """Epoch milliseconds to a timestamp, keeping the milliseconds."""
    return F.timestamp_add("MILLISECOND", _col(ms), epoch())


def ms_to_date(ms: Column | str) -> Column:
    """UTC calendar date of epoch milliseconds."""
    return F.to_date(ms_to_ts(ms))


def hour(ts: Column | str) -> Column:
    return F.hour(_col(ts))


def day(ts: Column | str) -> Column:
    return F.dayofmonth(_col(ts))


def iso_week(ts: Column | str) -> Column:
    """ISO-8601 week number, 1-53."""
    return F.weekofyear(_col(ts))


def month(ts: Column | str) -> Column:
    return F.month(_col(ts))


def year(ts: Column | str) -> Column:
    """Calendar year (not the ISO week-numbering year)."""
    return F.year(_col(ts))


def weekday_sunday0(ts: Column | str) -> Column:
    """Day of week with 0 = Sunday through 6 = Saturday."""
    return F.dayofweek(_col(ts)) - 1


def calendar_parts(ts: Column | str) -> list[Column]:
    """The six calendar columns of the time dimension, in declared order."""
    return [
        hour(ts).alias("hour"),
        day(ts).alias("day"),
        iso_week(ts).alias("week"),
        month(ts).alias("month"),
        year(ts).alias("year"),
        weekday_sunday0(ts).alias("weekday"),
    ]
