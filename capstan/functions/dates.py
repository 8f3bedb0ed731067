"""Date and time expressions.

All of them are built-in expressions, so they stay inside whole-stage code
generation and constant-fold when applied to literals; comparisons of a raw
column with a literal bound reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from capstan.config import WEEKDAYS


def date_lit(value: date | datetime) -> Column:
    """A DATE literal."""
    if isinstance(value, datetime):
        value = value.date()
    return F.lit(value.isoformat()).cast("date")


def timestamp_lit(value: date | datetime) -> Column:
    """A TIMESTAMP_NTZ literal (the tables' timestamps carry no time zone)."""
    if not isinstance(value, datetime):
        value = datetime(value.year, value.month, value.day)
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def weekday_name(d: Column) -> Column:
    """'Mon' .. 'Sun' for a date."""
    return F.element_at(F.array(*[F.lit(w) for w in WEEKDAYS]), F.weekday(d) + 1)


def month_start(d: Column) -> Column:
    """First day of the date's month."""
    return F.trunc(d, "month")


def days_in_month(d: Column) -> Column:
    """Calendar length of the date's month, as INT."""
    return F.dayofmonth(F.last_day(d))


def week_start_saturday(d: Column) -> Column:
    """The Saturday on or before the date; weeks run Saturday to Friday."""
    return F.date_sub(d, F.pmod(F.weekday(d) + 2, F.lit(7)))


def shifted_week(d: Column, shift_days: int = 2) -> Column:
    """ISO week number of ``d + shift_days``; with 2, Saturday-to-Friday weeks share one number.

    The number has no year, so it repeats across years.
    """
    return F.weekofyear(F.date_add(d, shift_days))


def hour_boundaries(start: Column, end: Column) -> Column:
    """Number of clock-hour boundaries crossed from ``start`` to ``end``.

    Both sides are cut to the hour first, so 10:59 to 12:00 counts 2.
    """
    return F.timestamp_diff("HOUR", F.date_trunc("hour", start), F.date_trunc("hour", end))


def parse_period(label: Column, base_year: int = 1900) -> Column:
    """Date of a ``Y-MM`` period label, ``Y`` a year digit 1-9 and ``MM`` 01-12.

    ``'3-07'`` becomes 1903-07-01. Any other label (captions, ``'10-01'``,
    ``'1-13'``, spaces) gives NULL.
    """
    valid = label.rlike(r"^[1-9]-(0[1-9]|1[0-2])$")
    year = F.lit(base_year) + F.substring(label, 1, 1).cast("int")
    month = F.substring(label, 3, 2).cast("int")
    return F.when(valid, F.make_date(year, month, F.lit(1)))
