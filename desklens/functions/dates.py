"""Calendar arithmetic in UTC."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    dayofyear,
    floor,
    lit,
    lpad,
    month,
    unix_micros,
    unix_seconds,
    weekday,
)

_SECONDS_PER_DAY = 86_400
_MICROS_PER_HOUR = 3_600_000_000


def today() -> date:
    """Return the current date in UTC."""
    return datetime.now(timezone.utc).date()


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp. ``to_date`` would use the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def format_year_week(date_col: Column | str) -> Column:
    """Format a date as ``YYYY-WW`` (00 to 53). Week 01 starts on the first Monday, unlike ISO."""
    return _format_year_period(
        date_col, floor((dayofyear(date_col) + 6 - weekday(date_col)) / 7)
    )


def format_year_month(date_col: Column | str) -> Column:
    """Format a date as ``YYYY-MM``."""
    return _format_year_period(date_col, month(date_col))


def calendar_months_between(start: Column, end: Column) -> Column:
    """Return the signed number of month boundaries crossed: 31 January to 1 February is 1."""
    return (F.year(end) - F.year(start)) * 12 + month(end) - month(start)


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed, unrounded number of hours between two timestamps."""
    return (unix_micros(end) - unix_micros(start)) / _MICROS_PER_HOUR


def _format_year_period(date_col: Column | str, period: Column) -> Column:
    year = lpad(F.year(date_col).cast("string"), 4, "0")
    return concat(year, lit("-"), lpad(period.cast("string"), 2, "0"))
