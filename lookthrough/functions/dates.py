"""Calendar expressions: integer date keys, period bounds, UTC days."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def date_key(col: str | Column) -> Column:
    """yyyymmdd as an int; NULL for a NULL date."""
    d = _c(col)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def quarter_start(col: str | Column) -> Column:
    return F.trunc(_c(col), "quarter")


def quarter_end(col: str | Column) -> Column:
    """Last day of the date's calendar quarter."""
    return F.last_day(F.add_months(F.trunc(_c(col), "quarter"), 2))


def year_end(col: str | Column) -> Column:
    return F.last_day(F.add_months(F.trunc(_c(col), "year"), 11))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    days = F.floor(F.unix_micros(_c(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def end_of_utc_day(day: str | Column) -> Column:
    """The last microsecond of a UTC calendar day, as a timestamp."""
    micros = (F.unix_date(_c(day)).cast("long") + 1) * F.lit(MICROS_PER_DAY) - 1
    return F.timestamp_micros(micros)


def one_year_earlier(col: str | Column) -> Column:
    """Same month and day one year before; NULL when that day does not exist."""
    d = _c(col)
    shifted = F.add_months(d, -12)
    return F.when(F.dayofmonth(shifted) == F.dayofmonth(d), shifted)
