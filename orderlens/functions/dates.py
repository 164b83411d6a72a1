"""Calendar helpers for cohorts and recency rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_start(ts: Column | str) -> Column:
    """First day of the calendar month, as a date (NULL stays NULL)."""
    return F.trunc(_col(ts).cast("date"), "month")


def week_start(ts: Column | str) -> Column:
    """Monday of the week, as a date."""
    return F.trunc(_col(ts).cast("date"), "week")


def month_offset(start: Column | str, end: Column | str) -> Column:
    """Calendar months from ``start`` to ``end``, ignoring the day of month.

    31 January to 1 February is 1. NULL when either side is NULL.
    """
    s, e = _col(start), _col(end)
    return ((F.year(e) - F.year(s)) * 12 + (F.month(e) - F.month(s))).cast("long")


def day_offset(start: Column | str, end: Column | str) -> Column:
    """Whole calendar days from ``start`` to ``end``."""
    return F.datediff(_col(end), _col(start)).cast("long")


def as_date(value: dt.date | str | Column | None) -> Column:
    """A date column from a Python date, ISO text, a column, or today when None."""
    if value is None:
        return F.current_date()
    if isinstance(value, Column):
        return value.cast("date")
    if isinstance(value, dt.datetime):
        value = value.date()
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def months_before(as_of: dt.date | str | Column | None, months: int) -> Column:
    """``as_of`` minus whole calendar months, clamped to the month's last day.

    2020-05-31 minus 3 months is 2020-02-29.
    """
    return F.add_months(as_of_column(as_of), -months)


def as_of_column(as_of: dt.date | str | Column | None) -> Column:
    return as_date(as_of)


def month_ends(first_month: dt.date, last_month: dt.date) -> list[dt.date]:
    """Last days of the months from ``first_month`` to ``last_month`` inclusive."""
    out: list[dt.date] = []
    year, month = first_month.year, first_month.month
    while (year, month) <= (last_month.year, last_month.month):
        nxt = dt.date(year + (month == 12), month % 12 + 1, 1)
        out.append(nxt - dt.timedelta(days=1))
        year, month = nxt.year, nxt.month
    return out
