"""Calendar helpers: period bounds as literals, month arithmetic, day differences.

Periods are half-open on timestamps: an inclusive [start, end] of dates means `ts >= start and ts < end + 1 day`,
which keeps any time of day on the last date and lets the bound reach the Parquet scan as a pushed filter.
"""

from __future__ import annotations

import calendar
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value: date | datetime | str) -> date:
    if isinstance(value, datetime):
        return value.date()
    if isinstance(value, date):
        return value
    return date.fromisoformat(str(value)[:10])


def ts_lit(value: date | datetime | str) -> Column:
    """A TIMESTAMP_NTZ literal at midnight of a date."""
    d = as_date(value)
    return F.lit(f"{d.isoformat()} 00:00:00").cast("timestamp_ntz")


def date_lit(value: date | datetime | str) -> Column:
    return F.lit(as_date(value).isoformat()).cast("date")


def in_period(c: Column | str, start: date | str | None, end: date | str | None) -> Column:
    """`c` within the inclusive dates [start, end]; a missing bound is open."""
    col = F.col(c) if isinstance(c, str) else c
    cond = F.lit(True)
    if start is not None:
        cond = cond & (col >= ts_lit(start))
    if end is not None:
        cond = cond & (col < ts_lit(as_date(end) + timedelta(days=1)))
    return cond


def on_or_after(c: Column | str, start: date | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col >= ts_lit(start)


def month_start(d: date | str) -> date:
    d = as_date(d)
    return d.replace(day=1)


def add_months(d: date | str, months: int) -> date:
    d = as_date(d)
    idx = d.year * 12 + (d.month - 1) + months
    year, month = divmod(idx, 12)
    day = min(d.day, calendar.monthrange(year, month + 1)[1])
    return date(year, month + 1, day)


def month_end(d: date | str) -> date:
    d = as_date(d)
    return d.replace(day=calendar.monthrange(d.year, d.month)[1])


def previous_month(as_of: date | str) -> date:
    """First day of the last complete month before `as_of`'s month."""
    return add_months(month_start(as_of), -1)


def closed_months(as_of: date | str, count: int) -> tuple[date, date]:
    """The `count` complete calendar months before `as_of`'s month, as inclusive (first day, last day)."""
    first = add_months(month_start(as_of), -count)
    last = month_end(add_months(month_start(as_of), -1))
    return first, last


def trailing_start(as_of: date | str, days: int | None = None, months: int | None = None) -> date:
    """as_of minus a window of at least one day or one month."""
    if days is not None:
        if days < 1:
            raise ValueError("days must be at least 1")
        return as_date(as_of) - timedelta(days=days)
    if months is None or months < 1:
        raise ValueError("months must be at least 1")
    return add_months(as_of, -months)


def days_from(as_of: date | str, c: Column) -> Column:
    """Calendar days from the date of `c` to `as_of` (as_of - date(c)); NULL when `c` is NULL."""
    return F.datediff(date_lit(as_of), F.to_date(c))


def days_until(c: Column, as_of: date | str) -> Column:
    """Calendar days from `as_of` to the date of `c` (date(c) - as_of)."""
    return F.datediff(F.to_date(c), date_lit(as_of))


def month_of(c: Column) -> Column:
    """First day of the month of a timestamp, as DATE."""
    return F.trunc(F.to_date(c), "month")
