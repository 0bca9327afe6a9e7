"""Date parsing, month buckets, ages and the retention window."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from labtally.functions.text import col_of
from labtally.settings import RETENTION_MONTHS


def as_date(value: dt.date | str | Column) -> dt.date | Column:
    """A date; a column stays as it is, so that rows may have as-of dates of their own."""
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def window_months(as_of: dt.date | str, months: int = RETENTION_MONTHS) -> tuple[dt.date, dt.date]:
    """First and last month (first days) of the retention window.

    The window runs from the month of ``as_of`` minus ``months`` months
    through the month of ``as_of``, both included.  It is computed on the
    driver so that filters on ``month`` are plain literals Spark can fold
    and push down.
    """
    d = as_date(as_of)
    last = d.replace(day=1)
    index = last.year * 12 + (last.month - 1) - months
    first = dt.date(index // 12, index % 12 + 1, 1)
    return first, last


def in_window(month: Column | str, as_of: dt.date | str | Column, months: int = RETENTION_MONTHS) -> Column:
    if isinstance(as_of, Column):
        return col_of(month).between(F.add_months(F.trunc(as_of, "month"), -months), F.trunc(as_of, "month"))
    first, last = window_months(as_of, months)
    return col_of(month).between(F.lit(first), F.lit(last))


def month_of(day: Column | str) -> Column:
    """First day of the month of a date."""
    return F.trunc(col_of(day), "month")


def first_parsed_date(c: Column | str, formats: list[str] | tuple[str, ...]) -> Column:
    """The date from the first format that parses the whole text, else null."""
    c = col_of(c)
    return F.coalesce(*[F.try_to_date(c, f) for f in formats])


def midnight_date(c: Column | str) -> Column:
    """A ``yyyy-M-d 00:00:00`` text as a date; any other time gives null."""
    return F.try_to_date(col_of(c), "yyyy-M-d '00:00:00'")


def timestamp_date(c: Column | str, fmt: str) -> Column:
    return F.to_date(F.try_to_timestamp(col_of(c), F.lit(fmt)))


def month_year_birth(c: Column | str) -> Column:
    """A month of birth ``M-yyyy`` or ``MM-yyyy`` (month 1 to 12) as its first day."""
    c = col_of(c)
    whole = F.regexp_extract(c, r"^[0-9]{1,2}-[0-9]{4}$", 0)
    month, year = (F.substring_index(whole, "-", side).try_cast("int") for side in (1, -1))
    return F.when(month.between(1, 12), F.make_date(year, month, F.lit(1)))


def past_date(c: Column | str, formats: list[str] | tuple[str, ...], as_of: dt.date | str | Column) -> Column:
    """First parsing format wins; a date after ``as_of`` moves back 100 years.

    Two-digit years parse as 20yy, so ``01/02/55`` read on 2025-12-31 is
    1955-02-01.
    """
    d = first_parsed_date(c, formats)
    # The date stands in no branch, so Spark parses it once.
    return F.add_months(d, F.when(d > F.lit(as_date(as_of)), -1200).otherwise(0))


def age_in_years(birth: Column | str, event: Column | str) -> Column:
    """Whole days from birth to the event divided by 365."""
    return F.datediff(col_of(event), col_of(birth)) / F.lit(365.0)
