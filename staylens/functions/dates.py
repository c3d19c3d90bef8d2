"""Strict calendar-date parsing for dates held as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Four-digit year, two-digit month and day, nothing before or after.
ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_date(c: Column | str) -> Column:
    """``yyyy-MM-dd`` text as a date; anything else becomes null.

    Slashes, day-first order, single-digit parts, surrounding spaces and
    impossible days such as 30 February all give null instead of failing
    the job.
    """
    text = _col(c)
    return F.when(text.rlike(ISO_DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def calendar_parts(date: Column | str) -> dict[str, Column]:
    """Year-month text, year and month number of a date column."""
    d = _col(date)
    return {
        "month_year": F.date_format(d, "yyyy-MM"),
        "year": F.year(d),
        "month": F.month(d),
    }
