"""Small output-shaping expressions: labelled values and the run date."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def prefix_labels(c: Column | str, prefix: str = "Name: ") -> Column:
    """``prefix`` followed by the value; a null value prints as ``null``."""
    value = F.col(c) if isinstance(c, str) else c
    return F.concat(F.lit(prefix), F.coalesce(value.cast("string"), F.lit("null")))


def run_date(date: str | None = None) -> Column:
    """One ``yyyy-MM-dd`` date for the whole run: ``date`` if given, else today.

    ``current_date`` is fixed once per query, so every row gets the same
    value.
    """
    return F.lit(date) if date else F.date_format(F.current_date(), "yyyy-MM-dd")
