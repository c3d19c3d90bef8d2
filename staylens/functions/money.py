"""Money text such as ``$12,000.00`` as a number."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits, optional fraction; nothing else.
DECIMAL_PATTERN = r"^[+-]?\d+(\.\d+)?\z"


def parse_money(c: Column | str) -> Column:
    """Strip every ``$`` and ``,``, trim white space, read a decimal number.

    Unreadable text (``N/A``, empty, another currency sign) gives null.  A
    comma used as decimal separator is removed like a thousands separator,
    so ``$1.200,00`` reads as 1.2.
    """
    text = F.col(c) if isinstance(c, str) else c
    stripped = F.regexp_replace(F.regexp_replace(text, r"[$,]", ""), r"^\s+|\s+$", "")
    return F.when(stripped.rlike(DECIMAL_PATTERN), stripped.cast("double"))
