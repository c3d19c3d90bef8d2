"""What counts as a missing cell."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def is_missing(name: str, dtype: T.DataType) -> Column:
    """Null, or NaN in a floating-point column.  Empty text is not missing."""
    c = F.col(name)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def is_present(name: str, dtype: T.DataType) -> Column:
    return ~is_missing(name, dtype)
