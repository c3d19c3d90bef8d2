"""Vectors in tables: which ones can be compared, and how tasks get them as a matrix."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(name: str = "embedding") -> Column:
    """Not null, and every component a finite number."""
    return F.coalesce(F.forall(name, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def is_usable(name: str = "embedding") -> Column:
    """Finite and not zero."""
    return is_finite(name) & F.coalesce(F.exists(name, lambda x: x != 0), F.lit(False))


def expand(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Indices of the ranges ``starts[i] : starts[i] + sizes[i]``, one after another."""
    return np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


def first_of_each(group: np.ndarray, k: int) -> np.ndarray:
    """Which members of a sorted array are among the first ``k`` of their value."""
    return np.arange(len(group)) - np.searchsorted(group, group) < k


def matrix(column: pa.ChunkedArray | pa.Array, width: int = 0) -> np.ndarray:
    """The column's vectors as rows of doubles, short ones and those below ``width`` filled up with zeros."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = lists.value_lengths().to_numpy()
    result = np.zeros((len(lists), max(width, sizes.max(initial=0))))
    result[np.arange(result.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
    return result
