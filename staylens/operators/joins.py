"""Join helpers: size-checked broadcasts and joins that spread busy keys.

Batch joins need neither: adaptive execution broadcasts a side that turns out
small in bytes and splits partitions that one key makes too large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is shipped whole to every task.  District
# lists and per-district aggregates are far below it; listings at cluster
# scale are far above it and go through a shuffle join instead.
BROADCAST_ROW_LIMIT = 1_000_000


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    A limited count: every task stops after ``max_rows + 1`` rows of its
    share, so a large side is only partly read.  It is evaluated when the
    join is planned, once per decision.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def small_side(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` with a broadcast hint when it is proven small, unchanged otherwise.

    Unchanged sides are joined by a shuffle join.
    """
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


# Tasks among which the rows of one busy key are spread.
SPREAD = 32


def spread_join(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, busy: list,
                spread_by: list[str], how: str = "inner", spread: int = SPREAD) -> DataFrame:
    """Joins ``fact`` to ``dim`` with the rows of each ``busy`` key spread over several tasks.

    For streams with state, where adaptive execution is off.  Rows of a busy
    key get a salt from the columns ``spread_by``, and only the dimension rows
    of busy keys are repeated, once per salt.  ``busy`` decides where rows go,
    never which rows match: the result is that of the plain join, with how
    ``inner``, ``left`` or ``left_anti``.
    """
    if not busy:
        return fact.join(dim, F.col(fact_key) == F.col(dim_key), how)
    salt = F.when(F.col(fact_key).isin(busy), F.pmod(F.xxhash64(*spread_by), F.lit(spread)).cast("int")).otherwise(0)
    salts = F.when(F.col(dim_key).isin(busy), F.sequence(F.lit(0), F.lit(spread - 1))).otherwise(F.array(F.lit(0)))
    salted = dim.withColumn("_dim_salt", F.explode(salts))
    matches = (F.col(fact_key) == F.col(dim_key)) & (F.col("_salt") == F.col("_dim_salt"))
    return fact.withColumn("_salt", salt).join(salted, matches, how).drop("_salt", "_dim_salt")
