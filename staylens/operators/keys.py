"""Dense integer keys in sort order, computed without a global window.

``row_number().over(Window.orderBy(...))`` pulls every row into one task,
which is only right for a set of values proven small.  Beyond that the
distinct values are range-partitioned and sorted inside each
partition; each row's position inside its partition plus the number of rows
in all earlier partitions is its global rank.  Only one row per partition
travels to the single-task step, so the work stays spread out however many
values there are, and the result does not depend on how the ranges fell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.operators.joins import fits_broadcast
from staylens.session import checkpoint_root

# Up to this many distinct values one ordered task is the cheapest way.
SINGLE_TASK_LIMIT = 1_000_000

# monotonically_increasing_id() puts the partition index above bit 33 and
# the position inside the partition below it.
_POSITION_BITS = 33


def dense_rank_index(values: DataFrame, column: str, index_column: str,
                     num_partitions: int | None = None,
                     single_task_limit: int = SINGLE_TASK_LIMIT) -> DataFrame:
    """One row per distinct non-null ``column`` value with its 0-based rank.

    Ranks follow ascending order of the value (code-point order for text),
    with no gaps: 0 .. n-1.  A proven-small set of values is ranked by one
    ordered window; a larger one by range partitions and offsets.
    """
    # Written for the size check and the ranking that follows, so the distinct
    # values are computed once.  A checkpoint is new on every call; cached data
    # would be found again by later calls, even when the files have changed.
    checkpoint_root(values.sparkSession)
    distinct = values.select(column).where(F.col(column).isNotNull()).distinct().checkpoint(eager=True)
    if fits_broadcast(distinct, single_task_limit):
        # Proven small: one ordered task ranks it, and it may be broadcast.
        rank = F.row_number().over(Window.orderBy(F.col(column).asc())) - 1
        return F.broadcast(distinct.select(column, rank.cast("bigint").alias(index_column)))
    if num_partitions is None:
        ordered = distinct.repartitionByRange(F.col(column).asc())
    else:
        ordered = distinct.repartitionByRange(num_partitions, F.col(column).asc())
    tagged = (ordered.sortWithinPartitions(column)
              .withColumn("_tag", F.monotonically_increasing_id())
              .withColumn("_part", F.shiftright("_tag", _POSITION_BITS))
              .withColumn("_pos", F.col("_tag").bitwiseAND((1 << _POSITION_BITS) - 1)))
    # Both uses below must see the same range partitioning: a second range
    # shuffle would sample its own bounds.  A reliable checkpoint fixes the
    # tagged rows once, in the shared checkpoint folder.
    tagged = tagged.checkpoint(eager=True)
    # One row per partition: bounded by the partition count, not the data.
    offsets = (tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_offset", F.sum("_n").over(
                   Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
               .select("_part", F.coalesce("_offset", F.lit(0)).alias("_offset")))
    return (tagged.join(F.broadcast(offsets), "_part")
            .select(column, (F.col("_offset") + F.col("_pos")).cast("bigint").alias(index_column)))
