"""Exact quantiles without gathering a group into one task.

Spark's ``percentile`` aggregate keeps every distinct value of a group in
one buffer, which fails when a column such as ``id`` has billions of values.
Here the (group, value) frequencies are range-partitioned, a window over
each partition computes running counts in order, and partition offsets turn
those into global ranks.  The handful of ranks a quantile needs are then
picked out by a broadcast join against a table of target ranks, whose size is
the number of groups times the number of quantiles.

Quantiles follow linear interpolation between closest ranks: position
``q * (n - 1)`` in the sorted values, 0-based.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.operators.joins import fits_broadcast, small_side
from staylens.session import checkpoint_root


# Up to this many distinct (group, value) pairs the built-in percentile
# aggregate is used; its memory grows with the distinct values of a group.
SMALL_FREQUENCIES = 1_000_000


def ranked_frequencies(df: DataFrame, value: str, group: Sequence[str], counted: bool = False) -> DataFrame:
    """Distinct (group, value) pairs with the global rank range they occupy.

    ``_start`` (inclusive) and ``_end`` (exclusive) count rows in ascending
    (group, value) order across the whole input; ``_g0`` is where the group
    starts, so ``_start - _g0`` is the rank inside the group.  With
    ``counted`` the input already holds one row per pair with its count
    ``_c``.
    """
    freq = df if counted else df.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_c"))
    order = [F.col(g).asc_nulls_first() for g in group] + [F.col(value).asc()]
    # The offsets and the rows must come from one range partitioning (a second
    # range shuffle would sample its own bounds), so the running counts are
    # written once to the shared checkpoint folder.
    checkpoint_root(df.sparkSession)
    tagged = freq.repartitionByRange(*order).withColumn("_part", F.spark_partition_id())
    local = tagged.withColumn("_end", F.sum("_c").over(Window.partitionBy("_part").orderBy(*order))).checkpoint(eager=True)
    offsets = (local.groupBy("_part").agg(F.max("_end").alias("_t"))
               .withColumn("_off", F.coalesce(F.sum("_t").over(
                   Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
               .select("_part", "_off"))
    ranked = (local.join(F.broadcast(offsets), "_part")
              .withColumn("_end", F.col("_end") + F.col("_off"))
              .withColumn("_start", F.col("_end") - F.col("_c"))
              .drop("_part", "_off"))
    return ranked


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float],
                    names: Sequence[str], group: Sequence[str] = (),
                    single_buffer_limit: int = SMALL_FREQUENCIES) -> DataFrame:
    """One row per group with ``n`` and one column per quantile.

    Null and NaN values are ignored; groups without values are absent.  Up
    to ``single_buffer_limit`` distinct (group, value) pairs the built-in
    aggregate is used; beyond that the distributed rank selection.
    """
    group = list(group)
    keyed = df.select(*group, F.col(value).cast("double").alias("_v")).where(
        F.col("_v").isNotNull() & ~F.isnan("_v"))
    if not group:
        keyed = keyed.withColumn("_all", F.lit(0))
        group = ["_all"]
    # Written anew on every call, for the size check and the path that follows.
    checkpoint_root(df.sparkSession)
    freq = keyed.groupBy(*group, "_v").agg(F.count(F.lit(1)).alias("_c")).checkpoint(eager=True)
    if fits_broadcast(freq, single_buffer_limit):
        # Few distinct values: the built-in aggregate's buffer (one entry
        # per distinct value of a group) is proven small.
        exact = F.percentile("_v", [float(p) for p in probs], F.col("_c"))
        out = (freq.groupBy(*group).agg(F.sum("_c").alias("n"), exact.alias("_q"))
               .select(*group, "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(names)]))
        return out.drop("_all") if "_all" in group else out
    ranked = ranked_frequencies(freq, "_v", group, counted=True)
    sizes = ranked.groupBy(*group).agg(F.min("_start").alias("_g0"), F.sum("_c").alias("n"))
    wanted = F.array(*[F.struct(F.lit(i).alias("qi"), F.lit(float(p)).alias("q"))
                       for i, p in enumerate(probs)])
    targets = (sizes.select(*group, "_g0", "n", F.explode(wanted).alias("t"))
               .withColumn("pos", F.col("t.q") * (F.col("n") - 1))
               .withColumn("lo", F.floor("pos"))
               .withColumn("frac", F.col("pos") - F.col("lo"))
               .select(*group, "n", F.col("t.qi").alias("qi"), "frac",
                       F.explode(F.array(
                           F.struct(F.lit(0).alias("side"), (F.col("_g0") + F.col("lo")).alias("rank")),
                           F.struct(F.lit(1).alias("side"),
                                    (F.col("_g0") + F.least(F.col("lo") + 1, F.col("n") - 1)).alias("rank"))))
                       .alias("r"))
               .select(*group, "n", "qi", "frac", F.col("r.side").alias("side"), F.col("r.rank").alias("rank")))
    t = small_side(targets).alias("t")
    r = ranked.alias("r")
    cond = [F.col(f"t.{g}").eqNullSafe(F.col(f"r.{g}")) for g in group]
    cond += [F.col("t.rank") >= F.col("r._start"), F.col("t.rank") < F.col("r._end")]
    hits = r.join(t, cond, "inner").select(*[F.col(f"t.{g}").alias(g) for g in group],
                                           "t.n", "t.qi", "t.frac", "t.side", "r._v")
    per_q = (hits.groupBy(*group, "n", "qi", "frac")
             .agg(F.max(F.when(F.col("side") == 0, F.col("_v"))).alias("lo_v"),
                  F.max(F.when(F.col("side") == 1, F.col("_v"))).alias("hi_v"))
             .withColumn("qv", F.col("lo_v") + F.col("frac") * (F.col("hi_v") - F.col("lo_v"))))
    out = per_q.groupBy(*group, "n").agg(
        *[F.max(F.when(F.col("qi") == i, F.col("qv"))).alias(name) for i, name in enumerate(names)])
    return out.drop("_all") if "_all" in group else out
