"""Mixing sources to target weights, in exact quotas of blocks.

Each source is cut into equally many blocks by a hash of its documents.  A
source's target says how many of its blocks the mix takes, some of them twice,
and one in part.  A splitting tree divides these quotas among output shards:
at every node a random half of the blocks goes left, which draws the sources'
shares from the multivariate hypergeometric distribution.  Every shard then
takes its own, disjoint stretch of each source's permuted blocks.  Only counts
of blocks go through the tree; its size does not depend on the documents.
At last every shard shuffles the documents of its blocks among each other, so
that neither sources nor blocks stand together in it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.llm.keys import key_columns
from staylens.llm.storage import stored

BLOCKS_PER_SOURCE = 256

# A shard is shuffled in this many (two to the power of) cells, each of them on its own.
_CELL_BITS = 10

_SOURCE = ["no_source", "source"]  # a null source is one of its own, and the last


def _before(order: Window) -> Window:
    return order.rowsBetween(Window.unboundedPreceding, -1)


def source_targets(totals: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Adds ``target`` to one row per source with ``source_size``.

    Sources in code-point order, null last, get ``weights`` in turn.  The
    targets add up to ``share`` times all sizes; none exceeds ``most`` times
    its source's size, and what that cuts off is shared out by weight again.
    """
    turn = (F.row_number().over(Window.orderBy(*_SOURCE)) - 1) % len(weights)
    weighed = totals.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (turn + 1).cast("int")))
    # In order of the level at which they reach their limit, sources are full
    # until what is left, divided by the weights left, no longer fills the next.
    filled = weighed.withColumn("limit", F.lit(float(most)) * F.col("source_size"))
    order = Window.orderBy(F.col("limit") / F.col("weight"), *_SOURCE)
    everything = Window.partitionBy()
    left = F.lit(float(share)) * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(_before(order)), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(_before(order)), F.lit(0.0))
    level = F.when(left / weight_left * F.col("weight") < F.col("limit"), left / weight_left)
    return (filled.withColumn("own_level", level).withColumn("level", F.max("own_level").over(everything))
            .withColumn("target", F.when(F.col("own_level").isNull(), F.col("limit"))
                        .otherwise(F.col("level") * F.col("weight")))
            .select(*_SOURCE, "source_size", "target"))


def _split_quotas(quotas: DataFrame, levels: int, seed: int) -> DataFrame:
    """Divides ``n`` blocks of each source among ``2 ** levels`` shards."""
    quotas = quotas.withColumn("shard", F.lit(0))
    for level in range(levels):
        blocks = quotas.select(*_SOURCE, "shard", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("block"))
        drawn = F.xxhash64(F.lit(seed), F.lit(level), *_SOURCE, "shard", "block")
        node = Window.partitionBy("shard")
        goes_right = F.row_number().over(node.orderBy(drawn, *_SOURCE, "block")) * 2 > F.count(F.lit(1)).over(node) + 1
        blocks = blocks.select(*_SOURCE, (F.col("shard") * 2 + goes_right.cast("int")).alias("shard"))
        quotas = blocks.groupBy(*_SOURCE, "shard").agg(F.count(F.lit(1)).cast("int").alias("n"))
    return quotas


def _block_plan(blocks: DataFrame, targets: DataFrame, levels: int, seed: int) -> DataFrame:
    """The blocks that the mix takes, once per time: ``shard`` and, for the last one, ``words`` to take."""
    order = Window.partitionBy(*_SOURCE).orderBy(F.xxhash64(F.lit(seed), *_SOURCE, "block"), "block")
    placed = (blocks.join(targets, _SOURCE)
              .withColumn("rounds", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9))
                          .otherwise(0).cast("int"))
              .withColumn("wanted", F.col("target") - F.col("rounds") * F.col("source_size")
                          - F.coalesce(F.sum("block_size").over(_before(order)), F.lit(0))))
    part = F.when(F.col("wanted") > 0, F.least("wanted", F.col("block_size").cast("double")))
    whole = F.array_repeat(F.lit(None).cast("double"), F.col("rounds"))
    times = F.when(part.isNull(), whole).when(F.col("wanted") >= F.col("block_size"), F.array_repeat(
        F.lit(None).cast("double"), F.col("rounds") + 1)).otherwise(F.concat(whole, F.array(part)))
    taken = placed.select(*_SOURCE, "block", F.posexplode(times).alias("time", "words"))
    permuted = Window.partitionBy(*_SOURCE).orderBy(F.xxhash64(F.lit(seed + 1), *_SOURCE, "block", "time"), "block", "time")
    taken = taken.withColumn("at", F.row_number().over(permuted))
    quotas = _split_quotas(taken.groupBy(*_SOURCE).agg(F.count(F.lit(1)).cast("int").alias("n")), levels, seed)
    stretches = quotas.select(*_SOURCE, "shard", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("_i")).select(
        *_SOURCE, "shard", F.row_number().over(Window.partitionBy(*_SOURCE).orderBy("shard", "_i")).alias("at"))
    return taken.join(stretches, [*_SOURCE, "at"]).select(*_SOURCE, "block", "words", "shard")


def _with_places(rows: DataFrame, seed: int) -> DataFrame:
    """Adds ``places``: for every time that a row is taken, its place in the random order of that shard, from 0."""
    times = rows.select("*", F.posexplode_outer("shards").alias("time", "shard"))
    times = times.withColumn("at", F.xxhash64(F.lit(seed), "doc", "copy", "time"))
    # Random numbers deal a shard's rows among cells; the cells' sizes say where each one starts.
    times = times.withColumn("cell", F.shiftright("at", 64 - _CELL_BITS))
    starts = times.groupBy("shard", "cell").agg(F.count(F.lit(1)).alias("n")).where("shard is not null").select(
        "shard", "cell", F.coalesce(F.sum("n").over(_before(Window.partitionBy("shard").orderBy("cell"))), F.lit(0)).alias("start"))
    inside = Window.partitionBy("shard", "cell").orderBy("at", "doc", "copy", "time", "shards", "source_size", "target")
    placed = times.withColumn("nth", F.row_number().over(inside) - 1).join(starts, ["shard", "cell"], "left")
    place = F.when(F.col("shard").isNotNull(), F.struct("time", (F.col("start") + F.col("nth")).alias("place")))
    return placed.groupBy("row", *(name for name in rows.columns if name != "row")).agg(
        F.array_sort(F.collect_list(place))["place"].alias("places")).drop("row")


def _word_count() -> Column:
    text = F.coalesce("text", F.lit(""))
    return F.size(F.filter(F.split(text, r"[ \t-\r]+"), lambda word: word != "")).cast("bigint")


def mix_documents(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
                  shard_levels: int = 4, seed: int = 11, blocks: int = BLOCKS_PER_SOURCE) -> DataFrame:
    """``doc``, ``copy``, ``size``, ``source_size``, ``target``, ``shards`` and ``places``, one row per row of ``docs``.

    ``size`` counts words, ``shards`` names the output shard of every time that
    the mix takes the document, and ``places`` its place in that shard.  The words taken from a source miss its target
    by less than one document.  Results depend on the rows and ``seed`` alone.
    A null source is a source of its own; texts without words (null ones
    too) have size 0.
    """
    sizes = docs.select(*key_columns(), F.col("source").isNull().alias("no_source"),
                        F.coalesce("source", F.lit("")).alias("source"), _word_count().alias("size"))
    drawn = F.xxhash64(F.lit(seed), "doc", "copy")
    sizes = stored(sizes.withColumns({"drawn": drawn, "block": F.pmod(drawn, F.lit(blocks)).cast("int"),
                                      "row": F.monotonically_increasing_id()}), "sizes")
    by_block = sizes.groupBy(*_SOURCE, "block").agg(F.sum("size").alias("block_size"))
    targets = stored(source_targets(by_block.groupBy(*_SOURCE).agg(F.sum("block_size").alias("source_size")),
                                    weights, share, most), "targets")
    plan = stored(_block_plan(by_block, targets, shard_levels, seed), "blocks")
    by_block = plan.groupBy(*_SOURCE, "block").agg(
        F.collect_list(F.when(F.col("words").isNull(), F.col("shard"))).alias("whole"),
        F.max("words").alias("words"), F.max(F.when(F.col("words").isNotNull(), F.col("shard"))).alias("last"))
    rows = sizes.join(targets, _SOURCE).join(by_block, [*_SOURCE, "block"], "left")
    columns = ["row", "doc", "copy", "size", "source_size", "target"]
    whole = rows.where("words is null").select(*columns, F.coalesce("whole", F.array().cast("array<int>")).alias("shards"))
    # One block per source is taken in part: document by document, up to the
    # point that is nearest to the target.
    order = Window.partitionBy(*_SOURCE).orderBy("drawn", "doc", "copy", "size")
    middle = F.coalesce(F.sum("size").over(_before(order)), F.lit(0)) + F.col("size") / 2
    part = rows.where("words is not null").select(*columns, F.when(
        middle <= F.col("words"), F.array_append("whole", F.col("last"))).otherwise(F.col("whole")).alias("shards"))
    return _with_places(stored(whole.union(part), "taken"), seed + 2)


def mixed_documents(docs: DataFrame, seed: int = 11, **options) -> DataFrame:
    """The mix itself: rows of ``docs``, repeated as often as taken, by shard and in the shard's random order."""
    times = F.arrays_zip("shards", "places")
    taken = mix_documents(docs, seed=seed, **options).groupBy("doc", "copy").agg(F.max(times).alias("times"))
    rows = docs.select(*key_columns(), F.struct("*").alias("row")).join(taken, ["doc", "copy"])
    copies = rows.select("row", F.inline("times"))
    # A shard may be spread over several tasks; each has its share in the shard's order.
    return copies.repartition("shards", F.pmod("places", F.lit(64))).sortWithinPartitions("shards", "places").select("row.*")
