"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.storage import stored


def _fingerprint(edges: DataFrame) -> tuple:
    row = edges.agg(F.count(F.lit(1)).alias("n"),
                    F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("h")).first()
    return row["n"], row["h"]


def _to_smallest_neighbour(edges: DataFrame) -> DataFrame:
    """Links every larger neighbour of a node to the node's smallest neighbour."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return (both.where("b > a").join(smallest, "a")
            .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())


def _to_smallest_parent(edges: DataFrame) -> DataFrame:
    """Links a node and its smaller neighbours to the smallest of them; ``a > b`` in every row."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(smallest, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(smallest.select("a", F.col("m").alias("b"))).distinct()


def connected_components(links: DataFrame, first: str, second: str) -> DataFrame:
    """``node``, ``component``: the smallest node reachable, for every node that has a link.

    ``links`` holds long ids in any direction; repeated rows, loops and nulls
    are harmless.  Minima are aggregated before each shuffle, so a node with
    very many links is no single task's work.  An empty table gives an empty
    result.
    """
    edges = links.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b"))
    edges = stored(edges.where("a > b").distinct(), "links")
    before = None
    while (now := _fingerprint(edges)) != before:
        before = now
        if now[0] == 0:
            break
        edges = stored(_to_smallest_parent(_to_smallest_neighbour(edges)), "links")
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
