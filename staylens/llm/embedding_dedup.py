"""Near-duplicate embeddings: exact cosine links from int8 tile products.

Vectors are scaled to length one and rounded to int8 with a scale of their own;
the length of what rounding took away is known for each.  Those lengths bound
how far a product of rounded vectors can be from the true cosine, so a pair
below the threshold by more than the bound is certainly no link.  Only the
others are computed again in double precision.

Different vectors are dealt into chunks of bounded size, and every pair of
chunks is one task's tile.  A tile reports how many links each vector has and
which vectors hang together, never the pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.llm.components import connected_components
from staylens.llm.keys import NULL_ID
from staylens.llm.storage import stored

#: Different vectors per chunk; a task holds two chunks.
CHUNK_VECTORS = 8192

_HASH_BITS = (1 << 60) - 1  # of the stand-in for a null id
_ROWS_AT_ONCE = 512
_PAIRS_AT_ONCE = 50_000


def quantized(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Int8 vectors, their scales, and the length of each one's rounding error."""
    scale = np.abs(vectors).max(axis=1) / 127
    rounded = np.rint(vectors / scale[:, None])
    return rounded.astype(np.int8), scale, np.linalg.norm(vectors - rounded * scale[:, None], axis=1)


def close_pairs(left: np.ndarray, right: np.ndarray, threshold: float):
    """Yields index arrays of pairs of unit vectors with a cosine of ``threshold`` or more."""
    rounded_left, scale_left, error_left = quantized(left)
    rounded_right, scale_right, error_right = quantized(right)
    # Products of int8 vectors are whole numbers, which single precision holds
    # exactly up to 2**24; longer vectors need double precision.
    kind = np.float32 if left.shape[1] * 127 ** 2 < 1 << 24 else np.float64
    columns = rounded_right.astype(kind).T.copy()
    worst_error, largest_scale = error_right.max(), scale_right.max()
    for first in range(0, len(left), _ROWS_AT_ONCE):
        rows = slice(first, first + _ROWS_AT_ONCE)
        products = rounded_left[rows].astype(kind) @ columns
        slack = error_left[rows] + (1 + error_left[rows]) * worst_error + 1e-9
        # For thresholds below the slack, signs matter and every pair is a candidate.
        least = np.where(threshold > slack, (threshold - slack) / (scale_left[rows] * largest_scale), -np.inf)
        a, b = np.nonzero(products >= (least * (1 - 1e-6)).astype(kind)[:, None])
        bound = error_left[rows][a] + (1 + error_left[rows][a]) * error_right[b] + 1e-9
        possible = products[a, b] * scale_left[rows][a] * scale_right[b] + bound >= threshold
        a, b = a[possible] + first, b[possible]
        for at in range(0, len(a), _PAIRS_AT_ONCE):
            i, j = a[at:at + _PAIRS_AT_ONCE], b[at:at + _PAIRS_AT_ONCE]
            linked = np.einsum("nd,nd->n", left[i], right[j]) >= threshold
            yield i[linked], j[linked]


def _unite(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Joins the sets of each pair; ``parent`` leads every member to its set's smallest one."""
    while True:
        apart = parent[a] != parent[b]
        if not apart.any():
            return parent
        a, b = a[apart], b[apart]
        # A member may be told several new parents and keeps one; the others come again.
        parent[np.maximum(parent[a], parent[b])] = np.minimum(parent[a], parent[b])
        while (parent[parent] != parent).any():
            parent = parent[parent]


def _tile(threshold: float):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("first_id").combine_chunks()
        chunks, ids, copies = (table[name].to_numpy() for name in ("chunk", "first_id", "copies"))
        vectors = table["embedding"].combine_chunks().flatten().to_numpy().astype(np.float64).reshape(len(table), -1)
        vectors = vectors / np.abs(vectors).max(axis=1)[:, None]
        vectors /= np.linalg.norm(vectors, axis=1)[:, None]
        low, high = table["low"][0].as_py(), table["high"][0].as_py()
        left, right = np.flatnonzero(chunks == low), np.flatnonzero(chunks == high)
        links, parent = np.zeros(len(table), np.int64), np.arange(len(table))
        if len(left) and len(right):
            for i, j in close_pairs(vectors[left], vectors[right], threshold):
                i, j = left[i], right[j]
                if low == high:
                    i, j = i[i < j], j[i < j]
                links += np.bincount(i, copies[j], len(ids)).astype(np.int64)
                links += np.bincount(j, copies[i], len(ids)).astype(np.int64)
                parent = _unite(parent, i, j)
        linked = links > 0
        return pa.table([ids[linked], links[linked], ids[parent[linked]]], ["first_id", "links", "neighbour"])
    return run


def _usable() -> Column:
    """Neither null nor zero, and every component a finite number."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))


def link_embeddings(vectors: DataFrame, threshold: float = 0.9, chunk_vectors: int = CHUNK_VECTORS) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept``, one row per row of ``vectors``.

    Vectors are linked when their cosine is ``threshold`` or more.  ``n_links``
    counts a vector's links to other rows, equal vectors included;
    ``component_id`` is the smallest ``vec_id`` reachable by links; ``kept`` marks
    the vector that stands for its group.  Vectors that are null, zero or hold
    a null or infinite component link with nothing, and vectors of different
    length not with each other.  A null ``vec_id`` comes before all others.  Every different vector is compared with every
    other one, so work grows with the square of their number.
    """
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"),
                          F.col("embedding").cast("array<double>").alias("embedding"))
    # Vectors without an id are told apart by their values.
    stand_in = F.xxhash64("embedding").bitwiseAND(F.lit(_HASH_BITS)) + F.lit(NULL_ID)
    usable = rows.where(_usable()).withColumn("id", F.coalesce("vec_id", stand_in))
    # Equal vectors are one; its first row stands for all.
    different = usable.groupBy("embedding").agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
    different = stored(different.withColumn("size", F.size("embedding")), "vectors")
    chunks = -(-different.count() // chunk_vectors) or 1
    dealt = different.withColumn("chunk", F.pmod(F.xxhash64("first_id"), F.lit(chunks)).cast("int"))
    tiles = dealt.select("*", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))).alias("_other")).select(
        "first_id", "copies", "embedding", "size", "chunk",
        F.least("chunk", "_other").alias("low"), F.greatest("chunk", "_other").alias("high"))
    found = stored(tiles.groupBy("size", "low", "high").applyInArrow(
        _tile(threshold), "first_id bigint, links bigint, neighbour bigint"), "tiles")
    components = connected_components(found, "first_id", "neighbour")
    links = found.groupBy("first_id").agg(F.sum("links").alias("links"))
    named = (different.join(links, "first_id", "left").join(components, F.col("first_id") == F.col("node"), "left")
             .select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "first_id").alias("first")))
    linked = usable.join(named, "embedding").select(
        "vec_id", "n_links", F.when(F.col("first") > NULL_ID + _HASH_BITS, F.col("first")).alias("component_id"),
        (F.col("id") == F.col("first")).alias("kept"))
    alone = rows.where(~_usable()).select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"),
                                          F.lit(True).alias("kept"))
    return linked.union(alone)
