"""Approximate nearest neighbours by inner product, from a pruned graph in every shard.

Vectors are dealt into shards of bounded size.  In each, every vector is joined
to a few others: a greedy search of the graph so far proposes neighbours, and
pruning drops those that a nearer neighbour leads to anyway, with some slack,
so that edges point in many directions.  A query walks every shard's graph from
a few entries, always on from the best vectors found (beam search), and the
shards' answers are merged.

One more component makes all vectors equally long, so that the largest inner
product is the shortest distance and the graph suits both.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.llm.storage import stored
from staylens.llm.vectors import expand, first_of_each, is_usable, matrix

#: Vectors per shard and queries per search task.
SHARD_VECTORS = 8192
BLOCK_QUERIES = 8192

DEGREE = 32
BUILD_BEAM = 48
SEARCH_BEAM = 96
#: A neighbour is dropped if another one is closer to it than it is to the vector, by this factor (of squares).
SLACK = 1.2 ** 2

_ENTRIES = 32
_AT_ONCE = 512  # searches side by side
_EXPANDED = 4  # vectors of each beam whose neighbours are looked at in one step

_INDEX_SCHEMA = "shard int, node int, ids array<bigint>, embedding array<double>, neighbours array<int>"


@dataclass
class Graph:
    """Unit vectors and the numbers of each one's neighbours, -1 where it has fewer."""

    points: np.ndarray
    neighbours: np.ndarray
    size: int  # vectors that are part of the graph so far

    def beams(self, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """For each query the best ``width`` vectors that a greedy walk finds, best first, and their products."""
        found = [self._walk(queries[at:at + _AT_ONCE], width) for at in range(0, len(queries), _AT_ONCE)]
        return np.vstack([beam for beam, _ in found]), np.vstack([products for _, products in found])

    def _walk(self, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        row = np.arange(len(queries))[:, None]
        entries = np.arange(min(_ENTRIES, self.size, width))
        beam = np.full((len(queries), width), -1)
        products = np.full(beam.shape, -np.inf, np.float32)
        beam[:, :len(entries)] = entries
        products[:, :len(entries)] = queries @ self.points[entries].T
        seen = np.zeros((len(queries), len(self.points) + 1), bool)
        seen[:, entries] = seen[:, -1] = True  # the last one stands for no neighbour
        open_ = beam >= 0
        while open_.any():
            best = np.argsort(-np.where(open_, products, -np.inf), axis=1, kind="stable")[:, :_EXPANDED]
            chosen = np.where(open_[row, best], beam[row, best], -1)
            open_[row, best] = False
            near = np.where(chosen[:, :, None] >= 0, self.neighbours[chosen], -1).reshape(len(queries), -1)
            query, column = np.nonzero(~seen[row, near])
            node = near[query, column]
            # Two vectors can have a neighbour in common.
            _, first = np.unique(query * len(self.points) + node, return_index=True)
            query, column, node = query[first], column[first], node[first]
            seen[query, node] = True
            new = np.full(near.shape, -np.inf, np.float32)
            new[query, column] = np.einsum("nd,nd->n", self.points[node], queries[query])
            everything = np.hstack([products, new])
            order = np.argsort(-everything, axis=1, kind="stable")[:, :width]
            products = everything[row, order]
            beam = np.where(products > -np.inf, np.hstack([beam, near])[row, order], -1)
            open_ = np.hstack([open_, new > -np.inf])[row, order]
        return beam, products

    def prune(self, nodes: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Up to ``DEGREE`` of each node's ``candidates`` (-1: none), near ones first, that lie in different directions."""
        chosen = np.full((len(nodes), self.neighbours.shape[1]), -1, self.neighbours.dtype)
        for at in range(0, len(nodes), _AT_ONCE):
            own, others = nodes[at:at + _AT_ONCE], candidates[at:at + _AT_ONCE]
            near = np.einsum("nd,ncd->nc", self.points[own], self.points[others])
            near[(others < 0) | (others == own[:, None])] = -np.inf
            order = np.argsort(-near, axis=1, kind="stable")
            near, others = np.take_along_axis(near, order, 1), np.take_along_axis(others, order, 1)
            alive = near > -np.inf
            alive[:, 1:] &= others[:, 1:] != others[:, :-1]
            between = self.points[others]
            between = 1 - between @ between.transpose(0, 2, 1)  # half the squared distances
            row = np.arange(len(own))
            for place in range(chosen.shape[1]):
                best = alive.argmax(axis=1)
                some = alive[row, best]
                if not some.any():
                    break
                chosen[at:at + _AT_ONCE, place] = np.where(some, others[row, best], -1)
                alive &= SLACK * between[row, best] > 1 - near
                alive[row, best] = False
        return chosen

    def insert(self, count: int) -> None:
        """Makes the next ``count`` vectors part of the graph."""
        new = np.arange(self.size, self.size + count)
        beams, _ = self.beams(self.points[new], BUILD_BEAM)
        together = self.points[new] @ self.points[new].T
        closest = np.argsort(-together, axis=1)[:, :DEGREE // 2 + 1]
        self.size += count
        self.neighbours[new] = self.prune(new, np.hstack([beams, new[closest]]))
        # Neighbours link back; where that makes too many, they are pruned again.
        start, end = np.repeat(new, self.neighbours.shape[1]), self.neighbours[new].ravel()
        start, end = start[end >= 0], end[end >= 0]
        order = np.lexsort((-np.einsum("nd,nd->n", self.points[start], self.points[end]), end))
        start, end = start[order], end[order]
        nodes, first = np.unique(end, return_index=True)
        place = np.arange(len(end)) - np.repeat(first, np.diff(np.append(first, len(end))))
        back = np.full((len(nodes), 2 * DEGREE), -1)
        few = place < back.shape[1]
        back[np.searchsorted(nodes, end[few]), place[few]] = start[few]
        self.neighbours[nodes] = self.prune(nodes, np.hstack([self.neighbours[nodes], back]))


def _equally_long(vectors: np.ndarray) -> np.ndarray:
    """The vectors, scaled alike, with one more component that makes every length one."""
    scaled = vectors / np.abs(vectors).max()
    scaled /= np.linalg.norm(scaled, axis=1).max()
    last = np.sqrt(np.maximum(1 - (scaled ** 2).sum(axis=1), 0))
    return np.hstack([scaled, last[:, None]]).astype(np.float32)


def build_graph(vectors: np.ndarray) -> Graph:
    """The graph of different, non-zero vectors, which join it in their order."""
    graph = Graph(_equally_long(vectors), np.full((len(vectors), DEGREE), -1, np.int32), 0)
    while graph.size < len(vectors):
        graph.insert(min(max(graph.size, DEGREE), 2 * _AT_ONCE, len(vectors) - graph.size))
    return graph


def _build_shard(k: int):
    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id").combine_chunks()
        vectors, ids = matrix(table["embedding"]), table["vec_id"].to_numpy()
        # Equal vectors are one in the graph, with the ids that can be among the first k.
        different, first, of = np.unique(vectors, axis=0, return_index=True, return_inverse=True)
        shuffled = np.random.default_rng(7).permutation(len(different))
        members = np.split(ids[np.argsort(of, kind="stable")], np.cumsum(np.bincount(of))[:-1])
        graph = build_graph(different[shuffled])
        return pa.table([
            pa.array(np.full(len(different), table["shard"][0].as_py(), np.int32)), pa.array(np.arange(len(different), dtype=np.int32)),
            pa.array([members[i][:k + 1] for i in shuffled], pa.list_(pa.int64())),
            pa.array(list(different[shuffled]), pa.list_(pa.float64())),
            pa.array(list(graph.neighbours), pa.list_(pa.int32()))], ["shard", "node", "ids", "embedding", "neighbours"])
    return build


def _usable_rows(vectors: DataFrame) -> DataFrame:
    """One row per id."""
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    return rows.where(is_usable() & F.col("vec_id").isNotNull()).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def build_index(vectors: DataFrame, k: int = 20, shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """The index of ``vectors`` (``vec_id``, ``embedding``) for up to ``k`` neighbours: one row per different vector and shard.

    Vectors that are null, zero or hold a null or non-finite component are left
    out, rows without an id too.  Where lengths differ, missing components count as 0.
    """
    rows = _usable_rows(vectors)
    shards = -(-rows.count() // shard_vectors) or 1
    dealt = rows.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))
    return stored(dealt.groupBy("shard").applyInArrow(_build_shard(k), _INDEX_SCHEMA), "neighbour-index")


def _search_shard(k: int, width: int):
    def search(nodes: pa.Table, queries: pa.Table) -> pa.Table:
        none = np.zeros(0, np.int64)
        found = [(none, none, np.zeros(0))]
        if len(nodes) and len(queries):
            nodes = nodes.sort_by("node").combine_chunks()
            wanted = matrix(queries["embedding"])
            vectors = matrix(nodes["embedding"], wanted.shape[1])
            graph = Graph(_equally_long(vectors), np.stack(nodes["neighbours"].to_numpy()), len(nodes))
            scale = np.abs(wanted).max(axis=1)[:, None]
            asked = np.zeros((len(wanted), graph.points.shape[1]), np.float32)
            asked[:, :wanted.shape[1]] = wanted / scale
            beams, _ = graph.beams(asked, max(width, k + 1))
            ids, query_ids = nodes["ids"].combine_chunks(), queries["vec_id"].to_numpy()
            starts, sizes = ids.offsets.to_numpy()[:-1], ids.value_lengths().to_numpy()
            for at in range(0, len(wanted), _AT_ONCE):
                query, place = np.nonzero(beams[at:at + _AT_ONCE] >= 0)
                node = beams[at + query, place]
                score = np.einsum("nd,nd->n", vectors[node], wanted[at + query])
                vec = ids.values.to_numpy()[expand(starts[node], sizes[node])]
                query, score = np.repeat(query, sizes[node]), np.repeat(score, sizes[node])
                other = query_ids[at + query] != vec
                query, score, vec = query[other], score[other], vec[other]
                order = np.lexsort((vec, -score, query))
                order = order[first_of_each(query[order], k)]
                found.append((query_ids[at + query[order]], vec[order], score[order]))
        return pa.table([pa.array(np.concatenate(part)) for part in zip(*found)], ["query_id", "vec_id", "score"])
    return search


def search(index: DataFrame, queries: DataFrame, k: int = 20, beam: int = SEARCH_BEAM,
           block_queries: int = BLOCK_QUERIES) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` nearest vectors found for each query.

    ``queries`` has the columns of the indexed vectors; a vector with the
    query's own id is no neighbour of it.  ``score`` is the inner product in double precision.  A
    wider ``beam`` finds more of the true neighbours and takes longer.  Equal
    scores go by ascending ``vec_id``.  Repeated queries count once.
    """
    asked = stored(_usable_rows(queries), "queries")
    blocks = -(-asked.count() // block_queries) or 1
    last_shard = index.agg(F.coalesce(F.max("shard"), F.lit(0))).first()[0]
    nodes = index.select("*", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    everywhere = asked.select("*", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"),
                              F.explode(F.sequence(F.lit(0), F.lit(last_shard))).alias("shard"))
    found = nodes.groupBy("shard", "block").cogroup(everywhere.groupBy("shard", "block")).applyInArrow(
        _search_shard(k, beam), "query_id bigint, vec_id bigint, score double")
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
