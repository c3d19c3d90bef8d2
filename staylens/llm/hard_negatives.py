"""Hard negatives: vectors of other labels that are close to an anchor, but not too close.

How close is too close depends on the anchor's positives, so every anchor and
positive has a window of scores.  A tree finds the vectors inside it.  Each of
its nodes has several split points, and a vector belongs to the nearest one; for
every split point the node keeps the smallest and largest distance to the
vectors of each sibling.  A window is a ring around the anchor.  A sibling whose
ring around any split point misses the ring that the window allows there is
passed over with all below it.  Vectors in the leaves left are compared exactly.

One more component makes all vectors equally long, so that equal scores are
equal distances from the anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.llm.storage import stored
from staylens.llm.vectors import first_of_each, is_finite, matrix

#: Vectors that the split points are chosen from.
SAMPLE_VECTORS = 8192
SPLIT_POINTS = 8
#: Leaves hold about so many vectors while the sample can tell; larger ones are searched in blocks of this size.
LEAF_VECTORS = 4096
BLOCK_QUERIES = 8192

_LEAST_SAMPLED = 4 * SPLIT_POINTS  # sampled vectors that a node needs to be split
_QUERIES_AT_ONCE = 256
_QUERY = "anchor_id bigint, positive_id bigint, positive_score bigint, label bigint, embedding array<double>, low double, high double"


def _distances(x: np.ndarray, points: np.ndarray) -> np.ndarray:
    squares = (x ** 2).sum(axis=1)[:, None] + (points ** 2).sum(axis=1) - 2 * x @ points.T
    return np.sqrt(np.maximum(squares, 0))


@dataclass
class Tree:
    """Nodes in order, parents first: split points, where each leads (leaves as ``-1 - leaf``), and distance ranges."""

    length: float  # of all vectors, once they have their last component
    points: list[np.ndarray] = field(default_factory=list)
    targets: list[np.ndarray] = field(default_factory=list)
    leaves: int = 0
    nearest: np.ndarray | None = None  # [node, split point, sibling]: smallest distance to the sibling's vectors
    farthest: np.ndarray | None = None

    def extended(self, vectors: np.ndarray) -> np.ndarray:
        last = np.sqrt(np.maximum(self.length ** 2 - (vectors ** 2).sum(axis=1), 0))
        return np.hstack([vectors, last[:, None]])

    def descend(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The leaf of each vector, and the ranges of distances between split points and siblings on the way."""
        x = self.extended(vectors)
        at = np.zeros(len(x), np.int64) if self.points else np.full(len(x), -1)
        low = np.full((len(self.points), SPLIT_POINTS, SPLIT_POINTS), np.inf)
        high = -low
        for node, (points, targets) in enumerate(zip(self.points, self.targets)):
            own = np.flatnonzero(at == node)
            if len(own):
                distances = _distances(x[own], points)
                sibling = distances.argmin(axis=1)
                for j in np.unique(sibling):
                    low[node, :len(points), j] = distances[sibling == j].min(axis=0)
                    high[node, :len(points), j] = distances[sibling == j].max(axis=0)
                at[own] = targets[sibling]
        return -1 - at, low, high

    def leaves_in_reach(self, anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """For each anchor (rows) the leaves (columns) that can hold a vector with a score from ``low`` to ``high``."""
        x = np.hstack([anchors, np.zeros((len(anchors), 1))])
        squares = (anchors ** 2).sum(axis=1) + self.length ** 2
        slack = 1e-6 * np.sqrt(squares) + 1e-9
        inner = np.sqrt(np.maximum(squares - 2 * high, 0)) - slack
        outer = np.sqrt(np.maximum(squares - 2 * low, 0)) + slack
        leaf = np.zeros((len(x), self.leaves), bool)
        inside = np.zeros((len(self.points) or 1, len(x)), bool)
        inside[0] = low <= high
        if not self.points:
            leaf[:, 0] = inside[0]
        for node, (points, targets) in enumerate(zip(self.points, self.targets)):
            own = np.flatnonzero(inside[node])
            distances = _distances(x[own], points)[:, :, None]
            ring_start = np.maximum(distances - outer[own, None, None], inner[own, None, None] - distances)
            meets = ((self.farthest[node, :len(points)] >= ring_start)
                     & (self.nearest[node, :len(points)] <= distances + outer[own, None, None])).all(axis=1)
            for j, target in enumerate(targets):
                (leaf[:, -1 - target] if target < 0 else inside[target])[own] = meets[:, j]
        return leaf


def fit_tree(sample: np.ndarray, length: float, n_rows: int, leaf_vectors: int = LEAF_VECTORS) -> Tree:
    """A tree for ``n_rows`` vectors of at most ``length``, with split points of the ``sample`` that lie far apart."""
    tree, random = Tree(length), np.random.default_rng(3)
    least = max(_LEAST_SAMPLED, leaf_vectors * len(sample) / max(n_rows, 1))
    waiting = [(tree.extended(sample), None, 0)]
    for x, parent, place in waiting:
        points = [random.integers(len(x))] if len(x) else []
        away = _distances(x, x[points])[:, 0] if points else np.zeros(1)
        while len(x) > least and len(points) < SPLIT_POINTS and away.max() > 1e-6 * length:
            points.append(int(away.argmax()))
            away = np.minimum(away, _distances(x, x[points[-1:]])[:, 0])
        if len(points) > 1:
            target = len(tree.points)
            tree.points.append(x[points])
            tree.targets.append(np.zeros(len(points), np.int64))
            sibling = _distances(x, x[points]).argmin(axis=1)
            waiting += [(x[sibling == j], target, j) for j in range(len(points))]
        else:
            tree.leaves += 1
            target = -tree.leaves
        if parent is not None:
            tree.targets[parent][place] = target
    return tree


def _placer(tree: Tree, width: int):
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = tree.descend(matrix(batch.column("embedding"), width))[0]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf, pa.int32())], [*batch.schema.names, "leaf"])
    return place


def _ranger(tree: Tree, width: int):
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, low, high = tree.descend(matrix(batch.column("embedding"), width))
            place = np.flatnonzero(high.ravel() >= 0)
            yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(low.ravel()[place]), pa.array(high.ravel()[place])],
                                             ["place", "low", "high"])
    return measure


def _router(tree: Tree, width: int, at_home: bool):
    """Sends queries to the leaf where they would stand themselves, or to all others in reach."""
    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), _QUERIES_AT_ONCE):
                some = batch.slice(first, _QUERIES_AT_ONCE)
                anchors, home = matrix(some.column("embedding"), width), np.zeros((len(some), tree.leaves), bool)
                home[np.arange(len(some)), tree.descend(anchors)[0]] = True
                reach = tree.leaves_in_reach(anchors, some.column("low").to_numpy(), some.column("high").to_numpy())
                query, leaf = np.nonzero(home if at_home else reach & ~home)
                sent = some.take(pa.array(query))
                yield pa.RecordBatch.from_arrays([*sent.columns, pa.array(leaf, pa.int32())], [*sent.schema.names, "leaf"])
    return route


def _leaf_scanner(k: int, same_label: bool, width: int):
    """The first ``k`` vectors of a block in the window of each query that reached it."""
    def scan(rows: pa.Table, queries: pa.Table) -> pa.Table:
        found = [queries.slice(0, 0).select(["anchor_id", "positive_id", "positive_score"]).append_column(
            "vec_id", pa.array([], pa.int64())).append_column("score", pa.array([], pa.int64()))]
        if len(rows) and len(queries):
            rows = rows.sort_by("vec_id")
            vectors, ids, labels = matrix(rows["embedding"], width), rows["vec_id"].to_numpy(), rows["label"].to_numpy()
            for first in range(0, len(queries), _QUERIES_AT_ONCE):
                some = queries.slice(first, _QUERIES_AT_ONCE)
                anchor, label, low, high = (some[name].to_numpy()[:, None] for name in ("anchor_id", "label", "low", "high"))
                scores = matrix(some["embedding"], width) @ vectors.T
                wanted = (scores >= low) & (scores <= high) & ((labels == label) == same_label) & (ids != anchor)
                scores[~wanted] = -np.inf
                if len(ids) > k:
                    wanted &= scores >= np.partition(scores, len(ids) - k, axis=1)[:, len(ids) - k, None]
                query, row = np.nonzero(wanted)
                order = np.lexsort((row, -scores[query, row], query))
                order = order[first_of_each(query[order], k)]
                query, row = query[order], row[order]
                found.append(some.select(["anchor_id", "positive_id", "positive_score"]).take(pa.array(query)).append_column(
                    "vec_id", pa.array(ids[row])).append_column("score", pa.array(scores[query, row].astype(np.int64))))
        return pa.concat_tables(found)
    return scan


def _ranked(found: DataFrame, k: int) -> DataFrame:
    best_first = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)


class _Search:
    """Vectors placed in a tree's leaves, ready to be searched by windows of scores."""

    def __init__(self, rows: DataFrame, leaf_vectors: int):
        n_rows, length, self.width = rows.agg(
            F.count(F.lit(1)), F.max(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x)), F.max(F.size("embedding"))).first()
        self.width = self.width or 0
        share = min(int((SAMPLE_VECTORS / max(n_rows, 1) - 0.5) * 2 ** 64), 2 ** 63 - 1)
        sample = rows.where(F.xxhash64("vec_id") <= share).select("embedding").toArrow()
        self.tree = fit_tree(matrix(sample["embedding"], self.width), (length or 0) ** 0.5, n_rows, leaf_vectors)
        placed = stored(rows.mapInArrow(_placer(self.tree, self.width), "vec_id bigint, label bigint, embedding array<double>, leaf int"), "leaves")
        # One row per leaf and one per range: as many as the tree has, whatever the number of vectors.
        sizes = dict(placed.groupBy("leaf").count().collect())
        ranges = placed.select("embedding").mapInArrow(_ranger(self.tree, self.width), "place bigint, low double, high double")
        shape = (len(self.tree.points), SPLIT_POINTS, SPLIT_POINTS)
        self.tree.nearest, self.tree.farthest = np.full(shape, np.inf), np.full(shape, -np.inf)
        for place, low, high in ranges.groupBy("place").agg(F.min("low"), F.max("high")).collect():
            self.tree.nearest.flat[place], self.tree.farthest.flat[place] = low, high
        self.blocks = F.array(*(F.lit(-(-sizes.get(leaf, 0) // leaf_vectors) or 1) for leaf in range(self.tree.leaves)))
        self.placed = placed.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.get(self.blocks, F.col("leaf"))).cast("int"))

    def _visit(self, queries: DataFrame, k: int, same_label: bool, at_home: bool, groups: int) -> DataFrame:
        sent = queries.mapInArrow(_router(self.tree, self.width, at_home), _QUERY + ", leaf int")
        sent = sent.select("*", F.pmod(F.xxhash64("anchor_id"), F.lit(groups)).cast("int").alias("group"), F.explode(
            F.sequence(F.lit(0), F.get(self.blocks, F.col("leaf")) - 1)).alias("block"))
        rows = self.placed.select("*", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"))
        return rows.groupBy("leaf", "block", "group").cogroup(sent.groupBy("leaf", "block", "group")).applyInArrow(
            _leaf_scanner(k, same_label, self.width), "anchor_id bigint, positive_id bigint, positive_score bigint, vec_id bigint, score bigint")

    def first_in_windows(self, queries: DataFrame, k: int, same_label: bool) -> DataFrame:
        """The first ``k`` vectors in each query's window.  Those at home say how far it is worth to look elsewhere."""
        groups = -(-queries.count() // BLOCK_QUERIES) or 1
        near = stored(_ranked(self._visit(queries, k, same_label, True, groups), k), "at-home")
        enough = near.where(F.col("rank") == k).select(F.col("anchor_id").alias("_anchor"), F.col("positive_id").alias("_positive"), "score")
        narrowed = queries.join(enough, (F.col("anchor_id") == F.col("_anchor")) & F.col("positive_id").eqNullSafe(F.col("_positive")), "left")
        narrowed = narrowed.withColumn("low", F.greatest("low", F.col("score").cast("double"))).select(queries.columns)
        return _ranked(near.drop("rank").union(self._visit(narrowed, k, same_label, False, groups)), k)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                        window: tuple[int, int] = (30, 90), steps: int = 256, leaf_vectors: int = LEAF_VECTORS) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``.  Scores are inner
    products of components counted in ``steps`` to the unit and rounded down, so
    they are whole numbers and exact.  Higher scores come first, ties by smaller
    ``vec_id``.  An anchor's positives are its first ``positives`` other rows of
    the same label.  For each, its first ``negatives`` rows of other labels are
    returned that score between ``window`` percent of the positive's score.

    Rows with a null id or label, or a vector that is null or holds a null or
    non-finite component, take no part.  Rows that share an id count once.
    Where lengths differ, missing components count as 0.
    """
    whole = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * steps).cast("double"))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & is_finite())
    rows = usable.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("label").cast("bigint").alias("label"),
                         whole.alias("embedding"), is_anchor.alias("is_anchor"))
    rows = stored(rows.groupBy("vec_id").agg(F.min(F.struct("label", "embedding", "is_anchor")).alias("row")).select("vec_id", "row.*"), "vectors")
    search = _Search(rows.drop("is_anchor"), leaf_vectors)
    anchors = rows.where("is_anchor").select(F.col("vec_id").alias("anchor_id"), "label", "embedding")
    nothing = F.lit(None).cast("bigint")
    anywhere = anchors.select("anchor_id", nothing.alias("positive_id"), nothing.alias("positive_score"), "label", "embedding",
                              F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high"))
    closest = search.first_in_windows(anywhere, positives, same_label=True).select(
        "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    low, high = (F.col("positive_score") * percent for percent in window)
    windows = stored(anchors.join(closest, "anchor_id").select(
        "anchor_id", "positive_id", "positive_score", "label", "embedding", F.ceil(low / 100).cast("double").alias("low"),
        F.floor(high / 100).cast("double").alias("high")), "windows")
    return search.first_in_windows(windows, negatives, same_label=False).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
