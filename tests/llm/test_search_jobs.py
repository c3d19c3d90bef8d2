"""Searches against brute force, on small rows made up for each test."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from staylens.llm import hard_negatives, lexical_search, neighbour_graph

_ODD = [None, [0.0] * 8, [float("nan")] * 8, [1.0, None, 2.0], [float("inf")] * 8, []]


def _clustered(draw: np.random.Generator, n: int) -> np.ndarray:
    centres = draw.normal(size=(12, 8))
    vectors = centres[draw.integers(12, size=n)] + draw.normal(size=(n, 8)) * draw.choice([0.05, 0.8], size=(n, 1))
    vectors[n // 2:n // 2 + 30] = vectors[3]  # many copies of one vector
    return vectors


def _vector_frame(spark, vectors, labels=None):
    rows = [(i, [float(x) for x in v], None if labels is None else labels[i], "x", 1) for i, v in enumerate(vectors)]
    rows += [(10_000 + 100 * i, v, 1, "x", 1) for i, v in enumerate(_ODD)] + [(None, [1.0] * 8, 1, "x", 1), rows[5], rows[5]]
    return spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int, leaf string, score int").repartition(3)


def test_hard_negatives_equal_brute_force(spark):
    draw = np.random.default_rng(1)
    vectors = _clustered(draw, 700)
    labels = [None if i % 50 == 7 else int(draw.integers(3)) for i in range(len(vectors))]
    frame = _vector_frame(spark, vectors, labels)
    found = hard_negatives.mine_hard_negatives(frame, F.col("vec_id") % 20 == 0, leaf_vectors=40).collect()
    whole = {i: np.floor(v * 256).astype(int) for i, v in enumerate(vectors) if labels[i] is not None}
    # A zero vector and an empty one have labels and finite components, so they take part.
    whole.update({10_100: np.zeros(8, int), 10_500: np.zeros(8, int)})
    label = {**dict(enumerate(labels)), 10_100: 1, 10_500: 1}
    expected = []
    for anchor in (i for i in whole if i % 20 == 0):
        score = {i: int(v @ whole[anchor]) for i, v in whole.items() if i != anchor}
        ordered = sorted(score, key=lambda i: (-score[i], i))
        for positive in [i for i in ordered if label[i] == label[anchor]][:5]:
            inside = [i for i in ordered if label[i] != label[anchor]
                      and 30 * score[positive] <= 100 * score[i] <= 90 * score[positive]]
            expected += [(anchor, positive, rank, i, score[positive], score[i]) for rank, i in enumerate(inside[:10], 1)]
    assert sorted(map(tuple, found)) == sorted(expected) and len(expected) > 500
    assert hard_negatives.mine_hard_negatives(frame.where("false"), F.lit(True)).count() == 0


def test_tree_passes_over_leaves_out_of_reach():
    draw = np.random.default_rng(2)
    vectors = np.vstack([centre + draw.normal(size=(200, 8)) * 0.05 for centre in draw.normal(size=(6, 8)) * 3])
    length = np.linalg.norm(vectors, axis=1).max()
    tree = hard_negatives.fit_tree(vectors[::3], length, len(vectors), leaf_vectors=200)
    leaf, tree.nearest, tree.farthest = tree.descend(vectors)
    scores = vectors @ vectors.T
    low, high = np.sort(scores, axis=1)[:, -20], scores.max(axis=1)
    reach = tree.leaves_in_reach(vectors, low, high)
    wanted = (scores >= low[:, None]) & (scores <= high[:, None])
    assert all(reach[i, leaf[wanted[i]]].all() for i in range(len(vectors)))
    assert tree.leaves > 4 and reach.mean() < 0.5


def test_neighbour_graph_finds_nearly_all(spark):
    vectors = _clustered(np.random.default_rng(3), 900)
    frame = _vector_frame(spark, vectors)
    index = neighbour_graph.build_index(frame, k=10, shard_vectors=300)
    found = neighbour_graph.search(index, frame.where("vec_id % 5 = 0"), k=10, block_queries=100).collect()
    rows = {}
    for row in found:
        rows.setdefault(row["query_id"], []).append((row["rank"], row["vec_id"], row["score"]))
    assert set(rows) == set(range(0, 900, 5))
    hits = 0
    for query, own in rows.items():
        scores = vectors @ vectors[query]
        nearest = [i for i in sorted(range(900), key=lambda i: (-scores[i], i)) if i != query][:10]
        own.sort()
        assert [rank for rank, _, _ in own] == list(range(1, 11)) and query not in [i for _, i, _ in own]
        assert np.allclose([score for _, _, score in own], scores[[i for _, i, _ in own]], rtol=1e-12)
        assert [(-score, i) for _, i, score in own] == sorted((-score, i) for _, i, score in own)
        hits += sum(score >= scores[nearest[-1]] - 1e-9 for _, _, score in own)
    assert hits / (10 * len(rows)) > 0.95
    nothing = neighbour_graph.build_index(frame.where("false"))
    assert neighbour_graph.search(nothing, frame).count() == 0
    few = neighbour_graph.search(neighbour_graph.build_index(frame.where("vec_id < 4")), frame.where("vec_id = 1"))
    assert sorted(row["vec_id"] for row in few.collect()) == [0, 2, 3]


def _terms(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def test_ranked_search_equals_brute_force(spark):
    draw = random.Random(4)
    words = ["".join(draw.choices("abcdÉé9", k=draw.randint(1, 4))) for _ in range(150)]

    def text(n: int) -> str:
        return "".join(draw.choice(words).capitalize() + draw.choice([" ", ", ", "\n", "-", "_"]) for _ in range(n))
    documents = [(i, text(draw.randint(1, 80))) for i in range(120)]
    documents += [(200, None), (201, ""), (202, " .,;"), (203, text(20_000)), (204, documents[3][1]), (205, documents[3][1]), (None, documents[3][1])]
    items = [(i, text(12)) for i in range(15)] + [(20, None), (21, "..."), (22, "zzz"), (23, documents[3][1]), (None, text(5)), (3, text(4))]
    docs = spark.createDataFrame([(*row, 1, 2) for row in documents], "doc_id bigint, text string, n int, score int").repartition(4)
    frame = spark.createDataFrame([(*row, "k") for row in items], "item_id bigint, text string, term string")

    counts = [(-math.inf if i is None else i, Counter(_terms(own))) for i, own in documents]
    n_docs, total = sum(1 for _, own in counts if own), sum(own.total() for _, own in counts)
    having = Counter(term for _, own in counts for term in own)
    wanted = {}
    for item, own in items:
        wanted.setdefault(item, set()).update(_terms(own))
    expected = []
    for item, terms in wanted.items():
        scores = []
        for doc, own in counts:
            length = 10 + 90 * own.total() * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * having[term] + 1)))
                        * (10 ** 9 * own[term] // (1000 * own[term] + 8 * length)) for term in terms & own.keys())
            if score > 0:
                scores.append((-score, doc))
        expected += [(item, rank, None if doc == -math.inf else doc, -score)
                     for rank, (score, doc) in enumerate(sorted(scores)[:10], 1)]
    for block_terms in (1_000_000, 40):
        found = lexical_search.search(docs, frame, block_terms=block_terms)
        assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)
    assert lexical_search.search(docs.where("false"), frame).count() == 0
    assert lexical_search.search(docs, frame.where("false")).count() == 0
