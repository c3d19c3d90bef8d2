"""Dense keys and exact quantiles agree with simple single-machine versions."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from staylens.operators.keys import dense_rank_index
from staylens.operators.quantiles import exact_quantiles
from staylens.sources import tables


@pytest.mark.parametrize("limit", [0, 1_000_000])
def test_dense_rank_index_follows_sort_order(spark, odd_dir, limit):
    reviews = tables.reviews(spark, odd_dir).repartition(7)
    index = dense_rank_index(reviews, "reviewer_id", "idx", num_partitions=5, single_task_limit=limit)
    rows = sorted(index.collect(), key=lambda r: r["idx"])
    ids = sorted({r["reviewer_id"] for r in reviews.select("reviewer_id").collect() if r["reviewer_id"] is not None})
    assert [r["idx"] for r in rows] == list(range(len(ids)))
    assert [r["reviewer_id"] for r in rows] == ids


def test_dense_rank_index_on_text_uses_code_points(spark):
    # Made-up labels with case, space and non-Latin variants.
    names = ["b", "B", "a", "a ", "　a", "äb", "한", "z", "a"]
    df = spark.createDataFrame([(n,) for n in names] + [(None,)], "name string")
    ranged = dense_rank_index(df, "name", "i", num_partitions=3, single_task_limit=0)
    got = [r["name"] for r in sorted(ranged.collect(), key=lambda r: r["i"])]
    assert got == sorted(set(names))


def _numpy_quantiles(values, probs):
    v = np.sort(np.asarray(values, dtype=float))
    return [float(np.quantile(v, p, method="linear")) for p in probs]


@pytest.mark.parametrize("limit", [0, 1_000_000])
def test_exact_quantiles_match_numpy_by_group(spark, limit):
    rng = np.random.default_rng(7)
    rows = []
    for g, n in (("small", 1), ("pair", 2), ("skewed", 4000), ("ties", 300)):
        if g == "skewed":
            vals = np.concatenate([np.full(3000, 5.0), rng.normal(100, 30, n - 3000)])
        elif g == "ties":
            vals = rng.integers(0, 4, n).astype(float)
        else:
            vals = rng.normal(0, 1, n)
        rows += [(g, float(v)) for v in vals]
    rows += [("skewed", None), ("ties", float("nan"))]
    df = spark.createDataFrame(rows, "g string, v double").repartition(6)
    probs = [0.0, 0.25, 0.5, 0.75, 1.0]
    got = {r["g"]: r for r in exact_quantiles(df, "v", probs, ["a", "b", "c", "d", "e"], ["g"],
                                              single_buffer_limit=limit).collect()}
    for g in ("small", "pair", "skewed", "ties"):
        vals = [v for gg, v in rows if gg == g and v is not None and not np.isnan(v)]
        want = _numpy_quantiles(vals, probs)
        assert got[g]["n"] == len(vals)
        assert [got[g][k] for k in "abcde"] == pytest.approx(want, rel=1e-12, abs=1e-12)


@pytest.mark.parametrize("limit", [0, 1_000_000])
def test_exact_quantiles_without_groups(spark, limit):
    df = spark.range(1, 1001).select((F.col("id") * 3 % 101).cast("double").alias("x"))
    row = exact_quantiles(df, "x", [0.1, 0.9], ["p10", "p90"], single_buffer_limit=limit).first()
    want = _numpy_quantiles([i * 3 % 101 for i in range(1, 1001)], [0.1, 0.9])
    assert [row["p10"], row["p90"]] == pytest.approx(want)


def test_running_counts_send_no_values_to_python(spark, monkeypatch):
    df = spark.range(1, 1001).select((F.col("id") * 7 % 13).cast("double").alias("x"))

    def refuse(*_):
        raise AssertionError("values leave the JVM")
    for name in ("mapInPandas", "mapInArrow"):
        monkeypatch.setattr(type(df), name, refuse)
    row = exact_quantiles(df, "x", [0.25, 0.5], ["p25", "p50"], single_buffer_limit=0).first()
    want = _numpy_quantiles([i * 7 % 13 for i in range(1, 1001)], [0.25, 0.5])
    assert [row["p25"], row["p50"]] == pytest.approx(want)
