"""Approximate jobs stay within their stated error bounds of the exact answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from staylens.operators import profile, words
from staylens.operators.distributions import approx_price_by_room_type
from staylens.plans import interactions
from staylens.sources import tables


def test_approx_top_words_bounds(spark, odd_dir):
    tokens = words.comment_words(tables.reviews(spark, odd_dir)).cache()
    exact = {r["word"]: r["count"] for r in words.word_counts(tokens).collect()}
    total = sum(exact.values())
    got = words.approx_top_words(tokens, 100).collect()
    assert len(got) <= 100 and len({r["word"] for r in got}) == len(got)
    for r in got:
        assert exact[r["word"]] - total / 1000 <= r["count"] <= exact[r["word"]]
    heavy = {w for w, c in exact.items() if c > total / 100}
    assert heavy <= {r["word"] for r in got}


def test_misra_gries_summary_with_few_counters(spark):
    # Made-up skewed token stream: a few heavy words and a long tail.
    rows = [("w%d" % (i % 7),) for i in range(3000)] + [("t%d" % i,) for i in range(4000)]
    df = spark.createDataFrame(rows, "word string").repartition(4)
    counters = 50
    got = {r["word"]: r["count"] for r in words.approx_top_words(df, 20, counters=counters).collect()}
    exact = {}
    for (w,) in rows:
        exact[w] = exact.get(w, 0) + 1
    bound = len(rows) / (counters + 1)
    for w, c in got.items():
        assert exact[w] - bound <= c <= exact[w]
    assert {"w%d" % i for i in range(7)} <= set(got)


def test_approx_cardinality_within_five_percent(spark, odd_dir):
    listings = tables.listings(spark, odd_dir)
    exact = {r["column_name"]: r["n_distinct"] for r in profile.column_cardinality(listings).collect()}
    for r in profile.approx_column_cardinality(listings).collect():
        e = exact[r["column_name"]]
        assert (r["n_distinct"] == 0) if e == 0 else abs(r["n_distinct"] - e) <= 0.05 * e


def test_approx_distinct_reviewers_within_five_percent(spark, odd_dir):
    joined = interactions.listing_review_join(spark, odd_dir)
    exact = {r["neighbourhood_id"]: (r["reviews"], r["reviewers"]) for r in joined.groupBy("neighbourhood_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.count_distinct("reviewer_id").alias("reviewers")).collect()}
    got = interactions.approx_distinct_reviewers_by_neighbourhood(spark, odd_dir).collect()
    assert len(got) == len(exact)
    for r in got:
        reviews, reviewers = exact[r["neighbourhood_id"]]
        assert r["reviews"] == reviews
        assert abs(r["reviewers"] - reviewers) <= 0.05 * reviewers


def _rank_ok(values, q, got, tolerance):
    ordered = sorted(values)
    n = len(ordered)
    target = q * (n - 1)
    ranks = [i for i, v in enumerate(ordered) if v == got]
    return ranks and min(abs(i - target) for i in ranks) <= tolerance * n + 1


def test_approx_describe_ranks_within_one_percent(spark, odd_dir):
    listings = tables.listings(spark, odd_dir)
    exact = {r["column_name"]: r for r in profile.describe_numeric(listings).collect()}
    rows = listings.collect()
    for r in profile.approx_describe_numeric(listings).collect():
        e = exact[r["column_name"]]
        for k in ("count", "mean", "std", "min", "max"):
            assert r[k] == pytest.approx(e[k], rel=1e-9, abs=1e-9) or (r[k] is None and e[k] is None)
        values = [float(x[r["column_name"]]) for x in rows
                  if x[r["column_name"]] is not None and x[r["column_name"]] == x[r["column_name"]]]
        for q, k in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            assert _rank_ok(values, q, r[k], 0.01)


def test_approx_price_by_room_type(spark, odd_dir):
    listings = tables.listings(spark, odd_dir)
    rows = listings.where(F.col("room_type").isNotNull()).collect()
    for r in approx_price_by_room_type(listings).collect():
        prices = [float(x["price"]) for x in rows if x["room_type"] == r["room_type"]]
        assert r["count"] == len(prices) and r["min"] == min(prices) and r["max"] == max(prices)
        for q, k in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            assert _rank_ok(prices, q, r[k], 0.01)
