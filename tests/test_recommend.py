"""Laws of the factorization jobs, which have no SQL statement."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.ml.recommendation import ALSModel
from pyspark.sql import functions as F

from staylens.operators import interactions as inter
from staylens.operators import recommend as rec
from staylens.plans import recommender
from staylens.sources import tables


@pytest.fixture(scope="module")
def fitted(spark, odd_dir):
    keys = inter.neighbourhood_keys(tables.neighbourhoods(spark, odd_dir))
    joined = inter.listing_review_join(
        inter.listing_neighbourhood_join(tables.listings(spark, odd_dir), keys), tables.reviews(spark, odd_dir))
    ratings = inter.neighbourhood_ratings(joined).cache()
    index = rec.user_index(ratings).cache()
    indexed = rec.indexed_ratings(ratings, index).cache()
    model = rec.fit(indexed, seed=11)
    return ratings, index, indexed, model


def _factors(model):
    users = {r["id"]: np.array(r["features"]) for r in model.userFactors.collect()}
    items = {r["id"]: np.array(r["features"]) for r in model.itemFactors.collect()}
    return users, items


def test_prediction_is_factor_dot_product(fitted):
    ratings, index, indexed, model = fitted
    users, items = _factors(model)
    idx = {r["user"]: r["user_idx"] for r in index.collect()}
    scored = rec.predictions(model, indexed).collect()
    assert len(scored) == ratings.count()
    for r in scored[:500]:
        want = float(np.dot(users[idx[r["user"]]], items[r["item"]]))
        assert math.isfinite(r["prediction"])
        assert r["prediction"] == pytest.approx(want, rel=1e-4, abs=1e-4)


def test_training_error_equals_recomputation(fitted):
    _, _, indexed, model = fitted
    scored = rec.predictions(model, indexed).collect()
    err = rec.squared_error(rec.predictions(model, indexed)).first()
    want = float(np.mean([(r["rating"] - r["prediction"]) ** 2 for r in scored]))
    assert err["n_ratings"] == len(scored)
    assert err["mse"] == pytest.approx(want, rel=1e-9)


@pytest.mark.parametrize("limit", [0, 100_000])
def test_top_k_equals_brute_force(fitted, limit):
    ratings, index, _, model = fitted
    users, items = _factors(model)
    idx = {r["user"]: r["user_idx"] for r in index.collect()}
    recs = rec.top_k(model, index, 5, item_broadcast_limit=limit).collect()
    assert len(recs) == index.count()
    n_items = len(items)
    for r in recs[:300]:
        entries = r["recommendations"]
        assert len(entries) == min(5, n_items)
        assert len({e["item"] for e in entries}) == len(entries)
        scores = [e["rating"] for e in entries]
        assert scores == sorted(scores, reverse=True)
        brute = sorted((float(np.dot(users[idx[r["user"]]], f)) for f in items.values()), reverse=True)
        assert scores == pytest.approx(brute[:len(entries)], rel=1e-4, abs=1e-4)


def test_same_seed_same_predictions(spark, fitted):
    _, _, indexed, model = fitted
    again = rec.fit(indexed.repartition(3), seed=11)
    a = {(r["user"], r["item"]): r["prediction"] for r in rec.predictions(model, indexed).collect()}
    b = {(r["user"], r["item"]): r["prediction"] for r in rec.predictions(again, indexed).collect()}
    assert a.keys() == b.keys()
    assert all(a[k] == pytest.approx(b[k], rel=1e-3, abs=1e-3) for k in a)


def test_holdout_split_is_layout_free_and_sized(fitted):
    ratings = fitted[0]
    one = {(r["user"], r["item"]): r["split"] for r in rec.holdout_split(ratings, 5).collect()}
    two = {(r["user"], r["item"]): r["split"] for r in rec.holdout_split(ratings.repartition(9), 5).collect()}
    assert one == two
    n = len(one)
    test = sum(1 for s in one.values() if s == "test")
    assert abs(test - 0.2 * n) <= 4 * math.sqrt(0.16 * n)


def test_holdout_error_counts(fitted):
    ratings = fitted[0]
    row = rec.holdout_error(ratings, 5).first()
    assert row["train_rows"] + row["test_rows"] == ratings.count()
    assert 0 < row["scored_rows"] <= row["test_rows"]
    assert row["train_mse"] >= 0 and row["test_mse"] >= 0


def test_full_job_saves_reloads_and_reruns(spark, odd_dir, scratch_dir):
    args = (tables.listings(spark, odd_dir), tables.reviews(spark, odd_dir), tables.neighbourhoods(spark, odd_dir),
            f"{scratch_dir}/model", f"{scratch_dir}/out")
    first, mse = recommender.recommend_neighbourhoods(spark, *args, run_date="2020-06-22")
    first_count = first.count()
    second, mse2 = recommender.recommend_neighbourhoods(spark, *args, run_date="2020-06-22")
    assert mse == pytest.approx(mse2, rel=1e-3, abs=1e-6)
    rows = second.collect()
    assert ALSModel.load(f"{scratch_dir}/model").rank == 10
    names = {r["neighbourhood"] for r in tables.neighbourhoods(spark, odd_dir).collect()}
    rated = inter.neighbourhood_ratings(inter.listing_review_join(
        inter.listing_neighbourhood_join(tables.listings(spark, odd_dir),
                                         inter.neighbourhood_keys(tables.neighbourhoods(spark, odd_dir))),
        tables.reviews(spark, odd_dir)))
    n_items = rated.select("item").distinct().count()
    assert len(rows) == rated.select("user").distinct().count()
    for r in rows:
        assert r["date"] == "2020-06-22"
        assert len(r["neighbourhoodNames"]) == min(5, n_items)
        assert len(set(r["neighbourhoodNames"])) == len(r["neighbourhoodNames"])
        assert set(r["neighbourhoodNames"]) <= names
        assert r["reviewerName"] is not None
    assert second.schema.simpleString() == (
        "struct<reviewerId:bigint,reviewerName:string,neighbourhoodNames:array<string>,date:string>")
    assert first_count == len(rows)


def test_user_index_guards_against_overflow(spark):
    big = spark.createDataFrame([(2**31 + 5, 0, 1.0)], "user bigint, item bigint, rating double")
    index = big.select("user", F.lit(2**31).cast("bigint").alias("user_idx"))
    with pytest.raises(Exception):
        rec.indexed_ratings(big, index).collect()


@pytest.mark.parametrize("limit", [0, 100_000])
def test_tied_scores_go_to_the_smaller_item(spark, monkeypatch, limit):
    monkeypatch.setattr(rec, "BLOCK_ITEMS", 7)
    monkeypatch.setattr(rec, "BLOCK_USERS", 3)
    # Many items have equal factors, also across blocks.
    items = spark.createDataFrame([(i, [float(i % 4), 0.3]) for i in range(40)], "id int, features array<float>")
    users = spark.createDataFrame([(u, [1.0 if u % 2 else -1.0, 0.7]) for u in range(8)], "id int, features array<float>")
    found = {r["user_idx"]: [best["item"] for best in r["recommendations"]]
             for r in rec.best_scores(users, items, 12, limit).collect()}
    tops = [i for i in range(40) if i % 4 == 3] + [2, 6]
    lows = [i for i in range(40) if i % 4 == 0] + [1, 5]
    assert found == {u: tops if u % 2 else lows for u in range(8)}


def test_blocks_follow_the_ratings():
    assert rec.factor_blocks(5) == rec.factor_blocks(1_000_000) == rec.LEAST_BLOCKS
    assert rec.factor_blocks(100 * rec.RATINGS_PER_BLOCK) == 100


def test_without_joined_reviews_results_are_empty(spark, odd_dir, scratch_dir):
    nothing = tables.reviews(spark, odd_dir).where("listing_id < 0")
    result, error = recommender.recommend_neighbourhoods(
        spark, tables.listings(spark, odd_dir), nothing, tables.neighbourhoods(spark, odd_dir), f"{scratch_dir}/model", f"{scratch_dir}/out")
    assert error is None and result.count() == 0
    assert result.columns == ["reviewerId", "reviewerName", "neighbourhoodNames", "date"]
    for name in ("listings", "neighbourhoods"):
        tables.read_table(spark, odd_dir, name).write.parquet(f"{scratch_dir}/{name}.parquet")
    nothing.write.parquet(f"{scratch_dir}/reviews.parquet")
    for job in (recommender.als_observed_predictions, recommender.top5_neighbourhoods_per_reviewer,
                recommender.recommendation_backtest):
        assert job(spark, scratch_dir).count() == 0
    assert recommender.als_training_error(spark, scratch_dir).first()["n_ratings"] == 0
    assert recommender.als_holdout_error(spark, scratch_dir).first()["train_rows"] == 0
