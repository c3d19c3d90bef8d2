"""The recommender jobs: ratings, model fit, error, top-k and the full run.

``recommend_neighbourhoods`` is the end-to-end job: complete reviews joined
to listings in known districts, visit counts as ratings, an ALS fit, the
model saved (replacing any earlier one) and reloaded, five district names
recommended per guest, and the result written as Parquet (replacing the
previous result).  It reports the training mean squared error.
"""

from __future__ import annotations

import logging

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.dates import parse_iso_date
from staylens.operators import interactions as inter
from staylens.operators import next_districts
from staylens.operators import recommend as rec
from staylens.session import checkpoint_root, fresh_work_dir
from staylens.sources import rental_csv, tables

log = logging.getLogger(__name__)


def _ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    keys = inter.neighbourhood_keys(tables.neighbourhoods(spark, data_dir))
    joined = inter.listing_review_join(
        inter.listing_neighbourhood_join(tables.listings(spark, data_dir), keys),
        tables.reviews(spark, data_dir))
    return inter.neighbourhood_ratings(joined)


def _fitted(spark: SparkSession, data_dir: str):
    # Written once: the guest index, the fit and the scoring all read them.
    checkpoint_root(spark)
    ratings = _ratings(spark, data_dir).checkpoint(eager=True)
    index = rec.user_index(ratings)
    indexed = rec.indexed_ratings(ratings, index)
    model = rec.fit(indexed)
    return model, index, indexed


def als_observed_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every observed guest-district rating next to the model's score."""
    model, _, indexed = _fitted(spark, data_dir)
    return rec.predictions(model, indexed)


def als_training_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean squared error of the model on its own training ratings."""
    model, _, indexed = _fitted(spark, data_dir)
    return rec.squared_error(rec.predictions(model, indexed))


def top5_neighbourhoods_per_reviewer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best-scoring districts per trained guest, with scores."""
    model, index, _ = _fitted(spark, data_dir)
    return rec.top_k(model, index, 5)


def ratings_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings tagged train or test, 80/20, reproducible from the seed."""
    return rec.holdout_split(_ratings(spark, data_dir))


def als_holdout_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and held-out error of a fit on the training share."""
    checkpoint_root(spark)
    return rec.holdout_error(_ratings(spark, data_dir).checkpoint(eager=True))


def _past_and_future(spark: SparkSession, data_dir: str, cutoff: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """District keys, and the dated visits before and from ``cutoff`` on."""
    checkpoint_root(spark)
    keys = inter.neighbourhood_keys(tables.neighbourhoods(spark, data_dir))
    joined = inter.listing_review_join(
        inter.listing_neighbourhood_join(tables.listings(spark, data_dir), keys), tables.reviews(spark, data_dir))
    dated = joined.select("reviewer_id", "neighbourhood_id", "neighbourhood", parse_iso_date("date").alias("day"))
    # Written once: the model, popular districts and later visits all read them.
    dated = dated.where("day is not null").checkpoint(eager=True)
    return keys, dated.where(F.col("day") < F.lit(cutoff)), dated.where(F.col("day") >= F.lit(cutoff))


def recommendation_backtest(spark: SparkSession, data_dir: str, cutoff: str = "2019-01-01") -> DataFrame:
    """Recommendations learned before ``cutoff`` against the districts that guests visited from then on."""
    keys, past, future = _past_and_future(spark, data_dir, cutoff)
    ratings = inter.neighbourhood_ratings(past).checkpoint(eager=True)
    index = rec.user_index(ratings)
    best = rec.top_k(rec.fit(rec.indexed_ratings(ratings, index)), index)
    recommended = rec.named_lists(best, keys).select(F.col("user").alias("reviewer_id"), F.col("neighbourhoodNames").alias("names"))
    return rec.backtest(recommended, past, future)


def new_district_recommendations(spark: SparkSession, data_dir: str, cutoff: str = "2019-01-01") -> DataFrame:
    """Up to five districts new to each guest, by where they will likely go next, against their later visits."""
    _, past, future = _past_and_future(spark, data_dir, cutoff)
    model_path = f"{fresh_work_dir(spark, 'next-districts')}/model"
    next_districts.fit(past).write.mode("overwrite").parquet(model_path)
    result = next_districts.backtest_new(spark.read.parquet(model_path), past, future).checkpoint(eager=True)
    hits, popular = result.agg(F.sum("hits"), F.sum("popular_hits")).first()
    log.info("hits %s, of the most popular districts %s", hits, popular)
    print(f"recommended districts visited later: {hits}; most popular ones: {popular}")
    return result


def recommend_neighbourhoods(spark: SparkSession, listings: DataFrame, reviews: DataFrame,
                             neighbourhoods: DataFrame, model_path: str, output_path: str,
                             k: int = rec.TOP_K, seed: int = rec.SEED, run_date: str | None = None,
                             **als_params) -> tuple[DataFrame, float | None]:
    """Run the whole recommender; returns (result read back from Parquet, training MSE).

    The model is saved to ``model_path`` and the result to ``output_path``,
    both replacing what was there, so reruns on the same paths succeed.  When
    no review belongs to a listing in a known district, there is nothing to
    learn: the result is empty, the error None, and no model is saved.
    """
    checkpoint_root(spark)
    keys = inter.neighbourhood_keys(neighbourhoods)
    joined = inter.listing_review_join(inter.listing_neighbourhood_join(listings, keys), reviews)
    ratings = inter.neighbourhood_ratings(joined).checkpoint(eager=True)
    index = rec.user_index(ratings)
    indexed = rec.indexed_ratings(ratings, index).checkpoint(eager=True)
    model = rec.fit(indexed, seed=seed, **als_params)
    error = rec.squared_error(rec.predictions(model, indexed)).first()
    mse = error["mse"]
    log.info("training mean squared error %s over %s ratings", mse, error["n_ratings"])
    if model:
        model.write().overwrite().save(model_path)
    reloaded = ALSModel.load(model_path) if model else None
    names = inter.reviewer_names(reviews)
    result = rec.named_recommendations(rec.top_k(reloaded, index, k), names, keys, run_date)
    result.write.mode("overwrite").parquet(output_path)
    return spark.read.parquet(output_path), mse


def guest_neighbourhood_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main job over a table folder, writing under the shared checkpoint folder."""
    root = fresh_work_dir(spark, "recommender")
    result, mse = recommend_neighbourhoods(
        spark, tables.listings(spark, data_dir), tables.reviews(spark, data_dir),
        tables.neighbourhoods(spark, data_dir), f"{root}/model", f"{root}/recommendations")
    print(f"training mean squared error: {mse}")
    return result


def recommend_from_csv(spark: SparkSession, listings_csv: str, reviews_csv: str, neighbourhoods_csv: str,
                       model_path: str, output_path: str, **options) -> tuple[DataFrame, float]:
    """``recommend_neighbourhoods`` over the raw CSV files, read with declared schemas.

    Records whose ids cannot be read are dropped.
    """
    return recommend_neighbourhoods(
        spark, rental_csv.load_listings(spark, listings_csv), rental_csv.load_reviews(spark, reviews_csv),
        rental_csv.load_neighbourhoods(spark, neighbourhoods_csv), model_path, output_path, **options)
