"""Nightly price estimates from what else a listing's details say.

The logarithm of the price is learned by a linear model over hashed features:
districts, room types and other labels need no dictionary, and a label or value
that is missing or was never seen in training adds nothing to an estimate.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.dates import parse_iso_date
from staylens.functions.money import parse_money

SEED = 42
HELD_OUT = 0.2
FEATURES = 1024

LABELS = ["neighbourhood_cleansed", "property_type", "room_type", "instant_bookable", "cancellation_policy", "beds_for"]
NUMBERS = ["log_accommodates", "log_guests", "log_nights", "log_reviews", "rating", "host_year"]


def _features(details: DataFrame, seed: int, held_out: float) -> DataFrame:
    """One row per listing: price, share and the hashed features of everything but the price."""
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("id")), F.lit(1_000_000)) / 1_000_000
    price = parse_money("price")
    year = F.year(parse_iso_date("host_since"))

    def log(name: str):
        return F.log1p(F.greatest(F.col(name), F.lit(0)).cast("double"))
    rows = details.select(
        "id", price.alias("price"), (price.isNotNull() & (draw < held_out)).alias("held_out"), *LABELS[:-1],
        F.col("accommodates").cast("string").alias("beds_for"), log("accommodates").alias("log_accommodates"),
        log("guests_included").alias("log_guests"), log("minimum_nights").alias("log_nights"),
        log("number_of_reviews").alias("log_reviews"),
        F.when(~F.isnan("review_scores_rating"), (F.col("review_scores_rating") - 90) / 10).alias("rating"),
        ((year - 2015) / 5).alias("host_year"))
    hasher = FeatureHasher(inputCols=[*LABELS, *NUMBERS], outputCol="features", numFeatures=FEATURES)
    return hasher.transform(rows).select("id", "price", "held_out", "features")


def predict_prices(details: DataFrame, seed: int = SEED, held_out: float = HELD_OUT) -> DataFrame:
    """(id, price, held_out, predicted_price) for every listing.

    Each listing with a readable price is held out of training with probability
    ``held_out``, by its id and ``seed`` alone.  Estimates stay within the prices
    seen in training.  Without any price to learn from they are 0.
    """
    rows = _features(details, seed, held_out)
    # Prices below zero cannot be true; they are neither learned from nor estimated.
    train = rows.where(~F.col("held_out") & (F.col("price") >= 0)).select(F.log1p("price").alias("label"), "features")
    low, high = train.agg(F.min("label"), F.max("label")).first()
    if low is None:
        return rows.select("id", "price", "held_out", F.lit(0.0).alias("predicted_price"))
    if low == high:
        return rows.select("id", "price", "held_out", F.lit(math.expm1(low)).alias("predicted_price"))
    model = LinearRegression(regParam=0.01, solver="normal").fit(train)
    estimate = F.expm1(F.least(F.greatest(F.col("prediction"), F.lit(low)), F.lit(high)))
    return model.transform(rows).select("id", "price", "held_out", estimate.alias("predicted_price"))


def held_out_error(predicted: DataFrame) -> DataFrame:
    """(n, mean_absolute_error, r_squared) over the held-out listings."""
    off = F.col("price") - F.col("predicted_price")
    return predicted.where("held_out").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(off)).alias("mean_absolute_error"),
        (1 - F.try_divide(F.sum(off * off), F.var_pop("price") * F.count(F.lit(1)))).alias("r_squared"))


def price_by_nights_trend(listings: DataFrame, most_nights: int = 30, reach: int = 7) -> DataFrame:
    """(room_type, minimum_nights, listings, price_trend): how the nightly price changes with the minimum stay.

    A straight line is fitted around every number of nights, near listings
    counting most (local regression with tricube weights that end ``reach``
    nights away), and ``price_trend`` is its value there.  Listings are first added up
    by room type and nights; the lines need only those sums.  Where all
    near listings have the same minimum stay, the trend is their mean.
    """
    sums = (listings.where("room_type is not null and price is not null").where(F.col("minimum_nights").between(1 - reach, most_nights + reach))
            .groupBy("room_type", "minimum_nights").agg(F.count(F.lit(1)).alias("n"), F.avg("price").alias("price")))
    near = sums.select("*", F.explode(F.sequence(F.greatest(F.lit(1), F.col("minimum_nights") - reach + 1),
                                                 F.least(F.lit(most_nights), F.col("minimum_nights") + reach - 1))).alias("nights"))
    away = F.col("minimum_nights") - F.col("nights")
    weight = F.col("n") * F.pow(1 - F.pow(F.abs(away) / reach, 3), 3)
    moments = near.withColumns({"x": away, "w": weight}).groupBy("room_type", "nights").agg(
        F.sum(F.when(F.col("x") == 0, F.col("n"))).alias("listings"), F.sum("w").alias("s0"), F.sum(F.expr("w * x")).alias("s1"),
        F.sum(F.expr("w * x * x")).alias("s2"), F.sum(F.expr("w * price")).alias("t0"), F.sum(F.expr("w * x * price")).alias("t1"))
    spread = F.expr("s0 * s2 - s1 * s1")
    line = F.when(spread > F.expr("1e-9 * s0 * s0"), F.expr("s2 * t0 - s1 * t1") / spread).otherwise(F.expr("t0 / s0"))
    return moments.select("room_type", F.col("nights").alias("minimum_nights"), F.coalesce("listings", F.lit(0)).alias("listings"),
                          line.alias("price_trend"))
