"""The join that spreads busy keys returns exactly what the plain join returns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from staylens.operators import interactions as inter
from staylens.operators.joins import spread_join
from staylens.sources import tables


@pytest.fixture(scope="module")
def skewed(spark):
    # Made-up facts: key 1 holds a third of the rows, a few keys are unknown
    # to the dimension, and some keys are null.
    facts = (spark.range(30000)
             .select(F.when(F.col("id") % 3 == 0, F.lit(1))
                     .when(F.col("id") % 97 == 0, F.lit(None))
                     .otherwise(F.col("id") % 500 + 2).cast("bigint").alias("k"),
                     F.col("id").alias("v")))
    dim = spark.range(1, 480).select(F.col("id").alias("dk"), (F.col("id") * 10).alias("w"))
    return facts, dim


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
@pytest.mark.parametrize("busy", [[], [1, 3, 490]])
def test_spread_equals_plain_join(skewed, how, busy):
    facts, dim = skewed
    plain = facts.join(dim, facts["k"] == dim["dk"], how)
    spread = spread_join(facts, dim, "k", "dk", busy, ["v"], how, spread=7)
    assert spread.columns == plain.columns and spread.count() == plain.count()
    assert spread.exceptAll(plain).count() == 0 and plain.exceptAll(spread).count() == 0


def test_busy_listings_change_no_result(spark, odd_dir):
    listings, reviews = tables.listings(spark, odd_dir), tables.reviews(spark, odd_dir)
    keys = inter.listing_neighbourhood_join(listings, inter.neighbourhood_keys(tables.neighbourhoods(spark, odd_dir)))
    busy = inter.busy_listings(listings, share=0.01)
    assert 0 < len(busy) <= 100
    most = reviews.groupBy("listing_id").count().orderBy(F.desc("count")).first()["listing_id"]
    spread, plain = inter.listing_review_join(keys, reviews, [*busy, most]), inter.listing_review_join(keys, reviews)
    assert spread.exceptAll(plain).count() == 0 and plain.exceptAll(spread).count() == 0


def test_building_a_join_runs_nothing(spark, odd_dir):
    listings = tables.listings(spark, odd_dir).withColumn("id", F.raise_error("evaluated").cast("bigint"))
    keys = listings.select("id", "host_id", "host_name", "neighbourhood", F.lit(1).alias("neighbourhood_id"))
    inter.listing_review_join(keys, tables.reviews(spark, odd_dir))
