"""A history of listed prices, kept by merging one scrape of the listings file after another.

Each version says which price a listing had from when to when.  A version ends
with the next scrape that has another price or no longer has the listing; one
that still holds has no end.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SCHEMA = "id bigint, price bigint, valid_from date, valid_to date"


def empty_history(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], _SCHEMA)


def merge_scrape(history: DataFrame, scrape: DataFrame, scraped_on: dt.date) -> DataFrame:
    """The history after a scrape with one row per listing (``id``, ``price``).

    Only versions without an end meet the scrape, in one join by listing; ended
    ones pass through.  Merging the latest scrape again changes nothing.
    Scrapes are merged in order of their dates: an earlier one is an error.
    """
    latest = history.agg(F.max(F.greatest("valid_from", "valid_to"))).first()[0]
    if latest and latest > scraped_on:
        raise ValueError(f"the history already holds a scrape of {latest}")
    today = F.lit(scraped_on)
    known = history.where("valid_to is null").select(F.col("id").alias("known_id"), F.col("price").alias("known_price"), "valid_from")
    both = known.join(scrape.select("id", "price"), F.col("known_id") == F.col("id"), "full")
    is_known, is_listed = F.col("known_id").isNotNull(), F.col("id").isNotNull()
    holds = is_known & is_listed & F.col("known_price").eqNullSafe(F.col("price"))
    old = F.struct(F.col("known_id").alias("id"), F.col("known_price").alias("price"), "valid_from",
                   F.when(~holds, today).alias("valid_to"))
    new = F.struct("id", "price", today.alias("valid_from"), F.lit(None).cast("date").alias("valid_to"))
    versions = F.array_compact(F.array(F.when(is_known, old), F.when(is_listed & ~holds, new)))
    return history.where("valid_to is not null").union(both.select(F.inline(versions)))
