"""Counts, shares and top-k rankings of listings, districts and hosts.

Ties are broken by label or id ascending so that every ranking is
deterministic.  Top-k uses ``orderBy().limit()``, which Spark plans as a
per-task top-k followed by a merge of k rows per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_rank(top: DataFrame, order: list[Column]) -> DataFrame:
    """Adds a 1-based ``rank`` to an already limited, ordered result.

    The window runs over the k kept rows only.
    """
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    return with_rank(df.orderBy(*order).limit(k), order)


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """(column, count) for each non-null value."""
    return df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("count"))


def room_type_counts(listings: DataFrame) -> DataFrame:
    return value_counts(listings, "room_type")


def room_type_share(listings: DataFrame) -> DataFrame:
    """Percent of listings with a room type that offer each room type.

    The total is a scalar subquery over the same counts, not a cross join.
    """
    counts = room_type_counts(listings)
    total = counts.select(F.sum("count")).scalar()
    return counts.select("room_type", (100.0 * F.col("count") / total).alias("percent"))


def mean_price_by_neighbourhood(listings: DataFrame) -> DataFrame:
    """Mean price per district label as stored; null labels left out."""
    return (listings.where(F.col("neighbourhood").isNotNull())
            .groupBy("neighbourhood").agg(F.avg("price").alias("price")))


def distinct_neighbourhood_count(listings: DataFrame) -> DataFrame:
    return listings.agg(F.count_distinct("neighbourhood").alias("n"))


def top_labels(df: DataFrame, column: str, k: int) -> DataFrame:
    """(rank, column, count): the k most frequent non-null values."""
    order = [F.col("count").desc(), F.col(column).asc()]
    return top_k(value_counts(df, column), order, k).select("rank", column, "count")


def neighbourhood_share_with_other(listings: DataFrame, k: int = 10, other: str = "Other") -> DataFrame:
    """The k largest district labels plus one row for all remaining listings.

    The remainder is the total minus the top counts, so no anti-join is
    needed, and it is present even when it is zero.
    """
    counts = value_counts(listings, "neighbourhood")
    total = counts.select(F.sum("count")).scalar()
    top = top_labels(listings, "neighbourhood", k).select(
        "rank", F.col("neighbourhood").alias("label"), "count")
    rest = (top.agg(F.lit(k + 1).cast("int").alias("rank"), F.lit(other).alias("label"),
                    (F.coalesce(total, F.lit(0)) - F.coalesce(F.sum("count"), F.lit(0)))
                    .cast("bigint").alias("count")))
    return top.unionByName(rest).withColumn("percent", 100.0 * F.col("count") / total)


def cheapest_neighbourhoods(listings: DataFrame, k: int = 10) -> DataFrame:
    """The k district labels with the lowest mean price."""
    order = [F.col("price").asc_nulls_last(), F.col("neighbourhood").asc()]
    return top_k(mean_price_by_neighbourhood(listings), order, k).select("rank", "neighbourhood", "price")


def priciest_listings(listings: DataFrame, k: int = 10) -> DataFrame:
    order = [F.col("price").desc_nulls_last(), F.col("id").asc()]
    return top_k(listings.select("id", "name", "neighbourhood", "room_type", "price"), order, k).select(
        "rank", "id", "name", "neighbourhood", "room_type", "price")


def priciest_listings_by_neighbourhood(listings: DataFrame, k: int = 10) -> DataFrame:
    """Mean price per district label among the k priciest listings; null is a group."""
    return (priciest_listings(listings, k).groupBy("neighbourhood")
            .agg(F.count(F.lit(1)).alias("listings"), F.avg("price").alias("price")))


def most_reviewed_listings(listings: DataFrame, k: int = 1000) -> DataFrame:
    order = [F.col("number_of_reviews").desc_nulls_last(), F.col("id").asc()]
    cols = ["id", "name", "latitude", "longitude", "number_of_reviews"]
    return top_k(listings.select(*cols), order, k).select("rank", *cols)


def host_portfolio(listings: DataFrame) -> DataFrame:
    """Per host: listings, distinct district labels, mean price, reported listing count."""
    return listings.groupBy("host_id").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_distinct("neighbourhood").alias("districts"),
        F.avg("price").alias("mean_price"),
        F.max("calculated_host_listings_count").alias("reported_listings"))


def host_concentration(listings: DataFrame, keys: DataFrame) -> DataFrame:
    """Per known district: listings, hosts, multi-listing hosts and the largest host's share.

    Listings are counted per (district, host) first, with partial counts
    before the shuffle, so a host company with thousands of listings costs
    one row per task; the district step then sees one row per host.
    """
    per_host = (listings.join(keys, "neighbourhood", "inner")
                .groupBy("neighbourhood_id", "neighbourhood", "host_id")
                .agg(F.count(F.lit(1)).alias("n")))
    return (per_host.groupBy("neighbourhood_id", "neighbourhood")
            .agg(F.sum("n").cast("bigint").alias("listings"), F.count(F.lit(1)).alias("hosts"),
                 F.count_if(F.col("n") > 1).alias("multi_listing_hosts"),
                 F.max("n").alias("largest_host_listings"))
            .withColumn("largest_host_share", 100.0 * F.col("largest_host_listings") / F.col("listings")))
