"""Ranking and share jobs over listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylens.operators import rankings as ops
from staylens.operators.interactions import neighbourhood_keys
from staylens.sources import tables


def room_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings per room type."""
    return ops.room_type_counts(tables.listings(spark, data_dir))


def room_type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage share of each room type."""
    return ops.room_type_share(tables.listings(spark, data_dir))


def mean_price_by_neighbourhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean nightly price per district label."""
    return ops.mean_price_by_neighbourhood(tables.listings(spark, data_dir))


def distinct_neighbourhood_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of different district labels in listings."""
    return ops.distinct_neighbourhood_count(tables.listings(spark, data_dir))


def top_neighbourhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten district labels with the most listings."""
    return ops.top_labels(tables.listings(spark, data_dir), "neighbourhood", 10)


def top_detail_neighbourhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most common free-text localities of the detail file."""
    return ops.top_labels(tables.listing_details(spark, data_dir), "neighbourhood", 20)


def neighbourhood_share_with_other(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten district labels plus an 'Other' row, with percentages."""
    return ops.neighbourhood_share_with_other(tables.listings(spark, data_dir)).select(
        "rank", "label", "count", "percent")


def cheapest_neighbourhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten district labels with the lowest mean price."""
    return ops.cheapest_neighbourhoods(tables.listings(spark, data_dir))


def priciest_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most expensive listings."""
    return ops.priciest_listings(tables.listings(spark, data_dir))


def priciest_listings_by_neighbourhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price per district among the ten most expensive listings."""
    return ops.priciest_listings_by_neighbourhood(tables.listings(spark, data_dir))


def most_reviewed_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 1,000 listings with the most reported reviews."""
    return ops.most_reviewed_listings(tables.listings(spark, data_dir))


def host_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host: listings, districts, mean price and the reported count."""
    return ops.host_portfolio(tables.listings(spark, data_dir))


def host_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """How concentrated listings are among hosts, per known district."""
    keys = neighbourhood_keys(tables.neighbourhoods(spark, data_dir))
    return ops.host_concentration(tables.listings(spark, data_dir), keys)
