"""Jobs over who reviewed which district."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylens.operators import interactions as ops
from staylens.sources import tables


def _keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.neighbourhood_keys(tables.neighbourhoods(spark, data_dir))


def _listing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.listing_neighbourhood_join(tables.listings(spark, data_dir), _keys(spark, data_dir))


def _joined(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.listing_review_join(_listing_keys(spark, data_dir), tables.reviews(spark, data_dir))


def neighbourhood_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense district ids in name order, the recommender's item dimension."""
    return _keys(spark, data_dir)


def listing_neighbourhood_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings whose district name is published, with the district id."""
    return _listing_keys(spark, data_dir)


def listing_review_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete reviews paired with their listing's host and district."""
    return _joined(spark, data_dir)


def reviewer_visit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews per guest, per name used, per district."""
    return ops.reviewer_visit_counts(_joined(spark, data_dir))


def neighbourhood_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The recommender's ratings: summed visits per guest and district."""
    return ops.neighbourhood_ratings(_joined(spark, data_dir))


def reviewer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """One display name per reviewer id."""
    return ops.reviewer_names(tables.reviews(spark, data_dir))


def most_visited_neighbourhood_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each guest's five most-visited districts by name, a baseline for the model."""
    reviews = tables.reviews(spark, data_dir)
    keys = _keys(spark, data_dir)
    joined = ops.listing_review_join(
        ops.listing_neighbourhood_join(tables.listings(spark, data_dir), keys), reviews)
    return ops.most_visited_names(ops.neighbourhood_ratings(joined),
                                  ops.reviewer_names(reviews), keys)


def reviewer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per guest: reviews, listings and districts visited, first and last date."""
    return ops.reviewer_activity(tables.reviews(spark, data_dir), _listing_keys(spark, data_dir))


def neighbourhood_covisits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Guests who stayed here also stayed there, per pair of districts."""
    return ops.neighbourhood_covisits(_joined(spark, data_dir))


def neighbourhood_reviews_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete reviews and distinct guests per district and year."""
    return ops.neighbourhood_reviews_by_year(_joined(spark, data_dir))


def approx_distinct_reviewers_by_neighbourhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews and approximate distinct guests per district, in fixed memory."""
    return ops.approx_distinct_reviewers_by_neighbourhood(_joined(spark, data_dir))


def neighbourhood_market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per district: listings, mean price, entire-home share, reviews, guests."""
    keys = _keys(spark, data_dir)
    listings = tables.listings(spark, data_dir)
    joined = ops.listing_review_join(ops.listing_neighbourhood_join(listings, keys),
                                     tables.reviews(spark, data_dir))
    return ops.neighbourhood_market_summary(keys, listings, joined)


def guest_return_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the guests first seen in a year, how many review a stay again in later years."""
    return ops.guest_return_cohorts(tables.reviews(spark, data_dir))
