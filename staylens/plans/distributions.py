"""Distribution jobs: histograms, density curve, box plot, price spread."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylens.operators import distributions as ops
from staylens.sources import tables


def short_stay_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings with a minimum stay of 1 to 30 nights."""
    return ops.short_stays(tables.listings(spark, data_dir))


def review_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten equal-width bins of reported review counts."""
    return ops.equal_width_histogram(tables.listings(spark, data_dir), "number_of_reviews", 10)


def short_stay_nights_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Density histogram of short-stay minimum nights in 31 bins."""
    return ops.equal_width_histogram(ops.short_stays(tables.listings(spark, data_dir)),
                                     "minimum_nights", 31, density=True)


def minimum_nights_auto_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Density histogram of minimum nights with Freedman-Diaconis bins."""
    return ops.auto_histogram(tables.listings(spark, data_dir), "minimum_nights")


def short_stay_nights_density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian density curve of short-stay minimum nights on 100 points."""
    return ops.kernel_density(ops.short_stays(tables.listings(spark, data_dir)), "minimum_nights")


def rating_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers of review scores."""
    return ops.box_stats(tables.listing_details(spark, data_dir), "review_scores_rating")


def price_by_room_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact price spread per room type."""
    return ops.price_by_room_type(tables.listings(spark, data_dir))


def approx_price_by_room_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate price spread per room type."""
    return ops.approx_price_by_room_type(tables.listings(spark, data_dir))
