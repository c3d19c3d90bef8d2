"""Data-quality jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylens.operators import quality as ops
from staylens.sources import tables


def orphan_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews that point to no listing."""
    return ops.orphan_reviews(tables.reviews(spark, data_dir), tables.listings(spark, data_dir))


def repeated_review_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews delivered more than once."""
    return ops.repeated_review_rows(tables.reviews(spark, data_dir))


def unmatched_listing_neighbourhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """District labels that match no published district."""
    return ops.unmatched_neighbourhoods(tables.listings(spark, data_dir),
                                        tables.neighbourhoods(spark, data_dir))


def review_listing_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported against present reviews per listing."""
    return ops.review_listing_coverage(tables.listings(spark, data_dir), tables.reviews(spark, data_dir))
