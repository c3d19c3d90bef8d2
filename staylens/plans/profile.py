"""Profiling jobs over listings and reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylens.operators import profile as ops
from staylens.sources import tables


def listings_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape, column names and missing cells of listings."""
    return ops.table_overview(tables.listings(spark, data_dir))


def column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct values per listings column."""
    return ops.column_cardinality(tables.listings(spark, data_dir))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct values per listings column."""
    return ops.approx_column_cardinality(tables.listings(spark, data_dir))


def missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing cells per listings column, most missing first."""
    return ops.missing_report(tables.listings(spark, data_dir))


def columns_with_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings columns with more than one missing cell."""
    return ops.columns_with_missing(tables.listings(spark, data_dir))


def reviewer_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing reviewer keys in the raw reviews."""
    return ops.key_audit(tables.reviews(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, spread and exact quartiles of numeric listings columns."""
    return ops.describe_numeric(tables.listings(spark, data_dir))


def approx_describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """describe_numeric with sketch quartiles."""
    return ops.approx_describe_numeric(tables.listings(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of numeric listings columns."""
    return ops.correlation_matrix(tables.listings(spark, data_dir))


def review_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, missing, empty and distinct values per reviews column."""
    return ops.column_profile(tables.reviews(spark, data_dir))


def text_column_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which text columns of the detail file go together."""
    return ops.text_association(tables.listing_details(spark, data_dir))
