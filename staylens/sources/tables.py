"""The rental tables and their declared schemas.

Each table is one Parquet data set named after the table inside a data
folder (``<folder>/<name>.parquet``).  Schemas are declared, never inferred,
so that every job sees the same types whatever the files hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

NEIGHBOURHOODS = T.StructType([
    T.StructField("neighbourhood_group", T.StringType()),
    T.StructField("neighbourhood", T.StringType()),
])

NEIGHBOURHOOD_SHAPES = T.StructType([
    T.StructField("neighbourhood", T.StringType()),
    T.StructField("neighbourhood_group", T.StringType()),
    T.StructField("geometry", T.StringType()),
])

LISTING_POSITIONS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("neighbourhood", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])

LISTINGS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("host_id", T.LongType()),
    T.StructField("host_name", T.StringType()),
    T.StructField("neighbourhood_group", T.StringType()),
    T.StructField("neighbourhood", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("room_type", T.StringType()),
    T.StructField("price", T.LongType()),
    T.StructField("minimum_nights", T.LongType()),
    T.StructField("number_of_reviews", T.LongType()),
    T.StructField("last_review", T.StringType()),
    T.StructField("reviews_per_month", T.DoubleType()),
    T.StructField("calculated_host_listings_count", T.LongType()),
    T.StructField("availability_365", T.LongType()),
])

LISTING_DETAILS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("description", T.StringType()),
    T.StructField("host_id", T.LongType()),
    T.StructField("host_since", T.StringType()),
    T.StructField("neighbourhood", T.StringType()),
    T.StructField("neighbourhood_cleansed", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("property_type", T.StringType()),
    T.StructField("room_type", T.StringType()),
    T.StructField("accommodates", T.LongType()),
    T.StructField("price", T.StringType()),
    T.StructField("guests_included", T.LongType()),
    T.StructField("minimum_nights", T.LongType()),
    T.StructField("number_of_reviews", T.LongType()),
    T.StructField("review_scores_rating", T.DoubleType()),
    T.StructField("instant_bookable", T.StringType()),
    T.StructField("cancellation_policy", T.StringType()),
])

REVIEWS = T.StructType([
    T.StructField("listing_id", T.LongType()),
    T.StructField("id", T.LongType()),
    T.StructField("date", T.StringType()),
    T.StructField("reviewer_id", T.LongType()),
    T.StructField("reviewer_name", T.StringType()),
    T.StructField("comments", T.StringType()),
])

PEOPLE = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("age", T.LongType()),
])

SCHEMAS = {
    "neighbourhoods": NEIGHBOURHOODS,
    "neighbourhood_shapes": NEIGHBOURHOOD_SHAPES,
    "listing_positions": LISTING_POSITIONS,
    "listings": LISTINGS,
    "listing_details": LISTING_DETAILS,
    "reviews": REVIEWS,
    "people": PEOPLE,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema.

    Column pruning and filter pushdown reach the Parquet scan, so a job that
    uses three columns of ``reviews`` reads only those three.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listings")


def listing_details(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listing_details")


def reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reviews")


def neighbourhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "neighbourhoods")


def neighbourhood_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "neighbourhood_shapes")


def listing_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listing_positions")


def people(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "people")
