"""Loading jobs: validated reviews, CSV ingest and the JSON-to-SQL people job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.labels import prefix_labels
from staylens.operators.ingest import split_complete
from staylens.session import fresh_work_dir
from staylens.sources import csv, files, tables


def load_validated_reviews(reviews: DataFrame, quarantine_path: str) -> DataFrame:
    """Complete reviews for the recommender; rejected rows written with a reason.

    The quarantine goes to a new folder (the write fails if it exists).
    Rows are decided on the declared columns, so counting and collecting the
    result agree whatever a later step selects.
    """
    clean, rejected = split_complete(reviews)
    files.write_parquet_new(rejected, quarantine_path)
    return clean


def reviews_load_validated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews table read with its declared schema, complete rows kept."""
    quarantine = f"{fresh_work_dir(spark, 'reviews-quarantine')}/quarantine"
    return load_validated_reviews(tables.reviews(spark, data_dir), quarantine)


def ingest_reviews_csv(spark: SparkSession, csv_path: str, parquet_path: str) -> DataFrame:
    """Raw reviews CSV (quoted multi-line comments) to a typed Parquet table.

    Reads with the declared review schema, never inferred; each record stays
    whole.  The Parquet folder must be new.  Returns the table read back.
    """
    typed = csv.read_records(spark, csv_path, tables.REVIEWS)
    files.write_parquet_new(typed, parquet_path)
    return files.read_parquet(spark, parquet_path)


def load_well_formed_reviews(spark: SparkSession, csv_path: str, parquet_path: str, quarantine_path: str) -> DataFrame:
    """Well-formed records of a reviews CSV as a Parquet table; malformed ones go to a quarantine.

    The quarantine holds the full text of each malformed record and the reason.
    Both folders must be new.  Returns the table read back.
    """
    with csv.read_well_formed(spark, csv_path, tables.REVIEWS) as (typed, malformed):
        files.write_parquet_new(typed, parquet_path)
        files.write_parquet_new(malformed, quarantine_path)
    return files.read_parquet(spark, parquet_path)


# The statement of the people job: names of people aged 13 to 19.
TEEN_NAMES_STATEMENT = "SELECT name FROM {view} WHERE age BETWEEN 13 AND 19"


def people_teen_names(spark: SparkSession, json_path: str, parquet_path: str,
                      view: str = "people") -> DataFrame:
    """JSON Lines people to Parquet, then labelled names of teenagers through SQL.

    The Parquet folder must be new: the write fails if it exists.  An absent
    name prints as ``Name: null``, as string concatenation on the JVM does.
    """
    people = files.read_json_lines(spark, json_path)
    files.write_parquet_new(people, parquet_path)
    stored = files.read_parquet(spark, parquet_path)
    if "name" not in stored.columns:
        stored = stored.withColumn("name", F.lit(None).cast("string"))
    if "age" not in stored.columns:
        stored = stored.withColumn("age", F.lit(None).cast("bigint"))
    teens = files.sql_over_view(spark, stored, view, TEEN_NAMES_STATEMENT.format(view=view))
    return teens.select(prefix_labels("name", "Name: ").alias("value"))
