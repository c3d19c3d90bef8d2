"""Loaders of the raw rental CSV exports in the shape the recommender uses.

Each loader reads its file with the declared schema, drops records whose
kept columns cannot be read as their types, and keeps only the columns the
recommender needs.  Only those kept columns decide whether a record is
malformed, and they decide it for every later projection alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylens.operators.interactions import complete_reviews, neighbourhood_keys
from staylens.sources import csv
from staylens.sources.tables import LISTINGS, NEIGHBOURHOODS, REVIEWS

REVIEW_COLUMNS = ["listing_id", "date", "reviewer_id", "reviewer_name"]
LISTING_COLUMNS = ["id", "host_id", "host_name", "neighbourhood"]


def read_reviews(spark: SparkSession, path: str) -> DataFrame:
    """Typed reviews; a record whose kept columns do not parse is dropped."""
    typed, _ = csv.read_typed(spark, path, REVIEWS, decide_on=REVIEW_COLUMNS)
    return typed


def load_reviews(spark: SparkSession, path: str) -> DataFrame:
    """(listing_id, date, reviewer_id, reviewer_name) of complete, readable reviews."""
    return complete_reviews(read_reviews(spark, path).select(*REVIEW_COLUMNS))


def load_listings(spark: SparkSession, path: str) -> DataFrame:
    """(id, host_id, host_name, neighbourhood) of readable listing records; nulls kept."""
    typed, _ = csv.read_typed(spark, path, LISTINGS, decide_on=LISTING_COLUMNS)
    return typed.select(*LISTING_COLUMNS)


def load_neighbourhoods(spark: SparkSession, path: str) -> DataFrame:
    """(neighbourhood, neighbourhood_id): the district list with dense ids in name order."""
    typed, _ = csv.read_typed(spark, path, NEIGHBOURHOODS)
    return neighbourhood_keys(typed)
