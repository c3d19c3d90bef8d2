"""Loading reviews for the recommender: complete rows in, the rest quarantined."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RECOMMENDER_COLUMNS = ["listing_id", "date", "reviewer_id", "reviewer_name"]


def rejection_reason() -> Column:
    """Why a review cannot feed the recommender, or null when it can."""
    no_id, no_name = F.col("reviewer_id").isNull(), F.col("reviewer_name").isNull()
    return (F.when(no_id & no_name, F.lit("missing reviewer_id and reviewer_name"))
            .when(no_id, F.lit("missing reviewer_id"))
            .when(no_name, F.lit("missing reviewer_name")))


def split_complete(reviews: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, rejected): clean rows keep the recommender's four columns.

    Rows are kept as often as they occur; an empty or blank name is a name.
    Rejected rows keep every column plus ``reason``.
    """
    reasoned = reviews.withColumn("reason", rejection_reason())
    clean = reasoned.where(F.col("reason").isNull()).select(*RECOMMENDER_COLUMNS)
    rejected = reasoned.where(F.col("reason").isNotNull())
    return clean, rejected
