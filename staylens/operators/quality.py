"""Data-quality checks: orphan and repeated reviews, unknown districts, coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.dates import parse_iso_date

# Trims Unicode white space at both ends.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def orphan_reviews(reviews: DataFrame, listings: DataFrame) -> DataFrame:
    """Reviews whose listing id is in no listing row; repeated rows repeat.

    A left anti join that reads only listing ids from the listings side.
    """
    ids = listings.select(F.col("id").alias("_lid"))
    return (reviews.join(ids, F.col("listing_id") == F.col("_lid"), "left_anti")
            .select("listing_id", "id", "date", "reviewer_id"))


def repeated_review_rows(reviews: DataFrame) -> DataFrame:
    """(id, listing_id, copies) for review ids delivered more than once."""
    return (reviews.groupBy("id").agg(F.count(F.lit(1)).alias("copies"),
                                      F.first("listing_id").alias("listing_id"))
            .where(F.col("copies") > 1).select("id", "listing_id", "copies"))


def _normalized(c) -> F.Column:
    return F.lower(F.regexp_replace(c, _EDGE_SPACE, ""))


def unmatched_neighbourhoods(listings: DataFrame, neighbourhoods: DataFrame) -> DataFrame:
    """District labels of listings that match no published name exactly.

    Null forms its own row.  ``matches_ignoring_case_and_space`` tells
    whether the label equals a published name once white space is trimmed
    and case ignored, which separates typing variants from unknown areas.
    """
    names = neighbourhoods.select("neighbourhood").where(F.col("neighbourhood").isNotNull()).distinct()
    unmatched = (listings.select("neighbourhood")
                 .join(names.withColumnRenamed("neighbourhood", "_n"),
                       F.col("neighbourhood") == F.col("_n"), "left_anti")
                 .groupBy("neighbourhood").agg(F.count(F.lit(1)).alias("listings")))
    # One normalized form per name: no larger than the name list.
    loose = names.select(_normalized(F.col("neighbourhood")).alias("_key")).distinct()
    return (unmatched.join(loose, _normalized(F.col("neighbourhood")) == F.col("_key"), "left")
            .select("neighbourhood", "listings",
                    (F.col("neighbourhood").isNotNull() & F.col("_key").isNotNull())
                    .alias("matches_ignoring_case_and_space")))


def review_listing_coverage(listings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Reported review count against distinct reviews present, per listing.

    Reviews are aggregated per listing before the join, so the listing with
    a tenth of all reviews arrives as a single row.
    """
    present = reviews.groupBy("listing_id").agg(
        F.count_distinct("id").alias("present"),
        F.max(parse_iso_date("date")).alias("last_present"))
    l = listings.select("id", F.col("number_of_reviews").alias("reported"),
                        parse_iso_date("last_review").alias("last_reported"))
    return (l.join(present, l["id"] == present["listing_id"], "left")
            .select("id", "reported", F.coalesce("present", F.lit(0)).cast("bigint").alias("present"),
                    "last_reported", "last_present"))
