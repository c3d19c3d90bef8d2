"""Who reviewed what: district keys, the listing/review joins and visit counts.

This is the relational core of the recommender.  A review counts when both
its reviewer id and reviewer name are present; a listing belongs to a
district when its ``neighbourhood`` text equals a published district name
exactly (case and spaces matter).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.dates import parse_iso_date
from staylens.operators.joins import spread_join
from staylens.operators.keys import dense_rank_index


# Day number given to a missing or invalid date: before every real date.
_NO_DATE = -(1 << 40)


def neighbourhood_keys(neighbourhoods: DataFrame) -> DataFrame:
    """(neighbourhood, neighbourhood_id): one dense 0-based id per distinct name.

    Ids follow ascending code-point order of the name; a name listed twice
    gets one id.  A district list proven small comes back marked for
    broadcast, so joins against it need no further size check.
    """
    return dense_rank_index(neighbourhoods, "neighbourhood", "neighbourhood_id")


def complete_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews whose reviewer id and reviewer name are both non-null.

    Repeated rows are kept; an empty name is a name.
    """
    return reviews.where(F.col("reviewer_id").isNotNull() & F.col("reviewer_name").isNotNull())


def listing_neighbourhood_join(listings: DataFrame, keys: DataFrame) -> DataFrame:
    """Listings whose district is known, with the district id.

    The key table has one row per name, so no listing is duplicated.  It is
    broadcast when ``neighbourhood_keys`` proved it small.
    """
    return (listings.select("id", "host_id", "host_name", "neighbourhood")
            .join(keys, "neighbourhood", "inner")
            .select("id", "host_id", "host_name", "neighbourhood", "neighbourhood_id"))


def busy_listings(listings: DataFrame, share: float = 0.005) -> list[int]:
    """Ids of listings that report at least ``share`` of all reviews, so 1 / ``share`` at most."""
    total = listings.select(F.sum("number_of_reviews")).scalar()
    busy = listings.where(F.col("number_of_reviews") >= share * total).where("number_of_reviews > 0")
    return [row["id"] for row in busy.select("id").distinct().collect()]


def listing_review_join(listing_keys: DataFrame, reviews: DataFrame, busy: list[int] | None = None) -> DataFrame:
    """Each complete review with its listing's host and district.

    Orphan reviews and unreviewed listings drop out; repeated review rows
    give repeated output rows.  Spark picks the join by the measured size of
    the listing side and splits oversized partitions.  It does not do so in a
    stream with state: name the ``busy`` listings there, and their reviews are
    spread over several tasks.
    """
    r = complete_reviews(reviews).select("listing_id", "date", "reviewer_id", "reviewer_name")
    joined = spread_join(r, listing_keys, "listing_id", "id", busy or [], ["reviewer_id", "date"])
    return joined.select("host_id", "host_name", "neighbourhood", "neighbourhood_id",
                         "listing_id", "date", "reviewer_id", "reviewer_name")


def reviewer_visit_counts(joined: DataFrame) -> DataFrame:
    """Joined reviews per (reviewer id, reviewer name, district).

    A reviewer seen under two names gets two rows.  Counting is partial
    before the shuffle, so a very active reviewer costs one row per task.
    """
    return (joined.groupBy("reviewer_id", "reviewer_name", "neighbourhood_id", "neighbourhood")
            .agg(F.count(F.lit(1)).alias("count")))


def neighbourhood_ratings(joined: DataFrame) -> DataFrame:
    """(user, item, rating): joined reviews per reviewer id and district, as a double."""
    return (joined.groupBy(F.col("reviewer_id").alias("user"),
                           F.col("neighbourhood_id").alias("item"))
            .agg(F.count(F.lit(1)).cast("double").alias("rating")))


def reviewer_names(reviews: DataFrame) -> DataFrame:
    """One display name per reviewer: the name on the latest complete review.

    Dates are read strictly; null or invalid dates rank before every valid
    date.  Ties on date go to the greatest name in code-point order.  The
    reviews are first folded, by a hash aggregate, to the latest day of each
    (reviewer, name) pair; only those few rows per reviewer reach the step
    that keeps a name.
    """
    day = F.coalesce(F.unix_date(parse_iso_date("date")).cast("bigint"), F.lit(_NO_DATE))
    per_name = (complete_reviews(reviews).select("reviewer_id", "reviewer_name", day.alias("day"))
                .groupBy("reviewer_id", "reviewer_name").agg(F.max("day").alias("day")))
    return per_name.groupBy("reviewer_id").agg(
        F.max_by("reviewer_name", F.struct("day", "reviewer_name")).alias("reviewer_name"))


def most_visited_names(ratings: DataFrame, names: DataFrame, keys: DataFrame,
                       k: int = 5, missing: str = "empty") -> DataFrame:
    """Each user's ``k`` most-visited districts by name, highest rating first.

    Ties go to the name in ascending code-point order; a district id without
    a name, or a user without a display name, gets ``missing``.  A ranking
    window per user keeps k rows, so only those k are gathered into the
    list.
    """
    named = (ratings.join(keys.withColumnRenamed("neighbourhood_id", "item"), "item", "left")
             .withColumn("name", F.coalesce("neighbourhood", F.lit(missing))))
    by_user = Window.partitionBy("user").orderBy(F.col("rating").desc(), F.col("name").asc())
    top = named.withColumn("pos", F.row_number().over(by_user)).where(F.col("pos") <= k)
    lists = top.groupBy("user").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("pos", "name"))), lambda v: v["name"])
        .alias("neighbourhoodNames"))
    return (lists.join(names.withColumnRenamed("reviewer_id", "user"), "user", "left")
            .select(F.col("user").alias("reviewerId"),
                    F.coalesce("reviewer_name", F.lit(missing)).alias("reviewerName"),
                    "neighbourhoodNames"))


def reviewer_activity(reviews: DataFrame, listing_keys: DataFrame) -> DataFrame:
    """Per complete reviewer: reviews, distinct listings, districts, first and last date.

    Reviews are folded to one row per guest and listing before the listing's
    district is looked up, which also folds a busy listing.
    """
    stays = (complete_reviews(reviews).groupBy("reviewer_id", "listing_id")
             .agg(F.count(F.lit(1)).alias("n"), F.min(parse_iso_date("date")).alias("first"),
                  F.max(parse_iso_date("date")).alias("last")))
    placed = stays.join(listing_keys.select("id", "neighbourhood_id"), F.col("listing_id") == F.col("id"), "left")
    # A guest's set of districts has no more entries than the district list.
    return placed.groupBy("reviewer_id").agg(
        F.sum("n").alias("reviews"), F.count("listing_id").alias("listings"),
        F.size(F.collect_set("neighbourhood_id")).cast("bigint").alias("districts"),
        F.min("first").alias("first_date"), F.max("last").alias("last_date"))


def neighbourhood_covisits(joined: DataFrame) -> DataFrame:
    """(neighbourhood, other, guests, shared_guests, percent) per ordered pair of districts with a common guest.

    Guests are folded to the different sets of districts that they visited,
    with how many guests share a set; pairs are formed within those sets, which
    are no larger than the district list, and weighted.
    """
    visited = joined.groupBy("reviewer_id").agg(F.sort_array(F.collect_set("neighbourhood")).alias("visited"))
    sets = visited.groupBy("visited").agg(F.count(F.lit(1)).alias("n"))
    pairs = (sets.select("n", "visited", F.explode("visited").alias("neighbourhood"))
             .select("n", "neighbourhood", F.explode("visited").alias("other"))
             .groupBy("neighbourhood", "other").agg(F.sum("n").alias("shared_guests")))
    # A district paired with itself holds the number of its guests.
    own = F.max(F.when(F.col("neighbourhood") == F.col("other"), F.col("shared_guests")))
    return (pairs.withColumn("guests", own.over(Window.partitionBy("neighbourhood")))
            .where(F.col("neighbourhood") != F.col("other"))
            .select("neighbourhood", "other", "guests", "shared_guests",
                    (100.0 * F.col("shared_guests") / F.col("guests")).alias("percent")))


def neighbourhood_reviews_by_year(joined: DataFrame) -> DataFrame:
    """Complete reviews and distinct reviewers per district and calendar year."""
    dated = joined.select("neighbourhood_id", "neighbourhood", "reviewer_id",
                          F.year(parse_iso_date("date")).alias("year")).where(F.col("year").isNotNull())
    return (dated.groupBy("neighbourhood_id", "neighbourhood", "year")
            .agg(F.count(F.lit(1)).alias("reviews"),
                 F.count_distinct("reviewer_id").alias("reviewers"))
            .select("neighbourhood_id", "neighbourhood", "year", "reviews", "reviewers"))


def approx_distinct_reviewers_by_neighbourhood(joined: DataFrame, lg_k: int = 14) -> DataFrame:
    """Exact review rows and sketched distinct reviewers per district.

    Each task keeps one fixed-size HLL sketch per district, so memory does
    not grow with the number of reviewers (relative error about 0.8%).
    """
    return (joined.groupBy("neighbourhood_id", "neighbourhood")
            .agg(F.count(F.lit(1)).alias("reviews"),
                 F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("reviewer_id", lg_k)), F.lit(0))
                 .cast("bigint").alias("reviewers"))
            .select("neighbourhood_id", "neighbourhood", "reviews", "reviewers"))


def neighbourhood_market_summary(keys: DataFrame, listings: DataFrame, joined: DataFrame) -> DataFrame:
    """One row per known district: listings, mean price, entire-home share, reviews, reviewers.

    Listings and reviews are aggregated per district before they meet the
    district list, so only one row per district is joined; those aggregates
    have no more rows than the district list itself.
    """
    supply = (listings.join(keys, "neighbourhood", "inner")
              .groupBy("neighbourhood_id")
              .agg(F.count(F.lit(1)).alias("listings"),
                   F.avg("price").alias("mean_price"),
                   F.count_if(F.col("room_type") == "Entire home/apt").alias("entire"),
                   F.count("room_type").alias("typed")))
    demand = joined.groupBy("neighbourhood_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_distinct("reviewer_id").alias("reviewers"))
    return (keys.join(supply, "neighbourhood_id", "left")
            .join(demand, "neighbourhood_id", "left")
            .select("neighbourhood_id", "neighbourhood",
                    F.coalesce("listings", F.lit(0)).cast("bigint").alias("listings"),
                    "mean_price",
                    F.when(F.col("typed") > 0, 100.0 * F.col("entire") / F.col("typed"))
                    .alias("entire_home_percent"),
                    F.coalesce("reviews", F.lit(0)).cast("bigint").alias("reviews"),
                    F.coalesce("reviewers", F.lit(0)).cast("bigint").alias("reviewers")))


def guest_return_cohorts(reviews: DataFrame) -> DataFrame:
    """(cohort, years_later, cohort_guests, guests, percent): guests by first year, and how many review again later.

    Guests are folded to the years that they reviewed in, so repeated rows and
    very active guests cost no more than one row per year.
    """
    years = reviews.select("reviewer_id", F.year(parse_iso_date("date")).alias("year")).where(
        F.col("reviewer_id").isNotNull() & F.col("year").isNotNull())
    active = years.groupBy("reviewer_id").agg(F.collect_set("year").alias("years"))
    counted = (active.select(F.array_min("years").alias("cohort"), F.explode("years").alias("year"))
               .groupBy("cohort", (F.col("year") - F.col("cohort")).alias("years_later")).agg(F.count(F.lit(1)).alias("guests")))
    everyone = F.max(F.when(F.col("years_later") == 0, F.col("guests"))).over(Window.partitionBy("cohort"))
    return counted.withColumn("cohort_guests", everyone).select(
        "cohort", "years_later", "cohort_guests", "guests", (100.0 * F.col("guests") / F.col("cohort_guests")).alias("percent"))
