"""Supply, demand and occupancy of the rental market over time.

Supply is counted by the year a host joined (``host_since``), demand by the
year of each review.  Bookings are estimated from reviews and nights from
bookings with fixed multipliers, and occupancy is booked nights over the
nights the cumulative supply could offer in a year.  The multipliers are
parameters; the estimate is not capped at 100%.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.dates import calendar_parts, parse_iso_date
from staylens.functions.money import parse_money

BOOKINGS_PER_REVIEW = 2
NIGHTS_PER_BOOKING = 2
DAYS_PER_YEAR = 365


# Detail-file columns the market analysis keeps.
DETAIL_COLUMNS = ["id", "neighbourhood", "neighbourhood_cleansed", "latitude", "longitude",
                  "property_type", "room_type", "accommodates", "price", "host_since", "guests_included",
                  "minimum_nights", "number_of_reviews", "review_scores_rating", "instant_bookable",
                  "cancellation_policy"]


def clean_details(details: DataFrame) -> DataFrame:
    """The analysed detail columns present, price as a number and host_since as a date.

    Unreadable money or date text becomes null instead of failing the job.
    Columns a later step does not use are pruned by the optimizer, parsing
    included.
    """
    cleaned = {"price": parse_money("price").alias("price"),
               "host_since": parse_iso_date("host_since").alias("host_since")}
    present = [c for c in DETAIL_COLUMNS if c in details.columns]
    return details.select(*[cleaned.get(c, F.col(c)) for c in present])


def clean_listing_prices(details: DataFrame) -> DataFrame:
    """(id, price): money text as a number, unreadable prices as null."""
    return details.select("id", parse_money("price").alias("price"))


def clean_host_since_dates(details: DataFrame) -> DataFrame:
    """(id, host_id, host_since): join date text as a date, invalid dates as null."""
    return details.select("id", "host_id", parse_iso_date("host_since").alias("host_since"))


def review_calendar_parts(reviews: DataFrame) -> DataFrame:
    """Each review with its parsed date, year-month text, year and month."""
    dated = reviews.select("id", "listing_id", parse_iso_date("date").alias("review_date"))
    return dated.withColumns(calendar_parts("review_date"))


def new_listings_by_year(details: DataFrame) -> DataFrame:
    """(year, listings): listings by the year their host joined; bad dates left out."""
    years = clean_details(details).select(F.year("host_since").alias("year")).where(
        F.col("year").isNotNull())
    return years.groupBy("year").agg(F.count(F.lit(1)).alias("listings"))


def cumulative_listings(new_listings: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
    """Adds ``total_listings``, the running sum of ``listings`` in year order.

    The input holds one row per year (per partition key), so the ordered
    window sees only aggregated rows.
    """
    window = Window.orderBy("year") if not partition_by else Window.partitionBy(*partition_by).orderBy("year")
    window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return new_listings.withColumn("total_listings", F.sum("listings").over(window).cast("bigint"))


def bookings_by_year(reviews: DataFrame, bookings_per_review: int = BOOKINGS_PER_REVIEW) -> DataFrame:
    """(year, reviews, bookings) over every review with a valid date."""
    years = reviews.select(F.year(parse_iso_date("date")).alias("year")).where(F.col("year").isNotNull())
    return (years.groupBy("year").agg(F.count(F.lit(1)).alias("reviews"))
            .withColumn("bookings", F.col("reviews") * bookings_per_review))


def monthly_review_volume(reviews: DataFrame) -> DataFrame:
    """(month_year, reviews): reviews in each calendar month that has any."""
    months = reviews.select(F.date_format(parse_iso_date("date"), "yyyy-MM").alias("month_year"))
    return months.where(F.col("month_year").isNotNull()).groupBy("month_year").agg(
        F.count(F.lit(1)).alias("reviews"))


def _occupancy(df: DataFrame, nights_per_booking: int, days: int) -> DataFrame:
    return (df.withColumn("booked_nights", F.col("bookings") * nights_per_booking)
            .withColumn("available_nights", F.col("total_listings") * days)
            .withColumn("occupancy_rate",
                        F.try_divide(100.0 * F.col("booked_nights"), F.col("available_nights"))))


def yearly_market_occupancy(details: DataFrame, reviews: DataFrame,
                            bookings_per_review: int = BOOKINGS_PER_REVIEW,
                            nights_per_booking: int = NIGHTS_PER_BOOKING,
                            days: int = DAYS_PER_YEAR) -> DataFrame:
    """Supply and demand per year joined on the year; a year missing on one side drops."""
    supply = cumulative_listings(new_listings_by_year(details))
    demand = bookings_by_year(reviews, bookings_per_review)
    joined = supply.join(demand, "year", "inner")
    return _occupancy(joined, nights_per_booking, days).select(
        "year", "listings", "total_listings", "reviews", "bookings", "booked_nights",
        "available_nights", "occupancy_rate")


def occupancy_by_neighbourhood_year(details: DataFrame, reviews: DataFrame,
                                    bookings_per_review: int = BOOKINGS_PER_REVIEW,
                                    nights_per_booking: int = NIGHTS_PER_BOOKING,
                                    days: int = DAYS_PER_YEAR) -> DataFrame:
    """The occupancy estimate per district (``neighbourhood_cleansed``) and year.

    Reviews are first counted per listing and year, which folds a listing
    with millions of reviews into a handful of rows, and only then joined to
    the listing's district.
    """
    district = details.select("id", F.col("neighbourhood_cleansed").alias("neighbourhood"))
    supply = cumulative_listings(
        details.select(F.col("neighbourhood_cleansed").alias("neighbourhood"),
                       F.year(parse_iso_date("host_since")).alias("year"))
        .where(F.col("year").isNotNull())
        .groupBy("neighbourhood", "year").agg(F.count(F.lit(1)).alias("listings")),
        partition_by=["neighbourhood"])
    per_listing = (reviews.select("listing_id", F.year(parse_iso_date("date")).alias("year"))
                   .where(F.col("year").isNotNull())
                   .groupBy("listing_id", "year").agg(F.count(F.lit(1)).alias("n")))
    demand = (per_listing.join(district, per_listing["listing_id"] == district["id"], "inner")
              .groupBy("neighbourhood", "year").agg(F.sum("n").cast("bigint").alias("reviews"))
              .withColumn("bookings", F.col("reviews") * bookings_per_review))
    joined = supply.join(demand, ["neighbourhood", "year"], "inner")
    return _occupancy(joined, nights_per_booking, days).select(
        "neighbourhood", "year", "listings", "total_listings", "reviews", "bookings",
        "booked_nights", "available_nights", "occupancy_rate")


def district_price_trend(details: DataFrame) -> DataFrame:
    """Listings and mean detail-file price per district and host join year.

    Shows whether districts whose hosts joined later list dearer stays;
    unreadable prices are left out of the mean but the listing is counted.
    """
    return (details.select(F.col("neighbourhood_cleansed").alias("neighbourhood"),
                           F.year(parse_iso_date("host_since")).alias("year"),
                           parse_money("price").alias("price"))
            .where(F.col("year").isNotNull())
            .groupBy("neighbourhood", "year")
            .agg(F.count(F.lit(1)).alias("listings"), F.count("price").alias("priced"),
                 F.avg("price").alias("mean_price")))
