"""Demand month by month: income and occupancy against the supply of the time, and a forecast per district.

Months are counted since year 0, so that neighbouring months differ by one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.dates import parse_iso_date
from staylens.functions.money import parse_money
from staylens.operators.market import BOOKINGS_PER_REVIEW, NIGHTS_PER_BOOKING

#: Growth from one year to the next is believed up to this factor, and down to its inverse.
MOST_GROWTH = 3.0


def month_number(date: Column) -> Column:
    return F.year(date) * 12 + F.month(date) - 1


def month_start(number: Column) -> Column:
    return F.make_date(F.floor(number / 12).cast("int"), (number % 12 + 1).cast("int"), F.lit(1))


def month_text(number: Column) -> Column:
    """``yyyy-MM`` of a month number."""
    return F.date_format(month_start(number), "yyyy-MM")


def number_of(month: str) -> int:
    year, part = month.split("-")
    return int(year) * 12 + int(part) - 1


def district_income_by_month(details: DataFrame, reviews: DataFrame,
                             nights_per_review: int = BOOKINGS_PER_REVIEW * NIGHTS_PER_BOOKING) -> DataFrame:
    """Reviews, booked nights, income, listings and occupancy per district and month with reviews.

    The supply of a month is the last one known at its end: all listings whose
    host had joined by then, also when nobody joined in that month.  Reviews
    are counted per listing and month before they meet the listing, and supply
    and demand are stacked, so that one running sum per district finds the
    supply of each month.  Unreadable prices add no income; invalid dates and
    reviews of unknown listings are left out.
    """
    listings = details.select("id", F.col("neighbourhood_cleansed").alias("neighbourhood"), parse_money("price").alias("price"),
                              month_number(parse_iso_date("host_since")).alias("joined"))
    counts = (reviews.select("listing_id", month_number(parse_iso_date("date")).alias("month")).where("month is not null")
              .groupBy("listing_id", "month").agg(F.count(F.lit(1)).alias("n")))
    demand = counts.join(listings, F.col("listing_id") == F.col("id")).select(
        "neighbourhood", "month", "n", (F.col("n") * nights_per_review * F.coalesce("price", F.lit(0.0))).alias("income"), F.lit(0).alias("new"))
    supply = listings.where("joined is not null").select(
        "neighbourhood", F.col("joined").alias("month"), F.lit(0).alias("n"), F.lit(0.0).alias("income"), F.lit(1).alias("new"))
    months = demand.union(supply).groupBy("neighbourhood", "month").agg(
        F.sum("n").alias("reviews"), F.sum("income").alias("income"), F.sum("new").alias("new"))
    so_far = Window.partitionBy("neighbourhood").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    booked = F.col("reviews") * nights_per_review
    available = F.col("listings") * F.day(F.last_day(month_start(F.col("month"))))
    return months.withColumn("listings", F.sum("new").over(so_far)).where("reviews > 0").select(
        "neighbourhood", month_text(F.col("month")).alias("month"), "reviews", booked.alias("booked_nights"), "income", "listings",
        available.alias("available_nights"), F.try_divide(100.0 * booked, available).alias("occupancy_rate"))


def _year(counts: DataFrame, origin: int, ago: int) -> Column:
    """Reviews in the year that ends ``ago`` years before ``origin``."""
    last = origin - 12 * ago
    return F.coalesce(F.sum(F.when(F.col("month").between(last - 12, last - 1), F.col("n"))), F.lit(0))


def _forecast_year(counts: DataFrame, districts: DataFrame, origin: int) -> DataFrame:
    """(neighbourhood, month, forecast) for the twelve months from ``origin`` on, from the months before it."""
    known = counts.where(F.col("month").between(origin - 24, origin - 1))
    everywhere = known.groupBy("month").agg(F.sum("n").alias("n"))
    last, before = everywhere.agg(_year(everywhere, origin, 0), _year(everywhere, origin, 1)).first()
    growth = min(max(last / before, 1 / MOST_GROWTH), MOST_GROWTH) if last and before else 1.0
    share = known.groupBy("neighbourhood").agg((_year(known, origin, 0) / F.lit(float(last or 1))).alias("share"))
    season = everywhere.select((F.col("month") + 12).alias("month"), (F.col("n") * growth).alias("expected"))
    months = districts.select("neighbourhood", F.explode(F.sequence(F.lit(origin), F.lit(origin + 11))).alias("month"))
    return months.join(season, "month", "left").join(share, "neighbourhood", "left").select(
        "neighbourhood", "month", F.coalesce(F.col("expected") * F.col("share"), F.lit(0.0)).alias("forecast"))


def forecast_demand(visits: DataFrame, districts: DataFrame, origins: Sequence[str]) -> DataFrame:
    """(neighbourhood, month, reviews, last_year, forecast) for the year from each of ``origins`` (``yyyy-MM``) on.

    The whole market sets the season and the growth: each month is expected to
    have as many reviews as twelve months earlier, times last year's growth.  A
    district gets its share of the last year before the origin.  Single districts have
    too few reviews a month for a season of their own.  ``reviews`` is null from the last
    origin on, which is where the known months end.
    """
    counts = (visits.select("neighbourhood", month_number(parse_iso_date("date")).alias("month")).where("month is not null")
              .groupBy("neighbourhood", "month").agg(F.count(F.lit(1)).alias("n")).checkpoint(eager=True))
    numbers = sorted(map(number_of, origins))
    rows = _forecast_year(counts, districts, numbers[0])
    for origin in numbers[1:]:
        rows = rows.union(_forecast_year(counts, districts, origin))
    earlier = counts.select("neighbourhood", (F.col("month") + 12).alias("month"), F.col("n").alias("last_year"))
    # Months between the last origin and twelve months later have no count a year before them but known ones.
    known = counts.where(F.col("month") < numbers[-1])
    return (rows.join(known, ["neighbourhood", "month"], "left").join(earlier.where(F.col("month") < numbers[-1] + 12), ["neighbourhood", "month"], "left")
            .select("neighbourhood", month_text(F.col("month")).alias("month"),
                    F.when(F.col("month") < numbers[-1], F.coalesce("n", F.lit(0))).cast("bigint").alias("reviews"),
                    F.coalesce("last_year", F.lit(0)).cast("bigint").alias("last_year"), "forecast"))


def forecast_errors(forecasts: DataFrame) -> tuple[float, int]:
    """Summed absolute errors over the known months: of the forecast, and of last year's value."""
    known = forecasts.where("reviews is not null")
    return tuple(known.agg(F.sum(F.abs(F.col("forecast") - F.col("reviews"))), F.sum(F.abs(F.col("last_year") - F.col("reviews")))).first())
