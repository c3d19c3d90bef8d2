"""The listing-profile analysis as one job.

Overview, missing data, numeric statistics, room-type shares, district
rankings, title words and the map grid of the listings file, gathered into
one long table of (section, label, metric, value).  Every section is an
aggregate with its own scan of the columns it needs, and can also be run on
its own through the operators it is built from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators import geo, profile, rankings, words
from staylens.sources import tables


def _long(df: DataFrame, section: str, label, metrics: list[str]) -> DataFrame:
    label_col = label if not isinstance(label, str) else F.col(label)
    entries = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                        for m in metrics])
    return df.select(F.lit(section).alias("section"), label_col.cast("string").alias("label"),
                     F.inline(entries))


def profile_report(listings: DataFrame) -> DataFrame:
    """(section, label, metric, value) rows of the whole listing profile."""
    parts = [
        _long(profile.table_overview(listings), "overview", F.lit("listings"),
              ["n_rows", "n_columns", "missing_cells"]),
        _long(profile.missing_report(listings), "missing", "column_name", ["total", "percent"]),
        _long(profile.describe_numeric(listings), "statistics", "column_name",
              ["count", "mean", "std", "min", "p25", "p50", "p75", "max"]),
        _long(rankings.room_type_share(listings), "room_type_share", "room_type", ["percent"]),
        _long(rankings.top_labels(listings, "neighbourhood", 10), "top_neighbourhoods", "neighbourhood",
              ["rank", "count"]),
        _long(rankings.cheapest_neighbourhoods(listings), "cheapest_neighbourhoods", "neighbourhood",
              ["rank", "price"]),
        _long(rankings.priciest_listings(listings), "priciest_listings", "id", ["rank", "price"]),
        _long(words.top_words(words.name_tokens(listings), 25), "top_name_words", "word", ["rank", "count"]),
        _long(geo.geo_density(listings, 0.01), "geo_density",
              F.concat_ws(",", F.col("cell_lat").cast("string"), F.col("cell_lon").cast("string")), ["count"]),
    ]
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report


def listing_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listing profile of the listings table of ``data_dir``."""
    return profile_report(tables.listings(spark, data_dir))
