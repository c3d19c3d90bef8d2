"""Histograms, density curves, box-plot numbers and price spreads.

These are the tables behind distribution charts.  One-row statistics (min,
max, quartiles, counts) are scalar subqueries that Spark evaluates once and
reuses, so no statistics row is cross-joined to the data and nothing passes
through the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.operators.quantiles import exact_quantiles

SHORT_STAY_MAX_NIGHTS = 30


def short_stays(listings: DataFrame, max_nights: int = SHORT_STAY_MAX_NIGHTS) -> DataFrame:
    """(id, minimum_nights) of listings with 0 < minimum_nights <= max_nights."""
    return listings.select("id", "minimum_nights").where(
        (F.col("minimum_nights") > 0) & (F.col("minimum_nights") <= max_nights))


def _binned(values: DataFrame, column: str, bins: Column | int, max_bins: int, density: bool) -> DataFrame:
    x = values.select(F.col(column).cast("double").alias("x")).where(
        F.col("x").isNotNull() & ~F.isnan("x"))
    stats = x.agg(F.struct(F.min("x").alias("lo"), F.max("x").alias("hi"),
                           F.count(F.lit(1)).alias("n"))).scalar()
    lo = F.when(stats["lo"] == stats["hi"], stats["lo"] - 0.5).otherwise(stats["lo"])
    hi = F.when(stats["lo"] == stats["hi"], stats["hi"] + 0.5).otherwise(stats["hi"])
    n_bins = bins if isinstance(bins, Column) else F.lit(bins)
    width = (hi - lo) / n_bins
    counts = (x.select(F.least(F.floor((F.col("x") - lo) / width), n_bins - 1).cast("int").alias("bin"))
              .groupBy("bin").agg(F.count(F.lit(1)).alias("count")))
    # Every bin, empty ones included: at most max_bins rows.
    spark = values.sparkSession
    all_bins = spark.range(max_bins).select(F.col("id").cast("int").alias("bin")).where(F.col("bin") < n_bins)
    out = (all_bins.join(F.broadcast(counts), "bin", "left")
           .select("bin", (lo + F.col("bin") * width).alias("lo"),
                   (lo + F.col("bin") * width + width).alias("hi"),
                   F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))
    if density:
        out = out.withColumn("density", F.col("count") / (stats["n"] * width))
    return out


def equal_width_histogram(values: DataFrame, column: str, bins: int = 10, density: bool = False) -> DataFrame:
    """(bin, lo, hi, count[, density]) over ``bins`` equal bins from min to max.

    The maximum lands in the last bin and every other edge value in the bin
    it starts; a zero range is widened by 0.5 on each side; empty bins are
    kept.
    """
    return _binned(values, column, bins, bins, density)


def auto_histogram(values: DataFrame, column: str, max_bins: int = 50) -> DataFrame:
    """Density histogram whose bin count follows the Freedman-Diaconis rule.

    h = 2 IQR / n^(1/3); bins = ceil(range / h), or floor(sqrt(n)) when
    h = 0, kept between 1 and ``max_bins``.
    """
    quart = exact_quantiles(values, column, [0.25, 0.75], ["q25", "q75"])
    x = values.select(F.col(column).cast("double").alias("x")).where(F.col("x").isNotNull())
    stats = x.agg(F.struct(F.min("x").alias("lo"), F.max("x").alias("hi"),
                           F.count(F.lit(1)).alias("n"))).scalar()
    qs = quart.select(F.struct("q25", "q75")).scalar()
    h = 2.0 * (qs["q75"] - qs["q25"]) / F.pow(stats["n"].cast("double"), F.lit(1.0 / 3.0))
    raw = F.when(h > 0, F.ceil((stats["hi"] - stats["lo"]) / h)).otherwise(
        F.floor(F.sqrt(stats["n"].cast("double"))))
    n_bins = F.least(F.greatest(raw, F.lit(1)), F.lit(max_bins)).cast("int")
    return _binned(values, column, n_bins, max_bins, density=True)


def kernel_density(values: DataFrame, column: str, points: int = 100) -> DataFrame:
    """(point, x, density): Gaussian kernel density on an even grid.

    Bandwidth h = s * n^(-1/5) (Scott's rule with the sample deviation);
    the grid runs from min - 3h to max + 3h.  Values are first folded into
    (value, count) pairs, and each pair contributes to every grid point
    through a generated array, not a join.  No rows when s is 0 or n < 2.
    """
    x = values.select(F.col(column).cast("double").alias("x")).where(F.col("x").isNotNull())
    stats = x.agg(F.struct(F.count(F.lit(1)).alias("n"), F.stddev_samp("x").alias("s"),
                           F.min("x").alias("lo"), F.max("x").alias("hi"))).scalar()
    h = stats["s"] * F.pow(stats["n"].cast("double"), F.lit(-0.2))
    start = stats["lo"] - 3 * h
    step = (stats["hi"] - stats["lo"] + 6 * h) / (points - 1)
    folded = x.groupBy("x").agg(F.count(F.lit(1)).alias("c"))
    contrib = (folded.where((stats["n"] >= 2) & (h > 0))
               .select("x", "c", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
               .withColumn("gx", start + F.col("point") * step)
               .withColumn("k", F.col("c") * F.exp(-0.5 * F.pow((F.col("gx") - F.col("x")) / h, 2))))
    return (contrib.groupBy("point").agg(F.first("gx").alias("x"), F.sum("k").alias("s"))
            .select(F.col("point").cast("int").alias("point"), "x",
                    (F.col("s") / (stats["n"] * h * math.sqrt(2 * math.pi))).alias("density")))


def box_stats(values: DataFrame, column: str, whis: float = 1.5) -> DataFrame:
    """(q1, median, q3, whisker_lo, whisker_hi, n_outliers) of one column.

    Whiskers reach the furthest values within ``whis`` IQR of the box and
    never end inside it.  One row, all null with 0 outliers, when there are
    no values.
    """
    x = values.select(F.col(column).cast("double").alias("x")).where(F.col("x").isNotNull() & ~F.isnan("x"))
    qs = exact_quantiles(x, "x", [0.25, 0.5, 0.75], ["q1", "median", "q3"]).select(
        F.struct("q1", "median", "q3")).scalar()
    iqr = qs["q3"] - qs["q1"]
    lo_fence, hi_fence = qs["q1"] - whis * iqr, qs["q3"] + whis * iqr
    inner = x.agg(F.struct(F.min(F.when(F.col("x") >= lo_fence, F.col("x"))).alias("wl"),
                           F.max(F.when(F.col("x") <= hi_fence, F.col("x"))).alias("wh"))).scalar()
    wl = F.least(inner["wl"], qs["q1"])
    wh = F.greatest(inner["wh"], qs["q3"])
    return x.agg(F.count_if((F.col("x") < wl) | (F.col("x") > wh)).alias("n_outliers")).select(
        qs["q1"].alias("q1"), qs["median"].alias("median"), qs["q3"].alias("q3"),
        wl.alias("whisker_lo"), wh.alias("whisker_hi"), F.col("n_outliers"))


def price_by_room_type(listings: DataFrame) -> DataFrame:
    """(room_type, count, min, p25, p50, p75, max) with exact interpolated quartiles."""
    typed = listings.where(F.col("room_type").isNotNull())
    basic = typed.groupBy("room_type").agg(F.count(F.lit(1)).alias("count"),
                                           F.min("price").cast("double").alias("min"),
                                           F.max("price").cast("double").alias("max"))
    quarts = exact_quantiles(typed, "price", [0.25, 0.5, 0.75], ["p25", "p50", "p75"],
                             group=["room_type"]).drop("n")
    return (basic.join(quarts, "room_type", "left")
            .select("room_type", "count", "min", "p25", "p50", "p75", "max"))


def approx_price_by_room_type(listings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """price_by_room_type with sketch quartiles, bounded memory per group."""
    typed = listings.where(F.col("room_type").isNotNull())
    q = F.percentile_approx(F.col("price").cast("double"), [0.25, 0.5, 0.75], accuracy)
    return (typed.groupBy("room_type").agg(F.count(F.lit(1)).alias("count"),
                                           F.min("price").cast("double").alias("min"),
                                           F.max("price").cast("double").alias("max"), q.alias("q"))
            .select("room_type", "count", "min", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p75"), "max"))
