"""Where guests go next: districts they have not stayed in, ranked for each guest.

Most guests follow the crowd, so a district's popularity comes first.  Guests
who stayed in some districts go to certain others more often than chance
explains; that affinity shifts the order.  How strongly it should is tried out
on the latest part of the known history, and may be not at all.

The model is a table with one row per district, its affinity to every other
district included, and is saved and loaded as Parquet.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.operators.interactions import neighbourhood_covisits

STRENGTHS = (0.0, 0.5, 1.0)
#: Shared guests that every pair of districts is given beforehand, so that few real ones prove little.
PRIOR_GUESTS = 20.0
#: Share of the history, by time, that the strengths are tried on.
TRIAL_SHARE = 0.2


def affinity_model(visits: DataFrame, strength: float = 0.0) -> DataFrame:
    """(neighbourhood, visits, strength, others), one row per visited district.

    ``others`` lists all districts, most visited first and ties by name, with
    the logarithms of their visits (``popularity``) and of the guests that they
    share with this one over those expected by chance (``affinity``).
    """
    counts = visits.groupBy("neighbourhood").agg(F.count(F.lit(1)).alias("visits"))
    pairs = neighbourhood_covisits(visits)
    shared = pairs.groupBy("neighbourhood").agg(
        F.sum("shared_guests").alias("all_shared"),
        F.map_from_entries(F.collect_list(F.struct("other", "shared_guests"))).alias("shared"))
    districts = counts.join(shared, "neighbourhood", "left").withColumn("all_shared", F.coalesce("all_shared", F.lit(0)))
    every_district = Window.partitionBy()
    districts = districts.withColumns({
        "total": F.sum("all_shared").over(every_district),
        "others": F.array_sort(F.collect_list(F.struct((-F.col("visits")).alias("order"), "neighbourhood", "visits", "all_shared"))
                               .over(every_district))})

    def described(other: Column) -> Column:
        together = F.coalesce(F.try_element_at("shared", other["neighbourhood"]), F.lit(0))
        expected = F.coalesce(F.try_divide(F.col("all_shared") * other["all_shared"], F.col("total")), F.lit(0.0))
        return F.struct(other["neighbourhood"].alias("neighbourhood"), F.log(other["visits"]).alias("popularity"),
                        F.log((together + PRIOR_GUESTS) / (expected + PRIOR_GUESTS)).alias("affinity"))
    return districts.select("neighbourhood", "visits", F.lit(float(strength)).alias("strength"),
                            F.transform("others", described).alias("others"))


def recommend_new(model: DataFrame, visits: DataFrame, k: int = 5, strengths: Sequence[float] | None = None) -> DataFrame:
    """(reviewer_id, known, popular, recommended): new districts for every guest, likeliest next visit first.

    ``popular`` has equally many new districts by visits alone.  ``strengths``
    replaces the model's own one; ``recommended`` is then a list with an answer
    for each.  Guests are folded to the different sets of districts that they
    know, and a set has no more members than there are districts.
    """
    known = visits.groupBy("reviewer_id").agg(F.sort_array(F.collect_set("neighbourhood")).alias("known"))
    near = (known.select("known").distinct().select("known", F.explode("known").alias("neighbourhood"))
            .join(model, "neighbourhood").groupBy("known").agg(F.collect_list("others").alias("all"), F.first("strength").alias("strength")))
    total = F.aggregate(F.slice("all", 2, F.size("all")), F.get("all", F.lit(0)), lambda so_far, others: F.zip_with(
        so_far, others, lambda a, b: a.withField("affinity", a["affinity"] + b["affinity"])))
    new = near.select("known", "strength", F.filter(total, lambda other: ~F.array_contains("known", other["neighbourhood"])).alias("new"))

    def best(strength: Column) -> Column:
        ranked = F.array_sort(F.transform("new", lambda other, place: F.struct(
            (-other["popularity"] - strength * other["affinity"]).alias("order"), place.alias("place"), other["neighbourhood"].alias("name"))))
        return F.transform(F.slice(ranked, 1, k), lambda other: other["name"])
    answer = best(F.col("strength")) if strengths is None else F.array(*(best(F.lit(float(own))) for own in strengths))
    lists = new.select("known", best(F.lit(0.0)).alias("popular"), answer.alias("recommended"))
    return known.join(lists, "known").select("reviewer_id", "known", "popular", "recommended")


def _hits(names: Column) -> Column:
    return F.size(F.array_intersect(names, F.col("visited"))).cast("bigint")


def _visited_later(recommended: DataFrame, future: DataFrame) -> DataFrame:
    """Adds ``visited``: the new districts of each guest's later visits, in code-point order."""
    later = future.groupBy("reviewer_id").agg(F.collect_set("neighbourhood").alias("later"))
    nothing = F.array().cast("array<string>")
    return recommended.join(later, "reviewer_id", "left").withColumn(
        "visited", F.sort_array(F.array_except(F.coalesce("later", nothing), "known")))


def fit(visits: DataFrame, strengths: Sequence[float] = STRENGTHS, trial_share: float = TRIAL_SHARE, k: int = 5) -> DataFrame:
    """The model of all ``visits`` (``reviewer_id``, ``neighbourhood``, ``day``), with the strength that did best in a trial.

    The trial learns from the earlier visits and counts hits among the later
    ones; the weaker of equally good strengths is taken.
    """
    cut = visits.select(F.percentile_approx(F.unix_date("day"), 1 - trial_share)).first()[0]
    early, late = visits.where(F.unix_date("day") < cut), visits.where(F.unix_date("day") >= cut)
    tried = _visited_later(recommend_new(affinity_model(early), early, k, strengths), late)
    hits = tried.agg(*(F.coalesce(F.sum(_hits(F.get("recommended", F.lit(i)))), F.lit(0)) for i in range(len(strengths)))).first()
    return affinity_model(visits, max(zip(hits, (-own for own in strengths)))[1] * -1)


def backtest_new(model: DataFrame, past: DataFrame, future: DataFrame, k: int = 5) -> DataFrame:
    """(reviewer_id, recommended, visited, hits, popular_hits) for every guest with past visits."""
    return _visited_later(recommend_new(model, past, k), future).select(
        "reviewer_id", "recommended", "visited", _hits(F.col("recommended")).alias("hits"), _hits(F.col("popular")).alias("popular_hits"))
