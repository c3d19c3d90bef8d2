"""Map markers: listings clustered by distance, each cluster led by its best-ranked listing.

Going down the ranking, a listing becomes a marker unless a marker chosen
before it lies within the radius.  Read that way the choice is one long
sequence; but a listing whose surroundings hold no better-ranked listing still
undecided can be decided at once.  So all places of the map go on side by side,
in a few rounds.

Positions are points in space, in cubes as wide as the radius: what lies within
the radius is in the same cube or a neighbouring one, at any latitude and also
across the date line.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.session import checkpoint_root

EARTH_RADIUS = 6_371_000.0

_CELL = ["x", "y", "z"]


def _position() -> list[Column]:
    latitude, longitude = F.radians("latitude"), F.radians("longitude")
    return [F.cos(latitude) * F.cos(longitude) * EARTH_RADIUS, F.cos(latitude) * F.sin(longitude) * EARTH_RADIUS,
            F.sin(latitude) * EARTH_RADIUS]


def _chord(radius: float) -> float:
    """The straight distance of points so far apart on the ground."""
    return 2 * EARTH_RADIUS * math.sin(radius / 2 / EARTH_RADIUS)


def _squared_distance(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda i, j: (i - j) * (i - j)), F.lit(0.0), lambda total, part: total + part)


def _around(points: DataFrame, *columns: str) -> DataFrame:
    """``points`` once for their own cube and once for each neighbouring one."""
    steps = F.array(*map(F.lit, (-1, 0, 1)))
    for name in _CELL:
        points = points.withColumn("_step", F.explode(steps)).withColumn(name, F.col(name) + F.col("_step"))
    return points.select("zoom", *_CELL, *columns)


def _decide(open_: DataFrame) -> DataFrame:
    """One round: adds ``is_marker`` and drops listings that lie within the radius of a new marker."""
    best = open_.groupBy("zoom", *_CELL).agg(F.min(F.struct("rank", "point", "reach")).alias("best"))
    nearby = _around(best, "best.rank").groupBy("zoom", *_CELL).agg(F.min("rank").alias("nearby"))
    new = best.join(nearby, ["zoom", *_CELL]).where("best.rank = nearby")
    markers = _around(new, "best").groupBy("zoom", *_CELL).agg(F.collect_list("best").alias("markers"))
    is_marker = F.exists("markers", lambda marker: marker["rank"] == F.col("rank"))
    is_covered = F.exists("markers", lambda marker: _squared_distance(marker["point"], F.col("point")) <= marker["reach"])
    return (open_.join(markers, ["zoom", *_CELL], "left").withColumn("is_marker", F.coalesce(is_marker, F.lit(False)))
            .where(F.col("is_marker") | ~F.coalesce(is_covered, F.lit(False))).drop("markers"))


def map_markers(listings: DataFrame, radii: dict[int, float]) -> DataFrame:
    """(zoom, id, label, count, latitude, longitude): the clusters of each zoom level.

    ``radii`` gives each zoom level's radius in metres.  Listings with both
    coordinates are ranked by ``number_of_reviews``, ties by smaller id, and
    belong to the nearest marker, ties to the better rank.  ``latitude`` and
    ``longitude`` are the means of a cluster, ``label`` its marker's name.
    """
    checkpoint_root(listings.sparkSession)
    rank = F.struct((-F.col("number_of_reviews")).alias("order"), "id")
    located = listings.where("latitude is not null and longitude is not null").select(
        rank.alias("rank"), "latitude", "longitude", F.array(*_position()).alias("point"))
    zooms = F.array(*(F.struct(F.lit(zoom).alias("zoom"), F.lit(_chord(radius)).alias("width")) for zoom, radius in radii.items()))
    placed = located.withColumn("_zoom", F.explode(zooms)).select(
        "*", F.col("_zoom.zoom").alias("zoom"), (F.col("_zoom.width") * F.col("_zoom.width")).alias("reach"),
        *(F.floor(F.get("point", F.lit(i)) / F.col("_zoom.width")).alias(name) for i, name in enumerate(_CELL))).drop("_zoom")
    open_, decided = placed.drop("latitude", "longitude").checkpoint(eager=True), []
    while not open_.isEmpty():
        after = _decide(open_).checkpoint(eager=True)
        decided.append(after.where("is_marker").drop("is_marker"))
        open_ = after.where("not is_marker").drop("is_marker")
    markers = open_
    for some in decided:
        markers = markers.union(some)
    near = _around(markers, "rank", "point").groupBy("zoom", *_CELL).agg(F.collect_list(F.struct("rank", "point")).alias("markers"))
    nearest = F.array_min(F.transform("markers", lambda marker: F.struct(
        _squared_distance(marker["point"], F.col("point")).alias("distance"), marker["rank"].alias("rank"))))
    clusters = placed.join(near, ["zoom", *_CELL]).select("zoom", nearest["rank"]["id"].alias("id"), "latitude", "longitude").groupBy(
        "zoom", "id").agg(F.count(F.lit(1)).alias("count"), F.avg("latitude").alias("latitude"), F.avg("longitude").alias("longitude"))
    names = listings.select("id", F.col("name").alias("label"))
    return clusters.join(names, "id").select("zoom", "id", "label", "count", "latitude", "longitude")


def zoom_radii(zooms: Sequence[int], widest: float = 10_000.0) -> dict[int, float]:
    """Each further zoom level halves the radius of the one before."""
    return {zoom: widest / 2 ** (zoom - min(zooms)) for zoom in zooms}
