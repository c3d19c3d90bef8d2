"""Map grids and district boundaries.

Points are counted in square cells of a fixed size in degrees; each cell is
identified by ``floor(coordinate / cell)`` on both axes.  Boundaries are
GeoJSON geometry text turned into typed nested arrays.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.functions.grid import grid_cell

RING = T.ArrayType(T.ArrayType(T.DoubleType()))
POLYGON = T.ArrayType(RING)
MULTI_POLYGON = T.ArrayType(POLYGON)


def _located(listings: DataFrame, cell_deg: float) -> DataFrame:
    return (listings.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
            .withColumn("cell_lat", grid_cell("latitude", cell_deg))
            .withColumn("cell_lon", grid_cell("longitude", cell_deg)))


def geo_density(listings: DataFrame, cell_deg: float = 0.01) -> DataFrame:
    """(cell_lat, cell_lon, count) of listings with both coordinates."""
    return _located(listings, cell_deg).groupBy("cell_lat", "cell_lon").agg(
        F.count(F.lit(1)).alias("count"))


def geo_availability(listings: DataFrame, cell_deg: float = 0.01) -> DataFrame:
    """(cell_lat, cell_lon, count, mean_availability) per occupied cell."""
    return _located(listings, cell_deg).groupBy("cell_lat", "cell_lon").agg(
        F.count(F.lit(1)).alias("count"), F.avg("availability_365").alias("mean_availability"))


def geo_clusters(top_listings: DataFrame, cell_deg: float = 0.05) -> DataFrame:
    """Cells of the given listings with count, centre and the top listing's name.

    The label is the name of the listing with the most reviews in the cell,
    ties to the smaller id; it is chosen by an aggregate, not a sort.
    """
    located = _located(top_listings, cell_deg)
    top = F.struct(F.col("number_of_reviews"), (-F.col("id")).alias("neg_id"))
    return located.groupBy("cell_lat", "cell_lon").agg(
        F.count(F.lit(1)).alias("count"), F.avg("latitude").alias("latitude"),
        F.avg("longitude").alias("longitude"), F.max_by("name", top).alias("label"))


def price_nights_grid(listings: DataFrame, price_step: int = 5000, nights_step: int = 7) -> DataFrame:
    """(room_type, price_bin, nights_bin, count) of listings with a room type."""
    return (listings.where(F.col("room_type").isNotNull())
            .groupBy("room_type",
                     F.floor(F.col("price") / price_step).cast("bigint").alias("price_bin"),
                     F.floor(F.col("minimum_nights") / nights_step).cast("bigint").alias("nights_bin"))
            .agg(F.count(F.lit(1)).alias("count")))


def price_surface(listings: DataFrame, cell_deg: float = 0.01, radius_deg: float = 0.03) -> DataFrame:
    """(cell_lat, cell_lon, heat, price): how dense listings are around each cell, and what a night costs there.

    A listing adds weight to every cell whose centre is nearer than the radius,
    falling from 1 at the centre to 0 at the radius.  ``heat`` sums the weights
    and ``price`` is the weighted mean.  Each task adds up its listings' weights
    by cell before anything is shuffled.
    """
    reach = math.ceil(radius_deg / cell_deg)
    steps = F.array(*(F.lit(step) for step in range(-reach, reach + 1)))
    cells = (_located(listings, cell_deg).select("latitude", "longitude", "price", "cell_lat", "cell_lon")
             .withColumn("_step", F.explode(steps)).withColumn("cell_lat", F.col("cell_lat") + F.col("_step"))
             .withColumn("_step", F.explode(steps)).withColumn("cell_lon", F.col("cell_lon") + F.col("_step")))

    def away(coordinate: str, cell: str) -> F.Column:
        return F.col(coordinate) - (F.col(cell) + 0.5) * cell_deg
    squared = away("latitude", "cell_lat") * away("latitude", "cell_lat") + away("longitude", "cell_lon") * away("longitude", "cell_lon")
    weighed = cells.withColumn("weight", 1 - squared / (radius_deg * radius_deg)).where("weight > 0")
    return weighed.groupBy("cell_lat", "cell_lon").agg(
        F.sum("weight").alias("heat"), (F.sum(F.col("weight") * F.col("price")) / F.sum("weight")).alias("price"))


def boundaries(shapes: DataFrame) -> DataFrame:
    """(neighbourhood, geometry_type, polygons, n_points) from GeoJSON geometry text.

    A Polygon becomes a one-element list of polygons; coordinates are kept
    exactly as written, as [longitude, latitude] pairs.
    """
    geometry_type = F.get_json_object("geometry", "$.type")
    coords = F.get_json_object("geometry", "$.coordinates")
    polygons = (F.when(geometry_type == "Polygon", F.array(F.from_json(coords, POLYGON)))
                .when(geometry_type == "MultiPolygon", F.from_json(coords, MULTI_POLYGON)))
    typed = shapes.select("neighbourhood", geometry_type.alias("geometry_type"), polygons.alias("polygons"))
    points = F.aggregate(
        F.flatten(F.transform("polygons", lambda poly: F.transform(poly, lambda ring: F.size(ring)))),
        F.lit(0).cast("bigint"), lambda acc, n: acc + n)
    return typed.withColumn("n_points", points)


def read_geojson_features(spark, path: str) -> DataFrame:
    """Rows of a GeoJSON FeatureCollection file: (neighbourhood, neighbourhood_group, geometry text).

    The geometry is kept as JSON text so that Polygons and MultiPolygons,
    whose coordinate nesting differs, share one column for ``boundaries``.
    """
    feature = T.StructType([
        T.StructField("properties", T.StructType([
            T.StructField("neighbourhood", T.StringType()),
            T.StructField("neighbourhood_group", T.StringType())])),
        T.StructField("geometry", T.StringType())])
    schema = T.StructType([T.StructField("features", T.ArrayType(feature))])
    raw = spark.read.schema(schema).option("multiLine", True).json(path)
    return raw.select(F.inline("features")).select(
        F.col("properties.neighbourhood").alias("neighbourhood"),
        F.col("properties.neighbourhood_group").alias("neighbourhood_group"), "geometry")


# Side of the squares that boundaries are looked up by, in degrees.
BOUNDARY_CELL = 0.05
# Coordinates are compared as whole numbers of this fraction of a degree (about
# a centimetre), so that a point on a boundary line is found to be on it.
UNITS_PER_DEGREE = 10_000_000


def _units(degrees) -> F.Column:
    return F.round(degrees * UNITS_PER_DEGREE).cast("bigint")


def _edges(ring) -> F.Column:
    rest = F.greatest(F.size(ring) - 1, F.lit(0))
    ends = F.arrays_zip(F.slice(ring, F.lit(1), rest).alias("a"), F.slice(ring, F.lit(2), rest).alias("b"))
    return F.transform(ends, lambda e: F.struct(
        _units(e["a"][0]).alias("x1"), _units(e["a"][1]).alias("y1"),
        _units(e["b"][0]).alias("x2"), _units(e["b"][1]).alias("y2")))


def _contains(edges, x, y) -> F.Column:
    """Whether the polygon with these edges, holes included, contains the point or has it on a ring."""
    def side(e):
        return (e["x2"] - e["x1"]) * (y - e["y1"]) - (e["y2"] - e["y1"]) * (x - e["x1"])

    on_ring = F.exists(edges, lambda e: (side(e) == 0) & x.between(F.least(e["x1"], e["x2"]), F.greatest(e["x1"], e["x2"]))
                       & y.between(F.least(e["y1"], e["y2"]), F.greatest(e["y1"], e["y2"])))
    right = F.filter(edges, lambda e: ((e["y1"] > y) != (e["y2"] > y)) & ((side(e) > 0) == (e["y2"] > e["y1"])))
    return on_ring | (F.size(right) % 2 == 1)


def boundary_match(positions: DataFrame, shapes: DataFrame) -> DataFrame:
    """(id, stated, located, agrees): the districts whose boundary holds each listing's position.

    ``located`` lists names in code-point order: several where boundaries
    overlap, none outside all of them, null without a full position.
    ``agrees`` compares the stated district with them exactly.  Polygons are
    gathered per map square, so a listing meets only those near it, and
    listings are not shuffled.
    """
    polygons = (boundaries(shapes).select("neighbourhood", F.explode("polygons").alias("rings"))
                .select("neighbourhood", F.flatten(F.transform("rings", _edges)).alias("edges")).where(F.size("edges") > 0))
    cell = round(BOUNDARY_CELL * UNITS_PER_DEGREE)

    def covered(axis: str) -> F.Column:
        along = F.transform("edges", lambda e: e[axis])
        return F.explode(F.sequence(F.floor(F.array_min(along) / cell), F.floor(F.array_max(along) / cell)))

    squares = (polygons.withColumn("cell_x", covered("x1")).withColumn("cell_y", covered("y1"))
               .groupBy("cell_x", "cell_y").agg(F.collect_list(F.struct("neighbourhood", "edges")).alias("near")))
    x, y = F.col("x"), F.col("y")
    placed = positions.select("id", F.col("neighbourhood").alias("stated"), _units(F.col("longitude")).alias("x"),
                              _units(F.col("latitude")).alias("y"))
    matched = placed.join(squares, (F.floor(x / cell) == F.col("cell_x")) & (F.floor(y / cell) == F.col("cell_y")), "left")
    holding = F.filter(F.col("near"), lambda polygon: _contains(polygon["edges"], x, y))
    names = F.array_sort(F.array_distinct(F.transform(holding, lambda polygon: polygon["neighbourhood"])))
    located = F.when(x.isNotNull() & y.isNotNull(), F.coalesce(names, F.array().cast("array<string>")))
    return matched.select("id", "stated", located.alias("located")).withColumn(
        "agrees", F.array_contains("located", F.col("stated")))
