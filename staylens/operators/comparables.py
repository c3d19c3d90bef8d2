"""Comparable stays: the nearest listings of the same kind, and what they cost.

How far to look depends on the place: a few metres in a city centre, many
kilometres in the country.  Space is cut into cubes, and crowded cubes into
halves again, until each holds a few hundred places.  The listings in a place's
own cube bound how far away the nearest ones can be.  Most places have all of
that distance inside their cube; the others also look into those cubes that it
touches.  A place in a nearly empty cube has no such bound and takes the far end
of the nearest cube with enough listings.  Only listings within the bound leave
the cube where they were compared, so what is sent around grows with the
listings alone.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.money import parse_money
from staylens.operators.joins import small_side
from staylens.operators.markers import EARTH_RADIUS
from staylens.session import checkpoint_root

# The world fits one cube of this width, with the earth's radius as unit; the smallest ones are 24 metres wide.
_WIDEST = 4.0
_FINEST = 20

# Cubes with more places and priced listings than this are cut in halves.
_CROWD = 600

# One task compares the places of about this many cubes.
_CUBES_A_TASK = 100

# Distances in one matrix: 16 MB.
_MATRIX = 2_000_000

# Six micrometres: more than rounding can move a place.
_SLACK = 1e-12

_KIND = ["room_type", "accommodates"]
_PLACE = [*_KIND, "latitude", "longitude"]
_AXES = ["x", "y", "z"]
_CUBE = [*_KIND, "level", "i", "j", "k"]


def _places(details: DataFrame, most: int) -> DataFrame:
    """Every place of each kind with the first ``most`` priced listings there, by id."""
    listings = details.groupBy(*_PLACE, "id").agg(F.min("price").alias("price"))
    order = Window.partitionBy(*_PLACE).orderBy(F.isnull("price"), "id")
    first = listings.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= most)
    latitude, longitude = F.radians("latitude"), F.radians("longitude")
    return first.groupBy(*_PLACE).agg(
        F.collect_list(F.when(F.col("price").isNotNull(), F.struct("id", "price"))).alias("members")).withColumns({
            "x": F.cos(latitude) * F.cos(longitude) + 1, "y": F.cos(latitude) * F.sin(longitude) + 1, "z": F.sin(latitude) + 1})


def _width(level: Column) -> Column:
    return F.lit(_WIDEST) / F.pow(F.lit(2.0), level)


def _in_cube(places: DataFrame) -> DataFrame:
    """Adds the position of the cube of size ``level`` that holds each place."""
    return places.withColumns({name: F.floor(F.col(axis) / _width(F.col("level"))) for name, axis in zip("ijk", _AXES)})


def _dealt(places: DataFrame, enough: int) -> DataFrame:
    """Adds each place's cube, and ``bound``: within it there are ``enough`` priced listings (null: unknown)."""
    in_all = _in_cube(places.select(*_PLACE, *_AXES, F.size("members").alias("n"), F.explode(
        F.sequence(F.lit(0), F.lit(_FINEST - 1))).alias("level")))
    crowded = (in_all.groupBy(*_CUBE).agg(F.sum("n").alias("priced"), F.count(F.lit(1)).alias("places"))
               .where(F.col("priced") + F.col("places") > _CROWD)
               .select(*_CUBE, (F.col("priced") >= enough).alias("enough")).checkpoint(eager=True))
    # Two places in one cube are at most its diagonal apart.
    levels = in_all.join(small_side(crowded), _CUBE).groupBy(*_PLACE).agg(
        (F.max("level") + 1).alias("level"), F.min(F.when(F.col("enough"), _width(F.col("level")) * 3 ** 0.5)).alias("bound"))
    return _in_cube(places.join(levels, _PLACE, "left").fillna(0, ["level"]))


def _with_reach(places: DataFrame, enough: int) -> DataFrame:
    """Adds ``reach``: no farther away than this are the ``enough`` nearest priced listings.

    ``alone`` marks places whose own cube holds fewer; their reach is that of a wider cube.
    """
    columns = [*_PLACE, *_AXES, "level", "i", "j", "k", "bound"]

    def measured(cube: pa.Table) -> pa.Table:
        at = np.column_stack([cube[axis].to_numpy() for axis in _AXES])
        priced = np.repeat(at, cube["n"].to_numpy(), axis=0)
        reach = np.full(len(at), np.inf)
        if len(priced) >= enough:
            step = max(1, _MATRIX // len(priced))
            for start in range(0, len(at), step):
                some = at[start:start + step]
                apart = sum(np.subtract.outer(some[:, axis], priced[:, axis]) ** 2 for axis in range(3))
                reach[start:start + step] = np.sqrt(np.partition(apart, enough - 1, axis=1)[:, enough - 1])
        return cube.select(columns).append_column("reach", pa.array(reach))

    counted = places.select(*columns, F.size("members").alias("n"))
    schema = counted.drop("n").withColumn("reach", F.lit(0.0)).schema
    found = counted.groupBy(*_CUBE).applyInArrow(measured, schema)
    # No two places on earth are more than two radiuses apart.
    return found.withColumns({"reach": F.least("reach", "bound", F.lit(2.0)) + _SLACK, "alone": F.col("reach") == np.inf}).drop("bound")


def _cubes(priced: DataFrame) -> DataFrame:
    """Every cube with priced listings: how many, and between which ends of each axis."""
    ends = [end(axis).alias(f"{name}_{axis}") for axis in _AXES for name, end in (("low", F.min), ("high", F.max))]
    return priced.groupBy(*_CUBE).agg(F.sum(F.size("members")).alias("priced"), *ends)


def _with_near_reach(places: DataFrame, cubes: DataFrame, enough: int) -> DataFrame:
    """Shortens the reach of places that are ``alone`` to the far end of the nearest cube with ``enough`` priced listings.

    A wider cube around such a place can hold a whole city, which the place would be compared with.
    """
    alone = places.where("alone")
    far = F.sqrt(sum((F.pow(F.greatest(F.col(axis) - F.col(f"low_{axis}"), F.col(f"high_{axis}") - F.col(axis)), 2)
                      for axis in _AXES), F.lit(0.0)))
    nearest = (_visits(alone, cubes).join(cubes.where(F.col("priced") >= enough), _CUBE)
               .groupBy(*_PLACE).agg((F.min(far) + _SLACK).alias("far")))
    shortened = alone.join(nearest, _PLACE, "left").withColumn("reach", F.least("reach", "far")).select(places.columns)
    return places.where(~F.col("alone")).union(shortened.checkpoint(eager=True))


def _visits(places: DataFrame, cubes: DataFrame) -> DataFrame:
    """Each place once for every one of ``cubes`` that its reach touches."""
    def end(axis: str, sign: int) -> Column:
        return F.floor((F.col(axis) + sign * F.col("reach")) / _width(F.col("level")))

    inside = F.lit(True)
    for axis in _AXES:
        inside = inside & (end(axis, -1) == end(axis, 1))
    # Cubes as wide as the reach on both sides cover it with two each way.  What
    # lies there is either cut into smaller cubes or part of a wider one.
    fitting = F.greatest(F.lit(0), F.least(F.lit(_FINEST), F.floor(1 - F.log2("reach")))).cast("int")
    looking = places.where(~inside).drop("level", "i", "j", "k").withColumn("fitting", fitting).withColumn(
        "level", F.explode(F.sequence(F.lit(0), F.col("fitting"))))
    for name, axis in zip("ijk", _AXES):
        looking = looking.withColumn(name, F.explode(F.sequence(end(axis, -1), end(axis, 1))))
    looking = looking.withColumn("wider", F.col("level") < F.col("fitting")).drop("fitting")
    cube = F.struct("level", "i", "j", "k").alias("cube")
    up = F.pow(F.lit(2.0), F.col("cube.level") - F.col("level"))
    around = cubes.select(*_KIND, cube, F.explode(F.sequence(F.lit(0), F.col("level"))).alias("level")).select(
        *_KIND, "cube", "level", *(F.floor(F.col(f"cube.{name}") / up).alias(name) for name in "ijk"), F.lit(False).alias("wider"))
    itself = cubes.select(*_KIND, cube, "level", "i", "j", "k", F.lit(True).alias("wider"))
    touched = looking.join(small_side(around.union(itself)), [*_CUBE, "wider"]).select(*_PLACE, *_AXES, "reach", "cube.*")
    away = F.lit(0.0)
    for name, axis in zip("ijk", _AXES):
        low = F.col(name) * _width(F.col("level"))
        away = away + F.pow(F.greatest(low - F.col(axis), F.col(axis) - low - _width(F.col("level")), F.lit(0.0)), 2)
    return places.where(inside).select(touched.columns).union(touched.where(away <= F.col("reach") * F.col("reach")))


def _haversine(latitude: Column, longitude: Column, other_latitude: Column, other_longitude: Column) -> Column:
    """A quarter of the squared straight distance between two places, with the earth's radius as unit."""
    def half_chord(a: Column, b: Column) -> Column:
        return F.pow(F.sin(F.radians(a - b) / 2), 2)
    return half_chord(latitude, other_latitude) + (
        F.cos(F.radians(latitude)) * F.cos(F.radians(other_latitude)) * half_chord(longitude, other_longitude))


def _nearest(places: DataFrame, most: int) -> DataFrame:
    """Each place with its ``most`` nearest priced listings, its own ones included."""
    dealt = _dealt(places, most).checkpoint(eager=True)
    priced = dealt.where(F.size("members") > 0)
    cubes = _cubes(priced).checkpoint(eager=True)
    reaching = _with_near_reach(_with_reach(dealt, most).checkpoint(eager=True), cubes, most)
    visits = _visits(reaching, cubes)
    found = priced.select(*_CUBE, *(F.col(name).alias(f"_{name}") for name in [*_PLACE[2:], *_AXES]), "members")
    apart = sum((F.pow(F.col(axis) - F.col(f"_{axis}"), 2) for axis in _AXES), F.lit(0.0))
    # A task ranks many more pairs than it reads places, so tasks are not sized by what they read.
    tasks = cubes.count() // _CUBES_A_TASK + 1
    pairs = visits.repartition(tasks, *_CUBE).join(found.repartition(tasks, *_CUBE), _CUBE)
    # Rounded to micrometres, so that equal distances are equal whatever their last digits.
    chord = _haversine(F.col("latitude"), F.col("longitude"), F.col("_latitude"), F.col("_longitude"))
    metres = F.round(2 * EARTH_RADIUS * F.asin(F.sqrt(F.least(chord, F.lit(1.0)))), 6)
    within = pairs.where(apart <= F.col("reach") * F.col("reach")).select(*_PLACE, metres.alias("metres"), "members")
    ranked = F.transform("members", lambda member: F.struct("metres", member["id"].alias("id"), member["price"].alias("price")))
    return within.groupBy(*_PLACE).agg(F.slice(F.array_sort(F.flatten(F.collect_list(ranked))), 1, most).alias("nearest"))


def _median(prices: Column) -> Column:
    ordered, n = F.array_sort(prices), F.size(prices)
    return F.when(n > 0, (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2)


def price_comparables(details: DataFrame, k: int = 10) -> DataFrame:
    """(id, price, comparables, median_price): the ``k`` nearest listings of the same kind and their median price.

    Comparable are other listings with the same room type and number of guests,
    both coordinates and a readable price.  ``comparables`` holds their ids,
    nearest on the ground first, ties to the smaller id.  Listings without a
    position, room type or number of guests have none, and their
    ``median_price`` is null.  Every row of ``details`` is returned; a repeated
    id at one place counts once, with its lowest price.
    """
    checkpoint_root(details.sparkSession)
    rows = details.select("id", parse_money("price").alias("price"), *_KIND, *(F.nanvl(name, F.lit(None)).alias(name) for name in _PLACE[2:]))
    # One more than asked for: a listing is the nearest one to itself.
    places = _places(rows.dropna(subset=_PLACE), k + 1).checkpoint(eager=True)
    others = F.slice(F.filter("nearest", lambda near: near["id"] != F.col("id")), 1, k)
    compared = rows.join(_nearest(places, k + 1), _PLACE, "left").withColumn("others", others)
    return compared.select("id", "price", F.coalesce("others.id", F.array().cast("array<bigint>")).alias("comparables"),
                           _median(F.col("others.price")).alias("median_price"))
