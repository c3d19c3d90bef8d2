"""Boundary match, price estimates, recommendation backtest and the CSV quarantine."""

from __future__ import annotations

import glob
import json
import os
from fractions import Fraction

from pyspark.sql import functions as F

from staylens.operators import geo, prices
from staylens.plans import ingest, recommender
from staylens.session import checkpoint_root
from staylens.sources import csv, tables


def _inside(rings, x, y) -> bool:
    """Even-odd rule in exact fractions; a point on a ring is inside."""
    odd = False
    for ring in rings:
        points = [tuple(Fraction(str(v)) for v in point) for point in ring]
        for (x1, y1), (x2, y2) in zip(points, points[1:]):
            if ((x2 - x1) * (y - y1) == (y2 - y1) * (x - x1) and min(x1, x2) <= x <= max(x1, x2)
                    and min(y1, y2) <= y <= max(y1, y2)):
                return True
            if (y1 > y) != (y2 > y) and x < x1 + (y - y1) * (x2 - x1) / (y2 - y1):
                odd = not odd
    return odd


def test_boundary_match_equals_brute_force(spark, odd_dir):
    shapes = [(row["neighbourhood"], json.loads(row["geometry"]))
              for row in tables.neighbourhood_shapes(spark, odd_dir).collect()]
    polygons = [(name, polygon) for name, shape in shapes
                for polygon in ([shape["coordinates"]] if shape["type"] == "Polygon" else shape["coordinates"])]
    positions = tables.listing_positions(spark, odd_dir)
    got = sorted(map(str, geo.boundary_match(positions, tables.neighbourhood_shapes(spark, odd_dir)).collect()))
    want = []
    for row in positions.collect():
        located = agrees = None
        if row["latitude"] is not None and row["longitude"] is not None:
            x, y = Fraction(str(row["longitude"])), Fraction(str(row["latitude"]))
            located = sorted({name for name, polygon in polygons if _inside(polygon, x, y)})
            agrees = None if row["neighbourhood"] is None else row["neighbourhood"] in located
        want.append(f"Row(id={row['id']}, stated={row['neighbourhood']!r}, located={located}, agrees={agrees})")
    assert got == sorted(want)


def test_points_on_rings_and_in_holes(spark):
    # Made-up districts: a square with a square hole, and two touching triangles.
    holed = {"type": "Polygon", "coordinates": [[[0, 0], [0.3, 0], [0.3, 0.3], [0, 0.3], [0, 0]],
                                                [[0.1, 0.1], [0.1, 0.2], [0.2, 0.2], [0.2, 0.1], [0.1, 0.1]]]}
    triangles = {"type": "MultiPolygon", "coordinates": [[[[0, 0], [0.3, 0.3], [0, 0.3], [0, 0]]],
                                                         [[[0.5, 0], [0.6, 0], [0.6, 0.1], [0.5, 0]]]]}
    shapes = spark.createDataFrame([("B", None, json.dumps(holed)), ("A", None, json.dumps(triangles))], tables.NEIGHBOURHOOD_SHAPES)
    points = {1: (0.0, 0.0), 2: (0.15, 0.15), 3: (0.1, 0.15), 4: (0.25, 0.05), 5: (0.55, 0.05), 6: (0.7, 0.1), 7: (None, 0.1)}
    rows = spark.createDataFrame([(i, "A" if i != 6 else None, y, x) for i, (x, y) in points.items()], tables.LISTING_POSITIONS)
    got = {row["id"]: (row["located"], row["agrees"]) for row in geo.boundary_match(rows, shapes).collect()}
    assert got == {1: (["A", "B"], True), 2: (["A"], True), 3: (["A", "B"], True), 4: (["B"], False), 5: (["A"], True),
                   6: ([], None), 7: (None, None)}


def test_held_out_prices_change_no_estimate(spark, small_dir):
    details = tables.listing_details(spark, small_dir)
    first = prices.predict_prices(details).cache()
    held = [row["id"] for row in first.where("held_out").collect()]
    assert abs(len(held) - 0.2 * first.where("price is not null").count()) < 4 * (0.16 * first.count()) ** 0.5
    other = details.withColumn("price", F.when(F.col("id").isin(held), F.lit("$77.00")).otherwise(F.col("price")))
    changed = prices.predict_prices(other)
    off = first.select("id", F.col("predicted_price").alias("a")).join(changed, "id").agg(
        F.max(F.abs(F.col("a") - F.col("predicted_price"))), F.count(F.lit(1))).first()
    assert off[0] < 1e-6 and off[1] == details.count()
    assert first.where("predicted_price is null or isnan(predicted_price)").isEmpty()
    assert prices.held_out_error(first).first()["n"] == len(held)


def test_prices_without_anything_to_learn(spark, small_dir):
    details = tables.listing_details(spark, small_dir).limit(20)
    unread = prices.predict_prices(details.withColumn("price", F.lit("N/A"))).collect()
    assert len(unread) == 20 and {(row["price"], row["held_out"], row["predicted_price"]) for row in unread} == {(None, False, 0.0)}


def test_backtest_counts_later_visits(spark, odd_dir):
    rows = recommender.recommendation_backtest(spark, odd_dir).collect()
    joined = (tables.reviews(spark, odd_dir).where("reviewer_id is not null and reviewer_name is not null")
              .join(tables.listings(spark, odd_dir).select(F.col("id").alias("listing_id"), "neighbourhood"), "listing_id")
              .join(tables.neighbourhoods(spark, odd_dir).select("neighbourhood").distinct(), "neighbourhood")
              .select("reviewer_id", "neighbourhood", F.expr("try_to_date(date, 'yyyy-MM-dd')").cast("string").alias("day"))
              .where("day is not null").collect())
    past, future, popular = set(), {}, {}
    for guest, district, day in joined:
        if day < "2019-01-01":
            past.add(guest)
            popular[district] = popular.get(district, 0) + 1
        else:
            future.setdefault(guest, set()).add(district)
    five = set(sorted(popular, key=lambda name: (-popular[name], name))[:5])
    assert sorted(row["reviewer_id"] for row in rows) == sorted(past & future.keys())
    for row in rows:
        visited = future[row["reviewer_id"]]
        assert row["visited"] == sorted(visited) and row["popular_hits"] == len(five & visited)
        assert len(set(row["recommended"])) == len(row["recommended"]) == min(5, len(popular))
        assert row["hits"] == len(visited & set(row["recommended"])) and set(row["recommended"]) <= popular.keys()


def test_malformed_records_go_to_the_quarantine(spark, scratch_dir):
    # Made-up reviews: quoted commas, quotes and line breaks are fine; other records are damaged on purpose.
    good = ['1,10,2018-01-01,5,Ana,"Calm, ""very"" calm\nindeed"', "1,11,no date,5,Ana,", "2,12,,,,fine"]
    bad = {"n/a,13,2018-01-01,5,Ana,\"two\nlines\"": "unreadable value", "2,14,2018-01-01,5,Ana": "wrong number of fields",
           "2,15,2018-01-01,5,Ana,x,y": "wrong number of fields", "2,99999999999999999999,,5,Ana,x": "unreadable value"}
    path = os.path.join(scratch_dir, "reviews.csv")
    with open(path, "w", encoding="utf-8") as file:
        file.write("\n".join([",".join(tables.REVIEWS.names), *good, *bad]) + "\n")
    clean, quarantine = os.path.join(scratch_dir, "clean"), os.path.join(scratch_dir, "quarantine")
    rows = ingest.load_well_formed_reviews(spark, path, clean, quarantine)
    assert sorted(map(tuple, rows.collect())) == [
        (1, 10, "2018-01-01", 5, "Ana", 'Calm, "very" calm\nindeed'), (1, 11, "no date", 5, "Ana", None), (2, 12, None, None, None, "fine")]
    assert rows.select("id").count() == 3
    assert {row["record"]: row["reason"] for row in spark.read.parquet(quarantine).collect()} == bad


def test_records_are_parsed_once_and_no_copy_stays(spark, scratch_dir):
    # Made-up reviews, one of them damaged on purpose.
    path = os.path.join(scratch_dir, "reviews.csv")
    with open(path, "w", encoding="utf-8") as file:
        file.write("\n".join([",".join(tables.REVIEWS.names), "1,10,2018-01-01,5,Ana,fine", "n/a,11,2018-01-01,5,Ana,fine"]) + "\n")
    copies = os.path.join(checkpoint_root(spark), "*", "rdd-*")
    stored, cached = set(glob.glob(copies)), set(spark.sparkContext._jsc.getPersistentRDDs())
    with csv.read_well_formed(spark, path, tables.REVIEWS) as (typed, malformed):
        assert [row["id"] for row in typed.collect()] == [10]
        with open(path, "w", encoding="utf-8") as file:
            file.write("another file\n")
        assert [row["record"] for row in malformed.collect()] == ["n/a,11,2018-01-01,5,Ana,fine"]
    assert set(glob.glob(copies)) <= stored
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached
