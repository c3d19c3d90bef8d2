"""Comparable listings against a direct search over all listings."""

from __future__ import annotations

import math
import random
import re
import statistics

from staylens.operators import comparables
from staylens.operators.comparables import price_comparables

SCHEMA = "id bigint, price string, room_type string, accommodates bigint, latitude double, longitude double, level string"


def _metres(a, b) -> float:
    (la, lo), (lb, lp) = a, b
    h = (math.sin(math.radians(la - lb) / 2) ** 2
         + math.cos(math.radians(la)) * math.cos(math.radians(lb)) * math.sin(math.radians(lo - lp) / 2) ** 2)
    return round(2 * 6_371_000 * math.asin(min(1.0, math.sqrt(h))), 6)


def _expected(rows, k):
    priced = [(row, float(row[1].strip("$"))) for row in rows if row[1] not in (None, "N/A") and None not in row[2:6]]
    for row in rows:
        near = sorted((_metres(row[4:6], other[4:6]), other[0], price) for other, price in priced
                      if None not in row[2:6] and other[2:4] == row[2:4] and other[0] != row[0])[:k]
        yield row[0], ([other for _, other, _ in near], statistics.median(price for *_, price in near) if near else None)


def test_comparables_equal_a_direct_search(spark):
    draw = random.Random(5)
    # A crowded centre next to lone houses, the date line, a pole and one address with many listings.
    towns = [(35.6, 139.7, 0.0005), (35.6, 139.7, 0.2), (-17.0, 179.9999, 0.01), (-17.0, -179.9999, 0.01), (89.99, 30.0, 0.01), (0.0, 0.0, 0.0)]
    rows = []
    for i in range(900):
        latitude, longitude, spread = draw.choice(towns)
        rows.append((i * 3 - 700, draw.choice(["$5.00", "$7.50", "$0", "N/A", None, f"${i}"]), draw.choice(["home", "home", "room"]),
                     draw.choice([2, 2, 2, 4]), latitude + draw.gauss(0, 1) * spread, longitude + draw.gauss(0, 1) * spread, "x"))
    rows += [(5000 + i, f"${i}", "tent", 1, 10.0 * i, 0.0, None) for i in range(4)] + [(5010, "$1", "boat", 1, 1.0, 1.0, None)]
    rows += [(5020, "$1", None, 2, 35.6, 139.7, None), (5021, "$1", "home", 2, None, 139.7, None), (5022, "$1", "home", None, 35.6, 139.7, None)]
    for k in (3, 10):
        found = price_comparables(spark.createDataFrame(rows, SCHEMA).repartition(3), k).collect()
        assert len(found) == len(rows)
        assert {row["id"]: (row["comparables"], row["median_price"]) for row in found} == dict(_expected(rows, k))


def test_repeated_rows_stay_and_count_once(spark):
    rows = [(1, "$10", "home", 2, 1.0, 1.0, None), (1, "$10", "home", 2, 1.0, 1.0, None), (2, "$20", "home", 2, 1.0, 1.1, None)]
    found = price_comparables(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, found)) == [(1, 10.0, [2], 20.0), (1, 10.0, [2], 20.0), (2, 20.0, [1], 10.0)]
    assert price_comparables(spark.createDataFrame([], SCHEMA)).count() == 0


def test_places_look_into_few_cubes(spark):
    draw = random.Random(3)
    rows = [(i, "home", 2, 35 + draw.random(), 139 + draw.random(), float(i)) for i in range(4000)]
    details = spark.createDataFrame(rows, "id bigint, room_type string, accommodates bigint, latitude double, longitude double, price double")
    dealt = comparables._dealt(comparables._places(details, 11), 11).checkpoint()
    cubes = dealt.select(*comparables._CUBE).distinct()
    assert 4 < cubes.count() < 100
    visits = comparables._visits(comparables._with_reach(dealt, 11), cubes)
    assert len(rows) < visits.count() < 3 * len(rows)


def test_lone_places_are_compared_with_the_near_side_of_a_city_only(spark):
    draw = random.Random(4)
    rows = [(i, "home", 2, 35 + draw.random(), 139 + draw.random(), float(i)) for i in range(4000)]
    rows += [(5000, "home", 2, 37.0, 140.5, 1.0), (5001, "home", 2, -20.0, 30.0, 1.0), (5002, "home", 2, 34.5, 138.0, None)]
    details = spark.createDataFrame(rows, "id bigint, room_type string, accommodates bigint, latitude double, longitude double, price double")
    dealt = comparables._dealt(comparables._places(details, 11), 11).checkpoint()
    cubes = comparables._cubes(dealt.where("size(members) > 0")).checkpoint()
    reaching = comparables._with_near_reach(comparables._with_reach(dealt, 11).checkpoint(), cubes, 11).collect()
    assert len(reaching) == len(rows)
    lone = [place for place in reaching if place["alone"]]
    assert {(37.0, 140.5), (-20.0, 30.0), (34.5, 138.0)} <= {(place["latitude"], place["longitude"]) for place in lone}
    for place in lone:
        within = sum(math.dist([place[axis] for axis in "xyz"], [other[axis] for axis in "xyz"]) <= place["reach"] for other in reaching)
        assert 11 <= within < 1000


def test_comparison_tasks_grow_with_the_cubes(spark, monkeypatch):
    draw = random.Random(3)
    rows = [(i, "home", 2, 35 + draw.random(), 139 + draw.random(), float(i)) for i in range(4000)]
    details = spark.createDataFrame(rows, "id bigint, room_type string, accommodates bigint, latitude double, longitude double, price double")
    places = comparables._places(details, 11).checkpoint()
    cubes = comparables._dealt(places, 11).select(*comparables._CUBE).distinct().count()
    for a_task in (1, 3):
        monkeypatch.setattr(comparables, "_CUBES_A_TASK", a_task)
        plan = comparables._nearest(places, 11)._jdf.queryExecution().optimizedPlan().toString()
        assert re.findall(r"RepartitionByExpression \[.*\], (\d+)", plan) == [str(cubes // a_task + 1)] * 2
