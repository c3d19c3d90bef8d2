"""Markers, forecasts, price history and new districts against direct computations on small tables."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from staylens.operators import demand, markers, next_districts, price_history, prices

WORLD = "id bigint, name string, number_of_reviews bigint, latitude double, longitude double"


def _metres(a, b) -> float:
    (la, lo), (lb, lp) = (map(math.radians, place) for place in (a, b))
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lp - lo) / 2) ** 2
    return 2 * markers.EARTH_RADIUS * math.asin(min(1.0, math.sqrt(h)))


def test_markers_equal_one_listing_after_another(spark):
    draw = random.Random(1)
    towns = [(35.6, 139.7), (0.0, 0.0), (-17.0, 179.999), (-17.0, -179.999), (89.98, 30.0)]
    rows = []
    for i in range(1000):
        latitude, longitude = draw.choice(towns)
        rows.append((i * 3 - 500, draw.choice([None, f"stay {i}"]), draw.randrange(30), latitude + draw.gauss(0, 0.01), longitude + draw.gauss(0, 0.02)))
    rows += [(5000 + i, "copy", 7, 35.6, 139.7) for i in range(40)] + [(6000, "nowhere", 99, None, 1.0), (6001, "nowhere", 99, 1.0, None)]
    radii = {10: 3000.0, 12: 700.0}
    expected = set()
    ranked = sorted((row for row in rows if None not in row[3:]), key=lambda row: (-row[2], row[0]))
    for zoom, radius in radii.items():
        chosen, members = [], {}
        for row in ranked:
            if all(_metres(row[3:], other[3:]) > radius for other in chosen):
                chosen.append(row)
        for row in ranked:
            nearest = min(range(len(chosen)), key=lambda i: (_metres(row[3:], chosen[i][3:]), i))
            members.setdefault(nearest, []).append(row[3:])
        expected |= {(zoom, chosen[i][0], chosen[i][1], len(own), *(round(float(x), 6) for x in np.mean(own, axis=0))) for i, own in members.items()}
    found = markers.map_markers(spark.createDataFrame(rows, WORLD).repartition(3), radii).collect()
    assert {(*row[:4], round(row["latitude"], 6), round(row["longitude"], 6)) for row in found} == expected
    assert len(found) == len(expected)
    assert markers.map_markers(spark.createDataFrame([], WORLD), radii).count() == 0


def test_forecast_follows_season_and_growth(spark):
    # Twice as many reviews in every second month, half as many again each year, and no look ahead.
    visits = []
    for month in range(60):
        for district, size in (("a", 8), ("b", 2)):
            n = round(size * (2 if month % 2 else 1) * 1.5 ** (month // 12))
            visits += [(district, f"{2015 + month // 12}-{month % 12 + 1:02d}-05")] * n
    visits += [("a", "2019-02-30"), ("a", None), ("a", "soon")]
    frame = spark.createDataFrame(visits, "neighbourhood string, date string")
    districts = spark.createDataFrame([("a",), ("b",), ("quiet",)], "neighbourhood string")
    rows = demand.forecast_demand(frame, districts, ("2019-01", "2020-01"))
    found = {(r["neighbourhood"], r["month"]): r for r in rows.collect()}
    assert len(found) == 3 * 24 and {r["forecast"] for key, r in found.items() if key[0] == "quiet"} == {0.0}
    for (district, month), row in found.items():
        if district == "a":
            assert row["forecast"] == pytest.approx(8 * (1 if int(month[5:]) % 2 else 2) * 1.5 ** (int(month[:4]) - 2015), rel=0.06)
            assert (row["reviews"] is None) == (month >= "2020-01")
    error, last_year = demand.forecast_errors(rows)
    assert error < last_year / 3
    before = demand.forecast_demand(frame.where("date < '2019-01-01'"), districts, ("2019-01", "2020-01"))
    assert {r["forecast"] for r in before.where("month < '2020'").collect()} == {r["forecast"] for key, r in found.items() if key[1] < "2020"}
    assert demand.forecast_demand(frame.where("false"), districts, ("2019-01",)).agg(F.sum("forecast")).first()[0] == 0


def test_price_history_ends_and_starts_versions(spark):
    days = [dt.date(2020, 1, day) for day in (1, 2, 3, 4)]
    scrapes = [{1: 10, 2: 20, 3: 30}, {1: 10, 2: 25}, {1: 10, 2: 20, 3: 30}, {1: 11, 3: 30, 4: None}]
    history = price_history.empty_history(spark)
    for day, scrape in zip(days, scrapes):
        frame = spark.createDataFrame(list(scrape.items()), "id bigint, price bigint")
        for _ in range(2):
            history = price_history.merge_scrape(history, frame, day)
            rows = sorted(map(tuple, history.collect()), key=str)
            history = spark.createDataFrame(rows, history.schema)
    assert rows == sorted([
        (1, 10, days[0], days[3]), (1, 11, days[3], None), (2, 20, days[0], days[1]), (2, 25, days[1], days[2]),
        (2, 20, days[2], days[3]), (3, 30, days[0], days[1]), (3, 30, days[2], None), (4, None, days[3], None)], key=str)
    with pytest.raises(ValueError):
        price_history.merge_scrape(history, frame, days[0])


def test_new_districts_follow_what_guests_share(spark):
    draw, visits = random.Random(2), []
    day = dt.date(2018, 1, 1)
    for guest in range(900):
        # Guests of "sea" go on to "island", others to the popular "centre".
        first, then = ("sea", "island") if guest % 3 == 0 else (draw.choice(["hill", "park"]), "centre")
        visits += [(guest, first, day + dt.timedelta(guest % 300)), (guest, then, day + dt.timedelta(guest % 300 + 60))]
    visits += [(2000, "sea", day), (2001, "hill", day), (2001, "hill", day)]
    frame = spark.createDataFrame(visits, "reviewer_id bigint, neighbourhood string, day date")
    model = next_districts.fit(frame, k=1)
    assert model.first()["strength"] > 0
    future = spark.createDataFrame([(2000, "island"), (2000, "sea"), (2001, "park")], "reviewer_id bigint, neighbourhood string")
    rows = {r["reviewer_id"]: r for r in next_districts.backtest_new(model, frame, future, k=1).collect()}
    assert len(rows) == 902
    assert tuple(rows[2000])[1:] == (["island"], ["island"], 1, 0)
    assert tuple(rows[2001])[1:] == (["centre"], ["park"], 0, 0)
    everything = next_districts.backtest_new(model, frame, future, k=9).where("reviewer_id = 2000").first()
    assert sorted(everything["recommended"]) == ["centre", "hill", "island", "park"]


def test_price_trend_is_a_local_line(spark):
    rows = [("home", nights, 100 + 10 * nights) for nights in range(1, 40) for _ in range(nights % 3 + 1)] + [("room", 3, 70), ("room", 3, 90)]
    found = {(r["room_type"], r["minimum_nights"]): r["price_trend"] for r in prices.price_by_nights_trend(
        spark.createDataFrame(rows, "room_type string, minimum_nights bigint, price bigint")).collect()}
    assert all(found["home", nights] == pytest.approx(100 + 10 * nights) for nights in range(1, 31))
    assert found["room", 5] == pytest.approx(80)
