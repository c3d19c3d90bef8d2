"""File formats: CSV records, typed CSV, JSON Lines to SQL, GeoJSON boundaries."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from staylens.operators.geo import boundaries, read_geojson_features
from staylens.plans import ingest
from staylens.sources import csv, tables

# Made-up reviews with the awkward shapes of real exports: commas, doubled
# quotes, LF and CRLF line breaks, null against empty text, blank names.
ODD_REVIEWS = [
    (10, 1, "2018-03-01", 100, "Ana", "Great stay"),
    (10, 2, "2019-04-02", 100, "Ana", "Line one\nline two, with a comma"),
    (11, 3, "2019-05-03", 101, "美咲", 'Said "hi" twice'),
    (12, 4, "2019-06-04", None, "Bo", "no reviewer id"),
    (12, 5, "2020-01-05", 102, None, "no reviewer name"),
    (11, 7, "2020-03-07", 100, "Anna", ""),
    (11, 8, "2020-03-08", 103, " ", None),
    (99, 9, None, 104, "Dee", "crlf\r\nbreak"),
    (99, 9, None, 104, "Dee", "crlf\r\nbreak"),
]


@pytest.fixture
def odd_reviews(spark):
    return spark.createDataFrame(ODD_REVIEWS, tables.REVIEWS)


def test_csv_round_trip_keeps_every_record(spark, odd_reviews, scratch_dir):
    path = os.path.join(scratch_dir, "reviews.csv")
    csv.write_records(odd_reviews, path)
    back = csv.read_records(spark, path, tables.REVIEWS)
    assert sorted(back.collect(), key=str) == sorted(odd_reviews.collect(), key=str)
    assert back.count() == back.select("id").count() == back.select("comments").count() == len(ODD_REVIEWS)


def test_ingest_writes_typed_parquet(spark, odd_reviews, scratch_dir):
    path = os.path.join(scratch_dir, "in.csv")
    csv.write_records(odd_reviews, path)
    out = ingest.ingest_reviews_csv(spark, path, os.path.join(scratch_dir, "out.parquet"))
    assert out.schema == tables.REVIEWS
    assert sorted(out.collect(), key=str) == sorted(odd_reviews.collect(), key=str)


def test_typed_read_drops_malformed_rows_stably(spark, scratch_dir):
    path = os.path.join(scratch_dir, "raw.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write('listing_id,id,date,reviewer_id,reviewer_name,comments\n'
                '10,1,2018-03-01,100,Ana,fine\n'
                '12,6,2020-02-06,abc,Cy,"bad reviewer id, text"\n'
                '13,7,2020-02-07,,Bo,"two\nlines"\n')
    typed, bad = csv.read_typed(spark, path, tables.REVIEWS)
    assert typed.count() == typed.select("id").count() == len(typed.collect()) == 2
    assert [r["reason"] for r in bad.collect()] == ["unreadable reviewer_id"]


def test_validated_load_quarantines_incomplete_rows(spark, odd_reviews, scratch_dir):
    quarantine = os.path.join(scratch_dir, "quarantine")
    clean = ingest.load_validated_reviews(odd_reviews, quarantine)
    assert clean.columns == ["listing_id", "date", "reviewer_id", "reviewer_name"]
    assert clean.count() == len(clean.collect()) == clean.select("listing_id").count() == 7
    rejected = spark.read.parquet(quarantine).collect()
    assert sorted(r["reason"] for r in rejected) == ["missing reviewer_id", "missing reviewer_name"]


def test_people_job_selects_teenagers_by_sql(spark, scratch_dir):
    json_path = os.path.join(scratch_dir, "people.json")
    # Made-up people: absent ages and names, edge ages 12/13/19, a repeat.
    with open(json_path, "w", encoding="utf-8") as f:
        for row in ({"name": "Petra"}, {"name": "Osei", "age": 41}, {"name": "Yuna", "age": 19},
                    {"age": 13}, {"name": " Teen ", "age": 15}, {"name": "Kid", "age": 12},
                    {"name": "Yuna", "age": 19}):
            f.write(json.dumps(row) + "\n")
    parquet = os.path.join(scratch_dir, "people.parquet")
    got = [r["value"] for r in ingest.people_teen_names(spark, json_path, parquet).collect()]
    assert sorted(got) == sorted(["Name: Yuna", "Name: null", "Name:  Teen ", "Name: Yuna"])
    with pytest.raises(Exception):
        ingest.people_teen_names(spark, json_path, parquet)


def test_geojson_features_become_typed_polygons(spark, scratch_dir):
    # Made-up districts: a Polygon with a hole and a two-part MultiPolygon.
    poly = {"type": "Polygon", "coordinates": [[[0, 0], [1, 0], [1, 1], [0, 0]],
                                               [[0.2, 0.2], [0.3, 0.2], [0.2, 0.3], [0.2, 0.2]]]}
    multi = {"type": "MultiPolygon", "coordinates": [[[[2, 2], [3, 2], [3, 3], [2, 2]]],
                                                     [[[-1.5, -1], [-1, -1], [-1, -0.5], [-1.5, -1]]]]}
    doc = {"type": "FeatureCollection", "features": [
        {"type": "Feature", "properties": {"neighbourhood": "Alder Ku", "neighbourhood_group": None},
         "geometry": poly},
        {"type": "Feature", "properties": {"neighbourhood": "Birch Shi", "neighbourhood_group": None},
         "geometry": multi}]}
    path = os.path.join(scratch_dir, "districts.geojson")
    with open(path, "w", encoding="utf-8") as f:
        json.dump(doc, f, indent=2)
    got = {r["neighbourhood"]: r for r in boundaries(read_geojson_features(spark, path)).collect()}
    assert got["Alder Ku"]["geometry_type"] == "Polygon"
    assert got["Alder Ku"]["polygons"] == [[[[float(x) for x in p] for p in ring] for ring in poly["coordinates"]]]
    assert got["Alder Ku"]["n_points"] == 8
    assert got["Birch Shi"]["n_points"] == 8
    assert got["Birch Shi"]["polygons"][1][0][0] == [-1.5, -1.0]


def test_boundaries_match_python_json(spark, odd_dir):
    shapes = tables.neighbourhood_shapes(spark, odd_dir)
    raw = {r["neighbourhood"]: json.loads(r["geometry"]) for r in shapes.collect()}
    for r in boundaries(shapes).collect():
        g = raw[r["neighbourhood"]]
        polys = [g["coordinates"]] if g["type"] == "Polygon" else g["coordinates"]
        assert r["polygons"] == polys
        assert r["n_points"] == sum(len(ring) for p in polys for ring in p)
    assert boundaries(shapes).where(F.col("polygons").isNull()).count() == 0


def test_inferred_csv_types(spark, scratch_dir):
    path = os.path.join(scratch_dir, "summary.csv")
    # Made-up rows: whole and decimal numbers, dates, quotes, commas and a line break.
    with open(path, "w", encoding="utf-8") as f:
        f.write('id,price,name,rate,since,code\n7,4000,"Said ""hi"", ok",0.5,2019-01-02,"12\n"\n'
                '8,99999999999,"two\nlines",,2019-01-03,13\n9,,"",3,,\n')
    df = csv.read_inferred(spark, path)
    assert dict(df.dtypes) == {"id": "bigint", "price": "bigint", "name": "string", "rate": "double", "since": "string",
                               "code": "string"}
    assert [tuple(r) for r in df.orderBy("id").collect()] == [
        (7, 4000, 'Said "hi", ok', 0.5, "2019-01-02", "12\n"), (8, 99999999999, "two\nlines", None, "2019-01-03", "13"),
        (9, None, "", 3.0, None, None)]
