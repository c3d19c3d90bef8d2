"""A hand-sized rental case whose every result is known.

All rows are made up for the test: three districts, four listings and ten
reviews in the layout of the raw exports, with a quoted multi-line comment,
a reviewer renamed, a non-numeric reviewer id, missing ids and names, an
unknown listing and an unknown district.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.operators import distributions, interactions, market, profile, rankings, words
from staylens.sources import csv, rental_csv
from staylens.sources.tables import LISTINGS, REVIEWS

NEIGHBOURHOODS_CSV = """neighbourhood_group,neighbourhood
,Fern Ku
,Gorse Machi
,Hazel Ku
"""

LISTINGS_CSV = """id,name,host_id,host_name,neighbourhood_group,neighbourhood,latitude,longitude,room_type,price,minimum_nights,number_of_reviews,last_review,reviews_per_month,calculated_host_listings_count,availability_365
5001,Garden loft,71,"Ruiz, Pia",,Hazel Ku,35.101,139.201,Hotel room,9500,3,12,2018-11-20,0.75,1,120
5002,Garden studio,72,Tove,,Fern Ku,35.202,139.302,Private room,5200,45,1,2019-01-15,0.05,2,300
5003,Old mill,72,Tove,,Fern Ku,35.203,139.303,Private room,7000,7,0,,,2,14
5004,,73,Ines,,Elsewhere,,,Entire home/apt,31000,1,3,2020-02-02,0.4,1,365
"""

DETAILS_CSV = """id,price,host_since
5001,"$9,500.00",2016-05-04
5002,"$5,200.00",2016-09-30
5003,"$7,000.00",2017-03-12
5004,"$31,000.00",
"""

REVIEWS_CSV = """listing_id,id,date,reviewer_id,reviewer_name,comments
5003,31,2016-07-01,900,Omar,Calm street
5001,32,2016-08-09,901,"Lee, Jun","First line
second line, and a comma"
5001,33,2017-02-14,900,Omar,"They call it ""the nest"" here"
5002,34,2017-04-01,,Uma,reviewer id left out
5002,35,2017-06-18,902,,reviewer name left out
5001,36,2017-07-07,9x3,Ravi,reviewer id is no number
5003,37,2018-01-02,900,Omar B,
7777,38,2018-03-03,904,Sol,listing not in the file
5002,39,2018-05-05,901,"Lee, Jun",8
5004,40,2018-06-06,904,Sol,district not in the list
"""

DETAILS = T.StructType([T.StructField("id", T.LongType()), T.StructField("price", T.StringType()),
                        T.StructField("host_since", T.StringType())])


@pytest.fixture(scope="module")
def files(tmp_path_factory):
    root = tmp_path_factory.mktemp("hand")
    paths = {}
    for name, text in (("neighbourhoods", NEIGHBOURHOODS_CSV), ("listings", LISTINGS_CSV),
                       ("details", DETAILS_CSV), ("reviews", REVIEWS_CSV)):
        paths[name] = os.path.join(root, f"{name}.csv")
        with open(paths[name], "w", encoding="utf-8") as f:
            f.write(text)
    return paths


@pytest.fixture(scope="module")
def frames(spark, files):
    keys = rental_csv.load_neighbourhoods(spark, files["neighbourhoods"])
    listings = rental_csv.load_listings(spark, files["listings"])
    reviews = rental_csv.load_reviews(spark, files["reviews"])
    joined = interactions.listing_review_join(interactions.listing_neighbourhood_join(listings, keys), reviews)
    return keys, listings, reviews, joined


def test_scans(spark, files):
    everything = csv.read_records(spark, files["reviews"], REVIEWS)
    assert everything.count() == 10
    assert rental_csv.read_reviews(spark, files["reviews"]).count() == 9
    assert sorted(r["listing_id"] for r in rental_csv.load_reviews(spark, files["reviews"]).collect()) == \
        [5001, 5001, 5002, 5003, 5003, 5004, 7777]


def test_keys_and_joins(frames):
    keys, listings, reviews, joined = frames
    assert sorted((r["neighbourhood"], r["neighbourhood_id"]) for r in keys.collect()) == \
        [("Fern Ku", 0), ("Gorse Machi", 1), ("Hazel Ku", 2)]
    assert joined.select("listing_id").distinct().count() == 3
    assert joined.count() == 5


def test_visit_counts_and_ratings(frames):
    _, _, _, joined = frames
    visits = sorted(tuple(r) for r in interactions.reviewer_visit_counts(joined).collect())
    assert visits == [(900, "Omar", 0, "Fern Ku", 1), (900, "Omar", 2, "Hazel Ku", 1),
                      (900, "Omar B", 0, "Fern Ku", 1), (901, "Lee, Jun", 0, "Fern Ku", 1),
                      (901, "Lee, Jun", 2, "Hazel Ku", 1)]
    ratings = sorted(tuple(r) for r in interactions.neighbourhood_ratings(joined).collect())
    assert ratings == [(900, 0, 2.0), (900, 2, 1.0), (901, 0, 1.0), (901, 2, 1.0)]


def test_reviewer_names(frames):
    names = dict(tuple(r) for r in interactions.reviewer_names(frames[2]).collect())
    assert names == {900: "Omar B", 901: "Lee, Jun", 904: "Sol"}


def test_market(spark, files):
    details = csv.read_records(spark, files["details"], DETAILS)
    assert [r["price"] for r in market.clean_listing_prices(details).orderBy("id").collect()] == \
        [9500.0, 5200.0, 7000.0, 31000.0]
    supply = [tuple(r) for r in market.cumulative_listings(market.new_listings_by_year(details)).orderBy("year").collect()]
    assert supply == [(2016, 2, 2), (2017, 1, 3)]
    all_reviews = rental_csv.read_reviews(spark, files["reviews"])
    raw = csv.read_records(spark, files["reviews"], T.StructType(
        [T.StructField(c, T.StringType()) for c in ("listing_id", "id", "date", "reviewer_id", "reviewer_name",
                                                    "comments")]))
    demand = [tuple(r) for r in market.bookings_by_year(raw).orderBy("year").collect()]
    assert demand == [(2016, 2, 4), (2017, 4, 8), (2018, 4, 8)]
    occupancy = {r["year"]: r["occupancy_rate"] for r in market.yearly_market_occupancy(details, raw).collect()}
    assert occupancy.keys() == {2016, 2017}
    assert occupancy[2016] == pytest.approx(1.095890, abs=1e-6)
    assert occupancy[2017] == pytest.approx(1.461187, abs=1e-6)
    assert all_reviews.count() == 9


def test_listing_analysis(spark, files):
    listings = csv.read_records(spark, files["listings"], LISTINGS)
    shares = {r["room_type"]: r["percent"] for r in rankings.room_type_share(listings).collect()}
    assert shares == {"Private room": 50.0, "Entire home/apt": 25.0, "Hotel room": 25.0}
    means = {r["neighbourhood"]: r["price"] for r in rankings.mean_price_by_neighbourhood(listings).collect()}
    assert means == {"Fern Ku": 6100.0, "Hazel Ku": 9500.0, "Elsewhere": 31000.0}
    assert sorted(r["id"] for r in distributions.short_stays(listings).collect()) == [5001, 5003, 5004]
    overview = profile.table_overview(listings).first()
    assert (overview["n_rows"], overview["n_columns"], overview["missing_cells"]) == (4, 16, 9)
    assert [tuple(r) for r in profile.columns_with_missing(listings).collect()] == [("neighbourhood_group", 1.0)]
    top = {r["word"]: r["count"] for r in words.top_words(words.name_tokens(listings), 25).collect()}
    assert top == {"garden": 2, "loft": 1, "studio": 1, "old": 1, "mill": 1}
    assert listings.where(F.col("host_name") == "Ruiz, Pia").count() == 1
