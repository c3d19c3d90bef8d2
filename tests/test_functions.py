"""Edge cases of the cleaning and tokenizing expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from staylens.functions import parse_iso_date, parse_money, whitespace_tokens, word_runs
from staylens.functions.labels import prefix_labels


def test_money_text(spark):
    # Made-up price texts, including unreadable ones.
    cases = {"$12,000.00": 12000.0, "N/A": None, "": None, "free": None, "¥300": None, "$1.200,00": 1.2,
             "  $45.50 ": 45.5, "-7": -7.0, None: None, "$": None, "1e3": None}
    df = spark.createDataFrame([(k,) for k in cases], "p string")
    got = {r["p"]: r["v"] for r in df.select("p", parse_money("p").alias("v")).collect()}
    assert got == cases


def test_strict_dates(spark):
    cases = {"2020-01-05": dt.date(2020, 1, 5), "2016-02-30": None, "2015/07/04": None, "n/a": None,
             "": None, "04-11-2017": None, "2020-1-5": None, " 2020-01-05": None, "2020-01-05\n": None,
             "2016-02-29": dt.date(2016, 2, 29), None: None}
    df = spark.createDataFrame([(k,) for k in cases], "d string")
    got = {r["d"]: r["v"] for r in df.select("d", parse_iso_date("d").alias("v")).collect()}
    assert got == cases


def test_tokens_split_on_unicode_space(spark):
    # Made-up titles with ideographic, no-break, doubled and edge spaces.
    df = spark.createDataFrame([("  Cozy　ROOM near  station!  ",), ("新築 APT",), ("",)], "t string")
    got = [r["w"] for r in df.select(whitespace_tokens("t").alias("w")).collect()]
    assert got == [["cozy", "room", "near", "station!"], ["新築", "apt"], []]
    runs = [r["w"] for r in df.select(word_runs("t").alias("w")).collect()]
    assert runs == [["cozy", "room", "near", "station"], ["新築", "apt"], []]


def test_prefix_labels(spark):
    df = spark.createDataFrame([("Justin",), (None,), (" x ",)], "n string")
    assert [r["v"] for r in df.select(prefix_labels(F.col("n")).alias("v")).collect()] == \
        ["Name: Justin", "Name: null", "Name:  x "]
