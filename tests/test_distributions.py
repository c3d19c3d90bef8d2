"""Histograms and the density curve agree with NumPy on the same values."""

from __future__ import annotations

import math

import numpy as np
import pytest

from staylens.operators import distributions as dist
from staylens.sources import tables


def test_histogram_counts_add_up_and_edges(spark, odd_dir):
    listings = tables.listings(spark, odd_dir)
    rows = sorted(dist.equal_width_histogram(listings, "number_of_reviews", 10).collect(), key=lambda r: r["bin"])
    values = [r["number_of_reviews"] for r in listings.collect()]
    assert sum(r["count"] for r in rows) == len(values)
    counts, edges = np.histogram(values, bins=10)
    assert [r["count"] for r in rows] == counts.tolist()
    assert [r["lo"] for r in rows] == pytest.approx(edges[:-1].tolist())


def test_zero_range_is_widened(spark):
    df = spark.createDataFrame([(5,), (5,), (5,)], "v bigint")
    rows = sorted(dist.equal_width_histogram(df, "v", 4, density=True).collect(), key=lambda r: r["bin"])
    assert rows[0]["lo"] == 4.5 and rows[-1]["hi"] == 5.5
    assert sum(r["count"] for r in rows) == 3
    assert sum(r["density"] * (r["hi"] - r["lo"]) for r in rows) == pytest.approx(1.0)


def test_density_histogram_integrates_to_one(spark, odd_dir):
    rows = dist.equal_width_histogram(dist.short_stays(tables.listings(spark, odd_dir)), "minimum_nights", 31,
                                      density=True).collect()
    assert len(rows) == 31
    assert sum(r["density"] * (r["hi"] - r["lo"]) for r in rows) == pytest.approx(1.0)


def test_auto_histogram_bin_rule(spark, odd_dir):
    listings = tables.listings(spark, odd_dir)
    values = np.array([r["minimum_nights"] for r in listings.collect()], dtype=float)
    q25, q75 = np.quantile(values, [0.25, 0.75])
    h = 2 * (q75 - q25) / len(values) ** (1 / 3)
    bins = math.ceil((values.max() - values.min()) / h) if h > 0 else math.floor(math.sqrt(len(values)))
    bins = min(max(bins, 1), 50)
    rows = dist.auto_histogram(listings, "minimum_nights").collect()
    assert len(rows) == bins
    assert sum(r["count"] for r in rows) == len(values)


def test_kernel_density_matches_numpy(spark, odd_dir):
    short = dist.short_stays(tables.listings(spark, odd_dir))
    x = np.array([r["minimum_nights"] for r in short.collect()], dtype=float)
    h = x.std(ddof=1) * len(x) ** (-0.2)
    grid = np.linspace(x.min() - 3 * h, x.max() + 3 * h, 100)
    want = np.exp(-0.5 * ((grid[:, None] - x[None, :]) / h) ** 2).sum(axis=1) / (len(x) * h * math.sqrt(2 * math.pi))
    rows = sorted(dist.kernel_density(short, "minimum_nights").collect(), key=lambda r: r["point"])
    assert [r["x"] for r in rows] == pytest.approx(grid.tolist())
    assert [r["density"] for r in rows] == pytest.approx(want.tolist(), rel=1e-9)


def test_kernel_density_undefined_for_constant_values(spark):
    df = spark.createDataFrame([(3,), (3,)], "v bigint")
    assert dist.kernel_density(df, "v").count() == 0


def test_box_stats_without_values(spark):
    df = spark.createDataFrame([(None,)], "v double")
    row = dist.box_stats(df, "v").first()
    assert row["q1"] is None and row["whisker_hi"] is None and row["n_outliers"] == 0
