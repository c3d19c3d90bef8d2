"""Plan shape: no Python in SQL-expressible jobs, pruned scans, checked broadcasts."""

from __future__ import annotations

import pytest

from staylens.operators.joins import fits_broadcast, small_side
from staylens.plans import interactions, market, quality, rankings, report, words


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    interactions.reviewer_visit_counts, interactions.neighbourhood_market_summary,
    market.yearly_market_occupancy, market.occupancy_by_neighbourhood_year, rankings.top_neighbourhoods,
    words.top_review_words, quality.review_listing_coverage,
])
def test_jobs_stay_in_the_jvm(spark, odd_dir, job):
    plan = _plan(job(spark, odd_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_reviews_scan_reads_only_needed_columns(spark, odd_dir):
    plan = _plan(market.bookings_by_year(spark, odd_dir))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<date:string>" in scan


def test_broadcast_only_after_size_check(spark):
    small = spark.range(10)
    big = spark.range(100)
    assert fits_broadcast(small, 10) and not fits_broadcast(big, 10)
    assert "ResolvedHint" in small_side(small, 10)._jdf.queryExecution().analyzed().toString()
    assert "ResolvedHint" not in small_side(big, 10)._jdf.queryExecution().analyzed().toString()


def test_profile_report_has_every_section(spark, odd_dir):
    sections = {r["section"] for r in report.listing_profile_report(spark, odd_dir).select("section").distinct().collect()}
    assert sections == {"overview", "missing", "statistics", "room_type_share", "top_neighbourhoods",
                        "cheapest_neighbourhoods", "priciest_listings", "top_name_words", "geo_density"}


def test_no_job_plans_a_cross_join(spark, tiny_dir):
    from staylens import cli
    python_expected = {"approx_top_review_words"}
    for name, job in cli.jobs().items():
        if name.startswith(("als_", "top5_", "guest_")):
            continue
        plan = _plan(job(spark, tiny_dir))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name
        if name not in python_expected:
            assert "MapInPandas" not in plan and "EvalPython" not in plan, name
