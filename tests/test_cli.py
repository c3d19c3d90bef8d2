"""The command-line runner finds every job and writes a result."""

from __future__ import annotations

import os

from staylens import cli


def test_jobs_are_discovered():
    found = cli.jobs()
    assert {"yearly_market_occupancy", "guest_neighbourhood_recommendations", "top_neighbourhoods",
            "listing_profile_report"} <= set(found)
    assert all(not name.startswith("_") for name in found)


def test_list_prints_one_line_per_job(capsys):
    cli.main(["--list"])
    lines = capsys.readouterr().out.strip().splitlines()
    assert len(lines) == len(cli.jobs())


def test_runs_a_job_to_parquet(spark, tiny_dir, scratch_dir):
    out = os.path.join(scratch_dir, "top")
    cli.main(["top_neighbourhoods", tiny_dir, out])
    assert spark.read.parquet(out).count() == 10
