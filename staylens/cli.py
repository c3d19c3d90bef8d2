"""Run a named job from the command line and write its result as new Parquet.

    spark-submit -m staylens <job> <data_dir> <output_path>
    python -m staylens --list

The session comes from ``build_session``; cluster settings (master, memory,
shuffle partitions, ``spark.checkpoint.dir``) are taken from spark-submit.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from staylens.plans import (distributions, geo, ingest, interactions, market, profile, quality, rankings,
                            recommender, report, words)

_MODULES = (interactions, market, rankings, words, profile, distributions, geo, quality, ingest, recommender,
            report)


def jobs() -> dict[str, Callable]:
    """Every public ``job(spark, data_dir)`` of the plan modules, by name."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            if list(inspect.signature(fn).parameters) == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="staylens", description="Run a rental-market job.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet data sets")
    parser.add_argument("output", nargs="?", help="new Parquet folder for the result (must not exist)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name in sorted(available):
            print(f"{name}: {(available[name].__doc__ or '').strip().splitlines()[0]}")
        return
    if args.job not in available or not args.data_dir or not args.output:
        parser.error("give a known job, a data folder and an output folder")
    from staylens.session import build_session
    spark = build_session(f"staylens-{args.job}")
    available[args.job](spark, args.data_dir).write.mode("errorifexists").parquet(args.output)
