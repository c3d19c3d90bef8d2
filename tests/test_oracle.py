"""Every job that has a SQL statement beside it returns what the statement returns.

The statements run on DuckDB over the same Parquet tables; results are
compared as multisets with doubles rounded to six places.
"""

from __future__ import annotations

import pytest

from staylens.plans import (distributions, geo, ingest, interactions, market, profile, quality, rankings,
                            words)
from staylens.plans.sql_statements import all_statements
from tests.compare import assert_same, duck

MODULES = (interactions, market, rankings, words, profile, distributions, geo, quality, ingest)
STATEMENTS = all_statements()


def job(name: str):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


@pytest.fixture(scope="module")
def connections(odd_dir, small_dir):
    return {"odd": (odd_dir, duck(odd_dir)), "sf0.01": (small_dir, duck(small_dir))}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_statement(spark, connections, name, folder):
    data_dir, con = connections[folder]
    assert_same(job(name)(spark, data_dir), con, STATEMENTS[name])
