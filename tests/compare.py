"""Compare a Spark result with the rows of a DuckDB statement."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("neighbourhoods", "neighbourhood_shapes", "listings", "listing_details", "reviews", "people")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple((k, _norm(x, digits)) for k, x in v.items())
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__), str(x)) for x in row)


def spark_rows(df, digits: int = 6):
    return sorted((tuple(_norm(v, digits) for v in r) for r in df.collect()), key=_key)


def duck_rows(con, sql: str, digits: int = 6):
    return sorted((tuple(_norm(v, digits) for v in r) for r in con.execute(sql).fetchall()), key=_key)


def assert_same(df, con, sql: str, digits: int = 6, rel: float = 1e-9):
    got = spark_rows(df, digits)
    want = duck_rows(con, sql, digits)
    cols = [f.name for f in df.schema.fields]
    want_cols = [d[0] for d in con.execute(sql).description]
    assert cols == want_cols, (cols, want_cols)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        if g != w:
            assert len(g) == len(w), (g, w)
            for a, b in zip(g, w):
                if isinstance(a, float) and isinstance(b, float):
                    assert math.isclose(a, b, rel_tol=rel, abs_tol=10 ** -digits), (g, w)
                else:
                    assert a == b, (g, w)
