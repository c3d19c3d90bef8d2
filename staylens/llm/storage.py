"""Intermediate tables in the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from staylens.session import fresh_work_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Writes ``df`` once and returns the written table.

    Cuts the lineage: later steps, retries after a lost executor included,
    read the same rows instead of computing them again.  The table lies in
    the folder that ``spark.checkpoint.dir`` names, which all executors share.
    """
    path = fresh_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_alone(df: DataFrame, purpose: str) -> DataFrame:
    """As ``stored``; the shuffle files of the write, which nothing reads again, are given up at once."""
    conf, name = df.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(name, None)
    conf.set(name, "true")
    try:
        return stored(df, purpose)
    finally:
        conf.unset(name) if before is None else conf.set(name, before)


def stored_by(df: DataFrame, purpose: str, column: str, buckets: int) -> DataFrame:
    """As ``stored``, with the rows in ``buckets`` by the hash of ``column``: grouping by it shuffles them no more."""
    spark, name = df.sparkSession, f"{purpose}_{uuid.uuid4().hex}"
    path = fresh_work_dir(spark, purpose)
    df.write.format("parquet").bucketBy(buckets, column).option("path", path).saveAsTable(name)
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # only the name: the files of a table with a path of its own stay
    return table
