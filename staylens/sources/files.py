"""JSON Lines, Parquet and SQL-view helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """JSON Lines with an inferred schema; an absent field reads as null."""
    return spark.read.json(path)


def write_parquet_new(df: DataFrame, path: str) -> None:
    """Writes Parquet to a folder that must not exist yet (fails otherwise)."""
    df.write.mode("errorifexists").parquet(path)


def write_parquet_replace(df: DataFrame, path: str) -> None:
    """Writes Parquet, replacing a previous result at the path."""
    df.write.mode("overwrite").parquet(path)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Reads Parquet with its stored schema."""
    return spark.read.parquet(path)


def sql_over_view(spark: SparkSession, df: DataFrame, view: str, statement: str) -> DataFrame:
    """Registers ``df`` as a temporary view and runs ``statement`` against it."""
    df.createOrReplaceTempView(view)
    return spark.sql(statement)
