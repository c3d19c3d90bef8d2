"""Idempotent micro-batch sinks and readers of their current state."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Writes one micro-batch's rows.

    A replayed batch replaces only the folder this sink wrote for that same
    batch id, which is what makes the sink idempotent.
    """
    df.write.mode("overwrite").parquet(batch_path(root, batch_id))


def changelog_sink(root: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function that records each batch's changed rows."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, root, batch_id)
    return write


def latest_rows(spark: SparkSession, root: str, keys: Sequence[str]) -> DataFrame:
    """The current table of a changelog: the newest version of every key.

    Picks the row of the highest batch id per key with an aggregate, so no
    key's history is gathered in one place.
    """
    changes = spark.read.parquet(root)
    values = [c for c in changes.columns if c not in keys and c != "batch_id"]
    newest = F.max_by(F.struct(*values), F.col("batch_id")).alias("_row")
    return changes.groupBy(*keys).agg(newest).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])


def appended_rows(spark: SparkSession, root: str) -> DataFrame:
    """All rows written by an append-only sink, without the batch id."""
    return spark.read.parquet(root).drop("batch_id")



def compact(spark: SparkSession, root: str, keys: Sequence[str], snapshot_path: str) -> DataFrame:
    """Writes the current table of a changelog as one new Parquet table.

    Reading a changelog aggregates every batch written so far; a periodic
    snapshot (written to a new path, never over the changelog) keeps reads
    proportional to the table instead of its history.  Returns the snapshot.
    """
    latest_rows(spark, root, keys).write.mode("errorifexists").parquet(snapshot_path)
    return spark.read.parquet(snapshot_path)
