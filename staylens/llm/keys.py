"""A key for rows of ``documents`` that joins can use."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Stands for a null ``doc_id``: before all others.
NULL_ID = -(1 << 63)


def key_columns() -> list[Column]:
    """``doc``, never null, and ``copy``, which tells texts apart that share a ``doc_id``.

    Rows with the same id and text have the same key and so the same result.
    """
    digest = F.crc32(F.encode(F.coalesce("text", F.lit("")), "utf-8"))
    return [F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NULL_ID)).alias("doc"),
            digest.bitwiseAND(F.lit(0x7FFFFFFF)).cast("int").alias("copy")]


def keyed(docs: DataFrame) -> DataFrame:
    """``doc``, ``copy`` and the whole ``text``; a null text is empty."""
    return docs.select(*key_columns(), F.coalesce("text", F.lit("")).alias("text"))


def original_id(name: str = "doc") -> Column:
    return F.when(F.col(name) != NULL_ID, F.col(name)).alias("doc_id")
