"""CSV readers and writers for the rental files.

Review comments and listing descriptions contain commas, doubled quotes and
line breaks inside quoted fields.  ``read_records`` keeps such a record
whole: it parses with ``multiLine``, which means each file is read by one
task, so large inputs should arrive as many files.  Null is an empty
unquoted field and empty text an empty quoted field; the two stay apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A null marker that never occurs as a whole field, so that only an empty
# unquoted field reads as null and an empty quoted field stays empty text.
_NULL_MARKER = "\u0000"


def read_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Header CSV with column types found from all values (a full extra pass).

    A column of whole numbers is ``bigint``, one of numbers ``double``, anything
    else, dates and money included, text as written.  Quoted commas, quotes
    and line breaks stay inside their record.
    """
    raw = (spark.read.option("header", True).option("multiLine", True).option("quote", '"').option("escape", '"')
           .option("nullValue", _NULL_MARKER).csv(path))
    # \z is the very end: $ would also match before a last line break.
    fits = {"bigint": r"^[+-]?[0-9]+\z", "double": r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"}
    names = [f"`{name.replace('`', '``')}`" for name in raw.columns]
    # Nulls fit any type; a column without values stays text.
    found = raw.agg(*(F.coalesce(F.bool_and(F.when(F.col(name).isNotNull(), F.col(name).rlike(pattern)
                                                   & F.col(name).try_cast(kind).isNotNull())),
                                 F.lit(False)).alias(f"{kind}{i}")
                      for i, name in enumerate(names) for kind, pattern in fits.items())).first()
    kinds = [next((kind for kind in fits if found[f"{kind}{i}"]), "string") for i in range(len(names))]
    return raw.select(*(F.col(name).try_cast(kind).alias(plain) for name, kind, plain in zip(names, kinds, raw.columns)))


def read_records(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = True) -> DataFrame:
    """Header CSV read with a declared schema, quoted line breaks kept inside one record.

    Set ``multi_line`` to False only for files known to have no quoted line
    breaks; such files are split across tasks.
    """
    return (spark.read.schema(schema).option("header", True).option("multiLine", multi_line)
            .option("quote", '"').option("escape", '"').option("nullValue", _NULL_MARKER)
            .option("mode", "PERMISSIVE").csv(path))


def write_records(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Writes header CSV that ``read_records`` reads back exactly.

    Fields with commas, quotes or line breaks are quoted with doubled inner
    quotes; surrounding spaces are kept.
    """
    (df.write.mode(mode).option("header", True).option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def read_typed(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = True,
               decide_on: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """(typed rows, malformed rows) of a CSV file read against a declared schema.

    Every field is read as text and cast with ``try_cast``; a row is
    malformed when a present field of ``decide_on`` (all columns by default)
    does not cast; other unreadable fields become null.  The decision is
    made on those columns at once, so the kept rows do not change with the
    columns a later step selects.  Malformed rows keep their raw text and get
    a ``reason`` naming the first field that failed.
    """
    as_text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    raw = read_records(spark, path, as_text, multi_line)
    casts = {f.name: F.col(f.name).try_cast(f.dataType) for f in schema.fields}
    deciding = [f for f in schema.fields if decide_on is None or f.name in decide_on]
    bad_field = F.coalesce(*[F.when(F.col(f.name).isNotNull() & casts[f.name].isNull(), F.lit(f.name))
                             for f in deciding], F.lit(None).cast("string"))
    flagged = raw.withColumn("_bad", bad_field)
    typed = flagged.where(F.col("_bad").isNull()).select(*[casts[f.name].alias(f.name) for f in schema.fields])
    malformed = flagged.where(F.col("_bad").isNotNull()).select(
        *raw.columns, F.concat(F.lit("unreadable "), F.col("_bad")).alias("reason"))
    return typed, malformed


@contextmanager
def read_well_formed(spark: SparkSession, path: str, schema: T.StructType) -> Iterator[tuple[DataFrame, DataFrame]]:
    """(typed rows, malformed records) of a header CSV file read against a declared schema.

    A record is malformed when it has more or fewer fields than ``schema`` or a
    field does not read as its column's type.  Malformed records are (record,
    reason) with their full text.  The file is parsed with all columns, so which
    records are malformed does not depend on what is selected later.  It is parsed
    by the first job that uses either frame; the others read the parsed records
    from the executors' disks, where they stay until the context ends.
    """
    columns = T.StructType([*schema.fields, T.StructField("_record", T.StringType())])
    rows = (spark.read.schema(columns).option("header", True).option("multiLine", True).option("quote", '"')
            .option("escape", '"').option("nullValue", _NULL_MARKER)
            .option("columnNameOfCorruptRecord", "_record").csv(path).persist(StorageLevel.DISK_ONLY))
    as_text = ", ".join(f"`{name}` string" for name in schema.names) + ", _record string"
    fields = F.from_csv("_record", as_text, {"quote": '"', "escape": '"', "multiLine": "true", "columnNameOfCorruptRecord": "_record"})
    reason = F.when(fields["_record"].isNotNull(), "wrong number of fields").otherwise("unreadable value")
    malformed = rows.where(F.col("_record").isNotNull()).select(F.col("_record").alias("record"), reason.alias("reason"))
    try:
        yield rows.where(F.col("_record").isNull()).drop("_record"), malformed
    finally:
        rows.unpersist()
