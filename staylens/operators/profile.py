"""Data profiling: shape, missing cells, cardinality, statistics, correlation.

Each profile is one pass over the table: all per-column measures go into a
single aggregation, and the one-row result is turned into one row per column
with ``stack``.  A cell is missing when it is null, or NaN in a floating
column; empty text is not missing.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.functions.missing import is_missing
from staylens.operators.quantiles import exact_quantiles
from staylens.operators.rankings import top_k

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
                 T.DecimalType)

# Text that is empty once Unicode white space is trimmed.
BLANK_TEXT = r"(?U)^\s*\z"


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def _present(df: DataFrame, name: str) -> Column:
    """The column's value, with NaN turned into null."""
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.when(~F.isnan(c), c)
    return c


def _stack(row: DataFrame, columns: Sequence[str], fields: Sequence[str], name: str = "column_name") -> DataFrame:
    """Turns a one-row frame with ``<field>_<i>`` columns into one row per column."""
    parts = []
    for i, c in enumerate(columns):
        parts.append(F.struct(F.lit(c).alias(name), *[F.col(f"{f}_{i}").alias(f) for f in fields]))
    return row.select(F.inline(F.array(*parts)))


def missing_counts(df: DataFrame) -> DataFrame:
    """(column_name, total, rows) for every column, in file order."""
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("rows_0")]
    aggs += [F.count_if(is_missing(c, df.schema[c].dataType)).alias(f"total_{i}") for i, c in enumerate(cols)]
    row = df.agg(*aggs)
    stacked = row.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("position"), F.lit(c).alias("column_name"),
                 F.col(f"total_{i}").alias("total"), F.col("rows_0").alias("rows"))
        for i, c in enumerate(cols)])))
    return stacked


def table_overview(df: DataFrame) -> DataFrame:
    """(n_rows, n_columns, column_names, missing_cells) in one aggregation."""
    cols = df.columns
    missing = sum((F.count_if(is_missing(c, df.schema[c].dataType)) for c in cols), F.lit(0))
    return df.agg(F.count(F.lit(1)).alias("n_rows"),
                  F.lit(len(cols)).cast("int").alias("n_columns"),
                  F.array(*[F.lit(c) for c in cols]).alias("column_names"),
                  missing.cast("bigint").alias("missing_cells"))


def missing_report(df: DataFrame, limit: int = 40) -> DataFrame:
    """(rank, column_name, total, percent), most missing first."""
    counts = missing_counts(df)
    order = [F.col("total").desc(), F.col("column_name").asc()]
    return top_k(counts.withColumn("percent", 100.0 * F.col("total") / F.col("rows")), order, limit).select(
        "rank", "column_name", "total", "percent")


def columns_with_missing(df: DataFrame, more_than: int = 1) -> DataFrame:
    """Columns with more than ``more_than`` missing cells and their missing fraction."""
    counts = missing_counts(df)
    return counts.where(F.col("total") > more_than).select(
        "column_name", F.bround(F.col("total") / F.col("rows"), 3).alias("fraction"))


def column_cardinality(df: DataFrame) -> DataFrame:
    """(column_name, n_distinct): exact distinct non-null values per column.

    Every column is an aggregate of its own, which reads that column alone
    from a columnar source.  Repeats are dropped in each task before the
    shuffle, and no row is copied for the sake of another column.
    """
    counts = [df.select(_present(df, c).alias("value")).agg(F.count_distinct("value").alias("n_distinct"))
              .select(F.lit(c).alias("column_name"), "n_distinct") for c in df.columns]
    return reduce(DataFrame.union, counts)


def sketch_distinct(c: Column, dtype: T.DataType, lg_k: int = 14) -> Column:
    """Approximate distinct non-null values from a mergeable HLL sketch.

    With ``lg_k`` = 14 the relative standard error is about 0.8%.  The sketch
    takes integers and text; floating values are hashed through their
    shortest round-trip text, which is one-to-one apart from NaN (dropped)
    and signed zero.
    """
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        c = F.when(~F.isnan(c), c).cast("string")
    elif isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType)):
        c = c.cast("bigint")
    elif not isinstance(dtype, (T.LongType, T.StringType, T.BinaryType)):
        c = c.cast("string")
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)), F.lit(0)).cast("bigint")


def approx_column_cardinality(df: DataFrame, lg_k: int = 14) -> DataFrame:
    """(column_name, n_distinct) from one fixed-size HLL sketch per column."""
    cols = df.columns
    row = df.agg(*[sketch_distinct(F.col(c), df.schema[c].dataType, lg_k).alias(f"n_distinct_{i}")
                   for i, c in enumerate(cols)])
    return _stack(row, cols, ["n_distinct"])


def _long_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per (column_name, present numeric value)."""
    melted = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), _present(df, c).cast("double").alias("value"))
        for c in cols])))
    return melted.where(F.col("value").isNotNull())


def _basic_stats(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    aggs = []
    for i, c in enumerate(cols):
        v = _present(df, c).cast("double")
        aggs += [F.count(v).alias(f"count_{i}"), F.avg(v).alias(f"mean_{i}"),
                 F.stddev_samp(v).alias(f"std_{i}"), F.min(v).alias(f"min_{i}"), F.max(v).alias(f"max_{i}")]
    return _stack(df.agg(*aggs), cols, ["count", "mean", "std", "min", "max"])


def describe_numeric(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Count, mean, sample std, min, interpolated quartiles and max per numeric column."""
    cols = list(cols or numeric_columns(df))
    stats = _basic_stats(df, cols)
    quarts = exact_quantiles(_long_numeric(df, cols), "value", [0.25, 0.5, 0.75],
                             ["p25", "p50", "p75"], group=["column_name"]).drop("n")
    return (stats.join(F.broadcast(quarts), "column_name", "left")
            .select("column_name", "count", "mean", "std", "min", "p25", "p50", "p75", "max"))


def approx_describe_numeric(df: DataFrame, cols: Sequence[str] | None = None,
                            accuracy: int = 10_000) -> DataFrame:
    """describe_numeric with sketch quartiles: rank error at most count / accuracy."""
    cols = list(cols or numeric_columns(df))
    aggs = []
    for i, c in enumerate(cols):
        v = _present(df, c).cast("double")
        aggs += [F.count(v).alias(f"count_{i}"), F.avg(v).alias(f"mean_{i}"),
                 F.stddev_samp(v).alias(f"std_{i}"), F.min(v).alias(f"min_{i}"), F.max(v).alias(f"max_{i}"),
                 F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy).alias(f"q_{i}")]
    row = df.agg(*aggs).select(
        "*", *[F.col(f"q_{i}")[j].alias(f"{n}_{i}") for i in range(len(cols))
               for j, n in enumerate(["p25", "p50", "p75"])])
    return _stack(row, cols, ["count", "mean", "std", "min", "p25", "p50", "p75", "max"])


def correlation_matrix(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Pearson r for every ordered pair of numeric columns.

    Each row emits one (pair, y, x) entry per column pair where both values
    are present, and one small aggregation per pair follows; this keeps the
    work inside generated code, unlike one aggregation with an aggregate per
    pair.  r is null when fewer than two rows have both values or either
    column is constant over them; the diagonal is 1 where defined.
    """
    cols = list(cols or numeric_columns(df))
    values = [_present(df, c).cast("double") for c in cols]
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    entries = F.array(*[F.struct(F.lit(p).alias("pair"), values[i].alias("y"), values[j].alias("x"))
                        for p, (i, j) in enumerate(pairs)])
    both = df.select(F.inline(entries)).where(F.col("x").isNotNull() & F.col("y").isNotNull())
    sums = both.groupBy("pair").agg(F.count(F.lit(1)).alias("n"), F.regr_sxy("y", "x").alias("sxy"),
                                    F.regr_sxx("y", "x").alias("sxx"), F.regr_syy("y", "x").alias("syy"))
    names = F.array(*[F.struct(F.lit(p).alias("pair"), F.lit(cols[i]).alias("a"), F.lit(cols[j]).alias("b"))
                      for p, (i, j) in enumerate(pairs)])
    every_pair = df.sparkSession.range(1).select(F.inline(names))
    defined = (F.col("n") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0)
    r = F.when(defined & (F.col("a") == F.col("b")), F.lit(1.0)).when(
        defined, F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy")))
    scored = every_pair.join(F.broadcast(sums), "pair", "left").select("a", "b", r.alias("r"))
    mirrored = scored.where(F.col("a") != F.col("b")).select(F.col("b").alias("a"), F.col("a").alias("b"), "r")
    return scored.unionByName(mirrored).select(F.col("a").alias("column_a"), F.col("b").alias("column_b"), "r")


def key_audit(reviews: DataFrame, key: str = "reviewer_id", name: str = "reviewer_name") -> DataFrame:
    """Rows, null keys, NaN keys, blank keys and rows with both key and name."""
    dtype = reviews.schema[key].dataType
    k = F.col(key)
    nan = F.count_if(F.isnan(k)) if isinstance(dtype, (T.DoubleType, T.FloatType)) else F.lit(0)
    return reviews.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(k.isNull()).alias("n_null"),
        nan.cast("bigint").alias("n_nan"),
        F.count_if(F.trim(k.cast("string")) == "").alias("n_blank"),
        F.count_if(k.isNotNull() & F.col(name).isNotNull()).alias("n_complete"))


def _short(text) -> F.Column:
    return F.when(F.octet_length(text) > 64, F.sha2(text.cast("binary"), 256)).otherwise(text)


def column_profile(df: DataFrame) -> DataFrame:
    """(column_name, rows, missing, empty, n_distinct) per column, in one pass.

    ``empty`` counts text that is empty after trimming Unicode white space
    (0 for non-text columns).  Long texts are told apart by their SHA-256
    digests, so that no whole text is shuffled.
    """
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("rows_all")]
    for i, c in enumerate(cols):
        is_text = isinstance(df.schema[c].dataType, T.StringType)
        empty = F.count_if(F.col(c).rlike(BLANK_TEXT)) if is_text else F.lit(0)
        aggs += [F.count_if(F.col(c).isNull()).alias(f"missing_{i}"),
                 empty.cast("bigint").alias(f"empty_{i}"),
                 F.count_distinct(_short(F.col(c)) if is_text else _present(df, c)).alias(f"n_distinct_{i}")]
    row = df.agg(*aggs)
    return row.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col("rows_all").alias("rows"),
                 F.col(f"missing_{i}").alias("missing"), F.col(f"empty_{i}").alias("empty"),
                 F.col(f"n_distinct_{i}").alias("n_distinct"))
        for i, c in enumerate(cols)])))


def text_association(df: DataFrame) -> DataFrame:
    """(column_a, column_b, n, v): Cramér's V of every pair of text columns.

    0: no relation; 1: each value of one column goes with one value of the
    other.  ``n`` counts the rows with both values, the only ones used; ``v`` is
    null when one of the columns has fewer than two values there.  Values are
    counted by 128-bit digests, so long texts do not travel.  Only combinations
    that occur become rows: the others follow from the totals.
    """
    names = sorted(field.name for field in df.schema.fields if isinstance(field.dataType, T.StringType))
    pairs = [(i, a, b) for i, (a, b) in enumerate(combinations(names, 2))]
    if not pairs:
        return df.sparkSession.createDataFrame([], "column_a string, column_b string, n bigint, v double")
    digests = df.select(*(F.unhex(F.md5(F.col(name))).alias(name) for name in names))
    cells = (digests.select(F.inline(F.array(*(F.struct(F.lit(i).alias("pair"), F.col(a).alias("a"), F.col(b).alias("b")) for i, a, b in pairs))))
             .where("a is not null and b is not null").groupBy("pair", "a", "b").agg(F.count(F.lit(1)).alias("n")))
    of_a, of_b = (cells.groupBy("pair", side).agg(F.sum("n").alias(f"with_{side}")) for side in ("a", "b"))
    values = [own.groupBy("pair").agg(F.count(F.lit(1)).alias(f"values_{side}")) for own, side in ((of_a, "a"), (of_b, "b"))]
    share = F.col("n") / F.col("with_a") * (F.col("n") / F.col("with_b"))
    sums = cells.join(of_a, ["pair", "a"]).join(of_b, ["pair", "b"]).groupBy("pair").agg(F.sum("n").alias("n"), F.sum(share).alias("shares"))
    named = df.sparkSession.createDataFrame(pairs, "pair int, column_a string, column_b string")
    fewer = F.least("values_a", "values_b")
    v = F.when(fewer > 1, F.sqrt(F.greatest(F.lit(0.0), F.least(F.lit(1.0), (F.col("shares") - 1) / (fewer - 1)))))
    return (named.join(sums, "pair", "left").join(values[0], "pair", "left").join(values[1], "pair", "left")
            .select("column_a", "column_b", F.coalesce("n", F.lit(0)).alias("n"), v.alias("v")))
