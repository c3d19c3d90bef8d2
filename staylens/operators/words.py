"""Word counts of listing titles and review comments.

Titles and comments are split on runs of Unicode white space (ideographic
and no-break spaces included) after lower-casing; punctuation stays on its
word.  Word-cloud terms instead take runs of word characters and leave out
numbers and stop words.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.functions.dates import parse_iso_date
from staylens.functions.text import DIGITS_ONLY, LINKING_WORDS, STOP_WORDS, whitespace_tokens, word_runs
from staylens.operators.rankings import top_k


def name_tokens(listings: DataFrame) -> DataFrame:
    """(id, pos, word): one row per word of each non-null title."""
    return (listings.where(F.col("name").isNotNull())
            .select("id", F.posexplode(whitespace_tokens("name")).alias("pos", "word"))
            .select("id", F.col("pos").cast("int").alias("pos"), "word"))


def word_counts(words: DataFrame) -> DataFrame:
    """(word, count); counted partially in each task before the shuffle."""
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def top_words(words: DataFrame, k: int) -> DataFrame:
    order = [F.col("count").desc(), F.col("word").asc()]
    return top_k(word_counts(words), order, k).select("rank", "word", "count")


def comment_words(reviews: DataFrame) -> DataFrame:
    """One row per white-space token of every non-null comment."""
    return (reviews.where(F.col("comments").isNotNull())
            .select(F.explode(whitespace_tokens("comments")).alias("word")))


def comment_word_lists(reviews: DataFrame) -> DataFrame:
    """The list of white-space tokens of every non-null comment."""
    return reviews.where(F.col("comments").isNotNull()).select(whitespace_tokens("comments").alias("word"))


def word_weights(listings: DataFrame, k: int = 200, stop_words=STOP_WORDS) -> DataFrame:
    """Word-cloud terms: top k word runs without stop words or numbers.

    ``weight`` is the count over the largest count.
    """
    words = (listings.where(F.col("name").isNotNull())
             .select(F.explode(word_runs("name")).alias("word"))
             .where(~F.col("word").rlike(DIGITS_ONLY) & ~F.col("word").isin(list(stop_words))))
    order = [F.col("count").desc(), F.col("word").asc()]
    top = word_counts(words).orderBy(*order).limit(k)
    largest = top.select(F.max("count")).scalar()
    return top.select("word", "count", (F.col("count") / largest).alias("weight"))


def phrases(listings: DataFrame, least_score: float = 30.0, left_out=LINKING_WORDS) -> DataFrame:
    """(phrase, count, score): neighbouring words of titles that occur together more often than chance explains.

    ``score`` is the log-likelihood ratio of the pair's two-by-two table: first
    word or another one, second word or another one.  Pairs with a number or a
    word of ``left_out`` are not listed, but count in the totals.
    """
    words = listings.where(F.col("name").isNotNull()).select(word_runs("name").alias("words")).where(F.size("words") > 1)
    pairs = words.select(F.explode(F.arrays_zip(F.expr("slice(words, 1, size(words) - 1)").alias("a"),
                                                F.expr("slice(words, 2, size(words) - 1)").alias("b"))).alias("pair"))
    counts = pairs.groupBy("pair.a", "pair.b").agg(F.count(F.lit(1)).alias("count"))
    firsts = counts.groupBy("a").agg(F.sum("count").alias("with_a"))
    seconds = counts.groupBy("b").agg(F.sum("count").alias("with_b"))
    total = counts.select(F.sum("count")).scalar()
    n, a, b = F.col("count"), F.col("with_a"), F.col("with_b")

    def part(observed: Column, row: Column, column: Column) -> Column:
        return F.when(observed > 0, observed * F.log(observed * F.col("total") / (row.cast("double") * column))).otherwise(0.0)
    rest = F.col("total")
    score = 2 * (part(n, a, b) + part(a - n, a, rest - b) + part(b - n, rest - a, b) + part(rest - a - b + n, rest - a, rest - b))
    is_term = [~F.col(word).rlike(DIGITS_ONLY) & ~F.col(word).isin(list(left_out)) for word in ("a", "b")]
    return (counts.where(is_term[0] & is_term[1]).join(firsts, "a").join(seconds, "b").withColumn("total", total)
            .where(n * rest > a * b).withColumn("score", score).where(F.col("score") >= least_score)
            .select(F.concat_ws(" ", "a", "b").alias("phrase"), "count", "score"))


# Counters kept per task by the heavy-hitter summary.  With k counters the
# summed estimate of every word is at most its true count and at least the
# true count minus total / (k + 1); k >= 10,000 also guarantees that every
# word holding more than 1% of all tokens ranks in the top 100.
SUMMARY_COUNTERS = 20_000

_SUMMARY_SCHEMA = T.StructType([T.StructField("word", T.StringType()),
                                T.StructField("count", T.LongType())])


def _merge_summary(counts: pd.Series, batch: pd.Series, capacity: int) -> pd.Series:
    merged = counts.add(batch, fill_value=0)
    if len(merged) > capacity:
        cut = merged.nlargest(capacity + 1).iloc[-1]
        merged = merged[merged > cut] - cut
    return merged


# Tokens counted exactly before each merge into the summary; bounds the
# task's memory and keeps the number of merges small.
CHUNK_TOKENS = 1_000_000


def _frequent_words(capacity: int, chunk: int = CHUNK_TOKENS):
    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = pd.Series(dtype="int64")

        def folded(words: list[pa.Array]) -> pd.Series:
            found = pa.chunked_array(words, pa.string()).value_counts()
            return _merge_summary(counts, pd.Series(found.field("counts").to_numpy(), found.field("values").to_pylist()), capacity)
        pending, size = [], 0
        for batch in batches:
            words = batch.column(0)
            pending.append(words.flatten() if pa.types.is_list(words.type) else words)
            size += len(pending[-1])
            if size >= chunk:
                counts = folded(pending)
                pending, size = [], 0
        if pending:
            counts = folded(pending)
        if len(counts):
            yield pa.RecordBatch.from_arrays([pa.array(counts.index, pa.string()), pa.array(counts.to_numpy("int64"))],
                                             ["word", "count"])
    return summarize


def approx_top_words(words: DataFrame, k: int = 100, counters: int = SUMMARY_COUNTERS) -> DataFrame:
    """Approximate top-k words in one pass with bounded memory per task.

    ``word`` is a word or, which is faster, the list of all words of a text.

    Every task keeps a Misra-Gries summary of at most ``counters`` words
    over its token stream, folding in exact counts of token chunks
    (vectorized, at most ``CHUNK_TOKENS`` at a time); the summaries are
    added up per word, a shuffle of at most ``counters`` rows per task.
    Counts never exceed the truth and undercount by at most
    total / (counters + 1).
    """
    summaries = words.select("word").mapInArrow(_frequent_words(counters), _SUMMARY_SCHEMA)
    merged = summaries.groupBy("word").agg(F.sum("count").cast("bigint").alias("count"))
    return merged.orderBy(F.col("count").desc(), F.col("word").asc()).limit(k)


# Writing systems recognised in comments, tested in this order.
SCRIPTS = (
    ("Hangul", r"\p{IsHangul}"),
    ("Kana", r"[\p{IsHiragana}\p{IsKatakana}]"),
    ("Han", r"\p{IsHan}"),
    ("Latin", r"\p{IsLatin}"),
)


def comment_script(c: str = "comments"):
    """The first writing system of ``SCRIPTS`` found in the text, else ``Other``.

    Korean text carries Hangul, Japanese text kana, Chinese text Han
    characters without kana, and English Latin letters; bare numbers,
    punctuation and empty text are ``Other``.
    """
    expr = F.lit("Other")
    for name, pattern in reversed(SCRIPTS):
        expr = F.when(F.col(c).rlike(pattern), F.lit(name)).otherwise(expr)
    return expr


def review_script_mix(reviews: DataFrame) -> DataFrame:
    """(year, script, reviews, percent): writing systems of dated comments per year.

    The share within a year is a window over the aggregated (year, script)
    rows only.
    """
    counted = (reviews.where(F.col("comments").isNotNull())
               .select(F.year(parse_iso_date("date")).alias("year"), comment_script().alias("script"))
               .where(F.col("year").isNotNull())
               .groupBy("year", "script").agg(F.count(F.lit(1)).alias("reviews")))
    return counted.withColumn("percent", 100.0 * F.col("reviews") / F.sum("reviews").over(
        Window.partitionBy("year")))


def review_script_mix_by_district(reviews: DataFrame, listing_keys: DataFrame) -> DataFrame:
    """(neighbourhood_id, neighbourhood, year, script, reviews, percent) over known districts.

    Comments are counted per listing, year and script before the listing's
    district is looked up, which folds a listing with a large share of the
    reviews; the share within a district and year is a window over aggregated rows.
    """
    dated = (reviews.where(F.col("comments").isNotNull())
             .select("listing_id", F.year(parse_iso_date("date")).alias("year"), comment_script().alias("script"))
             .where(F.col("year").isNotNull())
             .groupBy("listing_id", "year", "script").agg(F.count(F.lit(1)).alias("n")))
    district = listing_keys.select(F.col("id").alias("_lid"), "neighbourhood_id", "neighbourhood")
    joined = dated.join(district, F.col("listing_id") == F.col("_lid"))
    counted = (joined.groupBy("neighbourhood_id", "neighbourhood", "year", "script")
               .agg(F.sum("n").alias("reviews")))
    return counted.withColumn("percent", 100.0 * F.col("reviews") / F.sum("reviews").over(
        Window.partitionBy("neighbourhood_id", "year")))
