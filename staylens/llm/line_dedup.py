"""Repeated lines, equal or one word apart, by a join of deletion neighbourhoods.

The edit distance of two lines counts words inserted, deleted or replaced.
Lines within one edit agree after one word is left out of one or both, so each
line gives a hashed key for every word it can do without, and equal keys are
joined.  Two filters come first and lose no pair: equal lines are folded into
their first copy, and a line takes part only if another line has the same first
or second half, as any line within one edit does.  All steps are DataFrame
expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.llm.keys import key_columns
from staylens.llm.storage import stored_alone as stored

#: Lines with fewer words must be equal; one changed word would change too much of them.
NEAR_LINE_WORDS = 5

_PLACE = ("doc", "copy", "line")


def _place() -> Column:
    return F.struct(*_PLACE)


def _plain(line: str) -> Column:
    """The words of a line with one blank between them; most lines are like that but for blanks around them."""
    text = F.col(line)
    other_blanks = reduce(Column.__or__, (F.contains(text, F.lit(blanks)) for blanks in ("  ", "\t", "\v", "\f", "\r")))
    return F.trim(F.when(other_blanks, F.regexp_replace(text, r"[ \t-\r]+", " ")).otherwise(text))


def _half_keys(least: int) -> Column:
    """Hashes of the halves of ``plain``, a line of ``n`` words; null for lines too short to compare.

    The first half has the smaller part of an odd number of words.  The other
    line of a pair can have one word less, which shortens one of the halves.
    """
    half = F.floor(F.col("n") / 2).cast("int")

    def key(is_first: Column, size: Column) -> Column:
        words = F.call_function("substring_index", F.col("plain"), F.lit(" "), F.when(is_first, size).otherwise(-size))
        return F.struct(is_first.alias("is_first"), F.xxhash64(is_first, words).alias("half"))

    even = F.col("n") % 2 == 0
    own = [key(F.lit(True), half), key(F.lit(False), F.col("n") - half)]
    shorter = key(even, F.when(even, half - 1).otherwise(half))
    return F.when(F.col("n") > least, F.array(*own, shorter)).when(F.col("n") == least, F.array(*own))


def _distinct_lines(lines: DataFrame, least: int) -> DataFrame:
    """Each different line once: its hashes, how often it stands, its first place and half keys."""
    blanks = F.octet_length("plain") - F.octet_length(F.replace("plain", F.lit(" "), F.lit("")))
    words = lines.select(*_PLACE, "h1", "h2", _plain("text").alias("plain")).withColumn("n", blanks + 1)
    keys = words.select(*_PLACE, "h1", "h2", _half_keys(least).alias("halves"))
    return keys.groupBy("h1", "h2").agg(F.count(F.lit(1)).alias("times"), F.min(F.struct(*_PLACE, "halves")).alias("first"))


def _without(words: Column, at: Column) -> Column:
    """``words`` without the one at ``at`` (0-based); all of them for -1."""
    rest = F.slice(words, at + 2, F.greatest(F.size(words) - at - 1, F.lit(0)))
    return F.when(at < 0, words).otherwise(F.concat(F.slice(words, 1, F.greatest(at, F.lit(0))), rest))


def _repeated(rows: DataFrame, key: str) -> DataFrame:
    """The values of ``key`` that stand in several rows, to be joined without sorting those rows."""
    return rows.groupBy(key).count().where("count > 1").select(key).hint("shuffle_hash")


def _near_lines(candidates: DataFrame) -> DataFrame:
    """Places of candidate lines that have an earlier line within one word edit.

    ``candidates`` has a place, ``words`` and whether another line has the same
    first or second half, so that only words of the other half can differ.
    Position-dependent word hashes combined by exclusive or give the hash of a
    line without its i-th word from running values, in one pass over the line.
    """
    in_line = Window.partitionBy(*_PLACE)
    so_far = in_line.orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Dealt out as whole lines: the windows over single words then need no shuffle of their own.
    words = (candidates.repartition(*_PLACE).select(*_PLACE, "same_first", "same_second", F.size("words").alias("n"),
                               F.posexplode("words").alias("at", "word"))
             .withColumn("here", F.xxhash64("word", "at")).withColumn("moved", F.xxhash64("word", F.col("at") - 1)))
    before = F.bit_xor("here").over(so_far).bitwiseXOR(F.col("here"))
    after = F.bit_xor("moved").over(in_line).bitwiseXOR(F.bit_xor("moved").over(so_far))
    middle = F.col("n") / 2  # the halves of a pair of lines meet within one word of it
    differs = (F.col("same_first") & (F.col("at") >= middle - 1)) | (F.col("same_second") & (F.col("at") <= middle + 1))
    variants = words.withColumn("variant", before.bitwiseXOR(after)).where(differs).select(*_PLACE, "at", "variant")
    wholes = words.groupBy(*_PLACE).agg(F.bit_xor("here").alias("variant")).select(*_PLACE, F.lit(-1).alias("at"), "variant")
    keys = stored(variants.union(wholes), "line-variants")
    # Most variants stand alone; the others are few enough to be joined in three ways.
    shared = stored(keys.join(_repeated(keys, "variant"), "variant").select(_place().alias("place"), "at", "variant"),
                    "shared-variants")
    variants, wholes = shared.where("at >= 0"), shared.where("at < 0")

    def earlier(lines: DataFrame, others: DataFrame, *keys: str) -> DataFrame:
        first = others.groupBy(*keys).agg(F.min(F.struct("place", F.col("at").alias("left_out"))).alias("other"))
        return lines.join(first, list(keys)).where(F.col("place") > F.col("other.place")).select(
            "place", "at", F.col("other.place").alias("other"), "other.left_out")

    found = (earlier(variants, variants, "variant", "at")  # a word replaced
             .union(earlier(wholes, variants, "variant"))  # a word deleted
             .union(earlier(variants, wholes, "variant")))  # a word inserted
    # The keys are hashes: the words themselves decide.
    own = candidates.select(_place().alias("place"), F.col("words").alias("own_words"))
    others = candidates.select(_place().alias("other"), F.col("words").alias("other_words"))
    same = _without(F.col("own_words"), F.col("at")) == _without(F.col("other_words"), F.col("left_out"))
    return found.join(own, "place").join(others, "other").where(same).select("place.*").distinct()


def remove_repeated_lines(docs: DataFrame, near_line_words: int = NEAR_LINE_WORDS) -> DataFrame:
    """``doc``, ``copy``, ``text`` without its repeated lines, ``n_lines`` and ``n_removed``.

    One row per row of ``docs``, keyed as in ``keys``.  A line goes if an equal
    line, or one within one word edit, stands earlier: in a document with a
    smaller ``doc_id`` or further up.  Only lines of ``near_line_words`` words
    or more are compared with edits.  Lines without words stay.  Documents stay
    too, even when no line is left; a null text stays null.
    """
    texts = docs.select(*key_columns(), "text")
    lines = texts.select("doc", "copy", F.posexplode(F.split("text", "\n")).alias("line", "text"))
    lines = lines.where(F.col("text").rlike(r"[^ \t-\r]"))
    lines = lines.withColumns({"h1": F.xxhash64("text"), "h2": F.hash("text")})
    distinct = stored(_distinct_lines(lines, near_line_words), "lines")

    kept = F.struct(*(f"first.{name}" for name in _PLACE)).alias("kept")
    equal = (lines.select("h1", "h2", _place().alias("place"))
             .join(distinct.where("times > 1").select("h1", "h2", kept), ["h1", "h2"])
             .where(F.col("place") > F.col("kept")).select("place.*"))

    halves = distinct.select("first.*").select(*_PLACE, F.inline("halves"))
    partners = (halves.join(_repeated(halves, "half"), "half").groupBy(*_PLACE)
                .agg(F.bool_or("is_first").alias("same_first"), F.bool_or(~F.col("is_first")).alias("same_second"))
                .groupBy("doc", "copy").agg(F.collect_list(F.struct("line", "same_first", "same_second")).alias("wanted")))
    all_lines = F.split("text", "\n")
    # Rows that repeat a document have the same key; one of them is enough.
    candidates = (texts.join(partners, ["doc", "copy"]).withColumn("all_lines", all_lines)
                  .select("doc", "copy", F.explode(F.transform("wanted", lambda own: own.withField(
                      "text", F.get("all_lines", own["line"])))).alias("own"))
                  .select("doc", "copy", "own.*").withColumn("words", F.split(_plain("text"), " ")).drop("text")
                  .dropDuplicates(list(_PLACE)))
    near = _near_lines(stored(candidates, "candidate-lines"))

    gone = equal.union(near).groupBy("doc", "copy").agg(F.collect_set("line").alias("gone"))
    last = F.size(all_lines) - 1
    left = F.array_except(F.sequence(F.lit(0), last), F.col("gone"))
    kept = F.array_join(F.transform(left, lambda at: F.get(F.col("all_lines"), at)), "\n")
    return (texts.join(gone, ["doc", "copy"], "left").withColumn("all_lines", all_lines)
            .select("doc", "copy", F.when(F.col("gone").isNull(), F.col("text")).otherwise(kept).alias("text"),
                    F.coalesce(F.size("all_lines"), F.lit(0)).cast("bigint").alias("n_lines"),
                    F.coalesce(F.size("gone"), F.lit(0)).cast("bigint").alias("n_removed")))


def without_repeated_lines(docs: DataFrame, near_line_words: int = NEAR_LINE_WORDS) -> DataFrame:
    """``docs`` with all its columns and rows, repeated lines removed from ``text``."""
    cut = remove_repeated_lines(docs, near_line_words).select("doc", "copy", F.col("text").alias("new_text")).distinct()
    rows = docs.select(*key_columns(), F.struct("*").alias("row"))
    return (rows.join(cut, ["doc", "copy"]).select(F.col("row").withField("text", F.col("new_text")).alias("row"))
            .select("row.*"))
