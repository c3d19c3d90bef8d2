"""Quality rules with robust multivariate outliers.

Fixed rules reject texts that are too short or repeat themselves.  Of the rest,
texts are judged by five statistics, transformed to be roughly symmetric,
against those of their language and source.  Centre and covariance are the
minimum-covariance-determinant estimate: concentration steps keep the most
central part of a group and estimate again from it, from several starts, and
the smallest determinant wins.  So odd texts cannot hide by stretching the
estimate.  A text far from the centre in Mahalanobis distance
is rejected.  Every step is an aggregate over all documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.llm.storage import stored
from staylens.llm.windows import Texts, mix

SYMBOLS = "#*$%&|<>"
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5

#: Share of a group that the estimate rests on; all others may be odd.
CENTRAL_SHARE = 0.6
#: Share of ordinary texts that may lie beyond the cut if statistics were normal.
#: They have longer tails, so it is far below the share really rejected.
TAIL = 1e-12
#: Each start begins with this share of a group.
FIRST_SHARE = 0.5
#: Concentration steps of every start, and further ones of the best.
FIRST_STEPS, LAST_STEPS = 2, 2
#: A group's estimate is blended with that of all texts, which counts as so many documents.
PRIOR_DOCUMENTS = 50

_STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_GROUP = ["lang", "source"]
_FITTED = [*_GROUP, "start"]
_SIZE = len(_STATISTICS)
#: Smallest standard deviation of each transformed statistic: most texts have
#: no symbol or repeated line at all, and one must not be an outlier for it.
_LEAST_SPREAD = np.array([0.5, 0.05, 0.05, 0.1, 0.1])


def _repeated_words(texts: Texts, data: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Words of each text, and how many of them lie in a word window that its text has twice or more."""
    n_words, n_repeated = np.zeros(len(data), np.int64), np.zeros(len(data), np.int64)
    for symbols, ends, owners in texts.sequences(data):
        sizes = np.diff(ends, prepend=0)
        n_words[owners] = sizes
        windows = len(symbols) - REPEAT_WINDOW + 1
        if windows < 1:
            continue
        sequence = np.repeat(np.arange(len(ends)), sizes)
        hashes = mix(sequence[:windows].astype(np.uint64) + np.uint64(1))
        for offset in range(REPEAT_WINDOW):
            hashes = mix(hashes ^ symbols[offset:offset + windows])
        inside = np.flatnonzero(sequence[:windows] == sequence[REPEAT_WINDOW - 1:])
        order = inside[np.argsort(hashes[inside])]
        same = hashes[order[1:]] == hashes[order[:-1]]
        edges = np.zeros(len(symbols) + 1, np.int64)
        twice = order[np.append(same, False) | np.insert(same, 0, False)] if len(order) else order
        edges[twice] += 1
        np.subtract.at(edges, twice + REPEAT_WINDOW, 1)
        n_repeated[owners] = np.bincount(sequence[np.cumsum(edges[:-1]) > 0], minlength=len(ends))
    return n_words, n_repeated


def _repeated_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    return len(lines) - len(set(lines))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    texts = Texts(REPEAT_WINDOW, words=True)
    drop_spaces = dict.fromkeys(map(ord, " \t\n\v\f\r"))
    for batch in batches:
        whole = [text or "" for text in batch.column("text").to_pylist()]
        n_words, n_repeated = _repeated_words(texts, [text.encode() for text in whole])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("lang"), batch.column("source"), pa.array(n_words),
             pa.array([len(text) - sum(map(text.count, map(chr, drop_spaces))) for text in whole], pa.int64()),
             pa.array([sum(map(text.count, SYMBOLS)) for text in whole], pa.int64()),
             pa.array([_repeated_lines(text) for text in whole], pa.int64()), pa.array(n_repeated)],
            ["doc_id", *_GROUP, *_STATISTICS])


def text_statistics(docs: DataFrame) -> DataFrame:
    """Word and repetition statistics of every whole text, with ``base_failed``; a null text has no words."""
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), *(F.col(name).cast("string") for name in _GROUP), "text")
    measured = texts.mapInArrow(_measure, "doc_id bigint, lang string, source string, " + ", ".join(
        f"{name} bigint" for name in _STATISTICS))
    repeats = 100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")
    return measured.withColumn("base_failed", (F.col("n_words") < LEAST_WORDS) | repeats)


def _transformed() -> Column:
    def rate(name: str) -> Column:
        return F.sqrt(F.col(name) / F.col("n_words"))
    return F.array(F.log("n_words"), F.log(F.col("word_chars") / F.col("n_words")),
                   rate("n_symbols"), rate("n_dup_lines"), rate("n_repeat_words"))


def chi_square_cdf(x: float, degrees: int) -> float:
    half = x / 2
    value, k = (math.erf(math.sqrt(half)), 1) if degrees % 2 else (1 - math.exp(-half), 2)
    while k < degrees:
        value -= math.exp(k / 2 * math.log(half) - half - math.lgamma(k / 2 + 1)) if half else 0
        k += 2
    return value


def chi_square_quantile(tail: float, degrees: int) -> float:
    """Where the upper tail of the chi-square distribution is ``tail``, by bisection."""
    def upper(x: float) -> float:
        # Summed from the far end, where 1 - cdf would lose all digits.
        half, k = x / 2, degrees % 2 or 2
        value = math.erfc(math.sqrt(half)) if degrees % 2 else math.exp(-half)
        while k < degrees:
            value += math.exp(k / 2 * math.log(half) - half - math.lgamma(k / 2 + 1))
            k += 2
        return value
    low, high = 1e-9, 1e4
    for _ in range(200):
        middle = (low + high) / 2
        low, high = (middle, high) if upper(middle) > tail else (low, middle)
    return high


def _join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Adds the other columns of ``groups``, which has one row per group; null is a group like any other."""
    own = groups.withColumnsRenamed({name: f"_{name}" for name in keys})
    joined = rows.join(own, [F.col(name).eqNullSafe(F.col(f"_{name}")) for name in keys], how)
    return joined.drop(*(f"_{name}" for name in keys))


def _starts(rows: DataFrame) -> DataFrame:
    """``rows`` once for each start, with the distance by which that start picks its first central part.

    The first start takes all rows alike.  The others go by the distance from the
    median of every statistic, in median deviations: summed, and the largest.
    Medians hold as long as less than half of a group is odd.
    """
    def medians(values: str, change=lambda median, i: median) -> Column:
        return F.array(*(change(F.percentile_approx(F.col(values)[i], 0.5, 1000), i) for i in range(_SIZE)))
    centres = rows.groupBy(*_GROUP).agg(medians("x").alias("median"))
    off = _join_groups(rows, centres, _GROUP).withColumn("off", F.zip_with("x", "median", lambda x, median: F.abs(x - median)))
    spreads = off.groupBy(*_GROUP).agg(medians(
        "off", lambda median, i: F.greatest(1.4826 * median, F.lit(float(_LEAST_SPREAD[i])))).alias("spread"))
    squares = _join_groups(off, spreads, _GROUP).withColumn("squares", F.zip_with("off", "spread", lambda a, b: a * a / (b * b)))
    distances = F.array(F.lit(0.0), F.aggregate("squares", F.lit(0.0), lambda total, square: total + square), F.array_max("squares"))
    return squares.select(*_GROUP, "x", F.posexplode(distances).alias("start", "distance"))


def _estimates(scale: float, totals: dict[int, dict]):
    """Centre, precision matrix and logarithm of the covariance's determinant of each group from its sums."""
    upper = np.triu_indices(_SIZE)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            centres, precisions, sizes = [], [], []
            for row in batch.itertuples():
                total = totals[row.start]
                weight = PRIOR_DOCUMENTS / total["n"]
                n = row.n + PRIOR_DOCUMENTS
                centre = (np.array(row.sums) + np.array(total["sums"]) * weight) / n
                second = np.zeros((_SIZE, _SIZE))
                second[upper] = (np.array(row.products) + np.array(total["products"]) * weight) / n
                covariance = second + np.triu(second, 1).T - np.outer(centre, centre)
                covariance = scale * covariance + np.diag(_LEAST_SPREAD ** 2)
                centres.append(centre)
                precisions.append(np.linalg.inv(covariance).ravel())
                sizes.append(np.linalg.slogdet(covariance)[1])
            yield batch[_FITTED].assign(centre=centres, precision=precisions, log_determinant=sizes)
    return run


def _fit(central: DataFrame, scale: float) -> DataFrame:
    """The estimate of each group and start from its central rows."""
    x = [F.col("x")[i] for i in range(_SIZE)]
    pairs = [(i, j) for i in range(_SIZE) for j in range(i, _SIZE)]
    own = stored(central.groupBy(*_FITTED).agg(
        F.count(F.lit(1)).alias("n"), F.array(*map(F.sum, x)).alias("sums"),
        F.array(*(F.sum(x[i] * x[j]) for i, j in pairs)).alias("products")), "sums")
    totals = own.groupBy("start").agg(F.sum("n").alias("n"), *(
        F.array(*(F.sum(F.col(name)[i]) for i in range(size))).alias(name)
        for name, size in {"sums": _SIZE, "products": len(pairs)}.items())).collect()
    return own.mapInPandas(
        _estimates(scale, {row["start"]: row.asDict() for row in totals}),
        "lang string, source string, start int, centre array<double>, precision array<double>, log_determinant double")


def _add_distance(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        x, centre, precision = (batch.column(name).flatten().to_numpy().reshape(len(batch), -1)
                                for name in ("x", "centre", "precision"))
        off = x - centre
        distance = np.einsum("ni,nij,nj->n", off, precision.reshape(-1, _SIZE, _SIZE), off)
        kept = batch.drop_columns(["centre", "precision"])
        yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(distance)], [*kept.schema.names, "distance"])


def _distances(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """Adds ``distance``, the squared Mahalanobis distance from the group's centre."""
    joined = _join_groups(rows, estimates.drop("log_determinant"), _FITTED)
    schema = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in rows.schema)
    return stored(joined.mapInArrow(_add_distance, schema + ", distance double"), "distances")


def _central(distances: DataFrame, share: float) -> DataFrame:
    """The ``share`` of each group with the smallest distances, to a fine step of distance."""
    step = F.floor(F.log(F.col("distance") + 1e-9) * 200)
    counts = distances.groupBy(*_FITTED, step.alias("step")).agg(F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy(*_FITTED)
    before = F.sum("n").over(group.orderBy("step")) - F.col("n")
    last = (counts.withColumn("before", before).withColumn("all", F.sum("n").over(group))
            .where(F.col("before") < share * F.col("all")).groupBy(*_FITTED).agg(F.max("step").alias("last")))
    return _join_groups(distances, last, _FITTED).where(step <= F.col("last"))


def _concentrate(rows: DataFrame, estimates: DataFrame, share: float, steps: int) -> DataFrame:
    """Estimates again from the central rows, ``steps`` times; the determinant shrinks with every step."""
    # The central part of a normal distribution has a smaller covariance than all of it.
    scale = share / chi_square_cdf(chi_square_quantile(1 - share, _SIZE), _SIZE + 2)
    for _ in range(steps):
        estimates = _fit(_central(_distances(rows, estimates), share), scale)
    return estimates


def minimum_determinant(rows: DataFrame, share: float) -> DataFrame:
    """The estimate of each group whose central ``share`` has the smallest determinant, over all starts."""
    starts = stored(_starts(rows), "starts")
    estimates = _concentrate(starts.drop("distance"), _fit(_central(starts, FIRST_SHARE), 1.0), share, FIRST_STEPS)
    best = estimates.groupBy(*_GROUP).agg(F.min_by(F.struct("centre", "precision", "log_determinant"),
                                                   F.struct("log_determinant", "start")).alias("best"))
    # From here on every group has one estimate.
    best = stored(best.select(*_GROUP, F.lit(0).alias("start"), "best.*"), "best")
    return _concentrate(rows.select(*_GROUP, F.lit(0).alias("start"), "x"), best, share, LAST_STEPS)


def judge_documents(docs: DataFrame, share: float = CENTRAL_SHARE, tail: float = TAIL) -> DataFrame:
    """``doc_id``, the five statistics, ``base_failed``, ``kept`` and ``distance``, one row per row of ``docs``.

    Texts with fewer than ten words, or with more than a fifth of their words
    in repeated five-word windows, fail the fixed rules and are not measured
    further.  Null languages and sources form groups of their own; small groups
    lean on the estimate of all texts.
    """
    statistics = stored(text_statistics(docs), "statistics")
    rows = stored(statistics.where("not base_failed").withColumn("x", _transformed()), "vectors")
    judged = _distances(rows.withColumn("start", F.lit(0)), minimum_determinant(rows, share)).drop("x", "start")
    judged = judged.withColumn("kept", F.col("distance") <= chi_square_quantile(tail, _SIZE))
    failed = statistics.where("base_failed").withColumns({"distance": F.lit(None).cast("double"), "kept": F.lit(False)})
    return judged.unionByName(failed).select("doc_id", *_GROUP, *_STATISTICS, "base_failed", "kept", "distance")
