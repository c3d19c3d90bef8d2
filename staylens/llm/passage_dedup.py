"""Repeated passages, found by the hashes of word windows.

The corpus is cut into blocks: runs of word windows that share an anchor, so
equal text is cut alike wherever it stands.  A block that also stands in an
earlier document is a duplicate as a whole.  Where a block only partly agrees
with others that have its anchor, its windows are looked up one by one.  Words
covered by a duplicate window are duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.keys import keyed, original_id
from staylens.llm.repeats import repeated_runs
from staylens.llm.storage import stored
from staylens.llm.windows import Texts

WINDOW_WORDS = 50
_GRAM = 20


def boundary_window_hashes(texts: Texts, text: bytes, starts: np.ndarray, counts: np.ndarray) -> tuple:
    """Starts and two hashes of the given windows of one text."""
    found = []
    for symbols, _, _, bases in texts.symbols([text]):
        reach = len(symbols) - texts.window + 1
        windows = np.concatenate([np.arange(s, s + c) for s, c in zip(starts, counts)]) - bases[0]
        windows = windows[(windows >= 0) & (windows < min(reach, 1 << 20))]
        first = texts.hasher.ranges(texts.hasher.prefix(symbols), windows, windows + texts.window)
        other = texts.hasher.ranges(texts.hasher.prefix(symbols ^ (symbols >> np.uint64(31))),
                                    windows, windows + texts.window)
        found.append((windows + bases[0], first.view(np.int64), other.view(np.int64)))
    return tuple(map(np.concatenate, zip(*found)))


def _window_hasher(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = Texts(window, words=True)
        for batch in batches:
            for row in batch.to_pylist():
                starts, counts = (np.array([run[name] for run in row["runs"]]) for name in ("start", "count"))
                at, first, other = boundary_window_hashes(texts, row["text"].encode(), starts, counts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(first), pa.array(other), pa.array(np.full(len(at), row["doc"])),
                     pa.array(np.full(len(at), row["copy"], np.int32)), pa.array(at)],
                    ["first", "other", "doc", "copy", "start"])
    return run


def covered(size: int, factors: list[dict], window: int) -> np.ndarray:
    """Which of ``size`` symbols lie in a window that starts in one of the factors."""
    edges = np.zeros(size + 1, np.int64)
    for factor in factors:
        edges[factor["start"]] += 1
        edges[factor["start"] + factor["count"] + window - 1] -= 1
    return np.cumsum(edges[:-1]) > 0


def _cutter(window: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_removed, kept = [], [], []
            for text, factors in zip(batch.column("text").to_pylist(), batch.column("factors").to_pylist()):
                words = text.encode().split()
                gone = covered(len(words), factors or [], window)
                n_words.append(len(words))
                n_removed.append(int(gone.sum()))
                kept.append(b" ".join(word for word, out in zip(words, gone.tolist()) if not out) if factors
                            else b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())], ["doc", "n_words", "n_removed", "kept"])
    return cut


def duplicate_factors(texts: DataFrame, window: int) -> DataFrame:
    """``doc``, ``copy``, ``start``, ``count``: windows that also start in an earlier document."""
    runs = repeated_runs(texts, window, min(_GRAM, window), words=True)
    blocks = stored(runs.groupBy("anchor", "content").agg(F.min("doc").alias("source")), "blocks")
    copied = (runs.join(blocks, ["anchor", "content"]).where(F.col("doc") > F.col("source"))
              .select("doc", "copy", "start", "count"))
    # Blocks that differ but have an anchor in common may agree in part.  The
    # first document with a block stands for all that have it.
    mixed = blocks.groupBy("anchor").agg(F.min("content").alias("_a"), F.max("content").alias("_b")).where("_a != _b")
    partly = blocks.join(mixed.select("anchor"), "anchor").select("anchor", "content", F.col("source").alias("doc"))
    places = (runs.join(partly, ["anchor", "content", "doc"]).groupBy("doc", "copy")
              .agg(F.collect_list(F.struct("start", "count")).alias("runs")))
    windows = texts.join(places, ["doc", "copy"]).mapInArrow(
        _window_hasher(window), "first bigint, other bigint, doc bigint, copy int, start bigint")
    index = windows.groupBy("first", "other").agg(F.min("doc").alias("source"), F.max("doc").alias("_last"))
    index = index.where("source != _last").drop("_last")
    looked_up = (windows.join(index, ["first", "other"]).where(F.col("doc") > F.col("source"))
                 .select("doc", "copy", "start", F.lit(1).alias("count")))
    return copied.union(looked_up)


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept``, one row per row of ``docs``.

    A window is ``window`` consecutive words of one document; words end at
    ASCII white space.  Words covered by a window that also starts in a
    document with a smaller ``doc_id`` are removed; ``kept`` joins the others
    with single spaces.  Windows are judged on the input, not on what is left.
    A null text has no words, a null ``doc_id`` comes before all others, and
    rows that share a ``doc_id`` remove nothing from each other.
    """
    texts = keyed(docs)
    factors = (duplicate_factors(texts, window).groupBy("doc", "copy")
               .agg(F.collect_list(F.struct("start", "count")).alias("factors")))
    cut = texts.join(factors, ["doc", "copy"], "left").select("doc", "text", "factors").mapInArrow(
        _cutter(window), "doc bigint, n_words bigint, n_removed bigint, kept string")
    return cut.select(original_id(), "n_words", "n_removed", "kept")
