"""Ranked lexical search without an index: one scan finds the terms of all items at once.

The terms of all items form an Aho-Corasick automaton, which runs over every
document's text and reports where a term stands.  Each term is guarded by a
boundary on both sides, so that it matches whole terms only.  The scan leaves
one row per document with its length and how often it has each term.  Corpus
statistics come from those rows; a second pass turns counts into scores and
adds them up for the items that a term belongs to.
"""

from __future__ import annotations

import operator
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.llm.keys import NULL_ID, original_id
from staylens.llm.storage import stored
from staylens.llm.vectors import expand, first_of_each

#: Items are searched in blocks with about so many terms, which every task holds.
BLOCK_TERMS = 200_000

#: Characters between terms: all of ASCII but letters and digits.
_BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# The same rule for bytes: letters in lower case, one kind of boundary, and bytes beyond ASCII as they are.
_NORMAL = bytes(byte if byte > 127 else ord(chr(byte).lower()) if chr(byte).isalnum() else 32 for byte in range(256))
_SCORES_AT_ONCE = 2_000_000


def _terms(text: str) -> Column:
    """Different terms of a text, in lower case."""
    return F.array_remove(F.array_distinct(F.split(F.translate(text, _UPPER, _LOWER), _BETWEEN)), "")


def _automaton(terms: list[str]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for number, term in enumerate(terms):
        automaton.add_word(f" {term.encode().decode('latin-1')} ", number)
    automaton.make_automaton()
    return automaton


def _term_counter(terms: list[str]):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, number = _automaton(terms).iter, operator.itemgetter(1)
        for batch in batches:
            sizes, found = [], []
            for text in batch.column("text"):
                normal = b" %b " % (text.as_py() or "").encode().translate(_NORMAL)
                inside = np.frombuffer(normal, np.uint8) != 32
                sizes.append(int(np.count_nonzero(inside[1:] > inside[:-1])))
                # One character per byte: terms are found by their bytes.
                found.append(Counter(map(number, find(normal.decode("latin-1")))))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), pa.array(sizes, pa.int64()), pa.array(map(list, found), pa.list_(pa.int32())),
                 pa.array([list(own.values()) for own in found], pa.list_(pa.int32()))],
                ["doc", "n", "terms", "counts"])
    return count


@dataclass
class _Block:
    """What scoring needs to know: corpus statistics, and each term's weight and items."""

    n_docs: int
    n_terms: int
    weights: np.ndarray
    first_item: np.ndarray  # where a term's items begin in ``items``
    items: np.ndarray
    item_ids: list[int | None]

    def scores(self, sizes: np.ndarray, doc: np.ndarray, term: np.ndarray, tf: np.ndarray) -> np.ndarray:
        """Scores of documents (rows) for items (columns); ``doc``, ``term`` and ``tf`` list their terms."""
        length = 10 + 90 * sizes * self.n_docs // self.n_terms
        worth = self.weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * length[doc]))
        times = self.first_item[term + 1] - self.first_item[term]
        item = self.items[expand(self.first_item[term], times)]
        # Sums stay far below 2**53, so doubles hold them exactly.
        cells = np.repeat(doc, times) * len(self.item_ids) + item
        return np.bincount(cells, np.repeat(worth, times), len(sizes) * len(self.item_ids)).astype(
            np.int64).reshape(len(sizes), -1)


def _highest(found: list[np.ndarray], k: int) -> np.ndarray:
    """Of rows ``item, score, doc`` the first ``k`` of each item, highest score and smallest document first."""
    item, score, doc = np.concatenate(found, axis=1)
    order = np.lexsort((doc, -score, item))
    return np.stack([item, score, doc])[:, order[first_of_each(item[order], k)]]


def _scorer(block: _Block, k: int):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.zeros((3, 0), np.int64)
        least = np.ones(len(block.item_ids), np.int64)  # a lower score can no longer be among the first k
        step = max(1, _SCORES_AT_ONCE // len(block.item_ids))
        for batch in batches:
            for first in range(0, len(batch), step):
                some = batch.slice(first, step)
                sizes, docs = some.column("n").to_numpy(), some.column("doc").to_numpy()
                owner = np.repeat(np.arange(len(some)), some.column("terms").value_lengths().to_numpy())
                term, tf = (some.column(name).flatten().to_numpy().astype(np.int64) for name in ("terms", "counts"))
                scores = block.scores(sizes, owner, term, tf)
                if len(some) > k:
                    least = np.maximum(least, np.partition(scores, len(some) - k, axis=0)[len(some) - k])
                row, item = np.nonzero(scores >= least)
                best = _highest([best, np.stack([item, scores[row, item], docs[row]])], k)
        if best.shape[1]:
            yield pa.RecordBatch.from_arrays(
                [pa.array([block.item_ids[item] for item in best[0]], pa.int64()), pa.array(best[2]), pa.array(best[1])],
                ["item_id", "doc", "score"])
    return score


def _search_block(docs: DataFrame, rows: list, k: int) -> DataFrame:
    """The best documents that each task found for the items of ``rows`` (``term`` and its ``items``)."""
    terms = [row["term"] for row in rows]
    counted = stored(docs.mapInArrow(_term_counter(terms), "doc bigint, n bigint, terms array<int>, counts array<int>"),
                     "term-counts")
    total = counted.agg(F.count_if(F.col("n") > 0).alias("docs"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    document_counts = np.zeros(len(terms))
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        document_counts[term] = n
    item_ids = list({item for row in rows for item in row["items"]})
    number = {item: i for i, item in enumerate(item_ids)}
    block = _Block(total["docs"], max(total["terms"], 1),
                   np.floor(1000 * np.log((2 * total["docs"] + 2) / (2 * document_counts + 1))).astype(np.int64),
                   np.cumsum([0, *(len(row["items"]) for row in rows)]),
                   np.array([number[item] for row in rows for item in row["items"]], np.int64), item_ids)
    return counted.where(F.size("terms") > 0).mapInArrow(_scorer(block, k), "item_id bigint, doc bigint, score bigint")


def search(docs: DataFrame, items: DataFrame, k: int = 10, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score``: the ``k`` best documents for the text of each item.

    Terms are runs of ASCII letters and digits and all characters beyond ASCII;
    A-Z count as lower case.  Rare terms weigh more, and further occurrences in
    a document, or occurrences in a long one, less (BM25 in whole numbers).
    Equal scores go by ascending ``doc_id``, a null one first.  Documents that
    share no term with an item are not listed, so null and empty texts never
    are; repeated documents are listed as often as they are there.  Items that
    share an ``item_id`` are one item with the terms of all.
    """
    texts = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NULL_ID)).alias("doc"), "text")
    owned = items.select(F.col("item_id").cast("bigint").alias("item_id"), F.explode(_terms("text")).alias("term")).distinct()
    owned = stored(owned, "item-terms")
    n_blocks = -(-owned.count() // block_terms) or 1
    blocks = []
    for number in range(n_blocks):
        own = owned.where(F.pmod(F.xxhash64("item_id"), F.lit(n_blocks)) == number)
        # A null item is collected too, which collect_list alone would drop.
        rows = own.groupBy("term").agg(F.collect_list(F.struct("item_id")).alias("owners")).withColumn(
            "items", F.col("owners.item_id")).orderBy("term").collect()
        if rows:
            blocks.append(_search_block(texts, rows, k))
    if not blocks:
        return items.sparkSession.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    best_first = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc")
    ranked = reduce(DataFrame.union, blocks).withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", original_id(), "score")
