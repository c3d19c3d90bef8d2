"""Repeated byte strings, found by sorting suffixes in deep-shallow fashion.

Only suffixes that can have an equal are sorted: those in runs of windows whose
anchor stands in the corpus more than once.  Equal runs are folded into their
first copy beforehand.  What remains is dealt out by anchor; each task sorts
its suffixes by multikey quicksort, eight bytes at a time.  Beyond a shallow
depth, groups whose members agree are passed over unsorted.  Suffixes that agree over the whole window
are equal strings, of which the earliest stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.keys import keyed, original_id
from staylens.llm.passage_dedup import covered
from staylens.llm.repeats import repeated_runs
from staylens.llm.storage import stored
from staylens.llm.windows import BYTE_VALUES, Hasher

WINDOW_BYTES = 100
SHALLOW_BYTES = 24

#: An anchor with more different runs than this (about a megabyte) is dealt out over several tasks.
RUNS_PER_PART = 4096

_GRAM = 24
_SORT_AT_ONCE = 1_000_000  # bytes of runs
_PLACES = "doc bigint, copy int, start bigint, count int"


def _split_groups(group: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorts members inside their groups by ``key``: the order, and where new groups start in it."""
    order = np.lexsort((key, group))
    group, key = group[order], key[order]
    new = np.ones(len(order), bool)
    new[1:] = (group[1:] != group[:-1]) | (key[1:] != key[:-1])
    return order, new


def equal_suffixes(data: np.ndarray, starts: np.ndarray, depth: int,
                   shallow: int = SHALLOW_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes that agree in their first ``depth`` bytes with another one.

    Returns indices into ``starts`` and a group number for each, groups side by
    side.  ``depth`` is at least 8, and every suffix has that many bytes.
    """
    words = np.ndarray((len(data) - 7,), ">u8", data, strides=(1,))
    active, group = np.arange(len(starts)), np.zeros(len(starts), np.int64)

    def keep_ties(new: np.ndarray) -> np.ndarray:
        return ~(new & np.append(new[1:], True))

    depths = [*range(0, depth - 8, 8), depth - 8]
    for at in depths:
        if not len(active):
            break
        key = words[starts[active] + at].astype(np.uint64)
        if at < shallow:  # multikey quicksort: every group is split by its next bytes
            order, new = _split_groups(group, key)
            active, group = active[order], np.cumsum(new)
        else:  # deep: groups that agree here have no branch, and are passed over
            first = np.ones(len(group), bool)
            first[1:] = group[1:] != group[:-1]
            heads = np.flatnonzero(first)
            member_of = np.cumsum(first) - 1
            branches = np.zeros(len(heads), bool)
            branches[member_of[key != key[heads][member_of]]] = True
            moving = np.flatnonzero(branches[member_of])
            new = first
            if len(moving):
                order, split = _split_groups(group[moving], key[moving])
                active[moving] = active[moving][order]
                new[moving] = split
            group = np.cumsum(new)
        tied = keep_ties(new)
        active, group = active[tied], group[tied]
    return active, group


def _run_reader(window: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                text = row["text"].encode()
                runs = row["runs"]
                for first in range(0, len(runs), 20_000):
                    some = runs[first:first + 20_000]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([run["anchor"] for run in some]), pa.array([run["part"] for run in some], pa.int32()),
                         pa.array([row["doc"]] * len(some)), pa.array([row["copy"]] * len(some), pa.int32()),
                         pa.array([run["start"] for run in some]),
                         pa.array([text[run["start"]:run["start"] + run["count"] + window - 1] for run in some])],
                        ["anchor", "part", "doc", "copy", "start", "bytes"])
    return read


def _sort_runs(runs: pa.Table, window: int) -> pa.RecordBatch:
    """Repeated windows among ``runs``; of divided anchors also the first of each string, with its hashes."""
    lengths = np.array([len(own) for own in runs["bytes"].to_pylist()])
    data = np.frombuffer(b"".join(runs["bytes"].to_pylist()), np.uint8)
    begins, counts = np.cumsum(lengths) - lengths, lengths - window + 1
    run = np.repeat(np.arange(len(runs)), counts)
    inside = np.arange(len(run)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = begins[run] + inside
    docs, copies, starts = (runs[name].to_numpy() for name in ("doc", "copy", "start"))
    by_place = np.lexsort((starts, copies, docs))
    place = np.empty(len(runs), np.int64)
    place[by_place] = np.arange(len(runs))
    found, group = equal_suffixes(data, at, window)
    repeated = np.zeros(len(at), bool)
    if len(found):
        # The earliest run of a group holds the first copy of its string.
        order = np.lexsort((inside[found], place[run[found]], group))
        later = np.ones(len(found), bool)
        later[np.flatnonzero(np.diff(group[order], prepend=-1))] = False
        repeated[found[order[later]]] = True
    # Neighbouring repeats of a run become one row.
    head = repeated.copy()
    head[1:] &= ~repeated[:-1] | (run[1:] != run[:-1])
    heads = np.flatnonzero(head)
    sizes = np.diff(np.append(np.cumsum(repeated)[heads] - 1, repeated.sum())) if len(heads) else heads
    divided = (runs["part"].to_numpy() >= 0)[run] & ~repeated
    left = np.flatnonzero(divided)
    symbols, hasher = BYTE_VALUES[data], Hasher(len(data) if len(left) else 0)
    first, other = (hasher.ranges(hasher.prefix(values), at[left], at[left] + window).view(np.int64)
                    for values in (symbols, symbols ^ (symbols >> np.uint64(31)))) if len(left) else (left, left)
    rows = np.concatenate([heads, left])
    none = np.zeros(len(heads), bool)
    mask = np.concatenate([~none, np.zeros(len(left), bool)])
    return pa.RecordBatch.from_arrays(
        [pa.array(docs[run[rows]]), pa.array(copies[run[rows]]), pa.array(starts[run[rows]] + inside[rows]),
         pa.array(np.concatenate([sizes, np.ones(len(left), np.int64)]).astype(np.int32)),
         pa.array(np.concatenate([np.zeros(len(heads), np.int64), first]), mask=mask),
         pa.array(np.concatenate([np.zeros(len(heads), np.int64), other]), mask=mask)],
        ["doc", "copy", "start", "count", "first", "other"])


def _cut(batches: Iterator[pa.RecordBatch], rows: int = 2000) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, len(batch), rows):
            yield batch.slice(first, rows)


def _suffix_sorter(window: int):
    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in _cut(batches):
            held.append(batch)
            size += batch.column("bytes").nbytes
            if size < _SORT_AT_ONCE:
                continue
            table = pa.Table.from_batches(held)
            # The last anchor may go on in the next batch.
            anchors, parts = table["anchor"].to_numpy(), table["part"].to_numpy()
            last = len(table) - int(np.argmin(((anchors == anchors[-1]) & (parts == parts[-1]))[::-1]))
            if anchors[0] == anchors[-1] and parts[0] == parts[-1]:
                continue
            yield _sort_runs(table.slice(0, last), window)
            held = table.slice(last).to_batches()
            size = sum(batch.column("bytes").nbytes for batch in held)
        if held and sum(map(len, held)):
            yield _sort_runs(pa.Table.from_batches(held), window)
    return sort


def repeated_windows(texts: DataFrame, window: int) -> DataFrame:
    """``doc``, ``copy``, ``start``, ``count``: windows whose string also starts earlier in the corpus."""
    runs = repeated_runs(texts, window, min(_GRAM, window), words=False)
    place = F.struct("doc", "copy", "start")
    blocks = stored(runs.groupBy("anchor", "content").agg(F.min(place).alias("source"), F.first("count").alias("count")),
                    "blocks")
    copied = (runs.join(blocks.drop("count"), ["anchor", "content"]).where(place > F.col("source"))
              .select("doc", "copy", "start", "count"))
    mixed = blocks.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    # Anchors of very common strings are divided; part -1 means undivided.
    part = F.when(F.col("n") > RUNS_PER_PART,
                  F.pmod("content", F.ceil(F.col("n") / RUNS_PER_PART))).otherwise(-1).cast("int")
    partly = (blocks.join(mixed, "anchor").select("source.*", "count", "anchor", part.alias("part"))
              .groupBy("doc", "copy").agg(F.collect_list(F.struct("anchor", "part", "start", "count")).alias("runs")))
    # Rows that repeat a document have the same key; a second one would pass for a later copy.
    pieces = texts.join(partly, ["doc", "copy"]).dropDuplicates(["doc", "copy"]).mapInArrow(
        _run_reader(window), "anchor bigint, part int, doc bigint, copy int, start bigint, bytes binary")
    dealt = pieces.repartition("anchor", "part").sortWithinPartitions("anchor", "part")
    found = stored(dealt.mapInArrow(_suffix_sorter(window), _PLACES + ", first bigint, other bigint"), "suffixes")
    # The parts of a divided anchor each kept the first copy of a string.
    left = found.where("first is not null")
    firsts = left.groupBy("first", "other").agg(F.min(place).alias("source"), F.count(F.lit(1)).alias("n")).where("n > 1")
    across = left.join(firsts, ["first", "other"]).where(place > F.col("source"))
    columns = ["doc", "copy", "start", "count"]
    return copied.union(found.where("first is null").select(columns)).union(across.select(columns))


def _cutter(window: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, spans, kept = [], [], [], []
            for text, windows in zip(batch.column("text").to_pylist(), batch.column("windows").to_pylist()):
                data = np.frombuffer(text.encode(), np.uint8)
                gone = covered(len(data), windows or [], window)
                sizes.append(len(data))
                removed.append(int(gone.sum()))
                spans.append(int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()))
                kept.append(data[~gone].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), *(pa.array(values, pa.int64()) for values in (sizes, removed, spans)),
                 pa.array(kept, pa.binary())], ["doc", "n_bytes", "n_removed", "n_spans", "kept"])
    return cut


def remove_repeated_strings(docs: DataFrame, window: int = WINDOW_BYTES) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (binary), one row per row of ``docs``.

    Every byte covered by a ``window``-byte string of the text's UTF-8 form that
    also starts earlier is removed: in a document with a smaller ``doc_id``, or
    further up in the same one, overlaps included.  Strings never cross
    documents and are judged on the input.  ``n_spans`` counts the removed
    stretches.  A null text is empty, a null ``doc_id`` comes before all
    others, and of rows that share a ``doc_id`` equal ones get equal results.
    """
    texts = keyed(docs)
    windows = (repeated_windows(texts, window).groupBy("doc", "copy")
               .agg(F.collect_list(F.struct("start", "count")).alias("windows")))
    cut = texts.join(windows, ["doc", "copy"], "left").select("doc", "text", "windows").mapInArrow(
        _cutter(window), "doc bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
    return cut.select(original_id(), "n_bytes", "n_removed", "n_spans", "kept")
