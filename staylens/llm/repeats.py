"""Runs of windows that stand in a corpus more than once.

Both passage deduplication (words) and byte-string deduplication start here:
every window's anchor is a row for its run, anchors that stand alone are
dropped, and what is left says where windows may repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.storage import stored
from staylens.llm.windows import Texts

_RUN_SCHEMA = "anchor bigint, content bigint, doc bigint, copy int, start bigint, count int"


def _run_finder(window: int, gram: int, words: bool):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = Texts(window, words)
        for batch in batches:
            runs = texts.runs([text.encode() for text in batch.column("text").to_pylist()], gram)
            docs, copies = batch.column("doc").to_numpy(), batch.column("copy").to_numpy()
            for first in range(0, len(runs["text"]), 100_000):
                some = {name: values[first:first + 100_000] for name, values in runs.items()}
                yield pa.RecordBatch.from_arrays(
                    [pa.array(some["anchor"]), pa.array(some["content"]), pa.array(docs[some["text"]]),
                     pa.array(copies[some["text"]]), pa.array(some["start"]), pa.array(some["count"].astype(np.int32))],
                    ["anchor", "content", "doc", "copy", "start", "count"])
    return find


def repeated_runs(keyed_docs: DataFrame, window: int, gram: int, words: bool) -> DataFrame:
    """The runs whose anchor stands in the corpus more than once, written to the shared folder.

    The anchors are counted with a partial sum before the shuffle and joined
    back, so that a passage in a third of all documents is split over tasks.
    Spark splits a join's large partitions only if no aggregate stands between
    shuffle and join, so the counts are written first.
    """
    runs = keyed_docs.mapInArrow(_run_finder(window, gram, words), _RUN_SCHEMA)
    shared = runs.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor")
    return stored(runs.join(stored(shared, "anchors"), "anchor"), "runs")
