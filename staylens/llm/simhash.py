"""SimHash near-duplicates: fingerprints of word shingles, linked within a few differing bits.

Fingerprints are cut into equal parts.  Two fingerprints within ``max_bits``
bits have a part in which they differ in one bit at most.  Each part is
embedded as the bit counts of its two-bit segments; the Manhattan distance of
two such vectors never exceeds the number of differing bits, so a range join on
a grid with one cell per vector finds every candidate: a fingerprint looks in
its own cell and in those one step up.  Candidates are then compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.components import connected_components
from staylens.llm.storage import stored

HASH_SEED = 42
FINGERPRINT_BITS = 64

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))  # A-Z to a-z, all else unchanged
_HASHES_AT_ONCE = 200_000


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of a text's word shingles as a signed 64-bit number; 0 without words.

    Words end at ASCII white space; A-Z count as lower case.  A text with
    fewer words than a shingle is one shingle.  A bit is set when more than
    half of the shingles' hashes, repeats included, have it.
    """
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    width = min(shingle_words, len(words))
    starts = np.concatenate([[0], ends[:len(words) - width] + 1]).tolist()
    shingles = map(joined.__getitem__, map(slice, starts, ends[width - 1:].tolist()))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", len(starts))
    set_in = np.zeros(FINGERPRINT_BITS, np.int64)
    for first in range(0, len(hashes), _HASHES_AT_ONCE):
        some = hashes[first:first + _HASHES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        set_in += np.unpackbits(some, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_in > len(hashes), bitorder="little").view("<i8")[0])


def _fingerprinter(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text.as_py(), shingle_words) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())],
                                             ["doc_id", "fingerprint"])
    return run


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (long) of every whole text; a null text counts as empty."""
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return texts.mapInArrow(_fingerprinter(shingle_words), "doc_id bigint, fingerprint bigint")


def close_pairs(prints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs ``a``, ``b`` of different fingerprints within ``max_bits`` bits.

    ``prints`` holds each ``fingerprint`` once.  All of it is column
    expressions and one equi-join per grid cell.
    """
    parts = max(2, max_bits // 2 + 1)
    width = -(-FINGERPRINT_BITS // parts)
    width += width % 2
    cells, probes = [], []
    for part in range(parts):
        size = min(width, FINGERPRINT_BITS - part * width)
        mask = (1 << size) - 1
        bits = F.shiftrightunsigned("fingerprint", part * width).bitwiseAND(F.lit(mask))
        # Each two-bit field becomes the number of its set bits: 0, 1 or 2.
        ones = bits - F.shiftrightunsigned(bits, 1).bitwiseAND(F.lit(0x5555555555555555 & mask))
        cells.append(F.struct(F.lit(part).alias("part"), ones.alias("cell")))
        probes.append(F.struct(F.lit(part).alias("part"), ones.alias("cell")))
        for field in range(0, size, 2):
            count = F.shiftrightunsigned(ones, field).bitwiseAND(F.lit(3))
            step = F.when(count < 2, ones + F.lit(1 << field))
            probes.append(F.struct(F.lit(part).alias("part"), step.alias("cell")))
    grid = prints.select(F.col("fingerprint").alias("b"), F.inline(F.array(*cells)))
    lookups = (prints.select(F.col("fingerprint").alias("a"), F.inline(F.array(*probes)))
               .where(F.col("cell").isNotNull()))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    same = (lookups["part"] == grid["part"]) & (lookups["cell"] == grid["cell"]) & (F.col("a") != F.col("b")) & near
    return lookups.join(grid, same).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` for every row of ``docs``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are
    linked; ``component_id`` is the smallest ``doc_id`` reachable by links, the
    document itself included.  Texts without words all have fingerprint zero
    and are linked like any others.  Equal fingerprints are grouped before the
    search, so thousands of copies cost one.  A null ``doc_id`` is kept and
    gets the component of its fingerprint (null if it has no other document).
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    groups = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprint-groups")
    linked = connected_components(close_pairs(groups, max_bits), "a", "b")
    members = groups.join(linked, groups["fingerprint"] == linked["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    smallest = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = members.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """The documents of ``docs`` that come first in their group, all columns unchanged.

    Of repeated rows with one ``doc_id``, all stay or all go.  Rows with a null
    ``doc_id`` stay.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_bits)
    gone = groups.where(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias("_gone_id")).distinct()
    return docs.join(gone, docs["doc_id"] == gone["_gone_id"], "left_anti")
