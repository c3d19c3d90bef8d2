"""Byte-level BPE: every distinct word of the corpus is encoded once.

Texts are split into words (the matches of the split pattern).  A task works
through its documents in blocks; per block it keeps the distinct words and,
for each document, the sequence of word numbers, which is the exploded word
list with its positions in packed form.  The distinct words of all blocks are
shuffled by word, encoded once, and their ids travel back to the blocks, where
the documents are put together by position.  Only words and ids move: the
word numbers are written in buckets by block, and wait there for the ids.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
import zstandard
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.storage import stored_by

# How byte-level BPE vocabularies of this family cut a text into words.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Characters of text per block: bounds a task's memory, whatever the partition size.
BLOCK_CHARS = 6_000_000

# Words whose ids an encoding task remembers.
_KNOWN_WORDS = 250_000

_DECODED_AT_ONCE = 500  # documents
_DOCUMENTS = -1  # the bucket number of a block's row of documents
_SPLIT_SCHEMA = ("block string, bucket int, doc_ids array<bigint>, n_words array<int>, "
                 "ranks binary, words binary, lengths binary")
_ENCODED_SCHEMA = "block string, ranks binary, ids binary, counts binary"


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a rank file: one base64 token and its id per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _pack(values: np.ndarray) -> bytes:
    """Integers below 2**32 as compressed byte planes."""
    planes = np.ascontiguousarray(values, "<u4").view(np.uint8).reshape(-1, 4).T
    return zstandard.compress(planes.tobytes(), 3)


def _unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def _blocks(batches: Iterator[pa.RecordBatch], block_chars: int) -> Iterator[tuple[list, list]]:
    ids, texts, chars = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            text = text.as_py() or ""
            if ids and chars + len(text) > block_chars:
                yield ids, texts
                ids, texts, chars = [], [], 0
            ids.append(doc_id)
            texts.append(text)
            chars += len(text)
    if ids:
        yield ids, texts


def _split_block(find, block: str, doc_ids: list, texts: list[str], n_buckets: int) -> pa.RecordBatch:
    # Packed text by text: a block's words as Python strings would take many times its size.
    found = [pa.array(find(text), pa.large_string()) for text in texts]
    n_words = [len(words) for words in found]
    coded = pa.concat_arrays(found).dictionary_encode()
    del found
    codes, words = coded.indices.to_numpy(), coded.dictionary
    # Frequent words get small numbers, which pack well.
    order = np.argsort(-np.bincount(codes, minlength=len(words)), kind="stable")
    rank = np.empty(len(order), np.uint32)
    rank[order] = np.arange(len(order), dtype=np.uint32)
    rows = [(block, _DOCUMENTS, doc_ids, n_words, _pack(rank[codes]), None, None)]
    del codes, coded
    names = np.array(words.take(pa.array(order)).to_pylist(), object)
    buckets = pd.util.hash_array(names, categorize=False) % n_buckets if len(names) else order
    by_bucket = np.argsort(buckets, kind="stable")
    cuts = np.flatnonzero(np.diff(buckets[by_bucket])) + 1
    for ranks in np.split(by_bucket, cuts) if len(names) else []:
        own = [name.encode() for name in names[ranks]]
        rows.append((block, int(buckets[ranks[0]]), None, None, _pack(np.diff(ranks, prepend=0)),
                     zstandard.compress(b"".join(own), 3), _pack(np.array([len(x) for x in own]))))
    return pa.RecordBatch.from_arrays(
        [pa.array(column, kind) for column, kind in zip(zip(*rows), (
            pa.string(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int32()),
            pa.binary(), pa.binary(), pa.binary()))],
        ["block", "bucket", "doc_ids", "n_words", "ranks", "words", "lengths"])


def _word_splitter(pattern: str, n_buckets: int, block_chars: int):
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = regex.compile(pattern).findall
        task = TaskContext.get().partitionId()
        for number, (doc_ids, texts) in enumerate(_blocks(batches, block_chars)):
            yield _split_block(find, f"{task}-{number}", doc_ids, texts, n_buckets)
            pa.default_memory_pool().release_unused()
    return split


def _word_encoder(ranks_file: str):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = read_ranks(SparkFiles.get(ranks_file))
        encoding = tiktoken.Encoding("words", pat_str=r"(?s:.+)", mergeable_ranks=vocabulary, special_tokens={})
        known: dict[bytes, bytes] = {}  # the words of this task's buckets, each encoded once
        for batch in batches:
            if len(known) > _KNOWN_WORDS:
                known.clear()
            ids_column, counts_column = [], []
            for packed, lengths in zip(batch.column("words").to_pylist(), batch.column("lengths").to_pylist()):
                text, ends = zstandard.decompress(packed), np.cumsum(_unpack(lengths)).tolist()
                ids = []
                for start, end in zip([0, *ends], ends):
                    word = text[start:end]
                    if (own := known.get(word)) is None:
                        own = known[word] = array("I", encoding.encode_ordinary(word.decode())).tobytes()
                    ids.append(own)
                counts_column.append(_pack(np.array([len(own) for own in ids]) // 4))
                ids_column.append(_pack(np.frombuffer(b"".join(ids), np.uint32)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("block"), batch.column("ranks"),
                 pa.array(ids_column, pa.binary()), pa.array(counts_column, pa.binary())],
                ["block", "ranks", "ids", "counts"])
    return encode


def _gather(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Indices of the ranges ``starts[i] : starts[i] + counts[i]``, one after another."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - counts), counts)


def _assemble(block: pa.Table, encoded: pa.Table) -> pa.Table:
    """The ids of a block's documents, from its word numbers and the ids of its words."""
    documents, coded = block.to_pylist()[0], encoded.to_pylist()
    ranks = np.concatenate([np.cumsum(_unpack(row["ranks"])) for row in coded] or [np.zeros(0, np.int64)])
    counts_read = np.concatenate([_unpack(row["counts"]) for row in coded] or [np.zeros(0, np.int64)]).astype(np.int64)
    ids = np.concatenate([_unpack(row["ids"]) for row in coded] or [np.zeros(0, np.uint32)]).astype(np.int32)
    starts, counts = np.zeros(len(ranks), np.int64), np.zeros(len(ranks), np.int64)
    starts[ranks], counts[ranks] = np.cumsum(counts_read) - counts_read, counts_read
    words = _unpack(documents["ranks"])
    ends = np.cumsum([0, *documents["n_words"]])
    parts, lengths, first = [], [], 0
    while first < len(ends) - 1:  # a few documents at a time: the index arrays stay small
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + 500_000, "right")) - 1)
        own = words[ends[first]:ends[last]]
        parts.append(ids[_gather(starts[own], counts[own])])
        token_ends = np.concatenate([[0], np.cumsum(counts[own])])
        lengths.append(np.diff(token_ends[ends[first:last + 1] - ends[first]]))
        first = last
    offsets = np.concatenate([[0], np.cumsum(np.concatenate(lengths))]).astype(np.int32)
    values = pa.array(np.concatenate(parts), pa.int32())
    return pa.table([pa.array(documents["doc_ids"], pa.int64()), pa.ListArray.from_arrays(offsets, values)],
                    ["doc_id", "ids"])


def encode_documents(docs: DataFrame, ranks_path: str, pattern: str = WORD_PATTERN,
                     id_column: str = "doc_id", text_column: str = "text",
                     block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``doc_id`` and ``ids`` (token ids of the whole text), one row per input row.

    A null or empty text has no ids; repeated rows and null ids are kept as
    they come; other columns are not read.  Strings that look like special
    tokens are ordinary text.
    """
    spark = docs.sparkSession
    spark.sparkContext.addFile(ranks_path)
    n_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).alias("text"))
    split = stored_by(texts.mapInArrow(_word_splitter(pattern, n_buckets, block_chars), _SPLIT_SCHEMA),
                      "words", "block", n_buckets)
    words = split.where(F.col("bucket") != _DOCUMENTS).select("block", "bucket", "ranks", "words", "lengths")
    encoded = words.repartition(n_buckets, "bucket").mapInArrow(_word_encoder(os.path.basename(ranks_path)), _ENCODED_SCHEMA)
    documents = split.where(F.col("bucket") == _DOCUMENTS).select("block", "doc_ids", "n_words", "ranks")
    return (documents.groupBy("block").cogroup(encoded.groupBy("block"))
            .applyInArrow(_assemble, "doc_id bigint, ids array<int>"))


def _byte_joiner(ranks_file: str):
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_id = {rank: token for token, rank in read_ranks(SparkFiles.get(ranks_file)).items()}
        table = pa.array([by_id.get(i) for i in range(max(by_id) + 1)], pa.large_binary())
        for batch in (some.slice(first, _DECODED_AT_ONCE) for some in batches for first in range(0, len(some), _DECODED_AT_ONCE)):
            ids = batch.column("ids")
            # Taking the tokens' bytes in order lays them side by side, so a
            # document's bytes are one slice of the result's buffer.
            taken = table.take(ids.flatten())
            ends = np.frombuffer(taken.buffers()[1], np.int64)[taken.offset:taken.offset + len(taken) + 1]
            cuts = ends[np.concatenate([[0], np.cumsum(ids.value_lengths().fill_null(0).to_numpy())])]
            data = taken.buffers()[2] or pa.py_buffer(b"")
            decoded = pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(cuts.tobytes()), data])
            yield pa.RecordBatch.from_arrays([*batch.columns, decoded.cast(pa.binary())],
                                             [*batch.schema.names, "decoded"])
    return join


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Adds ``decoded``: the bytes of ``ids``, looked up in the table of token bytes.

    The table has one entry per vocabulary token, so every task holds it
    whole.  No ids give no bytes.
    """
    encoded.sparkSession.sparkContext.addFile(ranks_path)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema) + ", decoded binary"
    return encoded.mapInArrow(_byte_joiner(os.path.basename(ranks_path)), schema)
