"""Token ids as length-delimited binary records, with an offset index for shuffled reads.

A data set is a folder with record files and an ``index`` table.  A record is

    length      8 bytes, little-endian: bytes of ids
    check       4 bytes: masked CRC-32 of the length field
    ids         2 bytes each, little-endian; 4 if the vocabulary needs them
    check       4 bytes: masked CRC-32 of the ids

The mask (rotate right by 15 bits, add a constant) keeps a checksum of data
that itself holds checksums meaningful.  The index has one row per record:
document, file, offset, length and the tokens before it in its file.  Files
are numbered in ascending order of the documents they hold.
"""

from __future__ import annotations

import functools
import itertools
import os
import struct
import unicodedata
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# Bytes of text per record file.
FILE_TEXT_BYTES = 96_000_000

_MASK_DELTA = 0xA282EAD8
_INDEX_SCHEMA = ("doc_id bigint, file string, file_number int, offset bigint, length bigint, "
                 "id_bytes int, n_tokens bigint, tokens_before bigint")
_TEXTS_AT_ONCE = 3_000_000
_READ_AT_ONCE = 4_000_000
_KNOWN_PARTS = 400_000

# Kinds of characters; 0 stands for those that a version of Unicode may see differently.
_LETTER, _DIGIT, _SIGN, _SPACE = 1, 2, 3, 4


def masked_crc(data: bytes) -> int:
    """CRC-32 of ``data``, rotated right by 15 bits plus a constant."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + _MASK_DELTA) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return b"".join((length, struct.pack("<I", masked_crc(length)), payload, struct.pack("<I", masked_crc(payload))))


def unframe(record: memoryview) -> memoryview:
    """The payload of one framed record; raises ``ValueError`` when a checksum or length is wrong."""
    length, check = struct.unpack_from("<QI", record)
    payload = record[12:-4]
    if check != masked_crc(record[:8]) or length != len(payload):
        raise ValueError("damaged record length")
    if struct.unpack("<I", record[-4:])[0] != masked_crc(payload):
        raise ValueError("damaged record")
    return payload


@functools.cache
def _kinds() -> np.ndarray:
    """The kind of every character below 2**16."""
    old, kinds = unicodedata.ucd_3_2_0.category, np.zeros(1 << 16, np.uint8)
    for code, char in enumerate(map(chr, range(1 << 16))):
        category = unicodedata.category(char)
        if char.isspace():
            kinds[code] = 0 if "\x1c" <= char <= "\x1f" else _SPACE
        elif category[0] == old(char)[0] and category != "Cn":
            kinds[code] = {"L": _LETTER, "N": _DIGIT}.get(category[0], _SIGN)
    return kinds


def _byte_kinds(data: np.ndarray) -> np.ndarray:
    """For every byte of UTF-8 the kind of its character."""
    kinds = np.where(np.arange(256) < 128, _kinds()[:256], 0).astype(np.uint8)[data]
    two = np.flatnonzero(data & 0xE0 == 0xC0)
    kinds[two] = kinds[two + 1] = _kinds()[(data[two] & 31).astype(np.int32) << 6 | data[two + 1] & 63]
    three = np.flatnonzero(data & 0xF0 == 0xE0)
    kinds[three] = kinds[three + 1] = kinds[three + 2] = _kinds()[
        (data[three] & 15).astype(np.int32) << 12 | (data[three + 1] & 63).astype(np.int32) << 6 | data[three + 2] & 63]
    return kinds


def _buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Where the strings of a fresh array start and end, and their bytes."""
    _, ends, data = strings.buffers()
    ends = np.frombuffer(ends, np.int64)[:len(strings) + 1] if len(strings) else np.zeros(1, np.int64)
    return ends, np.frombuffer(data or b"", np.uint8)[:ends[-1]]


def _cut(texts: list[str]) -> tuple[pa.Array, np.ndarray]:
    """Texts cut where byte-level BPE never joins what is left and right: pieces, and how many each text has.

    A piece is mostly one word with the space before it, or punctuation.
    """
    strings = pa.array(texts, pa.large_string())
    ends, data = _buffers(strings)
    kinds, blank = _byte_kinds(data), data == ord(" ")
    solid = (kinds != 0) & (kinds != _SPACE)
    cut = np.zeros(len(data), bool)
    # Between two kinds, but not inside "'s".
    cut[1:] = ((kinds[1:] != kinds[:-1]) & solid[:-1] & (kinds[1:] != 0)
               & ~((data[:-1] == ord("'")) & (kinds[1:] == _LETTER)))
    # After a single line break or tab.
    cut[2:] |= solid[:-2] & (kinds[1:-1] == _SPACE) & ~blank[1:-1] & solid[2:]
    # Before a space that belongs to what follows it in its text.
    last = blank[:-1] & solid[1:]
    inner = ends[1:-1]
    last[inner[(inner > 0) & (inner < len(data))] - 1] = False
    cut[:-1] |= last
    cut[ends[:-1][ends[:-1] < len(data)]] = True
    starts = np.flatnonzero(cut)
    pieces = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(np.append(starts, len(data))), strings.buffers()[2])
    return pieces, np.diff(np.searchsorted(starts, ends))


def _byte_names() -> dict[int, str]:
    """The characters by which byte-level vocabularies write bytes: printable ones as they are, the others from 256 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = itertools.count(256)
    return {byte: chr(byte if byte in plain else next(others)) for byte in range(256)}


class _Encoder:
    """Encodes many texts at a time; each distinct part of them goes through the tokenizer once."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.id_type = np.dtype("<u2" if max(self.tokenizer.get_vocab().values()) < 1 << 16 else "<u4")
        self.byte_names = _byte_names()
        self.known: dict[str, bytes] = {}

    def _learn(self, pieces: list[str], ids: Iterable[list[int]]) -> None:
        ids = list(ids)
        ends = (np.cumsum([len(own) for own in ids], dtype=np.int64) * self.id_type.itemsize).tolist()
        data = np.fromiter(itertools.chain.from_iterable(ids), self.id_type).tobytes()
        self.known.update(zip(pieces, map(data.__getitem__, map(slice, [0, *ends], ends))))

    def _learn_words(self, words: list[str]) -> None:
        """Letters with or without a space before them: there is nothing to split, so the merges alone do."""
        names, tokenize = self.byte_names, self.tokenizer.model.tokenize
        named = "\n".join(words).encode().decode("latin-1").translate(names).split(names[ord("\n")])
        self._learn(words, ([token.id for token in tokenize(word)] for word in named))

    def _ids_of(self, pieces: pa.Array) -> list[bytes]:
        """The ids of distinct pieces."""
        if len(self.known) > _KNOWN_PARTS:
            self.known.clear()
        own, known = pieces.to_numpy(zero_copy_only=False).tolist(), self.known
        new = [number for number, piece in enumerate(own) if piece not in known]
        if new:
            ends, data = _buffers(pieces)
            letters = _byte_kinds(data) == _LETTER
            letters[ends[:-1]] |= data[ends[:-1]] == ord(" ")
            is_word = np.logical_and.reduceat(letters, ends[:-1]).tolist()
            if words := [own[number] for number in new if is_word[number]]:
                self._learn_words(words)
            rest = [own[number] for number in new if not is_word[number]]
            self._learn(rest, (found.ids for found in self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)))
        return list(map(known.__getitem__, own))

    def encode(self, texts: list[str], end_id: int) -> list[bytes]:
        pieces, counts = _cut(texts)
        coded = pieces.dictionary_encode()
        ids = pa.array([*self._ids_of(coded.dictionary), np.array([end_id], self.id_type).tobytes()], pa.large_binary())
        # Taking the pieces' ids in order lays them side by side: a text's ids are one slice.
        taken = ids.take(pa.array(np.insert(coded.indices.to_numpy(), np.cumsum(counts), len(ids) - 1)))
        ends = np.frombuffer(taken.buffers()[1], np.int64)[np.concatenate([[0], np.cumsum(counts + 1)])].tolist()
        data = memoryview(taken.buffers()[2])
        return [bytes(data[start:stop]) for start, stop in zip(ends, ends[1:])]


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list]]:
    ids, texts, size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids.append(doc_id)
            texts.append(text.as_py() or "")
            size += len(texts[-1])
            if size >= _TEXTS_AT_ONCE:
                yield ids, texts
                ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def _file_writer(folder: str, tokenizer_file: str, end_id: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(SparkFiles.get(tokenizer_file))
        number, width = TaskContext.get().partitionId(), encoder.id_type.itemsize
        # A repeated attempt writes a file of its own; the index names only
        # the files of attempts that ended well.
        name = f"ids-{number:06d}-{uuid.uuid4().hex}.bin"
        store, path = pyarrow.fs.FileSystem.from_uri(folder)
        groups = _texts(batches)
        if (first := next(groups, None)) is None:
            return
        with store.open_output_stream(f"{path}/{name}") as out:
            offset = before = 0
            for doc_ids, texts in itertools.chain([first], groups):
                payloads = encoder.encode(texts, end_id)
                for payload in payloads:
                    out.write(frame(payload))
                lengths = np.array([len(payload) + 16 for payload in payloads])
                tokens = (lengths - 16) // width
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, pa.int64()), pa.array([name] * len(texts)),
                     pa.array(np.full(len(texts), number, np.int32)), pa.array(offset + np.cumsum(lengths) - lengths),
                     pa.array(lengths), pa.array(np.full(len(texts), width, np.int32)), pa.array(tokens),
                     pa.array(before + np.cumsum(tokens) - tokens)],
                    ["doc_id", "file", "file_number", "offset", "length", "id_bytes", "n_tokens", "tokens_before"])
                offset, before = offset + int(lengths.sum()), before + int(tokens.sum())
    return write


def write_token_records(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int = 0,
                        file_text_bytes: int = FILE_TEXT_BYTES) -> None:
    """Encodes every whole text and writes it, in ascending ``doc_id`` order, below ``folder``.

    ``folder`` must be new and in storage that all executors reach.  Each
    document ends with ``end_id``; a null or empty text is that id alone.  Rows
    with a null ``doc_id`` come first, repeated rows next to each other.
    """
    spark = docs.sparkSession
    spark.sparkContext.addFile(tokenizer_path)
    store, path = pyarrow.fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    files = -(-size // file_text_bytes) or 1
    ordered = texts.repartitionByRange(files, "doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(_file_writer(folder, os.path.basename(tokenizer_path), end_id), _INDEX_SCHEMA).write.parquet(
        f"{folder}/index")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record, with ``start``: the tokens of all records before it."""
    index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")
    # One row per file goes through the single-task running total.
    files = index.groupBy("file_number").agg(F.sum("n_tokens").alias("_n"))
    earlier = Window.orderBy("file_number").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file_number", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    return index.join(files, "file_number").withColumn("start", F.col("_before") + F.col("tokens_before")).drop("_before")


def _file_reader(folder: str):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = pyarrow.fs.FileSystem.from_uri(folder)
        open_name, file = None, None
        for batch in batches:
            names, offsets, lengths = (batch.column(name).to_pylist() for name in ("file", "offset", "length"))
            first = 0
            while first < len(batch):
                # Records that lie side by side are read together.
                last = first + 1
                while (last < len(batch) and names[last] == names[first] and offsets[last] == offsets[last - 1]
                       + lengths[last - 1] and offsets[last] + lengths[last] - offsets[first] <= _READ_AT_ONCE):
                    last += 1
                if names[first] != open_name:
                    open_name, file = names[first], store.open_input_file(f"{path}/{names[first]}")
                data = memoryview(file.read_at(offsets[last - 1] + lengths[last - 1] - offsets[first], offsets[first]))
                own = batch.slice(first, last - first)
                payloads = [bytes(unframe(data[at - offsets[first]:at - offsets[first] + length]))
                            for at, length in zip(offsets[first:last], lengths[first:last])]
                if own.column("id_bytes")[0].as_py() == 2:
                    payloads = [np.frombuffer(payload, "<u2").astype("<u4").tobytes() for payload in payloads]
                yield pa.RecordBatch.from_arrays(
                    [own.column("doc_id"), own.column("start"), own.column("n_tokens"), pa.array(payloads, pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])
                first = last
    return read


def read_token_records(index: DataFrame, folder: str) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids`` of the records that ``index`` lists.

    ``index`` is ``read_index`` or any rows of it in any order, such as a
    shuffled sample; ``ids`` are little-endian 4-byte integers.  Every record's
    checksums are verified; a damaged one raises an error.
    """
    wanted = index.select("doc_id", "start", "n_tokens", "file", "offset", "length", "id_bytes")
    return wanted.mapInArrow(_file_reader(folder), "doc_id bigint, start bigint, n_tokens bigint, ids binary")
