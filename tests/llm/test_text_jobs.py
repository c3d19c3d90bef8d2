"""Training-text operators against brute force, on small rows made up for each test."""

from __future__ import annotations

import hashlib
import os
import random
import tracemalloc
import zlib
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from staylens.llm import bpe, byte_string_dedup, embedding_dedup, line_dedup, mixing, outliers, passage_dedup
from staylens.llm import simhash, token_records, toxicity

SCHEMA = "doc_id bigint, text string, lang string, source string, start string, _gone_id int"


def _documents() -> list[tuple]:
    """Made-up texts with copies, shared passages, nulls, empty and long ones, and clashing column names."""
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdeé", k=draw.randint(1, 7))) for _ in range(400)]
    passage = " ".join(draw.choices(words, k=70))
    texts = [" ".join(draw.choices(words, k=draw.randint(60, 200))) for _ in range(24)]
    texts += [texts[3], texts[3] + " end", f"{texts[5]}\n{passage} x", f"y  {passage}\n{texts[6]}", f"{passage}\t{passage}",
              None, "", "   ", "\n\n", "one", "Tab\tand\x0bfeed", "don't  stop   <|endoftext|> 12345 \n ok", "字" * 300,
              "w" * 5000, " ".join(draw.choices(words, k=20_000)), "ab" * 400]
    return [(i * 7, text, ("de", "en", None)[i % 3], ("b", "a", None)[i % 3], "s", 1) for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return _documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _texts(rows) -> dict[int, str]:
    return {row[0]: row[1] or "" for row in rows}


def test_bpe_ids_equal_those_of_the_whole_text(docs, rows, nothing):
    path = _vocabulary("byte_bpe_multi_50k.tiktoken")
    plain = tiktoken.Encoding("plain", pat_str=bpe.WORD_PATTERN, mergeable_ranks=bpe.read_ranks(path), special_tokens={})
    decoded = bpe.decode_documents(bpe.encode_documents(docs, path, block_chars=20_000), path).collect()
    texts = _texts(rows)
    assert sorted(row["doc_id"] for row in decoded) == sorted(texts)
    for row in decoded:
        assert row["ids"] == plain.encode_ordinary(texts[row["doc_id"]])
        assert bytes(row["decoded"]).decode() == texts[row["doc_id"]]
    assert bpe.encode_documents(nothing, path).count() == 0


def test_bpe_shuffles_words_but_no_documents(docs):
    encoded = bpe.encode_documents(docs, _vocabulary("byte_bpe_multi_50k.tiktoken"))
    plan = encoded._jdf.queryExecution().executedPlan().toString()
    to_documents = plan[:plan.index("FileScan")]
    assert "doc_ids" in to_documents and "Exchange" not in to_documents


def test_bpe_splitter_never_holds_a_block_as_single_words(monkeypatch):
    monkeypatch.setattr(bpe.TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 0))
    texts = ["ab cd " * 500] * 300
    batch = pa.record_batch([pa.array(range(300)), pa.array(texts)], ["doc_id", "text"])
    tracemalloc.start()
    try:
        blocks = list(bpe._word_splitter(bpe.WORD_PATTERN, 4, 10_000_000)(iter([batch])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert blocks[0].column("n_words")[0].as_py() == [1001] * 300
    assert peak < 12 * sum(map(len, texts))


def test_record_encoder_learns_a_word_once_and_equals_whole_texts():
    encoder = token_records._Encoder(_vocabulary("byte_bpe_50k.json"))
    encoder.encode(["The cat, a cat. My cat!\ncat", "cat: cat"], 0)
    assert {part for part in encoder.known if "cat" in part} == {" cat", "cat"}
    # Made-up texts of words, punctuation and every kind of white space.
    draw = random.Random(5)
    signs = ["a", "The", "é", "字", "1", "²", " ", " ", "  ", "\n", "\r\n", "\t", "\xa0", "\x1c", "\x85", ".", ",", "!", "'", "'s", "_", "😀"]
    texts = ["".join(draw.choices(signs, k=draw.randint(0, 12))) for _ in range(5000)]
    for text, payload in zip(texts, encoder.encode(texts, 0), strict=True):
        ids = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(payload, encoder.id_type).tolist() == [*ids, 0], repr(text)


def test_record_encoder_sends_no_plain_word_through_the_whole_tokenizer():
    encoder = token_records._Encoder(_vocabulary("byte_bpe_50k.json"))
    plain, sent = encoder.tokenizer, []

    class Watched:
        model = plain.model

        def encode_batch_fast(self, texts, **options):
            sent.extend(texts)
            return plain.encode_batch_fast(texts, **options)

    encoder.tokenizer = Watched()
    text = "Words (some été) stand-alone, 12words\nor \"quoted\" жук."
    assert np.frombuffer(encoder.encode([text], 0)[0], encoder.id_type).tolist() == [*plain.encode(text).ids, 0]
    assert sent and not any(char.isalpha() for char in "".join(sent))


def test_record_encoder_cuts_beside_rare_characters_as_the_tokenizer_does():
    encoder = token_records._Encoder(_vocabulary("byte_bpe_50k.json"))
    # Made-up texts; some of these characters changed their kind between versions of Unicode.
    draw = random.Random(8)
    signs = ["a", " ", " ", "\n", "'", "'t", "ß", "\u0301", "\u0663", "\u2177", "\u180e", "\u200b", "\u2028", "\u3000", "\u1c89", "\ua7dc", "𝒜", "."]
    texts = ["".join(draw.choices(signs, k=draw.randint(0, 8))) for _ in range(5000)]
    for text, payload in zip(texts, encoder.encode(texts, 0), strict=True):
        ids = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(payload, encoder.id_type).tolist() == [*ids, 0], repr(text)


def test_token_records_round_trip(spark, docs, rows, nothing, tmp_path):
    path, texts, start = _vocabulary("byte_bpe_50k.json"), _texts(rows), 0
    token_records.write_token_records(docs, path, f"{tmp_path}/records", file_text_bytes=50_000)
    index = token_records.read_index(spark, f"{tmp_path}/records")
    read = {row["doc_id"]: row for row in token_records.read_token_records(
        index.orderBy("length"), f"{tmp_path}/records").collect()}
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    for doc_id in sorted(texts):
        ids = [*tokenizer.encode(texts[doc_id], add_special_tokens=False).ids, 0]
        assert (read[doc_id]["start"], read[doc_id]["n_tokens"]) == (start, len(ids))
        assert np.frombuffer(read[doc_id]["ids"], "<u4").tolist() == ids
        start += len(ids)
    token_records.write_token_records(nothing, path, f"{tmp_path}/none")
    assert token_records.read_index(spark, f"{tmp_path}/none").count() == 0


def test_damaged_record_is_noticed():
    record = bytearray(token_records.frame(b"\x01\x00\x02\x00"))
    assert bytes(token_records.unframe(memoryview(record))) == b"\x01\x00\x02\x00"
    record[13] ^= 1
    with pytest.raises(ValueError):
        token_records.unframe(memoryview(record))


@pytest.mark.parametrize("max_bits", [0, 2, 5])
def test_close_fingerprints(spark, max_bits):
    draw = random.Random(max_bits)
    values = {draw.getrandbits(64) for _ in range(60)}
    values |= {value ^ sum(1 << bit for bit in draw.sample(range(64), draw.randint(1, 6))) for value in values for _ in range(3)}
    signed = [value - (1 << 64) if value >> 63 else value for value in values]
    found = simhash.close_pairs(spark.createDataFrame([(v,) for v in signed], "fingerprint bigint"), max_bits).collect()
    expected = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= max_bits}
    assert {tuple(pair) for pair in found} == expected and len(found) == len(expected)


def test_near_duplicates_keep_the_first(docs, rows, nothing):
    groups = {row["doc_id"]: row["component_id"] for row in simhash.near_duplicate_groups(docs).collect()}
    ids = [row[0] for row in rows]
    assert groups[ids[24]] == groups[ids[3]] == ids[3]
    wordless = [row[0] for row in rows if not (row[1] or "").split()]
    assert {groups[i] for i in wordless} == {wordless[0]}
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {row["doc_id"] for row in kept.collect()} == {i for i, first in groups.items() if i == first}
    assert simhash.near_duplicate_groups(nothing).count() == 0


def test_repeated_passages(docs, rows, nothing):
    first, texts = {}, {i: text.encode().split() for i, text in _texts(rows).items()}
    for doc_id, words in sorted(texts.items()):
        for at in range(len(words) - 49):
            first.setdefault(tuple(words[at:at + 50]), doc_id)
    result = passage_dedup.remove_repeated_passages(docs).collect()
    assert len(result) == len(rows) and sum(row["n_removed"] for row in result) > 200
    for row in result:
        words, gone = texts[row["doc_id"]], set()
        for at in range(len(words) - 49):
            if first[tuple(words[at:at + 50])] < row["doc_id"]:
                gone.update(range(at, at + 50))
        assert row["kept"].encode() == b" ".join(word for i, word in enumerate(words) if i not in gone)
        assert (row["n_words"], row["n_removed"]) == (len(words), len(gone))
    assert passage_dedup.remove_repeated_passages(nothing).count() == 0


@pytest.mark.parametrize("runs_per_part", [256, 1])
def test_repeated_byte_strings(docs, rows, nothing, monkeypatch, runs_per_part):
    monkeypatch.setattr(byte_string_dedup, "RUNS_PER_PART", runs_per_part)
    first, texts = {}, {i: text.encode() for i, text in _texts(rows).items()}
    for doc_id, data in sorted(texts.items()):
        for at in range(len(data) - 99):
            first.setdefault(data[at:at + 100], (doc_id, at))
    for row in byte_string_dedup.remove_repeated_strings(docs).collect():
        data = texts[row["doc_id"]]
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 99):
            if first[data[at:at + 100]] < (row["doc_id"], at):
                gone[at:at + 100] = True
        assert bytes(row["kept"]) == np.frombuffer(data, np.uint8)[~gone].tobytes()
        assert (row["n_bytes"], row["n_removed"]) == (len(data), gone.sum())
        assert row["n_spans"] == (np.diff(gone.astype(int), prepend=0) == 1).sum()
    assert byte_string_dedup.remove_repeated_strings(nothing).count() == 0


def test_repeated_lines(spark, nothing):
    texts = ["a b c d e f\nx y\n\nx y", "a b c d e f\na b Q d e f\nb c d e f", None, "a b c d e f g\nx z\n q r s t u v",
             "c d e f\nq r s u v t", "", "q r s t u v"]
    frame = spark.createDataFrame([(i, text, 9, "k") for i, text in enumerate(texts)],
                                  "doc_id bigint, text string, line int, gone string")
    cut = line_dedup.without_repeated_lines(frame)
    assert cut.columns == frame.columns
    assert [row["text"] for row in cut.orderBy("doc_id").collect()] == [
        "a b c d e f\nx y\n", "", None, "x z\n q r s t u v", "c d e f\nq r s u v t", "", ""]
    assert line_dedup.without_repeated_lines(nothing).count() == 0


def test_repeated_rows_keep_their_byte_strings(spark):
    draw = random.Random(2)
    shared, *ends = ("".join(draw.choices("abcdefgh ", k=size)) for size in (160, 90, 90))
    texts = [(1, shared + ends[0]), (1, shared + ends[0]), (2, ends[1] + shared)]
    cut = byte_string_dedup.remove_repeated_strings(spark.createDataFrame(texts, "doc_id bigint, text string")).collect()
    assert sorted((row["doc_id"], bytes(row["kept"]).decode()) for row in cut) == [*texts[:2], (2, ends[1])]


def _within_one_edit(a: list[str], b: list[str]) -> bool:
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return len(b) - len(a) < 2 and a[same + (len(a) == len(b)):] == b[same + 1:]


def test_lines_one_word_apart(spark):
    draw = random.Random(12)
    lines = []
    for size in [4, 5, 6, 7, 9, 10, 14, 21, 30] * 6:
        first = draw.choices("abcdefghijklmnopqrstuvwxyz", k=size)
        lines.append(first)
        for edits in (1, 1, 2):
            copy = first.copy()
            for _ in range(edits):
                at = draw.randrange(len(copy))
                copy[at:at + draw.choice((0, 1, 1))] = draw.choice(([], ["X"], ["Y"]))
            lines.append(copy)
    draw.shuffle(lines)
    kept = [line for i, line in enumerate(lines) if not any(
        line == other or min(len(line), len(other)) >= 5 and _within_one_edit(line, other) for other in lines[:i])]
    assert len(kept) < len(lines) * 0.7
    frame = spark.createDataFrame([(i, " ".join(line)) for i, line in enumerate(lines)], "doc_id bigint, text string")
    frame = frame.union(frame.limit(20))  # repeated rows get the same result
    cut = line_dedup.without_repeated_lines(frame).distinct().orderBy("doc_id").collect()
    assert [row["text"] for row in cut if row["text"]] == [" ".join(line) for line in kept]


def test_three_half_keys_find_every_line_one_word_apart(spark):
    draw = random.Random(5)
    pairs = []
    for size in range(5, 14):
        words = [f"w{i}" for i in range(size)]
        for at in range(size):
            pairs += [(words, words[:at] + ["X"] + words[at + 1:]), (words, words[:at] + ["X"] + words[at:])]
    blanks = [" ", "  ", "\t", " \r", "\v\f"]
    lines = [(i, copy, 0, "".join(word + draw.choice(blanks) for word in line), 2 * i + copy, 0)
             for i, pair in enumerate(pairs) for copy, line in enumerate(pair)]
    frame = spark.createDataFrame(lines, "doc bigint, copy int, line int, text string, h1 bigint, h2 int")
    keys = {(row["first"]["doc"], row["first"]["copy"]): set(row["first"]["halves"])
            for row in line_dedup._distinct_lines(frame, 5).collect()}
    assert all(keys[i, 0] & keys[i, 1] for i in range(len(pairs)))
    assert max(map(len, keys.values())) == 3


def test_mix_meets_its_targets(docs, rows, nothing):
    mix = mixing.mix_documents(docs, blocks=8)
    result = sorted(map(tuple, mix.collect()))
    assert result == sorted(map(tuple, mixing.mix_documents(docs.repartition(5), blocks=8).collect()))
    sizes = {row[0]: len((row[1] or "").encode().split()) for row in rows}
    assert {row[0]: row[2] for row in result} == sizes
    sources = {row[0]: row[3] for row in rows}
    for source in ("a", "b", None):
        own = [row for row in result if sources[row[0]] == source]
        assert abs(sum(row[2] * len(row[5]) for row in own) - own[0][4]) <= max(row[2] for row in own)
        assert all(len(row[5]) <= 2 for row in own)
    assert sum({sources[row[0]]: row[4] for row in result}.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert mixing.mixed_documents(docs).count() == sum(len(row[5]) for row in mixing.mix_documents(docs).collect())
    assert mixing.mix_documents(nothing).count() == 0


def test_mix_shuffles_the_documents_of_every_shard(spark):
    docs = spark.range(600).selectExpr("id as doc_id", "concat('one two ', id) as text", "if(id < 400, 'a', 'b') as source")
    docs = docs.union(docs.where("doc_id < 50"))  # repeated rows have places of their own
    mix = mixing.mix_documents(docs, shard_levels=1, blocks=8).collect()
    shards = {0: {}, 1: {}}
    for row in mix:
        assert len(row["places"]) == len(row["shards"])
        for shard, place in zip(row["shards"], row["places"]):
            assert shards[shard].setdefault(place, row["doc"]) == row["doc"]
    assert sum(map(len, shards.values())) == sum(len(row["shards"]) for row in mix)
    for order in shards.values():
        assert sorted(order) == list(range(len(order)))
        ids = [order[place] for place in range(len(order))]
        # Neighbours are of one source as often as chance has it, and half of them ascend.
        share = sum(i < 400 for i in ids) / len(ids)
        equal = sum((a < 400) == (b < 400) for a, b in zip(ids, ids[1:])) / len(ids)
        assert abs(equal - share ** 2 - (1 - share) ** 2) < 0.12
        assert 0.4 < sum(a < b for a, b in zip(ids, ids[1:])) / len(ids) < 0.6
    unique = docs.distinct()
    places = {}
    for row in mixing.mix_documents(unique, shard_levels=0, blocks=8).collect():
        places.update(dict.fromkeys(row["places"], row["doc"]))
    mixed = mixing.mixed_documents(unique, shard_levels=0, blocks=8)
    parts = [[row["doc_id"] for row in part] for part in mixed.rdd.glom().collect()]
    assert sorted(sum(parts, [])) == sorted(places.values())
    at = {}
    for place, doc in sorted(places.items()):
        at.setdefault(doc, []).append(place)
    for part in parts:
        last = -1
        for doc in part:
            last = next(place for place in at[doc] if place > last)


def test_odd_texts_are_outliers(spark, nothing):
    draw = random.Random(8)
    texts = [" ".join("".join(draw.choices("abcdefgh", k=draw.randint(2, 8))) for _ in range(draw.randint(30, 300)))
             for _ in range(200)]
    odd = {7: " ".join(word + "###" for word in texts[7].split()), 9: "too short", 11: "same five words again here " * 20, 13: None}
    frame = spark.createDataFrame([(i, odd.get(i, text), ("xx", None)[i % 2], "s") for i, text in enumerate(texts)],
                                  "doc_id bigint, text string, lang string, source string")
    verdicts = {row["doc_id"]: row for row in outliers.judge_documents(frame).collect()}
    assert {i for i, row in verdicts.items() if not row["kept"]} == set(odd)
    assert {i for i, row in verdicts.items() if row["base_failed"]} == {9, 11, 13}
    assert outliers.judge_documents(nothing).count() == 0


def test_embedding_links(spark):
    draw = np.random.default_rng(4)
    base = draw.normal(size=(40, 16))
    vectors = [*base, *(base[:20] + draw.normal(size=(20, 16)) * 0.35), base[0], 3 * base[1]]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] * 16, [1.0, 2.0], []]
    frame = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
                                  + [(100 + i, v) for i, v in enumerate(odd)], "vec_id bigint, embedding array<double>")
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    component = np.arange(len(vectors))
    for _ in vectors:
        component = np.minimum(component, np.where(near, component[None, :], len(vectors)).min(axis=1))
    for row in embedding_dedup.link_embeddings(frame, chunk_vectors=16).collect():
        i = row["vec_id"]
        expected = (near[i].sum(), component[i]) if i < 100 else (0, i)
        assert (row["n_links"], row["component_id"], row["kept"]) == (*expected, expected[1] == i)
    assert embedding_dedup.link_embeddings(frame.where("vec_id < 0")).count() == 0


def test_vectors_without_an_id_are_linked(spark):
    rows = [(None, [1.0, 0.0]), (3, [1.0, 0.01]), (None, [0.0, 1.0])]
    links = embedding_dedup.link_embeddings(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")).collect()
    assert sorted(map(tuple, links), key=str) == [(3, 1, None, False), (None, 0, None, True), (None, 1, None, True)]


def test_toxicity_on_held_out_texts():
    draw = random.Random(6)
    syllables = ["ba", "ke", "li", "mo", "nu", "ra", "so", "ti"]
    # Made-up insults, in text that is otherwise random.
    insults = ["gruffwit", "zopplehead", "vexbrain"]

    def text(toxic: bool, write=str) -> str:
        words = ["".join(draw.choices(syllables, k=draw.randint(1, 4))) for _ in range(80)]
        for at in draw.sample(range(80), 4 if toxic else 0):
            words[at] = write(draw.choice(insults))
        return " ".join(words)

    model = toxicity.train([text(True) for _ in range(60)], [text(False) for _ in range(300)])
    assert (model.scores([text(True) for _ in range(50)]) >= 0.5).mean() > 0.95
    assert (model.scores([text(True, ".".join) for _ in range(50)]) >= 0.5).mean() > 0.9
    assert (model.scores([text(False) for _ in range(200)] + ["", "x"]) >= 0.5).mean() < 0.03
    assert (toxicity.train([], ["nothing to learn"]).scores(["anything"]) < 0.5).all()


def test_toxicity_of_tables(spark, nothing):
    draw = random.Random(9)
    # Made-up words; the last one is the insult.
    words = ["".join(draw.choices("bcdklmnrst", k=2)) + draw.choice("aeiou") + draw.choice("lmnrst") for _ in range(60)]
    texts = [" ".join(draw.choices(words, k=40) + ["grobblesnout"] * (2 * (i % 4 == 0))) for i in range(240)]
    rows = [(i, text, i % 4, "x") for i, text in enumerate(texts)]
    rows += [rows[0]] * 30 + [(900, None, 0, "x"), (901, "", 0, "x"), (None, texts[0], 0, "x"), (902, "long " * 8000 + texts[0], 0, "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int, at string").repartition(3)
    labels = spark.createDataFrame([(i, int(i % 4 == 0), 1) for i in range(200)] + [(5, None, 1), (None, 1, 1), (900, 1, 1)],
                                   "doc_id bigint, toxic int, quality int")
    toxic, clean = toxicity.labelled_sample(docs, labels)
    assert sorted(toxic) == sorted(texts[0:200:4]) and len(clean) == 150
    model = toxicity.fit(docs, labels)
    scores = toxicity.score(docs, model).collect()
    assert len(scores) == len(rows)
    assert all((row["score"] >= 0.5) == (row["doc_id"] in (None, 902) or row["doc_id"] < 900 and row["doc_id"] % 4 == 0) for row in scores)
    kept = toxicity.drop_toxic(docs, model)
    assert kept.columns == docs.columns
    assert {row["doc_id"] for row in kept.collect() if row["doc_id"] is not None} == {*(i for i in range(240) if i % 4), 900, 901}
    assert toxicity.score(nothing, toxicity.fit(nothing, labels)).count() == 0


def test_sample_does_not_grow_with_the_table(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "SAMPLE_TOXIC", 5)
    monkeypatch.setattr(toxicity, "SAMPLE_CLEAN", 50)
    docs = spark.range(3000).selectExpr("id as doc_id", "concat('text ', id) as text")
    toxic, clean = toxicity.labelled_sample(docs, docs.selectExpr("doc_id", "int(doc_id % 3 = 0) as toxic"))
    assert (len(toxic), len(clean)) == (5, 50)


def test_checksums_are_masked():
    crc = zlib.crc32(b"data")
    assert token_records.masked_crc(b"data") == (((crc >> 15) | (crc << 17)) + 0xA282EAD8) % (1 << 32)
    assert hashlib.sha256(token_records.frame(b"")).digest() and len(token_records.frame(b"")) == 16
