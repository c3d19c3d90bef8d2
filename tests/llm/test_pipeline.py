"""The corpus pipeline as a whole, on small tables made up for the test."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline


@pytest.fixture(scope="module")
def corpus():
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdefghklmnoprstu", k=draw.randint(2, 9))) for _ in range(500)]
    texts = ["\n".join(" ".join(draw.choices(words, k=draw.randint(8, 20))) for _ in range(6)) for _ in range(160)]
    texts = [text + " snorklebrat " * (3 * (i % 8 == 0)) for i, text in enumerate(texts)]  # a made-up insult
    texts += [texts[1], texts[2] + " end", texts[3].split("\n")[0] + "\n" + texts[4], None, "", "one"]
    return [(i, text, ("en", None)[i % 2], ("a", "b", None)[i % 3], len(text or "")) for i, text in enumerate(texts)]


@pytest.mark.parametrize("with_size", [True, False])
def test_pipeline_from_documents_to_ids(spark, corpus, tmp_path, with_size):
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    docs = spark.createDataFrame(corpus + corpus[9:12], schema).selectExpr("*", "1 as gone", "'x' as shard")
    (docs if with_size else docs.drop("n_chars")).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i % 8 == 0 and i < 160), 1) for i in range(len(corpus))]
    spark.createDataFrame(labels, "doc_id bigint, toxic int, quality int").write.parquet(f"{tmp_path}/labels.parquet")

    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        before = docs
        docs = corpus_pipeline.stored(stage(spark, before, str(tmp_path)), name)
        kept[name] = {row["doc_id"]: row["text"] for row in docs.collect()}
        assert name == "byte_bpe" or docs.columns == before.columns
    toxic = {i for i in range(0, 160, 8)}
    assert not toxic & kept["toxicity"].keys() and len(kept["toxicity"]) == len(corpus) - len(toxic)
    assert kept["line_dedup"].keys() == kept["toxicity"].keys()
    assert kept["line_dedup"][160] == "" and kept["line_dedup"][163] is None
    assert {1, 2, 3, 4, 165} <= kept["simhash_near_dedup"].keys() and 164 not in kept["simhash_near_dedup"]
    assert kept["source_mixing"].keys() <= kept["simhash_near_dedup"].keys()
    # The ids decode to the text that went in.
    assert kept["byte_bpe"] == {i: text or "" for i, text in kept["source_mixing"].items()}


def test_pipeline_without_documents(spark, corpus, tmp_path):
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id bigint, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
