"""Named jobs over a table folder: ``job(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm import bpe, byte_string_dedup, embedding_dedup, lexical_search, line_dedup, mixing, neighbour_graph
from staylens.llm import outliers, passage_dedup, simhash, token_records, toxicity
from staylens.llm.keys import original_id
from staylens.session import fresh_work_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents as token records and reads them back: position, length and checksum of each."""
    folder = fresh_work_dir(spark, "token-records")
    token_records.write_token_records(_table(spark, data_dir, "documents"), _vocabulary("byte_bpe_50k.json"), folder)
    records = token_records.read_token_records(token_records.read_index(spark, folder), folder)
    return records.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash and the group of near-duplicates it belongs to."""
    groups = simhash.near_duplicate_groups(_table(spark, data_dir, "documents"), shingle_words=3, max_bits=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encodes all documents and decodes them again: token count and digests of ids and bytes."""
    ranks = _vocabulary("byte_bpe_multi_50k.tiktoken")
    decoded = bpe.decode_documents(bpe.encode_documents(_table(spark, data_dir, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Removes passages of 50 words that an earlier document has: words, words removed, digest of the rest."""
    cut = passage_dedup.remove_repeated_passages(_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_byte_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Removes strings of 100 bytes that stand earlier in the corpus: sizes, stretches removed, digest of the rest."""
    cut = byte_string_dedup.remove_repeated_strings(_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that stand earlier in the corpus, equal or one word apart."""
    cut = line_dedup.remove_repeated_lines(_table(spark, data_dir, "documents"))
    return cut.select(original_id(), "text", "n_lines", "n_removed")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the weighted mix of sources takes from each document, and where they stand in the output shards."""
    mix = mixing.mix_documents(_table(spark, data_dir, "documents"))
    return mix.select(original_id(), "size", "source_size", "target",
                      (F.col("size") * F.size("shards")).alias("taken"), "shards", "places")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    return outliers.judge_documents(_table(spark, data_dir, "documents")).drop("lang", "source")


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links between embeddings with a cosine of 0.9 or more, and the group each vector belongs to."""
    return embedding_dedup.link_embeddings(_table(spark, data_dir, "embeddings"))


def _held_out() -> Column:
    """A fifth of all documents, whose labels only measure models and never train them."""
    return F.crc32(F.encode(F.col("doc_id").cast("string"), "utf-8")) % 5 == 0


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table(spark, data_dir, "labels").where(~_held_out())


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores every document for toxicity; a fifth of the labels is held out to measure the scores."""
    documents = _table(spark, data_dir, "documents")
    scores = toxicity.score(documents, toxicity.fit(documents, training_labels(spark, data_dir)))
    return scores.select("doc_id", _held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 vectors with the largest inner product, for every twentieth embedding as a query against all."""
    vectors = _table(spark, data_dir, "embeddings")
    return neighbour_graph.search(neighbour_graph.build_index(vectors), vectors.where("vec_id % 20 = 0"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match the words of each benchmark item best."""
    return lexical_search.search(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
