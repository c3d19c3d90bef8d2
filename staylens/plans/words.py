"""Word-count jobs over titles and review comments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylens.operators import words as ops
from staylens.operators.interactions import listing_neighbourhood_join, neighbourhood_keys
from staylens.sources import tables


def listing_name_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing titles split into lower-case words."""
    return ops.name_tokens(tables.listings(spark, data_dir))


def top_name_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 25 most frequent title words."""
    return ops.top_words(ops.name_tokens(tables.listings(spark, data_dir)), 25)


def name_word_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word-cloud terms of titles with relative weights."""
    return ops.word_weights(tables.listings(spark, data_dir))


def top_review_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most frequent words of all review comments."""
    return ops.top_words(ops.comment_words(tables.reviews(spark, data_dir)), 100)


def approx_top_review_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate frequent comment words in one bounded-memory pass."""
    return ops.approx_top_words(ops.comment_word_lists(tables.reviews(spark, data_dir)), 100)


def review_script_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writing systems of review comments per year: the guest mix over time."""
    return ops.review_script_mix(tables.reviews(spark, data_dir))


def review_script_mix_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writing systems of review comments per known district and year."""
    keys = neighbourhood_keys(tables.neighbourhoods(spark, data_dir))
    listing_keys = listing_neighbourhood_join(tables.listings(spark, data_dir), keys)
    return ops.review_script_mix_by_district(tables.reviews(spark, data_dir), listing_keys)


def name_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-word terms of listing titles for the word cloud."""
    return ops.phrases(tables.listings(spark, data_dir))
