"""District recommendations from guest visit counts with matrix factorization.

Ratings are visit counts per (guest, district), treated as explicit ratings
and factorized with Spark ML's alternating least squares.  Spark ML needs
32-bit ids, while guest ids are 64-bit, so guests are first given dense
indexes in id order (computed without a global sort task) and mapped back
after scoring.  District ids are already dense.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.labels import run_date as stamp
from staylens.operators.joins import fits_broadcast
from staylens.operators.keys import dense_rank_index
from staylens.session import checkpoint_root

RANK = 10
MAX_ITER = 3
REG_PARAM = 0.01
SEED = 42
TOP_K = 5
TEST_FRACTION = 0.2
# Factor blocks, each one task's work: at least so many, and one more for every so many ratings.
LEAST_BLOCKS = 10
RATINGS_PER_BLOCK = 2_000_000

_INT_MAX = 2**31 - 1


def user_index(ratings: DataFrame) -> DataFrame:
    """(user, user_idx): dense 0-based index of every rated user, in id order."""
    return dense_rank_index(ratings, "user", "user_idx")


def indexed_ratings(ratings: DataFrame, index: DataFrame) -> DataFrame:
    """Ratings with 32-bit ``user_idx`` and ``item_idx`` for the factorization.

    Indexes are dense, so they fit 32 bits until there are more than 2^31
    guests; beyond that the cast fails loudly instead of wrapping around.
    """
    guard = F.when(F.col("user_idx") > _INT_MAX,
                   F.raise_error(F.lit("more than 2^31 users")))
    return (ratings.join(index, "user")
            .select("user", "item", "rating",
                    F.coalesce(guard.cast("int"), F.col("user_idx").cast("int")).alias("user_idx"),
                    F.col("item").cast("int").alias("item_idx")))


def als(rank: int = RANK, max_iter: int = MAX_ITER, reg_param: float = REG_PARAM, seed: int = SEED,
        num_blocks: int | None = None) -> ALS:
    """Explicit-feedback ALS on the indexed columns; unseen ids score nothing."""
    estimator = ALS(rank=rank, maxIter=max_iter, regParam=reg_param, implicitPrefs=False, seed=seed,
                    userCol="user_idx", itemCol="item_idx", ratingCol="rating",
                    coldStartStrategy="drop")
    if num_blocks:
        estimator = estimator.setNumUserBlocks(num_blocks).setNumItemBlocks(num_blocks)
    return estimator


def factor_blocks(n_ratings: int) -> int:
    """How many blocks of factors a model is fitted in.

    The starting factors depend on the blocks, so their number follows the
    ratings and never the cluster: equal ratings give equal models.
    """
    return max(LEAST_BLOCKS, -(-n_ratings // RATINGS_PER_BLOCK))


def fit(indexed: DataFrame, **params) -> ALSModel | None:
    """Fits the model; None when there are no ratings to learn from."""
    n_ratings = indexed.count()
    if not n_ratings:
        return None
    params.setdefault("num_blocks", factor_blocks(n_ratings))
    return als(**params).fit(indexed)


def predictions(model: ALSModel | None, indexed: DataFrame) -> DataFrame:
    """(user, item, rating, prediction) for every scorable rating; none without a model."""
    scored = model.transform(indexed) if model else indexed.where(F.lit(False)).withColumn("prediction", F.lit(0.0))
    return scored.select(F.col("user").cast("bigint"), F.col("item").cast("bigint"), "rating",
                         F.col("prediction").cast("double").alias("prediction"))


def squared_error(scored: DataFrame) -> DataFrame:
    """(n_ratings, mse) over scored ratings."""
    return scored.agg(F.count(F.lit(1)).alias("n_ratings"),
                      F.avg(F.pow(F.col("rating") - F.col("prediction"), 2)).alias("mse"))


# Item factor tables up to this many rows are broadcast to score users
# locally; larger ones meet the users in blocks.
ITEM_BROADCAST_LIMIT = 100_000
BLOCK_ITEMS = 50_000
BLOCK_USERS = 50_000

_BEST = "user_idx int, item bigint, rating double"
_RECS = "array<struct<item: bigint, rating: double>>"


# Scores held at a time: users are taken in blocks of this many user-item pairs.
SCORES_AT_ONCE = 4_000_000


def best_items(scores: np.ndarray, k: int) -> np.ndarray:
    """Columns of the ``k`` largest scores per row, best first, ties by smaller column."""
    k = min(k, scores.shape[1])
    least = np.partition(scores, -k, axis=1)[:, -k, None]
    best = np.argpartition(scores, -k, axis=1)[:, -k:]
    best = np.take_along_axis(best, np.lexsort((best, -np.take_along_axis(scores, best, axis=1)), axis=1), axis=1)
    # Where more items reach the last place than fit, the cut was arbitrary.
    for row in np.flatnonzero((scores >= least).sum(axis=1) > k):
        best[row] = np.argsort(-scores[row], kind="stable")[:k]
    return best


def _scored(users: pd.DataFrame, ids: np.ndarray, factors: np.ndarray, k: int) -> Iterator[pd.DataFrame]:
    """The ``k`` best items of each user, one row each; ``ids`` ascend."""
    block = max(1, SCORES_AT_ONCE // len(ids))
    for first in range(0, len(users), block):
        some = users.iloc[first:first + block]
        # Summed in double precision and then rounded, so that equal factors score alike wherever they stand.
        scores = (np.stack(some["features"].to_numpy()).astype(np.float64) @ factors.T).astype(np.float32)
        best = best_items(scores, k)
        yield pd.DataFrame({"user_idx": np.repeat(some["id"].to_numpy(np.int32), best.shape[1]), "item": ids[best].ravel(),
                            "rating": np.take_along_axis(scores, best, axis=1).ravel().astype(np.float64)})


def _item_arrays(items: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    items = items.sort_values("id")
    return items["id"].to_numpy(np.int64), np.stack(items["features"].to_numpy()).astype(np.float64)


def _score_partitions(items, k: int):
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield from _scored(batch, *items.value, k)
    return score


def _score_block(k: int):
    def score(users: pd.DataFrame, items: pd.DataFrame) -> pd.DataFrame:
        found = list(_scored(users, *_item_arrays(items), k)) if len(users) and len(items) else []
        return pd.concat(found) if found else pd.DataFrame({"user_idx": [], "item": [], "rating": []})
    return score


def best_scores(users: DataFrame, items: DataFrame, k: int, item_broadcast_limit: int = ITEM_BROADCAST_LIMIT) -> DataFrame:
    """(user_idx, recommendations): the ``k`` items with the largest factor products, best first.

    ``users`` and ``items`` hold ``id`` and ``features``.  Ties go to the smaller
    item id, however many items there are.  Item factors that are proven small
    are broadcast, and users are scored where they are; otherwise blocks of
    users meet blocks of items, and each user's best of all blocks are merged.
    """
    if fits_broadcast(items, item_broadcast_limit):
        rows = items.toPandas()
        if rows.empty:
            return users.select(F.col("id").alias("user_idx"), F.array().cast(_RECS).alias("recommendations"))
        shared = items.sparkSession.sparkContext.broadcast(_item_arrays(rows))
        found = users.mapInPandas(_score_partitions(shared, k), _BEST)
    else:
        user_blocks, item_blocks = -(-users.count() // BLOCK_USERS) or 1, -(-items.count() // BLOCK_ITEMS)

        def dealt(factors: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
            return factors.select("id", "features", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias(own),
                                  F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other)).groupBy("u", "i")
        found = dealt(users, "u", user_blocks, "i", item_blocks).cogroup(
            dealt(items, "i", item_blocks, "u", user_blocks)).applyInPandas(_score_block(k), _BEST)
    best_first = F.array_sort(F.collect_list(F.struct((-F.col("rating")).alias("_order"), "item", "rating")))
    return found.groupBy("user_idx").agg(F.transform(F.slice(best_first, 1, k), lambda rec: F.struct(
        rec["item"].alias("item"), rec["rating"].alias("rating"))).alias("recommendations"))


def top_k(model: ALSModel | None, index: DataFrame, k: int = TOP_K,
          item_broadcast_limit: int = ITEM_BROADCAST_LIMIT) -> DataFrame:
    """(user, recommendations): the k best-scoring items per trained user, best first.

    Items already rated are not excluded; ties go to the smaller item id.  The
    index join maps guests back to their ids.  Without a model there are no
    recommendations.
    """
    if model is None:
        return index.where(F.lit(False)).select(F.col("user").cast("bigint"), F.array().cast(_RECS).alias("recommendations"))
    recs = best_scores(model.userFactors, model.itemFactors, k, item_broadcast_limit)
    return recs.join(index, "user_idx").select(F.col("user").cast("bigint"), "recommendations")


def backtest(recommended: DataFrame, past: DataFrame, future: DataFrame, k: int = TOP_K) -> DataFrame:
    """Recommended districts against those that guests visited later, next to the most popular ones.

    ``recommended`` has a guest's ``names``, best first; ``past`` and ``future``
    are reviews with their district.  One row per guest with both:
    (reviewer_id, recommended, visited, hits, popular_hits).
    """
    counts = past.groupBy("neighbourhood").agg(F.count(F.lit(1)).alias("n"))
    popular = F.array(*(F.lit(row["neighbourhood"]) for row in counts.orderBy(F.desc("n"), "neighbourhood").limit(k).collect()))
    visited = future.groupBy("reviewer_id").agg(F.sort_array(F.collect_set("neighbourhood")).alias("visited"))

    def hits(names) -> Column:
        return F.size(F.array_intersect(names, F.col("visited"))).cast("bigint")
    return recommended.join(visited, "reviewer_id").select(
        "reviewer_id", F.col("names").alias("recommended"), "visited", hits(F.col("names")).alias("hits"),
        hits(popular.cast("array<string>")).alias("popular_hits"))


def split_flag(seed: int, test_fraction: float = TEST_FRACTION) -> Column:
    """'test' with probability ``test_fraction`` from a hash of (seed, user, item).

    Each rating's share depends only on its own key and the seed, never on
    partitioning or row order.
    """
    u = (F.xxhash64(F.lit(seed), F.col("user"), F.col("item")).bitwiseAND(F.lit((1 << 53) - 1))
         / F.lit(float(1 << 53)))
    return F.when(u < test_fraction, F.lit("test")).otherwise(F.lit("train"))


def holdout_split(ratings: DataFrame, seed: int = SEED, test_fraction: float = TEST_FRACTION) -> DataFrame:
    return ratings.select("user", "item", "rating", split_flag(seed, test_fraction).alias("split"))


def holdout_error(ratings: DataFrame, seed: int = SEED, test_fraction: float = TEST_FRACTION,
                  **params) -> DataFrame:
    """(train_rows, test_rows, scored_rows, train_mse, test_mse) of a fit on the train share.

    Test ratings whose guest or district never occurs in training cannot be
    scored and are left out of ``test_mse``.
    """
    split = holdout_split(ratings, seed, test_fraction)
    index = user_index(split)
    # Fit, scoring and counts all read the split ratings: write them once.
    checkpoint_root(ratings.sparkSession)
    indexed = (indexed_ratings(split, index).withColumn("split", split_flag(seed, test_fraction))
               .checkpoint(eager=True))
    train = indexed.where(F.col("split") == "train")
    model = fit(train.drop("split"), seed=seed, **params)
    scored = predictions(model, indexed).withColumn("split", split_flag(seed, test_fraction)).withColumn("se", F.pow(F.col("rating") - F.col("prediction"), 2))
    counts = indexed.agg(F.count_if(F.col("split") == "train").alias("train_rows"),
                         F.count_if(F.col("split") == "test").alias("test_rows"))
    errors = scored.agg(F.count_if(F.col("split") == "test").alias("scored_rows"),
                        F.avg(F.when(F.col("split") == "train", F.col("se"))).alias("train_mse"),
                        F.avg(F.when(F.col("split") == "test", F.col("se"))).alias("test_mse"))
    c = counts.select(F.struct("*")).scalar()
    return errors.select(c["train_rows"].alias("train_rows"), c["test_rows"].alias("test_rows"),
                         "scored_rows", "train_mse", "test_mse")


# Up to this many districts, names are looked up in a map.
NAMED_IN_PLACE = 1_000


def named_lists(recommended: DataFrame, keys: DataFrame, missing: str = "empty") -> DataFrame:
    """(user, neighbourhoodNames): ranked district ids as names in order, ``missing`` for an unknown id."""
    if fits_broadcast(keys, NAMED_IN_PLACE):
        # Few districts: their names are one small map, and no list is taken apart.
        pairs = [(row["neighbourhood_id"], row["neighbourhood"]) for row in keys.collect()]
        by_id = F.create_map(*(F.lit(value) for pair in pairs for value in pair)) if pairs else None
        return recommended.select("user", F.transform("recommendations", lambda rec: F.coalesce(
            F.try_element_at(by_id, rec["item"]), F.lit(missing)) if pairs else F.lit(missing)).alias("neighbourhoodNames"))
    ranked = recommended.select("user", F.posexplode("recommendations").alias("pos", "rec"))
    named = (ranked.join(keys, F.col("rec.item") == F.col("neighbourhood_id"), "left")
             .select("user", "pos", F.coalesce("neighbourhood", F.lit(missing)).alias("name")))
    return named.groupBy("user").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("pos", "name"))), lambda s: s["name"]).alias("neighbourhoodNames"))


def named_recommendations(recommended: DataFrame, names: DataFrame, keys: DataFrame,
                          run_date: str | None = None, missing: str = "empty") -> DataFrame:
    """(reviewerId, reviewerName, neighbourhoodNames, date) with scores dropped.

    Ranked district ids become names in order (``missing`` for an unknown
    id); guests take their display name.  ``run_date`` is one value for the
    whole run: today's date unless given.
    """
    date = stamp(run_date)
    return (named_lists(recommended, keys, missing).join(names.withColumnRenamed("reviewer_id", "user"), "user", "left")
            .select(F.col("user").alias("reviewerId"),
                    F.coalesce("reviewer_name", F.lit(missing)).alias("reviewerName"),
                    "neighbourhoodNames", date.alias("date")))
