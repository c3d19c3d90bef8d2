"""Jobs run again in one session: new input gives new results, and nothing stays cached."""

from __future__ import annotations

import numpy as np

from staylens.operators import keys, quantiles
from staylens.operators import recommend as rec


def _cached(spark) -> int:
    return spark.sparkContext._jsc.getPersistentRDDs().size()


def test_replaced_files_are_read_again(spark, tmp_path):
    before = _cached(spark)
    path = str(tmp_path / "names.parquet")

    def ranks(names: list[str]) -> list[tuple]:
        spark.createDataFrame([(n,) for n in names], "name string").write.mode("overwrite").parquet(path)
        return sorted(tuple(r) for r in keys.dense_rank_index(spark.read.parquet(path), "name", "at").collect())

    assert ranks(["b", "a"]) == [("a", 0), ("b", 1)]
    assert ranks(["c", "b", "a"]) == [("a", 0), ("b", 1), ("c", 2)]

    def median(values: list[float]) -> float:
        spark.createDataFrame([(v,) for v in values], "v double").write.mode("overwrite").parquet(path)
        return quantiles.exact_quantiles(spark.read.parquet(path), "v", [0.5], ["median"]).first()["median"]

    assert median([1.0, 3.0]) == 2.0
    assert median([5.0, 7.0, 9.0]) == 7.0
    assert _cached(spark) == before


def test_factor_blocks_do_not_follow_the_cluster(spark):
    ratings = spark.createDataFrame([(u, i, float(1 + (u * i) % 3)) for u in range(12) for i in range(5)],
                                    "user_idx int, item_idx int, rating double")

    def scores(partitions: int) -> list[tuple]:
        model = rec.fit(ratings.repartition(partitions, "user_idx"))
        return sorted((r["user_idx"], r["item_idx"], round(r["prediction"], 4)) for r in model.transform(ratings).collect())

    assert scores(2) == scores(7)


def test_tied_scores_go_to_the_smaller_item():
    scores = np.array([[1.0, 2.0, 1.0, 1.0, 2.0], [3.0, 3.0, 3.0, 3.0, 3.0]])
    assert rec.best_items(scores, 3).tolist() == [[1, 4, 0], [0, 1, 2]]
    assert rec.best_items(scores, 9).tolist() == [[1, 4, 0, 2, 3], [0, 1, 2, 3, 4]]
