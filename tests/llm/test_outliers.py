"""Text statistics against a plain count, and outliers that would hide from a single start."""

from __future__ import annotations

import random
import re

import numpy as np
from pyspark.sql import functions as F

from staylens.llm import outliers

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _plain(text: str | None) -> tuple[int, ...]:
    words = WORD.findall(text or "")
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    repeated = {j for i, window in enumerate(windows) if windows.count(window) > 1 for j in range(i, i + 5)}
    seen, again = set(), 0
    for line in (text or "").split("\n"):
        again += line in seen
        if WORD.search(line):
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), again, len(repeated)


def test_statistics_equal_a_plain_count(spark):
    draw = random.Random(4)
    # Made-up words and separators, few enough to repeat by chance.
    texts = ["".join(draw.choice(["a", "bé", "字#", "<c>", "😀"]) + draw.choice([" ", "\n", "  ", "\t", "\r\n", "\x0b"])
                     for _ in range(draw.randrange(120))) for _ in range(60)]
    texts += [None, "", " \n ", "x\nx\nx\n", "\n\n", "one two three four five " * 3, texts[0], texts[0]]
    frame = spark.createDataFrame([(i, text, None, "s") for i, text in enumerate(texts)], "doc_id bigint, text string, lang string, source string")
    found = {row["doc_id"]: tuple(row[name] for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"))
             for row in outliers.judge_documents(frame.repartition(3)).collect()}
    assert found == {i: _plain(text) for i, text in enumerate(texts)}


def test_a_third_of_odd_texts_cannot_hide(spark):
    draw = np.random.default_rng(3)
    plain = draw.normal(size=(1200, 5))
    # One in three lies elsewhere, closer together than the others.
    plain[::3] = plain[::3] * 0.4 + [6, 8, 8, 8, 8]
    plain = plain * [1.0, 0.1, 0.1, 0.2, 0.2] + [5, 1.5, 0.1, 0.1, 0.1]
    rows = spark.createDataFrame([("xx", None, row.tolist()) for row in plain] + [(None, "small", [5.0, 1.5, 0.1, 0.1, 0.1])],
                                 "lang string, source string, x array<double>")

    def rejected(estimate) -> tuple[float, float]:
        row = estimate.where("lang = 'xx'").first()
        off = plain - row["centre"]
        far = np.einsum("ni,ij,nj->n", off, np.array(row["precision"]).reshape(5, 5), off) > outliers.chi_square_quantile(1e-4, 5)
        return far[::3].mean(), np.delete(far, np.s_[::3]).mean()

    found = outliers.minimum_determinant(rows, outliers.CENTRAL_SHARE)
    assert found.count() == 2
    odd, ordinary = rejected(found)
    assert odd == 1 and ordinary < 0.01
    single = rows.withColumn("start", F.lit(0))
    assert rejected(outliers._concentrate(single, outliers._fit(single, 1.0), outliers.CENTRAL_SHARE, 4))[0] < 0.1
