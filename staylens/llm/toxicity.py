"""Toxicity scores from a support vector machine with a subsequence string kernel.

The kernel compares words by the three-letter subsequences they share, gaps
allowed at a discount, so an insult is still recognized with letters put between
its own.  Other characters count for nothing, wherever they stand, and letters
written apart also count as one word.  Labels say only which texts are toxic; character sequences that
are far more common there tell which words of their sentences are to blame.
Those words and words of clean sentences train the machine.

A few landmark words replace the full kernel matrix (Nyström's method), so that
a word is compared with them alone.  A text's score weighs its worst word and
all words that look like insults against its length.
"""

from __future__ import annotations

import functools
import itertools
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.storage import stored

#: The labelled sample that a model is fitted on: documents per class and characters per document.
SAMPLE_TOXIC = 800
SAMPLE_CLEAN = 3200
SAMPLE_CHARS = 20_000

LANDMARKS = 64
GAP_DISCOUNT = 0.6
_POWER = 3  # sharpens the kernel, so that landmarks stand for words like themselves
_FAINT = 0.4  # a word that cannot be this similar to any landmark has nothing in common with them
_REACH = 6  # farthest letters of a subsequence
_LONGEST = 20  # letters per piece of a word; longer words are judged piece by piece
_GRAMS = (5, 6)
_CODES = 48  # letters told apart; all others only make gaps
_CHARS_AT_ONCE = 2_000_000
_WORDS_AT_ONCE = 20_000
_TEXTS_AT_ONCE = 1000
_SPACED = re.compile(r"(?<!\S)\S(?: \S){2,}(?!\S)")
_NO_LETTERS = re.compile(r"[\W_]+")


def _some_at_a_time(texts: Sequence[str]) -> Iterator[Sequence[str]]:
    """Slices of about two million characters, so that memory does not depend on the number of texts."""
    first = chars = 0
    for at, text in enumerate(texts):
        chars += len(text)
        if chars >= _CHARS_AT_ONCE:
            yield texts[first:at + 1]
            first, chars = at + 1, 0
    if first < len(texts):
        yield texts[first:]


def _words(text: str) -> list[str]:
    """Lower-case words; letters written apart also count as one word."""
    text = text.lower()
    return text.split() + [spaced.replace(" ", "") for spaced in _SPACED.findall(text)]


def _pieces(word: str) -> list[str]:
    word = "^" + _NO_LETTERS.sub("", word) + "$"
    return [word[at:at + _LONGEST] for at in range(0, max(1, len(word) - _LONGEST // 2), _LONGEST // 2)] \
        if len(word) > _LONGEST else [word]


@functools.cache
def _subsequences(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of all three-letter subsequences, and what the gaps leave of their weight."""
    places = np.array([own for own in itertools.combinations(range(length), 3) if own[2] - own[0] <= _REACH])
    return places, (GAP_DISCOUNT ** (places[:, 2] - places[:, 0] - 2.0)).astype(np.float32)


def _numbered(letters: str, words: Sequence[str]):
    """Yields indices of words of equal length, the numbers of their subsequences (0: none) and the weights."""
    code = np.zeros(0x110000, np.int32)
    code[[ord(letter) for letter in letters]] = np.arange(1, len(letters) + 1)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for length in np.unique(lengths[lengths >= 3]):
        own = np.flatnonzero(lengths == length)
        places, gaps = _subsequences(int(length))
        for some in np.array_split(own, -(-len(own) // 2000)):
            x = code[np.array([words[i] for i in some], f"<U{length}").view(np.uint32).reshape(-1, length)]
            first, second, third = x.T[places.T]
            numbers = np.where((first > 0) & (second > 0) & (third > 0), (first * _CODES + second) * _CODES + third, 0)
            weights = np.where(numbers > 0, gaps[:, None], np.float32(0))
            yield some, numbers, weights / np.maximum(np.sqrt((weights ** 2).sum(axis=0)), np.float32(1e-6))


@dataclass
class Model:
    """Landmarks as weights of their subsequences, their own weights, and how word margins make a score."""

    letters: str
    landmarks: np.ndarray
    weights: np.ndarray
    evidence: np.ndarray

    def similarities(self, words: Sequence[str]) -> np.ndarray:
        """The kernel of each word with each landmark: 0 nothing in common, 1 equal."""
        result = np.zeros((len(words), self.landmarks.shape[1]), np.float32)
        envelope = self.landmarks.max(axis=1)
        for own, numbers, weights in _numbered(self.letters, words):
            near = (envelope[numbers] * weights).sum(axis=0) >= _FAINT
            own, numbers, weights = own[near], numbers[:, near], weights[:, near]
            total = np.zeros((len(own), self.landmarks.shape[1]), np.float32)
            for number, weight in zip(numbers, weights):
                total += self.landmarks[number] * weight[:, None]
            result[own] = total
        return result ** _POWER

    def margins(self, words: Sequence[str]) -> np.ndarray:
        """How much each piece of a word looks like an insult; above 0 rather than not."""
        some = (self.similarities(words[at:at + _WORDS_AT_ONCE]) @ self.weights[:-1] for at in range(0, len(words), _WORDS_AT_ONCE))
        return np.concatenate([np.zeros(0, np.float32), *some]) + self.weights[-1]

    def measures(self, texts: Sequence[str]) -> np.ndarray:
        """Per text: worst margin, sum of positive margins and logarithm of length.  Each word is judged once."""
        words = [_words(text) for text in texts]
        coded = pa.array(itertools.chain.from_iterable(words), pa.large_string()).dictionary_encode()
        pieces = [_pieces(word) for word in coded.dictionary.to_pylist()]
        different = pa.array(itertools.chain.from_iterable(pieces), pa.large_string()).dictionary_encode()
        margins = np.clip(self.margins(different.dictionary.to_pylist()), -1, 2)[different.indices.to_numpy()]
        starts = np.cumsum([0, *map(len, pieces)])[:-1]
        by_word = np.maximum.reduceat(margins, starts) if len(starts) else margins
        sizes = np.array([len(own) for own in words], np.int64)
        result = np.tile([-1.0, 0.0, 0.0], (len(texts), 1))
        full = np.flatnonzero(sizes)
        if len(full):
            own, begins = by_word[coded.indices.to_numpy()], (np.cumsum(sizes) - sizes)[full]
            result[full, 0] = np.maximum.reduceat(own, begins)
            result[full, 1] = np.log1p(np.add.reduceat(np.maximum(own, 0), begins))
            result[full, 2] = np.log(sizes[full])
        return result

    def scores(self, texts: Sequence[str]) -> np.ndarray:
        measures = [self.measures(some) for some in _some_at_a_time(texts)]
        return _logistic(np.vstack([np.zeros((0, 3)), *measures]) @ self.evidence[:-1] + self.evidence[-1])


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _fit_evidence(measures: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic regression of the labels on the measures, by damped Newton steps."""
    x = np.hstack([measures, np.ones((len(measures), 1))])
    weights, penalty = np.zeros(x.shape[1]), np.diag([0.05] * measures.shape[1] + [1e-6])
    for _ in range(50):
        p = _logistic(x @ weights)
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + penalty, x.T @ (toxic - p) - penalty @ weights)
        weights = weights + step * min(1.0, 5 / max(np.abs(step).max(), 1e-9))
        if np.abs(step).max() < 1e-6:
            break
    return weights


def _grams(word: str) -> set[str]:
    word = "^" + _NO_LETTERS.sub("", word)
    return {word[at:at + size] for size in _GRAMS for at in range(len(word) - size + 1)}


def _telling_words(toxic: Counter, clean: Counter, n_toxic: int, n_clean: int) -> set[str]:
    """Words of toxic texts that hold a character sequence which marks toxic texts.

    ``toxic`` and ``clean`` count the texts that have a word.  A sequence marks
    toxic texts if it is ten times as common there and not by chance.
    """
    found, others = Counter(), Counter()
    for word, n in toxic.items():
        for gram in _grams(word):
            found[gram] += n
    for word, n in clean.items():
        for gram in _grams(word) & found.keys():
            others[gram] += n
    least = 14 / np.log((n_toxic + n_clean + 2) / max(n_toxic, 1))
    ratio = 10 * n_toxic / max(n_clean, 1)
    chosen = {gram for gram, n in found.items() if n >= least and n >= ratio * (others[gram] + 0.5)}
    return {word for word in toxic if _grams(word) & chosen}


def _support_vector_weights(features: np.ndarray, labels: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """Linear machine with squared hinge loss, by Newton steps that are halved until they help."""
    def loss(weights: np.ndarray) -> float:
        return weights @ weights + cost @ np.maximum(1 - labels * (features @ weights), 0) ** 2

    weights = np.zeros(features.shape[1])
    for _ in range(60):
        inside = labels * (features @ weights) < 1
        own, own_cost = features[inside], cost[inside]
        step = np.linalg.solve(own.T @ (own * own_cost[:, None]) + np.eye(len(weights)),
                               own.T @ (own_cost * labels[inside])) - weights
        now, size = loss(weights), 1.0
        while size > 1e-6 and loss(weights + size * step) > now:
            size /= 2
        weights = weights + size * step
        if now - loss(weights) < 1e-6 * now:
            break
    return weights


def _landmarks(letters: str, words: list[str]) -> np.ndarray:
    """Subsequence weights of words, one column each."""
    maps = np.zeros((_CODES ** 3, len(words)), np.float32)
    for own, numbers, weights in _numbered(letters, words):
        for number, weight in zip(numbers, weights):
            np.add.at(maps, (number, own), weight)
    maps[0] = 0
    return maps


def _spread_out(model: Model, words: list[str], size: int, seen: dict[str, int]) -> list[str]:
    """Common words that differ from each other, the first one first."""
    common = np.sqrt([seen[word] for word in words])
    chosen, nearest = [words[0]], np.zeros(len(words))
    while len(chosen) < min(size, len(words)):
        model.landmarks = _landmarks(model.letters, chosen[-1:])
        nearest = np.maximum(nearest, model.similarities(words)[:, 0])
        chosen.append(words[int(np.argmax(common * (1 - nearest)))])
    return chosen


def _train(model: Model, landmarks: list[str], insults: list[str], harmless: list[str], seen: dict[str, int]) -> None:
    """Sets the model's weights from labelled words; ``seen`` says how many texts of their class have them."""
    words = insults + harmless
    labels = np.repeat([1.0, -1.0], [len(insults), len(harmless)])
    model.landmarks = _landmarks(model.letters, landmarks)
    values, vectors = np.linalg.eigh(model.similarities(landmarks).astype(float))
    root = vectors[:, values > 1e-4] / np.sqrt(values[values > 1e-4])
    features = np.hstack([model.similarities(words) @ root, np.ones((len(words), 1))])
    cost = np.array([seen.get(word, 1) for word in words], float)
    cost *= np.where(labels > 0, 1 / cost[labels > 0].sum(), 1 / cost[labels < 0].sum()) * 5_000
    solved = _support_vector_weights(features, labels, cost)
    model.weights = np.append(root @ solved[:-1], solved[-1])


def train(toxic: Sequence[str], clean: Sequence[str], seed: int = 5) -> Model:
    """Fits a model on labelled texts.  Without toxic texts, or words to tell them by, every score is low."""
    in_toxic, in_clean = (Counter(itertools.chain.from_iterable(set(_words(text)) for text in texts))
                          for texts in (toxic, clean))
    letters = Counter(letter for word in in_toxic for letter in word if letter.isalpha())
    letters = "^$" + "".join(letter for letter, _ in letters.most_common(_CODES - 3))
    model = Model(letters, np.zeros((_CODES ** 3, 1), np.float32), np.array([0.0, -1.0]), np.array([0.0, 0.0, 0.0, -8.0]))
    telling = _telling_words(in_toxic, in_clean, len(toxic), len(clean))
    seen = {piece: n for word, n in in_clean.items() for piece in _pieces(word) if len(piece) > 4}
    if not telling or not seen:
        return model
    random = np.random.default_rng(seed)
    harmless = random.permutation(sorted(seen))[:40_000].tolist()
    insults = {}
    for word in sorted(telling, key=lambda word: (-in_toxic[word], word))[:3000]:
        insults.update((piece, in_toxic[word]) for piece in _pieces(word) if piece not in insults and len(piece) > 4)
    landmarks = _spread_out(model, list(insults), LANDMARKS * 3 // 4, insults)
    landmarks += _spread_out(model, harmless[:2000], LANDMARKS // 4, seen)
    _train(model, landmarks, list(insults), harmless[:8000], seen | insults)
    # Harmless words that look worst become examples too.
    worst = np.argsort(-model.margins(harmless))[:4000]
    _train(model, landmarks, list(insults), sorted({*harmless[:8000], *(harmless[i] for i in worst)}), seen | insults)
    model.evidence = _fit_evidence(np.vstack([model.measures(some) for texts in (toxic, clean) for some in _some_at_a_time(texts)]),
                                   np.repeat([1.0, 0.0], [len(toxic), len(clean)]))
    return model


def _first_in_hash_order(keys: DataFrame, n_rows: int, size: int) -> list[int]:
    """The ``size`` smallest hashes, or all.  A threshold lets about twice as many reach the sort."""
    highest = min(int((2 * size / max(n_rows, 1) - 0.5) * 2 ** 64), 2 ** 63 - 1)
    return [row["at"] for row in keys.where(F.col("at") <= highest).orderBy("at").limit(size).collect()]


def labelled_sample(docs: DataFrame, labels: DataFrame) -> tuple[list[str], list[str]]:
    """Toxic and clean texts to learn from: of each class the first in hash order.

    ``toxic`` labels are 1 or 0; others, null ones too, are left out.  Only ids
    and hashes are joined and sorted; the texts of the chosen ones come last, so
    what reaches the driver has the same size however many rows there are.
    Repeated rows count once.
    """
    texts = docs.where(F.length("text").between(1, SAMPLE_CHARS)).select(
        "doc_id", "text", F.xxhash64("doc_id", "text").alias("at"))
    keys = stored(texts.select("doc_id", "at").join(labels.where("toxic in (0, 1)").select("doc_id", "toxic"), "doc_id")
                  .select("toxic", "at").distinct(), "labelled")
    counts = dict(keys.groupBy("toxic").count().collect())
    chosen = {toxic: _first_in_hash_order(keys.where(F.col("toxic") == toxic), counts.get(toxic, 0), size)
              for toxic, size in ((1, SAMPLE_TOXIC), (0, SAMPLE_CLEAN))}
    wanted = docs.sparkSession.createDataFrame([(at,) for at in {*chosen[1], *chosen[0]}], "at bigint")
    found = dict(texts.join(F.broadcast(wanted), "at").groupBy("at").agg(F.first("text")).collect())
    return [found[at] for at in chosen[1]], [found[at] for at in chosen[0]]


def fit(docs: DataFrame, labels: DataFrame) -> Model:
    """Fits a model on a bounded sample of labelled documents; without any, every score is low."""
    return train(*labelled_sample(docs, labels))


def _scorer(model: Model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), _TEXTS_AT_ONCE):
                some = batch.slice(first, _TEXTS_AT_ONCE)
                scores = model.scores([text or "" for text in some.column("text").to_pylist()])
                yield pa.RecordBatch.from_arrays([some.column("doc_id"), pa.array(scores)], ["doc_id", "score"])
    return run


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every whole text; a null or empty text has a low score."""
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return texts.mapInArrow(_scorer(model), "doc_id bigint, score double")


def drop_toxic(docs: DataFrame, model: Model, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, all columns unchanged.

    Rows that share a ``doc_id`` are judged together: one toxic text rejects all.
    """
    # Written first: the texts then need no shuffle as long as the rejected ids are few.
    toxic = stored(score(docs, model).where(F.col("score") >= threshold).select(F.col("doc_id").alias("_toxic_id")), "toxic").distinct()
    return docs.join(toxic, docs["doc_id"] == toxic["_toxic_id"], "left_anti")
