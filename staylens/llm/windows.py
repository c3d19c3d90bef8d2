"""Hashes of windows over long symbol sequences, vectorized.

A sequence is an array with one 64-bit value per symbol (a byte or a word).
Every window of ``window`` symbols is assigned to an anchor: the group of
``gram`` symbols inside it whose hash is smallest, the leftmost on ties.  The
choice depends on the window's content alone, so equal windows have equal
anchors wherever they stand.  Neighbouring windows mostly share their anchor;
such a run of windows is handled as one row.
"""

from __future__ import annotations

import hashlib

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_MIX = np.uint64(0xD6E8FEB86659FD93)

#: One random value per byte, the same in every process.
BYTE_VALUES = np.random.Generator(np.random.PCG64(2024)).integers(0, 1 << 64, 256, np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * _MIX
    values = (values ^ (values >> np.uint64(29))) * _MIX
    return values ^ (values >> np.uint64(32))


class Hasher:
    """Hashes of any ranges of sequences of up to ``size`` symbols."""

    def __init__(self, size: int):
        self.powers = np.cumprod(np.full(size + 1, _BASE)) * _INVERSE
        self.inverses = np.cumprod(np.full(size + 1, _INVERSE)) * _BASE

    def prefix(self, symbols: np.ndarray) -> np.ndarray:
        return np.concatenate([np.zeros(1, np.uint64), np.cumsum(symbols * self.powers[:len(symbols)])])

    def ranges(self, prefix: np.ndarray, starts, ends) -> np.ndarray:
        return mix((prefix[ends] - prefix[starts]) * self.inverses[starts])


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = np.minimum(values[:len(values) - step], values[step:])
        have += step
    return values


def anchored_runs(hasher: Hasher, symbols: np.ndarray, ends: np.ndarray, window: int, gram: int) -> dict:
    """Runs of neighbouring windows that share an anchor.

    ``symbols`` holds several sequences one after another, which end at
    ``ends``; no window crosses an end.  Returns arrays: ``start`` and ``count``
    (the run's windows start at ``start``, ``start + 1``, ...), ``anchor`` and
    ``content`` (hashes of the anchor and of all symbols the run covers).
    """
    none = {name: np.zeros(0, np.int64) for name in ("start", "count", "anchor", "content")}
    if len(symbols) < window:
        return none
    prefix = hasher.prefix(symbols)
    at = np.arange(len(symbols) - gram + 1)
    grams = hasher.ranges(prefix, slice(0, len(at)), slice(gram, gram + len(at)))
    low = np.uint64(0xFFFFFFFF)
    chosen = (_smallest((grams & ~low) | at.astype(np.uint64), window - gram + 1) & low).astype(np.int64)
    begins = np.concatenate([[0], ends[:-1]])
    whole = np.zeros(len(chosen) + 1, np.int32)
    long = ends - begins >= window
    np.add.at(whole, begins[long], 1)
    np.add.at(whole, ends[long] - window + 1, -1)
    inside = np.cumsum(whole[:-1]) > 0
    first = inside.copy()
    first[1:] &= ~inside[:-1] | (chosen[1:] != chosen[:-1])
    # Windows of neighbouring sequences can be side by side when the window is one symbol.
    first[begins[long]] = True
    start = np.flatnonzero(first)
    if not len(start):
        return none
    total = np.cumsum(inside)
    count = np.diff(np.append(total[start] - 1, total[-1]))
    return {"start": start, "count": count, "anchor": grams[chosen[start]].view(np.int64),
            "content": hasher.ranges(prefix, start, start + count + window - 1).view(np.int64)}


_PIECE = 1 << 20  # symbols hashed at a time; bounds memory for texts of any length
_SEPARATOR = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


class Texts:
    """Cuts texts into byte or word symbols, many short ones or a piece of a long one at a time."""

    def __init__(self, window: int, words: bool):
        self.window, self.words = window, words
        self.hasher = Hasher(_PIECE + 2 * window)

    def _word_hashes(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        edges = np.diff(np.concatenate([[0], (~_SEPARATOR[data]).view(np.int8), [0]]))
        starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        return self.hasher.ranges(self.hasher.prefix(BYTE_VALUES[data]), starts, ends), ends

    def _long_text(self, text: bytes) -> np.ndarray:
        if not self.words:
            return np.frombuffer(text, np.uint8)
        parts, first = [], 0
        while first < len(text):
            last = min(first + _PIECE, len(text))
            while last < len(text) and last > first and not _SEPARATOR[text[last]]:
                last -= 1
            if last == first:  # one word longer than a piece
                last = next((i for i in range(first + _PIECE, len(text)) if _SEPARATOR[text[i]]), len(text))
                word = self._long_word(text[first:last])
                parts.append(word)
            else:
                parts.append(self._word_hashes(np.frombuffer(text[first:last], np.uint8))[0])
            first = last
        return np.concatenate(parts)

    def _long_word(self, word: bytes) -> np.ndarray:
        digest = hashlib.blake2b(word.strip(b" \t\n\v\f\r"), digest_size=8).digest()
        return np.frombuffer(digest, np.uint64)

    def sequences(self, texts: list[bytes]):
        """Yields ``symbols`` of whole texts, their ``ends`` and ``owners`` (text of each sequence).

        A long text comes alone, with its bytes as they are if symbols are bytes.
        """
        group, size = [], 0
        for number, text in enumerate(texts):
            if len(text) > _PIECE // 2:
                symbols = self._long_text(text)
                yield symbols, np.array([len(symbols)]), np.array([number])
                continue
            if size + len(text) + 1 > _PIECE:
                yield *self._short([texts[i] for i in group]), np.array(group)
                group, size = [], 0
            group.append(number)
            size += len(text) + 1
        if group:
            yield *self._short([texts[i] for i in group]), np.array(group)

    def symbols(self, texts: list[bytes]):
        """As ``sequences``, long texts in overlapping pieces; also ``bases``, where each sequence starts in its text."""
        for symbols, ends, owners in self.sequences(texts):
            if len(owners) > 1:
                yield symbols, ends, owners, np.zeros(len(owners), np.int64)
                continue
            for base in range(0, len(symbols), _PIECE):
                own = symbols[base:base + _PIECE + self.window - 1]
                yield own if own.dtype == np.uint64 else BYTE_VALUES[own], np.array([len(own)]), owners, np.array([base])

    def _short(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        if not self.words:
            return BYTE_VALUES[np.frombuffer(b"".join(texts), np.uint8)], np.cumsum([len(t) for t in texts])
        data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
        hashes, word_ends = self._word_hashes(data)
        return hashes, np.searchsorted(word_ends, np.cumsum([len(t) + 1 for t in texts]))

    def runs(self, texts: list[bytes], gram: int) -> dict:
        """The runs of all windows of ``texts``, with ``text`` (its number) and ``start`` inside it."""
        found = []
        for symbols, ends, owners, bases in self.symbols(texts):
            runs = anchored_runs(self.hasher, symbols, ends, self.window, gram)
            sequence = np.searchsorted(ends, runs["start"], "right")
            begins = np.concatenate([[0], ends[:-1]])
            runs["text"] = owners[sequence]
            runs["start"] = runs["start"] - begins[sequence] + bases[sequence]
            found.append(runs)
        names = ("text", "start", "count", "anchor", "content")
        return {name: np.concatenate([np.zeros(0, np.int64), *(runs[name] for runs in found)]) for name in names}
