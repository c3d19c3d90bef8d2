"""Tokenizers for titles and review comments."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of Unicode white space, including the ideographic space U+3000 and
# the no-break space U+00A0.
UNICODE_SPACE_RUN = r"(?U)\s+"

# Maximal runs of letters (CJK and Hangul included), combining marks, decimal
# digits and underscore.
WORD_RUN = r"[\p{L}\p{M}\p{Nd}_]+"

# Runs made only of decimal digits, which word-cloud terms leave out.
DIGITS_ONLY = r"^\p{Nd}+$"

# Common English function words left out of word-cloud terms.
STOP_WORDS = (
    "a", "about", "above", "after", "again", "against", "all", "am", "an",
    "and", "any", "are", "as", "at", "be", "because", "been", "before",
    "being", "below", "between", "both", "but", "by", "can", "could", "did",
    "do", "does", "doing", "down", "during", "each", "few", "for", "from",
    "further", "had", "has", "have", "having", "he", "her", "here", "hers",
    "herself", "him", "himself", "his", "how", "i", "if", "in", "into", "is",
    "it", "its", "itself", "just", "me", "more", "most", "my", "myself", "no",
    "nor", "not", "now", "of", "off", "on", "once", "only", "or", "other",
    "our", "ours", "ourselves", "out", "over", "own", "same", "she", "should",
    "so", "some", "such", "than", "that", "the", "their", "theirs", "them",
    "themselves", "then", "there", "these", "they", "this", "those",
    "through", "to", "too", "under", "until", "up", "very", "was", "we",
    "were", "what", "when", "where", "which", "while", "who", "whom", "why",
    "will", "with", "would", "you", "your", "yours", "yourself", "yourselves",
)

# Words that link others and make no phrase of their own.
LINKING_WORDS = ("a", "an", "and", "for", "in", "of", "the", "to", "with")


def whitespace_tokens(c: Column | str) -> Column:
    """Lower-cased pieces between runs of white space; no empty pieces.

    Punctuation stays attached to its word, as in a plain ``split()``.
    """
    text = F.col(c) if isinstance(c, str) else c
    pieces = F.split(F.lower(text), UNICODE_SPACE_RUN)
    return F.filter(pieces, lambda p: p != F.lit(""))


def word_runs(c: Column | str) -> Column:
    """Lower-cased maximal runs of word characters, in order."""
    text = F.col(c) if isinstance(c, str) else c
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_RUN), 0)
