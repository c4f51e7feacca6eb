"""Headline tokenizer used by every desk text report.

A headline is lower-cased (full Unicode rules), every character that is
neither ``a``-``z`` nor white space is deleted (so ``Well-Known`` becomes
``wellknown`` and ``Café`` becomes ``caf``), the rest is split on runs of
white space, and words shorter than three letters or in ``STOPWORDS`` are
dropped. Order and repeats are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Filler words left out of the desk word reports (the list the reports were
# defined with; words under three letters are dropped by length anyway).
STOPWORDS = [
    "the", "and", "with", "for", "from", "this", "that", "into", "over", "about",
    "after", "before", "under", "through", "between", "during", "while",
    "where", "when", "which", "whose", "what", "who", "whom",
    "a", "an", "is", "are", "was", "were", "be", "been",
    "to", "of", "by", "on", "in", "at", "as",
    "it", "its", "they", "their", "them", "you", "your",
    "he", "his", "she", "her", "we", "our", "us",
    "not", "no", "yes", "but", "or", "if",
    "up", "down", "out", "off", "just", "more", "most", "all", "some",
    "new", "said", "says", "year", "years", "how", "one", "two", "three",
]

MIN_WORD_LENGTH = 3

# White space as Unicode defines it for splitting text: U+0009-U+000D,
# U+001C-U+001F, U+0020, U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028,
# U+2029, U+202F, U+205F and U+3000. Spark's ``\s`` covers only ASCII, so the
# class is spelled out (as a Java regex).
WHITESPACE = (
    r"\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}"
    r"\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)

_NOT_LETTER_OR_SPACE = f"[^a-z{WHITESPACE}]"
_SPACE_RUN = f"[{WHITESPACE}]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def raw_words(text: Column | str) -> Column:
    """Split cleaned text into words, before the length and stop-word rules."""
    cleaned = F.regexp_replace(F.lower(_col(text)), _NOT_LETTER_OR_SPACE, "")
    return F.split(cleaned, _SPACE_RUN)


def keep_word(word: Column) -> Column:
    """True for a content word: long enough and not a stop word."""
    return (F.length(word) >= MIN_WORD_LENGTH) & ~word.isin(STOPWORDS)


def tokenize(text: Column | str) -> Column:
    """ARRAY<STRING> of content words of a text; ``[]`` for NULL or no words."""
    words = F.filter(raw_words(text), keep_word)
    return F.coalesce(words, F.array().cast("array<string>"))


def headline_words(df: DataFrame, text: str = "headline_main", word: str = "word") -> DataFrame:
    """One row per content word occurrence, other columns carried along.

    The split array is exploded first and the word rules run as a plain
    filter afterwards, which stays inside whole-stage code generation
    (a higher-order ``filter`` on the array would be interpreted).
    """
    exploded = df.select(*[c for c in df.columns if c != text], F.explode(raw_words(text)).alias(word))
    return exploded.filter(keep_word(F.col(word)))


def plain_words(text: Column | str) -> Column:
    """A text's runs of letters, marks and digits, lower-cased and joined by single spaces."""
    return F.trim(F.lower(F.regexp_replace(_col(text), r"[^\p{L}\p{M}\p{Nd}]+", " ")))
