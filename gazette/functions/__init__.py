"""Column-level helpers: native Spark expressions reused by the operators."""

from gazette.functions.dates import month_start, parse_pub_date, wall_clock
from gazette.functions.paths import archive_month, archive_year, month_key
from gazette.functions.text import STOPWORDS, WHITESPACE, headline_words, tokenize

__all__ = [
    "STOPWORDS",
    "WHITESPACE",
    "archive_month",
    "archive_year",
    "headline_words",
    "month_key",
    "month_start",
    "parse_pub_date",
    "tokenize",
    "wall_clock",
]
