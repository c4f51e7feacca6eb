"""Desk text reports: eligible desks, word counts, top words, samples.

A desk is the exact stored ``news_desk`` value (case, white space and
accents matter; ``''`` is a desk). Words come from the headline tokenizer
in ``gazette.functions.text``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from gazette.functions.text import headline_words, tokenize
from gazette.operators.quality import require_not_null

MIN_HEADLINES = 1000
CLOUD_DESKS = 3
CLOUD_WORDS = 60

# Words at or above this share of a desk's word total are reported as frequent.
HEAVY_SUPPORT = 0.01


def headlines(df: DataFrame, group: str = "news_desk", text: str = "headline_main") -> DataFrame:
    """Rows the text reports read: desk and headline both present."""
    return require_not_null(df.select(group, text), [group, text])


def headline_tokens(df: DataFrame, text: str = "headline_main") -> DataFrame:
    """One row per distinct non-NULL headline with its content words."""
    distinct = df.select(text).filter(F.col(text).isNotNull()).distinct()
    return distinct.select(text, tokenize(text).alias("tokens"))


def frequent_groups(
    df: DataFrame, group: str = "news_desk", text: str = "headline_main", min_rows: int = MIN_HEADLINES
) -> DataFrame:
    """Desks with at least ``min_rows`` rows having both desk and headline."""
    return (
        headlines(df, group, text)
        .groupBy(group)
        .agg(F.count(F.lit(1)).alias("n_headlines"))
        .filter(F.col("n_headlines") >= min_rows)
    )


def term_counts(df: DataFrame, group: str = "news_desk", text: str = "headline_main") -> DataFrame:
    """Occurrences of each word per desk; repeats in a headline each count."""
    words = headline_words(headlines(df, group, text), text, "word")
    return words.groupBy(group, "word").agg(F.count(F.lit(1)).alias("n"))


def eligible_term_counts(
    df: DataFrame, group: str = "news_desk", text: str = "headline_main", min_rows: int = MIN_HEADLINES
) -> DataFrame:
    """Word counts of the desks with at least ``min_rows`` headlines.

    The desk sizes are counted before any word is split out, and only the
    headlines of eligible desks are tokenized (a semi-join on the small
    desk list).
    """
    rows = headlines(df, group, text)
    eligible = frequent_groups(rows, group, text, min_rows).select(group)
    return term_counts(rows.join(eligible, group, "left_semi"), group, text)


def top_term(counts: DataFrame, group: str = "news_desk") -> DataFrame:
    """The most frequent word of each desk, ties to the word first in order.

    A min aggregate over (-n, word) finds the winner with map-side partial
    aggregation, so a desk with a huge vocabulary never sits in one task.
    """
    best = counts.groupBy(group).agg(F.min(F.struct((-F.col("n")).alias("neg_n"), "word")).alias("b"))
    return best.select(group, F.col("b.word").alias("word"), (-F.col("b.neg_n")).alias("n"))


def top_terms(counts: DataFrame, group: str = "news_desk", k: int = CLOUD_WORDS) -> DataFrame:
    """The ``k`` most frequent words per desk with rank and weight n / max n.

    The rank filter becomes a per-partition group limit ahead of the
    shuffle, so each desk ships at most ``k`` words per partition.
    """
    by_count = Window.partitionBy(group).orderBy(F.desc("n"), F.asc("word"))
    ranked = counts.withColumn("rank", F.row_number().over(by_count)).filter(F.col("rank") <= k)
    top_n = F.max("n").over(Window.partitionBy(group))
    return ranked.select(
        group,
        "word",
        "n",
        (F.col("n").cast("double") / top_n.cast("double")).alias("weight"),
        F.col("rank").cast("int").alias("rank"),
    )


def sample_groups(candidates: DataFrame, seed: int, group: str = "news_desk", k: int = CLOUD_DESKS) -> DataFrame:
    """``k`` distinct candidates chosen by a seeded hash, or none if fewer exist.

    The order is the MD5 of ``seed:name``, which does not depend on
    partitioning, so a seed always picks the same desks. Candidates are one
    row per desk.
    """
    names = candidates.select(group).distinct()
    keyed = names.withColumn("_h", F.md5(F.concat_ws(":", F.lit(str(seed)), F.col(group))))
    # A sorted limit keeps the first k per partition before merging, so no
    # task ranks every candidate; k rows come back only when k exist.
    first = keyed.orderBy("_h", group).limit(k)
    return first.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy())).filter(F.col("_n") == k).select(group)


def _at_least(count, share: float, total):
    """count >= share * total, in exact decimal arithmetic."""
    exact = F.lit(str(share)).cast("decimal(20,10)")
    return count.cast("decimal(38,10)") >= exact * total.cast("decimal(38,10)")


def heavy_terms(
    df: DataFrame,
    group: str = "news_desk",
    text: str = "headline_main",
    min_rows: int = MIN_HEADLINES,
    support: float = HEAVY_SUPPORT,
) -> DataFrame:
    """Words that make up at least ``support`` of all words of an eligible desk.

    ``est`` is the exact count of the word and ``total`` that of all words of the desk.
    """
    counts = eligible_term_counts(df, group, text, min_rows)
    totals = counts.groupBy(group).agg(F.sum("n").alias("total"))
    return (
        counts.join(totals, group)
        .filter(_at_least(F.col("n"), support, F.col("total")))
        .select(group, "word", F.col("n").cast("bigint").alias("est"), F.col("total").cast("bigint"))
    )
