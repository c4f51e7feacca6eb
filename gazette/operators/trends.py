"""Aggregations over the article table: summaries, monthly series, matrices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from gazette.functions.dates import month_start, parse_pub_date

# Desks of the length trend chart, compared with the lower-cased desk name.
TREND_DESKS = ["politics", "sports", "business", "climate", "foreign", "national", "science", "arts&leisure"]

TOP_DESKS = 10

# Relative rank error of the approximate median (1/accuracy of the sketch).
MEDIAN_ACCURACY = 10_000


def summary_stats(df: DataFrame, col: str = "word_count") -> DataFrame:
    """Row count (NULLs included), mean, exact median and maximum of ``col``.

    ``median`` keeps a map of distinct values per partition, which stays
    small for a bounded integer such as a word count. The rounded figures
    round halves to even.
    """
    stats = df.agg(
        F.count(F.lit(1)).alias("total_articles"),
        F.avg(col).cast("double").alias("avg_words"),
        F.median(col).cast("double").alias("median_words"),
        F.max(col).cast("bigint").alias("max_words"),
    )
    return stats.select(
        "total_articles",
        "avg_words",
        "median_words",
        "max_words",
        F.bround("avg_words", 0).cast("bigint").alias("avg_words_rounded"),
        F.bround("median_words", 0).cast("bigint").alias("median_words_rounded"),
    )


def with_pub_month(df: DataFrame, col: str = "pub_date", out: str = "month") -> DataFrame:
    """Add the UTC month (DATE, first day) of a text or timestamp ``col``."""
    ts_type = dict(df.dtypes)[col]
    ts = F.col(col) if ts_type.startswith("timestamp") else parse_pub_date(col)
    return df.withColumn(out, month_start(ts))


def monthly_counts(df: DataFrame, group: str = "news_desk", ts: str = "pub_date") -> DataFrame:
    """Rows per exact group value and calendar month; undated rows are left out."""
    dated = with_pub_month(df.select(group, ts), ts, "month")
    return (
        dated.filter(F.col(group).isNotNull() & F.col("month").isNotNull())
        .groupBy(group, "month")
        .agg(F.count(F.lit(1)).alias("article_count"))
    )


def top_groups(counts: DataFrame, group: str = "news_desk", n: int = TOP_DESKS) -> DataFrame:
    """The ``n`` groups with the largest total count, ties by name; ``rank`` 1..n."""
    totals = counts.groupBy(group).agg(F.sum("article_count").cast("bigint").alias("total"))
    top = totals.orderBy(F.desc("total"), F.asc(group)).limit(n)
    # ``top`` holds at most n rows, so the ranking window runs on n rows.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("total"), F.asc(group))).cast("int"))


def volume_matrix(counts: DataFrame, top: DataFrame, group: str = "news_desk") -> DataFrame:
    """Zero-filled counts of the top groups in every month where one of them has rows.

    The top list is at most ``n`` names (a parameter), so it is collected and
    each month row is expanded into one row per top group with a generator;
    the real counts are then joined on.
    """
    names = [r[group] for r in top.select(group).collect()]
    if not names:
        return counts.limit(0).select(group, "month", F.col("article_count").cast("bigint"))
    kept = counts.join(F.broadcast(top.select(group)), group, "left_semi")
    months = kept.select("month").distinct()
    grid = months.select(F.explode(F.array(*[F.lit(n) for n in names])).alias(group), "month")
    return grid.join(kept, [group, "month"], "left").select(
        group, "month", F.coalesce(F.col("article_count"), F.lit(0)).cast("bigint").alias("article_count")
    )


def volume_matrix_wide(matrix: DataFrame, group: str = "news_desk") -> DataFrame:
    """One row per group and one ``YYYY-MM`` column per month, in date order."""
    keyed = matrix.withColumn("_month", F.date_format("month", "yyyy-MM"))
    months = [r["_month"] for r in keyed.select("_month").distinct().orderBy("_month").collect()]
    return (
        keyed.groupBy(group)
        .pivot("_month", months)
        .agg(F.sum("article_count"))
        .na.fill(0, subset=months)
        .orderBy(group)
    )


def log_scale(matrix: DataFrame) -> DataFrame:
    """Add ``log_count`` = ln(1 + count) and an English label such as ``January, 2022``."""
    return matrix.select(
        "news_desk",
        "month",
        F.date_format("month", "MMMM, yyyy").alias("month_label"),
        "article_count",
        F.log1p(F.col("article_count").cast("double")).alias("log_count"),
    )


def _dated_lengths(df: DataFrame, group: str, ts: str, value: str) -> DataFrame:
    dated = with_pub_month(df.select(group, ts, value), ts, "month")
    return dated.filter(F.col(group).isNotNull() & F.col("month").isNotNull() & F.col(value).isNotNull())


def monthly_average(
    df: DataFrame, group: str = "news_desk", ts: str = "pub_date", value: str = "word_count"
) -> DataFrame:
    """Mean ``value`` per lower-cased group and month (white space kept)."""
    rows = _dated_lengths(df, group, ts, value).withColumn(group, F.lower(group))
    return rows.groupBy(group, "month").agg(F.avg(value).cast("double").alias("avg_word_count"))


def monthly_average_case_split(
    df: DataFrame, group: str = "news_desk", ts: str = "pub_date", value: str = "word_count"
) -> DataFrame:
    """Mean ``value`` per exact spelling and month, labelled with the lower-cased name."""
    rows = _dated_lengths(df, group, ts, value)
    return rows.groupBy(F.col(group).alias("desk_spelling"), "month").agg(
        F.avg(value).cast("double").alias("avg_word_count")
    ).select(F.lower("desk_spelling").alias(group), "desk_spelling", "month", "avg_word_count")


def filter_groups(df: DataFrame, col: str = "news_desk", values: list[str] = TREND_DESKS) -> DataFrame:
    """Rows whose lower-cased ``col`` is exactly one of ``values``."""
    return df.filter(F.lower(F.col(col)).isin(values))


def approx_median_by_group(
    df: DataFrame, group: str = "news_desk", col: str = "word_count", accuracy: int = MEDIAN_ACCURACY
) -> DataFrame:
    """Exact row count and an approximate median of ``col`` per group.

    ``percentile_approx`` merges per-partition quantile sketches, so a group
    holding a large share of the rows is summarised map-side; the rank of the
    returned value is within n/accuracy of the middle rank.
    """
    rows = df.filter(F.col(group).isNotNull() & F.col(col).isNotNull())
    return rows.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(col, 0.5, accuracy).cast("bigint").alias("approx_median"),
    )
