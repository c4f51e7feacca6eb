"""Output of the desks over time: a weekly watch, and summaries of any span of months."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gazette.functions.dates import month_start, parse_pub_date

BASE_WEEKS = 8  # weeks that make the usual level
SPIKE_SCORE = 4
GAP_SCORE = -3

# Size of the stored sketches: distinct counts are off by 1.6 % (one standard error), ranks of lengths by about 1 %.
ID_SKETCH_BITS = 12
LENGTH_SKETCH_ITEMS = 400


def _dated(articles: DataFrame) -> DataFrame:
    """Articles with a desk, lower-cased, and a readable publication time."""
    dated = articles.withColumn("at", parse_pub_date("pub_date")).withColumn("news_desk", F.lower("news_desk"))
    return dated.where("news_desk is not null and at is not null")


def desk_volume_watch(articles: DataFrame) -> DataFrame:
    """Articles of each desk and week against the mean of the eight weeks before.

    Weeks start on Monday. ``score`` is the difference in units of the square
    root of the mean plus one; ``finding`` is ``spike`` or ``gap`` where it is far
    off. Weeks without articles count as zero; a desk's first eight weeks and a
    last week that may not be complete are left out.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("at") / 86400).cast("int"))
    counts = (
        _dated(articles)
        .where("id is not null")
        .select("news_desk", "id", day.alias("day"), F.trunc(day, "week").alias("week"))
        .groupBy("news_desk", "week")
        .agg(F.count_distinct("id").alias("n"), F.max("day").alias("day"))
    )
    # One row: the last week that had ended on the latest day of any desk.
    last = counts.agg(F.date_sub(F.trunc(F.date_add(F.max("day"), 1), "week"), 7).alias("last"))
    desks = counts.groupBy("news_desk").agg(F.min("week").alias("first")).crossJoin(F.broadcast(last)).where("first <= last")
    weeks = desks.select("news_desk", "first", F.explode(F.expr("sequence(first, last, interval 7 days)")).alias("week"))
    filled = weeks.join(counts, ["news_desk", "week"], "left").withColumn("n", F.coalesce("n", F.lit(0)))
    before = Window.partitionBy("news_desk").orderBy("week").rowsBetween(-BASE_WEEKS, -1)
    watched = filled.withColumn("expected", F.avg("n").over(before)).where(F.col("week") >= F.date_add("first", 7 * BASE_WEEKS))
    score = (F.col("n") - F.col("expected")) / F.sqrt(F.col("expected") + 1)
    return watched.withColumn("score", score).select(
        "news_desk",
        "week",
        F.col("n").cast("bigint").alias("n_articles"),
        "expected",
        "score",
        F.when(F.col("score") >= SPIKE_SCORE, "spike").when(F.col("score") <= GAP_SCORE, "gap").alias("finding"),
    )


def month_summaries(articles: DataFrame) -> DataFrame:
    """Rows, ids and lengths of each desk and month, the latter two as sketches that can be merged.

    Summaries of articles that come later are simply added to the stored ones.
    """
    dated = _dated(articles).withColumn("month", month_start("at"))
    return dated.groupBy("news_desk", "month").agg(
        F.count("*").alias("n_rows"),
        F.hll_sketch_agg("id", ID_SKETCH_BITS).alias("ids"),
        F.kll_sketch_agg_bigint(F.col("word_count"), LENGTH_SKETCH_ITEMS).alias("lengths"),
    )


def span_summaries(summaries: DataFrame, months: int = 12) -> DataFrame:
    """Rows, distinct articles and typical length over the ``months`` months up to each month of a desk.

    Made from stored monthly summaries alone; each goes into the spans it is part of.
    """
    own = summaries.select("news_desk", "month").distinct()
    spans = summaries.withColumn("month", F.explode(F.expr(f"sequence(month, add_months(month, {months - 1}), interval 1 month)")))
    merged = (
        spans.join(own, ["news_desk", "month"], "left_semi")
        .groupBy("news_desk", "month")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("ids")).alias("n_articles"),
            F.kll_merge_agg_bigint("lengths").alias("lengths"),
        )
    )
    filled = F.kll_sketch_get_n_bigint("lengths") > 0

    def quantile(share: float):
        return F.when(filled, F.kll_sketch_get_quantile_bigint("lengths", F.lit(share))).cast("double")

    return merged.select(
        "news_desk", "month", "n_rows", "n_articles", quantile(0.5).alias("median_words"), quantile(0.9).alias("p90_words")
    )
