"""Desk reports over the article table: summaries, series, matrices, words.

Each job reads ``archive_articles`` from the archive root. Desks are exact
``news_desk`` values unless a job says it lower-cases them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gazette.operators import search, watch
from gazette.operators import text as T
from gazette.operators import trends as A
from gazette.operators.sinks import store
from gazette.plans.sql import PUB_MONTH, PUB_TS, tokens_sql
from gazette.session import run_folder
from gazette.sources import read_articles

DEFAULT_SEED = 42


def word_count_summary(spark: SparkSession, root: str) -> DataFrame:
    """Row count and word-count statistics of the article table."""
    return A.summary_stats(read_articles(spark, root))


WORD_COUNT_SUMMARY_SQL = """
SELECT count(*) AS total_articles, avg(word_count) AS avg_words,
       median(word_count)::DOUBLE AS median_words, max(word_count) AS max_words,
       round_even(avg(word_count), 0)::BIGINT AS avg_words_rounded,
       round_even(median(word_count)::DOUBLE, 0)::BIGINT AS median_words_rounded
FROM archive_articles
"""


def monthly_desk_counts(spark: SparkSession, root: str) -> DataFrame:
    """Articles per exact desk and UTC publication month."""
    return A.monthly_counts(read_articles(spark, root))


MONTHLY_DESK_COUNTS_SQL = f"""
SELECT news_desk, {PUB_MONTH} AS month, count(*) AS article_count
FROM archive_articles
WHERE news_desk IS NOT NULL AND {PUB_MONTH} IS NOT NULL
GROUP BY ALL
"""


def top_desks_by_volume(spark: SparkSession, root: str, n: int = A.TOP_DESKS) -> DataFrame:
    """The ``n`` desks with the most dated articles, ranked."""
    return A.top_groups(A.monthly_counts(read_articles(spark, root)), n=n)


TOP_DESKS_BY_VOLUME_SQL = f"""
SELECT news_desk, total, rank::INTEGER AS rank FROM (
  SELECT news_desk, sum(article_count)::BIGINT AS total,
         row_number() OVER (ORDER BY sum(article_count) DESC, news_desk) AS rank
  FROM ({MONTHLY_DESK_COUNTS_SQL}) GROUP BY news_desk)
WHERE rank <= 10
"""


def _matrix(spark: SparkSession, root: str) -> DataFrame:
    # Every step of the matrix starts from these few counts, so the articles are read once.
    counts = store(A.monthly_counts(read_articles(spark, root)), "desk-volume")
    return A.volume_matrix(counts, A.top_groups(counts))


def desk_volume_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Zero-filled desk-by-month counts of the top ten desks, long form."""
    return _matrix(spark, root)


DESK_VOLUME_MATRIX_SQL = f"""
WITH counts AS ({MONTHLY_DESK_COUNTS_SQL}),
top AS ({TOP_DESKS_BY_VOLUME_SQL}),
kept AS (SELECT * FROM counts WHERE news_desk IN (SELECT news_desk FROM top)),
grid AS (SELECT t.news_desk, m.month FROM top t, (SELECT DISTINCT month FROM kept) m)
SELECT g.news_desk, g.month, coalesce(k.article_count, 0)::BIGINT AS article_count
FROM grid g LEFT JOIN kept k ON g.news_desk = k.news_desk AND g.month = k.month
"""


def desk_volume_matrix_wide(spark: SparkSession, root: str) -> DataFrame:
    """The same matrix with one row per top desk and one column per month."""
    return A.volume_matrix_wide(_matrix(spark, root))


# One row per desk, one ``YYYY-MM`` column per month; the names sort in date order.
DESK_VOLUME_MATRIX_WIDE_SQL = f"""
PIVOT (SELECT news_desk, strftime(month, '%Y-%m') AS m, article_count FROM ({DESK_VOLUME_MATRIX_SQL}))
ON m USING sum(article_count)::BIGINT GROUP BY news_desk ORDER BY news_desk
"""


def desk_volume_heatmap(spark: SparkSession, root: str) -> DataFrame:
    """Log-scaled, labelled monthly counts of the top ten desks."""
    return A.log_scale(_matrix(spark, root))


DESK_VOLUME_HEATMAP_SQL = f"""
SELECT news_desk, month, strftime(month, '%B, %Y') AS month_label, article_count,
       ln(1 + article_count) AS log_count
FROM ({DESK_VOLUME_MATRIX_SQL})
"""


def monthly_average_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Mean word count per lower-cased desk and month."""
    return A.monthly_average(read_articles(spark, root))


MONTHLY_AVERAGE_WORD_COUNT_SQL = f"""
SELECT lower(news_desk) AS news_desk, {PUB_MONTH} AS month, avg(word_count) AS avg_word_count
FROM archive_articles
WHERE news_desk IS NOT NULL AND {PUB_MONTH} IS NOT NULL AND word_count IS NOT NULL
GROUP BY lower(news_desk), {PUB_MONTH}
"""


def monthly_average_case_split(spark: SparkSession, root: str) -> DataFrame:
    """Mean word count per exact desk spelling and month, lower-cased label."""
    return A.monthly_average_case_split(read_articles(spark, root))


MONTHLY_AVERAGE_CASE_SPLIT_SQL = f"""
SELECT lower(news_desk) AS news_desk, news_desk AS desk_spelling, {PUB_MONTH} AS month,
       avg(word_count) AS avg_word_count
FROM archive_articles
WHERE news_desk IS NOT NULL AND {PUB_MONTH} IS NOT NULL AND word_count IS NOT NULL
GROUP BY news_desk, {PUB_MONTH}
"""


def desk_length_trend(spark: SparkSession, root: str) -> DataFrame:
    """Mean monthly word count of the eight trend desks (lower-cased)."""
    articles = A.filter_groups(read_articles(spark, root))
    return A.monthly_average(articles)


DESK_LENGTH_TREND_SQL = f"""
SELECT * FROM ({MONTHLY_AVERAGE_WORD_COUNT_SQL})
WHERE news_desk IN ('politics', 'sports', 'business', 'climate', 'foreign', 'national', 'science', 'arts&leisure')
"""


def approx_median_word_count_by_desk(spark: SparkSession, root: str) -> DataFrame:
    """Row count and approximate median word count per exact desk."""
    return A.approx_median_by_group(read_articles(spark, root))


def headline_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Content words of every distinct headline."""
    return T.headline_tokens(read_articles(spark, root))


HEADLINE_TOKENS_SQL = f"""
SELECT headline_main, {tokens_sql('headline_main')} AS tokens
FROM (SELECT DISTINCT headline_main FROM archive_articles WHERE headline_main IS NOT NULL)
"""


def frequent_desks(spark: SparkSession, root: str, min_rows: int = T.MIN_HEADLINES) -> DataFrame:
    """Desks with at least ``min_rows`` headlines."""
    return T.frequent_groups(read_articles(spark, root), min_rows=min_rows)


FREQUENT_DESKS_SQL = """
SELECT news_desk, count(*) AS n_headlines FROM archive_articles
WHERE news_desk IS NOT NULL AND headline_main IS NOT NULL
GROUP BY news_desk HAVING count(*) >= 1000
"""


def desk_term_counts(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each headline word on each desk."""
    return T.term_counts(read_articles(spark, root))


DESK_TERM_COUNTS_SQL = f"""
SELECT news_desk, word, count(*) AS n FROM (
  SELECT news_desk, unnest({tokens_sql('headline_main')}) AS word FROM archive_articles
  WHERE news_desk IS NOT NULL AND headline_main IS NOT NULL)
GROUP BY ALL
"""

_ELIGIBLE_COUNTS_SQL = f"""
SELECT c.* FROM ({DESK_TERM_COUNTS_SQL}) c WHERE c.news_desk IN (SELECT news_desk FROM ({FREQUENT_DESKS_SQL}))
"""


def top_word_per_desk(spark: SparkSession, root: str, min_rows: int = T.MIN_HEADLINES) -> DataFrame:
    """The most common headline word of each desk with enough headlines."""
    return T.top_term(T.eligible_term_counts(read_articles(spark, root), min_rows=min_rows))


TOP_WORD_PER_DESK_SQL = f"""
SELECT news_desk, word, n FROM (
  SELECT *, row_number() OVER (PARTITION BY news_desk ORDER BY n DESC, word) AS r FROM ({_ELIGIBLE_COUNTS_SQL}))
WHERE r = 1
"""


def top_terms_all_desks(spark: SparkSession, root: str, k: int = T.CLOUD_WORDS) -> DataFrame:
    """The ``k`` top headline words of every eligible desk, with weights."""
    return T.top_terms(T.eligible_term_counts(read_articles(spark, root)), k=k)


TOP_TERMS_ALL_DESKS_SQL = f"""
SELECT news_desk, word, n, n / max(n) OVER (PARTITION BY news_desk) AS weight, rank::INTEGER AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY news_desk ORDER BY n DESC, word) AS rank FROM ({_ELIGIBLE_COUNTS_SQL}))
WHERE rank <= 60
"""


def _candidates(counts: DataFrame) -> DataFrame:
    return counts.select("news_desk").distinct()


def sample_desks(spark: SparkSession, root: str, seed: int = DEFAULT_SEED, k: int = T.CLOUD_DESKS) -> DataFrame:
    """``k`` eligible desks with words, chosen reproducibly for ``seed``."""
    counts = T.eligible_term_counts(read_articles(spark, root))
    return T.sample_groups(_candidates(counts), seed, k=k)


def _sample_sql(seed: int, k: int) -> str:
    return f"""
SELECT news_desk FROM (
  SELECT news_desk, row_number() OVER (ORDER BY md5('{seed}:' || news_desk), news_desk) AS r, count(*) OVER () AS n
  FROM (SELECT DISTINCT news_desk FROM ({_ELIGIBLE_COUNTS_SQL})))
WHERE n >= {k} AND r <= {k}
"""


SAMPLE_DESKS_SQL = _sample_sql(DEFAULT_SEED, T.CLOUD_DESKS)

WORD_CLOUD_TERMS_SQL = f"""
SELECT * FROM ({TOP_TERMS_ALL_DESKS_SQL}) WHERE news_desk IN ({SAMPLE_DESKS_SQL})
"""


def word_cloud_terms(
    spark: SparkSession, root: str, seed: int = DEFAULT_SEED, k: int = T.CLOUD_DESKS, words: int = T.CLOUD_WORDS
) -> DataFrame:
    """The ``words`` top headline words, with weights, of ``k`` sampled desks."""
    counts = T.eligible_term_counts(read_articles(spark, root))
    chosen = T.sample_groups(_candidates(counts), seed, k=k)
    # ``chosen`` holds at most k rows.
    return T.top_terms(counts.join(F.broadcast(chosen), "news_desk", "left_semi"), k=words)


APPROX_TOP_TERMS_PER_DESK_SQL = f"""
WITH c AS ({_ELIGIBLE_COUNTS_SQL}), t AS (SELECT news_desk, sum(n) AS total FROM c GROUP BY news_desk)
SELECT c.news_desk, c.word, c.n AS est, t.total::BIGINT AS total
FROM c JOIN t USING (news_desk) WHERE c.n >= 0.01 * t.total
"""


def approx_top_terms_per_desk(spark: SparkSession, root: str) -> DataFrame:
    """Frequent headline words (at least 1% of the desk's words) per eligible desk."""
    return T.heavy_terms(read_articles(spark, root))


def desk_volume_watch(spark: SparkSession, root: str) -> DataFrame:
    """Weekly output of each desk against its usual level, to find missing articles and news peaks."""
    return watch.desk_volume_watch(read_articles(spark, root))


DESK_VOLUME_WATCH_SQL = f"""
WITH dated AS (SELECT lower(news_desk) AS news_desk, id, CAST({PUB_TS} AS DATE) AS day FROM archive_articles
               WHERE news_desk IS NOT NULL AND id IS NOT NULL AND {PUB_TS} IS NOT NULL),
counts AS (SELECT news_desk, date_trunc('week', day)::DATE AS week, count(DISTINCT id) AS n FROM dated GROUP BY ALL),
weeks AS (SELECT news_desk, min(week) AS first, unnest(generate_series(min(week), (SELECT max(day) FROM dated), INTERVAL 7 DAY))::DATE AS week
          FROM counts GROUP BY news_desk),
filled AS (SELECT w.*, coalesce(n, 0) AS n FROM weeks w LEFT JOIN counts c ON c.news_desk = w.news_desk AND c.week = w.week),
scored AS (SELECT *, avg(n) OVER (PARTITION BY news_desk ORDER BY week ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING) AS expected FROM filled)
SELECT news_desk, week, n::BIGINT AS n_articles, expected, (n - expected) / sqrt(expected + 1) AS score,
       CASE WHEN (n - expected) / sqrt(expected + 1) >= 4 THEN 'spike'
            WHEN (n - expected) / sqrt(expected + 1) <= -3 THEN 'gap' END AS finding
FROM scored WHERE week >= first + INTERVAL 56 DAY AND week + INTERVAL 6 DAY <= (SELECT max(day) FROM dated)
"""


def desk_year_summary(spark: SparkSession, root: str) -> DataFrame:
    """Distinct articles and typical length of each desk over the twelve months up to every month."""
    folder = f"{run_folder(spark, 'desk-months')}/summaries"
    watch.month_summaries(read_articles(spark, root)).write.parquet(folder)
    return watch.span_summaries(spark.read.parquet(folder), months=12)


# Searches that show the index at work: several words, filler words, an accent, none at all.
EXAMPLE_SEARCHES = ["senate budget vote", "Wildfire and drought", "Well-Known Café Chef", "hospital", "who was that"]


def search_articles(spark: SparkSession, root: str, searches: list[str] = EXAMPLE_SEARCHES) -> DataFrame:
    """Index headlines and leads, and return the ten best matching articles of each search."""
    folder = run_folder(spark, "search")
    search.build_index(read_articles(spark, root), folder)
    return search.search(spark, folder, searches)


_SEARCHES = ", ".join(f"('{s}')" for s in EXAMPLE_SEARCHES)

SEARCH_ARTICLES_SQL = f"""
WITH texts AS (SELECT row_number() OVER () AS t, * FROM (SELECT DISTINCT id, headline_main, lead_paragraph FROM archive_articles WHERE id IS NOT NULL)),
words AS (SELECT t, id, list_concat(coalesce({tokens_sql('headline_main')}, []), coalesce({tokens_sql('lead_paragraph')}, [])) AS w FROM texts),
size AS (SELECT count(*) AS texts, avg(len(w)) AS mean FROM words),
postings AS (SELECT t, id, word, length, count(*) AS f FROM (SELECT t, id, len(w) AS length, unnest(w) AS word FROM words) GROUP BY ALL),
held AS (SELECT word, count(*) AS n FROM postings GROUP BY word),
asked AS (SELECT DISTINCT search, unnest({tokens_sql('search')}) AS word FROM (VALUES {_SEARCHES}) AS s(search)),
scores AS (SELECT search, id, t, sum(ln(1 + (texts - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * length / mean)) AS score
           FROM asked JOIN postings USING (word) JOIN held USING (word), size GROUP BY ALL),
best AS (SELECT search, id, round(max(score), 6) AS score FROM scores GROUP BY ALL)
SELECT search, row_number() OVER (PARTITION BY search ORDER BY score DESC, id)::INTEGER AS rank, id, score FROM best
QUALIFY rank <= 10
"""
