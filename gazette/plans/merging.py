"""Merging the legacy article table with the converted deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gazette.operators import quality as Q
from gazette.operators.identity import unify_ids
from gazette.operators.payloads import flatten_articles
from gazette.plans.conversion import FLATTEN_ARTICLES_SQL
from gazette.plans.sql import PUB_TS, WHITE_SPACE
from gazette.schemas import ARTICLE_COLUMNS
from gazette.session import run_folder
from gazette.sources import read_articles, read_deliveries

_COLUMNS = [*ARTICLE_COLUMNS, "year", "month"]


def merge(legacy: DataFrame, converted: DataFrame, out: str) -> DataFrame:
    """One article table from two, with the latest copy of each id.

    Writes below ``out``: ``rows``, all input rows, so that payloads are parsed
    once; ``quarantine``, those with an unreadable ``pub_date``; ``report``, the
    rows before, after and removed; and ``articles``, which is returned. Rows
    without an id are all kept, ``keywords`` is the JSON text of
    ``keywords_raw`` everywhere, and the inputs stay as they are.
    """
    spark = legacy.sparkSession
    keywords = F.coalesce(F.to_json("keywords_raw", {"ignoreNullFields": "false"}), F.lit("[]"))
    both = legacy.select(*_COLUMNS).unionByName(converted.select(*_COLUMNS)).withColumn("keywords", keywords)
    both.write.mode("errorifexists").parquet(f"{out}/rows")
    rows = spark.read.parquet(f"{out}/rows")
    Q.unreadable_dates(rows).write.mode("errorifexists").parquet(f"{out}/quarantine")
    dated = Q.cast_pub_date(Q.drop_unreadable_dates(rows), strict=False)
    Q.dedup_report(dated).write.mode("errorifexists").parquet(f"{out}/report")
    Q.keep_latest(dated).write.mode("errorifexists").parquet(f"{out}/articles")
    return spark.read.parquet(f"{out}/articles")


def merge_archives(spark: SparkSession, root: str) -> DataFrame:
    """The legacy articles and the converted deliveries as one table, so that reports cover all years."""
    return merge(read_articles(spark, root), flatten_articles(read_deliveries(spark, root)), run_folder(spark, "merge"))


def unify_article_ids(spark: SparkSession, root: str) -> DataFrame:
    """The ids of both archives with the one id that stands for each article, so that it counts once."""
    columns = ["id", "web_url"]
    return unify_ids(read_articles(spark, root).select(*columns).union(flatten_articles(read_deliveries(spark, root)).select(*columns)))


UNIFY_ARTICLE_IDS_SQL = f"""
WITH RECURSIVE both_ AS (SELECT id, web_url FROM archive_articles WHERE id IS NOT NULL
                         UNION SELECT id, web_url FROM ({FLATTEN_ARTICLES_SQL}) WHERE id IS NOT NULL),
links AS (SELECT a.id AS a, b.id AS b FROM both_ a JOIN both_ b USING (web_url)
          WHERE a.id <> b.id AND regexp_matches(web_url, '[^{WHITE_SPACE}]')),
reached AS (SELECT id AS a, id AS b FROM both_ UNION SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a)
SELECT a AS id, min(b) AS article_id, count(*) AS n_ids FROM reached GROUP BY a
"""

# Rows that agree on these columns are tied, so the SQL states no others.
MERGED_KEYS = ["id", "pub_date", "web_url", "year", "month", "word_count"]
MERGED_KEYS_SQL = f"""
WITH both_ AS (SELECT id, pub_date, web_url, year, month, word_count FROM archive_articles
               UNION ALL SELECT id, pub_date, web_url, year, month, word_count FROM ({FLATTEN_ARTICLES_SQL})),
dated AS (SELECT id, {PUB_TS} AS published, web_url, year, month, word_count FROM both_
          WHERE pub_date IS NULL OR {PUB_TS} IS NOT NULL)
SELECT id, published AS pub_date, web_url, year, month, word_count FROM dated
QUALIFY id IS NULL OR row_number() OVER (PARTITION BY id ORDER BY published DESC NULLS LAST, web_url NULLS LAST,
        year DESC NULLS LAST, month DESC NULLS LAST, word_count DESC NULLS LAST) = 1
"""
