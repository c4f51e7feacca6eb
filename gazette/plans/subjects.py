"""Jobs on tags and authors of the article table, with SQL stating their results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gazette.operators import subjects
from gazette.plans.sql import PUB_MONTH, PUB_TS, WHITE_SPACE
from gazette.sources import read_articles


def related_tags(spark: SparkSession, root: str) -> DataFrame:
    """For every tag the ten tags most closely tied to it by shared articles, to browse by subject."""
    return subjects.related_tags(read_articles(spark, root))


def rising_tags(spark: SparkSession, root: str) -> DataFrame:
    """The ten tags of each month that grew most over the year before: what the news turned to."""
    return subjects.rising_tags(read_articles(spark, root))


def author_output(spark: SparkSession, root: str) -> DataFrame:
    """Articles, words, main desk and active period of every author named in a byline."""
    return subjects.author_output(read_articles(spark, root))


def suggest_tags(spark: SparkSession, root: str) -> DataFrame:
    """People, places and organizations that an article's text names and its keywords lack, to complete them."""
    return subjects.suggest_tags(read_articles(spark, root))


_TAGGED = f"""
numbered AS (SELECT row_number() OVER () AS r, {PUB_MONTH} AS month, keywords_raw FROM archive_articles),
tagged AS (SELECT DISTINCT r, month, k.name AS name, k.value AS value
           FROM (SELECT r, month, unnest(keywords_raw) AS k FROM numbered)
           WHERE k.name IS NOT NULL AND k.value IS NOT NULL)
"""

RELATED_TAGS_SQL = f"""
WITH {_TAGGED},
sizes AS (SELECT name, value, count(*) AS n FROM tagged GROUP BY ALL),
pairs AS (SELECT a.name, a.value, b.name AS related_name, b.value AS related_value, count(*) AS n_both
          FROM tagged a JOIN tagged b ON a.r = b.r AND (a.name, a.value) <> (b.name, b.value) GROUP BY ALL),
scored AS (SELECT p.*, n_both / (s.n + t.n - n_both) AS similarity
           FROM pairs p JOIN sizes s USING (name, value)
           JOIN sizes t ON t.name = related_name AND t.value = related_value)
SELECT name, value, row_number() OVER (PARTITION BY name, value
         ORDER BY similarity DESC, n_both DESC, related_name, related_value)::INTEGER AS rank,
       related_name, related_value, n_both, similarity
FROM scored QUALIFY rank <= 10
"""

RISING_TAGS_SQL = f"""
WITH {_TAGGED},
months AS (SELECT month, count(*) AS n FROM numbered WHERE month IS NOT NULL GROUP BY month),
spans AS (SELECT m.month, m.n, sum(b.n) AS n_before
          FROM months m JOIN months b ON b.month < m.month AND b.month >= m.month - INTERVAL 12 MONTH GROUP BY ALL),
counts AS (SELECT month, name, value, count(*) AS n FROM tagged WHERE month IS NOT NULL GROUP BY ALL),
grown AS (SELECT c.month, c.name, c.value, c.n AS n_rows, s.n AS total, s.n_before AS total_before,
                 coalesce(sum(b.n), 0) AS before
          FROM counts c JOIN spans s USING (month)
          LEFT JOIN counts b ON b.name = c.name AND b.value = c.value AND b.month < c.month
                            AND b.month >= c.month - INTERVAL 12 MONTH
          GROUP BY ALL)
SELECT month, row_number() OVER (PARTITION BY month
         ORDER BY n_rows * total_before - before * total DESC, name, value)::INTEGER AS rank,
       name, value, n_rows, n_rows / total AS share, before / total_before AS share_before
FROM grown WHERE n_rows * total_before > before * total QUALIFY rank <= 10
"""

# Words are looked at one by one: 'and' ends a name like a comma does.
_NAMES = f"""
list_distinct(list_filter(list_transform(string_split(array_to_string(list_transform(
  regexp_split_to_array(replace(regexp_replace(byline_original, '^[{WHITE_SPACE}]*(?i:by)([{WHITE_SPACE},]|$)', '\\1'), ',', ' , '),
                        '[{WHITE_SPACE}]+'),
  lambda w: CASE WHEN lower(w) = 'and' THEN ',' ELSE w END), ' '), ','), lambda p: trim(p)), lambda p: p <> ''))
"""

AUTHOR_OUTPUT_SQL = f"""
WITH named AS (SELECT unnest({_NAMES}) AS author, news_desk, word_count, {PUB_TS} AS published FROM archive_articles),
desks AS (SELECT author, news_desk FROM named WHERE news_desk IS NOT NULL GROUP BY author, news_desk
          QUALIFY row_number() OVER (PARTITION BY author ORDER BY count(*) DESC, news_desk) = 1)
SELECT author, count(*) AS n_articles, sum(word_count)::BIGINT AS total_words, any_value(d.news_desk) AS main_desk,
       min(published) AS first_published, max(published) AS last_published
FROM named LEFT JOIN desks d USING (author) GROUP BY author
"""


def _plain_words(text: str) -> str:
    return rf"trim(lower(regexp_replace({text}, '[^\p{{L}}\p{{M}}\p{{Nd}}]+', ' ', 'g')))"


SUGGEST_TAGS_SQL = f"""
WITH carried AS (SELECT DISTINCT id, k.name AS name, {_plain_words("k.value")} AS phrase
                 FROM (SELECT id, unnest(keywords_raw) AS k FROM archive_articles WHERE id IS NOT NULL)
                 WHERE k.name IN ('person', 'place', 'organization')),
tags AS (SELECT name, phrase, count(*) AS n_articles FROM carried WHERE phrase <> '' GROUP BY ALL),
texts AS (SELECT DISTINCT id, ' ' || {_plain_words("unnest([headline_main, lead_paragraph])")} || ' ' AS words
          FROM archive_articles WHERE id IS NOT NULL)
SELECT DISTINCT id, name, phrase, n_articles FROM texts JOIN tags ON contains(words, ' ' || phrase || ' ')
WHERE (id, name, phrase) NOT IN (SELECT (id, name, phrase) FROM carried WHERE phrase IS NOT NULL)
"""
