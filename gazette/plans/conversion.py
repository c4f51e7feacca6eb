"""Conversion jobs: payloads to flat monthly Parquet and the articles table.

The file at a path is its latest delivery. A bad file yields a status row
and no article rows, and never stops the other files.
"""

from __future__ import annotations

import datetime
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gazette.functions.dates import wall_clock
from gazette.functions.paths import archive_month, archive_year
from gazette.operators import history
from gazette.operators import payloads as P
from gazette.operators import sinks
from gazette.operators import trends as A
from gazette.operators.common import broadcast_if_small
from gazette.session import run_folder
from gazette.sources import month_files, read_deliveries, read_month_files, read_payload_files

ARTICLES_TABLE = "articles"

_LOG = logging.getLogger(__name__)


def validate_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Envelope status and document count of every distinct delivery."""
    return P.validate_payloads(read_deliveries(spark, root))


def _validated_sql(source: str) -> str:
    """Expected-result SQL: one status row per delivery row of ``source``."""
    return f"""
SELECT delivery_id, feed, file_path, received_at, payload,
       TRY_CAST(regexp_extract(file_path, '(\\d{{4}})/(\\d{{2}})\\.json$', 1) AS INTEGER) AS year,
       TRY_CAST(regexp_extract(file_path, '(\\d{{4}})/(\\d{{2}})\\.json$', 2) AS INTEGER) AS month,
       status,
       CASE WHEN status = 'ok' THEN json_array_length(j, '$.response.docs') ELSE 0 END::BIGINT AS n_docs,
       j
FROM (
  SELECT *, CASE
    WHEN j IS NULL THEN 'malformed'
    WHEN json_type(j, '$.response.docs') = 'ARRAY'
         AND list_contains(json_type(j, '$.response.docs[*]'), 'NULL') THEN 'malformed'
    WHEN json_type(j, '$.response') IS NULL OR json_type(j, '$.response') = 'NULL' THEN 'missing_response'
    WHEN json_type(j, '$.response.docs') IS DISTINCT FROM 'ARRAY' THEN 'missing_docs'
    WHEN json_array_length(j, '$.response.docs') = 0 THEN 'empty'
    ELSE 'ok' END AS status
  FROM (SELECT *, CASE WHEN coalesce(json_valid(payload), false) THEN payload::JSON END AS j FROM {source}))
"""


VALIDATE_PAYLOADS_SQL = f"""
SELECT DISTINCT delivery_id, file_path, year, month, status, n_docs FROM ({_validated_sql('deliveries')})
"""


def conversion_status(spark: SparkSession, root: str) -> DataFrame:
    """Status, document and row counts of the file at every path."""
    return P.conversion_status(read_deliveries(spark, root))


_LATEST_SQL = """
SELECT * FROM (SELECT DISTINCT * FROM deliveries)
QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY received_at DESC, delivery_id DESC) = 1
"""

CONVERSION_STATUS_SQL = f"""
SELECT file_path, delivery_id, year, month, status, n_docs, n_docs AS n_rows
FROM ({_validated_sql(f'({_LATEST_SQL})')})
"""


def payload_documents(spark: SparkSession, root: str) -> DataFrame:
    """One row per document of the latest ok file at each path."""
    return P.payload_documents(read_deliveries(spark, root))


def flatten_articles(spark: SparkSession, root: str) -> DataFrame:
    """Flat article rows of the latest ok file at each path."""
    return P.flatten_articles(read_deliveries(spark, root))


def _string(path: str) -> str:
    return f"CASE WHEN json_type(doc, '{path}') = 'VARCHAR' THEN doc->>'{path}' END"


_DOC_COLUMNS = {
    "id": _string("$._id"),
    "web_url": _string("$.web_url"),
    "source": _string("$.source"),
    "document_type": _string("$.document_type"),
    "type_of_material": _string("$.type_of_material"),
    "pub_date": _string("$.pub_date"),
    "news_desk": _string("$.news_desk"),
    "section_name": _string("$.section_name"),
    "subsection_name": _string("$.subsection_name"),
    "headline_main": _string("$.headline.main"),
    "headline_print": _string("$.headline.print_headline"),
    "headline_seo": _string("$.headline.seo"),
    "snippet": _string("$.snippet"),
    "lead_paragraph": _string("$.lead_paragraph"),
    "word_count": "CASE WHEN json_type(doc, '$.word_count') IN ('UBIGINT', 'BIGINT') THEN (doc->>'$.word_count')::BIGINT END",
    "byline_original": _string("$.byline.original"),
    "keywords_raw": "CASE WHEN json_type(doc, '$.keywords') = 'ARRAY' THEN json_transform(doc->'$.keywords', "
    "'[{\"name\": \"VARCHAR\", \"value\": \"VARCHAR\", \"rank\": \"INTEGER\", \"major\": \"VARCHAR\"}]') END",
    "keywords": "CASE WHEN json_type(doc, '$.keywords') = 'ARRAY' THEN to_json(json_transform(doc->'$.keywords', "
    "'[{\"name\": \"VARCHAR\", \"value\": \"VARCHAR\", \"rank\": \"INTEGER\", \"major\": \"VARCHAR\"}]'))::VARCHAR "
    "ELSE '[]' END",
    "print_page": _string("$.print_page"),
    "print_section": _string("$.print_section"),
    "multimedia_count": "CASE WHEN json_type(doc, '$.multimedia') IN ('ARRAY', 'OBJECT') "
    "THEN coalesce(json_array_length(doc, '$.multimedia'), 0) + coalesce(len(json_keys(doc, '$.multimedia')), 0) "
    "ELSE 0 END::INTEGER",
    "language": _string("$.language"),
}

FLATTEN_ARTICLES_SQL = f"""
WITH st AS ({_validated_sql(f'({_LATEST_SQL})')}),
docs AS (
  SELECT file_path, year, month, unnest(d) AS doc, (generate_subscripts(d, 1) - 1)::INTEGER AS position
  FROM (SELECT file_path, year, month, json_extract(j, '$.response.docs[*]') AS d FROM st WHERE status = 'ok'))
SELECT file_path, position, year, month, {", ".join(f"{expr} AS {name}" for name, expr in _DOC_COLUMNS.items())}
FROM docs
"""

WRITE_MONTHLY_ARTICLES_SQL = f"""
SELECT year, month, count(*)::BIGINT AS n_files, sum(n_rows)::BIGINT AS n_rows
FROM ({CONVERSION_STATUS_SQL}) WHERE status = 'ok' GROUP BY year, month
"""

REBUILD_ARTICLES_TABLE_SQL = f"""
SELECT coalesce(sum(n_rows), 0)::BIGINT AS row_count FROM ({CONVERSION_STATUS_SQL})
"""


def write_monthly_articles(spark: SparkSession, root: str) -> DataFrame:
    """Write the flat articles as monthly Parquet; report files and rows per month.

    The report is computed from the folder as read back, so it states what
    was written.
    """
    out = f"{run_folder(spark, 'monthly')}/articles"
    deliveries = read_deliveries(spark, root)
    sinks.write_monthly(P.flatten_articles(deliveries), out)
    written = sinks.read_monthly(spark, out).groupBy("year", "month").agg(F.count(F.lit(1)).alias("n_rows"))
    # Files that contribute rows are the ok files (an ok file has documents).
    files = (
        P.conversion_status(deliveries)
        .filter(F.col("status") == P.OK)
        .groupBy("year", "month")
        .agg(F.count(F.lit(1)).alias("n_files"))
    )
    return files.join(written, ["year", "month"]).select(
        "year", "month", F.col("n_files").cast("bigint"), F.col("n_rows").cast("bigint")
    )


def rebuild_articles_table(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the articles table whole from the monthly files; its row count."""
    folder = run_folder(spark, "rebuild")
    sinks.write_monthly(P.flatten_articles(read_deliveries(spark, root)), f"{folder}/monthly")
    count = sinks.rebuild_table(
        spark, sinks.read_monthly(spark, f"{folder}/monthly"), ARTICLES_TABLE, f"{folder}/table"
    )
    return spark.createDataFrame([(count,)], "row_count BIGINT")


def convert_and_load(spark: SparkSession, deliveries: DataFrame, folder: str) -> DataFrame:
    """Convert every file, write monthly Parquet, rebuild the table, summarise it.

    Writes ``folder/files`` (each file's documents, so that every payload is
    parsed once), ``folder/status`` (one row per file), ``folder/monthly`` and
    the table versions under ``folder/table``; returns the one-row summary.
    """
    P.classify_latest(deliveries).write.mode("errorifexists").parquet(f"{folder}/files")
    files = spark.read.parquet(f"{folder}/files")
    P.file_status(files).write.mode("errorifexists").parquet(f"{folder}/status")
    sinks.write_monthly(P.flatten_files(files), f"{folder}/monthly")
    sinks.rebuild_table(spark, sinks.read_monthly(spark, f"{folder}/monthly"), ARTICLES_TABLE, f"{folder}/table")
    # Two counts from a global aggregate: they come back as plain numbers and
    # go in front of the one-row table summary.
    files = spark.read.parquet(f"{folder}/status").agg(
        F.count_if(F.col("status") == P.OK).alias("ok"),
        F.count_if(F.col("status") != P.OK).alias("failed"),
    ).first()
    summary = A.summary_stats(spark.table(ARTICLES_TABLE))
    return summary.select(
        F.lit(int(files["ok"] or 0)).cast("bigint").alias("files_ok"),
        F.lit(int(files["failed"] or 0)).cast("bigint").alias("files_failed"),
        "*",
    )


def convert_and_load_archive(spark: SparkSession, root: str) -> DataFrame:
    """File counts and word-count summary of the freshly loaded articles table."""
    return convert_and_load(spark, read_deliveries(spark, root), run_folder(spark, "convert"))


def convert_raw_files(spark: SparkSession, folder: str) -> DataFrame:
    """The articles table rebuilt from a folder of raw ``<feed>/<YYYY>/<MM>.json`` files.

    Every file gets a status, the counts of good and failed files are logged
    with the table's summary, and bad files give no rows.
    """
    summary = convert_and_load(spark, read_payload_files(spark, folder), run_folder(spark, "convert-files"))
    _LOG.info("converted files of %s: %s", folder, summary.first().asDict())
    return spark.table(ARTICLES_TABLE)


def adopt_monthly_files(spark: SparkSession, folder: str) -> DataFrame:
    """The articles table replaced by the monthly ``YYYY-MM.parquet`` files of an older process."""
    articles = read_month_files(spark, month_files(spark, folder))
    count = sinks.rebuild_table(spark, articles, ARTICLES_TABLE, f"{run_folder(spark, 'adopt')}/table")
    _LOG.info("adopted %d articles from %s", count, folder)
    return spark.table(ARTICLES_TABLE)


CONVERT_AND_LOAD_ARCHIVE_SQL = f"""
WITH st AS ({_validated_sql(f'({_LATEST_SQL})')}),
docs AS (SELECT unnest(json_extract(j, '$.response.docs[*]')) AS doc FROM st WHERE status = 'ok'),
wc AS (SELECT CASE WHEN json_type(doc, '$.word_count') IN ('UBIGINT', 'BIGINT')
                   THEN (doc->>'$.word_count')::BIGINT END AS word_count FROM docs)
SELECT (SELECT count_if(status = 'ok') FROM st)::BIGINT AS files_ok,
       (SELECT count_if(status <> 'ok') FROM st)::BIGINT AS files_failed,
       count(*)::BIGINT AS total_articles, avg(word_count) AS avg_words, median(word_count)::DOUBLE AS median_words,
       max(word_count) AS max_words, round_even(avg(word_count), 0)::BIGINT AS avg_words_rounded,
       round_even(median(word_count)::DOUBLE, 0)::BIGINT AS median_words_rounded
FROM wc
"""

# Time after which deliveries count as new in the incremental run below.
DEFAULT_SINCE = datetime.datetime(2024, 6, 30)


INCREMENTAL_RECONVERT_SQL = f"""
WITH affected AS (
  SELECT DISTINCT TRY_CAST(regexp_extract(file_path, '(\\d{{4}})/(\\d{{2}})\\.json$', 1) AS INTEGER) AS year,
                  TRY_CAST(regexp_extract(file_path, '(\\d{{4}})/(\\d{{2}})\\.json$', 2) AS INTEGER) AS month
  FROM deliveries WHERE received_at > TIMESTAMP '{DEFAULT_SINCE.isoformat(sep=" ")}'),
st AS ({CONVERSION_STATUS_SQL})
SELECT a.year, a.month, count(st.file_path)::BIGINT AS n_files, coalesce(sum(st.n_rows), 0)::BIGINT AS n_rows
FROM affected a LEFT JOIN st ON st.year = a.year AND st.month = a.month AND st.status = 'ok'
GROUP BY a.year, a.month
"""


def reconvert_since(spark: SparkSession, deliveries: DataFrame, monthly: str, since: datetime.datetime) -> DataFrame:
    """Rebuild only the months that received a delivery after ``since``.

    Each affected month is rebuilt from all its files (latest delivery per
    path), and only its partition is overwritten; a month with no ok file is
    neither written nor deleted. Returns files and rows per affected month.
    """
    months = deliveries.filter(F.col("received_at") > wall_clock(since)).select(
        archive_year("file_path").alias("year"), archive_month("file_path").alias("month")
    ).distinct()
    # The affected months are a short list bounded by the calendar.
    months = broadcast_if_small(months)
    in_months = deliveries.withColumn("year", archive_year("file_path")).withColumn(
        "month", archive_month("file_path")
    ).join(months, ["year", "month"], "left_semi").drop("year", "month")
    statuses = P.conversion_status(in_months)
    flat = P.flatten_articles(in_months)
    sinks.write_monthly(flat, monthly)
    ok = statuses.filter(F.col("status") == P.OK).groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("n_files"), F.sum("n_rows").alias("n_rows")
    )
    return months.join(ok, ["year", "month"], "left").select(
        "year",
        "month",
        F.coalesce("n_files", F.lit(0)).cast("bigint").alias("n_files"),
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
    )


def incremental_reconvert(spark: SparkSession, root: str, since: datetime.datetime = DEFAULT_SINCE) -> DataFrame:
    """Convert what had arrived by ``since``, then reconvert only the months
    touched by later deliveries."""
    deliveries = read_deliveries(spark, root)
    monthly = f"{run_folder(spark, 'reconvert')}/monthly"
    sinks.write_monthly(P.flatten_articles(deliveries.filter(F.col("received_at") <= wall_clock(since))), monthly)
    return reconvert_since(spark, deliveries, monthly, since)


def redelivery_changes(spark: SparkSession, root: str) -> DataFrame:
    """Per re-delivered path: article ids added, removed, changed and unchanged."""
    return P.redelivery_changes(read_deliveries(spark, root))


# Each id's rows on each side are compared as a sorted list of their JSON
# texts, so equal lists mean the same multiset of flat rows.
REDELIVERY_CHANGES_SQL = f"""
WITH st AS (SELECT delivery_id, file_path, received_at, j
            FROM ({_validated_sql('(SELECT DISTINCT * FROM deliveries)')}) WHERE status = 'ok'),
ranked AS (SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY received_at DESC, delivery_id DESC) AS rk
           FROM st),
pairs AS (SELECT file_path, max(delivery_id) FILTER (WHERE rk = 1) AS latest_delivery_id,
                 max(delivery_id) FILTER (WHERE rk = 2) AS previous_delivery_id
          FROM ranked WHERE rk <= 2 GROUP BY file_path HAVING count(*) = 2),
docs AS (SELECT file_path, rk, unnest(json_extract(j, '$.response.docs[*]')) AS doc
         FROM ranked WHERE rk <= 2 AND file_path IN (SELECT file_path FROM pairs)),
flat AS (SELECT file_path, rk, {", ".join(f"{expr} AS {name}" for name, expr in _DOC_COLUMNS.items())} FROM docs),
per_id AS (SELECT file_path, rk, id,
                  list(to_json(struct_pack({", ".join(f"{name} := {name}" for name in _DOC_COLUMNS)}))::VARCHAR
                       ORDER BY 1) AS rows_
           FROM flat GROUP BY file_path, rk, id),
compared AS (SELECT coalesce(l.file_path, p.file_path) AS file_path, l.rows_ AS new_rows, p.rows_ AS old_rows
             FROM (SELECT * FROM per_id WHERE rk = 1) l
             FULL JOIN (SELECT * FROM per_id WHERE rk = 2) p
               ON l.file_path = p.file_path AND l.id IS NOT DISTINCT FROM p.id),
counts AS (SELECT file_path, count_if(old_rows IS NULL) AS ids_added, count_if(new_rows IS NULL) AS ids_removed,
                  count_if(new_rows IS NOT NULL AND old_rows IS NOT NULL AND new_rows <> old_rows) AS ids_changed,
                  count_if(new_rows = old_rows) AS ids_same
           FROM compared GROUP BY file_path)
SELECT p.file_path, p.previous_delivery_id, p.latest_delivery_id,
       coalesce(c.ids_added, 0)::BIGINT AS ids_added, coalesce(c.ids_removed, 0)::BIGINT AS ids_removed,
       coalesce(c.ids_changed, 0)::BIGINT AS ids_changed, coalesce(c.ids_same, 0)::BIGINT AS ids_same
FROM pairs p LEFT JOIN counts c USING (file_path)
"""


def article_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each article across re-deliveries, with the time it was valid.

    The documents are stored first, so that each payload is parsed once.
    """
    files = P.classify_payloads(P.distinct_deliveries(read_deliveries(spark, root)))
    folder = f"{run_folder(spark, 'history')}/files"
    files.select("file_path", "delivery_id", "received_at", "status", "docs").write.parquet(folder)
    return history.article_history(spark.read.parquet(folder))


ARTICLE_HISTORY_SQL = f"""
WITH ok AS (
  SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY received_at, delivery_id) AS n,
         lead(received_at) OVER (PARTITION BY file_path ORDER BY received_at, delivery_id) AS next_at
  FROM ({_validated_sql('(SELECT DISTINCT * FROM deliveries)')}) WHERE status = 'ok'),
docs AS (
  SELECT file_path, delivery_id, received_at, n, next_at, unnest(d) AS doc, generate_subscripts(d, 1) AS position
  FROM (SELECT *, json_extract(j, '$.response.docs[*]') AS d FROM ok)),
flat AS (
  SELECT file_path, delivery_id, received_at, n, next_at, position, {", ".join(f"{e} AS {c}" for c, e in _DOC_COLUMNS.items())}
  FROM docs),
held AS (
  SELECT *, md5(to_json(struct_pack({", ".join(f"{c} := {c}" for c in history.VERSION_COLUMNS)}))::VARCHAR) AS content
  FROM flat WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY file_path, id, n ORDER BY position DESC) = 1),
runs AS (
  SELECT *, n - row_number() OVER (PARTITION BY file_path, id, content ORDER BY n) AS run FROM held),
versions AS (
  SELECT file_path, id, content, run, min(n) AS first_n, max(n) AS last_n FROM runs GROUP BY ALL)
SELECT v.file_path, v.id, row_number() OVER (PARTITION BY v.file_path, v.id ORDER BY first_n) AS version,
       f.delivery_id, f.received_at AS valid_from, l.next_at AS valid_to, {", ".join(f"f.{c}" for c in history.VERSION_COLUMNS)}
FROM versions v
JOIN held f ON f.file_path = v.file_path AND f.id = v.id AND f.n = v.first_n
JOIN held l ON l.file_path = v.file_path AND l.id = v.id AND l.n = v.last_n
"""
