"""Ingest jobs: ledger state, pending months, landing and recording outcomes.

An ingest run takes the payloads delivered so far and the append-only
ledger. For every pending feed-month with a delivery it validates the latest
payload, lands it if valid (replacing an earlier landed payload of the same
path) and only then appends the outcome to the ledger, so a stop between the
two steps repeats at most an overwrite. The month containing ``as_of`` is
landed but not recorded, so it stays pending until it has ended.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gazette.functions.paths import archive_month, archive_year
from gazette.operators import ledger as L
from gazette.operators import payloads as P
from gazette.operators import sinks
from gazette.schemas import LEDGER
from gazette.session import run_folder
from gazette.sources import read_deliveries, read_ledger, read_manifest_versions

# Parameters of the registered runs: the archive years and the day the run
# takes as today.
START_YEAR = 2022
END_YEAR = 2024
DEFAULT_AS_OF = datetime.date(2024, 12, 15)

LEDGER_COLUMNS = [f.name for f in LEDGER.fields]


def ledger_state(spark: SparkSession, root: str) -> DataFrame:
    """State of every recorded feed-month: the last write wins."""
    return L.ledger_state(read_ledger(spark, root)).drop("last_attempt")


LEDGER_STATE_SQL = """
SELECT feed, month_key, arg_max(status, attempt) AS status, count(DISTINCT attempt)::BIGINT AS attempts,
       arg_max(recorded_at, attempt) AS last_recorded_at, arg_max(delivery_id, attempt) AS delivery_id
FROM (SELECT DISTINCT * FROM ingest_ledger) GROUP BY feed, month_key
"""


def ledger_totals(spark: SparkSession, root: str) -> DataFrame:
    """Successful and failed attempts and months per feed."""
    return L.ledger_totals(read_ledger(spark, root))


LEDGER_TOTALS_SQL = """
SELECT feed, count_if(status = 'success')::BIGINT AS success_attempts,
       count_if(status = 'failed')::BIGINT AS failed_attempts, count(DISTINCT month_key)::BIGINT AS months
FROM (SELECT DISTINCT feed, month_key, attempt, status FROM ingest_ledger) GROUP BY feed
"""


def pending_months(
    spark: SparkSession, root: str, as_of: datetime.date = DEFAULT_AS_OF, retry_failed: bool = True
) -> DataFrame:
    """Feed-months still to ingest; failed months are retried unless told not to."""
    return L.pending_months(
        read_deliveries(spark, root), read_ledger(spark, root), as_of, START_YEAR, END_YEAR, retry_failed
    )


def pending_months_no_retry(spark: SparkSession, root: str, as_of: datetime.date = DEFAULT_AS_OF) -> DataFrame:
    """Feed-months the ledger never recorded (failed months are not retried)."""
    return pending_months(spark, root, as_of, retry_failed=False)


def _pending_sql(as_of: datetime.date, retry: bool) -> str:
    done = (
        "SELECT feed, month_key FROM (SELECT DISTINCT * FROM ingest_ledger) GROUP BY feed, month_key "
        "HAVING arg_max(status, attempt) <> 'failed'"
        if retry
        else "SELECT DISTINCT feed, month_key FROM ingest_ledger"
    )
    return f"""
WITH cal AS (
  SELECT strftime(m, '%Y-%m') AS month_key FROM range(DATE '{START_YEAR}-01-01', DATE '{END_YEAR + 1}-01-01', INTERVAL 1 MONTH) t(m)
  WHERE m <= DATE '{as_of.isoformat()}'),
feeds AS (SELECT feed FROM deliveries UNION SELECT feed FROM ingest_ledger),
arrived AS (
  SELECT DISTINCT feed, regexp_extract(file_path, '(\\d{{4}})/(\\d{{2}})\\.json$', 1) || '-' ||
         regexp_extract(file_path, '(\\d{{4}})/(\\d{{2}})\\.json$', 2) AS month_key
  FROM deliveries WHERE received_at < DATE '{as_of.isoformat()}' + INTERVAL 1 DAY)
SELECT f.feed, c.month_key, (a.feed IS NOT NULL) AS has_delivery
FROM feeds f CROSS JOIN cal c
LEFT JOIN arrived a ON a.feed = f.feed AND a.month_key = c.month_key
LEFT JOIN ({done}) d ON d.feed = f.feed AND d.month_key = c.month_key
WHERE d.feed IS NULL
"""


PENDING_MONTHS_SQL = _pending_sql(DEFAULT_AS_OF, True)
PENDING_MONTHS_NO_RETRY_SQL = _pending_sql(DEFAULT_AS_OF, False)


def import_legacy_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Ledger-shaped rows of the current legacy manifest."""
    return L.import_manifest(read_manifest_versions(spark, root))


IMPORT_LEGACY_MANIFEST_SQL = """
WITH cur AS (SELECT * FROM manifest_versions ORDER BY written_at DESC, version_id DESC LIMIT 1)
SELECT unnest(map_keys(m)) AS month_key, unnest(map_values(m)) AS status, version_id
FROM (SELECT version_id, json_extract(body, '$.completed')::MAP(VARCHAR, VARCHAR) AS m FROM cur)
"""


def plan_attempts(
    deliveries: DataFrame,
    ledger: DataFrame,
    as_of: datetime.date,
    start_year: int = START_YEAR,
    end_year: int = END_YEAR,
    retry_failed: bool = True,
) -> DataFrame:
    """The outcome of trying each pending feed-month, payload included.

    ``ledger_status`` is ``success`` for an ok payload, ``failed`` otherwise,
    and NULL for the month containing ``as_of``.
    """
    tried = P.with_archive_month(
        P.classify_payloads(L.next_attempts(deliveries, ledger, as_of, start_year, end_year, retry_failed))
    )
    current = f"{as_of.year:04d}-{as_of.month:02d}"
    ledger_status = (
        F.when(F.col("month_key") == current, F.lit(None).cast("string"))
        .when(F.col("status") == P.OK, F.lit(L.SUCCESS))
        .otherwise(F.lit(L.FAILED))
    )
    return tried.withColumn("ledger_status", ledger_status)


OUTCOME_COLUMNS = ["feed", "month_key", "delivery_id", "status", "n_docs", "attempt", "ledger_status"]


def ingest(
    spark: SparkSession,
    deliveries: DataFrame,
    ledger_folder: str,
    landing: str,
    run: str,
    as_of: datetime.date,
    start_year: int = START_YEAR,
    end_year: int = END_YEAR,
    retry_failed: bool = True,
) -> DataFrame:
    """One ingest run against the ledger folder and landing area.

    The outcomes are written to ``run/outcomes`` before anything else, so
    the later steps do not re-derive the pending set from a ledger they are
    changing. Then the ok payloads are landed, and only then the recorded
    outcomes are appended to the ledger. Returns the outcomes.
    """
    ledger = spark.read.schema(LEDGER).parquet(ledger_folder)
    attempts = plan_attempts(deliveries, ledger, as_of, start_year, end_year, retry_failed)
    # Only payloads that will be landed are kept with the outcomes.
    landable = F.when(F.col("status") == P.OK, F.col("payload")).alias("payload")
    attempts.select(*OUTCOME_COLUMNS, "file_path", "received_at", landable).write.mode("errorifexists").parquet(
        f"{run}/outcomes"
    )
    outcomes = spark.read.parquet(f"{run}/outcomes")
    landed = outcomes.filter(F.col("status") == P.OK).withColumn("year", archive_year("file_path")).withColumn(
        "month", archive_month("file_path")
    )
    sinks.land(landed, landing)
    recorded = outcomes.filter(F.col("ledger_status").isNotNull()).select(
        "feed",
        "month_key",
        "attempt",
        F.col("ledger_status").alias("status"),
        "delivery_id",
        F.current_timestamp().cast("timestamp").alias("recorded_at"),
    )
    sinks.append_rows(recorded, ledger_folder, LEDGER_COLUMNS)
    return outcomes.select(*OUTCOME_COLUMNS)


def _start_ledger(spark: SparkSession, root: str, folder: str) -> str:
    """A working copy of the archive's ledger that a run may append to."""
    ledger_folder = f"{folder}/ledger"
    read_ledger(spark, root).write.mode("errorifexists").parquet(ledger_folder)
    return ledger_folder


def ingest_archive_months(
    spark: SparkSession, root: str, as_of: datetime.date = DEFAULT_AS_OF, retry_failed: bool = True
) -> DataFrame:
    """One ingest run over the delivered payloads; its outcome per feed-month."""
    folder = run_folder(spark, "ingest")
    ledger_folder = _start_ledger(spark, root, folder)
    return ingest(
        spark,
        read_deliveries(spark, root),
        ledger_folder,
        f"{folder}/landing",
        f"{folder}/run-1",
        as_of,
        retry_failed=retry_failed,
    )


def ledger_after_ingest(spark: SparkSession, root: str, as_of: datetime.date = DEFAULT_AS_OF) -> DataFrame:
    """Ledger state after one ingest run has appended its outcomes."""
    folder = run_folder(spark, "ingest")
    ledger_folder = _start_ledger(spark, root, folder)
    ingest(spark, read_deliveries(spark, root), ledger_folder, f"{folder}/landing", f"{folder}/run-1", as_of)
    state = L.ledger_state(spark.read.schema(LEDGER).parquet(ledger_folder))
    return state.select("feed", "month_key", "status", "attempts")


def _land_sql() -> str:
    from gazette.plans.conversion import _validated_sql

    return f"""
SELECT file_path, feed, year, month, delivery_id, n_docs, strlen(payload)::BIGINT AS payload_bytes FROM (
  SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY received_at DESC, delivery_id DESC) AS r
  FROM ({_validated_sql('(SELECT DISTINCT * FROM deliveries)')}) WHERE status = 'ok')
WHERE r = 1
"""


def _ingest_sql(as_of: datetime.date) -> str:
    from gazette.plans.conversion import _validated_sql

    current = f"{as_of.year:04d}-{as_of.month:02d}"
    tried = f"""
SELECT * FROM (
  SELECT d.*, regexp_extract(d.file_path, '(\\d{{4}})/(\\d{{2}})\\.json$', 1) || '-' ||
         regexp_extract(d.file_path, '(\\d{{4}})/(\\d{{2}})\\.json$', 2) AS month_key
  FROM (SELECT DISTINCT * FROM deliveries) d
  WHERE d.received_at < DATE '{as_of.isoformat()}' + INTERVAL 1 DAY)
QUALIFY row_number() OVER (PARTITION BY feed, month_key ORDER BY received_at DESC, delivery_id DESC) = 1
"""
    return f"""
WITH pending AS ({_pending_sql(as_of, True)}),
tried AS (SELECT t.* FROM ({tried}) t JOIN pending p ON p.feed = t.feed AND p.month_key = t.month_key WHERE p.has_delivery),
st AS (SELECT v.*, t.month_key FROM ({_validated_sql('tried')}) v JOIN tried t USING (delivery_id)),
last AS (SELECT feed, month_key, max(attempt) AS a FROM ingest_ledger GROUP BY feed, month_key)
SELECT st.feed, st.month_key, st.delivery_id, st.status, st.n_docs, (coalesce(last.a, 0) + 1)::BIGINT AS attempt,
       CASE WHEN st.month_key = '{current}' THEN NULL WHEN st.status = 'ok' THEN 'success' ELSE 'failed' END AS ledger_status
FROM st LEFT JOIN last ON last.feed = st.feed AND last.month_key = st.month_key
"""


def _ledger_after_sql(as_of: datetime.date) -> str:
    return f"""
WITH added AS (SELECT feed, month_key, attempt, ledger_status AS status FROM ({_ingest_sql(as_of)}) WHERE ledger_status IS NOT NULL),
led AS (SELECT DISTINCT feed, month_key, attempt, status FROM ingest_ledger UNION ALL SELECT * FROM added)
SELECT feed, month_key, arg_max(status, attempt) AS status, count(DISTINCT attempt)::BIGINT AS attempts
FROM led GROUP BY feed, month_key
"""


def land_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Land the latest valid payload of every path; report what was landed."""
    deliveries = read_deliveries(spark, root)
    landing = f"{run_folder(spark, 'landing')}/landing"
    sinks.land(P.latest_valid(deliveries), landing)
    counts = P.classify_payloads(P.with_archive_month(sinks.read_landed(spark, landing)))
    return counts.select(
        "file_path",
        "feed",
        "year",
        "month",
        "delivery_id",
        "n_docs",
        F.octet_length("payload").cast("bigint").alias("payload_bytes"),
    )


def full_archive_refresh(spark: SparkSession, root: str, as_of: datetime.date = DEFAULT_AS_OF) -> DataFrame:
    """Ingest, convert, load and curate in sequence; the curated table.

    The landing area starts with the latest valid payload of every path that
    arrived by ``as_of``, so months ingested by earlier runs are in it. The run
    adds the pending months, converts all landed payloads to monthly Parquet
    and the articles table, and curates that table into a new location.
    """
    from gazette.plans.cleaning import curate
    from gazette.plans.conversion import ARTICLES_TABLE, convert_and_load

    folder = run_folder(spark, "refresh")
    ledger_folder = _start_ledger(spark, root, folder)
    landing = f"{folder}/landing"
    deliveries = read_deliveries(spark, root)
    arrived = deliveries.filter(F.col("received_at") < F.lit(as_of + datetime.timedelta(days=1)).cast("timestamp"))
    sinks.land(P.latest_valid(arrived), landing)
    ingest(spark, deliveries, ledger_folder, landing, f"{folder}/run-1", as_of)
    convert_and_load(spark, sinks.read_landed(spark, landing), f"{folder}/convert").collect()
    return curate(spark.table(ARTICLES_TABLE), f"{folder}/curate")


LAND_PAYLOADS_SQL = _land_sql()
INGEST_ARCHIVE_MONTHS_SQL = _ingest_sql(DEFAULT_AS_OF)
LEDGER_AFTER_INGEST_SQL = _ledger_after_sql(DEFAULT_AS_OF)


def ledger_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per feed-month: deliveries, latest status, ledger state and a finding."""
    deliveries = read_deliveries(spark, root)
    return L.reconcile(
        P.validate_payloads(deliveries).join(
            deliveries.select("delivery_id", "feed", "received_at").dropDuplicates(["delivery_id"]), "delivery_id"
        ),
        read_ledger(spark, root),
    )


def late_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Per feed-month: when its first ok payload arrived relative to the month's end."""
    deliveries = read_deliveries(spark, root)
    status = P.validate_payloads(deliveries).join(
        deliveries.select("delivery_id", "feed", "received_at").dropDuplicates(["delivery_id"]), "delivery_id"
    )
    return L.delivery_lateness(status)


LATE_DELIVERIES_SQL_TEMPLATE = """
WITH st AS (SELECT DISTINCT delivery_id, feed, file_path, received_at, year, month, status FROM ({validated})),
k AS (SELECT feed, year || '-' || lpad(month::VARCHAR, 2, '0') AS month_key,
             (make_date(year, month, 1) + INTERVAL 1 MONTH)::TIMESTAMP AS month_end, received_at, status = 'ok' AS ok
      FROM st),
m AS (SELECT feed, month_key, month_end, min(received_at) AS first_received_at,
             min(received_at) FILTER (WHERE ok) AS first_ok_at FROM k GROUP BY ALL)
SELECT m.feed, m.month_key, m.month_end, m.first_received_at, m.first_ok_at,
       (epoch_us(m.first_ok_at) - epoch_us(m.month_end)) / 86400000000.0 AS days_late,
       (SELECT count(*) FROM k WHERE k.feed = m.feed AND k.month_key = m.month_key
          AND (m.first_ok_at IS NULL OR k.received_at < m.first_ok_at))::BIGINT AS deliveries_before_ok
FROM m
"""


def _late_sql() -> str:
    from gazette.plans.conversion import _validated_sql

    return LATE_DELIVERIES_SQL_TEMPLATE.replace("{validated}", _validated_sql("deliveries"))


LATE_DELIVERIES_SQL = _late_sql()


LEDGER_RECONCILIATION_SQL_TEMPLATE = """
WITH st AS (SELECT DISTINCT delivery_id, feed, file_path, received_at, year, month, status FROM ({validated})),
k AS (SELECT feed, year || '-' || lpad(month::VARCHAR, 2, '0') AS month_key, delivery_id, received_at, status FROM st),
d AS (SELECT feed, month_key, count(*) AS n_deliveries, bool_or(status = 'ok') AS any_ok,
             max_by(status, (received_at, delivery_id)) AS latest_status
      FROM k GROUP BY feed, month_key),
s AS ({ledger_state})
SELECT coalesce(d.feed, s.feed) AS feed, coalesce(d.month_key, s.month_key) AS month_key,
       coalesce(d.n_deliveries, 0)::BIGINT AS n_deliveries, d.latest_status, s.status AS ledger_status,
       s.attempts::BIGINT AS attempts,
       CASE WHEN s.status IS NULL THEN '{unrecorded}'
            WHEN s.delivery_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM k WHERE k.delivery_id = s.delivery_id)
              THEN '{no_delivery}'
            WHEN s.status = '{success}' AND d.latest_status <> 'ok' THEN '{now_bad}'
            WHEN s.status = '{failed}' AND coalesce(d.any_ok, false) THEN '{retry}'
            ELSE '{consistent}' END AS finding
FROM d FULL JOIN s ON d.feed = s.feed AND d.month_key = s.month_key
"""


def _reconciliation_sql() -> str:
    from gazette.plans.conversion import _validated_sql

    values = {
        "validated": _validated_sql("deliveries"),
        "ledger_state": LEDGER_STATE_SQL,
        "unrecorded": L.UNRECORDED,
        "no_delivery": L.RECORDED_NO_DELIVERY,
        "success": L.SUCCESS,
        "now_bad": L.SUCCESS_NOW_BAD,
        "failed": L.FAILED,
        "retry": L.RETRY_READY,
        "consistent": L.CONSISTENT,
    }
    sql = LEDGER_RECONCILIATION_SQL_TEMPLATE
    for key, value in values.items():
        sql = sql.replace("{" + key + "}", value)
    return sql


LEDGER_RECONCILIATION_SQL = _reconciliation_sql()


def backlog_history(spark: SparkSession, root: str) -> DataFrame:
    """How complete each feed's archive was at every past month end, by the ledger of that day."""
    return L.backlog_history(read_deliveries(spark, root), read_ledger(spark, root))


BACKLOG_HISTORY_SQL = """
WITH feeds AS (SELECT feed FROM deliveries UNION SELECT feed FROM ingest_ledger),
months AS (SELECT unnest(generate_series(DATE '2022-01-01', DATE '2024-12-01', INTERVAL 1 MONTH))::DATE AS month),
dates AS (SELECT last_day(unnest(generate_series(DATE '2022-01-01', (SELECT max(recorded_at) FROM ingest_ledger),
                                                 INTERVAL 1 MONTH))::DATE) AS as_of),
grid AS (SELECT feed, as_of, strftime(month, '%Y-%m') AS month_key
         FROM feeds, dates, months WHERE last_day(month) <= as_of),
states AS (SELECT g.feed, g.as_of, g.month_key, arg_max(l.status, l.attempt) AS status
           FROM grid g LEFT JOIN ingest_ledger l ON l.feed = g.feed AND l.month_key = g.month_key
                AND l.recorded_at < g.as_of + INTERVAL 1 DAY
           GROUP BY ALL)
SELECT feed, as_of, count(*) FILTER (status = 'success') AS n_success, count(*) FILTER (status = 'failed') AS n_failed,
       count(*) FILTER (status IS NULL) AS n_missing
FROM states GROUP BY ALL
"""
