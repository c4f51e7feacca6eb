"""The ingest ledger: month calendar, state per feed-month, pending months.

The ledger is append-only, one row per attempt ``(feed, month_key, attempt,
status, delivery_id, recorded_at)``; the state of a feed-month is its row with
the highest attempt (the last write wins). Logged copies of a row count once.
"""

from __future__ import annotations

import calendar
import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gazette.functions.dates import wall_clock
from gazette.functions.paths import archive_month, archive_year, month_key
from gazette.operators.common import broadcast_if_small

SUCCESS = "success"
FAILED = "failed"


def calendar_months(as_of: datetime.date, start_year: int = 2022, end_year: int = 2024) -> list[str]:
    """``YYYY-MM`` keys of every month of the inclusive year range whose first
    day is on or before ``as_of``; empty when the range is reversed."""
    keys = []
    for year in range(start_year, end_year + 1):
        for month in range(1, 13):
            if datetime.date(year, month, 1) <= as_of:
                keys.append(f"{year:04d}-{month:02d}")
    return keys


def ledger_state(ledger: DataFrame) -> DataFrame:
    """Per feed and month: status, recorded time and delivery of the highest
    attempt, and the number of distinct attempts."""
    rows = ledger.dropDuplicates(["feed", "month_key", "attempt"])
    state = rows.groupBy("feed", "month_key").agg(
        F.max(F.struct("attempt", "status", "recorded_at", "delivery_id")).alias("last"),
        F.count(F.lit(1)).alias("attempts"),
    )
    return state.select(
        "feed",
        "month_key",
        F.col("last.status").alias("status"),
        F.col("attempts").cast("bigint").alias("attempts"),
        F.col("last.recorded_at").alias("last_recorded_at"),
        F.col("last.delivery_id").alias("delivery_id"),
        F.col("last.attempt").alias("last_attempt"),
    )


def ledger_totals(ledger: DataFrame) -> DataFrame:
    """Per feed: successful and failed attempts, and distinct months."""
    rows = ledger.dropDuplicates(["feed", "month_key", "attempt"])
    return rows.groupBy("feed").agg(
        F.count_if(F.col("status") == SUCCESS).cast("bigint").alias("success_attempts"),
        F.count_if(F.col("status") == FAILED).cast("bigint").alias("failed_attempts"),
        F.count_distinct("month_key").cast("bigint").alias("months"),
    )


def backlog_history(deliveries: DataFrame, ledger: DataFrame, start_year: int = 2022, end_year: int = 2024) -> DataFrame:
    """Months of each feed by state at every past month end, as the ledger stood then.

    A month counts from the day it ended. Its state at a date is that of its
    highest attempt recorded by the end of that date; months without one are
    missing. The dates run to the month of the last ledger row.

    Every change of a month's state becomes one row with the difference it
    makes, and the states at all dates are running sums of these.
    """
    feeds = deliveries.select("feed").union(ledger.select("feed")).distinct()
    latest = ledger.agg(F.to_date(F.max("recorded_at"))).first()[0]
    ends = [
        datetime.date.fromisoformat(f"{key}-{calendar.monthrange(*map(int, key.split('-')))[1]}")
        for key in calendar_months(latest, start_year, latest.year)
    ] if latest else []
    covered = F.explode(F.array(*map(F.lit, ends)).cast("array<date>")).alias("as_of")
    month_end = F.last_day(F.to_date(F.concat("month_key", F.lit("-01"))))
    keys = calendar_months(datetime.date(end_year, 12, 31), start_year, end_year)
    known = (
        ledger.where(F.col("month_key").isin(keys))
        .groupBy("feed", "month_key", F.greatest(F.last_day("recorded_at"), month_end).alias("as_of"))
        .agg(F.max(F.struct("attempt", "status")).alias("last"))
    )
    by_time = Window.partitionBy("feed", "month_key").orderBy("as_of")
    states = known.withColumn("status", F.max("last").over(by_time)["status"]).withColumn("before", F.lag("status").over(by_time))

    def change(status: str):
        return ((F.col("status") == status).cast("int") - F.coalesce(F.col("before") == status, F.lit(False)).cast("int")).alias(status)

    changes = states.select("feed", "as_of", change(SUCCESS), change(FAILED))
    dates = feeds.select("feed", covered, F.lit(0).alias(SUCCESS), F.lit(0).alias(FAILED))
    so_far = Window.partitionBy("feed").orderBy("as_of")
    sums = changes.unionByName(dates).groupBy("feed", "as_of").agg(F.sum(SUCCESS).alias(SUCCESS), F.sum(FAILED).alias(FAILED))
    sums = sums.select("feed", "as_of", *(F.sum(s).over(so_far).alias(f"n_{s}") for s in (SUCCESS, FAILED)))
    n_months = F.least((F.year("as_of") - start_year) * 12 + F.month("as_of"), F.lit(len(keys)))
    missing = (n_months - F.col(f"n_{SUCCESS}") - F.col(f"n_{FAILED}")).cast("bigint").alias("n_missing")
    # Months recorded before they ended count from dates after the last one, which are left out.
    return sums.where(F.col("as_of") <= F.lit(ends[-1] if ends else None)).select("*", missing)


def end_of_day(as_of: datetime.date) -> datetime.datetime:
    """First instant after ``as_of``: deliveries before it count as received by then."""
    return datetime.datetime.combine(as_of + datetime.timedelta(days=1), datetime.time())


def delivered_months(deliveries: DataFrame, as_of: datetime.date) -> DataFrame:
    """Distinct (feed, month_key) with a delivery received by the end of ``as_of``."""
    dated = deliveries.filter(F.col("received_at") < wall_clock(end_of_day(as_of)))
    return dated.select(
        "feed", month_key(archive_year("file_path"), archive_month("file_path")).alias("month_key")
    ).distinct()


def pending_months(
    deliveries: DataFrame,
    ledger: DataFrame,
    as_of: datetime.date,
    start_year: int = 2022,
    end_year: int = 2024,
    retry_failed: bool = True,
) -> DataFrame:
    """Feed-months of the calendar that still need ingesting.

    Feeds are those named by deliveries or the ledger. A feed-month is
    pending when the ledger never recorded it or, with ``retry_failed``, when
    its highest attempt failed. ``has_delivery`` tells whether a payload for
    it was received by the end of ``as_of``. The calendar is a short list
    fixed by the parameters, so each feed row is expanded with a generator.
    """
    keys = calendar_months(as_of, start_year, end_year)
    feeds = deliveries.select("feed").union(ledger.select("feed")).distinct()
    if not keys:
        return feeds.select("feed", F.lit(None).cast("string").alias("month_key"), F.lit(False).alias("has_delivery")).limit(0)
    grid = feeds.select("feed", F.explode(F.array(*[F.lit(k) for k in keys])).alias("month_key"))
    if retry_failed:
        done = ledger_state(ledger).filter(F.col("status") != FAILED).select("feed", "month_key")
    else:
        done = ledger.select("feed", "month_key").distinct()
    todo = grid.join(done, ["feed", "month_key"], "left_anti")
    arrived = delivered_months(deliveries, as_of).withColumn("has_delivery", F.lit(True))
    return todo.join(arrived, ["feed", "month_key"], "left").select(
        "feed", "month_key", F.coalesce("has_delivery", F.lit(False)).alias("has_delivery")
    )


def import_manifest(versions: DataFrame) -> DataFrame:
    """Ledger-shaped rows of the current legacy manifest.

    The current version has the greatest ``written_at``, then the greatest
    ``version_id``; one row per key of its ``completed`` object. Its counters
    are not used.
    """
    current = versions.agg(F.max(F.struct("written_at", "version_id", "body")).alias("v")).select("v.*")
    parsed = current.select("version_id", F.from_json("body", "completed MAP<STRING, STRING>").alias("m"))
    return parsed.select(F.explode("m.completed").alias("month_key", "status"), "version_id")


def next_attempts(
    deliveries: DataFrame,
    ledger: DataFrame,
    as_of: datetime.date,
    start_year: int = 2022,
    end_year: int = 2024,
    retry_failed: bool = True,
) -> DataFrame:
    """The delivery to try for each pending feed-month, with its attempt number.

    The payload tried is the latest delivery of that feed-month received by
    the end of ``as_of``. Returns feed, month_key, attempt and the delivery
    columns (payload included) for the caller to validate.
    """
    pending = pending_months(deliveries, ledger, as_of, start_year, end_year, retry_failed).filter("has_delivery")
    received = deliveries.filter(F.col("received_at") < wall_clock(end_of_day(as_of))).withColumn(
        "month_key", month_key(archive_year("file_path"), archive_month("file_path"))
    )
    meta = received.select("feed", "month_key", "received_at", "delivery_id", "_source_file", "_source_row")
    order = F.struct("received_at", "delivery_id", "_source_file", "_source_row")
    chosen = (
        meta.join(pending.select("feed", "month_key"), ["feed", "month_key"], "left_semi")
        .groupBy("feed", "month_key")
        .agg(F.max(order).alias("w"))
        .select("feed", "month_key", "w._source_file", "w._source_row")
    )
    # One payload per pending feed-month: bounded by the calendar times feeds.
    tried = received.join(broadcast_if_small(chosen), ["feed", "month_key", "_source_file", "_source_row"], "left_semi")
    last = ledger.groupBy("feed", "month_key").agg(F.max("attempt").alias("_last"))
    return tried.join(last, ["feed", "month_key"], "left").withColumn(
        "attempt", (F.coalesce(F.col("_last"), F.lit(0)) + 1).cast("bigint")
    ).drop("_last")


# Findings of the reconciliation, in the order they are checked.
UNRECORDED = "delivered_not_recorded"
RECORDED_NO_DELIVERY = "recorded_without_delivery"
SUCCESS_NOW_BAD = "success_but_latest_bad"
RETRY_READY = "failed_but_ok_available"
CONSISTENT = "consistent"


def reconcile(deliveries_status: DataFrame, ledger: DataFrame) -> DataFrame:
    """Audit the ledger against what was delivered, per feed and month.

    ``deliveries_status`` has feed, file_path, received_at, delivery_id and
    status (one row per distinct delivery). For every feed-month in either
    input: the number of deliveries, whether any is ok, the status of the
    latest one, the ledger state, and a finding: delivered but never
    recorded; recorded but its delivery is not in the landing log; recorded
    success while the latest delivery is bad; failed while an ok delivery
    exists; otherwise consistent.
    """
    keyed = deliveries_status.withColumn("month_key", month_key(archive_year("file_path"), archive_month("file_path")))
    delivered = keyed.groupBy("feed", "month_key").agg(
        F.count(F.lit(1)).alias("n_deliveries"),
        F.max(F.col("status") == "ok").alias("any_ok"),
        F.max(F.struct("received_at", "delivery_id", "status")).alias("_latest"),
    )
    state = ledger_state(ledger)
    known = keyed.select("delivery_id").distinct().withColumn("_known", F.lit(True))
    state = state.join(known, "delivery_id", "left")
    joined = delivered.join(state, ["feed", "month_key"], "full")
    latest_status = F.col("_latest.status")
    finding = (
        F.when(F.col("status").isNull(), F.lit(UNRECORDED))
        .when(F.col("delivery_id").isNotNull() & F.col("_known").isNull(), F.lit(RECORDED_NO_DELIVERY))
        .when((F.col("status") == SUCCESS) & (latest_status != "ok"), F.lit(SUCCESS_NOW_BAD))
        .when((F.col("status") == FAILED) & F.coalesce(F.col("any_ok"), F.lit(False)), F.lit(RETRY_READY))
        .otherwise(F.lit(CONSISTENT))
    )
    return joined.select(
        "feed",
        "month_key",
        F.coalesce("n_deliveries", F.lit(0)).cast("bigint").alias("n_deliveries"),
        latest_status.alias("latest_status"),
        F.col("status").alias("ledger_status"),
        F.col("attempts").cast("bigint").alias("attempts"),
        finding.alias("finding"),
    )


def delivery_lateness(deliveries_status: DataFrame) -> DataFrame:
    """How long after each archive month ended its first ok payload arrived.

    ``deliveries_status`` has feed, file_path, received_at and status (one
    row per distinct delivery). One row per feed-month with any delivery:
    the month's end (first instant of the next month), the first arrival,
    the first ok arrival (NULL if none yet), the days from month end to the
    first ok arrival, and the number of deliveries before it.
    """
    keyed = deliveries_status.select(
        "feed",
        month_key(archive_year("file_path"), archive_month("file_path")).alias("month_key"),
        F.add_months(F.make_date(archive_year("file_path"), archive_month("file_path"), F.lit(1)), 1).alias("_end"),
        F.col("received_at").cast("timestamp_ntz").alias("received_at"),
        (F.col("status") == "ok").alias("_ok"),
    )
    per_month = keyed.groupBy("feed", "month_key", "_end").agg(
        F.min("received_at").alias("first_received_at"),
        F.min(F.when(F.col("_ok"), F.col("received_at"))).alias("first_ok_at"),
    )
    before = keyed.join(per_month.select("feed", "month_key", "first_ok_at"), ["feed", "month_key"]).groupBy(
        "feed", "month_key"
    ).agg(
        F.count_if(F.col("first_ok_at").isNull() | (F.col("received_at") < F.col("first_ok_at"))).alias("_before")
    )
    return per_month.join(before, ["feed", "month_key"]).select(
        "feed",
        "month_key",
        F.col("_end").cast("timestamp_ntz").alias("month_end"),
        "first_received_at",
        "first_ok_at",
        # Wall-clock difference: delivery times are stored without a zone.
        (
            F.timestamp_diff("MICROSECOND", F.col("_end").cast("timestamp_ntz"), F.col("first_ok_at")).cast("double")
            / F.lit(86_400_000_000.0)
        ).alias("days_late"),
        F.col("_before").cast("bigint").alias("deliveries_before_ok"),
    )
