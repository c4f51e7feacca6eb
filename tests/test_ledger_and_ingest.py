"""Ledger state, pending months, manifest import, ingest reruns and sinks."""

import datetime
import tempfile

from pyspark.sql import functions as F

from gazette.operators import ledger as L
from gazette.operators import sinks
from gazette.plans import ingest as I
from gazette.schemas import LEDGER
from gazette.streaming import articles as SA
from gazette.streaming import deliveries as SD

T0 = datetime.datetime(2022, 2, 5)
OK = '{"response":{"docs":[{"_id":"a","news_desk":"X"}]}}'
BAD = '{"response":{"docs":[]}}'


def ledger(spark, rows):
    return spark.createDataFrame(rows, LEDGER)


def deliveries(spark, rows):
    df = spark.createDataFrame(rows, "delivery_id BIGINT, feed STRING, file_path STRING, received_at TIMESTAMP, payload STRING")
    return df.withColumn("_source_file", F.lit("t")).withColumn("_source_row", F.monotonically_increasing_id())


def test_calendar_cuts_at_as_of():
    keys = L.calendar_months(datetime.date(2023, 3, 15), 2022, 2024)
    assert len(keys) == 15 and keys[0] == "2022-01" and keys[-1] == "2023-03"
    assert L.calendar_months(datetime.date(2023, 3, 15), 2024, 2022) == []


def test_pending_retries_failed_months(spark):
    led = ledger(spark, [("f", "2022-01", 1, "success", 1, T0), ("f", "2022-02", 1, "failed", 2, T0), ("f", "2022-02", 1, "failed", 2, T0)])
    dels = deliveries(spark, [(9, "f", "raw/f/2022/03.json", T0, OK)])
    as_of = datetime.date(2022, 3, 31)
    retry = {(r["month_key"], r["has_delivery"]) for r in L.pending_months(dels, led, as_of, 2022, 2022).collect()}
    assert retry == {("2022-02", False), ("2022-03", True)}
    literal = {r["month_key"] for r in L.pending_months(dels, led, as_of, 2022, 2022, retry_failed=False).collect()}
    assert literal == {"2022-03"}


def test_ledger_state_last_write_wins(spark):
    led = ledger(
        spark,
        [
            ("f", "2022-01", 1, "failed", None, T0),
            ("f", "2022-01", 2, "success", 5, T0 + datetime.timedelta(days=1)),
            ("f", "2022-01", 2, "success", 5, T0 + datetime.timedelta(days=1)),
        ],
    )
    row = L.ledger_state(led).first()
    assert (row["status"], row["attempts"], row["delivery_id"]) == ("success", 2, 5)
    totals = L.ledger_totals(led).first()
    assert (totals["success_attempts"], totals["failed_attempts"], totals["months"]) == (1, 1, 1)


def test_import_manifest_takes_latest_version(spark):
    versions = spark.createDataFrame(
        [
            (2, datetime.datetime(2024, 1, 2), '{"completed": {"2022-01": "failed"}, "success": 0, "failed": 1}'),
            (1, datetime.datetime(2024, 1, 3), '{"completed": {"2022-01": "success", "2022-02": "failed"}, "success": 5, "failed": 0}'),
        ],
        "version_id BIGINT, written_at TIMESTAMP, body STRING",
    )
    got = sorted(tuple(r) for r in L.import_manifest(versions).collect())
    assert got == [("2022-01", "success", 1), ("2022-02", "failed", 1)]


def test_ingest_rerun_repeats_no_success(spark):
    folder = tempfile.mkdtemp(dir="/tmp")
    ledger_folder = f"{folder}/ledger"
    ledger(spark, [("f", "2022-01", 1, "failed", 1, T0)]).write.parquet(ledger_folder)
    dels = deliveries(
        spark,
        [
            (1, "f", "raw/f/2022/01.json", T0, BAD),
            (2, "f", "raw/f/2022/01.json", T0 + datetime.timedelta(days=2), OK),
            (3, "f", "raw/f/2022/02.json", T0, BAD),
            (4, "f", "raw/f/2022/03.json", T0, OK),
        ],
    )
    as_of = datetime.date(2022, 3, 10)
    first = {r["month_key"]: (r["delivery_id"], r["attempt"], r["ledger_status"]) for r in I.ingest(
        spark, dels, ledger_folder, f"{folder}/landing", f"{folder}/run-1", as_of, 2022, 2022
    ).collect()}
    assert first == {"2022-01": (2, 2, "success"), "2022-02": (3, 1, "failed"), "2022-03": (4, 1, None)}
    landed = spark.read.parquet(f"{folder}/landing").collect()
    assert sorted(r["delivery_id"] for r in landed) == [2, 4] and landed[0]["payload"] == OK
    second = {r["month_key"]: (r["attempt"], r["ledger_status"]) for r in I.ingest(
        spark, dels, ledger_folder, f"{folder}/landing", f"{folder}/run-2", as_of, 2022, 2022
    ).collect()}
    assert second == {"2022-02": (2, "failed"), "2022-03": (1, None)}
    state = {r["month_key"]: (r["status"], r["attempts"]) for r in L.ledger_state(spark.read.parquet(ledger_folder)).collect()}
    assert state == {"2022-01": ("success", 2), "2022-02": ("failed", 2)}


def test_monthly_sink_replaces_only_written_months(spark):
    folder = tempfile.mkdtemp(dir="/tmp")
    from gazette.schemas import ARTICLE_COLUMNS

    from gazette.schemas import ARTICLE_PARTITIONED

    def frame(ids, month):
        data = [tuple({"id": i, "keywords": "[]", "multimedia_count": 0}.get(c) for c in ARTICLE_COLUMNS) + (2022, month) for i in ids]
        return spark.createDataFrame(data, ARTICLE_PARTITIONED)

    sinks.write_monthly(frame(["a", "b"], 1).unionByName(frame(["c"], 2)), folder)
    sinks.write_monthly(frame(["d"], 2), folder)
    got = sorted((r["id"], r["month"]) for r in sinks.read_monthly(spark, folder).collect())
    assert got == [("a", 1), ("b", 1), ("d", 2)]


def test_rebuild_table_twice(spark):
    folder = tempfile.mkdtemp(dir="/tmp")
    df = spark.createDataFrame([(1, 2022, 1), (2, 2022, 2)], "x INT, year INT, month INT")
    assert sinks.rebuild_table(spark, df, "rebuild_check", folder) == 2
    assert sinks.rebuild_table(spark, df.limit(1), "rebuild_check", folder) == 1
    assert spark.table("rebuild_check").count() == 1


def test_article_stream_resumes_without_double_counting(spark):
    src = tempfile.mkdtemp(dir="/tmp")
    folder = tempfile.mkdtemp(dir="/tmp")
    from gazette.schemas import ARTICLE_COLUMNS, ARTICLE_PARTITIONED

    def frame(desk, pub, n):
        values = {"news_desk": desk, "pub_date": pub, "keywords": "[]", "multimedia_count": 0}
        return spark.createDataFrame([tuple(values.get(c) for c in ARTICLE_COLUMNS) + (2021, 1)] * n, ARTICLE_PARTITIONED)

    frame("A", "2021-01-05T00:00:00+0000", 3).write.parquet(f"{src}/part1")

    def stream():
        return SA.article_stream(spark, f"{src}/*", "*.parquet")

    first = {tuple(r[:2]): r[2] for r in SA.desk_month_counts_stream(spark, stream(), folder).collect()}
    assert list(first.values()) == [3]
    # A late row, published two years before the rows already seen.
    frame("A", "2019-01-05T00:00:00+0000", 1).unionByName(frame("A", "2021-01-09T00:00:00+0000", 2)).write.parquet(f"{src}/part2")
    second = {(r[0], str(r[1])): r[2] for r in SA.desk_month_counts_stream(spark, stream(), folder).collect()}
    assert second == {("A", "2021-01-01"): 5, ("A", "2019-01-01"): 1}


def test_delivery_streams_follow_redeliveries(spark):
    src = tempfile.mkdtemp(dir="/tmp")
    folder = tempfile.mkdtemp(dir="/tmp")
    base = spark.createDataFrame(
        [(1, "f", "raw/f/2022/01.json", T0, OK), (2, "f", "raw/f/2022/02.json", T0, OK)],
        "delivery_id BIGINT, feed STRING, file_path STRING, received_at TIMESTAMP, payload STRING",
    )
    base.write.parquet(f"{src}/b1")
    later = spark.createDataFrame(
        [(3, "f", "raw/f/2022/01.json", T0 + datetime.timedelta(days=9), BAD), (2, "f", "raw/f/2022/02.json", T0, OK)],
        base.schema,
    )
    later.write.parquet(f"{src}/b2")
    rows = SD.convert_stream(spark, SD.delivery_stream(spark, f"{src}/*", "*.parquet"), folder).collect()
    assert [(r["file_path"], r["id"]) for r in rows] == [("raw/f/2022/02.json", "a")]
    # The monthly folder follows: January's only file turned bad, so it is empty.
    monthly = sinks.read_monthly(spark, f"{folder}/monthly").collect()
    assert sorted((r["month"], r["id"]) for r in monthly) == [(2, "a")]
    start = ledger(spark, [("f", "2022-02", 1, "failed", None, T0)])
    state = SD.ingest_stream(spark, SD.delivery_stream(spark, f"{src}/*", "*.parquet"), start, tempfile.mkdtemp(dir="/tmp"))
    got = {r["month_key"]: (r["status"], r["attempts"], r["landed_delivery_id"]) for r in state.collect()}
    assert got == {"2022-01": ("success", 1, 1), "2022-02": ("success", 2, 2)}
