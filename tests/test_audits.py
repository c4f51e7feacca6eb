"""Ledger reconciliation and the re-delivery diff, on hand-made rows."""

import datetime

from pyspark.sql import functions as F

from gazette.operators import ledger as L
from gazette.operators import payloads as P
from gazette.schemas import LEDGER

T0 = datetime.datetime(2023, 5, 1)
DAY = datetime.timedelta(days=1)


def deliveries(spark, rows):
    df = spark.createDataFrame(rows, "delivery_id BIGINT, feed STRING, file_path STRING, received_at TIMESTAMP, payload STRING")
    return df.withColumn("_source_file", F.lit("t")).withColumn("_source_row", F.monotonically_increasing_id())


def docs(*items):
    return '{"response":{"docs":[' + ",".join(items) + "]}}"


def test_redelivery_changes(spark):
    first = docs('{"_id":"a","word_count":1}', '{"_id":"b","word_count":2}', '{"_id":"c"}', '{"word_count":9}')
    second = docs('{"_id":"a","word_count":1}', '{"_id":"b","word_count":3}', '{"_id":"d"}', '{"word_count":9}')
    rows = [
        (1, "f", "raw/f/2023/04.json", T0, first),
        (2, "f", "raw/f/2023/04.json", T0 + DAY, '{"response":{"docs":[]}}'),
        (3, "f", "raw/f/2023/04.json", T0 + 2 * DAY, second),
        (3, "f", "raw/f/2023/04.json", T0 + 2 * DAY, second),
        (4, "f", "raw/f/2023/05.json", T0, first),
    ]
    got = [r.asDict() for r in P.redelivery_changes(deliveries(spark, rows)).collect()]
    assert got == [
        {
            "file_path": "raw/f/2023/04.json",
            "previous_delivery_id": 1,
            "latest_delivery_id": 3,
            "ids_added": 1,
            "ids_removed": 1,
            "ids_changed": 1,
            "ids_same": 2,
        }
    ]


def test_reconcile_findings(spark):
    ok, bad = docs('{"_id":"a"}'), '{"response":{"docs":[]}}'
    dels = deliveries(
        spark,
        [
            (1, "f", "raw/f/2023/01.json", T0, ok),
            (2, "f", "raw/f/2023/02.json", T0, ok),
            (3, "f", "raw/f/2023/02.json", T0 + DAY, bad),
            (4, "f", "raw/f/2023/03.json", T0, ok),
        ],
    )
    status = P.validate_payloads(dels).join(dels.select("delivery_id", "feed", "received_at"), "delivery_id")
    ledger = spark.createDataFrame(
        [
            ("f", "2023-02", 1, "success", 2, T0),
            ("f", "2023-03", 1, "failed", 4, T0),
            ("f", "2023-04", 1, "success", 99, T0),
        ],
        LEDGER,
    )
    got = {r["month_key"]: (r["n_deliveries"], r["latest_status"], r["ledger_status"], r["finding"]) for r in L.reconcile(status, ledger).collect()}
    assert got == {
        "2023-01": (1, "ok", None, L.UNRECORDED),
        "2023-02": (2, "empty", "success", L.SUCCESS_NOW_BAD),
        "2023-03": (1, "ok", "failed", L.RETRY_READY),
        "2023-04": (0, None, "success", L.RECORDED_NO_DELIVERY),
    }
