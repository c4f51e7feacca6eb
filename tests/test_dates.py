"""Every layout of ISO 8601 with a time and an offset is read; anything else is NULL."""

from datetime import datetime

import pytest

from gazette.functions.dates import parse_pub_date

READ = {
    "2021-01-31T23:30:05Z": datetime(2021, 1, 31, 23, 30, 5),
    "2021-01-31T23:30:05-0500": datetime(2021, 2, 1, 4, 30, 5),
    "2021-01-31T23:30:05+05:30": datetime(2021, 1, 31, 18, 0, 5),
    "2021-01-31T23:30:05+05": datetime(2021, 1, 31, 18, 30, 5),
    "2021-01-31T23:30Z": datetime(2021, 1, 31, 23, 30),
    "2021-01-31T23-01": datetime(2021, 2, 1, 0),
    "20210131T233005Z": datetime(2021, 1, 31, 23, 30, 5),
    "20210131T2330+0100": datetime(2021, 1, 31, 22, 30),
    "2021-01-31T23:30:05.1Z": datetime(2021, 1, 31, 23, 30, 5, 100_000),
    "2021-01-31T23:30:05.123456789Z": datetime(2021, 1, 31, 23, 30, 5, 123_456),
    "2021-01-31T23:30:05,25+00:00": datetime(2021, 1, 31, 23, 30, 5, 250_000),
    "2021-01-31T23:30.5Z": datetime(2021, 1, 31, 23, 30, 30),
    "2021-01-31T23,25Z": datetime(2021, 1, 31, 23, 15),
    "2021-01-31T24:00:00Z": datetime(2021, 2, 1),
    "2020-366T12:00Z": datetime(2020, 12, 31, 12),
    "2021031T12Z": datetime(2021, 1, 31, 12),
    "2020-W53-5T00:00Z": datetime(2021, 1, 1),
    "2021W011T0000Z": datetime(2021, 1, 4),
}
NOT_READ = [
    None, "", " ", "unknown", "2021-01-31", "2021-01-31T23:30:05", "2021-02-30T00:00:00Z", "2021-02-30T00:00Z", "2021-01-31T24:01Z",
    "2021-01-31T25Z", "2021-01-31T23:60Z", "2021-366T00Z", "2021-W53-1T00Z", "2021-W00-1T00Z", "0000-00-00T00:00:00Z",
    "2021-1-1T00:00Z", "2021-01-31T23:30+19", "2021-01-31T23:30Z ",
]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_layouts(spark, ansi):
    texts = [*READ, *NOT_READ]
    table = spark.createDataFrame(list(enumerate(texts)), "i int, pub_date string")
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        found = table.select("pub_date", parse_pub_date("pub_date").cast("timestamp_ntz").alias("t")).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert {r["pub_date"]: r["t"] for r in found} == READ | dict.fromkeys(NOT_READ)
