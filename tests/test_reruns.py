"""Writing jobs are safe to repeat: a second run leaves the same data."""

import datetime
import tempfile

from pyspark.sql import functions as F

from gazette.operators import payloads as P
from gazette.operators import sinks
from gazette.plans import conversion
from gazette.sources import read_deliveries
from tests.conftest import data_root


def snapshot(df):
    return sorted(map(str, df.collect()))


def test_monthly_write_twice_gives_the_same_folder(spark):
    deliveries = read_deliveries(spark, data_root("sf0.01"))
    out = tempfile.mkdtemp(dir="/tmp")
    sinks.write_monthly(P.flatten_articles(deliveries), out)
    first = snapshot(sinks.read_monthly(spark, out))
    sinks.write_monthly(P.flatten_articles(deliveries), out)
    assert snapshot(sinks.read_monthly(spark, out)) == first


def test_landing_twice_changes_nothing(spark):
    deliveries = read_deliveries(spark, data_root("sf0.01"))
    valid = P.with_archive_month(P.classify_payloads(deliveries)).filter(F.col("status") == P.OK)
    out = tempfile.mkdtemp(dir="/tmp")
    sinks.land(P.latest_per_path(valid), out)
    first = snapshot(spark.read.parquet(out).select("file_path", "delivery_id", "payload"))
    sinks.land(P.latest_per_path(valid), out)
    assert snapshot(spark.read.parquet(out).select("file_path", "delivery_id", "payload")) == first


def test_incremental_reconvert_twice_gives_the_same_folder(spark):
    deliveries = read_deliveries(spark, data_root("sf0.01"))
    since = datetime.datetime(2024, 6, 30)
    out = tempfile.mkdtemp(dir="/tmp")
    sinks.write_monthly(P.flatten_articles(deliveries.filter(F.col("received_at") <= F.lit(since))), out)
    untouched = snapshot(sinks.read_monthly(spark, out).filter("year < 2024"))
    conversion.reconvert_since(spark, deliveries, out, since).collect()
    first = snapshot(sinks.read_monthly(spark, out))
    conversion.reconvert_since(spark, deliveries, out, since).collect()
    assert snapshot(sinks.read_monthly(spark, out)) == first
    # Months without new deliveries keep their files; the whole folder then
    # equals a full conversion of everything delivered.
    assert snapshot(sinks.read_monthly(spark, out).filter("year < 2024")) == untouched
    full = tempfile.mkdtemp(dir="/tmp")
    sinks.write_monthly(P.flatten_articles(deliveries), full)
    assert snapshot(sinks.read_monthly(spark, full)) == first


def test_landing_keeps_the_other_paths_of_a_month_and_few_files(spark):
    # Payload texts made up for the test.
    def land(first_id, paths):
        data = [(f"raw/f{i}/2022/01.json", first_id + i, None, f"{first_id} {i}", f"f{i}", 2022, 1) for i in paths]
        odd = ("odd.json", first_id - 1, None, f"{first_id}", "f", None, None)
        sinks.land(spark.createDataFrame([*data, odd], sinks.LANDED), out)
        return {r["file_path"]: r["payload"] for r in sinks.read_landed(spark, out).collect()}

    out = tempfile.mkdtemp(dir="/tmp")
    expected = {"odd.json": "100"} | {f"raw/f{i}/2022/01.json": f"100 {i}" for i in range(40)}
    assert land(100, range(40)) == expected
    files = spark.read.parquet(out).inputFiles()
    assert len(files) == 2
    # The same deliveries again touch nothing, and a new path only adds a file.
    assert land(100, range(41)) == expected | {"raw/f40/2022/01.json": "100 40"}
    assert set(files) < set(spark.read.parquet(out).inputFiles())
    changed = {"odd.json": "200"} | {f"raw/f{i}/2022/01.json": f"200 {i}" for i in range(3)}
    assert land(200, range(3)) == expected | {"raw/f40/2022/01.json": "100 40"} | changed
    assert spark.read.parquet(out).count() == 42
