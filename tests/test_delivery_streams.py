"""Streams over deliveries that come in parts equal a full run over all that has come."""

import pytest
from pyspark.sql import functions as F

from gazette.operators import payloads as P
from gazette.operators.trends import with_pub_month
from gazette.schemas import DELIVERY
from gazette.sources import read_deliveries
from gazette.streaming import deliveries as SD
from tests.conftest import data_root


def _recount(deliveries):
    rows = with_pub_month(P.flatten_articles(deliveries).select("news_desk", "pub_date", "id"))
    rows = rows.where("news_desk is not null and month is not null")
    return rows.groupBy("news_desk", "month").agg(F.count("*"), F.count_distinct("id"))


@pytest.mark.parametrize("sf", ["sf0.01"])
def test_counts_and_articles_follow_every_part(spark, tmp_path, sf):
    deliveries = read_deliveries(spark, data_root(sf)).select(*DELIVERY.fieldNames())
    parts = F.pmod(F.xxhash64("delivery_id"), F.lit(2))  # some re-deliveries come before what they replace
    for part in range(2):
        deliveries.where(parts == part).coalesce(2).write.mode("append").parquet(f"{tmp_path}/in")
        arrived = deliveries.where(parts <= part)

        def stream():  # a file at a time, and a new run for each part
            return SD.delivery_stream(spark, f"{tmp_path}/in", "*.parquet", batch_bytes=1)

        counts = SD.count_stream(spark, stream(), f"{tmp_path}/counts")
        assert sorted(map(tuple, counts.collect())) == sorted(map(tuple, _recount(arrived).collect()))
    assert spark.read.parquet(f"{tmp_path}/counts/counts/index").select("batch").distinct().count() == 4
    rows = SD.convert_stream(spark, stream(), f"{tmp_path}/converted").select("file_path", "position", "id", "snippet")
    flat = P.flatten_articles(deliveries).select(*rows.columns)
    assert sorted(map(str, rows.collect())) == sorted(map(str, flat.collect()))


def test_stream_without_a_good_delivery(spark, tmp_path):
    bad = read_deliveries(spark, data_root("sf0.001")).select(*DELIVERY.fieldNames()).withColumn("payload", F.lit("{"))
    bad.write.parquet(f"{tmp_path}/in")
    source = SD.delivery_stream(spark, f"{tmp_path}/in", "*.parquet")
    assert SD.count_stream(spark, source, f"{tmp_path}/counts").count() == 0
    assert SD.convert_stream(spark, source, f"{tmp_path}/converted").count() == 0
