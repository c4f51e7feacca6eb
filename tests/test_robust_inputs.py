"""Odd payloads, tables stored as folders, and refreshes over earlier ingests."""

import datetime

import pytest

from gazette.operators import payloads as P
from gazette.operators import quality as Q
from gazette.plans import ingest, reports
from gazette.sources import read_deliveries
from gazette.streaming import articles, deliveries
from tests.conftest import data_root

GOOD = '{"response":{"docs":[{"_id":"a"}]}}'

# Payload texts made up for the test, with the status of each.
PAYLOADS = {
    GOOD: "ok",
    f" {GOOD}\n": "ok",
    GOOD + "]": "malformed",
    GOOD + "] junk": "malformed",
    GOOD + ",{}": "malformed",
    '1,"x":2': "malformed",
    "{'response':{'docs':[{}]}}": "malformed",
    '{"response":{"docs":[NaN]}}': "malformed",
    "NaN": "malformed",
    "": "malformed",
    GOOD[:-2]: "malformed",
    '{"response":{"docs":[null]}}': "malformed",
    "5": "missing_response",
    '"text"': "missing_response",
    "[1,2]": "missing_response",
    "[]": "missing_response",
    "null": "missing_response",
    '{"response":null}': "missing_response",
    '{"response":5}': "missing_docs",
    '{"response":{"docs":[]}}': "empty",
}


def test_payload_status(spark):
    df = spark.createDataFrame([(p,) for p in PAYLOADS], "payload string")
    assert {r["payload"]: r["status"] for r in P.classify_payloads(df).collect()} == PAYLOADS


def test_text_documents_stay_json(spark):
    df = spark.createDataFrame([('{"response":{"docs":["abc",{"a":1}]}}',)], "payload string")
    assert P.classify_payloads(df).first()["docs"] == ['"abc"', '{"a":1}']


def test_repeated_key_keeps_the_other_fields(spark):
    docs = spark.createDataFrame([('{"_id":"a","_id":"b","web_url":"u"}',)], "doc string")
    row = P.flatten_documents(docs).first()
    assert (row["id"], row["web_url"]) == ("b", "u")


def test_keep_latest_without_tie_break_column(spark):
    rows = [("a", "2021-01-01T00:00:00+0000"), ("a", "2021-01-02T00:00:00+0000"), (None, None)]
    kept = Q.keep_latest(spark.createDataFrame(rows, "id string, pub_date string"))
    assert sorted(kept.collect(), key=str) == sorted([rows[1], rows[2]], key=str)


def test_text_moved_to_another_column_is_a_change(spark):
    def delivery(number, field):
        text = '{"response":{"docs":[{"_id":"a","%s":"same words"}]}}' % field
        return number, "raw/f/2022/01.json", datetime.datetime(2022, 2, number), text

    rows = [delivery(1, "snippet"), delivery(2, "lead_paragraph")]
    df = spark.createDataFrame(rows, "delivery_id long, file_path string, received_at timestamp, payload string")
    row = P.redelivery_changes(df).first()
    assert (row["ids_changed"], row["ids_same"]) == (1, 0)


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """The smallest tables, each stored as a folder of three files."""
    root = str(tmp_path_factory.mktemp("tables"))
    for name in ("archive_articles", "deliveries", "ingest_ledger"):
        table = spark.read.parquet(f"{data_root('sf0.001')}/{name}.parquet")
        table.repartition(3).write.parquet(f"{root}/{name}.parquet")
    return root


def _rows(df):
    return sorted(map(str, df.collect()))


def test_streams_read_folders_and_single_files(spark, folders):
    for root in (folders, data_root("sf0.001")):
        counts = articles.stream_desk_month_counts(spark, root)
        assert _rows(counts) == _rows(reports.monthly_desk_counts(spark, root).select(counts.columns))
        terms = articles.stream_desk_term_counts(spark, root)
        assert _rows(terms) == _rows(reports.desk_term_counts(spark, root).select(terms.columns))
        rows = deliveries.stream_convert_deliveries(spark, root)
        assert _rows(rows.select("file_path", "id")) == _rows(
            P.flatten_articles(read_deliveries(spark, root)).select("file_path", "id")
        )


def test_ingest_stream_reads_folders(spark, folders):
    state = deliveries.stream_ingest_deliveries(spark, folders)
    whole = deliveries.stream_ingest_deliveries(spark, data_root("sf0.001"))
    assert state.count() == whole.count() > 0
