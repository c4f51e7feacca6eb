"""Jobs without a SQL statement of their result, against plain Python replays."""

import json

import duckdb
import pytest

from gazette.plans import conversion
from gazette.schemas import ARTICLE_COLUMNS
from gazette.streaming import deliveries as delivery_streams
from tests.compare import duckdb_answer
from tests.conftest import data_root


def test_ingest_stream_matches_a_sequential_replay(spark):
    root = data_root("sf0.01")
    con = duckdb.connect()
    ledger = con.execute(f"SELECT DISTINCT * FROM '{root}/ingest_ledger.parquet'").fetchall()
    statuses = {r[0]: r[4] for r in duckdb_answer(root, conversion.VALIDATE_PAYLOADS_SQL)[["delivery_id", "file_path", "year", "month", "status"]].itertuples(index=False, name=None)}
    deliveries = con.execute(
        f"SELECT DISTINCT delivery_id, feed, file_path, received_at FROM '{root}/deliveries.parquet' ORDER BY received_at, delivery_id"
    ).fetchall()
    attempts = {}
    for feed, month, attempt, status, delivery_id, _ in ledger:
        attempts.setdefault((feed, month), {})[attempt] = (status, delivery_id)
    known = {r[4] for r in ledger if r[4] is not None}
    for delivery_id, feed, path, _ in deliveries:
        key = (feed, path[-12:-8] + "-" + path[-7:-5])
        if delivery_id in known:
            continue
        tried = attempts.setdefault(key, {})
        if tried and tried[max(tried)][0] == "success":
            continue
        tried[max(tried, default=0) + 1] = ("success" if statuses[delivery_id] == "ok" else "failed", delivery_id)
        known.add(delivery_id)
    expected = {}
    for key, tried in attempts.items():
        top = max(tried)
        landed = [d for a, (s, d) in sorted(tried.items()) if s == "success"]
        expected[key] = (tried[top][0], len(tried), landed[-1] if landed else None)
    got = {
        (r["feed"], r["month_key"]): (r["status"], r["attempts"], r["landed_delivery_id"])
        for r in delivery_streams.stream_ingest_deliveries(spark, root).collect()
    }
    assert got == expected


def test_payload_documents_match_duckdb_parse(spark):
    root = data_root("sf0.01")
    sql = conversion.FLATTEN_ARTICLES_SQL.replace(
        "SELECT file_path, position, year, month,", "SELECT file_path, position, year, month, doc::VARCHAR AS doc_text, "
    )
    want = {(r.file_path, r.position): (r.id, json.loads(r.doc_text)) for r in duckdb_answer(root, sql).itertuples()}
    got = {(r["file_path"], r["position"]): (r["doc_id"], json.loads(r["doc"])) for r in conversion.payload_documents(spark, root).collect()}
    assert got == want


def test_approximate_median_rank_on_the_table(spark):
    from gazette.plans import reports

    root = data_root("sf0.1")
    values = duckdb.connect().execute(
        f"SELECT news_desk, list(word_count ORDER BY word_count) FROM '{root}/archive_articles.parquet' "
        "WHERE news_desk IS NOT NULL AND word_count IS NOT NULL GROUP BY news_desk"
    ).fetchall()
    got = {r["news_desk"]: (r["n"], r["approx_median"]) for r in reports.approx_median_word_count_by_desk(spark, root).collect()}
    assert set(got) == {d for d, _ in values}
    for desk, ordered in values:
        n, median = got[desk]
        assert n == len(ordered)
        middle, slack = -(-n // 2), max(1, n // 100)
        ranks = [i + 1 for i, v in enumerate(ordered) if v == median]
        assert any(abs(r - middle) <= slack for r in ranks), desk
