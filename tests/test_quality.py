"""Null policy, NULL profiles, duplicates and date handling."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from gazette.operators import quality as Q


def policy_frame(spark):
    # n from 1 to 20; a is NULL at 1-2, b at 1-3, c at 4-5 (7 NULL cells).
    rows = []
    for n in range(1, 21):
        rows.append((n, None if n <= 2 else n, None if n <= 3 else n, None if n in (4, 5) else n))
    return spark.createDataFrame(rows, "n INT, a INT, b INT, c INT")


def test_policy_replays_column_by_column(spark):
    df = policy_frame(spark)
    assert Q.count_missing(df).first()["missing_cells"] == 7
    out, decisions = Q.apply_null_policy(df)
    assert [(d.column_name, d.rows_at_visit, d.null_count, d.action) for d in decisions] == [
        ("n", 20, 0, "skip"),
        ("a", 20, 2, "drop_rows"),
        ("b", 18, 1, "drop_rows"),
        ("c", 17, 2, "drop_column"),
    ]
    assert out.columns == ["n", "a", "b"] and out.count() == 17
    assert Q.count_missing(out).first()["missing_cells"] == 0


def test_policy_per_column_fallback_agrees(spark):
    df = policy_frame(spark)
    assert Q.null_policy_decisions(df, max_patterns=1) == Q.null_policy_decisions(df)


def test_policy_on_empty_table_and_all_null_column(spark):
    empty = spark.createDataFrame([], "a INT, b STRING")
    out, decisions = Q.apply_null_policy(empty)
    assert out.columns == ["a", "b"] and out.count() == 0
    assert all(d.action == "skip" and d.null_fraction is None for d in decisions)
    all_null = spark.createDataFrame([(1, None), (2, None)], "a INT, b STRING")
    out, _ = Q.apply_null_policy(all_null)
    assert out.columns == ["a"] and out.count() == 2


def test_empty_string_and_nan_are_values(spark):
    df = spark.createDataFrame([("", float("nan")), (" ", 1.0), ("None", 2.0)], "s STRING, x DOUBLE")
    out, decisions = Q.apply_null_policy(df)
    assert out.count() == 3 and all(d.action == "skip" for d in decisions)
    profile = {r["column_name"]: r["null_count"] for r in Q.null_profile(df).collect()}
    assert profile == {"s": 0, "x": 0}


def naive_policy(rows, ncols, threshold=0.10):
    live = list(rows)
    kept = list(range(ncols))
    for c in range(ncols):
        nulls = sum(1 for r in live if r[c] is None)
        if nulls == 0:
            continue
        if nulls / len(live) > threshold:
            kept.remove(c)
        else:
            live = [r for r in live if r[c] is not None]
    return kept, sorted(tuple(r[c] for c in kept) for r in live)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(*[st.one_of(st.none(), st.integers(0, 3)) for _ in range(4)]), min_size=1, max_size=40))
def test_policy_matches_naive_loop(spark, rows):
    df = spark.createDataFrame(rows, "c0 INT, c1 INT, c2 INT, c3 INT")
    out, _ = Q.apply_null_policy(df)
    kept, want = naive_policy(rows, 4)
    assert out.columns == [f"c{i}" for i in kept]
    got = sorted(tuple(r) for r in out.collect())
    assert got == want


def dup_frame(spark):
    rows = [
        ("a", "2022-01-01T00:00:00+0000", "u1"),
        ("a", "2022-03-01T00:00:00+0000", "u2"),
        ("b", "2022-01-01T00:00:00+0000", "u3"),
        ("c", None, "u4"),
        ("c", "2022-02-01T00:00:00+0000", "u5"),
        ("d", "2022-02-01T00:00:00+0000", "u7"),
        ("d", "2022-02-01T00:00:00+0000", "u6"),
        ("e", "2022-02-01T05:00:00+0500", "u9"),
        ("e", "2022-01-31T23:30:00-0500", "u8"),
        (None, "2022-01-01T00:00:00+0000", "u10"),
        (None, "2022-02-01T00:00:00+0000", "u11"),
    ]
    return spark.createDataFrame(rows, "id STRING, pub_date STRING, web_url STRING")


def test_keep_latest(spark):
    kept = sorted((r["id"] or "", r["web_url"]) for r in Q.keep_latest(dup_frame(spark)).collect())
    # e: -0500 on Jan 31 23:30 is Feb 1 04:30 UTC, later than Feb 1 00:00 UTC.
    assert kept == [("", "u10"), ("", "u11"), ("a", "u2"), ("b", "u3"), ("c", "u5"), ("d", "u6"), ("e", "u8")]


def test_keep_latest_is_idempotent(spark):
    once = Q.keep_latest(dup_frame(spark))
    twice = Q.keep_latest(once)
    assert sorted(map(str, once.collect())) == sorted(map(str, twice.collect()))


def test_strict_cast_fails_on_bad_dates(spark):
    df = spark.createDataFrame([("2022-01-01T00:00:00+0000",), ("unknown",)], "pub_date STRING")
    with pytest.raises(PySparkException):
        Q.cast_pub_date(df).select(F.lit(1)).collect()
    ok = spark.createDataFrame([("2021-01-31T23:30:00-0500",), (None,)], "pub_date STRING")
    values = [r["pub_date"] for r in Q.cast_pub_date(ok).collect()]
    assert str(values[0]) == "2021-02-01 04:30:00" and values[1] is None


def test_quarantine_and_misfiled(spark):
    df = spark.createDataFrame(
        [
            ("x", "", 2021, 1),
            ("y", "  ", 2021, 1),
            ("z", None, 2021, 1),
            ("w", "2021-01-31T23:30:00-0500", 2021, 1),
            ("v", "0000-00-00T00:00:00Z", 2021, 1),
            ("u", "2021-01-15T10:00:00+0000", 2021, 1),
        ],
        "id STRING, pub_date STRING, year INT, month INT",
    ).withColumn("web_url", F.lit("u"))
    assert sorted(r["id"] for r in Q.unreadable_dates(df).collect()) == ["v", "x", "y"]
    misfiled = Q.misfiled_articles(df).collect()
    assert [(r["id"], str(r["pub_month"]), str(r["file_month"])) for r in misfiled] == [
        ("w", "2021-02-01", "2021-01-01")
    ]


def article_frame(spark, rows):
    from gazette.schemas import ARTICLE_COLUMNS, ARTICLE_PARTITIONED

    data = []
    for values in rows:
        base = {"keywords": "[]", "multimedia_count": 0, "year": 2021, "month": 1} | values
        data.append(tuple(base.get(c) for c in ARTICLE_COLUMNS + ["year", "month"]))
    return spark.createDataFrame(data, ARTICLE_PARTITIONED)


def test_keep_latest_is_the_same_with_many_repeated_keys(spark, monkeypatch):
    few = sorted(map(str, Q.keep_latest(dup_frame(spark)).collect()))
    monkeypatch.setattr(Q, "BROADCAST_MAX_ROWS", 0)
    assert sorted(map(str, Q.keep_latest(dup_frame(spark)).collect())) == few
