"""Tokenizer, desk word reports, sampling and the monthly aggregates."""

import datetime
import random

import pytest
from pyspark.sql import functions as F

from gazette.functions.text import tokenize
from gazette.operators import text as T
from gazette.operators import trends as A


@pytest.mark.parametrize(
    "text,tokens",
    [
        ("The U.S. and China's Trade War", ["chinas", "trade", "war"]),
        ("Covid-19: 3 New Cases", ["covid", "cases"]),
        ("Well-Known Café", ["wellknown", "caf"]),
        ("War—and Peace", ["warand", "peace"]),
        ("war war WAR", ["war", "war", "war"]),
        ("tax cut", ["tax", "cut"]),
        ("tax　cut law\x1fnow", ["tax", "cut", "law", "now"]),
        ("  leading\ttrailing  ", ["leading", "trailing"]),
        ("It's", []),
        ("2024", []),
        ("", []),
        (None, []),
    ],
)
def test_tokenize(spark, text, tokens):
    df = spark.createDataFrame([(text,)], "h STRING")
    assert df.select(tokenize("h").alias("t")).first()["t"] == tokens


def desks(spark, rows):
    return spark.createDataFrame(rows, "news_desk STRING, headline_main STRING")


def test_frequent_groups_threshold_counts_empty_headlines(spark):
    rows = [("Small", "") for _ in range(999)] + [("Big", "") for _ in range(999)] + [("Big", "x")]
    rows += [("Big", None), (None, "x")]
    got = {r["news_desk"]: r["n_headlines"] for r in T.frequent_groups(desks(spark, rows)).collect()}
    assert got == {"Big": 1000}


def test_top_term_breaks_ties_by_word(spark):
    counts = T.term_counts(desks(spark, [("D", "zoo ant"), ("D", "ant zoo"), ("E", "")]))
    assert [tuple(r) for r in T.top_term(counts).collect()] == [("D", "ant", 2)]


def test_top_terms_rank_and_weight(spark):
    rows = [("D", "alpha alpha alpha beta beta gamma")]
    got = T.top_terms(T.term_counts(desks(spark, rows)), k=2).orderBy("rank").collect()
    assert [(r["word"], r["n"], r["weight"], r["rank"]) for r in got] == [
        ("alpha", 3, 1.0, 1),
        ("beta", 2, 2 / 3, 2),
    ]


def test_sample_needs_k_candidates_and_is_stable(spark):
    two = spark.createDataFrame([("a",), ("b",)], "news_desk STRING")
    assert T.sample_groups(two, seed=7).count() == 0
    three = spark.createDataFrame([("a",), ("b",), ("c",), ("a",)], "news_desk STRING").repartition(3)
    assert sorted(r[0] for r in T.sample_groups(three, seed=7).collect()) == ["a", "b", "c"]
    many = spark.createDataFrame([(f"desk{i}",) for i in range(40)], "news_desk STRING")
    first = sorted(r[0] for r in T.sample_groups(many, seed=7).collect())
    again = sorted(r[0] for r in T.sample_groups(many.repartition(5), seed=7).collect())
    other = sorted(r[0] for r in T.sample_groups(many, seed=8).collect())
    assert len(first) == 3 and first == again and first != other


def test_heavy_terms_equal_brute_force(spark):
    # Made-up headlines with a skewed vocabulary of 2,000 words.
    rng = random.Random(3)
    words = [f"w{chr(97 + i % 26)}{chr(97 + i // 26 % 26)}{chr(97 + i // 676)}" for i in range(2000)]
    weights = [1.0 / (i + 1) for i in range(len(words))]
    rows = []
    for desk in ["One", "Two"]:
        for _ in range(1200):
            rows.append((desk, " ".join(rng.choices(words, weights, k=6))))
    df = desks(spark, rows)
    counts = {(r["news_desk"], r["word"]): r["n"] for r in T.term_counts(df).collect()}
    totals = {}
    for (desk, _), n in counts.items():
        totals[desk] = totals.get(desk, 0) + n
    want = {k: n for k, n in counts.items() if n >= 0.01 * totals[k[0]]}
    got = {(r["news_desk"], r["word"]): (r["est"], r["total"]) for r in T.heavy_terms(df).collect()}
    assert set(got) == set(want)
    for key, (est, total) in got.items():
        assert est == want[key] and total == totals[key[0]]


def test_summary_stats(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (10,), (None,)], "word_count BIGINT")
    row = A.summary_stats(df).first().asDict()
    assert row == {
        "total_articles": 5,
        "avg_words": 4.0,
        "median_words": 2.5,
        "max_words": 10,
        "avg_words_rounded": 4,
        "median_words_rounded": 2,
    }
    empty = A.summary_stats(spark.createDataFrame([(None,)], "word_count BIGINT")).first()
    assert empty["total_articles"] == 1 and empty["avg_words"] is None and empty["median_words_rounded"] is None


def test_volume_matrix_zero_fills_and_skips_empty_months(spark):
    rows = [("x", "2022-01-05T00:00:00+0000")] * 2 + [("y", "2022-03-05T00:00:00+0000")] * 3
    rows += [("z", "2022-02-05T00:00:00+0000")]
    df = spark.createDataFrame(rows, "news_desk STRING, pub_date STRING")
    counts = A.monthly_counts(df)
    top = A.top_groups(counts, n=2)
    got = sorted((r["news_desk"], str(r["month"]), r["article_count"]) for r in A.volume_matrix(counts, top).collect())
    assert got == [("x", "2022-01-01", 2), ("x", "2022-03-01", 0), ("y", "2022-01-01", 0), ("y", "2022-03-01", 3)]
    wide = A.volume_matrix_wide(A.volume_matrix(counts, top)).collect()
    assert [tuple(r) for r in wide] == [("x", 2, 0), ("y", 0, 3)]
    labels = A.log_scale(A.volume_matrix(counts, top)).select("month_label").distinct().collect()
    assert sorted(r[0] for r in labels) == ["January, 2022", "March, 2022"]


def test_top_groups_ties_by_name(spark):
    counts = spark.createDataFrame(
        [("b", datetime.date(2022, 1, 1), 5), ("a", datetime.date(2022, 1, 1), 5), ("c", datetime.date(2022, 1, 1), 9)],
        "news_desk STRING, month DATE, article_count BIGINT",
    )
    got = [tuple(r) for r in A.top_groups(counts, n=2).collect()]
    assert got == [("c", 9, 1), ("a", 5, 2)]


def test_monthly_average_merges_case_but_not_space(spark):
    ts = "2022-01-10T00:00:00+0000"
    rows = [("Business", ts, 100), ("business", ts, 200), ("business", ts, 400), (" business", ts, 50)]
    df = spark.createDataFrame(rows, "news_desk STRING, pub_date STRING, word_count BIGINT")
    merged = {r["news_desk"]: r["avg_word_count"] for r in A.monthly_average(df).collect()}
    assert merged == {"business": pytest.approx(233.333333), " business": 50.0}
    split = sorted((r["desk_spelling"], r["news_desk"], r["avg_word_count"]) for r in A.monthly_average_case_split(df).collect())
    assert split == [(" business", " business", 50.0), ("Business", "business", 100.0), ("business", "business", 300.0)]
    trend = A.monthly_average(A.filter_groups(df))
    assert {r["news_desk"] for r in trend.collect()} == {"business"}


def test_approx_median_rank_bound(spark):
    rng = random.Random(5)
    values = [rng.randint(0, 5000) for _ in range(3001)]
    df = spark.createDataFrame([("D", v) for v in values], "news_desk STRING, word_count BIGINT")
    row = A.approx_median_by_group(df).first()
    ordered = sorted(values)
    n = len(values)
    mid = -(-n // 2)
    tol = max(1, n // 100)
    ranks = [i + 1 for i, v in enumerate(ordered) if v == row["approx_median"]]
    assert row["n"] == n and any(abs(r - mid) <= tol for r in ranks)
    assert df.filter(F.col("word_count") == row["approx_median"]).count() > 0


@pytest.mark.parametrize("parts", [1, 7])
def test_results_do_not_depend_on_partitioning(spark, parts):
    from gazette.operators import quality as Q
    from gazette.sources import read_articles
    from tests.conftest import data_root

    base = read_articles(spark, data_root("odd"))
    spread = base.repartition(parts)

    def rows(df):
        return sorted(map(str, df.collect()))

    assert rows(T.top_term(T.term_counts(base))) == rows(T.top_term(T.term_counts(spread)))
    assert rows(A.monthly_counts(base)) == rows(A.monthly_counts(spread))
    keys = ["id", "pub_date", "web_url", "year", "month"]
    assert rows(Q.keep_latest(base).select(*keys)) == rows(Q.keep_latest(spread).select(*keys))
    assert rows(T.top_terms(T.term_counts(base))) == rows(T.top_terms(T.term_counts(spread)))


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1", "odd"])
def test_matrix_preserves_desk_totals(spark, sf):
    from gazette.sources import read_articles
    from tests.conftest import data_root

    counts = A.monthly_counts(read_articles(spark, data_root(sf)))
    top = A.top_groups(counts)
    matrix = A.volume_matrix(counts, top)
    sums = {r[0]: r[1] for r in matrix.groupBy("news_desk").agg(F.sum("article_count")).collect()}
    assert sums == {r["news_desk"]: r["total"] for r in top.collect()}
    months = matrix.select("month").distinct().count()
    assert matrix.count() == months * top.count()
    wide = A.volume_matrix_wide(matrix)
    assert wide.count() == top.count() and len(wide.columns) == months + 1
