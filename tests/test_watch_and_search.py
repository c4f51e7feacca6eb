"""Merged monthly summaries, planted gaps and spikes, and searches of a stored index."""

import datetime
import re

import pytest
from pyspark.sql import functions as F

from gazette.operators import search, watch
from gazette.operators.trends import with_pub_month
from gazette.sources import read_articles
from tests.conftest import data_root


def _is_quantile(value, share, values):
    """At least ``share`` - 0.05 of the values are no greater, and 0.95 - ``share`` no smaller."""
    below, above = sum(v <= value for v in values), sum(v >= value for v in values)
    return below >= (share - 0.05) * len(values) and above >= (0.95 - share) * len(values)


@pytest.mark.parametrize("months", [12, 5])
def test_merged_summaries_are_within_their_errors(spark, tmp_path, months):
    articles = read_articles(spark, data_root("sf0.01"))
    early = articles.where("year < 2021")
    watch.month_summaries(early).write.parquet(f"{tmp_path}/s")
    watch.month_summaries(articles.where("year >= 2021")).write.mode("append").parquet(f"{tmp_path}/s")
    found = watch.span_summaries(spark.read.parquet(f"{tmp_path}/s"), months).collect()
    rows = with_pub_month(articles).select(F.lower("news_desk").alias("d"), "month", "id", "word_count")
    groups = {}
    for d, month, i, words in rows.where("d is not null and month is not null").collect():
        groups.setdefault(d, []).append((12 * month.year + month.month, i, words))
    assert len(found) == sum(len({r[0] for r in g}) for g in groups.values())
    for r in found:
        end = 12 * r["month"].year + r["month"].month
        own = [g for g in groups[r["news_desk"]] if end - months < g[0] <= end]
        ids, words = {g[1] for g in own} - {None}, [g[2] for g in own if g[2] is not None]
        assert r["n_rows"] == len(own) and abs(r["n_articles"] - len(ids)) <= max(2, 0.1 * len(ids))
        if not words:
            assert r["median_words"] is None and r["p90_words"] is None
        else:
            assert _is_quantile(r["median_words"], 0.5, words)
            assert _is_quantile(r["p90_words"], 0.9, words)


def test_planted_gaps_and_spikes_are_found(spark):
    monday = datetime.date(2020, 1, 6)
    sizes = [10] * 10 + [0] + [10] * 9 + [40] + [10]
    rows = [
        (f"{week}-{i}", "Metro", f"{monday + datetime.timedelta(days=7 * week + i % 7)}T12:00:00Z")
        for week, size in enumerate(sizes)
        for i in range(size)
    ]
    found = watch.desk_volume_watch(spark.createDataFrame(rows, "id string, news_desk string, pub_date string"))
    flagged = {r["week"]: r["finding"] for r in found.where("finding is not null").collect()}
    assert flagged == {monday + datetime.timedelta(days=70): "gap", monday + datetime.timedelta(days=140): "spike"}
    assert found.count() == len(sizes) - 8


def test_a_search_reads_only_the_folders_of_its_words(spark, tmp_path):
    search.build_index(read_articles(spark, data_root("sf0.01")), str(tmp_path))
    found = search.search(spark, str(tmp_path), ["hospital", "of the"])
    assert {r["search"] for r in found.collect()} == {"hospital"}
    assert re.search(r"PartitionFilters: \[[^\]]*bucket", found._jdf.queryExecution().toString())
