"""Plan shape: native expressions only, pushdown to the scan, no global windows."""

import pytest

from gazette.operators import quality as Q
from gazette.operators import text as T
from gazette.plans import reports
from gazette.sources import read_articles
from tests.conftest import data_root


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_scans_only_needed_columns(spark):
    df = reports.desk_length_trend(spark, data_root("sf0.001"))
    plan = plan_of(df)
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "lead_paragraph" not in scan and "news_desk" in scan and "word_count" in scan


def test_keep_latest_aggregates_instead_of_windowing(spark):
    plan = plan_of(Q.keep_latest(read_articles(spark, data_root("sf0.001"))))
    assert "Window" not in plan


def test_top_terms_limit_per_group_before_shuffle(spark):
    counts = T.term_counts(read_articles(spark, data_root("sf0.001")))
    plan = T.top_terms(counts)._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan
