"""Each job against DuckDB's answer to its expected-result SQL."""

import pytest

from gazette.plans import ingest, merging, reports
from tests.compare import assert_same
from tests.conftest import data_root


@pytest.mark.parametrize("job,sql", [
        (reports.sample_desks, reports.SAMPLE_DESKS_SQL),
        (reports.word_cloud_terms, reports.WORD_CLOUD_TERMS_SQL),
        (reports.top_word_per_desk, reports.TOP_WORD_PER_DESK_SQL),
        (reports.approx_top_terms_per_desk, reports.APPROX_TOP_TERMS_PER_DESK_SQL),
    ],
    ids=["sample", "cloud", "top_word", "heavy_terms"],)
def test_text_reports_at_larger_scale(spark, job, sql):
    root = data_root("sf0.1")
    assert assert_same(job(spark, root), root, sql) > 0


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_merged_archives(spark, sf):
    root = data_root(sf)
    merged = merging.merge_archives(spark, root)
    assert merged.columns == [*merging.ARTICLE_COLUMNS, "year", "month"]
    assert assert_same(merged.select(*merging.MERGED_KEYS), root, merging.MERGED_KEYS_SQL) > 0
    assert merged.where("keywords is null or keywords_raw is null and keywords <> '[]'").count() == 0
