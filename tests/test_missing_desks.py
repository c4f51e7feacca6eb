"""Predicted desks: which rows come back, and how many are right."""

import pytest

from gazette.operators.desks import desk_label, fill_missing_desks, held_out, prediction_report
from gazette.sources import read_articles
from tests.conftest import data_root


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_rows_and_errors(spark, sf):
    articles = read_articles(spark, data_root(sf))
    found = fill_missing_desks(articles).cache()
    expected = articles.select("id", desk_label().alias("label"), held_out(1).alias("h")).where("label is null or h")
    assert found.select("id", "label").exceptAll(expected.select("id", "label")).isEmpty()
    assert found.count() == expected.count()
    labels = {r["label"] for r in articles.where(~held_out(1)).select(desk_label().alias("label")).distinct().collect()}
    assert {r["predicted_desk"] for r in found.select("predicted_desk").distinct().collect()} <= labels - {None}
    report = prediction_report(found).first()
    assert 1 - report["share_right"] < 0.5 * (1 - report["share_most_frequent"])
    again = fill_missing_desks(articles.repartition(5))
    assert again.exceptAll(found).isEmpty()


def test_without_desks_the_job_fails(spark):
    articles = read_articles(spark, data_root("odd"))
    with pytest.raises(ValueError, match="no article with a desk"):
        fill_missing_desks(articles.where(desk_label().isNull()))
