"""Versions of articles over deliveries made up for the test."""

import datetime
import json

from gazette.operators.history import article_history
from gazette.operators.payloads import classify_payloads

PATH = "raw/harbor/2023/01.json"


def _payload(**words):
    return json.dumps({"response": {"docs": [{"_id": i.rstrip("_"), "snippet": w} for i, w in words.items()]}})


def test_versions_follow_changes_gaps_and_returns(spark):
    payloads = [
        _payload(a="one", b="same", c="x"),
        _payload(a="two", b="same", a_="three"),  # of an id given twice the last counts
        "{",  # a bad delivery ends nothing
        _payload(a="three", b="same", c="x"),
        _payload(b="same", c="y"),
    ]
    at = [datetime.datetime(2023, 2, day) for day in (1, 2, 3, 4, 4)]
    rows = [(i, "harbor", PATH, at[i], p) for i, p in enumerate(payloads)]
    table = spark.createDataFrame(rows, "delivery_id long, feed string, file_path string, received_at timestamp_ntz, payload string")
    found = article_history(classify_payloads(table)).select("id", "version", "delivery_id", "valid_from", "valid_to", "snippet")
    assert sorted(map(tuple, found.collect())) == [
        ("a", 1, 0, at[0], at[1], "one"),
        ("a", 2, 1, at[1], at[4], "three"),
        ("b", 1, 0, at[0], None, "same"),
        ("c", 1, 0, at[0], at[1], "x"),
        ("c", 2, 3, at[3], at[4], "x"),
        ("c", 3, 4, at[4], None, "y"),
    ]
    assert article_history(classify_payloads(table.where("false"))).count() == 0
