"""Suggested tags and unified ids on small rows, odd ones included."""

from gazette.operators.identity import unify_ids
from gazette.operators.subjects import suggest_tags

ARTICLES = "id string, headline_main string, lead_paragraph string, keywords_raw array<struct<name:string,value:string>>"


def test_suggest_tags(spark):
    tag = lambda name, value: {"name": name, "value": value}
    long_name = "Society for the Study of Very Old Maps"
    rows = [
        ("a", None, None, [tag("person", "LEE, Ann"), tag("place", "Oslo"), tag("organization", long_name), tag("subject", "Maps")]),
        ("b", "Oslo's Lee; Ann!", "maps", [tag("place", "oslo"), tag(None, "x"), tag("person", None), tag("person", "...")]),
        ("b", "Oslo's Lee; Ann!", "maps", None),
        ("c", "In Oslo, Lee", "Ann joins the society for the study of very old maps", []),
        ("d", "", "Oslofjord", None),
        (None, "Oslo", "Bergen", [tag("place", "Bergen")]),
        ("e", "BERGEN and Oslo", None, None),
    ]
    found = {tuple(r) for r in suggest_tags(spark.createDataFrame(rows, ARTICLES)).collect()}
    assert found == {
        ("b", "person", "lee ann", 1),
        ("c", "place", "oslo", 2),
        ("c", "organization", long_name.lower(), 1),
        ("e", "place", "oslo", 2),
    }
    assert suggest_tags(spark.createDataFrame([], ARTICLES)).count() == 0


def test_mentions_of_tags_are_not_shuffled(spark):
    rows = [(f"a{i}", "Oslo and Bergen", None, [{"name": "place", "value": "Oslo"}] if i % 2 else None) for i in range(50)]
    found = suggest_tags(spark.createDataFrame(rows, ARTICLES))
    assert sorted(map(tuple, found.collect())) == sorted((f"a{i}", "place", "oslo", 25) for i in range(0, 50, 2))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan.split("FlatMapCoGroupsInArrow")[0]


def test_unify_ids(spark):
    chain = [(f"n{i:03}", f"u{i + d}") for i in range(100) for d in (0, 1)]
    rows = [("b", "x"), ("a", "x"), ("a", "x"), ("c", " "), ("d", " "), ("e", None), ("f", ""), ("g", ""), (None, "x"), ("h", "X"), *chain]
    found = {r["id"]: (r["article_id"], r["n_ids"]) for r in unify_ids(spark.createDataFrame(rows, "id string, web_url string")).collect()}
    expected = {"a": ("a", 2), "b": ("a", 2), **{x: (x, 1) for x in "cdefgh"}, **{f"n{i:03}": ("n000", 100) for i in range(100)}}
    assert found == expected
    assert unify_ids(spark.createDataFrame([], "id string, web_url string")).count() == 0
