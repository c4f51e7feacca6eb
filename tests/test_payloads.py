"""Envelope statuses, latest delivery per path, and document flattening."""

import datetime

import pytest

from gazette.operators import payloads as P
from gazette.schemas import ARTICLE_COLUMNS

T0 = datetime.datetime(2024, 1, 1)

# Payload texts made up for the test, one per envelope case.
CASES = [
    ('{"response":{"docs":[{"_id":"a"},{"_id":"b"}]}}', "ok", 2),
    ('{"x":1}', "missing_response", 0),
    ('{"response":null}', "missing_response", 0),
    ('{"response":{}}', "missing_docs", 0),
    ('{"response":{"docs":null}}', "missing_docs", 0),
    ('{"response":{"docs":{"a":1}}}', "missing_docs", 0),
    ('{"response":"text"}', "missing_docs", 0),
    ('{"response":{"docs":[]}}', "empty", 0),
    ('{"response":{"docs":[{"_id":"z"},{"_id', "malformed", 0),
    ('{"response":{"docs":[null]}}', "malformed", 0),
    ('{"response":{"docs":[{"_id":"a"}]}} trailing', "malformed", 0),
    ('{"response":{"docs":[{}]}}{"response":{"docs":[{}]}}', "malformed", 0),
    ("", "malformed", 0),
    ("   ", "malformed", 0),
    ('  {"status":"OK","response":{"docs":[{}],"meta":{}}}  ', "ok", 1),
    ('{"error":{"code":429}}', "missing_response", 0),
]


def deliveries(spark, rows):
    return spark.createDataFrame(rows, "delivery_id BIGINT, feed STRING, file_path STRING, received_at TIMESTAMP, payload STRING")


def test_envelope_statuses(spark):
    rows = [(i, "f", f"raw/f/2022/{(i % 12) + 1:02d}.json", T0, text) for i, (text, _, _) in enumerate(CASES)]
    got = {r["delivery_id"]: (r["status"], r["n_docs"]) for r in P.validate_payloads(deliveries(spark, rows)).collect()}
    for i, (text, status, n) in enumerate(CASES):
        assert got[i] == (status, n), text


def test_copies_count_once_and_month_comes_from_path(spark):
    text = '{"response":{"docs":[{"_id":"a","pub_date":"2022-02-01T10:00:00+0000"}]}}'
    rows = [(1, "f", "raw/f/2022/01.json", T0, text)] * 2
    out = P.validate_payloads(deliveries(spark, rows)).collect()
    assert [(r["year"], r["month"], r["n_docs"]) for r in out] == [(2022, 1, 1)]


def test_latest_delivery_per_path_wins_even_when_bad(spark):
    ok = '{"response":{"docs":[{"_id":"a"}]}}'
    rows = [
        (1, "f", "raw/f/2022/01.json", T0, ok),
        (2, "f", "raw/f/2022/01.json", T0 + datetime.timedelta(days=3), '{"response":{"docs":[]}}'),
        (3, "f", "raw/f/2022/02.json", T0, ok),
        (4, "f", "raw/f/2022/02.json", T0, ok),
        (4, "f", "raw/f/2022/02.json", T0, ok),
    ]
    status = {r["file_path"]: (r["delivery_id"], r["status"]) for r in P.conversion_status(deliveries(spark, rows)).collect()}
    assert status == {"raw/f/2022/01.json": (2, "empty"), "raw/f/2022/02.json": (4, "ok")}
    flat = P.flatten_articles(deliveries(spark, rows)).collect()
    assert [(r["file_path"], r["position"]) for r in flat] == [("raw/f/2022/02.json", 0)]


def _flatten_one(spark, doc):
    df = spark.createDataFrame([(doc,)], "doc STRING")
    return P.flatten_documents(df).collect()[0]


def test_empty_document_gives_nulls_and_defaults(spark):
    row = _flatten_one(spark, "{}")
    assert row["keywords"] == "[]" and row["multimedia_count"] == 0
    others = [c for c in ARTICLE_COLUMNS if c not in ("keywords", "multimedia_count")]
    assert all(row[c] is None for c in others)


@pytest.mark.parametrize(
    "doc,column,value",
    [
        ('{"headline":null,"byline":[],"word_count":7}', "word_count", 7),
        ('{"headline":null,"byline":[],"word_count":7}', "headline_main", None),
        ('{"headline":null,"byline":[],"word_count":7}', "byline_original", None),
        ('{"headline":"plain text"}', "headline_main", None),
        ('{"headline":{"main":"Hi","print_headline":"P","seo":"S"}}', "headline_seo", "S"),
        ('{"byline":{"original":"By A"}}', "byline_original", "By A"),
        ('{"multimedia":[{},{}]}', "multimedia_count", 2),
        ('{"multimedia":{"a":1,"b":2,"c":3}}', "multimedia_count", 3),
        ('{"multimedia":null}', "multimedia_count", 0),
        ('{"keywords":null}', "keywords", "[]"),
        ('{"keywords":null}', "keywords_raw", None),
        ('{"word_count":"1,204","_id":"x"}', "word_count", None),
        ('{"word_count":"1,204","_id":"x"}', "id", "x"),
        ('{"word_count":12.5}', "word_count", None),
        ('{"_id":5,"web_url":"u"}', "id", None),
        ('{"_id":5,"web_url":"u"}', "web_url", "u"),
        ('{"news_desk":"Caf\\u00e9 ","language":"es"}', "news_desk", "Café "),
    ],
)
def test_flatten_fields(spark, doc, column, value):
    assert _flatten_one(spark, doc)[column] == value


def test_keywords_kept_as_list_and_text(spark):
    row = _flatten_one(spark, '{"keywords":[{"name":"subject","value":"Trade","rank":1,"major":"N"}]}')
    assert row["keywords_raw"][0]["value"] == "Trade" and row["keywords_raw"][0]["rank"] == 1
    assert row["keywords"].startswith("[") and '"Trade"' in row["keywords"]


def test_documents_keep_position_and_repeats(spark):
    text = '{"response":{"docs":[{"_id":"a"},{"_id":"a"},{"x":1}]}}'
    docs = P.payload_documents(deliveries(spark, [(1, "f", "raw/f/2021/12.json", T0, text)])).orderBy("position").collect()
    assert [(r["position"], r["doc_id"], r["year"], r["month"]) for r in docs] == [
        (0, "a", 2021, 12),
        (1, "a", 2021, 12),
        (2, None, 2021, 12),
    ]


def test_payload_files_round_trip(spark, tmp_path):
    from gazette.sources import read_payload_files

    # Payload files made up for the test, in the raw archive layout.
    month = tmp_path / "feedA" / "2022"
    month.mkdir(parents=True)
    (month / "01.json").write_text('{"response":{"docs":[{"_id":"a"}]}}')
    (month / "02.json").write_text("")
    (month / "03.json").write_text('{"response":{"docs":[{"_id":"z"},{"_id')
    (month / "04.json").write_text('{\n  "response": {"docs": [{"_id": "b"},\n {"_id": "c"}]}\n}\n')
    files = read_payload_files(spark, f"{tmp_path}")
    got = {(r["month"], r["status"], r["n_docs"]) for r in P.validate_payloads(files).collect()}
    assert got == {(1, "ok", 1), (2, "malformed", 0), (3, "malformed", 0), (4, "ok", 2)}
    assert {r["feed"] for r in files.collect()} == {"feedA"}
    flat = P.flatten_articles(files).collect()
    assert sorted(r["id"] for r in flat) == ["a", "b", "c"]
    assert read_payload_files(spark, f"{tmp_path}/none").count() == 0


def test_month_files_with_drifting_types(spark, tmp_path):
    import pandas as pd

    from gazette.sources import read_month_files

    # Monthly files made up for the test: word_count as floats in one month,
    # as integers in the other, and a column that holds only NULLs.
    pd.DataFrame({"id": ["a", "b"], "word_count": [10.0, None], "language": [None, None]}).to_parquet(tmp_path / "2021-01.parquet")
    pd.DataFrame({"id": ["c"], "word_count": [7], "news_desk": ["X"]}).to_parquet(tmp_path / "2021-02.parquet")
    rows = read_month_files(spark, [str(tmp_path / "2021-01.parquet"), str(tmp_path / "2021-02.parquet")])
    assert rows.columns == ARTICLE_COLUMNS + ["year", "month"]
    got = sorted((r["id"], r["word_count"], r["news_desk"], r["month"]) for r in rows.collect())
    assert got == [("a", 10, None, 1), ("b", None, None, 1), ("c", 7, "X", 2)]
    assert dict(rows.dtypes)["word_count"] == "bigint"


def test_month_columns_without_a_usable_type(spark, tmp_path):
    import pandas as pd
    import pytest

    from gazette.sources import month_files, read_month_files

    # Tags stored as integers: harmless while all are NULL.
    nothing = pd.array([None], dtype="Int32")
    pd.DataFrame({"id": ["a"], "keywords_raw": nothing, "snippet": nothing}).to_parquet(tmp_path / "2021-01.parquet")
    rows = read_month_files(spark, month_files(spark, str(tmp_path)))
    assert rows.select("id", "keywords_raw", "snippet", "month").collect() == [("a", None, None, 1)]
    pd.DataFrame({"id": ["b"], "keywords_raw": [5]}).to_parquet(tmp_path / "2021-02.parquet")
    with pytest.raises(Exception, match="keywords_raw holds values"):
        read_month_files(spark, month_files(spark, str(tmp_path))).collect()


def test_folder_without_a_good_file_gives_an_empty_table(spark, tmp_path):
    from gazette.plans.conversion import convert_raw_files

    month = tmp_path / "feedA" / "2022"
    month.mkdir(parents=True)
    (month / "01.json").write_text("")
    found = convert_raw_files(spark, str(tmp_path))
    assert found.columns == ARTICLE_COLUMNS + ["year", "month"] and found.count() == 0
