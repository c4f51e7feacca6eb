"""Fill-in-the-middle texts against plain string slicing, and the way back."""

import hashlib
import re

from gazette.llm.fill_in_middle import PieceTable, arrange, rearrange_documents, restore, restore_documents
from tests.llm.samples import documents, no_documents


def _sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _moved(doc_id, text):
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = _sha256(f"1:{doc_id}")
    one, two, moved, order = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
    if not text or re.search("<[PSM]>", text) or moved % 100 >= 90:
        return len(units), "plain", None, None, text
    first, second = sorted(x % (len(units) + 1) for x in (one, two))
    prefix, middle, suffix = ("".join(units[a:b]) for a, b in ((0, first), (first, second), (second, len(units))))
    if order % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_equal_slicing_and_come_back(spark):
    texts = ["a<P>b", "x<", "<S", "<P", "é", "日本 語!", "\r\n\x00 a1b2"] * 12
    extra = spark.createDataFrame([(100 + i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    docs = documents(spark).select("doc_id", "text").union(extra)
    moved = rearrange_documents(docs)
    found = moved.join(restore_documents(moved).selectExpr("doc_id", "form", "text old").distinct(), ["doc_id", "form"])
    expected = sorted((r["doc_id"], r["text"] or "") for r in docs.collect())
    rows = sorted(found.collect(), key=lambda r: r["doc_id"])
    assert [(r["doc_id"], r["old"]) for r in rows] == expected
    for row, (doc_id, text) in zip(rows, expected):
        assert (row["n"], row["form"], row["prefix_chars"], row["middle_chars"], row["text"]) == _moved(doc_id, text)
        assert row["text_sha256"] == _sha256(row["text"])
    assert {r["form"] for r in rows} == {"plain", "psm", "spm"}


def test_empty_table_and_null_ids(spark):
    assert rearrange_documents(no_documents(spark)).count() == 0
    nameless = rearrange_documents(spark.sql("select cast(null as long) doc_id, 'a b' text from range(2)")).collect()
    assert len(nameless) == 2 and nameless[0] == nameless[1]


def test_pieces_that_were_cut_can_be_cut_again():
    table = PieceTable([(b"hello ", 0, 6), (b"wide world", 5, 5)])
    parts = table.cut(3, 8)
    assert [p.text() for p in parts] == [b"hel", b"lo wo", b"rld"]
    assert [p.text() for p in parts[1].cut(1, 1)] == [b"l", b"", b"o wo"]
    for form in ("psm", "spm"):
        assert restore(arrange(parts, form).text(), form).text() == b"hello world"
