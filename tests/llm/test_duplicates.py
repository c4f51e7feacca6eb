"""Near duplicates, components and line dedup against brute force."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from gazette.llm import line_dedup, near_duplicates, shingles
from gazette.operators import components
from tests.llm.samples import documents, no_documents, prose


def _set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def _groups(rows, percent):
    sets, joined = [(i, _set(t)) for i, t in rows], components.UnionFind()
    for i, a in sets:
        for j, b in sets:
            if i < j and a and b and 100 * len(a & b) >= percent * len(a | b):
                joined.union(i, j)
    return {(i, len(s), joined.find(i)) for i, s in sets}


def test_groups_equal_brute_force(spark):
    draw, rows = random.Random(3), []
    for family in range(12):
        words = prose(family, 150).split()
        for copy in range(9):
            changed = list(words)
            for _ in range(copy):
                changed[draw.randrange(150)] = f"w{draw.randrange(1000)}"
            rows.append((len(rows) * 7 % 109, " ".join(changed)))
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), 80).collect()
    assert {tuple(r)[:3] for r in found} == _groups(rows, 80)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)


def test_crowded_buckets_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_MEMBERS", 4)
    rows = [(i, prose(1, 200) + f" extra{i}") for i in range(30)]
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["component_id"] for r in found} == {0} and len(found) == 30


def test_odd_rows(spark):
    found = {r["doc_id"]: r for r in near_duplicates.near_duplicate_groups(documents(spark)).collect()}
    assert [found[i]["n_shingles"] for i in (2, 3, 4, 7)] == [0, 0, 0, 1]
    assert [found[i]["component_id"] for i in (1, 2, 5, 6, 9, 10)] == [1, 2, 5, 5, 1, 1]
    assert near_duplicates.near_duplicate_groups(no_documents(spark)).count() == 0
    nameless = near_duplicates.near_duplicate_groups(documents(spark).selectExpr("cast(null as long) doc_id", "text"))
    assert all(r["kept"] and r["component_id"] is None for r in nameless.collect())


def test_signature_estimates_similarity():
    values = shingles.mix(np.arange(3_000, dtype=np.uint64))
    for shared in (500, 1_000, 1_900):
        a, b = values[:2_000], values[2_000 - shared : 4_000 - shared][:2_000]
        b = np.concatenate([values[:shared], shingles.mix(np.arange(10_000, 12_000 - shared, dtype=np.uint64))])
        same = np.mean(shingles.super_minhash(a, 1_024) == shingles.super_minhash(b, 1_024))
        assert abs(same - shared / (4_000 - shared)) < 0.06


def test_very_long_words_and_segments(monkeypatch):
    text = (prose(4, 3_000) + " " + "x" * 5_000 + " " + prose(5, 100)).encode()
    whole = shingles.shingle_set(text)
    monkeypatch.setattr(shingles, "SEGMENT", 6_000)
    assert (shingles.shingle_set(text) == whole).all()


def test_components_of_a_long_path_and_a_star(spark):
    path = [(i, i + 1) for i in range(1, 60)]
    star = [(500, 501 + i) for i in range(40)]
    edges = spark.createDataFrame([*path, *star, (7, 7), (None, 3)], "u long, v long").repartition(9)
    found = {r["node"]: r["component"] for r in components.connected_components(edges).collect()}
    assert found == {i: 1 for i in range(2, 61)} | {501 + i: 500 for i in range(40)}


def test_alignment_pairs_equal_lines_in_order():
    draw = random.Random(5)
    for _ in range(200):
        a, b = ([draw.randrange(12) for _ in range(draw.randrange(15))] for _ in range(2))
        pairs = line_dedup.align(a, b)
        assert all(a[i] == b[j] for i, j in pairs)
        assert all(p[0] < q[0] and p[1] < q[1] for p, q in zip(pairs, pairs[1:]))
    assert line_dedup.align([1, 2, 3, 9, 4], [7, 1, 2, 3, 4]) == [(0, 1), (1, 2), (2, 3), (4, 4)]


def test_shared_passages_stay_in_the_first_document_only(spark):
    passage = "\n".join(prose(i, 12) for i in (20, 21))
    rows = [(3, f"own start\n{passage}\nThe end."), (1, f"{passage}\nThe end."), (2, "fresh words\nThe end."), (4, passage), (5, None), (6, "")]
    found = line_dedup.remove_shared_blocks(spark.createDataFrame(rows, "doc_id long, text string"))
    texts = {r["doc_id"]: (r["text"], r["removed_lines"]) for r in found.collect()}
    assert texts == {
        1: (f"{passage}\nThe end.", None),
        2: ("fresh words\nThe end.", None),
        3: ("own start", [1, 2, 3]),
        4: ("", [0, 1]),
        5: (None, None),
        6: ("", None),
    }
    assert line_dedup.remove_shared_blocks(documents(spark)).count() == documents(spark).count()
    assert line_dedup.remove_shared_blocks(no_documents(spark)).count() == 0


def test_every_repeated_passage_goes_in_any_order(spark):
    """Passages of short lines, moved, repeated and dealt over documents, stay only where they come first."""
    draw, rows, expected, seen = random.Random(8), [], {}, set()
    passages = ["\n".join(f"line {p} {n} of this passage" for n in range(draw.randint(2, 4))) for p in range(25)]
    for doc in range(30):
        parts = [draw.choice(passages) for _ in range(draw.randint(1, 8))]
        own = [f"only here {doc} {i}" for i in range(len(parts))]
        rows.append((doc, "\n".join(f"{o}\n{p}" for o, p in zip(own, parts))))
        expected[doc] = "\n".join(o if p in seen else f"{o}\n{p}" for o, p in zip(own, parts))
        seen |= set(parts)
    found = line_dedup.remove_shared_blocks(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["doc_id"]: r["text"] for r in found.collect()} == expected


def test_passages_go_that_cross_or_overlap_other_common_lines(spark):
    passage, tail = prose(30, 12).replace(".", ""), "five words close the passage"
    rows = [
        (1, f"Read more\n{passage}"),
        (2, f"{passage}\nown line\nRead more"),
        (3, f"{passage}\nseven more words stand in this line\nown\nseven more words stand in this line\n{tail}"),
        (4, f"{passage}\nseven more words stand in this line\n{tail}"),
    ]
    found = line_dedup.remove_shared_blocks(spark.createDataFrame(rows, "doc_id long, text string"))
    texts = {r["doc_id"]: r["text"] for r in found.collect()}
    assert texts[1] == rows[0][1]
    assert texts[2] == "own line\nRead more"
    assert texts[4] == ""


def test_passages_inside_a_line_go_and_the_rest_stays_as_it_is(spark):
    passage = "The old mill by the river was sold to seven farmers. They keep their sheep in it now."
    rows = [
        (1, f"First line.\n{passage} More of the first text."),
        (2, f"Who owns it?  {passage} Say why!\n\n  Next line. \n{passage}\nLast. {passage}"),
    ]
    found = line_dedup.remove_shared_blocks(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {tuple(r) for r in found.select("doc_id", "text", F.col("removed_lines").cast("string")).collect()} == {
        (*rows[0], None),
        (2, "Who owns it?  Say why!\n\n  Next line. \nLast.", "[0, 3, 4]"),
    }


def test_runs_cover_every_line_of_a_long_enough_block():
    draw = random.Random(4)
    for _ in range(100):
        words = np.array([draw.randrange(9) for _ in range(draw.randrange(12))], dtype=np.int64)
        lines = np.array([draw.randrange(1 << 40) for _ in words], dtype=np.int64)
        runs = line_dedup.run_hashes(lines, words, 10)
        assert bool(len(runs)) == (words.sum() >= 10)
        inside = np.concatenate([[5, 6], lines, [7]]), np.concatenate([[3, 0], words, [2]])
        assert np.isin(runs, line_dedup.run_hashes(*inside, 10)).all()


def test_columns_of_any_name_stay_with_their_rows(spark):
    names = ["doc", "print", "a.b", "line", "_removed", "removed_lines"]
    table = documents(spark).select("doc_id", "text", *(F.concat(F.lit(f"{c}-"), "doc_id").alias(c) for c in names))
    found = line_dedup.remove_shared_blocks(table)
    assert found.columns == ["doc_id", "text", *names]
    rows = found.collect()
    assert len(rows) == table.count() and any(r["removed_lines"] for r in rows)
    assert all(list(r)[2:-1] == [f"{c}-{r['doc_id']}" for c in names[:-1]] for r in rows)
