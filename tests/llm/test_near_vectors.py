"""Near-duplicate vectors against a comparison of all pairs."""

import numpy as np

from gazette.llm import near_vectors
from gazette.operators.components import UnionFind

SCHEMA = "vec_id long, embedding array<float>, label int, pivot int, unit string, n long"


def _expected(rows, least=0.93):
    links, joined = {r[0]: 0 for r in rows}, UnionFind()
    usable = [r for r in rows if r[1] and r[2] is not None and None not in r[1] and np.isfinite(r[1]).all() and any(r[1])]
    for i, (a, x, label, *_) in enumerate(usable):
        for b, y, other, *_ in usable[:i]:
            if label == other and len(x) == len(y):
                x64, y64 = np.float32(x).astype(float), np.float32(y).astype(float)
                if x64 @ y64 / np.sqrt((x64 @ x64) * (y64 @ y64)) >= least:
                    links[a], links[b] = links[a] + 1, links[b] + 1
                    joined.union(a, b)
    return {i: (n, joined.find(i), joined.find(i) == i) for i, n in links.items()}


def _vectors():
    """Groups of near copies, equal vectors, strangers, and vectors that cannot be compared."""
    draw = np.random.default_rng(5)
    vectors = []
    for size in (1, 1, 1, 2, 5, 40):
        centre = draw.normal(size=16)
        vectors += [centre + draw.normal(size=16) * 0.1 * np.linalg.norm(centre) / 4 for _ in range(size)]
    vectors += [vectors[0]] * 6 + [vectors[0] * 3] + list(draw.normal(size=(150, 16)))
    rows = [(7 * i % 1009, v.tolist(), int(i % 9 == 0), 1, "x", 2) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [None] * 16, [float("nan")] * 16, [float("inf")] * 16, [1.0, 2.0], [1.0, 2.0], [1e-30] * 16]
    rows += [(2000 + i, v, 0, 1, "x", 2) for i, v in enumerate(odd)]
    return rows + [(3000, vectors[0].tolist(), None, 1, "x", 2)]


def _found(df):
    return {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in df.collect()}


def test_groups_equal_all_pairs(spark):
    rows = _vectors()
    assert _found(near_vectors.near_vector_groups(spark.createDataFrame(rows, SCHEMA))) == _expected(rows)


def test_crowded_lists_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "BLOCK_MEMBERS", 7)
    rows = _vectors()
    assert _found(near_vectors.near_vector_groups(spark.createDataFrame(rows, SCHEMA))) == _expected(rows)


def test_pairs_at_the_threshold_are_found(spark):
    draw = np.random.default_rng(1)
    a, noise = draw.normal(size=(2, 3_000, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    noise -= (noise * a).sum(axis=1, keepdims=True) * a
    b = 0.931 * a + np.sqrt(1 - 0.931**2) * noise / np.linalg.norm(noise, axis=1, keepdims=True)
    rows = [(i, v.tolist(), 1) for i, v in enumerate(np.concatenate([a, b]))]
    found = near_vectors.near_vector_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    assert found.where("n_links > 0").count() > 0.99 * len(rows)


def test_empty_table_and_null_ids(spark):
    table = spark.createDataFrame(_vectors(), SCHEMA)
    assert near_vectors.near_vector_groups(table.where("false")).count() == 0
    nameless = near_vectors.near_vector_groups(table.selectExpr("cast(null as long) vec_id", "embedding", "label"))
    assert {tuple(r) for r in nameless.collect()} == {(None, 0, None, True)}
