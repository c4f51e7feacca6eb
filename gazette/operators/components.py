"""Connected components of a graph whose edges are spread over the cluster."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gazette.operators.sinks import store


class UnionFind:
    """Disjoint sets; the smallest member leads its set."""

    def __init__(self):
        self.parent: dict = {}

    def find(self, x):
        root = x
        while (up := self.parent.get(root, root)) != root:
            root = up
        while x != root:
            self.parent[x], x = root, self.parent.get(x, x)
        return root

    def union(self, a, b) -> bool:
        """Join two sets; False if they were one already."""
        a, b = self.find(a), self.find(b)
        if a == b:
            return False
        self.parent[max(a, b)] = min(a, b)
        self.parent.setdefault(min(a, b), min(a, b))
        return True


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each batch of edges by one edge from every node to the smallest it is joined with."""
    for batch in batches:
        sets = UnionFind()
        for a, b in zip(*(c.to_pylist() for c in batch.columns)):
            sets.union(a, b)
        rows = [(x, r) for x in sets.parent if (r := sets.find(x)) != x]
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[i] for r in rows], batch.schema.types[i]) for i in range(2)], names=["u", "v"]
        )


def _nearest(edges: DataFrame) -> DataFrame:
    """Edges (u, v) with the smallest v of each u; a hot u is summed up before the shuffle."""
    return edges.join(edges.groupBy("u").agg(F.min("v").alias("m")), "u")


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from each node of ``edges`` (columns ``u``, ``v``).

    Returns ``node`` and ``component`` for every node that has a smaller one in
    its component; all others lead their own. Edges with a null end or equal
    ends say nothing and are left out.

    Batches of edges are first contracted by union-find. Then two steps
    alternate until nothing changes: every node passes its larger neighbours
    on to its smallest one, and its smaller neighbours likewise. That takes
    about the logarithm of the longest path in rounds and never gathers the
    neighbours of a node in one place. Each round starts from a stored table.
    """
    kind = edges.schema["u"].dataType.simpleString()
    edges = edges.select("u", "v").where("u <> v").mapInArrow(_contract, f"u {kind}, v {kind}")
    edges = store(edges.distinct(), "components")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = state
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _nearest(both).where("v > u").select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct()
        small = _nearest(large)
        small = small.select("u", F.col("m").alias("v")).union(small.where("v <> m").select("v", "m"))
        edges = store(small.distinct(), "components")
