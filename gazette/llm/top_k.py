"""Exact top-k search by inner product with a table of pivot distances.

The distances of all vectors to a few pivots are computed once. By the
triangle inequality the largest difference between two rows of that table is
the least distance their vectors can have, which bounds their inner product
from above. Candidates are scored in the order of their bounds until no bound
reaches the k-th best score, so the result is that of a full search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gazette.operators.sinks import store

PIVOTS = 32
PIVOT_SAMPLE = 4_000  # vectors among which the pivots are chosen
QUERY_BLOCK = 1_024
CANDIDATE_BLOCK = 16_384


def choose_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Vectors far from each other: each next one is farthest from those before."""
    if not len(sample):
        return sample
    chosen = [0]
    near = ((sample - sample[0]) ** 2).sum(axis=1)
    while len(chosen) < min(count, len(sample)):
        chosen.append(int(near.argmax()))
        near = np.minimum(near, ((sample - sample[chosen[-1]]) ** 2).sum(axis=1))
    return sample[chosen]


def _matrix(rows: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of numbers; shorter ones end in zeros."""
    values = [np.asarray(r, dtype=np.float64) for r in rows.to_pylist()]
    out = np.zeros((len(values), width))
    for row, v in zip(out, values):
        row[: len(v)] = v
    return out


def best_matches(
    query: np.ndarray,
    query_pivots: np.ndarray,
    vectors: np.ndarray,
    pivots: np.ndarray,
    norms: np.ndarray,
    skip: np.ndarray,
    ids: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the ``k`` best scores among ``vectors`` and the scores; ties go to smaller ids."""
    least, apart = np.zeros(len(vectors), dtype=np.float32), np.empty(len(vectors), dtype=np.float32)
    for column, own in zip(pivots, query_pivots.astype(np.float32)):
        np.abs(np.subtract(column, own, out=apart), out=apart)
        np.maximum(least, apart, out=least)
    bound = (float(query @ query) + norms - least.astype(np.float64) ** 2) / 2
    # Single precision halves the work; its error, far below this, must not hide a candidate.
    farthest = max(float(pivots.max(initial=0)), float(query_pivots.max(initial=0)))
    bound += 1e-6 * (1 + farthest**2)
    bound[skip] = -np.inf
    rows, scores = np.empty(0, dtype=np.int64), np.empty(0)
    chunk, worst = max(4 * k, 256), -np.inf
    while True:
        # The next candidates in bound order, as long as their bounds reach the k-th best score.
        waiting = np.flatnonzero((bound >= worst) & (bound > -np.inf))
        if not len(waiting):
            break
        if len(waiting) > chunk:
            waiting = waiting[np.argpartition(-bound[waiting], chunk)[:chunk]]
        rows = np.concatenate([rows, waiting])
        # Most of a block is faster to score in place than to gather first.
        products = (vectors @ query)[waiting] if 8 * len(waiting) > len(vectors) else vectors[waiting] @ query
        scores = np.concatenate([scores, np.rint(products)])
        bound[waiting] = -np.inf
        if len(scores) >= k:
            worst = np.partition(scores, -k)[-k]
        chunk = len(vectors)
    rows, scores = rows[scores >= worst], scores[scores >= worst]
    order = np.lexsort((ids[rows], -scores))[:k]
    return rows[order], scores[order]


def exact_top_k(
    vectors: DataFrame, is_query: Column, k: int = 20, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query row.

    ``vector_column`` holds arrays of whole numbers; sums must stay below
    2 ** 53. Queries are the rows where ``is_query`` holds, candidates all
    rows with another id. Returns ``query_id``, ``rank`` from 1, the
    candidate's id as ``vec_id``, and ``score``; equal scores go to the smaller
    id, and a query has fewer rows if there are fewer candidates.

    Rows with a null id, or whose vector is null or holds a null, take no part.
    Of rows with the same id each is a candidate. Shorter vectors count as
    filled with zeros. Other columns are ignored.

    Blocks of queries meet blocks of candidates, each pair in a task of its own
    and of bounded size.
    """
    spark = vectors.sparkSession
    vector, ident = F.col(f"`{vector_column}`"), F.col(f"`{id_column}`")
    valid = ident.isNotNull() & vector.isNotNull() & ~F.exists(vector, lambda x: x.isNull())
    rows = store(
        vectors.where(valid).select(
            ident.alias("id"), vector.cast("array<bigint>").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("query")
        ),
        "top-k",
    )
    sizes = rows.agg(F.count("*"), F.sum(F.col("query").cast("long")), F.max(F.size("vector"))).first()
    count, queries, width = (x or 0 for x in sizes)
    sample = rows.orderBy(F.xxhash64("id", "vector")).select("vector").limit(PIVOT_SAMPLE).toArrow()
    pivots = spark.sparkContext.broadcast(choose_pivots(_matrix(sample.column("vector"), width), PIVOTS))

    def distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("vector"), width)
            table = np.sqrt(np.stack([((x - p) ** 2).sum(axis=1) for p in pivots.value], axis=1)) if len(x) else x
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(list(table), pa.list_(pa.float64()))], names=["id", "vector", "query", "pivots"]
            )

    kind = rows.schema["id"].dataType.simpleString()
    table = store(
        rows.mapInArrow(distances, f"id {kind}, vector array<bigint>, query boolean, pivots array<double>"), "top-k"
    )
    query_blocks, candidate_blocks = -(-queries // QUERY_BLOCK), -(-count // CANDIDATE_BLOCK)

    def dealt(rows: DataFrame, own: str, blocks: int, other: str, others: int, asks: bool) -> DataFrame:
        """Each row in its block, once for every block of the other side."""
        block = F.pmod(F.xxhash64("id"), F.lit(max(blocks, 1))).cast("int")
        each = F.explode(F.sequence(F.lit(0), F.lit(max(others, 1) - 1)))
        return rows.select("id", "vector", "pivots", F.lit(asks).alias("asks"), block.alias(own), each.alias(other))

    both = dealt(table.where("query"), "q", query_blocks, "c", candidate_blocks, True).unionByName(
        dealt(table, "c", candidate_blocks, "q", query_blocks, False)
    )

    def search(group: pa.Table) -> pa.Table:
        asks = group.column("asks").to_numpy(zero_copy_only=False)
        vectors, table = _matrix(group.column("vector"), width), _matrix(group.column("pivots"), len(pivots.value))
        ids = group.column("id").to_numpy(zero_copy_only=False)
        candidates = np.flatnonzero(~asks)
        x, own, columns = vectors[candidates], ids[candidates], np.ascontiguousarray(table[candidates].T, dtype=np.float32)
        norms = (x**2).sum(axis=1)
        found = []
        for i in np.flatnonzero(asks):
            at, scores = best_matches(vectors[i], table[i], x, columns, norms, own == ids[i], own, k)
            found += [(ids[i], own[a], int(s)) for a, s in zip(at, scores)]
        types = [group.schema.field("id").type] * 2 + [pa.int64()]
        return pa.table(
            [pa.array([f[i] for f in found], t) for i, t in enumerate(types)], names=["query_id", "vec_id", "score"]
        )

    matches = both.groupBy("q", "c").applyInArrow(search, f"query_id {kind}, vec_id {kind}, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = matches.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
