"""Near-duplicate vectors, found with a pivot-permutation index.

Every vector is described by its nearest reference points (pivots), in order.
Each pivot has a list of the vectors that name it; vectors of a list that share
enough pivots are candidates, and their cosine decides. A pair is compared in
the list of its first shared pivot only, so links can be counted without
writing them out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gazette.llm.storage import bound_batches
from gazette.operators.components import connected_components
from gazette.operators.sinks import store

NAMED_PIVOTS = 10  # nearest pivots that describe a vector
SHARED_PIVOTS = 2  # of which a pair of candidates has this many in common
LEAST_PIVOTS = 64
PIVOT_COSINE = 0.8  # pivots are no closer to each other, or a dense group would be torn apart by its own pivots
BLOCK_MEMBERS = 4_096
TILE = 512


def spread_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` unit vectors of the sample, none close to an earlier one."""
    chosen, free = [], np.ones(len(sample), dtype=bool)
    for i in range(len(sample)):
        if free[i] and len(chosen) < count:
            chosen.append(i)
            free[i:] &= sample[i:] @ sample[i] < PIVOT_COSINE
    return sample[chosen]


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Numbers of the pivots nearest to each vector, nearest first."""
    named = min(NAMED_PIVOTS, len(pivots))
    out = np.empty((len(vectors), named), dtype=np.int32)
    for at in range(0, len(vectors), TILE):
        near = -(vectors[at : at + TILE] @ pivots.T)
        top = np.argpartition(near, named - 1, axis=1)[:, :named]
        order = np.argsort(np.take_along_axis(near, top, axis=1), axis=1, kind="stable")
        out[at : at + TILE] = np.take_along_axis(top, order, axis=1)
    return out


def linked_members(
    vectors: np.ndarray, named: np.ndarray, weights: np.ndarray, blocks: np.ndarray | None, pivot: int, least: float
) -> tuple[np.ndarray, np.ndarray]:
    """Links of each member of a pivot's list, counted with weights, and the first member it is joined with.

    Compares all members with each other or, given their ``blocks``, only those of different blocks.
    """
    _, places = np.unique(named, return_inverse=True)
    marks = np.zeros((len(vectors), places.max() + 1), dtype=np.float32)
    np.put_along_axis(marks, places.reshape(named.shape), 1, axis=1)
    before = marks[:, : np.searchsorted(np.unique(named), pivot)]
    enough = min(SHARED_PIVOTS, named.shape[1])
    links, groups = np.zeros(len(vectors), dtype=np.int64), np.arange(len(vectors))
    for at in range(0, len(vectors), TILE):
        rows = slice(at, at + TILE)
        found = marks[rows] @ marks.T >= enough
        found &= before[rows] @ before.T == 0  # else an earlier pivot's list has the pair
        if blocks is not None:
            found &= blocks[rows, None] != blocks
        if not found.any():
            continue
        found &= vectors[rows] @ vectors.T >= least
        found[np.arange(len(found)), np.arange(at, at + len(found))] = False
        links[rows] += found @ weights
        for i in np.flatnonzero(found.any(axis=1)):
            near = groups[found[i]]
            apart = near[near != groups[at + i]]
            if len(apart):
                joined = np.append(np.unique(apart), groups[at + i])
                groups[np.isin(groups, joined)] = joined.min()
    return links, groups


def near_vector_groups(
    vectors: DataFrame,
    least_cosine: float = 0.93,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """Link vectors of the same label whose cosine is ``least_cosine`` or more.

    Returns one row per vector: ``vec_id``, ``n_links`` (others linked with it
    directly), ``component_id`` (smallest id reachable over links, its own
    included) and ``kept``, true for the vector that stays for its group.

    A pair is found if it shares two of ten pivots; above 0.93 that misses
    fewer than one pair in a hundred. The pivots are taken from a sample whose
    size grows with the square root of the table. Equal vectors are compared
    once, whatever their number.

    Vectors that are null, zero or hold a null or a component that is no finite
    number link with nothing, nor do those with a null label or id, or of
    another length. Rows with the same id each count as a
    vector, and their groups are one. A null id has
    a null ``component_id`` and is kept. An empty table gives an empty result;
    other columns are ignored.
    """
    spark = vectors.sparkSession
    vector, label = F.col(f"`{vector_column}`").cast("array<double>"), F.col(f"`{label_column}`")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = F.col(f"`{id_column}`").isNotNull() & label.isNotNull() & finite & F.exists(vector, lambda x: x != 0)
    rows = store(
        vectors.select(F.col(f"`{id_column}`").alias("vec_id"), label.alias("label"), F.when(valid, vector).alias("vector")),
        "near-vectors",
    )
    usable = rows.where("vector is not null")
    widths = usable.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    width, count = widths or (0, 0)
    wanted = max(LEAST_PIVOTS, math.isqrt(count))
    sample = usable.where(F.size("vector") == width).orderBy(F.xxhash64("vec_id", "vector")).limit(4 * wanted)
    sample = np.array([r["vector"] for r in sample.select("vector").toLocalIterator()])
    sample = sample.reshape(len(sample), width)
    pivots = spark.sparkContext.broadcast(spread_pivots(_unit(sample), wanted))
    kind, labels = (rows.schema[c].dataType.simpleString() for c in ("vec_id", "label"))

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("vector")
            sizes = pc.list_value_length(column).to_numpy()
            units, named = np.empty(len(sizes), dtype=object), np.empty(len(sizes), dtype=object)
            for size in np.unique(sizes):
                at = np.flatnonzero(sizes == size)
                unit = _unit(column.take(pa.array(at)).flatten().to_numpy().reshape(-1, size))
                # Vectors of an unusual length all name the first pivot and meet in its list.
                near = nearest_pivots(unit, pivots.value) if size == width else np.zeros((len(at), 1), dtype=np.int32)
                for i, u, p in zip(at, unit, near):
                    units[i], named[i] = u.tobytes(), p
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id"),
                    batch.column("label"),
                    pa.array(sizes, pa.int32()),
                    pa.array(units, pa.binary()),
                    pa.array(named, pa.list_(pa.int32())),
                ],
                names=["vec_id", "label", "width", "unit", "pivots"],
            )

    described_rows = store(
        bound_batches(usable).mapInArrow(described, f"vec_id {kind}, label {labels}, width int, unit binary, pivots array<int>")
        .withColumn("print", F.md5("unit")),
        "near-vectors",
    )
    same = ["label", "width", "print"]
    classes = store(
        described_rows.groupBy(*same).agg(
            F.min("vec_id").alias("member"),
            F.count("*").alias("weight"),
            F.min(F.struct("unit", "pivots")).alias("v"),
        ).select(*same, "member", "weight", "v.*"),
        "near-vectors",
    )
    places = classes.withColumn("pivot", F.explode("pivots"))
    place = ["label", "width", "pivot"]
    blocks = places.groupBy(*place).agg(F.ceil(F.count("*") / BLOCK_MEMBERS).cast("int").alias("blocks"), F.count("*").alias("n"))
    members = (
        places.join(blocks.where("n > 1").drop("n"), place)
        .withColumn("block", F.pmod(F.xxhash64("print"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            *place, "print", "member", "weight", "unit", "pivots", "block",
            F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b"),
        )
    )

    def linked(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        units = np.frombuffer(b"".join(group.column("unit").to_pylist())).reshape(len(group), -1)
        named = np.array(group.column("pivots").to_pylist())
        links, first = linked_members(
            units,
            named,
            group.column("weight").to_numpy(),
            group.column("block").to_numpy() if group.column("a")[0] != group.column("b")[0] else None,
            group.column("pivot")[0].as_py(),
            least_cosine,
        )
        ids = group.column("member")
        found = group.select(same).append_column("u", ids).append_column("v", ids.take(pa.array(first)))
        return found.append_column("n", pa.array(links)).filter(pa.array(links > 0))

    links = store(
        members.groupBy(*place, "a", "b").applyInArrow(
            linked, f"label {labels}, width int, print string, u {kind}, v {kind}, n long"
        ),
        "near-vectors",
    )
    counts = links.groupBy(*same).agg(F.sum("n").alias("links"))
    components = connected_components(links).withColumnRenamed("node", "member")
    classes = (
        classes.select(*same, "member", "weight")
        .join(counts, same, "left")
        .join(components, "member", "left")
        .select(
            *same,
            (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
            F.coalesce("component", "member").alias("component_id"),
        )
    )
    found = described_rows.select("vec_id", *same).join(classes, same).select("vec_id", "n_links", "component_id")
    alone = rows.where("vector is null").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return found.union(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors scaled to length 1; the largest component is taken out first, so none overflows."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True, initial=1e-300) + 0.0
    return vectors / np.sqrt((vectors**2).sum(axis=1, keepdims=True))
