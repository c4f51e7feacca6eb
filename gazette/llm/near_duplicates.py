"""Near-duplicate documents: SuperMinHash banding, checks on full sets, grouping.

Texts with equal shingle sets form one class, found by a fingerprint, and only
classes are compared. Classes that share a band of signature slots meet in a
bucket, where their full sets are intersected. A bucket reports no more links
than it takes to join its members, and a crowded one is compared block by
block, so no group of copies is gathered in one place or expanded into pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gazette.llm.shingles import band_keys, mix, shingle_set, super_minhash
from gazette.llm.storage import bound_batches
from gazette.llm.tokens import text_slices, utf8_texts
from gazette.operators.common import broadcast_if_small
from gazette.operators.components import UnionFind, connected_components
from gazette.operators.sinks import store

SLOTS = 256
BAND_ROWS = 8  # 32 bands: a pair of similarity 0.85 is missed once in 25,000, one of 0.8 once in 360
BLOCK_MEMBERS = 512
BLOCK_SHINGLES = 2_000_000


def _features(width: int):
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                sizes, prints, checks, bands = [], [], [], []
                for text in utf8_texts(part.column("text")):
                    shingles = shingle_set(text, width)
                    sizes.append(len(shingles))
                    prints.append(int(mix(shingles).sum(dtype=np.uint64).astype(np.int64)))
                    checks.append(int(mix(~shingles).sum(dtype=np.uint64).astype(np.int64)))
                    keys = band_keys(super_minhash(shingles, SLOTS), BAND_ROWS) if len(shingles) else shingles
                    bands.append(keys.view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.array(sizes, pa.int64()),
                        pa.array(prints, pa.int64()),
                        pa.array(checks, pa.int64()),
                        pa.array(bands, pa.list_(pa.int64())),
                    ],
                    names=["doc_id", "n_shingles", "print", "check", "bands"],
                )

    return features


def _sets(width: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                found = [shingle_set(t, width).tobytes() for t in utf8_texts(part.column("text"))]
                yield pa.RecordBatch.from_arrays(
                    [part.column("member"), pa.array(found, pa.binary())], names=["member", "shingles"]
                )

    return sets


def link_sets(
    members: list, sets: list[np.ndarray], blocks: np.ndarray, percent: int
) -> list[tuple]:
    """Links that join all members whose similarity reaches ``percent``, directly or over others.

    Compares members of one block with each other, or those of two blocks
    across. Pairs that are already joined are not compared again.
    """
    two = blocks.min() != blocks.max()
    sizes = np.array([len(s) for s in sets])
    joined = np.concatenate(sets)
    _, elements = np.unique(joined, return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    marked = np.zeros(elements.max() + 1, dtype=np.uint8)
    groups = np.arange(len(sets))  # the group of each member, by its first one
    links = []
    for i in range(len(sets) - 1):
        rest = np.flatnonzero(groups[i + 1 :] != groups[i]) + i + 1
        close = 100 * np.minimum(sizes[rest], sizes[i]) >= percent * np.maximum(sizes[rest], sizes[i])
        rest = rest[close & (blocks[rest] != blocks[i])] if two else rest[close]
        if not len(rest):
            continue
        own = elements[starts[i] : starts[i] + sizes[i]]
        marked[own] = 1
        if 4 * len(rest) > len(sets):
            shared = np.add.reduceat(marked[elements], starts, dtype=np.int64)[rest]
        else:
            shared = np.array([marked[elements[starts[j] : starts[j] + sizes[j]]].sum(dtype=np.int64) for j in rest])
        marked[own] = 0
        for j in rest[100 * shared >= percent * (sizes[rest] + sizes[i] - shared)]:
            if groups[j] != groups[i]:
                groups[groups == groups[j]] = groups[i]
                links.append((members[i], members[j]))
    return links


def _link(percent: int):
    def link(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        sets = [np.frombuffer(s, dtype=np.uint64) for s in group.column("shingles").to_pylist()]
        links = link_sets(group.column("member").to_pylist(), sets, group.column("block").to_numpy(), percent)
        kind = group.schema.field("member").type
        return pa.table({"u": pa.array([a for a, _ in links], kind), "v": pa.array([b for _, b in links], kind)})

    return link


def near_duplicate_groups(
    docs: DataFrame, percent: int = 80, width: int = 5, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Group documents whose word shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    Returns ``doc_id``, ``n_shingles`` (size of the set of ``width``-word
    shingles), ``component_id`` (smallest id reachable over links) and
    ``kept``, true for the document that stays for its group.

    A text with fewer words than ``width`` is one shingle; one without words,
    null included, has none and is linked with nothing. Documents need ids of
    their own: of rows with the same id and text one could not be told from
    the other, so all of them are kept or none. Rows with a null id are
    compared with none and always kept, with a null ``component_id``. An empty
    table gives an empty result; other columns are ignored.
    """
    docs = docs.select(F.col(f"`{id_column}`").alias("doc_id"), F.col(f"`{text_column}`").alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    features = store(
        bound_batches(docs).mapInArrow(
            _features(width), f"doc_id {kind}, n_shingles long, print long, check long, bands array<long>"
        ),
        "near-duplicates",
    )
    same = ["n_shingles", "print", "check"]
    classes = store(
        features.where("n_shingles > 0 and doc_id is not null")
        .groupBy(*same)
        .agg(F.min_by("bands", "doc_id").alias("bands"), F.min("doc_id").alias("member")),
        "near-duplicates",
    )
    places = classes.select("member", "n_shingles", F.explode("bands").alias("bucket"))
    # Buckets with the same members are compared once.
    buckets = (
        places.groupBy("bucket")
        .agg(
            F.count("*").alias("n"),
            F.sum("n_shingles").alias("size"),
            F.min("member").alias("first"),
            F.bit_xor(F.xxhash64("member")).alias("who"),
        )
        .where("n > 1")
        .groupBy("n", "size", "first", "who")
        .agg(F.min("bucket").alias("bucket"))
    )
    blocks = F.ceil(F.greatest(F.col("n") / BLOCK_MEMBERS, F.col("size") / BLOCK_SHINGLES)).cast("int")
    members = store(
        places.join(buckets.select("bucket", blocks.alias("blocks")), "bucket")
        .withColumn("block", F.pmod(F.xxhash64("member"), "blocks").cast("int"))
        .select("bucket", "member", "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .select("bucket", "member", "block", F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b")),
        "near-duplicates",
    )
    compared = members.select("member").distinct()
    texts = docs.withColumnRenamed("doc_id", "member").join(broadcast_if_small(compared), "member", "left_semi")
    sets = texts.mapInArrow(_sets(width), f"member {kind}, shingles binary")
    links = (
        members.join(sets, "member")
        .groupBy("bucket", "a", "b")
        .applyInArrow(_link(percent), f"u {kind}, v {kind}")
    )
    found = connected_components(links)
    classes = classes.select(*same, "member").join(found, F.col("member") == F.col("node"), "left")
    classes = classes.select(*same, F.coalesce("component", "member").alias("component"))
    joined = features.drop("bands").join(classes, same, "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return joined.select(
        "doc_id", "n_shingles", component.alias("component_id")
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
