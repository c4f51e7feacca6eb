"""Packing documents into fixed-length training sequences.

Shortest-pack-first over the histogram of piece lengths: the plan is made on
at most ``capacity`` distinct lengths, however many documents there are, and
joined back to the pieces by their rank among pieces of the same length.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gazette.llm.storage import bound_batches
from gazette.llm.tokens import ID_BYTES, text_encoder, text_slices, utf8_texts
from gazette.operators.common import broadcast_if_small
from gazette.operators.sinks import store


def plan_packs(histogram: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """Pack patterns, each a list of lengths, with how many sequences follow it.

    Lengths are placed longest first. Each piece goes into the shortest pack
    that exists, if it has room, and otherwise opens a new one; packs with
    equal contents move together as one pattern and a count.
    """
    open_packs: dict[int, list[tuple[int, tuple]]] = defaultdict(list)
    fills: list[int] = []  # heap of the fill levels in open_packs

    def put(fill: int, count: int, pattern: tuple) -> None:
        if not open_packs[fill]:
            heapq.heappush(fills, fill)
        open_packs[fill].append((count, pattern))

    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            while fills and not open_packs[fills[0]]:
                heapq.heappop(fills)
            if fills and fills[0] + length <= capacity:
                fill = fills[0]
                count, pattern = open_packs[fill].pop()
                used = min(count, left)
                if used < count:
                    open_packs[fill].append((count - used, pattern))
                put(fill + length, used, (length, pattern))
                left -= used
            else:
                each = min(capacity // length, left)
                pattern = ()
                for _ in range(each):
                    pattern = (length, pattern)
                put(each * length, left // each, pattern)
                left %= each
    packs = []
    for group in open_packs.values():
        for count, pattern in group:
            lengths = []
            while pattern:
                length, pattern = pattern
                lengths.append(length)
            packs.append((lengths[::-1], count))
    return packs


class PackSlots:
    """Where the piece of each length and rank goes: sequence and offset."""

    def __init__(self, packs: list[tuple[list[int], int]], capacity: int):
        self.shift = 62 - capacity.bit_length()
        taken: dict[int, int] = defaultdict(int)
        rows = []
        sequence = 0
        for lengths, count in packs:
            offset = 0
            for length in lengths:
                rows.append(((length << self.shift) + taken[length], sequence, offset))
                taken[length] += count
                offset += length
            sequence += count
        self.first, self.sequence, self.offset = np.array(sorted(rows), dtype=np.int64).reshape(-1, 3).T.copy()

    def find(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key = (length.astype(np.int64) << self.shift) + rank
        row = np.searchsorted(self.first, key, side="right") - 1
        return self.sequence[row] + key - self.first[row], self.offset[row]


def cut_documents(
    docs: DataFrame, tokenizer_json: str, end_id: int, capacity: int, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Token ids of each document and an end id, cut into pieces of at most ``capacity`` ids.

    ``task`` and ``row`` number the pieces of one length within each task.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    schema = T.StructType(
        [
            T.StructField("doc_id", docs.schema[id_column].dataType),
            T.StructField("start", T.LongType()),
            T.StructField("length", T.LongType()),
            T.StructField("doc_tokens", T.LongType()),
            T.StructField("ids", T.BinaryType()),
            T.StructField("task", T.IntegerType()),
            T.StructField("row", T.LongType()),
        ]
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = text_encoder(tokenizer.value), TaskContext.get().partitionId()
        end, step = np.uint32(end_id).tobytes(), capacity * ID_BYTES
        seen = [0] * (capacity + 1)
        for batch in batches:
            for part in text_slices(batch):
                owner, start, length, total, ids, row = [], [], [], [], [], []
                for i, packed in enumerate(encoder.encode(utf8_texts(part.column("text")))):
                    packed += end
                    for at in range(0, len(packed), step):
                        piece = packed[at : at + step]
                        n = len(piece) // ID_BYTES
                        owner.append(i)
                        start.append(at // ID_BYTES)
                        length.append(n)
                        total.append(len(packed) // ID_BYTES)
                        ids.append(piece)
                        row.append(seen[n])
                        seen[n] += 1
                columns = [pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(total, pa.int64())]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id").take(pa.array(owner, pa.int32())),
                        *columns,
                        pa.array(ids, pa.binary()),
                        pa.array([task] * len(ids), pa.int32()),
                        pa.array(row, pa.int64()),
                    ],
                    names=schema.names,
                )

    return bound_batches(docs).select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(cut, schema)


def pack_documents(
    docs: DataFrame,
    tokenizer_json: str,
    end_id: int = 1,
    capacity: int = 2048,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` (the document's tokens
    before it), ``length``, ``doc_tokens``, ``ids`` (packed little-endian
    unsigned 32-bit ids), ``sequence_id`` and ``offset`` within the sequence.
    A document longer than a sequence fills whole sequences first; its last
    piece shares one with other documents.

    A null or empty text is a document of the end id alone. Repeated rows and
    ids are packed as often as they occur, a null id stays null, an empty
    table gives an empty result, and other columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    pieces = store(cut_documents(docs, tokenizer_json, end_id, capacity, id_column, text_column), "packing")
    counts = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = spark.sparkContext.broadcast(PackSlots(plan_packs(histogram, capacity), capacity))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        sequence, offset = slots.value.find(length.to_numpy(), rank.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    placed = pieces.join(broadcast_if_small(bases), ["length", "task"]).withColumn(
        "place", place("length", F.col("base") + F.col("row"))
    )
    return placed.select("doc_id", "start", "length", "doc_tokens", "ids", "place.sequence_id", "place.offset")
