"""Token ids on disk as directly addressable codes.

Every id is split into 8-bit chunks. A level holds one chunk of each id that
reaches it, a bitmap that marks the ids continuing on the next level, and a
directory of bit counts. The place of an id on the next level is the number of
marks before it, so any token is read without decoding a block around it.

A file holds a run of whole documents in id order. Layout, little-endian: the
magic bytes, the number of documents and of levels (2 x u64), the documents'
first positions (u64 each, one more for the end), then per level the number of
ids (u64), the chunks (u8 each), the bitmap (padded to 64 bytes) and, for each
512 bits, the marks before them (u64). An Arrow stream with the documents' own
ids ends the file.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gazette.llm.storage import bound_batches
from gazette.llm.tokens import ID_BYTES, text_encoder, text_slices, utf8_texts
from gazette.operators.common import broadcast_if_small
from gazette.operators.sinks import store

MAGIC = b"GZTOKEN1"
WORD_BITS = 512  # bits between two entries of the rank directory


def encode_file(ids: np.ndarray, starts: np.ndarray, names: pa.Array | None = None) -> bytes:
    """File bytes for documents whose ids follow each other.

    ``starts`` has their first positions and ``names`` their own ids, which end the file as an Arrow stream.
    """
    levels = []
    rest = ids.astype(np.uint32)
    while True:
        more = rest > 0xFF
        bits = np.packbits(more, bitorder="little")
        bits = np.pad(bits, (0, -len(bits) % (WORD_BITS // 8)))
        marks = np.bitwise_count(bits).reshape(-1, WORD_BITS // 8).sum(axis=1, dtype=np.uint64)
        directory = np.concatenate([[0], np.cumsum(marks)]).astype("<u8")
        levels += [np.uint64(len(rest)), rest.astype(np.uint8), bits, directory]
        rest = rest[more] >> 8
        if not len(rest):
            break
    head = np.array([len(starts), len(levels) // 4], dtype="<u8")
    bounds = np.append(starts, len(ids)).astype("<u8")
    end = pa.BufferOutputStream()
    named = pa.record_batch({"doc_id": pa.nulls(len(starts)) if names is None else names})
    with pa.ipc.new_stream(end, named.schema) as stream:
        stream.write_batch(named)
    return b"".join([MAGIC, head.tobytes(), bounds.tobytes(), *(x.tobytes() for x in levels), end.getvalue()])


class TokenFile:
    """Random access to the ids of one file, given its bytes or a memory map of them."""

    def __init__(self, data: bytes | memoryview):
        if bytes(data[:8]) != MAGIC:
            raise ValueError("not a token file")
        documents, levels = np.frombuffer(data, "<u8", 2, 8).tolist()
        self.starts = np.frombuffer(data, "<u8", documents + 1, 24).astype(np.int64)
        at = 24 + 8 * (documents + 1)
        self.levels = []
        for _ in range(levels):
            n = int(np.frombuffer(data, "<u8", 1, at)[0])
            words = -(-n // WORD_BITS)
            chunks = np.frombuffer(data, np.uint8, n, at + 8)
            bits = np.frombuffer(data, np.uint8, words * WORD_BITS // 8, at + 8 + n)
            directory = np.frombuffer(data, "<u8", words + 1, at + 8 + n + len(bits))
            self.levels.append((chunks, bits, directory))
            at += 8 + n + len(bits) + 8 * len(directory)
        self.names = pa.ipc.open_stream(pa.py_buffer(data)[at:]).read_next_batch().column("doc_id")

    def _rank(self, level: int, at: int) -> int:
        """Marks before position ``at`` of a level."""
        _, bits, directory = self.levels[level]
        word, byte = at // WORD_BITS, at // 8
        count = int(directory[word]) + int(np.bitwise_count(bits[word * WORD_BITS // 8 : byte]).sum())
        return count + (int(bits[byte]) & ((1 << at % 8) - 1)).bit_count() if at % 8 else count

    def token(self, at: int) -> int:
        """The id at one position."""
        value = shift = 0
        for level, (chunks, bits, _) in enumerate(self.levels):
            value |= int(chunks[at]) << shift
            if not bits[at // 8] >> (at % 8) & 1:
                break
            at, shift = self._rank(level, at), shift + 8
        return value

    def tokens(self, start: int, end: int) -> np.ndarray:
        """The ids from one position up to another."""
        chunks, bits, _ = self.levels[0]
        ids = chunks[start:end].astype(np.uint32)
        places, level, shift = np.arange(end - start), 0, 8
        while len(places):
            marked = np.unpackbits(bits[start // 8 : -(-end // 8)], bitorder="little")[start % 8 :][: end - start]
            places = places[marked.astype(bool)]
            if len(places):
                start = self._rank(level, start)
                end, level = start + len(places), level + 1
                chunks, bits, _ = self.levels[level]
                ids[places] |= chunks[start:end].astype(np.uint32) << np.uint32(shift)
                shift += 8
        return ids

    def document(self, number: int) -> np.ndarray:
        """The ids of one document of the file."""
        return self.tokens(int(self.starts[number]), int(self.starts[number + 1]))


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_json: str,
    end_id: int = 1,
    file_tokens: int = 1 << 22,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Encode all documents in id order into token files below ``folder``.

    Returns the index, one row per document: ``doc_id``, ``file`` (its name),
    ``number`` (its place in the file), ``n_tokens`` and ``start``, the ids of
    all documents before it. File names follow document order. A file is
    closed once it holds ``file_tokens`` ids. It is moved into place when
    complete and a repeated task writes the same bytes, so a lost executor
    leaves no half file behind.

    A null or empty text is a document of the end id alone. Null ids come
    first; rows with equal ids are documents of their own, next to each other.
    An empty table gives no files; other columns are ignored.
    """
    spark = docs.sparkSession
    tokenizer = spark.sparkContext.broadcast(tokenizer_json)
    id_type = docs.schema[id_column].dataType
    schema = T.StructType(
        [
            T.StructField("doc_id", id_type),
            T.StructField("task", T.IntegerType()),
            T.StructField("file", T.StringType()),
            T.StructField("number", T.LongType()),
            T.StructField("n_tokens", T.LongType()),
            T.StructField("before", T.LongType()),
        ]
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = text_encoder(tokenizer.value), TaskContext.get().partitionId()
        end = np.uint32(end_id).tobytes()
        store_, base = fs.FileSystem.from_uri(folder)
        store_.create_dir(base, recursive=True)
        held, owners, size, files, before = [], [], 0, 0, 0

        def close() -> pa.RecordBatch:
            nonlocal held, owners, size, files, before
            lengths = np.array([len(x) for x in held], dtype=np.int64) // ID_BYTES
            starts = np.cumsum(lengths) - lengths
            name = f"tokens-{task:06d}-{files:06d}.bin"
            part = f"{base}/_{name}.{uuid.uuid4().hex}"
            with store_.open_output_stream(part) as out:
                out.write(encode_file(np.frombuffer(b"".join(held), dtype="<u4"), starts, pa.concat_arrays(owners)))
            store_.move(part, f"{base}/{name}")
            n = len(held)
            rows = pa.RecordBatch.from_arrays(
                [
                    pa.concat_arrays(owners),
                    pa.array([task] * n, pa.int32()),
                    pa.array([name] * n),
                    pa.array(range(n), pa.int64()),
                    pa.array(lengths),
                    pa.array(before + starts),
                ],
                names=schema.names,
            )
            before += size
            held, owners, size, files = [], [], 0, files + 1
            return rows

        for batch in batches:
            for part in text_slices(batch):
                packed = [x + end for x in encoder.encode(utf8_texts(part.column("text")))]
                held += packed
                owners.append(part.column("doc_id"))
                size += sum(map(len, packed)) // ID_BYTES
                if size >= file_tokens:
                    yield close()
        if held:
            yield close()

    ordered = docs.select(F.col(f"`{id_column}`").alias("doc_id"), F.col(f"`{text_column}`").alias("text"))
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    index = store(bound_batches(ordered).mapInArrow(write, schema), "token-index")
    # One row per writing task meets in the window, however many documents there are.
    tasks = index.groupBy("task").agg(F.sum("n_tokens").alias("n"))
    earlier = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = tasks.select("task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    return index.join(broadcast_if_small(tasks), "task").select(
        "doc_id", "file", "number", "n_tokens", (F.col("base") + F.col("before")).alias("start")
    )


def read_token_files(spark: SparkSession, folder: str, id_type: str = "long") -> DataFrame:
    """Read token files back: ``doc_id``, ``start`` and packed ``ids`` of every document.

    ``start`` is the number of ids before the document in all files, whose names
    follow the order of the documents. ``id_type`` is the type of ``doc_id``.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                tokens = TokenFile(memoryview(content.as_buffer()))
                for first in range(0, len(tokens.starts) - 1, 1000):
                    numbers = range(first, min(first + 1000, len(tokens.starts) - 1))
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([path] * len(numbers)),
                            tokens.names.slice(first, len(numbers)),
                            pa.array(tokens.starts[first : first + len(numbers)]),
                            pa.array([tokens.document(i).astype("<u4").tobytes() for i in numbers], pa.binary()),
                        ],
                        names=["path", "doc_id", "at", "ids"],
                    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [int(TokenFile(memoryview(c.as_buffer())).starts[-1]) for c in batch.column("content")]
            yield pa.RecordBatch.from_arrays([batch.column("path"), pa.array(sizes, pa.int64())], names=["path", "n"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "tokens-*.bin").load(folder).select("path", "content")
    # One row per file meets in the window, however many documents there are.
    earlier = Window.orderBy("path").rowsBetween(Window.unboundedPreceding, -1)
    sizes = files.mapInArrow(count, "path string, n long")
    before = store(sizes.select("path", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")), "token-files")
    rows = files.mapInArrow(read, f"path string, doc_id {id_type}, at long, ids binary")
    return rows.join(F.broadcast(before), "path").select("doc_id", (F.col("before") + F.col("at")).alias("start"), "ids")
