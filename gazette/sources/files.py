"""Readers for files outside the archive tables: raw payload files and
monthly article files written by other tools.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gazette.schemas import ARTICLE, ARTICLE_PARTITIONED

_PAYLOAD_FILE = re.compile(r"([^/]+)/\d{4}/\d{2}\.json$")

# Payload text that a task holds before it hands it on.
_HELD_BYTES = 16 << 20


def _entries(folder: str, recursive: bool) -> list[FileInfo]:
    files, path = FileSystem.from_uri(folder)
    return files.get_file_info(FileSelector(path, recursive=recursive, allow_not_found=True))


def read_payload_files(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery rows for all payload files ``<feed>/<YYYY>/<MM>.json`` anywhere below ``folder``.

    ``delivery_id`` is a hash of the path, ``received_at`` the file's
    modification time and ``feed`` the path segment before the year; a file of
    zero length is an empty payload. Other files are left out, and a folder
    without payload files, or none at all, gives no rows.

    The driver only lists the first two levels of folders. Tasks list what is
    below them and read the files, so the number of files is not bounded by the
    driver's memory. ``folder`` is a path that every executor can reach, or a URI
    that pyarrow knows (``file``, ``hdfs``, ``s3``, ``gs``).
    """
    scheme = folder.partition("://")[0] + "://" if "://" in folder else ""
    tops = [e for e in _entries(folder, recursive=False) if e.type == FileType.Directory]
    below = [e for top in tops for e in _entries(scheme + top.path, recursive=False) if e.type == FileType.Directory]

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("folder").to_pylist():
                found = [e for e in _entries(scheme + path, recursive=True) if _PAYLOAD_FILE.search(e.path)]
                yield pa.RecordBatch.from_pydict(
                    {
                        "file_path": pa.array([e.path for e in found], pa.string()),
                        "received_at": pa.array([e.mtime for e in found], pa.timestamp("us", "UTC")),
                    }
                )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start, texts, held = 0, [], 0
            for i, path in enumerate(batch.column("file_path").to_pylist(), 1):
                files, name = FileSystem.from_uri(scheme + path)
                with files.open_input_stream(name) as stream:
                    texts.append(stream.read())
                held += len(texts[-1])
                if held > _HELD_BYTES or i == batch.num_rows:
                    part = batch.slice(start, i - start)
                    yield part.append_column("payload", pa.array(texts, pa.binary()))
                    start, texts, held = i, [], 0

    folders = spark.createDataFrame([(e.path,) for e in below], "folder string")
    tasks = max(1, min(len(below), 10_000))
    paths = folders.repartition(tasks).mapInArrow(listed, "file_path string, received_at timestamp")
    # Folders differ in size, so the files are dealt out anew before they are read.
    contents = paths.repartition("file_path").mapInArrow(read, "file_path string, received_at timestamp, payload binary")
    return contents.select(
        F.xxhash64("file_path").alias("delivery_id"),
        F.regexp_extract("file_path", _PAYLOAD_FILE.pattern, 1).alias("feed"),
        "file_path",
        "received_at",
        F.col("payload").cast("string").alias("payload"),
        F.col("file_path").alias("_source_file"),
        F.lit(0).cast("bigint").alias("_source_row"),
    )


_MONTH_FILE = r"(\d{4})-(\d{2})\.parquet(?:/[^/]*)?$"


def month_files(spark: SparkSession, folder: str) -> list[str]:
    """Paths of the monthly files in ``folder``, one for each month of the archive."""
    found = spark.read.format("binaryFile").load(f"{folder.rstrip('/')}/*.parquet").select("path")
    paths = found.select(F.regexp_replace("path", r"(\.parquet)/[^/]*$", "$1").alias("path")).distinct().collect()
    return sorted(r["path"] for r in paths)


def _as_declared(stored: dict[str, T.DataType], field: T.StructField) -> Column:
    """A stored column under its declared type; one that holds only NULLs can have any type."""
    name, kind, nothing = field.name, stored.get(field.name), F.lit(None).cast(field.dataType)
    if kind is None:
        return nothing.alias(name)
    column = F.col(f"`{name}`")
    if kind == field.dataType:
        return column
    nested = isinstance(field.dataType, T.ArrayType), isinstance(kind, T.ArrayType)
    if nested[0] != nested[1]:
        message = F.lit(f"{name} holds values stored as {kind.simpleString()}, which is not {field.dataType.simpleString()}")
        return F.when(column.isNotNull(), F.raise_error(message).cast(field.dataType)).otherwise(nothing).alias(name)
    if isinstance(kind, (T.DoubleType, T.FloatType)):
        column = F.when(~F.isnan(column), column)
    return column.cast(field.dataType).alias(name)


def read_month_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Article rows from monthly files written one per month by other tools.

    Such files are named ``YYYY-MM.parquet`` and their column types may
    differ from month to month (a column of NULLs stored as integers, whole
    numbers as floats), which a single Parquet scan refuses. Files with equal
    types are read by one scan, cast to the declared article schema (absent
    columns become NULL), and the scans are unioned; year and month come from
    the file name. A column stored under a type that cannot hold its values
    fails the job with the column's name, unless it has none.
    """
    for path in paths:
        if not re.search(_MONTH_FILE, path):
            raise ValueError(f"not a monthly article file (YYYY-MM.parquet): {path}")
    with ThreadPoolExecutor(8) as pool:
        schemas = list(pool.map(lambda path: spark.read.parquet(path).schema, paths))
    alike = defaultdict(list)
    for path, schema in zip(paths, schemas):
        alike[tuple(sorted((f.name, f.dataType.simpleString()) for f in schema))].append((path, schema))
    frames = []
    for files in alike.values():
        schema = files[0][1]
        stored = {f.name: f.dataType for f in schema}
        name = F.col("_metadata.file_path")
        frames.append(
            spark.read.schema(schema)
            .parquet(*(path for path, _ in files))
            .select(
                *(_as_declared(stored, field) for field in ARTICLE.fields),
                F.regexp_extract(name, _MONTH_FILE, 1).cast("int").alias("year"),
                F.regexp_extract(name, _MONTH_FILE, 2).cast("int").alias("month"),
            )
        )
    if not frames:
        return spark.createDataFrame([], ARTICLE_PARTITIONED)
    return reduce(DataFrame.unionByName, frames)
