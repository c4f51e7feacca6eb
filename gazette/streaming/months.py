"""A table in monthly parts that micro-batches rewrite."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class MonthTable:
    """A Parquet table of which each micro-batch replaces the months that it changes.

    ``<root>/data/batch=<n>`` holds the months that batch ``n`` wrote, and
    ``<root>/index/batch=<n>`` says for every month which batch has its current
    rows. A batch starts from the index of the one before it and overwrites only
    its own folders, so it can be repeated after a stop, and it reads no more than
    the months it changes, however long the stream has run.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, parts: list[str]):
        self.spark, self.root, self.schema, self.parts = spark, root, schema, parts
        self.keys = T.StructType([schema[p] for p in parts])

    def _versions(self, batch_id: int) -> dict[tuple, int]:
        """Batch that holds the current rows of each month, after ``batch_id``."""
        if batch_id < 0:
            return {}
        index = self.spark.read.schema(T.StructType([*self.keys, T.StructField("version", T.LongType())]))
        return {tuple(r)[:-1]: r["version"] for r in index.parquet(f"{self.root}/index/batch={batch_id}").collect()}

    def _read(self, versions: dict[tuple, int]) -> DataFrame:
        if not versions:
            return self.spark.createDataFrame([], self.schema)
        paths = [
            "/".join([self.root, "data", f"batch={version}", *(f"{p}={v}" for p, v in zip(self.parts, key))])
            for key, version in versions.items()
        ]
        read = self.spark.read.schema(self.schema).option("basePath", f"{self.root}/data")
        return read.parquet(*paths).select(*self.schema.fieldNames())

    def rows(self, batch_id: int | None = None) -> DataFrame:
        """The whole table after a batch, by default the last one."""
        if batch_id is None:
            last = self.spark.read.parquet(f"{self.root}/index").agg(F.max("batch")).first()
            batch_id = last[0] if last[0] is not None else -1
        return self._read(self._versions(batch_id))

    def months(self, batch_id: int, keys: DataFrame) -> DataFrame:
        """Rows that the months in ``keys`` had before ``batch_id``."""
        touched = {tuple(r) for r in keys.select(*self.parts).distinct().collect()}
        return self._read({k: v for k, v in self._versions(batch_id - 1).items() if k in touched})

    def replace(self, batch_id: int, keys: DataFrame, rows: DataFrame) -> DataFrame:
        """Make ``rows`` the whole content of the months in ``keys``; returns them as stored."""
        data = f"{self.root}/data/batch={batch_id}"
        rows.select(*self.schema.fieldNames()).hint("rebalance", *self.parts).write.mode("overwrite").partitionBy(
            *self.parts
        ).parquet(data)
        stored = self.spark.read.schema(self.schema).parquet(data).select(*self.schema.fieldNames())
        touched = {tuple(r) for r in keys.select(*self.parts).distinct().collect()}
        versions = {k: v for k, v in self._versions(batch_id - 1).items() if k not in touched}
        versions |= {tuple(r): batch_id for r in stored.select(*self.parts).distinct().collect()}
        index = self.spark.createDataFrame(
            [(*k, v) for k, v in versions.items()], T.StructType([*self.keys, T.StructField("version", T.LongType())])
        )
        index.coalesce(1).write.mode("overwrite").parquet(f"{self.root}/index/batch={batch_id}")
        return stored
