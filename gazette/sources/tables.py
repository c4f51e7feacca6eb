"""Readers for the tables of an archive root: ``<root>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gazette.schemas import ARTICLE_COLUMNS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def table_pattern(root: str, name: str) -> str:
    """Glob that matches a table stored as one file or as a folder of files, as streams need it."""
    return f"{root.rstrip('/')}/{name}.parque[t]"


def spread(df: DataFrame, splits: int) -> DataFrame:
    """Spread a scan that arrives in fewer than ``splits`` partitions.

    Payload parsing is CPU-bound per row; a table stored as one large row
    group would otherwise be parsed by a single task. Large inputs already
    come in many splits and pass through unchanged, on a cluster of any size.
    Call it on a bare scan: its partition count is then known without running
    anything.
    """
    return df.repartition(splits) if df.rdd.getNumPartitions() < splits else df


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table of the archive root."""
    return spark.read.parquet(table_path(root, name))


def read_articles(spark: SparkSession, root: str, name: str = "archive_articles") -> DataFrame:
    """The flat article table: 22 article columns, then ``year`` and ``month``."""
    return read_table(spark, root, name).select(*ARTICLE_COLUMNS, "year", "month")


def read_deliveries(spark: SparkSession, root: str, name: str = "deliveries", splits: int = 8) -> DataFrame:
    """Delivered payloads, with the identity of each physical row.

    ``_source_file`` and ``_source_row`` (file and row index) tell logged
    copies of a delivery apart, so duplicates can be resolved on narrow
    columns without shuffling the payload text. A table in fewer than
    ``splits`` splits is spread over that many tasks.
    """
    df = read_table(spark, root, name)
    df = df.select(
        "delivery_id",
        "feed",
        "file_path",
        "received_at",
        "payload",
        F.col("_metadata.file_path").alias("_source_file"),
        F.col("_metadata.row_index").alias("_source_row"),
    )
    return spread(df, splits)


def read_ledger(spark: SparkSession, root: str, name: str = "ingest_ledger") -> DataFrame:
    """The append-only ledger of ingest attempts."""
    return read_table(spark, root, name).select(
        "feed", "month_key", "attempt", "status", "delivery_id", "recorded_at"
    )


def read_manifest_versions(spark: SparkSession, root: str, name: str = "manifest_versions") -> DataFrame:
    """Saved versions of the legacy JSON ingest manifest."""
    return read_table(spark, root, name).select("version_id", "written_at", "body")
