"""Writers: monthly article Parquet, landed payloads, the ledger, tables.

Monthly outputs are partitioned by ``year`` and ``month`` and written with
dynamic partition overwrite, so a run replaces only the months it writes
and leaves every other month's files as they are.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from gazette.schemas import ARTICLE_COLUMNS, ARTICLE_PARTITIONED
from gazette.session import run_folder


def store(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet in a fresh shared folder and read it back.

    Later steps then start from files, so a lost executor costs no more than
    its running tasks, and values that depend on how tasks were laid out (task
    numbers, row numbers) are fixed once.
    """
    path = run_folder(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_monthly(articles: DataFrame, out: str) -> None:
    """Write flat article rows under ``out/year=YYYY/month=M``.

    Rows are brought together by month first, so that the number of files of a
    month follows its size and not the number of tasks; a large month is split.
    """
    (
        articles.select(*ARTICLE_COLUMNS, "year", "month")
        .hint("rebalance", "year", "month")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("year", "month")
        .parquet(out)
    )


def read_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Read the monthly folder back under the one declared article schema."""
    return spark.read.schema(ARTICLE_PARTITIONED).parquet(root).select(*ARTICLE_COLUMNS, "year", "month")


LANDED = "file_path string, delivery_id long, received_at timestamp, payload string, feed string, year int, month int"
LANDED_COLUMNS = [c.split()[0] for c in LANDED.split(", ")]


def land(payloads: DataFrame, out: str) -> None:
    """Store payload texts unchanged under ``out/year=YYYY/month=M``.

    One payload per path. A delivery that is landed already is left as it is, and
    payloads of new paths are added to their month. Where a path gets another
    payload, its month is written anew with the other paths' payloads unchanged.
    A month holds all feeds, so the number of files follows the size of the
    payloads and not the number of paths.
    """
    rows, mode = payloads.select(*LANDED_COLUMNS), "append"
    before = _landed(payloads.sparkSession, out)
    if before is not None:
        rows = rows.join(before.select("file_path", "delivery_id"), ["file_path", "delivery_id"], "left_anti")
        new = rows.select("file_path", F.struct("year", "month").alias("in_month"))
        if not before.join(new, "file_path", "left_semi").isEmpty():
            months = F.broadcast(new.select("in_month").distinct())  # bounded by the calendar
            others = before.join(months, F.struct("year", "month").eqNullSafe(F.col("in_month")), "left_semi")
            rows, mode = rows.unionByName(others.join(new, "file_path", "left_anti")), "overwrite"
    (
        rows.hint("rebalance", "year", "month")
        .write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("year", "month")
        .parquet(out)
    )


def _landed(spark: SparkSession, root: str) -> DataFrame | None:
    """The landing area's rows, or None before anything was landed."""
    try:
        return spark.read.schema(LANDED).parquet(root).select(*LANDED_COLUMNS)
    except AnalysisException:
        return None


def read_landed(spark: SparkSession, root: str) -> DataFrame:
    """Landed payloads as delivery rows (with row identity)."""
    df = spark.read.schema(LANDED).parquet(root)
    return df.select(
        "delivery_id",
        "feed",
        "file_path",
        "received_at",
        "payload",
        F.col("_metadata.file_path").alias("_source_file"),
        F.col("_metadata.row_index").alias("_source_row"),
    )


def append_rows(rows: DataFrame, folder: str, columns: list[str]) -> None:
    """Append rows to an append-only Parquet folder."""
    rows.select(*columns).write.mode("append").parquet(folder)


def rebuild_table(spark: SparkSession, source: DataFrame, name: str, table_root: str) -> int:
    """Replace table ``name`` whole with ``source``; returns its row count.

    The new version is written completely to its own folder first and the
    table is then pointed at it, so readers see the old version until the
    new one exists, and a failed rebuild leaves the old table in place.
    A version is one unpartitioned folder (the catalog then has no partition
    entries that could outlive a swap); rows are sorted by ``year`` and
    ``month`` within each file, so Parquet statistics still let a month
    filter skip row groups.
    """
    version = f"{table_root.rstrip('/')}/v-{uuid.uuid4().hex}"
    order = [c for c in ("year", "month") if c in source.columns]
    source.sortWithinPartitions(*order).write.mode("errorifexists").parquet(version)
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{version}'")
        spark.catalog.refreshTable(name)
    else:
        spark.catalog.createTable(name, path=version, source="parquet")
    return spark.table(name).count()
