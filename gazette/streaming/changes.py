"""Change-set sink for streams: one folder of changed rows per micro-batch.

A micro-batch writes ``<root>/batch=<id>``; writing the same batch again
replaces it, which makes replays after a restart harmless. The current state
of a key is its row in the greatest batch that holds it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def write_batch(df: DataFrame, root: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write (or rewrite) the change set of one micro-batch."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{root}/batch={batch_id}")


def read_batches(spark: SparkSession, root: str, before: int | None = None) -> DataFrame | None:
    """All change sets (with column ``batch``), optionally only those before a batch."""
    try:
        df = spark.read.option("basePath", root).parquet(f"{root}/batch=*")
    except AnalysisException:
        return None
    if before is not None:
        df = df.filter(F.col("batch") < before)
    return df


def latest_per_key(changes: DataFrame, key: list[str]) -> DataFrame:
    """The row of each key from the greatest batch that holds it."""
    values = [c for c in changes.columns if c not in key and c != "batch"]
    latest = changes.groupBy(*key).agg(F.max_by(F.struct(*values), F.col("batch")).alias("_v"))
    return latest.select(*key, "_v.*")


def run_available(query_builder, checkpoint: str) -> None:
    """Process everything available now, then stop (restartable from ``checkpoint``)."""
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
