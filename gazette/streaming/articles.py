"""Streaming desk counters over arriving article rows.

The streams use no watermark: a row published long before the rows already
seen still updates its desk-month, and the aggregation state is kept in the
checkpoint, so a restart does not count a row twice. Only changed keys are
emitted per micro-batch (update mode).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gazette.operators import text as T
from gazette.operators import trends as A
from gazette.schemas import ARTICLE_PARTITIONED
from gazette.session import run_folder
from gazette.sources.tables import table_pattern
from gazette.streaming.changes import latest_per_key, read_batches, run_available, write_batch


def article_stream(spark: SparkSession, folder: str, pattern: str = "*", batch_bytes: int = 1 << 30) -> DataFrame:
    """Article rows of the Parquet files in ``folder`` whose names match
    ``pattern``, as a stream in arrival order, about ``batch_bytes`` at a time."""
    return (
        spark.readStream.schema(ARTICLE_PARTITIONED)
        .option("maxBytesPerTrigger", batch_bytes)
        .option("pathGlobFilter", pattern)
        .parquet(folder)
    )


def _run_counts(counts: DataFrame, folder: str) -> None:
    changes = f"{folder}/changes"
    builder = counts.writeStream.outputMode("update").foreachBatch(
        lambda batch, batch_id: write_batch(batch, changes, batch_id)
    )
    run_available(builder, f"{folder}/checkpoint")


def desk_month_counts_stream(spark: SparkSession, source: DataFrame, folder: str) -> DataFrame:
    """Run the desk-by-month counter over a stream of article rows; the current counts."""
    _run_counts(A.monthly_counts(source), folder)
    return latest_per_key(read_batches(spark, f"{folder}/changes"), ["news_desk", "month"]).select(
        "news_desk", "month", "article_count"
    )


def desk_term_counts_stream(spark: SparkSession, source: DataFrame, folder: str) -> DataFrame:
    """Run the per-desk headline word counter over a stream of article rows; the current counts."""
    _run_counts(T.term_counts(source), folder)
    return latest_per_key(read_batches(spark, f"{folder}/changes"), ["news_desk", "word"]).select(
        "news_desk", "word", "n"
    )


def stream_desk_month_counts(spark: SparkSession, root: str) -> DataFrame:
    """Desk-by-month article counts kept by a stream over the article table."""
    source = article_stream(spark, table_pattern(root, "archive_articles"))
    return desk_month_counts_stream(spark, source, run_folder(spark, "stream-counts"))


def stream_desk_term_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per-desk headline word counts kept by a stream over the article table."""
    source = article_stream(spark, table_pattern(root, "archive_articles"))
    return desk_term_counts_stream(spark, source, run_folder(spark, "stream-terms"))
