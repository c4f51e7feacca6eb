"""Bounds on what a Python task holds at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame


def bound_batches(df: DataFrame, rows: int = 1000) -> DataFrame:
    """Let Python tasks of this session take at most ``rows`` rows at a time.

    The usual 10,000 whole texts can fill an executor's memory.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))
    return df
