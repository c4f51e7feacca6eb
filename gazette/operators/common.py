"""Shared plan helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count of a small side that is shipped to every executor instead
# of shuffling the large side. The rows involved are narrow keys (a path and a
# row number, about 100 bytes), so the bound keeps a broadcast near 100 MB.
BROADCAST_MAX_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    The row count is measured (one small job) before the hint is given, so a
    side that grows with the data falls back to a shuffle join instead of
    overloading the executors.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def require_columns(df: DataFrame, columns: list[str], job: str) -> None:
    """Fail with a clear message when a step needs a column that is gone."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{job} needs column(s) {', '.join(missing)}, which the input no longer has")
