"""Data quality: NULL profiles, the threshold null policy, duplicates, dates.

"Missing" means SQL NULL only: an empty string, white space, 0, the text
``None`` and an empty list are values.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gazette.functions.dates import month_start, parse_pub_date
from gazette.operators.common import BROADCAST_MAX_ROWS
from gazette.operators.sinks import store

NULL_POLICY_THRESHOLD = 0.10

# Null patterns are gathered in one pass and the policy replayed on them; past
# this many distinct patterns the counts stay on the cluster, one aggregate per column.
MAX_NULL_PATTERNS = 100_000


def require_not_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows where every one of ``columns`` is non-NULL (NaN and '' are values)."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def count_missing(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row: ``missing_cells`` over ``columns``, ``rows`` and ``columns``."""
    cols = columns or df.columns
    cells = sum((F.count_if(F.col(c).isNull()) for c in cols), F.lit(0).cast("bigint"))
    return df.agg(cells.cast("bigint").alias("missing_cells"), F.count(F.lit(1)).alias("rows")).select(
        "missing_cells", "rows", F.lit(len(cols)).cast("int").alias("columns")
    )


def null_profile(df: DataFrame) -> DataFrame:
    """NULL count and share of every column, in column order, from one scan."""
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)],
    )
    entries = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(c).alias("column_name"),
                F.col(f"_n{i}").alias("null_count"),
            )
            for i, c in enumerate(df.columns)
        ]
    )
    return counts.select("_rows", F.inline(entries)).select(
        "position",
        "column_name",
        "null_count",
        F.try_divide(F.col("null_count").cast("double"), F.col("_rows").cast("double")).alias("null_fraction"),
    )


@dataclass(frozen=True)
class NullDecision:
    position: int
    column_name: str
    rows_at_visit: int
    null_count: int
    null_fraction: float | None
    action: str


def _replay(columns: list[str], patterns: list[tuple[int, int]], threshold: float) -> list[NullDecision]:
    """Replay the policy on (null bitmask, row count) pairs, column by column."""
    decisions = []
    live = list(patterns)
    for i, name in enumerate(columns):
        bit = 1 << i
        rows = sum(n for _, n in live)
        nulls = sum(n for mask, n in live if mask & bit)
        fraction = nulls / rows if rows else None
        if nulls == 0:
            action = "skip"
        elif fraction is not None and fraction > threshold:
            action = "drop_column"
        else:
            action = "drop_rows"
            live = [(mask, n) for mask, n in live if not mask & bit]
        decisions.append(NullDecision(i + 1, name, rows, nulls, fraction, action))
    return decisions


def _decide_per_column(df: DataFrame, columns: list[str], threshold: float) -> list[NullDecision]:
    """The same policy with one aggregate over the stored pattern counts per visited column."""
    decisions = []
    flags = df.select(*(F.col(c).isNull().alias(f"null_{i}") for i, c in enumerate(columns)))
    current = store(flags.groupBy(*flags.columns).agg(F.count("*").alias("n")), "null-patterns")
    for i, name in enumerate(columns):
        row = current.agg(F.sum("n").alias("rows"), F.sum(F.when(F.col(f"null_{i}"), F.col("n"))).alias("nulls")).first()
        rows, nulls = row["rows"] or 0, row["nulls"] or 0
        fraction = nulls / rows if rows else None
        if nulls == 0:
            action = "skip"
        elif fraction is not None and fraction > threshold:
            action = "drop_column"
        else:
            action = "drop_rows"
            current = current.filter(~F.col(f"null_{i}"))
        decisions.append(NullDecision(i + 1, name, rows, nulls, fraction, action))
    return decisions


def null_patterns(df: DataFrame, columns: list[str], max_patterns: int = MAX_NULL_PATTERNS) -> list[tuple[int, int]] | None:
    """(bitmask of NULL columns, row count) for every distinct pattern, or
    None when there are more than ``max_patterns`` of them.

    One aggregate over a BIGINT key: partial aggregation leaves one row per
    pattern and partition, so the shuffle is tiny whatever the table size.
    """
    if len(columns) > 62:
        return None
    mask = sum(
        (F.when(F.col(c).isNull(), F.lit(1 << i)).otherwise(F.lit(0)) for i, c in enumerate(columns)),
        F.lit(0).cast("bigint"),
    )
    rows = df.groupBy(mask.cast("bigint").alias("mask")).count().limit(max_patterns + 1).collect()
    if len(rows) > max_patterns:
        return None
    return [(int(r["mask"]), int(r["count"])) for r in rows]


def missing_from_patterns(patterns: list[tuple[int, int]]) -> tuple[int, int]:
    """(NULL cells, rows) from the pattern counts."""
    return sum(bin(mask).count("1") * n for mask, n in patterns), sum(n for _, n in patterns)


def null_policy_decisions(
    df: DataFrame,
    columns: list[str] | None = None,
    threshold: float = NULL_POLICY_THRESHOLD,
    max_patterns: int = MAX_NULL_PATTERNS,
    patterns: list[tuple[int, int]] | None = None,
) -> list[NullDecision]:
    """Decide, column by column in order, what the null policy does.

    A column with no NULL among the current rows is skipped; one whose NULL
    share among the current rows is strictly above ``threshold`` is dropped;
    otherwise its NULL rows are dropped, which changes the rows the next
    columns see. Every row is reduced to a bitmask of its NULL columns and
    the distinct masks are counted in one aggregate (partial aggregation
    keeps it small), so the sequential policy is replayed on the counts.
    """
    cols = columns or df.columns
    if patterns is None:
        patterns = null_patterns(df, cols, max_patterns)
    if patterns is None:
        return _decide_per_column(df, cols, threshold)
    return _replay(cols, patterns, threshold)


DECISION_SCHEMA = T.StructType(
    [
        T.StructField("position", T.IntegerType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("rows_at_visit", T.LongType()),
        T.StructField("null_count", T.LongType()),
        T.StructField("null_fraction", T.DoubleType()),
        T.StructField("action", T.StringType()),
    ]
)


def decisions_frame(spark, decisions: list[NullDecision]) -> DataFrame:
    """The decision log as a DataFrame (one row per visited column)."""
    rows = [
        (d.position, d.column_name, d.rows_at_visit, d.null_count, d.null_fraction, d.action) for d in decisions
    ]
    return spark.createDataFrame(rows, DECISION_SCHEMA)


def apply_decisions(df: DataFrame, decisions: list[NullDecision]) -> DataFrame:
    """One filter for the row-dropping columns and one drop for the others."""
    keep_rows = [d.column_name for d in decisions if d.action == "drop_rows"]
    drop_cols = [d.column_name for d in decisions if d.action == "drop_column"]
    out = df
    if keep_rows:
        cond = F.col(keep_rows[0]).isNotNull()
        for c in keep_rows[1:]:
            cond = cond & F.col(c).isNotNull()
        out = out.filter(cond)
    return out.drop(*drop_cols)


def apply_null_policy(
    df: DataFrame, columns: list[str] | None = None, threshold: float = NULL_POLICY_THRESHOLD
) -> tuple[DataFrame, list[NullDecision]]:
    """The cleaned rows and the decision log of the threshold null policy."""
    decisions = null_policy_decisions(df, columns, threshold)
    return apply_decisions(df, decisions), decisions


def duplicate_keys(df: DataFrame, key: str = "id") -> DataFrame:
    """Key values on two or more rows, with their row count; NULL is one group."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows")).filter(F.col("n_rows") > 1)


def keep_latest(
    df: DataFrame, key: str = "id", order_by: str = "pub_date", tie_break: str = "web_url"
) -> DataFrame:
    """One row per non-NULL key: the latest ``order_by``, then the smallest ``tie_break``.

    ``order_by`` may be text (parsed as an ISO 8601 publication time, NULL
    when unreadable) or a timestamp. NULL times and NULL tie-breaks sort
    last, and a ``tie_break`` column that the rows no longer have is skipped.
    Rows with a NULL key are all kept.

    Repeated keys are found first, on hashes of the keys alone. Rows of other
    keys, normally nearly all, then pass without a shuffle. Winners are picked
    with a min-by aggregate rather than a window, so map-side partial
    aggregation reduces a key that holds a large share of the rows.
    """
    ts_type = dict(df.dtypes)[order_by]
    ts = F.col(order_by) if ts_type.startswith("timestamp") else parse_pub_date(order_by)
    # Copies still tied after time and tie-break: the one from the later file
    # month is kept, then the longest, so the choice does not depend on partitioning.
    last = [c for c in ("year", "month", "word_count") if c in df.columns]
    later_file = [(-F.coalesce(F.col(c), F.lit(-1))).alias(f"f_{c}") for c in last]
    tie = F.col(tie_break) if tie_break in df.columns else F.lit(None).cast("string")
    rank = F.struct(
        ts.isNull().alias("a"),
        (-F.coalesce(F.unix_micros(ts), F.lit(0))).alias("b"),
        tie.isNull().alias("c"),
        F.coalesce(tie, F.lit("")).alias("d"),
        *later_file,
    )
    keyed = df.filter(F.col(key).isNotNull())
    repeated = store(duplicate_keys(keyed.select(F.xxhash64(key).alias("_hash")), "_hash").select("_hash"), "repeated-keys")
    if repeated.count() <= BROADCAST_MAX_ROWS:
        # Two keys with one hash are only compared needlessly.
        is_repeated = F.xxhash64(key) == F.col("_hash")
        several = keyed.join(F.broadcast(repeated), is_repeated, "left_semi")
        others = df.join(F.broadcast(repeated), is_repeated, "left_anti")
    else:
        several, others = keyed, df.filter(F.col(key).isNull())
    winners = several.groupBy(key).agg(F.min_by(F.struct(*df.columns), rank).alias("_row")).select("_row.*")
    return winners.unionByName(others)


def purge_duplicated(df: DataFrame, key: str = "id") -> DataFrame:
    """Remove every row of a key that occurs more than once; NULL keys stay."""
    dups = duplicate_keys(df, key).filter(F.col(key).isNotNull()).select(key)
    # Rows without a key go around the join, where they would all meet in one partition.
    keyed = df.filter(F.col(key).isNotNull()).join(dups, key, "left_anti").select(*df.columns)
    return keyed.unionByName(df.filter(F.col(key).isNull()))


def dedup_report(df: DataFrame, key: str = "id") -> DataFrame:
    """Rows before and after keep-latest, rows removed and duplicated keys.

    All four numbers come from one count per key: keep-latest keeps one row
    per non-NULL key and every NULL-key row.
    """
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows_before"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("n")).otherwise(1)), F.lit(0)).cast("bigint").alias(
            "rows_after"
        ),
        F.count_if(F.col("n") > 1).cast("bigint").alias("duplicate_keys"),
    ).select(
        "rows_before",
        "rows_after",
        (F.col("rows_before") - F.col("rows_after")).alias("rows_removed"),
        "duplicate_keys",
    )


def unreadable_dates(df: DataFrame, col: str = "pub_date") -> DataFrame:
    """Rows whose publication time is present but does not parse."""
    return df.filter(F.col(col).isNotNull() & parse_pub_date(col).isNull())


def drop_unreadable_dates(df: DataFrame, col: str = "pub_date") -> DataFrame:
    """Rows whose publication time is NULL or parses."""
    return df.filter(F.col(col).isNull() | parse_pub_date(col).isNotNull())


def cast_pub_date(df: DataFrame, col: str = "pub_date", strict: bool = True) -> DataFrame:
    """Retype ``col`` from ISO 8601 text to a UTC TIMESTAMP.

    When ``strict``, any non-NULL value that does not parse fails the job
    that evaluates the result (and so nothing is written); the check is a
    filter, so it runs even when the column is not selected later. When not
    strict, unreadable values become NULL.
    """
    ts = parse_pub_date(col)
    out = df
    if strict:
        bad = F.col(col).isNotNull() & ts.isNull()
        message = F.concat(F.lit(f"{col} is not an ISO 8601 timestamp: '"), F.col(col), F.lit("'"))
        out = out.filter(F.when(bad, F.raise_error(message).cast("boolean")).otherwise(F.lit(True)))
    return out.withColumn(col, ts)


def misfiled_articles(df: DataFrame) -> DataFrame:
    """Rows whose UTC publication month differs from the file month."""
    pub_month = month_start(parse_pub_date("pub_date"))
    file_month = F.make_date(F.col("year"), F.col("month"), F.lit(1))
    return df.select(
        "id", "web_url", "pub_date", pub_month.alias("pub_month"), file_month.alias("file_month")
    ).filter(F.col("pub_month").isNotNull() & (F.col("pub_month") != F.col("file_month")))
