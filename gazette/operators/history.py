"""Every version of every article, from the deliveries of its month file."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gazette.operators.payloads import OK, explode_documents, flatten_documents
from gazette.schemas import ARTICLE_COLUMNS

# ``keywords`` only repeats ``keywords_raw`` as text.
VERSION_COLUMNS = [c for c in ARTICLE_COLUMNS if c not in ("id", "keywords")]


def delivery_order(files: DataFrame) -> DataFrame:
    """The ok deliveries of each path, numbered in the order they came, with the time of the next one."""
    order = Window.partitionBy("file_path").orderBy("received_at", "delivery_id")
    return (
        files.where(F.col("status") == OK)
        .select("file_path", "delivery_id", "received_at")
        .select(
            "delivery_id",
            "received_at",
            F.row_number().over(order).alias("_number"),
            F.lead("received_at").over(order).alias("_next_at"),
        )
    )


def article_history(files: DataFrame) -> DataFrame:
    """One row per version of an article, with the time it was valid.

    ``files`` are classified deliveries, each once. Every ok delivery states
    all articles of its path. A version is an unbroken run of a path's ok
    deliveries that hold the id with the same columns; it is valid from the
    first of them until the next ok delivery after the last one. Articles
    without an id are left out; of an id repeated in a payload the last
    document counts.

    The documents of all deliveries are shuffled once, by path and id. A
    group holds one article's rows of one month file, so it stays small.
    """
    docs = explode_documents(files).join(delivery_order(files), "delivery_id")
    rows = flatten_documents(
        docs.select("file_path", "delivery_id", "received_at", "_number", "_next_at", "position", "doc")
    ).where("id is not null")
    article = Window.partitionBy("file_path", "id").orderBy("_number", "position")
    rows = rows.withColumn("_later", F.lead("_number").over(article))
    rows = rows.where(F.col("_later").isNull() | (F.col("_later") > F.col("_number")))
    columns = F.struct(*VERSION_COLUMNS)
    same = (F.lag("_number").over(article) == F.col("_number") - 1) & F.lag(columns).over(article).eqNullSafe(columns)
    rows = rows.withColumn("_first", ~F.coalesce(same, F.lit(False)))
    # A run ends where the next row begins one; its end is the first one at or after its start.
    ends = F.when(F.coalesce(F.lead("_first").over(article), F.lit(True)), F.struct("_next_at"))
    rows = rows.withColumn("_end", ends)
    following = article.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    rows = rows.withColumn("_end", F.first("_end", ignorenulls=True).over(following)).where("_first")
    return rows.select(
        "file_path",
        "id",
        F.row_number().over(article).cast("bigint").alias("version"),
        "delivery_id",
        F.col("received_at").alias("valid_from"),
        F.col("_end._next_at").alias("valid_to"),
        *VERSION_COLUMNS,
    )
