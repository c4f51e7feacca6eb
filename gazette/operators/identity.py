"""Which ids stand for the same article."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gazette.functions.text import WHITESPACE
from gazette.operators.components import connected_components
from gazette.operators.sinks import store


def unify_ids(df: DataFrame, key: str = "id", link: str = "web_url") -> DataFrame:
    """The smallest id of each group of ids that share links, also through other ids.

    Returns ``id``, ``article_id`` and ``n_ids``, the number of ids of the group.
    Ids and links are compared exactly; a link that is null, empty or only white
    space says nothing, and rows without an id are left out. Every id of a link
    is tied to the link's smallest one only, so a link on many rows gives no
    more edges than it has ids.
    """
    pairs = df.select(F.col(key).alias("id"), F.col(link).alias("link")).where("id is not null").distinct()
    pairs = store(pairs, "unify-ids")
    linked = pairs.where(F.col("link").rlike(f"[^{WHITESPACE}]"))
    shared = linked.groupBy("link").agg(F.min("id").alias("v"), F.max("id").alias("last")).where("v <> last")
    edges = linked.join(shared, "link").select(F.col("id").alias("u"), "v")
    groups = connected_components(edges)
    sizes = groups.groupBy("component").agg((F.count("*") + 1).alias("n"))
    # Ids without a link to others go around the joins on groups.
    members = groups.select(F.col("node").alias("id"), "component").union(sizes.select("component", "component"))
    members = members.join(sizes, "component").select("id", F.col("component").alias("article_id"), F.col("n").alias("n_ids"))
    alone = pairs.select("id").distinct().join(members, "id", "left_anti")
    return members.union(alone.select("id", "id", F.lit(1).cast("long")))
