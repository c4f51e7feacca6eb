"""Full-text search over headlines and leads: stored posting lists, ranked by BM25."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gazette.functions.text import tokenize

# Folders of posting lists; a search reads those of its words.
BUCKETS = 64

# How fast repeated words stop counting, and how much long texts are held back.
SATURATION = 1.2
LENGTH_SHARE = 0.75


def _bucket(word: str):
    return F.pmod(F.xxhash64(word), F.lit(BUCKETS)).cast("int")


def build_index(articles: DataFrame, folder: str) -> None:
    """Store the words of every distinct text of an article, by word, and the size of the collection.

    A text is the headline and lead of an article with an id. Postings lie in
    ``folder/postings``, in one folder for each group of words and sorted by word
    in it; ``folder/texts`` holds the texts' lengths.
    """
    spark = articles.sparkSession
    texts = articles.where("id is not null").select("id", "headline_main", "lead_paragraph").distinct()
    number = F.xxhash64("headline_main", F.col("headline_main").isNull(), "lead_paragraph")
    texts = texts.select("id", number.alias("text"), F.concat(tokenize("headline_main"), tokenize("lead_paragraph")).alias("words"))
    texts.withColumn("length", F.size("words")).write.parquet(f"{folder}/texts")
    words = spark.read.parquet(f"{folder}/texts").select("id", "text", "length", F.explode("words").alias("word"))
    postings = words.groupBy("word", "id", "text", "length").agg(F.count("*").alias("times"))
    (
        postings.withColumn("bucket", _bucket("word"))
        .hint("rebalance", "bucket")
        .sortWithinPartitions("bucket", "word")
        .write.partitionBy("bucket")
        .parquet(f"{folder}/postings")
    )


def search(spark: SparkSession, folder: str, searches: list[str], n: int = 10) -> DataFrame:
    """The ``n`` best matching articles of each search, from a stored index.

    A text scores the sum over the search's distinct words, an article its best
    text's score; equal scores go to the smaller id. Searches without content
    words give no rows.
    """
    asked = spark.createDataFrame([(s,) for s in dict.fromkeys(searches)], "search string")
    asked = asked.select("search", F.explode(F.array_distinct(tokenize("search"))).alias("word")).withColumn("bucket", _bucket("word"))
    wanted = asked.select("bucket", "word").distinct().collect()  # as many as the searches have words
    size = spark.read.parquet(f"{folder}/texts").agg(F.count("*").alias("texts"), F.avg("length").alias("mean_length"))
    postings = spark.read.parquet(f"{folder}/postings").where(
        F.col("bucket").isin([r["bucket"] for r in wanted]) & F.col("word").isin([r["word"] for r in wanted])
    )
    held = postings.groupBy("word").agg(F.count("*").alias("held")).crossJoin(F.broadcast(size))
    rarity = F.log1p((F.col("texts") - F.col("held") + 0.5) / (F.col("held") + 0.5))
    words = asked.select("search", "word").join(held.select("word", rarity.alias("rarity"), "mean_length"), "word")
    # Held back by length, as a share of the mean.
    room = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / F.col("mean_length"))
    score = F.col("rarity") * (SATURATION + 1) * F.col("times") / (F.col("times") + room)
    texts = postings.join(F.broadcast(words), "word").groupBy("search", "id", "text").agg(F.sum(score).alias("score"))
    found = texts.groupBy("search", "id").agg(F.round(F.max("score"), 6).alias("score"))
    rank = F.row_number().over(Window.partitionBy("search").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= n).select("search", "rank", "id", "score")
