"""What the archive writes about and who writes it: keyword tags and byline authors.

A tag is the name and value of a keyword, both present and compared exactly.
Rows are counted as often as they occur; a tag or author named twice in a row
counts once there.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gazette.functions.dates import parse_pub_date
from gazette.functions.text import WHITESPACE, plain_words
from gazette.operators.common import broadcast_if_small
from gazette.operators.sinks import store
from gazette.operators.trends import with_pub_month

TOP_TAGS = 10
MONTHS_BEFORE = 12

# Kinds of tags that an article's text can name.
NAMED_KINDS = ["person", "place", "organization"]

# Rows whose texts are searched together for tags; a few MB of text.
ARTICLES_IN_GROUP = 10_000


def row_tags(keywords: str = "keywords_raw") -> Column:
    """The distinct tags of a row, in order; empty without keywords."""
    tags = F.transform(keywords, lambda k: F.struct(k["name"].alias("name"), k["value"].alias("value")))
    whole = F.filter(tags, lambda t: t["name"].isNotNull() & t["value"].isNotNull())
    return F.coalesce(F.array_sort(F.array_distinct(whole)), F.array().cast("array<struct<name:string,value:string>>"))


def related_tags(df: DataFrame, k: int = TOP_TAGS) -> DataFrame:
    """For every tag the ``k`` tags with the largest share of common rows.

    Rows with the same tags are counted first, so only distinct sets are
    expanded into pairs; a set is as small as an article's keyword list.
    """
    sets = df.select(row_tags().alias("tags")).groupBy("tags").agg(F.count("*").alias("n"))
    single = sets.select(F.explode("tags").alias("tag"), "n").groupBy("tag").agg(F.sum("n").alias("n_tag"))
    single = broadcast_if_small(single)
    pairs = (
        sets.select("tags", "n", F.posexplode("tags").alias("i", "a"))
        .select("n", "a", F.explode(F.slice("tags", F.col("i") + 2, F.size("tags"))).alias("b"))
        .groupBy("a", "b")
        .agg(F.sum("n").alias("n_both"))
        .join(single.select(F.col("tag").alias("a"), F.col("n_tag").alias("n_a")), "a")
        .join(single.select(F.col("tag").alias("b"), F.col("n_tag").alias("n_b")), "b")
    )
    similarity = F.col("n_both") / (F.col("n_a") + F.col("n_b") - F.col("n_both"))
    side = lambda tag, other: F.struct(F.col(tag).alias("tag"), F.col(other).alias("other"))
    sides = F.array(side("a", "b"), side("b", "a"))
    both = pairs.select(F.explode(sides).alias("side"), "n_both", similarity.alias("similarity")).select("side.*", "n_both", "similarity")
    order = Window.partitionBy("tag").orderBy(F.desc("similarity"), F.desc("n_both"), "other")
    ranked = both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(
        "tag.name",
        "tag.value",
        "rank",
        F.col("other.name").alias("related_name"),
        F.col("other.value").alias("related_value"),
        "n_both",
        "similarity",
    )


def rising_tags(df: DataFrame, k: int = TOP_TAGS, months_before: int = MONTHS_BEFORE) -> DataFrame:
    """The ``k`` tags of each month whose share of its rows grew most over the months before.

    Months without rows in that time before are left out. Growth is compared
    in whole numbers, so rounding never decides a rank.
    """
    dated = with_pub_month(df.select("pub_date", "keywords_raw")).where("month is not null")
    number = (F.year("month") * 12 + F.month("month")).alias("number")
    before = lambda w: w.orderBy("number").rangeBetween(-months_before, -1)
    # One row per calendar month meets in this window.
    months = dated.groupBy("month").agg(F.count("*").alias("rows")).select("month", "rows", number)
    months = months.withColumn("rows_before", F.sum("rows").over(before(Window.partitionBy()))).drop("number")
    tags = (
        dated.select("month", F.explode(row_tags()).alias("tag"))
        .groupBy("month", "tag")
        .agg(F.count("*").alias("n_rows"))
        .select("month", "tag", "n_rows", number)
    )
    tags = tags.withColumn("n_before", F.coalesce(F.sum("n_rows").over(before(Window.partitionBy("tag"))), F.lit(0)))
    exact = lambda a, b: F.col(a).cast("decimal(19,0)") * F.col(b).cast("decimal(18,0)")
    growth = exact("n_rows", "rows_before") - exact("n_before", "rows")
    grown = tags.join(broadcast_if_small(months), "month").where("rows_before > 0").withColumn("growth", growth).where("growth > 0")
    order = Window.partitionBy("month").orderBy(F.desc("growth"), "tag")
    return grown.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "month",
        "rank",
        "tag.name",
        "tag.value",
        "n_rows",
        (F.col("n_rows") / F.col("rows")).alias("share"),
        (F.col("n_before") / F.col("rows_before")).alias("share_before"),
    )


def byline_authors(byline: str = "byline_original") -> Column:
    """Distinct names in a byline such as ``By Ann Lee, Bo Ray and Cy Dow``; null without a byline."""
    names = F.regexp_replace(byline, f"^[{WHITESPACE}]*(?i:by)(?=[{WHITESPACE},]|$)", "")
    edge = f"[^{WHITESPACE},]"
    parts = F.split(names, f",|(?<!{edge})(?i:and)(?!{edge})")
    single = F.transform(parts, lambda p: F.trim(F.regexp_replace(p, f"[{WHITESPACE}]+", " ")))
    return F.array_distinct(F.filter(single, lambda p: p != ""))


def author_output(df: DataFrame) -> DataFrame:
    """Articles, words, main desk and first and last publication of every author.

    Rows are summed by author and desk first, so a prolific author is spread
    over many tasks; the main desk has the most rows, ties to the first name.
    """
    named = df.select(
        F.explode(byline_authors()).alias("author"), "news_desk", "word_count", parse_pub_date("pub_date").alias("published")
    )
    by_desk = named.groupBy("author", "news_desk").agg(
        F.count("*").alias("n"),
        F.sum("word_count").alias("words"),
        F.min("published").alias("first"),
        F.max("published").alias("last"),
    )
    desk = F.when(F.col("news_desk").isNotNull(), F.struct(-F.col("n"), F.col("news_desk").alias("desk")))
    return by_desk.groupBy("author").agg(
        F.sum("n").alias("n_articles"),
        F.sum("words").alias("total_words"),
        F.min(desk)["desk"].alias("main_desk"),
        F.min("first").alias("first_published"),
        F.max("last").alias("last_published"),
    )


def suggest_tags(df: DataFrame, kinds: list[str] = NAMED_KINDS) -> DataFrame:
    """Tags of the archive that an article's headline or lead names, but its keywords lack.

    An article is all rows of an id. Tags and texts are compared word by word,
    without case and punctuation. Articles are dealt into groups, each group gets
    the tags that its texts may name, and finds them there. So a tag travels once
    to a group, however many of its articles name it, and no mention is shuffled.
    """
    rows = df.where("id is not null")
    tags = rows.select("id", F.explode("keywords_raw").alias("k")).where(F.col("k.name").isin(kinds))
    tags = tags.select("id", "k.name", plain_words("k.value").alias("phrase")).where("phrase <> ''").distinct()
    words = F.split("phrase", " ")
    n_start = F.pow(F.lit(2), F.length(F.bin(F.size(words))) - 1).cast("int")
    phrases = tags.groupBy("name", "phrase").agg(F.count("*").alias("n_articles")).withColumn("n_start", n_start)
    start = F.array_join(F.slice(words, 1, F.col("n_start")), " ")
    phrases = store(phrases.withColumn("hash", F.xxhash64(start)), "suggest-tags")
    sizes = sorted(r["n_start"] for r in phrases.select("n_start").distinct().collect())  # at most 31 powers of two

    carried = F.filter("keywords_raw", lambda k: k["name"].isin(kinds) & k["value"].isNotNull())
    articles = rows.select(
        F.pmod(F.xxhash64("id"), F.lit(rows.count() // ARTICLES_IN_GROUP + 1)).alias("part"),
        "id",
        plain_words("headline_main").alias("headline"),
        plain_words("lead_paragraph").alias("lead"),
        F.transform(carried, lambda k: F.concat(plain_words(k["value"]), F.lit("|"), k["name"])).alias("carried"),
    ).repartition("part")
    starts = articles.mapInArrow(lambda batches: text_starts(batches, sizes), "part long, start string")
    starts = _maybe_known(starts.select("part", F.xxhash64("start").alias("hash")), phrases).distinct()
    known = starts.join(phrases, "hash").select("part", "name", "phrase", "n_articles")
    groups = articles.groupBy("part").cogroup(known.groupBy("part"))
    return groups.applyInArrow(named_tags, "id string, name string, phrase string, n_articles long")


def _maybe_known(starts: DataFrame, phrases: DataFrame) -> DataFrame:
    """``starts`` without most of those whose hash no phrase has.

    Each hash of a phrase sets one of about 16 bits a phrase, so all executors
    get two bytes a phrase, and one in 16 of the other starts is left.
    """
    n_maps = phrases.count() // 2048 + 1  # maps of 32,768 bits
    place = F.pmod("hash", F.lit(n_maps)).alias("map"), F.shiftrightunsigned("hash", 49).alias("bit")
    maps = phrases.select(*place).groupBy("map").agg(F.bitmap_construct_agg("bit").alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", (F.col("bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    placed = starts.select("*", *place).join(F.broadcast(maps), "map")
    return placed.where(F.getbit(byte, (F.col("bit") % 8).cast("int")) == 1).select(*starts.columns)


def text_starts(batches: Iterator[pa.RecordBatch], sizes: list[int]) -> Iterator[pa.RecordBatch]:
    """Distinct runs of ``sizes`` words in the texts of each group of articles."""
    for batch in batches:
        found = {}
        for part, *texts in zip(*(batch[c].to_pylist() for c in ("part", "headline", "lead"))):
            seen = found.setdefault(part, set())
            for text in filter(None, texts):
                words = text.split(" ")
                for size in sizes:
                    seen.update(" ".join(words[at : at + size]) for at in range(len(words) - size + 1))
        for part, seen in found.items():
            yield pa.RecordBatch.from_pydict({"part": pa.array([part] * len(seen), pa.int64()), "start": pa.array(seen, pa.string())})


def named_tags(articles: pa.Table, known: pa.Table) -> pa.Table:
    """The tags in ``known`` that each article of a group names and does not carry.

    A phrase is looked up by its first words, as many as the largest power of
    two that it has, so a text of n words asks for about n log n starts and a
    frequent first word brings few false candidates.
    """
    keys = [f"{phrase}|{name}" for phrase, name in zip(known["phrase"].to_pylist(), known["name"].to_pylist())]
    places, lengths = {}, {}
    for place, phrase in enumerate(known["phrase"].to_pylist()):
        places.setdefault(phrase, []).append(place)
        words = phrase.split(" ")
        size = 1 << (len(words).bit_length() - 1)
        lengths.setdefault(size, {}).setdefault(" ".join(words[:size]), set()).add(len(words))
    named, carried = {}, {}
    for article, headline, lead, tags in zip(*(articles[c].to_pylist() for c in ("id", "headline", "lead", "carried"))):
        carried.setdefault(article, set()).update(tags or ())
        found = named.setdefault(article, set())
        for text in filter(None, (headline, lead)):
            words = text.split(" ")
            for size, starts in lengths.items():
                for at in range(len(words) - size + 1):
                    for n in starts.get(" ".join(words[at : at + size]), ()):
                        if at + n <= len(words):
                            found.update(places.get(" ".join(words[at : at + n]), ()))
    ids, rows = [], array("q")
    for article, found in named.items():
        new = [place for place in found if keys[place] not in carried[article]]
        ids.extend([article] * len(new))
        rows.extend(new)
    tags = known.select(["name", "phrase", "n_articles"]).take(pa.array(rows, pa.int64()))
    return tags.add_column(0, "id", pa.array(ids, pa.string()))
