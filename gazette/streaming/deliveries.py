"""Streaming conversion, ingest and counting of arriving deliveries.

What a stream must remember for each path or feed-month is kept in Spark's
state store: the newest delivery, the attempts so far, the articles counted.
A micro-batch gets the changes that follow from it, reads the payloads it
needs from its own files, and rewrites only the months it changes. Its output
folders are keyed by batch id, so repeating a batch after a stop changes nothing.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from urllib.parse import unquote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from gazette.functions.dates import month_start, parse_pub_date
from gazette.functions.paths import archive_month, archive_year, month_key
from gazette.operators import ledger as L
from gazette.operators import payloads as P
from gazette.operators import sinks
from gazette.plans.conversion import FLATTEN_ARTICLES_SQL
from gazette.plans.sql import PUB_MONTH
from gazette.schemas import ARTICLE, DELIVERY, LEDGER
from gazette.session import run_folder
from gazette.sources import read_ledger
from gazette.sources.tables import table_pattern
from gazette.streaming.changes import read_batches, run_available, write_batch
from gazette.streaming.months import MonthTable

_ROW = "_source_file string, _source_row long"

# A delivery's place in the order of arrival.
_ORDER = ["at", "delivery_id"]


def delivery_stream(spark: SparkSession, folder: str, pattern: str = "*", batch_bytes: int = 1 << 30) -> DataFrame:
    """Delivery rows of the Parquet files in ``folder`` matching ``pattern``, about ``batch_bytes`` at a time."""
    stream = (
        spark.readStream.schema(DELIVERY)
        .option("maxBytesPerTrigger", batch_bytes)
        .option("pathGlobFilter", pattern)
        .parquet(folder)
    )
    return stream.select(
        *[f.name for f in DELIVERY.fields],
        F.col("_metadata.file_path").alias("_source_file"),
        F.col("_metadata.row_index").alias("_source_row"),
    )


def _payloads(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """The deliveries that ``rows`` point to, read from the few files of their micro-batch."""
    files = [unquote(r[0]) for r in rows.select("_source_file").distinct().collect()]
    if not files:
        return spark.createDataFrame([], DELIVERY)
    read = spark.read.schema(DELIVERY).parquet(*files)
    place = F.col("_metadata.file_path").alias("_source_file"), F.col("_metadata.row_index").alias("_source_row")
    return read.select("*", *place).join(rows.select(*P.ROW_IDENTITY), P.ROW_IDENTITY, "left_semi").drop(*P.ROW_IDENTITY)


def _with_state(stream: DataFrame, key: list[str], step, output: str, state: str) -> DataFrame:
    return stream.groupBy(*key).applyInPandasWithState(step, output, state, "update", GroupStateTimeout.NoTimeout)


def _newest(frames: Iterator[pd.DataFrame], state: GroupState):
    """The newest of a path's arriving deliveries, if it is newer than the one in the state."""
    rows = pd.concat(list(frames)).sort_values([*_ORDER, "_source_file", "_source_row"], kind="stable")
    last = rows.drop_duplicates(_ORDER).iloc[-1]
    if state.exists and tuple(state.get[:2]) >= (last["at"], last["delivery_id"]):
        return None
    return last


def _replace_path(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    newest = _newest(frames, state)
    if newest is not None:
        state.update((int(newest["at"]), int(newest["delivery_id"])))
        yield pd.DataFrame({"file_path": key, **{c: [newest[c]] for c in P.ROW_IDENTITY}})


_CONVERTED = T.StructType(
    [T.StructField("file_path", T.StringType())]
    + [T.StructField(name, T.IntegerType()) for name in ("position", "year", "month")]
    + ARTICLE.fields
)


def _converted(spark: SparkSession, folder: str) -> MonthTable:
    return MonthTable(spark, f"{folder}/articles", _CONVERTED, ["year", "month"])


def converted_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Current rows: those of each path's newest delivery (none if it was not ok)."""
    return _converted(spark, folder).rows()


def convert_stream(spark: SparkSession, source: DataFrame, folder: str) -> DataFrame:
    """Run the converter over a delivery stream; the current article rows.

    The state knows the newest delivery of each path. When a newer one
    arrives, its articles take the place of the path's rows in their month. The
    same rows, without path and position, are kept in ``folder/monthly``.
    """
    table, monthly = _converted(spark, folder), f"{folder}/monthly"

    def convert(changed: DataFrame, batch_id: int) -> None:
        changed = changed.persist()
        paths = P.with_archive_month(changed.select("file_path"))
        fresh = P.flatten_files(P.with_archive_month(P.classify_payloads(_payloads(spark, changed))))
        kept = table.months(batch_id, paths).join(paths.select("file_path"), "file_path", "left_anti")
        stored = table.replace(batch_id, paths, kept.unionByName(fresh.select(*_CONVERTED.fieldNames())))
        sinks.write_monthly(stored, monthly)
        # A month left without rows is overwritten empty.
        for row in paths.select("year", "month").distinct().join(stored, ["year", "month"], "left_anti").collect():
            empty = spark.createDataFrame([], ARTICLE)
            empty.write.mode("overwrite").parquet(f"{monthly}/year={row['year']}/month={row['month']}")
        changed.unpersist()

    arrived = source.select("file_path", F.unix_micros(F.col("received_at")).alias("at"), "delivery_id", *P.ROW_IDENTITY)
    changes = _with_state(arrived, ["file_path"], _replace_path, f"file_path string, {_ROW}", "at long, delivery_id long")
    run_available(changes.writeStream.outputMode("update").foreachBatch(convert), f"{folder}/checkpoint")
    return converted_rows(spark, folder)


def stream_convert_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Article rows kept current by a stream over the deliveries table."""
    return convert_stream(spark, delivery_stream(spark, table_pattern(root, "deliveries")), run_folder(spark, "stream-convert"))


def _try_deliveries(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Number the attempts of a feed-month up to its first success."""
    rows = pd.concat(list(frames)).sort_values([*_ORDER, "_source_file", "_source_row"], kind="stable")
    if state.exists:
        attempt, done, tried = state.get
        tried = json.loads(tried)
    else:
        attempt, done, tried = int(rows["last_attempt"].iloc[0]), bool(rows["done"].iloc[0]), []
    found = []
    for row in rows.itertuples():
        if not done and row.delivery_id not in tried:
            attempt, done = attempt + 1, row.status == P.OK
            tried.append(row.delivery_id)
            found.append((*key, attempt, L.SUCCESS if done else L.FAILED, row.delivery_id, row[-2], row[-1]))
    # Once a month is done nothing more is tried, so its deliveries can be forgotten.
    state.update((attempt, done, "[]" if done else json.dumps(tried)))
    yield pd.DataFrame(found, columns=["feed", "month_key", "attempt", "status", "delivery_id", *P.ROW_IDENTITY])


def ingest_state(ledger: DataFrame) -> DataFrame:
    """Per feed-month: status at the highest attempt, attempts, and the landed delivery."""
    state = L.ledger_state(ledger).select("feed", "month_key", "status", "attempts")
    landed = (
        ledger.filter(F.col("status") == L.SUCCESS)
        .groupBy("feed", "month_key")
        .agg(F.max_by("delivery_id", "attempt").alias("landed_delivery_id"))
    )
    return state.join(landed, ["feed", "month_key"], "left")


def ingest_stream(spark: SparkSession, source: DataFrame, base_ledger: DataFrame, folder: str) -> DataFrame:
    """Run continuous ingest over a delivery stream, starting from ``base_ledger``.

    The state knows the attempts of each feed-month. Payloads that succeed are
    landed unchanged, and every attempt becomes a ledger row.
    """
    base = base_ledger.select(*LEDGER.fieldNames())
    attempts = f"{folder}/attempts"

    def record(tried: DataFrame, batch_id: int) -> None:
        tried = tried.persist()
        landed = P.with_archive_month(_payloads(spark, tried.where(F.col("status") == L.SUCCESS)))
        sinks.land(landed, f"{folder}/landing")
        rows = tried.withColumn("recorded_at", F.current_timestamp())
        write_batch(rows.select(*LEDGER.fieldNames()), attempts, batch_id)
        tried.unpersist()

    before = L.ledger_state(base).select(
        "feed", "month_key", "last_attempt", (F.col("status") == L.SUCCESS).alias("done")
    )
    known = base.select("delivery_id").where("delivery_id is not null").distinct()
    arrived = source.withColumn("month_key", month_key(archive_year("file_path"), archive_month("file_path")))
    arrived = P.classify_payloads(arrived.join(known, "delivery_id", "left_anti")).select(
        "feed", "month_key", F.unix_micros(F.col("received_at")).alias("at"), "delivery_id", "status", *P.ROW_IDENTITY
    )
    arrived = arrived.join(before, ["feed", "month_key"], "left").select(
        "feed",
        "month_key",
        *_ORDER,
        "status",
        F.coalesce("last_attempt", F.lit(0)).alias("last_attempt"),
        F.coalesce("done", F.lit(False)).alias("done"),
        *P.ROW_IDENTITY,
    )
    tried = _with_state(
        arrived,
        ["feed", "month_key"],
        _try_deliveries,
        f"feed string, month_key string, attempt long, status string, delivery_id long, {_ROW}",
        "attempt long, done boolean, tried string",
    )
    run_available(tried.writeStream.outputMode("update").foreachBatch(record), f"{folder}/checkpoint")
    added = read_batches(spark, attempts)
    return ingest_state(base if added is None else base.unionByName(added.drop("batch")))


def stream_ingest_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Ingest state after a stream over the deliveries table, from the archive's ledger."""
    return ingest_stream(
        spark, delivery_stream(spark, table_pattern(root, "deliveries")), read_ledger(spark, root), run_folder(spark, "stream-ingest")
    )


def _recount_path(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """What a path's newest delivery adds to the counts, less what the one before had added."""
    newest = _newest(frames, state)
    if newest is None:
        return
    counted = Counter(json.loads(state.get[2])) if state.exists else Counter()
    articles = list(newest["articles"])
    state.update((int(newest["at"]), int(newest["delivery_id"]), json.dumps(articles)))
    change = Counter(articles)
    change.subtract(counted)
    yield pd.DataFrame([(article, n) for article, n in change.items() if n], columns=["article", "n"])


_COUNTED = T.StructType().add("news_desk", "string").add("month", "date").add("id", "string").add("n", "long")
_COUNTS = T.StructType().add("news_desk", "string").add("month", "date").add("n_rows", "long").add("n_articles", "long")


def count_stream(spark: SparkSession, source: DataFrame, folder: str) -> DataFrame:
    """Desk-by-month counts in which each delivery replaces what its path counted before.

    The state knows the articles that each path counts. Their changes go to a
    table with the number of rows of each article, which makes an article of two
    paths one; the counts of the months they touch are then made anew.
    """
    articles = MonthTable(spark, f"{folder}/articles", _COUNTED, ["month"])
    counts = MonthTable(spark, f"{folder}/counts", _COUNTS, ["month"])

    def recount(changes: DataFrame, batch_id: int) -> None:
        changes = changes.select(F.from_json("article", "news_desk string, month date, id string").alias("a"), "n")
        changes = changes.select("a.*", "n").persist()
        known = articles.months(batch_id, changes).unionByName(changes)
        known = known.groupBy("news_desk", "month", "id").agg(F.sum("n").alias("n")).where("n > 0")
        stored = articles.replace(batch_id, changes, known)
        totals = stored.groupBy("news_desk", "month").agg(F.sum("n").alias("n_rows"), F.count("id").alias("n_articles"))
        counts.replace(batch_id, changes, totals)
        changes.unpersist()

    def article(doc):
        v = F.try_parse_json(doc)
        return F.struct(
            P.string_field(v, "news_desk").alias("news_desk"),
            month_start(parse_pub_date(P.string_field(v, "pub_date"))).alias("month"),
            P.string_field(v, "_id").alias("id"),
        )

    docs = F.coalesce("docs", F.array().cast("array<string>"))
    listed = F.filter(F.transform(docs, article), lambda a: a["news_desk"].isNotNull() & a["month"].isNotNull())
    arrived = P.classify_payloads(source).select(
        "file_path",
        F.unix_micros(F.col("received_at")).alias("at"),
        "delivery_id",
        F.transform(listed, lambda a: F.to_json(a)).alias("articles"),
        *P.ROW_IDENTITY,
    )
    state = "at long, delivery_id long, articles string"
    changes = _with_state(arrived, ["file_path"], _recount_path, "article string, n long", state)
    run_available(changes.writeStream.outputMode("update").foreachBatch(recount), f"{folder}/checkpoint")
    return counts.rows()


def stream_redelivered_desk_counts(spark: SparkSession, root: str) -> DataFrame:
    """Desk-by-month counts kept right by a stream over the deliveries table, re-deliveries included."""
    return count_stream(spark, delivery_stream(spark, table_pattern(root, "deliveries")), run_folder(spark, "stream-recount"))


REDELIVERED_DESK_COUNTS_SQL = f"""
SELECT news_desk, month, count(*) AS n_rows, count(DISTINCT id) AS n_articles
FROM (SELECT news_desk, id, {PUB_MONTH} AS month FROM ({FLATTEN_ARTICLES_SQL}))
WHERE news_desk IS NOT NULL AND month IS NOT NULL GROUP BY ALL
"""
