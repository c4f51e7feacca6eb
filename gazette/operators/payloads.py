"""Monthly payloads: envelope validation, latest delivery per path, documents.

A payload is one month of one feed, ``{"response": {"docs": [DOC, ...]}}``,
delivered as text. Validation looks only at the envelope; documents are
parsed one by one so that a single odd field never spoils a file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gazette.functions.paths import archive_month, archive_year
from gazette.operators.common import broadcast_if_small
from gazette.operators.sinks import store
from gazette.schemas import ARTICLE_COLUMNS, KEYWORDS

# Statuses, in the order the checks run; the first failing check wins.
MALFORMED = "malformed"
MISSING_RESPONSE = "missing_response"
MISSING_DOCS = "missing_docs"
EMPTY = "empty"
OK = "ok"

# The payload is parsed as the first of two fields. Text that is not exactly
# one JSON value never reaches the second one; documents come as JSON text, and
# a field of the wrong type becomes NULL without failing the record.
_FRAMED = "payload STRUCT<response: STRUCT<docs: ARRAY<STRING>>>, complete INT"
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Columns that identify one physical delivery row (see ``sources.tables``).
ROW_IDENTITY = ["_source_file", "_source_row"]


def with_archive_month(df: DataFrame, path: str = "file_path") -> DataFrame:
    """Add ``year`` and ``month`` taken from the path, not from any date."""
    return df.withColumn("year", archive_year(path)).withColumn("month", archive_month(path))


def classify_payloads(df: DataFrame, payload: str = "payload") -> DataFrame:
    """Add ``status``, ``n_docs`` and ``docs`` (ARRAY<STRING>) to each payload row.

    malformed: empty text, not exactly one JSON value, or a NULL document;
    missing_response: no ``response`` or a null one; missing_docs: no
    ``docs`` list; empty: ``docs`` is ``[]``; otherwise ok. ``n_docs`` counts
    the documents of ok payloads and is 0 for every other status.
    """
    framed = F.from_json(F.concat(F.lit('{"payload":'), F.col(payload), F.lit(',"complete":1}')), _FRAMED, _STRICT)
    # The count rules out text that brings fields of its own into the frame.
    one = F.json_array_length(F.concat(F.lit("["), F.col(payload), F.lit("]"))) == 1
    single = F.coalesce(one & framed["complete"].isNotNull(), F.lit(False))
    envelope = framed["payload"]
    docs = envelope["response"]["docs"]
    # A response that is present but not an object is not "missing".
    response_present = envelope["response"].isNotNull() | F.get_json_object(
        F.col(payload), "$.response"
    ).isNotNull()
    status = (
        F.when(~single, F.lit(MALFORMED))
        .when(docs.isNotNull() & (F.size(docs) != F.size(F.array_compact(docs))), F.lit(MALFORMED))
        .when(~response_present, F.lit(MISSING_RESPONSE))
        .when(docs.isNull(), F.lit(MISSING_DOCS))
        .when(F.size(docs) == 0, F.lit(EMPTY))
        .otherwise(F.lit(OK))
    )
    return (
        df.withColumn("_envelope_docs", _as_json(docs, F.col(payload)))
        .withColumn("status", status)
        .withColumn("n_docs", F.when(F.col("status") == OK, F.size("_envelope_docs")).otherwise(0).cast("bigint"))
        .withColumn("docs", F.when(F.col("status") == OK, F.col("_envelope_docs")))
        .drop("_envelope_docs")
    )


def _as_json(docs: Column, payload: Column) -> Column:
    """Documents as JSON text also where one is a plain text, which parsing has stripped of its quotes."""
    variants = F.from_json(payload, "response STRUCT<docs: ARRAY<VARIANT>>")["response"]["docs"]
    plain = F.exists(docs, lambda d: ~F.coalesce(d, F.lit("{")).startswith("{"))
    return F.when(plain, F.transform(variants, lambda v: F.to_json(v))).otherwise(docs)


def distinct_deliveries(deliveries: DataFrame) -> DataFrame:
    """Drop logged copies of the same delivery, keeping one physical row each.

    With a row identity (as the table reader adds) only narrow columns are
    shuffled; the copies to drop are found on them and removed from the wide
    rows with a size-checked broadcast anti-join.
    """
    if not all(c in deliveries.columns for c in ROW_IDENTITY):
        return deliveries.dropDuplicates(["delivery_id"])
    meta = deliveries.select("delivery_id", *ROW_IDENTITY)
    keep = meta.groupBy("delivery_id").agg(F.min(F.struct(*ROW_IDENTITY)).alias("k")).select("k.*")
    copies = meta.join(keep, ROW_IDENTITY, "left_anti").select(*ROW_IDENTITY)
    return deliveries.join(broadcast_if_small(copies), ROW_IDENTITY, "left_anti")


def latest_per_path(deliveries: DataFrame) -> DataFrame:
    """The delivery that stands for each file path: latest ``received_at``, then
    greatest ``delivery_id``; logged copies count once.

    The winner is chosen on narrow columns; the superseded deliveries, a
    minority of re-fetches, are then removed from the wide payload rows, so
    payloads are not shuffled when that set is small enough to broadcast.
    """
    if not all(c in deliveries.columns for c in ROW_IDENTITY):
        deliveries = deliveries.withColumn("_source_file", F.lit("")).withColumn(
            "_source_row", F.col("delivery_id")
        ).dropDuplicates(["delivery_id"])
    meta = deliveries.select("file_path", "received_at", "delivery_id", *ROW_IDENTITY)
    order = F.struct("received_at", "delivery_id", F.struct(*ROW_IDENTITY).alias("row"))
    winners = meta.groupBy("file_path").agg(F.max(order).alias("w")).select("w.row.*")
    superseded = meta.join(winners, ROW_IDENTITY, "left_anti").select(*ROW_IDENTITY)
    return deliveries.join(broadcast_if_small(superseded), ROW_IDENTITY, "left_anti")


def latest_valid(deliveries: DataFrame) -> DataFrame:
    """The latest ok delivery of each path, with its ``year`` and ``month``.

    Needs a row identity. Every payload is parsed once: the rows found ok are
    stored without their payloads, and the latest of them then picked out.
    """
    ok = classify_payloads(deliveries).where(F.col("status") == OK)
    ok = store(ok.select("file_path", "received_at", "delivery_id", *ROW_IDENTITY), "valid-payloads")
    latest = latest_per_path(ok).select(*ROW_IDENTITY)
    return with_archive_month(deliveries.join(broadcast_if_small(latest), ROW_IDENTITY, "left_semi"))


def validate_payloads(deliveries: DataFrame) -> DataFrame:
    """One row per distinct delivery with its envelope status and document count."""
    classified = with_archive_month(classify_payloads(deliveries))
    # Copies are identical rows, so they classify alike: deduplicate the
    # narrow result instead of the wide payloads.
    return classified.select("delivery_id", "file_path", "year", "month", "status", "n_docs").dropDuplicates(
        ["delivery_id"]
    )


def classify_latest(deliveries: DataFrame) -> DataFrame:
    """The latest delivery of each path with its month, status and documents, without the payload text."""
    return with_archive_month(classify_payloads(latest_per_path(deliveries))).drop("payload")


def conversion_status(deliveries: DataFrame) -> DataFrame:
    """Status of the file at each path, taken from its latest delivery."""
    return file_status(classify_latest(deliveries))


def file_status(latest: DataFrame) -> DataFrame:
    """One status row for each classified file."""
    return latest.select(
        "file_path",
        "delivery_id",
        "year",
        "month",
        "status",
        "n_docs",
        F.col("n_docs").alias("n_rows"),
    )


def explode_documents(classified: DataFrame) -> DataFrame:
    """One row per document of each ok payload, with its 0-based position.

    Keeps ``file_path``, ``year``, ``month`` and ``delivery_id``; ``doc`` is
    the document's JSON text. ``docs`` is NULL for every status but ok, so no
    filter on the status is needed; the outer generator plus a filter on the
    generated position keeps the optimizer from pushing a copy of the
    envelope parse down into the scan.
    """
    keep = [c for c in ("delivery_id", "feed", "file_path", "year", "month") if c in classified.columns]
    exploded = classified.select(*keep, F.posexplode_outer("docs").alias("position", "doc"))
    return exploded.filter(F.col("position").isNotNull())


def payload_documents(deliveries: DataFrame) -> DataFrame:
    """Documents of the latest ok file at each path, with file, month and position."""
    docs = explode_documents(with_archive_month(classify_payloads(latest_per_path(deliveries))))
    v = F.try_parse_json("doc")
    return docs.select(
        "file_path",
        "year",
        "month",
        F.col("position").cast("int").alias("position"),
        string_field(v, "_id").alias("doc_id"),
        "doc",
    )


def _kind(v: Column, path: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def string_field(v: Column, path: str) -> Column:
    """A JSON string at ``path``; NULL when absent, null or of another type."""
    path = path if path.startswith("$") else f"$.{path}"
    return F.when(_kind(v, path) == "STRING", F.try_variant_get(v, path, "string"))


def _integer_field(v: Column, path: str) -> Column:
    """A JSON integer at ``path`` as BIGINT; NULL for text, decimals or null."""
    path = f"$.{path}"
    return F.when(_kind(v, path).isin("TINYINT", "SMALLINT", "INT", "BIGINT"), F.try_variant_get(v, path, "bigint"))


def _item_count(v: Column, path: str) -> Column:
    """Length of a list, key count of an object, else 0."""
    return F.coalesce(
        F.size(F.try_variant_get(v, path, "array<variant>")),
        F.size(F.try_variant_get(v, path, "map<string,variant>")),
        F.lit(0),
    ).cast("int")


def _object_child(v: Column, parent: str, child: str) -> Column:
    """String child of an object field; NULL when the parent is not an object
    (a path step into a list, a string or null finds nothing)."""
    return string_field(v, f"$.{parent}.{child}")


def flatten_documents(docs: DataFrame, doc: str = "doc") -> DataFrame:
    """The 22 flat article columns from each document's JSON text.

    Every field is optional. ``id`` comes from ``_id``; the headline and
    byline children are NULL unless the parent is an object; a field of the
    wrong type is NULL; ``word_count`` must be a JSON integer.
    ``keywords_raw`` is the keyword list (NULL if absent, null or not a
    list) and ``keywords`` its JSON text with every element field shown,
    ``[]`` when there is no list.
    ``multimedia_count`` is the length of a list, the key count of an
    object, else 0. Other columns of ``docs`` are kept in front.
    """
    # A repeated key keeps its last value instead of costing the row its fields.
    docs.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    v = F.try_parse_json(F.col(doc))
    keywords_raw = F.try_variant_get(v, "$.keywords", KEYWORDS.simpleString())
    columns = {
        "id": string_field(v, "_id"),
        "web_url": string_field(v, "web_url"),
        "source": string_field(v, "source"),
        "document_type": string_field(v, "document_type"),
        "type_of_material": string_field(v, "type_of_material"),
        "pub_date": string_field(v, "pub_date"),
        "news_desk": string_field(v, "news_desk"),
        "section_name": string_field(v, "section_name"),
        "subsection_name": string_field(v, "subsection_name"),
        "headline_main": _object_child(v, "headline", "main"),
        "headline_print": _object_child(v, "headline", "print_headline"),
        "headline_seo": _object_child(v, "headline", "seo"),
        "snippet": string_field(v, "snippet"),
        "lead_paragraph": string_field(v, "lead_paragraph"),
        "word_count": _integer_field(v, "word_count"),
        "byline_original": _object_child(v, "byline", "original"),
        "keywords_raw": keywords_raw,
        "keywords": F.coalesce(F.to_json(keywords_raw, {"ignoreNullFields": "false"}), F.lit("[]")),
        "print_page": string_field(v, "print_page"),
        "print_section": string_field(v, "print_section"),
        "multimedia_count": _item_count(v, "$.multimedia"),
        "language": string_field(v, "language"),
    }
    front = [c for c in docs.columns if c != doc]
    return docs.select(*front, *[columns[name].alias(name) for name in ARTICLE_COLUMNS])


def flatten_articles(deliveries: DataFrame) -> DataFrame:
    """Flat article rows of the latest ok file at each path, tagged with its month."""
    return flatten_files(classify_latest(deliveries))


def flatten_files(latest: DataFrame) -> DataFrame:
    """Flat article rows of classified files, tagged with their month."""
    docs = explode_documents(latest)
    docs = docs.select("file_path", F.col("position").cast("int").alias("position"), "year", "month", "doc")
    return flatten_documents(docs)


def redelivery_changes(deliveries: DataFrame) -> DataFrame:
    """Articles added, removed and changed between a path's two latest ok deliveries.

    For every path with at least two distinct ok deliveries, the latest and
    the one before it (by ``received_at``, then ``delivery_id``) are
    flattened, and each side is summarised per article id as a count and a
    hash of its flat rows; ids are then compared. Rows without an id are
    compared as one group. A path's documents never leave their deliveries'
    tasks until the per-id summaries are shuffled on (path, id).
    """
    ok = with_archive_month(classify_payloads(distinct_deliveries(deliveries)))
    order = Window.partitionBy("file_path").orderBy(F.desc("received_at"), F.desc("delivery_id"))
    # One row per ok delivery of a path: the ranking runs on narrow columns.
    ranked = (
        ok.filter(F.col("status") == OK)
        .select("file_path", "delivery_id", "received_at")
        .withColumn("_rank", F.row_number().over(order))
        .filter(F.col("_rank") <= 2)
    )
    pairs = ranked.groupBy("file_path").agg(
        F.max(F.when(F.col("_rank") == 1, F.col("delivery_id"))).alias("latest_delivery_id"),
        F.max(F.when(F.col("_rank") == 2, F.col("delivery_id"))).alias("previous_delivery_id"),
    ).filter(F.col("previous_delivery_id").isNotNull())
    sides = ranked.join(pairs, "file_path", "left_semi").select("file_path", "delivery_id", "_rank")
    docs = explode_documents(ok.join(sides, ["file_path", "delivery_id"], "left_semi"))
    flat = flatten_documents(docs.select("file_path", "delivery_id", "doc"))
    # The hash skips NULLs, so each column's NULL flag goes in as well.
    row_hash = F.xxhash64(*[x for c in ARTICLE_COLUMNS for x in (F.col(c), F.col(c).isNull())])
    per_id = (
        flat.join(sides, ["file_path", "delivery_id"])
        .groupBy("file_path", "id", "_rank")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum(row_hash.cast("decimal(38,0)")).alias("_h"))
    )
    latest = per_id.filter(F.col("_rank") == 1).select("file_path", "id", F.struct("_n", "_h").alias("_new")).alias("l")
    previous = per_id.filter(F.col("_rank") == 2).select("file_path", "id", F.struct("_n", "_h").alias("_old")).alias("p")
    same_key = (F.col("l.file_path") == F.col("p.file_path")) & F.col("l.id").eqNullSafe(F.col("p.id"))
    compared = latest.join(previous, same_key, "full").select(
        F.coalesce(F.col("l.file_path"), F.col("p.file_path")).alias("file_path"), "_new", "_old"
    )
    counts = compared.groupBy("file_path").agg(
        F.count_if(F.col("_old").isNull()).alias("ids_added"),
        F.count_if(F.col("_new").isNull()).alias("ids_removed"),
        F.count_if(F.col("_new").isNotNull() & F.col("_old").isNotNull() & (F.col("_new") != F.col("_old"))).alias(
            "ids_changed"
        ),
        F.count_if(F.col("_new").isNotNull() & (F.col("_new") == F.col("_old"))).alias("ids_same"),
    )
    return pairs.join(counts, "file_path", "left").select(
        "file_path",
        "previous_delivery_id",
        "latest_delivery_id",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("ids_added", "ids_removed", "ids_changed", "ids_same")],
    )
