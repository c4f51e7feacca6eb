"""Declared schemas of the archive: envelope, document, flat article, ledger."""

from __future__ import annotations

from pyspark.sql import types as T

KEYWORD = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("major", T.StringType()),
    ]
)
KEYWORDS = T.ArrayType(KEYWORD)

# The 22 flat article columns, in table order. The null policy visits them in
# this order, so the order is part of the table's definition.
ARTICLE_COLUMNS = [
    "id",
    "web_url",
    "source",
    "document_type",
    "type_of_material",
    "pub_date",
    "news_desk",
    "section_name",
    "subsection_name",
    "headline_main",
    "headline_print",
    "headline_seo",
    "snippet",
    "lead_paragraph",
    "word_count",
    "byline_original",
    "keywords_raw",
    "keywords",
    "print_page",
    "print_section",
    "multimedia_count",
    "language",
]

_ARTICLE_TYPES = {"word_count": T.LongType(), "multimedia_count": T.IntegerType(), "keywords_raw": KEYWORDS}

ARTICLE = T.StructType(
    [T.StructField(name, _ARTICLE_TYPES.get(name, T.StringType())) for name in ARTICLE_COLUMNS]
)

# Monthly partition columns of every stored article table.
PARTITION_COLUMNS = ["year", "month"]

ARTICLE_PARTITIONED = T.StructType(
    ARTICLE.fields
    + [T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType())]
)

LEDGER = T.StructType(
    [
        T.StructField("feed", T.StringType()),
        T.StructField("month_key", T.StringType()),
        T.StructField("attempt", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("delivery_id", T.LongType()),
        T.StructField("recorded_at", T.TimestampType()),
    ]
)

DELIVERY = T.StructType(
    [
        T.StructField("delivery_id", T.LongType()),
        T.StructField("feed", T.StringType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)
