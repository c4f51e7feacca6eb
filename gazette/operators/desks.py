"""Desks of articles that name none, predicted from what else the article says."""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gazette.functions.text import WHITESPACE

# Columns that count as one feature, and those whose words count each.
KIND_COLUMNS = ["section_name", "subsection_name", "type_of_material", "document_type", "print_section", "source"]
TEXT_COLUMNS = ["headline_main", "snippet", "lead_paragraph"]

# The model keeps one weight for each label and hashed feature: half a megabyte a label.
FEATURES = 1 << 16


def desk_label(desk: Column | str = "news_desk") -> Column:
    """A desk trimmed and lower-cased; NULL where it is NULL, empty or only white space."""
    desk = F.col(desk) if isinstance(desk, str) else desk
    return F.nullif(F.lower(F.regexp_replace(desk, f"^[{WHITESPACE}]+|[{WHITESPACE}]+$", "")), F.lit(""))


def held_out(seed: int, id_column: str = "id") -> Column:
    """True for about a fifth of the ids, the same ones for a seed; false for NULL."""
    return F.coalesce(F.pmod(F.xxhash64(F.lit(seed), id_column), F.lit(5)) == 0, F.lit(False)) & F.col(id_column).isNotNull()


def _features() -> Column:
    kinds = [F.concat(F.lit(f"{c}="), F.lower(F.coalesce(c, F.lit("")))) for c in KIND_COLUMNS]
    words = [F.split(F.lower(F.coalesce(c, F.lit(""))), r"[^\p{L}\p{N}]+") for c in TEXT_COLUMNS]
    tags = F.transform("keywords_raw", lambda k: F.concat(F.lit("tag="), F.lower(F.coalesce(k["value"], F.lit("")))))
    return F.concat(F.array(*kinds), *words, F.coalesce(tags, F.array().cast("array<string>")))


def fill_missing_desks(articles: DataFrame, seed: int = 1) -> DataFrame:
    """Predict the desk of every article that lacks one, and of held-out ones to measure the errors.

    A naive Bayes model learns from all articles with a desk but those of the
    held-out ids, in one pass that adds up feature counts for each desk.
    Returns ``id``, ``label`` (NULL where the desk is lacking) and
    ``predicted_desk`` for each row that lacks a desk or is held out.
    """
    rows = articles.select("id", desk_label().alias("label"), _features().alias("words"), held_out(seed).alias("_held_out"))
    rows = HashingTF(inputCol="words", outputCol="features", numFeatures=FEATURES).transform(rows).drop("words")
    known = rows.where("label is not null and not _held_out")
    if known.isEmpty():
        raise ValueError("no article with a desk to learn from")
    labels = StringIndexer(inputCol="label", outputCol="number", stringOrderType="frequencyDesc").fit(known)
    model = NaiveBayes(labelCol="number", predictionCol="predicted").fit(labels.transform(known))
    predicted = model.transform(rows.where("label is null or _held_out"))
    names = IndexToString(inputCol="predicted", outputCol="predicted_desk", labels=labels.labels)
    return names.transform(predicted).select("id", "label", "predicted_desk")


def prediction_report(predicted: DataFrame) -> DataFrame:
    """One row: held-out articles, the share predicted right, and that of always naming the most frequent desk."""
    known = predicted.where("label is not null")
    right = known.groupBy("label").agg(F.count("*").alias("n"), F.count_if(F.col("label") == F.col("predicted_desk")).alias("right"))
    total = F.sum("n")
    return right.select(
        F.coalesce(total, F.lit(0)).alias("n_held_out"),
        (F.sum("right") / total).alias("share_right"),
        (F.max("n") / total).alias("share_most_frequent"),
    )
