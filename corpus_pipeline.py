"""From raw documents to packed training sequences, in stages.

Each stage is a function of (spark, docs, root) on the documents that the one
before has left; its result is written as Parquet and read again, so a run
survives lost executors and any stage can be looked at or repeated alone.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gazette.llm import langid, line_dedup, mixing, near_duplicates, packing
from gazette.llm.tokens import load_tokenizer_json
from gazette.operators.common import broadcast_if_small
from gazette.operators.sinks import store
from gazette.sources.tables import read_table


# Columns that the stages work on.
COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _keeping_columns(stage: Stage) -> Stage:
    """Let a stage pass on further columns under any name, also one that an operator uses for its own."""

    @functools.wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
        names = [c if c in COLUMNS else f"further_{i}" for i, c in enumerate(docs.columns)]
        return stage(spark, docs.toDF(*names), root).toDF(*docs.columns)

    return run_stage


@_keeping_columns
def clear_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents whose text is clearly in one of the languages of the labelled ones.

    Texts without letters go, null and empty ones too. If no document has a
    language, none can be told and all go.
    """
    found = langid.identify_languages(docs, langid.learn_dictionaries(docs))
    return found.where("accepted").select(*docs.columns)


@_keeping_columns
def unshared_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Delete passages that an earlier document has; a document left without words goes."""
    shortened = line_dedup.remove_shared_blocks(docs)
    shortened = shortened.where(F.col("removed_lines").isNull() | F.col("text").rlike(r"\S"))
    changed = F.col("removed_lines").isNotNull()
    length = F.when(changed, F.length("text")).otherwise(F.col("n_chars")).alias("n_chars")
    return shortened.select(*(length if c == "n_chars" else F.col(c) for c in docs.columns))


@_keeping_columns
def one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first document of each group of near duplicates, and every document without one."""
    groups = near_duplicates.near_duplicate_groups(docs, percent=80)
    dropped = store(groups.where("not kept").select("doc_id").distinct(), "near-duplicates")
    return docs.join(broadcast_if_small(dropped), "doc_id", "left_anti").select(*docs.columns)


@_keeping_columns
def mixed_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat the documents of small sources up to twice, and write all in mixed order."""
    mixed = mixing.mix_sources(docs, max_repeats=2.0)
    return mixed.repartitionByRange("position").sortWithinPartitions("position").select(*docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens."""
    return packing.pack_documents(docs, load_tokenizer_json())


STAGES = [
    ("language", clear_language),
    ("line dedup", unshared_lines),
    ("near duplicates", one_of_each_group),
    ("source mix", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of an archive root."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, root), "corpus-" + name.replace(" ", "-"))
    return docs
