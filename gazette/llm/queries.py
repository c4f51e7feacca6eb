"""The corpus operators applied to the tables of an archive root."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gazette.llm import (
    fill_in_middle,
    langid,
    line_dedup,
    mixing,
    near_duplicates,
    near_vectors,
    packing,
    pseudonyms,
    quality,
    token_alignment,
    token_counts,
    token_files,
    top_k,
)
from gazette.llm.tokens import load_tokenizer_json
from gazette.operators.sinks import store
from gazette.session import run_folder
from gazette.sources.tables import read_table


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document packed into 2,048-token sequences, one row per piece with the CRC-32 of its ids."""
    pieces = packing.pack_documents(read_table(spark, root, "documents"), load_tokenizer_json())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def token_file_digest(spark: SparkSession, root: str) -> DataFrame:
    """Write every document's token ids to files, read them back and return each document's CRC-32."""
    folder = run_folder(spark, "token-files")
    token_files.write_token_files(read_table(spark, root, "documents"), folder, load_tokenizer_json())
    return token_files.read_token_files(spark, folder).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document.

    A document of under 20 words, or with over 30 % of its words in repeated
    8-word windows, fails before the threshold table is asked.
    """
    judged = quality.apply_rules(read_table(spark, root, "documents").select("doc_id", "text"))
    n_words, repeated = F.col("measures.n_words"), F.col("measures.n_repeat_words")
    base_failed = (n_words < 20) | (100 * repeated > 30 * n_words)
    return judged.select(
        "doc_id",
        "measures.n_words",
        "measures.word_chars",
        "measures.n_symbols",
        "measures.n_dup_lines",
        "measures.n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & F.col("passed")).alias("kept"),
        "failed_rules",
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned on two of three folds.

    The fold is the CRC-32 of the document id modulo 3; documents of fold 1
    are held out, so their labels measure the accuracy.
    """
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    samples = langid.learn_dictionaries(docs.where(~held_out))
    found = langid.identify_languages(docs.select("doc_id", "text"), samples)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def near_duplicate_components(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose 5-word shingle sets are at least 85 % alike."""
    return near_duplicates.near_duplicate_groups(read_table(spark, root, "documents"), percent=85)


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages that an earlier one has, and the numbers of the deleted lines."""
    return line_dedup.remove_shared_blocks(read_table(spark, root, "documents").select("doc_id", "text"))


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """The order in which documents are used when small sources are repeated up to twice."""
    mixed = mixing.mix_sources(read_table(spark, root, "documents").select("doc_id", "source", "text"))
    return mixed.select("doc_id", "source", "epoch", "position")


def pseudonym_key(spark: SparkSession) -> bytes:
    """Key of the pseudonyms: the session's ``spark.gazette.pseudonym.key``, or a new random one for this run."""
    return spark.conf.get("spark.gazette.pseudonym.key", secrets.token_hex(32)).encode()


def pseudonymized_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its personal numbers, dates and addresses replaced by pseudonyms.

    Without ``spark.gazette.pseudonym.key`` each run has a random key, so its
    pseudonyms are not linked with those of other runs.
    """
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymize(docs, pseudonym_key(spark))


def edited_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document before and after its personal data is replaced.

    The counts are kept as trees and follow the replacements, so only the
    passages around them are encoded a second time. New counts can differ a
    little between runs unless ``spark.gazette.pseudonym.key`` is set.
    """
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    tokenizer = load_tokenizer_json()
    trees = store(token_counts.build_count_trees(docs, tokenizer), "token-counts")
    found = pseudonyms.pseudonymize(docs.withColumn("old", F.col("text")), pseudonym_key(spark))
    edited = found.where(F.size("replaced") > 0).select("doc_id", F.col("old").alias("text"), F.col("replaced").alias("edits"))
    updated = token_counts.update_count_trees(trees, edited, tokenizer).select(
        "doc_id", F.col("n_tokens").alias("new_tokens"), "encoded_chars"
    )
    return trees.select("doc_id", "n_tokens").join(updated, "doc_id", "left").select(
        "doc_id",
        "n_tokens",
        F.coalesce("new_tokens", "n_tokens").alias("n_tokens_edited"),
        F.coalesce("encoded_chars", F.lit(0)).alias("encoded_chars"),
    )


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """For every twentieth vector, the 20 others with the highest inner product in steps of 1/64."""
    vectors = read_table(spark, root, "embeddings")
    # A component that is no finite number becomes null, which takes its vector out.
    steps = F.transform(
        "embedding",
        lambda x: F.when(~F.isnan(x) & (F.abs(x) < float("inf")), F.floor(64 * x.cast("double"))),
    )
    return top_k.exact_top_k(vectors.select("vec_id", steps.alias("embedding")), F.col("vec_id") % 20 == 0, 20)


def near_vector_components(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of vectors with the same label and a cosine of 0.93 or more."""
    return near_vectors.near_vector_groups(read_table(spark, root, "embeddings"), least_cosine=0.93)


def fill_in_middle_texts(spark: SparkSession, root: str) -> DataFrame:
    """Every document as a fill-in-the-middle text, with the checksums of that text and of the one restored from it."""
    moved = fill_in_middle.rearrange_documents(read_table(spark, root, "documents"))
    return fill_in_middle.restore_documents(moved).select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.col("text_sha256").alias("output_sha256"),
        F.sha2("text", 256).alias("restored_sha256"),
    )


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers align in every document, with the checksum of the aligned groups."""
    aligned = token_alignment.align_tokens(read_table(spark, root, "documents"))
    checksum = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return aligned.withColumn("groups_sha256", checksum).drop("groups")
