"""Quality rules: a table of thresholds compiled into one projection.

A rule bounds one measure of a text. Measures are ratios of lengths, symbols,
stop words and lines, all native Spark expressions; ``apply_rules`` turns the
table into columns of a single projection, without user functions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
NOT_SPACE = r"[^\x20\x09-\x0D]"
WINDOW = 8  # words in a window that counts as repeated; a power of two

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "a an and are as at be but by for from has have he in is it not of on or she that the they this to was were which with you "
    "aber als am an auch auf aus bei das dass dem den der des die ein eine einer es für ich im in ist mit nicht sich sie sind "
    "so und von war wie wird zu zum zur "
    "au aux avec ce ces dans de des du elle en est et il je la le les leur mais ne nous on ou par pas plus pour que qui sa se "
    "ses son sont sur un une vous "
    "al como con de del el ella en entre era es esta este la las lo los más no para pero por que se ser si sin su sus un una y"
).split()


class Rule(NamedTuple):
    """A text passes when its measure lies within the bounds; None leaves a side open."""

    measure: str
    least: float | None
    most: float | None


# Bounds in the range of published filters for web text.
RULES = [
    Rule("mean_word_length", 2.0, 14.0),
    Rule("symbols_per_word", None, 0.1),
    Rule("exclamations_per_word", None, 0.3),
    Rule("capital_share", None, 0.4),
    Rule("letter_word_share", 0.7, None),
    Rule("stop_word_share", 0.02, None),
    Rule("duplicate_line_share", None, 0.3),
    Rule("bullet_line_share", None, 0.9),
    Rule("ellipsis_line_share", None, 0.3),
]


def _count(text: Column, other_than: str) -> Column:
    """Characters of ``text`` left when everything that matches ``other_than`` is cut."""
    return F.length(F.regexp_replace(text, other_than, ""))


def _share(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, part / whole).otherwise(0.0)


def _kept_columns(docs: DataFrame, added: list[str]) -> list[Column]:
    """The columns of ``docs`` that no added column replaces."""
    return [F.col(f"`{c}`") for c in docs.columns if c.lower() not in added]


def measure_texts(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add counts and ratios of every whole text as the struct ``measures``.

    A null text has no words and no lines; a ratio over none is 0. An input
    column named ``measures`` is replaced, the others stay.

    Words in windows of WINDOW words that occur at least twice are counted in
    steps: hashes of all windows; if two are equal, the windows in hash order;
    the places of those equal to a neighbour; and the words these cover.
    """
    text = F.coalesce(F.col(f"`{text_column}`"), F.lit(""))
    split = docs.select(
        *_kept_columns(docs, ["measures", "_words", "_lines", "_text"]),
        text.alias("_text"),
        F.filter(F.split(text, SPACE), lambda w: w != "").alias("_words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(NOT_SPACE)).alias("_lines"),
    )
    words, lines, text = F.col("_words"), F.col("_lines"), F.col("_text")
    hashed = split.withColumn("_hashes", F.when(F.size(words) > WINDOW, F.transform(words, lambda w: F.xxhash64(w))))
    span = 1
    while span < WINDOW:  # hashes of runs of 2, 4, 8 words, each from two of half the length
        joined = F.transform("_hashes", lambda h, i: F.xxhash64(h, F.get("_hashes", i + span)))
        hashed, span = hashed.withColumn("_hashes", joined), 2 * span
    hashed = hashed.withColumn("_hashes", F.slice("_hashes", 1, F.size("_hashes") - (WINDOW - 1)))
    ordered = F.sort_array(F.transform("_hashes", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    hashed = hashed.withColumn(
        "_ordered", F.when(F.size(F.array_distinct("_hashes")) < F.size("_hashes"), ordered)
    )
    near = lambda i: F.get("_ordered", i)["h"]
    repeated = F.filter("_ordered", lambda x, i: (x["h"].eqNullSafe(near(i - 1))) | (x["h"].eqNullSafe(near(i + 1))))
    covered = F.aggregate(
        F.sort_array(F.transform(repeated, lambda x: x["i"])),
        F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
        lambda acc, i: F.struct((acc["n"] + F.least(i - acc["last"], F.lit(WINDOW))).alias("n"), i.alias("last")),
        lambda acc: acc["n"],
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": _count(text, r"[^#*$%&|<>]+"),
        "n_exclamations": _count(text, r"[^!]+"),
        "n_capitals": _count(text, r"\P{Lu}+"),
        "n_letter_words": F.size(F.filter(words, lambda w: w.rlike(r"\p{L}"))),
        "n_stop_words": F.size(F.filter(words, lambda w: F.lower(w).isin(sorted(set(STOP_WORDS))))),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_bullet_lines": F.size(F.filter(lines, lambda x: x.rlike(r"^\s*[-*•]"))),
        "n_ellipsis_lines": F.size(F.filter(lines, lambda x: x.rlike(r"(\.\.\.|…)\s*$"))),
        "n_repeat_words": F.coalesce(covered, F.lit(0)),
    }
    counted = hashed.withColumn("measures", F.struct(*(c.cast("long").alias(name) for name, c in counts.items())))
    m = F.col("measures")
    ratios = {
        "mean_word_length": _share(m["word_chars"], m["n_words"]),
        "symbols_per_word": _share(m["n_symbols"], m["n_words"]),
        "exclamations_per_word": _share(m["n_exclamations"], m["n_words"]),
        "capital_share": _share(m["n_capitals"], m["word_chars"]),
        "letter_word_share": _share(m["n_letter_words"], m["n_words"]),
        "stop_word_share": _share(m["n_stop_words"], m["n_words"]),
        "duplicate_line_share": _share(m["n_dup_lines"], m["n_lines"]),
        "bullet_line_share": _share(m["n_bullet_lines"], m["n_lines"]),
        "ellipsis_line_share": _share(m["n_ellipsis_lines"], m["n_lines"]),
    }
    return counted.withColumn("measures", F.struct("measures.*", *(c.alias(n) for n, c in ratios.items()))).drop(
        "_words", "_lines", "_text", "_hashes", "_ordered"
    )


def apply_rules(docs: DataFrame, rules: list[Rule] = RULES, text_column: str = "text") -> DataFrame:
    """Judge every text by a table of thresholds.

    Adds ``measures``, ``failed_rules`` (the measures out of bounds, in table
    order) and ``passed``. A null, empty or wordless text fails every rule
    that asks for a least value. Repeated rows are judged alike.
    """
    measured = measure_texts(docs, text_column)
    failed = []
    for rule in rules:
        value = F.col("measures")[rule.measure]
        out = F.lit(False)
        if rule.least is not None:
            out = out | (value < rule.least)
        if rule.most is not None:
            out = out | (value > rule.most)
        failed.append(F.when(out, F.lit(rule.measure)))
    return measured.select(
        *_kept_columns(measured, ["failed_rules", "passed"]), F.array_compact(F.array(*failed)).alias("failed_rules")
    ).withColumn("passed", F.size("failed_rules") == 0)
