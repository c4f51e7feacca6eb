"""Mixing sources to target weights by temperature.

Token shares of the sources are raised to an exponent between 0 (all alike)
and 1 (as they are), found by narrowing its range until the weights meet a
target entropy or a limit on repetition. Each source then runs through its
documents in random blocks until its token budget is used up. All steps are
native Spark expressions, and texts are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gazette.operators.common import broadcast_if_small
from gazette.operators.sinks import store

STEPS = 15  # exponents tried in one pass over the sources
PASSES = 5  # the exponent is then known to one in a million


def word_count(text_column: str = "text") -> Column:
    """Words and runs of punctuation of a text, plus one for its end: a cheap stand-in for its tokens."""
    text = F.coalesce(F.col(f"`{text_column}`"), F.lit(""))
    return F.regexp_count(text, F.lit(r"\w+|[^\w\s]+")) + 1


def _narrow(shares: DataFrame, measure, meets) -> float:
    """Largest exponent in [0, 1] at which ``meets`` still holds; it must hold up to some exponent."""
    low, high = 0.0, 1.0
    for _ in range(PASSES):
        tried = [low + (high - low) * i / (STEPS + 1) for i in range(STEPS + 2)]
        values = shares.agg(*(measure(a).alias(f"m{i}") for i, a in enumerate(tried))).first()
        good = [i for i, v in enumerate(values) if meets(v)]
        if not good:
            return low
        if good[-1] == len(tried) - 1:
            return high
        low, high = tried[good[-1]], tried[good[-1] + 1]
    return low


def _entropy(exponent: float) -> Column:
    """Entropy in nats of the weights share ** exponent, normalised."""
    powers = F.pow("share", F.lit(exponent))
    return F.log(F.sum(powers)) - exponent * F.sum(powers * F.log("share")) / F.sum(powers)


def _spread(exponent: float) -> Column:
    """How many times as often the smallest source is repeated as the largest."""
    return F.pow(F.max("share") / F.min("share"), F.lit(1 - exponent))


def temperature_weights(
    totals: DataFrame, target_entropy: float | None = None, max_repeats: float | None = None
) -> DataFrame:
    """Weights of the sources in ``totals`` (columns ``source`` and ``tokens``).

    The exponent is the largest whose weights reach ``target_entropy`` (nats;
    the even mix if none does), or, without one, 0. ``max_repeats`` then raises
    it as far as needed for no source to be repeated more often while the
    largest is used once. Adds ``share`` and ``weight``, each summing to 1.
    """
    total = totals.agg(F.sum("tokens")).first()[0] or 1
    shares = totals.withColumn("share", F.col("tokens") / F.lit(float(total)))
    exponent = 0.0
    if target_entropy is not None:
        exponent = _narrow(shares, _entropy, lambda v: v is not None and v >= target_entropy)
    if max_repeats is not None:
        # Repetition falls as the exponent grows, so look for the last one that is still too flat.
        exponent = max(exponent, _narrow(shares, _spread, lambda v: v is not None and v > max_repeats))
    powers = F.pow("share", F.lit(exponent))
    whole = shares.agg(F.sum(powers)).first()[0] or 1.0
    return shares.withColumn("weight", powers / F.lit(whole))


def mix_sources(
    docs: DataFrame,
    target_entropy: float | None = None,
    max_repeats: float | None = 2.0,
    budget: int | None = None,
    block_tokens: int = 1 << 20,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
) -> DataFrame:
    """Repeat and order documents so that their sources have the target weights.

    A source runs through all its documents once per epoch, in blocks of about
    ``block_tokens`` tokens, at least 64 an epoch, dealt and ordered at random.
    It stops at the block that comes closest to its part of ``budget``. The
    default budget is the smallest that uses every document at least once.

    Returns the columns of ``docs`` for every use of a document, and ``epoch``
    (from 0) and ``position`` (0 to 1): in its order, each stretch of the
    result has the target weights. Input columns of these names are replaced.
    Rows with a null source form a source of their own. Null and empty texts
    count as one token. Rows with equal ids are used alike. An empty table
    gives an empty result.
    """
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("epoch", "position")]
    names = [f"`{c}`" for c in docs.columns if c.lower() not in ("epoch", "position")]
    source, doc = F.col(f"`{source_column}`"), F.col(f"`{id_column}`")
    sized = docs.select(source.alias("source"), doc.alias("doc"), word_count(text_column).alias("tokens"))
    sized = store(sized, "mixing")  # narrow: the texts are counted once
    totals = store(sized.groupBy("source").agg(F.sum("tokens").alias("tokens")), "mixing")
    weights = temperature_weights(totals, target_entropy, max_repeats)
    if budget is None:
        budget = weights.agg(F.max(F.col("tokens") / F.col("weight"))).first()[0] or 0
    plan = weights.select(
        F.col("source").alias("_source"),
        (F.col("weight") * F.lit(float(budget))).alias("_budget"),
        F.greatest(F.lit(64), F.ceil(F.col("tokens") / block_tokens)).cast("int").alias("_blocks"),
        # A hair less than the quotient, so that rounding adds no epoch.
        F.ceil(F.col("weight") * F.lit(float(budget)) / F.col("tokens") - 1e-6).cast("int").alias("_epochs"),
    ).where("_epochs > 0")
    plan = broadcast_if_small(store(plan, "mixing"))

    def dealt(rows: DataFrame, source: Column, doc: Column) -> DataFrame:
        """Each use of a document with its block: random, and another one in each epoch."""
        rows = rows.join(plan, source.eqNullSafe(F.col("_source")))
        rows = rows.withColumn("_epoch", F.explode(F.sequence(F.lit(0), F.col("_epochs") - 1)))
        random = F.xxhash64(doc, F.col("_epoch"), F.lit(seed))
        return rows.withColumn("_random", random).withColumn("_block", F.pmod("_random", "_blocks").cast("int"))

    run = Window.partitionBy("_source").orderBy("_epoch", "_block")
    blocks = (
        dealt(sized, F.col("source"), F.col("doc"))
        .groupBy("_source", "_epoch", "_block", "_budget")
        .agg(F.sum("tokens").alias("_size"))
        .withColumn("_before", F.sum("_size").over(run) - F.col("_size"))
        .where(F.col("_before") + F.col("_size") / 2 <= F.col("_budget") * (1 + 1e-9))
        .select(
            F.col("_source").alias("_s"), F.col("_epoch").alias("_e"), F.col("_block").alias("_b"), "_size", "_before"
        )
    )
    used = dealt(docs.select(*kept), source, doc).join(
        broadcast_if_small(store(blocks, "mixing")),
        F.col("_source").eqNullSafe(F.col("_s")) & (F.col("_epoch") == F.col("_e")) & (F.col("_block") == F.col("_b")),
    )
    within = F.pmod(F.shiftrightunsigned("_random", 20), F.lit(1 << 30)) / F.lit(float(1 << 30))
    position = (F.col("_before") + within * F.col("_size")) / F.col("_budget")
    return used.select(*names, F.col("_epoch").alias("epoch"), F.least(position, F.lit(1.0)).alias("position"))
