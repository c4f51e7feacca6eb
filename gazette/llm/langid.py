"""Language identification by compression.

For every language a zstandard dictionary holds raw sample text. A text
compresses best with the dictionary of its own language, which repeats its
words and endings; a text that compresses almost as well with another one is
rejected as unclear.
"""

from __future__ import annotations

import functools
import re
import unicodedata

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gazette.llm.storage import bound_batches

UNKNOWN = "und"
LEVEL = 6
BLOCK_BYTES = 2048  # texts are compressed in blocks, so that their own repetitions don't hide the dictionary's

_NOT_LETTERS = re.compile(r"[\W\d_]+")


def normalize(text: str) -> str:
    """Lower-case words of letters, single spaces between them."""
    return _NOT_LETTERS.sub(" ", unicodedata.normalize("NFC", text).lower()).strip()


def learn_dictionaries(
    labelled: DataFrame,
    text_column: str = "text",
    lang_column: str = "lang",
    sample_texts: int = 300,
    sample_bytes: int = 65_536,
) -> dict[str, bytes]:
    """Sample text of each language, at most ``sample_bytes`` of it.

    Takes the middle of every text, drops copies, which differ in no letter
    there, and draws up to ``sample_texts`` of a language at random. Each has an
    equal share, so the sample is bounded however many rows there are. Rows
    without text or language are left out.
    """
    share = 4 * sample_bytes // sample_texts
    text = F.col(f"`{text_column}`")
    middle = F.greatest(F.lit(1), (F.length(text) - share) / 2).cast("int")
    order = Window.partitionBy("lang").orderBy("order", "text")
    rows = (
        labelled.select(
            F.col(f"`{lang_column}`").cast("string").alias("lang"),
            text.substr(middle, F.lit(share)).alias("text"),
            F.xxhash64(F.reverse(text)).alias("order"),
        )
        .where("lang is not null and text rlike '\\\\p{L}'")
        .groupBy("lang", F.xxhash64(F.trim(F.lower(F.regexp_replace("text", r"[^\p{L}]+", " ")))).alias("copy"))
        .agg(F.min(F.struct("order", "text")).alias("least"))
        .select("lang", "least.*")
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= sample_texts)
        .collect()
    )
    samples: dict[str, list[str]] = {}
    for lang, sample in sorted({(r["lang"], normalize(r["text"])) for r in rows}):
        samples.setdefault(lang, []).append(sample)
    found = {}
    for lang, texts in samples.items():
        each = sample_bytes // len(texts)
        found[lang] = " ".join(t[:each] for t in texts).encode()[:sample_bytes]
    return found


class LanguageModel:
    """Compressors of all languages, built once in each Python worker."""

    def __init__(self, samples: dict[str, bytes]):
        self.langs = sorted(samples)
        self.compressors = []
        for lang in self.langs:
            data = zstandard.ZstdCompressionDict(samples[lang], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            data.precompute_compress(level=LEVEL)
            self.compressors.append(zstandard.ZstdCompressor(dict_data=data, write_checksum=False, write_content_size=False))

    def sizes(self, text: str) -> list[int]:
        """Compressed size of a whole text with each language's dictionary."""
        data = normalize(text).encode()
        blocks = [data[i : i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]
        return [sum(len(c.compress(b)) for b in blocks) for c in self.compressors]

    def identify(self, text: str | None) -> tuple[str, float]:
        """Best language and by what share it beats the second one."""
        if not text or not self.langs or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        ranked = sorted(zip(self.sizes(text), self.langs))
        if len(ranked) == 1:
            return ranked[0][1], 1.0
        return ranked[0][1], 1.0 - ranked[0][0] / ranked[1][0]


@functools.lru_cache(maxsize=2)
def _model(samples: tuple[tuple[str, bytes], ...]) -> LanguageModel:
    return LanguageModel(dict(samples))


def language_model(samples: dict[str, bytes]) -> LanguageModel:
    """The compressors for these samples, kept from batch to batch in a Python worker."""
    return _model(tuple(sorted(samples.items())))


def identify_languages(
    docs: DataFrame, samples: dict[str, bytes], text_column: str = "text", min_margin: float = 0.01
) -> DataFrame:
    """Add the language of every whole text.

    ``lang_pred`` is the language whose dictionary compresses the text best,
    ``score`` by what share it beats the second (0 to 1), and ``accepted``
    whether that share reaches ``min_margin``. A text that is null or has no
    letter is ``und`` with score 0 and not accepted, as is every text when no
    language was learned. With one language alone the score is 1. Equal sizes
    go to the first language in alphabetical order, with score 0.

    Input columns of these three names are replaced; the others stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(samples)

    @F.pandas_udf("lang string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        model = language_model(shared.value)
        return pd.DataFrame([model.identify(t) for t in texts], columns=["lang", "score"])

    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("lang_pred", "score", "accepted")]
    found = bound_batches(docs).select(*kept, identify(F.col(f"`{text_column}`").cast("string")).alias("_found"))
    return found.select(
        *kept,
        F.col("_found.lang").alias("lang_pred"),
        F.col("_found.score").alias("score"),
        ((F.col("_found.lang") != UNKNOWN) & (F.col("_found.score") >= min_margin)).alias("accepted"),
    )
