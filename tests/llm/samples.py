"""Small document tables with odd rows, made up for the tests."""

import random

WORDS = "the river runs past old stone houses and over green hills where seven quiet farmers keep their sheep".split()


def prose(seed: int, n: int) -> str:
    """Invented text of ``n`` words."""
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + draw.choice(["", "", "", ",", "."]) for _ in range(n))


LONG = prose(99, 9_000)

# Null, empty, blank and very long texts, one-word texts, non-Latin ones, copies, and repeated rows.
ROWS = [
    (1, prose(1, 60), "en", "a"),
    (2, None, None, None),
    (3, "", "en", "a"),
    (4, " \n\t", "en", None),
    (5, LONG, "en", "a"),
    (6, LONG + " end", "en", "b"),
    (7, "word", "en", "b"),
    (8, "Ünïcode É İstanbul ΑΣ <|endoftext|> don't 42 … end.", None, "c"),
    (9, prose(1, 60), "en", "a"),
    (10, prose(1, 60).upper(), "en", "a"),
    (11, "1234 5678", "en", "c"),
    (12, prose(2, 40), "en", "b"),
    (12, prose(2, 40), "en", "b"),
]
SCHEMA = "doc_id long, text string, lang string, source string"


def documents(spark):
    """The rows above, with extra columns named like those that the operators add."""
    extra = "1 as offset", "2 as length", "'x' as score", "'y' as measures", "3 as epoch", "'z' as replaced", "4 as removed_lines"
    return spark.createDataFrame(ROWS, SCHEMA).selectExpr("*", *extra)


def no_documents(spark):
    return documents(spark).where("false")
