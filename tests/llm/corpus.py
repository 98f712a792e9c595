"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
_SYLLABLES = "ka lo mi ne ru sa ti vo wen dar bel cor é ñu ßa".split()


def words(seed: object, count: int) -> list[str]:
    rng = random.Random(str(seed))
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def make_text(seed: object, count: int) -> str:
    return " ".join(words(seed, count))


def replace_words(text: str, positions: Iterable[int], tag: object = "") -> str:
    """Replace the words at ``positions`` with placeholder tokens."""
    tokens = text.split(" ")
    for position in positions:
        tokens[position] = f"x{position}y{tag}"
    return " ".join(tokens)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return spark.createDataFrame(
        list(enumerate(texts)), "doc_id long, text string"
    ).coalesce(2)


def edge_case_rows() -> list[tuple]:
    """Return rows with nulls in every column, empty, blank and very long texts, a duplicate row and a duplicate ID."""
    duplicate_row = (6, make_text("twice", 90), "xx", "web", 1)
    return [
        (0, make_text("plain", 80), "xx", "web", 1),
        (1, None, "xx", "web", None),
        (2, "", None, None, 0),
        (3, " \n\t\r\n ", "xx", "books", 6),
        (4, "12345 !!! 😀", "yy", "books", 11),
        (5, make_text("long", 60_000), "yy", "books", 1),
        duplicate_row,
        duplicate_row,
        (7, make_text("one", 70), "xx", None, 1),
        (7, make_text("other", 70), "yy", "web", 1),
        (None, make_text("unnamed", 70), "xx", "web", 1),
        (None, None, None, None, None),
    ]
