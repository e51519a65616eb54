"""Small made-up documents for the corpus tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, size string, plan string, items string"


def words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abcdefghijklmnopqéö") for _ in range(rng.randint(2, 9))) for _ in range(n))


def odd_rows() -> list[tuple]:
    """Nulls, blanks, a very long text and repeated rows, with extra columns named like working ones."""
    rng = random.Random(7)
    text = words(rng, 60)
    rows = [
        (1, text, "en", "a"),
        (1, text, "en", "a"),
        (2, text, "de", "b"),
        (3, None, "en", None),
        (4, "", None, "a"),
        (5, " \t\n ", None, None),
        (6, "one two", "en", "b"),
        (7, words(rng, 30_000), "en", "b"),
        (8, "x" * 200_000, "en", "a"),
        (9, "word " * 500, "en", "a"),
        (None, words(rng, 40), "en", "a"),
        (10, "A tab\there\r\nand é\u00a0ß 漢字 😀 end", "de", "a"),
    ]
    return [(*row, "1", "2", "3") for row in rows]


def odd_documents(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA).repartition(3)
