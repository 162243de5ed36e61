"""Small corpora that the tests build, with the odd rows every operator has to bear."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def sentence(seed: int, words: int, letters: str = "abcdefghij") -> str:
    """Invented words; one seed always gives the same text."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(words))


def odd_rows() -> list[tuple]:
    """Nulls in each column, empty, blank, one-word and very long texts, repeated rows and ids, unusual characters."""
    shared, long = sentence(1, 60), sentence(2, 30_000)
    return [
        (1, shared + " " + sentence(3, 40), "en", "a", 1), (2, sentence(4, 30) + "\n" + shared, "en", "a", 2),
        (3, shared, None, None, None), (3, shared, None, None, None), (3, sentence(5, 20), "de", "b", 3),
        (None, shared + " " + sentence(6, 20), "en", "b", 4), (4, None, "en", "a", 5), (5, "", "en", "a", 0),
        (6, " \t\n\r\x0b\x0c ", "de", "b", 6), (7, "word", "de", None, 4), (8, long, "en", "c", 7),
        (9, "ab " * 400, "en", "c", 1200), (10, "é\x00漢字 \u00a0x\u2003y 𝒳 ß' 's 12\x1f" * 9, "fr", "c", 8),
        (11, "x" * 900, "fr", "b", 900), (12, long[:5000] + "!", "en", "a", 5001), (13, "A|B " * 80, "de", "a", 9),
    ]


def table(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """The rows with further columns whose names operators use themselves."""
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    for name in ("score", "size", "rule", "fingerprint", "token_ids", "toxic", "kept", "n_removed", "n_words", "_id", "_root", "_size", "_copy", "root", "copies"):
        docs = docs.selectExpr("*", f"'own' as {name}")
    return docs


def key(row: tuple) -> tuple:
    """Sorts rows that may hold nulls."""
    return tuple((x is None, x if x is not None else 0) for x in row)
