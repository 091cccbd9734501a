"""Small invented texts for the tests, odd ones included."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

WORDS = ["The", "the", "of", "river", "stone", "and", "école", "niño", "über", "cloud", "Green", "ends.", "a", "ran"]
ODD_TEXTS = [None, "", " ", "\n\n", "one", "two words", "a a a a a a a a", "日本語 テキスト🙂", "x" * 3000, "\tA\x0bB\x0cC\r\n"]


def made_up_texts(number: int, seed: int = 1, most_words: int = 120) -> list[str | None]:
    """Random prose from a few words, so that phrases repeat, followed by the odd texts."""
    draw = random.Random(seed)
    texts = [draw.choice([" ", "\n"]).join(
        " ".join(draw.choices(WORDS, k=draw.randint(1, 9))) for _ in range(draw.randint(1, most_words // 5)))
        for _ in range(number)]
    return texts + ODD_TEXTS


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Documents numbered from zero, with a column whose name an operator may want for itself."""
    rows = [(i, text, "kept as it is") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words string")
