"""Made-up documents for the tests of text operators, odd rows included."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, source string, leaks string, accepted int, size string"


def prose(seed: int, n: int) -> str:
    """n made-up words."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdeghilmnoprstu") for _ in range(rng.randint(2, 9))) for _ in range(n))


def edited(text: str, seed: int, share: float) -> str:
    """A copy with about a ``share`` of its words replaced."""
    rng = random.Random(seed)
    return " ".join(f"changed{seed}" if rng.random() < share else word for word in text.split(" "))


ODD = [None, "", " \n\t ", "one", "two words", "é ü ß", "x" * 5000, "ab " * 3000, "Tab\tand\nline\x0b\x0c\rends "]


def table(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Documents numbered from 0, with extra columns named like ones that operators add."""
    rows = [(i, text, [None, "a", "b"][i % 3], "extra", 7, "big") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)
