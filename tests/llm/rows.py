"""Small tables that the tests build, with odd rows among them."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, size int, low string, id long"


def documents(spark: SparkSession, texts: list[tuple]) -> DataFrame:
    """Documents from (doc_id, text[, lang, source]); the last three columns have names that operators use inside."""
    rows = [(i, t, *(rest or ("en", "web1")), None if t is None else len(t), 1, "x", 7) for i, t, *rest in texts]
    return spark.createDataFrame(rows, DOCUMENTS)


def prose(seed: int, words: int = 120) -> str:
    """Made-up words that two seeds hardly share."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(words))
