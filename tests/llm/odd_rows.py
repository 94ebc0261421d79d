"""Rows made up for the tests, odd ones included."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

WORDS = "the cat sat on a mat and saw how Ünal went to São Paulo by night 42 times".split()


def sentence(seed: int, words: int) -> str:
    choose = random.Random(seed)
    return " ".join(choose.choice(WORDS) + str(choose.randint(0, 99)) for _ in range(words))


def documents(spark: SparkSession, texts: list[str | None], **columns: str) -> DataFrame:
    """``doc_id, text`` with a null, an empty and a blank text more, and clashing columns."""
    rows = [(at, text) for at, text in enumerate([*texts, None, "", " \n\t "])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for name, value in columns.items():
        docs = docs.selectExpr("*", f"{value} as `{name}`")
    return docs


def no_documents(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "doc_id long, text string")
