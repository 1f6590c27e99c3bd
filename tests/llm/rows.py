"""Small documents made up for the tests, odd ones included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, hash long, group string"
LONG = "word " * 30_000 + "x" * 5_000


def documents(spark: SparkSession, texts: list, first: int = 1, **columns) -> DataFrame:
    """One document per text, with extra columns whose names operators also use inside."""
    rows = [(first + i, t, columns.get("lang"), columns.get("source", "web"), None if t is None else len(t), "r", 0, "g")
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd(spark: SparkSession) -> DataFrame:
    """Null, empty, blank and very long texts, rows given twice, a repeated id, null ids and null columns."""
    base = documents(spark, [None, "", " \n\t", "One two three.", "One two three.", LONG, "½ 123 !!"])
    ids = spark.createDataFrame([(None, "no id", None, None, None, None, None, None), (4, "same id, other text", "en", None, 3, None, None, None)], SCHEMA)
    return base.unionByName(base.limit(4)).unionByName(ids)
