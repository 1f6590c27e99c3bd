"""Shared pieces of the text operators: reading documents, the held-out split, stored intermediate tables."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surco.sources.store import TableStore


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def held_out(doc_id: Column) -> Column:
    """True for the third of the documents that no model learns from (a null id is never held out)."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the cluster's shared folder and read back.

    This cuts the lineage: later steps read the stored rows, and values such
    as row numbers stay fixed if a task runs again.
    """
    return TableStore.fresh(df.sparkSession, "llm").write(name, df, keep_schema=True)


def portions(texts: Iterable[str | None], characters: int = 1 << 20) -> Iterator[list[str]]:
    """Runs of whole texts, null as empty, that together hold about ``characters`` characters (one text at least)."""
    portion, size = [], 0
    for text in texts:
        portion.append(text or "")
        size += len(portion[-1])
        if size >= characters:
            yield portion
            portion, size = [], 0
    if portion:
        yield portion
