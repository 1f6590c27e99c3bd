"""From raw documents to training sequences, one stage after another.

Each stage takes ``(spark, docs, folder)``; its result is stored and becomes the
next stage's ``docs``.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surco.llm.documents import read_documents, stored
from surco.llm.exact_dedup import drop_copies
from surco.llm.jaccard_join import drop_near_copies
from surco.llm.language_id import default_model_file, fit, identify
from surco.llm.packing import pack_documents
from surco.llm.secret_scan import redact_secrets

SURE = 0.5  # least probability of the predicted language


def keep_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters and, if there are labels, those in no language that the labels name."""
    model = fit(docs, default_model_file())
    sure = F.col("score") >= SURE if model.languages else F.lit(True)
    return identify(docs, model).where(F.col("fits") & sure).select("doc.*")


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text."""
    return drop_copies(docs)


def keep_one_version(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_copies(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts and bring ``n_chars`` up to date."""
    clean = redact_secrets(docs)
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def fill_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place every document in a training sequence."""
    return pack_documents(docs, default_model_file())


STAGES = [
    ("languages", keep_languages),
    ("exact_copies", keep_one_copy),
    ("near_copies", keep_one_version),
    ("secrets", hide_secrets),
    ("sequences", fill_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``."""
    docs = read_documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
