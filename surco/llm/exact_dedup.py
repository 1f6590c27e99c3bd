"""Exact duplicates, with frequent texts resolved before the shuffle.

A frequent-items sketch (Misra-Gries counters) names the digests that may hold
a large share of all rows.  Their true sizes and winners are then counted
exactly and broadcast, so a text copied into a third of the corpus is settled
where it is read.  All other digests meet in an ordinary shuffle, where no key
can be large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from surco.llm.documents import read_documents, stored

COUNTERS = 1024  # least sketch size: every digest with more than rows / counters copies is found
MOST_COUNTERS = 100_000  # bounds what is broadcast


def counters_for(spark: SparkSession) -> int:
    """Enough counters that a text which escapes them has a quarter of a shuffle partition's rows at most."""
    return min(MOST_COUNTERS, max(COUNTERS, 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))))


def text_digest(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def frequent_digests(hashed: DataFrame, counters: int) -> DataFrame:
    """At most ``counters`` digests, among them all that more than 1 / ``counters`` of the rows carry."""
    top = hashed.agg(F.expr(f"approx_top_k(digest, {counters}, {counters * 2})").alias("top"), F.count("*").alias("n"))
    return (top.select(F.explode("top").alias("t"), "n")
            .where(F.col("t.count") * counters > F.col("n"))
            .select(F.col("t.item").alias("digest")))


def winners(hashed: DataFrame, counters: int) -> DataFrame:
    """digest, best (doc_id and row of the copy that stays) and group_size of the frequent digests, counted exactly."""
    return (hashed.join(F.broadcast(frequent_digests(hashed, counters)), "digest", "left_semi")
            .groupBy("digest").agg(F.max("copy").alias("best"), F.count("*").alias("group_size"))
            .where("group_size > 1"))


def mark_copies(docs: DataFrame, counters: int | None = None) -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256.

    Rows are equal when their texts are identical; null counts as empty text.
    The row with the largest doc_id stays (a null doc_id is smaller than any);
    of rows that repeat that doc_id exactly one stays.  Only doc_id and text
    are read, so other columns may have any name.
    """
    rows = docs.select(F.struct("doc_id", F.monotonically_increasing_id().alias("row")).alias("copy"),
                       text_digest(F.col("text")).alias("digest"))
    hashed = stored(rows, "text_digests")
    best = stored(winners(hashed, counters or counters_for(docs.sparkSession)), "frequent_texts")
    settled = hashed.join(F.broadcast(best), "digest")
    same = W.partitionBy("digest")
    others = (hashed.join(F.broadcast(best), "digest", "left_anti")
              .withColumns({"best": F.max("copy").over(same), "group_size": F.count("*").over(same)}))
    return settled.unionByName(others).select(
        F.col("copy.doc_id").alias("doc_id"), F.col("best.doc_id").alias("keep_id"), "group_size",
        (F.col("copy.row") == F.col("best.row")).alias("kept"), F.col("digest").alias("text_sha256"))


def drop_copies(docs: DataFrame, counters: int | None = None) -> DataFrame:
    """``docs`` with one row per distinct text, the one with the largest doc_id; all columns stay.

    Copies of frequent texts are removed where they are read; what is left of
    them, at most rows that repeat the winning doc_id, joins the ordinary shuffle.
    """
    rows = docs.select(F.struct("*").alias("doc"), F.struct("doc_id").alias("copy"),
                       text_digest(F.col("text")).alias("digest"))
    best = stored(winners(rows.select("copy", "digest"), counters or counters_for(docs.sparkSession)), "frequent_texts")
    thinned = (rows.join(F.broadcast(best.select("digest", "best")), "digest", "left")
               .where(F.col("best").isNull() | F.col("copy").eqNullSafe(F.col("best"))))
    order = W.partitionBy("digest").orderBy(F.col("copy.doc_id").desc_nulls_last())
    return thinned.withColumn("place", F.row_number().over(order)).where("place = 1").select("doc.*")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return mark_copies(read_documents(spark, folder))
