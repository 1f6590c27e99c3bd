"""Exact rank cut-offs without a global window.

``rank() over (order by c)`` with no partition moves every row into one task.
Here the rows are range-partitioned on ``c`` and checkpointed so each
partition holds a contiguous, balanced slice; the rank of a row is the count
of all earlier partitions plus its rank inside its own partition.  The table
of partition counts has one row per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_global_rank(df: DataFrame, col: str, name: str = "_rank", partitions: int | None = None) -> DataFrame:
    """Add ``name`` = SQL RANK over ``col`` ascending (ties share a rank)."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tagged = (df.repartitionByRange(n, F.col(col).asc())
              .withColumn("_pid", F.spark_partition_id())
              .checkpoint(eager=True))
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))
    local = tagged.withColumn("_local", F.rank().over(Window.partitionBy("_pid").orderBy(F.col(col).asc())))
    return (local.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.col("_off") + F.col("_local")).cast("long"))
            .drop("_pid", "_off", "_local"))


def rank_at_most(df: DataFrame, col: str, fraction: float) -> tuple[DataFrame, DataFrame]:
    """(rows whose rank by ``col`` is within the first ``fraction`` of all rows, the others).

    Only ``col`` is ranked; its largest value within the fraction then divides the rows.
    """
    ranked = with_global_rank(df.select(col), col)
    total = df.agg(F.count(F.lit(1))).scalar()
    last = ranked.where(F.col("_rank") <= total * F.lit(float(fraction))).agg(F.max(col)).first()[0]
    inside = F.coalesce(F.col(col) <= F.lit(last), F.lit(False)) | F.col(col).isNull()
    return df.where(inside), df.where(~inside)
