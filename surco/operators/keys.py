"""Surrogate keys for new rows without a global window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the rows are checkpointed (so partitioning and order are fixed), each
row takes its position inside its partition from
``monotonically_increasing_id``, and partitions are offset by the counts of
the partitions before them.  The offset table has one row per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOW_BITS = (1 << 33) - 1


def with_sequential_ids(df: DataFrame, name: str, start: int | Column = 0) -> DataFrame:
    """Add ``name`` = start, start+1, ... over all rows (order: partition, then position)."""
    staged = df.withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    staged = (staged.withColumn("_pid", F.shiftright("_mid", 33))
              .withColumn("_idx", F.col("_mid").bitwiseAND(F.lit(_LOW_BITS))))
    counts = staged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))
    base = F.lit(start) if isinstance(start, int) else start
    return (staged.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (base + F.col("_off") + F.col("_idx")).cast("long"))
            .drop("_mid", "_pid", "_idx", "_off"))


def max_plus_one(df: DataFrame, col: str) -> DataFrame:
    """One-row frame ``_next``: the largest value of ``col`` plus one (1 when empty).

    Use ``.scalar()`` on it for a scalar-subquery column.
    """
    return df.agg((F.coalesce(F.max(col), F.lit(0)) + 1).cast("long").alias("_next"))


def assign_keys(rows: DataFrame, name: str, existing: DataFrame, existing_col: str | None = None) -> DataFrame:
    """New rows numbered above the largest key already stored in ``existing``."""
    nxt = max_plus_one(existing, existing_col or name).scalar()
    return with_sequential_ids(rows, name, nxt)
