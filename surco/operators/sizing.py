"""Broadcast a derived dimension only when its size is known to be small.

The optimizer's estimate for a chain of joined dimensions is the product of
their sizes, so it never broadcasts one and the fact table is shuffled first.
When a derived dimension has at most as many rows as a base table (a
left-join chain on unique keys), that base table's row count bounds it: one
count over a dimension decides between a broadcast and a shuffle join.  Above
the threshold the optimizer's sort-merge join, with skew splitting, is kept.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_UNITS = {"": 1, "b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20, "g": 1 << 30, "gb": 1 << 30}


def broadcast_threshold(spark) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes (-1 when broadcasts are off)."""
    text = str(spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "10MB")).strip().lower()
    m = re.fullmatch(r"(-?\d+)\s*([a-z]*)", text)
    if not m:
        return -1
    n = int(m.group(1))
    return n if n < 0 else n * _UNITS.get(m.group(2), 1)


def broadcast_if_bounded(df: DataFrame, bound: DataFrame, row_bytes: int = 256) -> DataFrame:
    """``broadcast(df)`` when rows(bound) x ``row_bytes`` fits the broadcast threshold.

    ``bound`` must have at least as many rows as ``df`` (for example the base
    table a left-join chain starts from).
    """
    limit = broadcast_threshold(df.sparkSession)
    if limit <= 0:
        return df
    rows = bound.select(F.lit(1)).count()
    return F.broadcast(df) if rows * row_bytes <= limit else df
