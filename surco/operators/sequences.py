"""Per-key sequential computations that stay balanced when one key is hot.

A window partitioned by device alone puts a device's whole history in one
task.  These helpers partition by (key, time chunk) instead and stitch the
chunks together with small per-chunk summaries, so a device holding a third of
all rows is spread over as many tasks as it has chunks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surco.functions.timeutil import MICROS_PER_DAY


def time_chunk(ts: str | Column, width_micros: int = MICROS_PER_DAY) -> Column:
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(col) / F.lit(width_micros)).cast("long")


def _join_null_safe(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Left join on keys where null equals null, keeping one copy of each key."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys]
    return left.join(r, cond, "left").drop(*[f"_r_{k}" for k in keys])


def with_previous(df: DataFrame, keys: list[str], order: list[str], cols: list[str],
                  chunk: Column, prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<c>``: the value of ``c`` in the previous row of the same key.

    ``chunk`` must not decrease along ``order`` (a time bucket of the first
    order column).  Inside a chunk ``lag`` is used; the first row of a chunk
    takes the last row of the nearest earlier non-empty chunk.
    """
    ordered = [F.col(c) for c in order]
    staged = df.withColumn("_chunk", chunk)
    w = Window.partitionBy(*keys, "_chunk").orderBy(*ordered)
    local = staged.withColumn("_pos", F.row_number().over(w))
    for c in cols:
        local = local.withColumn(f"_lag_{c}", F.lag(c).over(w))
    last = staged.groupBy(*keys, "_chunk").agg(
        F.max(F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(ordered)],
                       *[F.col(c).alias(f"_v_{c}") for c in cols])).alias("_last")
    )
    wc = Window.partitionBy(*keys).orderBy("_chunk")
    carry = last.select(*keys, "_chunk", F.lag("_last").over(wc).alias("_carry"))
    out = _join_null_safe(local, carry, keys + ["_chunk"])
    for c in cols:
        out = out.withColumn(
            prefix + c,
            F.when(F.col("_pos") == 1, F.col("_carry")[f"_v_{c}"]).otherwise(F.col(f"_lag_{c}")),
        )
    return out.drop("_chunk", "_pos", "_carry", *[f"_lag_{c}" for c in cols])


def with_running_sum(df: DataFrame, keys: list[str], order: list[str], value: str,
                     chunk: Column, name: str) -> DataFrame:
    """Add ``name``: the running sum of ``value`` per key along ``order``, inclusive."""
    ordered = [F.col(c) for c in order]
    staged = df.withColumn("_chunk", chunk)
    w = (Window.partitionBy(*keys, "_chunk").orderBy(*ordered)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = staged.withColumn("_local", F.sum(value).over(w))
    totals = staged.groupBy(*keys, "_chunk").agg(F.sum(value).alias("_total"))
    wc = (Window.partitionBy(*keys).orderBy("_chunk")
          .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(*keys, "_chunk", F.sum("_total").over(wc).alias("_offset"))
    out = _join_null_safe(local, offsets, keys + ["_chunk"])
    total = F.col("_local") + F.coalesce(F.col("_offset"), F.lit(0).cast(out.schema["_local"].dataType))
    return out.withColumn(name, total).drop("_chunk", "_local", "_offset")


def with_earlier_max(df: DataFrame, keys: list[str], order: list[str], value: str, chunk: Column, name: str) -> DataFrame:
    """Add ``name``: the highest ``value`` in the rows before, per key along ``order``; null for the first."""
    staged = df.withColumn("_chunk", chunk)
    before = Window.partitionBy(*keys, "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    chunks = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    highest = (staged.groupBy(*keys, "_chunk").agg(F.max(value).alias("_high"))
               .select(*keys, "_chunk", F.max("_high").over(chunks).alias("_carry")))
    out = _join_null_safe(staged.withColumn("_here", F.max(value).over(before)), highest, keys + ["_chunk"])
    return out.withColumn(name, F.greatest("_here", "_carry")).drop("_chunk", "_here", "_carry")


def with_trailing_mean(df: DataFrame, keys: list[str], ts: str, value: str,
                       span_micros: int, mean: str, count: str) -> DataFrame:
    """Add the mean and count of ``value`` over ``[t - span, t]`` per key.

    Each value is added at its time and subtracted again just after it leaves
    the span, so a running sum gives every window in one pass.  Rows are cut
    into chunks of ``span`` width; a row is also carried into the next chunk,
    where it leaves, so no chunk needs another.  Rows sharing an instant are all
    included.  ``value`` should be a decimal, whose sums are exact.
    """
    width = max(int(span_micros), 1)
    start = F.floor(F.unix_micros(F.col(ts)) / F.lit(width)).cast("long")
    own = df.withColumns({"_t": F.unix_micros(F.col(ts)), "_chunk": start, "_sign": F.lit(1), "_own": F.lit(True)})
    carried = own.withColumn("_chunk", F.col("_chunk") + 1).withColumn("_own", F.lit(False))
    leaving = carried.withColumn("_t", F.col("_t") + int(span_micros) + 1).withColumn("_sign", F.lit(-1))
    w = Window.partitionBy(*keys, "_chunk").orderBy("_t").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    here = F.when(F.col(value).isNotNull(), F.col("_sign"))
    return (own.unionByName(carried).unionByName(leaving)
            .withColumn(count, F.coalesce(F.sum(here).over(w), F.lit(0)).cast("long"))
            .withColumn(mean, F.when(F.col(count) > 0, F.sum(F.col(value) * F.col("_sign")).over(w).cast("double") / F.col(count)))
            .where("_own")
            .select(*df.columns, mean, count))
