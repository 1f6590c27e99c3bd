"""Repair and union of validity periods ``[fecha_inicio, fecha_fin)``, a null end being open."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surco.functions.timeutil import MICROS_PER_DAY
from surco.operators.sequences import with_previous
from surco.sources.store import TableStore
from surco.sources.tables import Tables

FOREVER = "9999-12-31 00:00:00"
CHUNK = 30 * MICROS_PER_DAY
# placement histories with their row id and what is placed
HISTORIES = [("asignacion_pivote", "id_asignacion", "id_pivote"), ("instalacion_dispositivo", "id_instalacion", "id_dispositivo")]


def merged_periods(periods: DataFrame, keys: list[str]) -> DataFrame:
    """``keys``, desde and hasta of the time that a key's periods cover together; open ends become the year 9999.

    Periods that overlap or touch become one; empty ones are left out.
    """
    rows = periods.select(*keys, F.col("fecha_inicio").alias("desde"),
                          F.coalesce("fecha_fin", F.lit(FOREVER).cast("timestamp")).alias("hasta")).where("desde < hasta")
    order = Window.partitionBy(*keys).orderBy("desde", "hasta")
    reached = F.max("hasta").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = rows.withColumn("_new", F.coalesce(F.col("desde") > reached, F.lit(True)).cast("int"))
    return (starts.withColumn("_run", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*keys, "_run").agg(F.min("desde").alias("desde"), F.max("hasta").alias("hasta")).drop("_run"))


def one_at_a_time(history: DataFrame, period_id: str, key: str) -> DataFrame:
    """``history`` with each period ended by the next one of its key, and ``corregida`` where that changed the end.

    Periods are ordered by start, then id.  The next one is found per (key,
    30 days) and across those chunks, so a key with a very long history is not one task.
    """
    back = history.withColumns({"_at": -F.unix_micros("fecha_inicio"), "_id": -F.col(period_id)})
    followed = with_previous(back, [key], ["_at", "_id"], ["fecha_inicio"], F.floor(F.col("_at") / CHUNK), "_next_")
    end = F.least("fecha_fin", "_next_fecha_inicio")  # least leaves out nulls
    return (followed.withColumn("corregida", ~end.eqNullSafe(F.col("fecha_fin"))).withColumn("fecha_fin", end)
            .select(*history.columns, "corregida"))


def repair_periods(t: Tables, store: TableStore) -> DataFrame:
    """Store both placement histories with one placement at a time; return every period and whether its end changed."""
    out = None
    for table, period_id, key in HISTORIES:
        repaired = store.write(f"{table}_revisada", one_at_a_time(t.table(table), period_id, key), keep_schema=True)
        store.write(table, repaired.drop("corregida"), keep_schema=True)
        rows = repaired.select(F.lit(table).alias("tabla"), F.col(period_id).alias("id"), "fecha_inicio", "fecha_fin", "corregida")
        out = rows if out is None else out.unionByName(rows)
    return out
