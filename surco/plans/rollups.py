"""Stored rollups of readings: hourly and daily sums and counts per payload key.

Rollups keep ``n``, ``suma``, ``minimo`` and ``maximo`` rather than means, so
hourly rows merge into daily rows exactly.  Tables are partitioned by UTC day;
late readings are folded in by recomputing only the days they touch, and
retention replaces old detail with daily rollups.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surco.functions.payload import counted_entries, with_payload_map
from surco.functions.timeutil import instant, ts_lit
from surco.operators.readings import READING_KEY, distinct_readings
from surco.sources.store import TableStore
from surco.sources.tables import Tables

ROLLUP_COLUMNS = ["id_dispositivo", "bucket", "clave", "n", "suma", "minimo", "maximo"]
GRAINS = {"hour": "hour", "day": "day"}
# Sort keys inside a day folder, so one busy day is written by several tasks.
ROLLUP_KEY = ["id_dispositivo", "bucket", "clave"]


def rollup(readings: DataFrame, grain: str = "hour") -> DataFrame:
    """Per device, UTC bucket and payload key: count, sum, min and max of counted values.

    Values are exploded per key and aggregated; each task pre-aggregates its
    rows, so the shuffle carries one row per (device, bucket, key) per task.
    """
    unit = GRAINS[grain]
    m = with_payload_map(readings.select("id_dispositivo", "fecha_hora", "valores_medidos"), "_m")
    e = m.select("id_dispositivo", F.date_trunc(unit, "fecha_hora").alias("bucket"),
                 F.explode(counted_entries(F.col("_m"))).alias("_e"))
    return _totals(e, ["id_dispositivo", "bucket"])


def _totals(entries: DataFrame, by: list[str]) -> DataFrame:
    return (entries.groupBy(*by, F.col("_e.clave").alias("clave"))
            .agg(F.count(F.lit(1)).alias("n"),
                 F.sum(F.col("_e.valor")).cast("decimal(38,6)").alias("suma"),
                 F.min(F.col("_e.valor")).alias("minimo"),
                 F.max(F.col("_e.valor")).alias("maximo")))


def hourly_by_day(readings: DataFrame) -> DataFrame:
    """Hourly rollup of the distinct readings with its day, its rows lying by day, for ``TableStore`` to write as they lie.

    A range of days, devices and hours holds all copies of a reading and all values
    of a rollup row, so the readings are shuffled once for the dedupe, the rollup and the write.
    """
    n = int(readings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    part = ["dia", "id_dispositivo", "bucket"]
    dealt = (readings.select("id_medicion", *READING_KEY, "valores_medidos", F.to_date("fecha_hora").alias("dia"),
                             F.date_trunc("hour", "fecha_hora").alias("bucket"))
             .repartitionByRange(n, *part))
    copies = Window.partitionBy(*part, "contador_mensajes", "fecha_hora").orderBy("id_medicion")
    m = with_payload_map(dealt.withColumn("_copy", F.row_number().over(copies)).where("_copy = 1"), "_m")
    return _totals(m.select(*part, F.explode(counted_entries(F.col("_m"))).alias("_e")), part).select(*ROLLUP_COLUMNS, "dia")


def merge_to_day(hourly: DataFrame) -> DataFrame:
    """Daily rollup from hourly rows (sums of sums, min of mins...)."""
    return (hourly.groupBy("id_dispositivo", F.date_trunc("day", "bucket").alias("bucket"), "clave")
            .agg(F.sum("n").alias("n"), F.sum("suma").cast("decimal(38,6)").alias("suma"),
                 F.min("minimo").alias("minimo"), F.max("maximo").alias("maximo")))


def with_day(df: DataFrame, ts: str = "bucket") -> DataFrame:
    return df.withColumn("dia", F.to_date(ts))


def rollup_readings(t: Tables, grain: str = "hour") -> DataFrame:
    """Rollup of R at the given grain."""
    hourly = rollup(distinct_readings(t.medicion), "hour")
    return hourly if grain == "hour" else merge_to_day(hourly)


def write_rollups(store: TableStore, readings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Write hourly and daily rollup tables partitioned by day; daily merges hourly."""
    hourly = store.write("rollup_hora", with_day(rollup(readings, "hour")), partition_by=["dia"],
                         cluster_by=ROLLUP_KEY, keep_schema=True)
    daily = store.write("rollup_dia", with_day(merge_to_day(hourly.drop("dia"))), partition_by=["dia"],
                        cluster_by=ROLLUP_KEY, keep_schema=True)
    return hourly, daily


def retention_cut(as_of: str | datetime, horizon_days: int) -> datetime:
    """UTC midnight of ``as_of - horizon``."""
    c = instant(as_of) - timedelta(days=horizon_days)
    return c.replace(hour=0, minute=0, second=0, microsecond=0)


def apply_retention(t: Tables, store: TableStore, as_of: str | datetime = "2025-11-30T00:00:00Z",
                    horizon_days: int = 30, log_horizon_days: int = 365) -> DataFrame:
    """Keep detail from the cut on, daily rollups before it, and the recent change log.

    Writes ``rollup_dia_retenido`` (daily rollups of the dropped days),
    ``medicion`` (detail from the cut, partitioned by day) and
    ``registro_cambios`` (without expired rows); returns the kept detail.
    """
    cut = ts_lit(retention_cut(as_of, horizon_days))
    old = t.medicion.where(F.col("fecha_hora") < cut)
    store.write("rollup_dia_retenido", with_day(rollup(distinct_readings(old), "day")), partition_by=["dia"],
                cluster_by=ROLLUP_KEY, keep_schema=True)
    kept = t.medicion.where(F.col("fecha_hora") >= cut)
    stored = store.write("medicion", kept.withColumn("fecha", F.to_date("fecha_hora")), partition_by=["fecha"],
                         cluster_by=["id_dispositivo", "fecha_hora"], keep_schema=True)
    log_cut = ts_lit(instant(as_of) - timedelta(days=log_horizon_days))
    store.write("registro_cambios", t.registro_cambios.where(F.col("fecha_hora") >= log_cut), keep_schema=True)
    return stored.drop("fecha")


def rollup_from_retention(store: TableStore, detail: str = "medicion",
                          retained: str = "rollup_dia_retenido") -> DataFrame:
    """Daily rollups over all history from what retention kept.

    Days from the cut on come from the kept detail (rolled up by day); days
    before it from the retained daily rollups.  The cut is a UTC midnight, so
    the two sets of days are disjoint and the result equals the daily rollup
    of the full readings table.
    """
    kept = store.read(detail)
    kept = kept.drop("fecha") if "fecha" in kept.columns else kept
    recent = rollup(distinct_readings(kept), "day")
    # The retained table is partitioned by day; read it with the rollup's own
    # schema so an empty one (nothing was old enough) reads as empty.
    old = store.read(retained, schema=with_day(recent).schema).drop("dia")
    return recent.unionByName(old).select(*ROLLUP_COLUMNS)


def repair_late_buckets(store: TableStore, readings: DataFrame, late: DataFrame,
                        name: str = "rollup_hora") -> DataFrame:
    """Fold late readings into a stored hourly rollup, recomputing only the days they touch.

    ``readings`` is the full readings table after the late rows were stored.
    The touched days are rebuilt from R over those days (the dedupe key holds
    the time, so restricting by day is exact) and written with dynamic
    partition overwrite; other days are left as stored.  Returns the rollup
    rows of the (device, hour) pairs the late rows touched.
    """
    # A list of days prunes the folders of a table partitioned by day, and no reading or rollup row of another day is shuffled.
    days = [r.dia for r in late.select(F.to_date("fecha_hora").alias("dia")).distinct().collect() if r.dia is not None]
    day = F.col("fecha") if "fecha" in readings.columns else F.to_date("fecha_hora")
    rebuilt = hourly_by_day(readings.where(day.isin(days)))
    stored = store.overwrite_partitions(name, rebuilt, ["dia"], as_it_lies=True).where(F.col("dia").isin(days))
    touched = late.select("id_dispositivo", F.date_trunc("hour", "fecha_hora").alias("bucket")).distinct()
    return stored.join(touched, ["id_dispositivo", "bucket"], "left_semi").select(*ROLLUP_COLUMNS)
