"""The distinct readings R and the typed payload columns derived from them.

A message heard by two gateways, or replayed, is stored more than once.  R keeps
one row per (id_dispositivo, contador_mensajes, fecha_hora): the copy with the
lowest id_medicion.  The key contains the event time, so any filter on
fecha_hora commutes with the dedupe and is applied first, at the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

READING_KEY = ["id_dispositivo", "contador_mensajes", "fecha_hora"]


def distinct_readings(medicion: DataFrame, where: Column | None = None) -> DataFrame:
    """R: one row per reading key, the copy with the lowest id_medicion.

    ``row_number() == 1`` plans as a partial ``WindowGroupLimit`` before the
    shuffle, so only the surviving copy of each key per task is exchanged.
    The key spreads a hot device over all partitions.
    """
    rows = medicion if where is None else medicion.where(where)
    w = Window.partitionBy(*READING_KEY).orderBy(F.col("id_medicion").asc())
    return rows.withColumn("_copy", F.row_number().over(w)).where("_copy = 1").drop("_copy")


def dedupe_readings(medicion: DataFrame) -> DataFrame:
    """R with ``copies``: how many stored rows (repeats included) share each key.

    One aggregation: the lowest-id copy is taken with ``min_by`` and counted in
    the same pass, so each task pre-aggregates before the shuffle.
    """
    cols = [c for c in medicion.columns]
    agg = medicion.groupBy(*READING_KEY).agg(
        F.min_by(F.struct(*cols), F.col("id_medicion")).alias("_r"),
        F.count(F.lit(1)).alias("copies"))
    return agg.select(*[F.col("_r")[c].alias(c) for c in cols], "copies")


def json_contains_search(medicion: DataFrame, fragment: str = '{"caudal": 0.0}') -> DataFrame:
    """Stored readings (repeats included) whose payload contains every pair of ``fragment``."""
    from surco.functions.jsonops import map_contains
    from surco.functions.payload import with_payload_map
    m = with_payload_map(medicion.select("id_medicion", "id_dispositivo", "fecha_hora", "valores_medidos"),
                         "_m", typed=True)
    return m.where(map_contains(F.col("_m"), fragment)).drop("_m")


def in_time_range(df: DataFrame, start=None, end=None, ts: str = "fecha_hora", day: str = "fecha") -> DataFrame:
    """Rows with ``start <= ts < end`` (either bound optional).

    On a day-partitioned table (a ``fecha`` column) the bounds are repeated
    on the day, since a timestamp predicate alone prunes no partition.
    """
    from datetime import timedelta

    from surco.functions.timeutil import instant, ts_lit
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(ts) >= ts_lit(start))
        if day in df.columns:
            cond = cond & (F.col(day) >= F.lit(instant(start).date()))
    if end is not None:
        cond = cond & (F.col(ts) < ts_lit(end))
        if day in df.columns:
            cond = cond & (F.col(day) <= F.lit((instant(end) - timedelta(microseconds=1)).date()))
    return df.where(cond)
