"""Per-reading and per-day features: moving averages, rain, degree days, depth.

Running and trailing computations are chunked by time (see
``surco.operators.sequences``) so a device with a large share of all readings
is processed by many tasks.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surco.functions.payload import VALUE, payload_value, payload_values, with_payload_map
from surco.functions.timeutil import MICROS_PER_HOUR, day
from surco.operators.readings import distinct_readings
from surco.operators.sequences import time_chunk, with_running_sum, with_trailing_mean
from surco.operators.temporal import current_device_field, locate
from surco.sources.tables import Tables


def moving_average(t: Tables, key: str = "humedad_suelo", span_hours: float = 6) -> DataFrame:
    """Trailing mean of one variable per device over ``[t - span, t]`` for each reading."""
    r = distinct_readings(t.medicion)
    v = (r.select("id_medicion", "id_dispositivo", "fecha_hora",
                  payload_value("valores_medidos", key).alias("valor"))
         .where(F.col("valor").isNotNull()))
    span = int(span_hours * MICROS_PER_HOUR)
    return with_trailing_mean(v, ["id_dispositivo"], "fecha_hora", "valor", span, "media_movil", "n_ventana")


def cumulative_rain(t: Tables) -> DataFrame:
    """Running total of precipitation per device, reading by reading."""
    r = distinct_readings(t.medicion)
    v = (r.select("id_medicion", "id_dispositivo", "fecha_hora",
                  payload_value("valores_medidos", "precipitaciones").alias("precipitaciones"))
         .where(F.col("precipitaciones").isNotNull())
         .withColumn("_p", F.col("precipitaciones").cast("decimal(38,6)")))
    out = with_running_sum(v, ["id_dispositivo"], ["fecha_hora", "id_medicion"], "_p",
                           time_chunk("fecha_hora"), "acumulado")
    return out.select("id_medicion", "id_dispositivo", "fecha_hora", "precipitaciones",
                      F.col("acumulado").cast("decimal(38,6)").alias("acumulado"))


def degree_days(t: Tables, base: float = 10) -> DataFrame:
    """Daily and accumulated growing degree days per device with temperature readings."""
    r = distinct_readings(t.medicion)
    v = (r.select("id_dispositivo", F.to_date("fecha_hora").alias("dia"),
                  payload_value("valores_medidos", "temperatura").alias("temp"))
         .where(F.col("temp").isNotNull()))
    daily = v.groupBy("id_dispositivo", "dia").agg(F.min("temp").alias("tmin"), F.max("temp").alias("tmax"))
    gdd = F.greatest(F.lit(0.0), (F.col("tmax").cast("double") + F.col("tmin").cast("double")) / 2 - F.lit(float(base)))
    w = Window.partitionBy("id_dispositivo").orderBy("dia").rowsBetween(Window.unboundedPreceding, 0)
    return (daily.withColumn("gdd", gdd)
            .withColumn("acumulado", F.sum("gdd").over(w))
            .select("id_dispositivo", "dia", "tmin", "tmax", "gdd", "acumulado"))


def depth_profile(t: Tables) -> DataFrame:
    """One row per reading and depth level of ``humedad_n<level>`` payload keys."""
    r = distinct_readings(t.medicion)
    m = with_payload_map(r.select("id_medicion", "id_dispositivo", "fecha_hora", "valores_medidos"), "_m")
    levels = F.filter(F.map_entries("_m"), lambda e: e["key"].rlike(r"^humedad_n[1-9][0-9]*$"))
    e = m.select("id_medicion", "id_dispositivo", "fecha_hora", F.explode(levels).alias("_e"))
    return (e.select("id_medicion", "id_dispositivo", "fecha_hora",
                     F.regexp_extract(F.col("_e.key"), r"^humedad_n([0-9]+)$", 1).try_cast("int").alias("nivel"),
                     F.col("_e.value").try_cast(VALUE).alias("humedad"))
            .where(F.col("humedad").isNotNull() & F.col("nivel").isNotNull()))


PROFILE_KEYS = ["humedad_suelo", "temperatura", "humedad_relativa", "precipitaciones"]


def daily_field_profiles(t: Tables, field: Column | None = None) -> DataFrame:
    """(id_campo, dia) with the day's mean of each profile variable over located readings.

    With ``field`` only readings of devices ever placed in that field are read on.
    """
    medicion = t.medicion
    if field is not None:
        ever = t.with_table("instalacion_dispositivo",
                            t.instalacion_dispositivo.withColumn("fecha_fin", F.lit(None).cast("timestamp")))
        devices = current_device_field(ever).where(F.col("id_campo") == field).select("id_dispositivo")
        medicion = medicion.join(devices, "id_dispositivo", "left_semi")
    r = distinct_readings(medicion).join(t.dispositivo.select("id_dispositivo"), "id_dispositivo", "left_semi")
    v = r.select("id_medicion", "id_dispositivo", "fecha_hora",
                 payload_values("valores_medidos", PROFILE_KEYS).alias("v"))
    placed = (locate(v, t).where(F.col("id_campo").isNotNull())
              .dropDuplicates(["id_medicion", "id_campo"]))
    return (placed.groupBy("id_campo", F.to_date("fecha_hora").alias("dia"))
            .agg(*[F.avg(F.col("v")[k]).cast("double").alias(k) for k in PROFILE_KEYS]))


def similar_days(t: Tables, id_campo: int | None = None, dia: str | date = "2025-11-20", k: int = 5) -> DataFrame:
    """The k days of a field nearest a given day by exact Euclidean distance of profiles."""
    field = (F.lit(int(id_campo)) if id_campo is not None
             else t.campo.agg(F.min("id_campo")).scalar())
    prof = daily_field_profiles(t, field).dropna(subset=PROFILE_KEYS)
    prof = prof.where(F.col("id_campo") == field)
    # The target day's profile (one row per field and day), read once as a
    # one-row struct subquery rather than one subquery per variable.
    on_day = prof.where(F.col("dia") == F.lit(day(dia)))
    target = on_day.select(F.struct(*[F.max(c).alias(c) for c in PROFILE_KEYS])).scalar()
    dist = F.sqrt(sum((F.col(c) - target[c]) ** 2 for c in PROFILE_KEYS))
    scored = (prof.where(F.col("dia") != F.lit(day(dia)))
              .select("dia", dist.alias("distancia"))
              .where(F.col("distancia").isNotNull()))
    top = scored.orderBy(F.col("distancia").asc(), F.col("dia").asc()).limit(int(k))
    w = Window.orderBy(F.col("distancia").asc(), F.col("dia").asc())
    return top.select("dia", "distancia", F.row_number().over(w).cast("int").alias("rango"))
