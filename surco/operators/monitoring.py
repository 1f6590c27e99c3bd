"""Device health and inventory: placement, link quality, silence, states."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surco.functions.payload import payload_value
from surco.functions.timeutil import day, micros_between, ts_lit
from surco.operators.readings import READING_KEY, distinct_readings, in_time_range
from surco.operators.sequences import time_chunk, with_previous
from surco.operators.temporal import current_device_field, in_period
from surco.sources.tables import Tables

AS_OF = "2025-11-30T00:00:00Z"


def inventory_by_location(t: Tables) -> DataFrame:
    """Distinct devices of each type currently at each field, sector or pivot."""
    cdf = current_device_field(t).where(F.col("tipo_lugar").isNotNull())
    placed = cdf.join(t.dispositivo.select("id_dispositivo", "id_tipo"), "id_dispositivo")
    return placed.groupBy("tipo_lugar", "id_lugar", "id_tipo").agg(
        F.max("id_campo").alias("id_campo"), F.count_distinct("id_dispositivo").alias("dispositivos"))


def _norm(c: str):
    return F.lower(F.trim(F.col(c)))


def network_status(t: Tables) -> DataFrame:
    """Devices by normalised operating and link state per current field (null: none)."""
    fields = (current_device_field(t).where(F.col("id_campo").isNotNull())
              .select("id_dispositivo", "id_campo").distinct())
    d = t.dispositivo.select("id_dispositivo", _norm("estado_operativo").alias("estado_operativo"),
                             _norm("estado_comunicacion").alias("estado_comunicacion"))
    return (d.join(fields, "id_dispositivo", "left")
            .groupBy("id_campo", "estado_operativo", "estado_comunicacion")
            .agg(F.count_distinct("id_dispositivo").alias("dispositivos")))


def link_quality(t: Tables) -> DataFrame:
    """Radio quality and lost or reset messages per device from its message counter.

    A counter step d > 1 loses d - 1 messages; d < 0 is a reset.  The previous
    reading is found per (device, day) and stitched across days, so a hot
    device does not end up in one task.
    """
    r = distinct_readings(t.medicion).select("id_dispositivo", "fecha_hora", "contador_mensajes",
                                             "id_medicion", "rssi", "snr")
    p = with_previous(r, ["id_dispositivo"], ["fecha_hora", "contador_mensajes", "id_medicion"],
                      ["contador_mensajes"], time_chunk("fecha_hora"))
    d = F.col("contador_mensajes") - F.col("prev_contador_mensajes")
    return p.groupBy("id_dispositivo").agg(
        F.count(F.lit(1)).alias("lecturas"),
        F.avg("rssi").cast("double").alias("rssi_promedio"),
        F.avg("snr").cast("double").alias("snr_promedio"),
        F.coalesce(F.sum(F.when(d > 1, d - 1)), F.lit(0)).cast("long").alias("perdidos"),
        F.count_if(d < 0).alias("reinicios"))


def silent_devices(t: Tables, as_of: str | datetime = AS_OF, hours: int = 2) -> DataFrame:
    """Devices with no reading for more than ``hours`` before as_of, or never heard."""
    at = ts_lit(as_of)
    last = (t.medicion.where(F.col("fecha_hora") <= at).groupBy("id_dispositivo")
            .agg(F.max("fecha_hora").alias("ultima_lectura")))
    d = t.dispositivo.select("id_dispositivo").join(last, "id_dispositivo", "left")
    cut = ts_lit(datetime.fromisoformat(str(as_of).replace("Z", "+00:00")) - timedelta(hours=hours))
    return (d.where(F.col("ultima_lectura").isNull() | (F.col("ultima_lectura") < cut))
            .select("id_dispositivo", "ultima_lectura",
                    micros_between(F.col("ultima_lectura"), at).alias("silencio")))


def variable_history(t: Tables, key: str = "humedad_suelo", devices: list[int] | None = None,
                     start: str | datetime = "2025-11-01T00:00:00Z",
                     end: str | datetime = "2025-11-08T00:00:00Z") -> DataFrame:
    """One payload variable for chosen devices over ``[start, end)``."""
    m = in_time_range(t.medicion, start, end)
    if devices is not None:
        m = m.where(F.col("id_dispositivo").isin([int(x) for x in devices]))
    r = distinct_readings(m)
    return (r.select("id_dispositivo", "fecha_hora", "id_medicion",
                     payload_value("valores_medidos", key).alias("valor"))
            .where(F.col("valor").isNotNull()))


def pivot_at(t: Tables, instant: str | datetime = "2025-11-15T12:00:00Z") -> DataFrame:
    """Which pivot served each plot at an instant; overlaps give several rows."""
    at = ts_lit(instant)
    a = t.asignacion_pivote.where(in_period(at, F.col("fecha_inicio"), F.col("fecha_fin")))
    return (a.join(t.lote.select("id_lote", F.col("nombre").alias("lote")), "id_lote")
            .select("id_lote", "lote", "id_pivote", "id_asignacion"))


def daily_connected_time(t: Tables, as_of: str | datetime = AS_OF) -> DataFrame:
    """Per device and UTC day: sessions that touch the day and the seconds of it they cover.

    Sessions are the connected periods of known devices (a silence over two
    hours ends one).  A session spanning several days is split at each UTC
    midnight; a session's first to last reading counts as connected, so a
    lone reading touches its day with zero seconds.  ``fraccion_dia`` is the
    covered share of the day's 86,400 seconds.
    """
    from surco.streaming.readings_streams import sessions
    known = t.medicion.join(t.dispositivo.select("id_dispositivo"), "id_dispositivo", "left_semi")
    s = sessions(known, as_of)
    days = s.select("id_dispositivo", "inicio", "fin",
                    F.explode(F.sequence(F.to_date("inicio"), F.to_date("fin"))).alias("dia"))
    day_start = F.to_timestamp(F.col("dia"))
    day_end = F.to_timestamp(F.date_add(F.col("dia"), 1))
    covered = micros_between(F.greatest(F.col("inicio"), day_start), F.least(F.col("fin"), day_end))
    return (days.groupBy("id_dispositivo", "dia")
            .agg(F.count(F.lit(1)).alias("sesiones"), (F.sum(covered) / F.lit(1e6)).alias("segundos_conectado"))
            .withColumn("fraccion_dia", F.col("segundos_conectado") / F.lit(86400.0)))


def battery_forecast(t: Tables, today: str | date = "2025-11-30", days: int = 30, below: float = 20, least_points: int = 7) -> DataFrame:
    """Straight-line trend of each device's daily battery level, and the days until it falls to ``below``.

    A day's mean stands at noon; ``bateria`` is the line's value at the start of
    ``today``.  ``dias_restantes`` is null if the level is not reached within a year.
    """
    start = F.lit(day(today))
    recent = t.medicion.where((F.col("fecha_hora") >= F.date_sub(start, days).cast("timestamp")) & (F.col("fecha_hora") < start.cast("timestamp")))
    levels = recent.join(t.dispositivo.select("id_dispositivo"), "id_dispositivo", "left_semi").select(
        "id_medicion", *READING_KEY, payload_value("valores_medidos", "bateria").alias("valor"))
    points = (distinct_readings(levels).where("valor is not null").groupBy("id_dispositivo", F.to_date("fecha_hora").alias("dia"))
              .agg((F.sum("valor").cast("double") / F.count("*")).alias("y")).withColumn("x", F.date_diff("dia", start) + 0.5))
    lines = points.groupBy("id_dispositivo").agg(F.count("*").alias("puntos"), F.regr_intercept("y", "x").alias("bateria"),
                                                 F.regr_slope("y", "x").alias("cambio_diario")).where(F.col("puntos") >= least_points)
    left = F.when(F.col("bateria") <= below, 0.0).when(F.col("cambio_diario") < 0, (below - F.col("bateria")) / F.col("cambio_diario"))
    return lines.withColumn("dias_restantes", F.when(left <= 365, left))
