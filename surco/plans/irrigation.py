"""Irrigation analysis: soil moisture around and during each plot's latest irrigation.

An assignment of a pivot to a plot stands for an irrigation.  Readings are
placed by the installation in force when they were taken, so a probe that
moved only counts for the plot it stood in at the time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surco.functions.payload import payload_value
from surco.functions.timeutil import MICROS_PER_HOUR
from surco.operators.readings import distinct_readings
from surco.operators.temporal import in_period, locate
from surco.sources.tables import Tables


def latest_irrigation(t: Tables) -> DataFrame:
    """Per plot, its assignment with the latest start (ties to the highest id)."""
    a = t.asignacion_pivote
    return a.groupBy("id_lote").agg(
        F.max_by(F.struct("id_asignacion", "fecha_inicio", "fecha_fin"),
                 F.struct("fecha_inicio", "id_asignacion")).alias("_a")
    ).select("id_lote", F.col("_a.id_asignacion").alias("id_asignacion"),
             F.col("_a.fecha_inicio").alias("inicio"), F.col("_a.fecha_fin").alias("fin"))


def _sector_moisture(t: Tables, within: Column | None = None) -> DataFrame:
    """Distinct (reading, sector, plot) placements of readings with a moisture value.

    ``within`` restricts the readings by time before the dedupe, which is
    exact because copies of a reading share its time.
    """
    m = t.medicion if within is None else t.medicion.where(within)
    r = distinct_readings(m).join(t.dispositivo.select("id_dispositivo"), "id_dispositivo", "left_semi")
    v = (r.select("id_medicion", "id_dispositivo", "fecha_hora",
                  payload_value("valores_medidos", "humedad_suelo").alias("humedad"))
         .where(F.col("humedad").isNotNull()))
    placed = locate(v, t).where(F.col("id_sector").isNotNull() & F.col("id_lote").isNotNull())
    return placed.select("id_medicion", "fecha_hora", "humedad", "id_sector", "id_lote").dropDuplicates(
        ["id_medicion", "id_sector"])


def irrigation_effect(t: Tables, span_hours: float = 24) -> DataFrame:
    """Plot moisture in the span before and after its latest irrigation started."""
    latest = latest_irrigation(t)
    span = F.lit(int(span_hours * MICROS_PER_HOUR))
    # Only readings within the span of some plot's start can count: bound them
    # by the earliest and latest start (one-row subqueries) before the dedupe
    # and placement, so the rest of the history is never shuffled.
    # The time column itself is compared, so that the scan can skip files.
    first = latest.agg(F.timestamp_micros(F.unix_micros(F.min("inicio")) - span)).scalar()
    last = latest.agg(F.timestamp_micros(F.unix_micros(F.max("inicio")) + span)).scalar()
    window = (F.col("fecha_hora") >= first) & (F.col("fecha_hora") < last)
    per_plot = (_sector_moisture(t, window).select("id_medicion", "fecha_hora", "humedad", "id_lote")
                .dropDuplicates(["id_medicion", "id_lote"]))
    j = per_plot.join(latest.select("id_lote", "inicio"), "id_lote")
    ts, start = F.unix_micros("fecha_hora"), F.unix_micros("inicio")
    before = (ts >= start - span) & (ts < start)
    after = (ts >= start) & (ts < start + span)
    agg = (j.where(before | after).groupBy("id_lote")
           .agg(F.avg(F.when(before, F.col("humedad"))).cast("double").alias("antes"),
                F.avg(F.when(after, F.col("humedad"))).cast("double").alias("despues")))
    return (latest.select("id_lote", "inicio").join(agg, "id_lote", "left")
            .select("id_lote", "inicio", "antes", "despues",
                    (F.col("despues") - F.col("antes")).alias("diferencia")))


def moisture_during_irrigation(t: Tables) -> DataFrame:
    """Mean sector moisture while the plot's latest assignment was in force."""
    latest = latest_irrigation(t)
    # Bound the readings by the earliest start and the latest end (none while
    # an assignment is open) before the dedupe; the join then applies each
    # plot's own period.
    bounds = latest.agg(F.struct(
        F.unix_micros(F.min("inicio")).alias("first"),
        F.when(F.max(F.col("fin").isNull().cast("int")) == 1, F.lit(None).cast("long"))
         .otherwise(F.unix_micros(F.max("fin"))).alias("last"))).scalar()
    ts = F.unix_micros("fecha_hora")
    window = (ts >= bounds["first"]) & (bounds["last"].isNull() | (ts < bounds["last"]))
    j = _sector_moisture(t, window).join(latest, "id_lote")
    inside = j.where(in_period(F.col("fecha_hora"), F.col("inicio"), F.col("fin")))
    return inside.groupBy("id_sector", "id_lote", "id_asignacion").agg(
        F.avg("humedad").cast("double").alias("humedad_promedio"),
        F.count(F.lit(1)).alias("lecturas"))


__all__ = ["latest_irrigation", "irrigation_effect", "moisture_during_irrigation"]
