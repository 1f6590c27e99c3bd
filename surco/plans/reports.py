"""The standing reports: soil conditions, pivots, battery, directories, views.

Readings are reduced before they meet a dimension: moisture per plot first
aggregates R per device (sum and count), so the join to the current sectors
touches one row per device instead of every reading, and a hot device is just
one row after the map-side partial aggregation.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surco.functions.payload import payload_values
from surco.functions.timeutil import instant
from surco.operators.readings import distinct_readings, in_time_range
from surco.operators.sizing import broadcast_if_bounded
from surco.operators.temporal import current_rows, locate
from surco.sources.tables import Tables

AS_OF = "2025-11-30T00:00:00Z"

SUM_TYPE = "decimal(28,6)"


def exact_mean_2dp(total: Column, count: Column) -> Column:
    """Mean rounded half away from zero to 2 decimals, as decimal(18,2).

    Sums and counts are merged from partial aggregates; dividing as Spark's
    decimal ``avg`` does keeps the result identical to averaging the rows.
    """
    q = (total.cast(SUM_TYPE) / count.cast("decimal(20,0)")).cast("decimal(22,10)")
    return F.round(q, 2).cast("decimal(18,2)")


def _current_sector_devices(t: Tables) -> DataFrame:
    """(id_dispositivo, id_sector) for open installations placed in a sector."""
    return (current_rows(t.instalacion_dispositivo)
            .where(F.col("id_sector").isNotNull())
            .select("id_dispositivo", "id_sector"))


def _recent_device_sums(t: Tables, as_of, span: timedelta, keys: list[str]) -> DataFrame:
    """Per device: readings in the trailing span and sum/count of each key's values."""
    r = distinct_readings(in_time_range(t.medicion, instant(as_of) - span))
    vals = r.select("id_dispositivo", payload_values("valores_medidos", keys).alias("v"))
    aggs = [F.count(F.lit(1)).alias("n_lecturas")]
    for k in keys:
        aggs += [F.sum(F.col("v")[k]).alias(f"s_{k}"), F.count(F.col("v")[k]).alias(f"c_{k}")]
    return vals.groupBy("id_dispositivo").agg(*aggs)


def _historical_sector_sums(t: Tables, as_of, span: timedelta, keys: list[str], group: list[str]) -> DataFrame:
    """Sum and count of each key per ``group``, crediting each reading to the sector it was in then.

    Readings meet the installation periods in a point-in-time join (the
    periods are broadcast when their count allows); a reading taken while its
    device was in no sector is left out.
    """
    r = distinct_readings(in_time_range(t.medicion, instant(as_of) - span))
    vals = r.select("id_dispositivo", "fecha_hora", payload_values("valores_medidos", keys).alias("v"))
    placed = locate(vals, t).where(F.col("id_sector").isNotNull() & F.col("id_lote").isNotNull())
    aggs = []
    for k in keys:
        aggs += [F.sum(F.col("v")[k]).alias(f"s_{k}"), F.count(F.col("v")[k]).alias(f"c_{k}")]
    return placed.groupBy(*group).agg(*aggs)


def _check_location(location: str) -> None:
    if location not in ("current", "historical"):
        raise ValueError(f"location must be 'current' or 'historical', not {location!r}")


def plot_moisture(t: Tables, as_of: str | datetime = AS_OF, days: int = 7, location: str = "current") -> DataFrame:
    """Mean soil moisture per plot over the trailing days, driest first.

    With ``location="current"`` readings are credited to each device's
    current sector (every open installation in a sector counts), as the
    standing report does; ``"historical"`` credits each reading to the sector
    the device stood in when it was taken.
    """
    _check_location(location)
    span = timedelta(days=days)
    if location == "historical":
        per_plot = (_historical_sector_sums(t, as_of, span, ["humedad_suelo"], ["id_lote", "lote"])
                    .select("id_lote", "lote", F.col("s_humedad_suelo").alias("s"),
                            F.col("c_humedad_suelo").alias("c")))
    else:
        per_device = _recent_device_sums(t, as_of, span, ["humedad_suelo"])
        places = (_current_sector_devices(t)
                  .join(t.sector.select("id_sector", "id_lote"), "id_sector")
                  .join(t.lote.select("id_lote", F.col("nombre").alias("lote")), "id_lote"))
        per_plot = (places.join(per_device, "id_dispositivo")
                    .groupBy("id_lote", "lote")
                    .agg(F.sum("s_humedad_suelo").alias("s"), F.sum("c_humedad_suelo").alias("c")))
    return (per_plot
            .select("id_lote", "lote", exact_mean_2dp(F.col("s"), F.col("c")).alias("humedad_promedio"))
            .orderBy(F.col("humedad_promedio").asc_nulls_last(), F.col("id_lote").asc()))


def sector_conditions(t: Tables, as_of: str | datetime = AS_OF, hours: int = 24,
                      location: str = "current") -> DataFrame:
    """Mean soil temperature and moisture per sector over the trailing hours.

    ``location`` credits readings to the device's current sector (the
    standing report) or, with ``"historical"``, to the sector it was in then.
    """
    _check_location(location)
    keys = ["temperatura_suelo", "humedad_suelo"]
    span = timedelta(hours=hours)
    group = ["id_sector", "sector", "id_lote", "lote"]
    if location == "historical":
        per_sector = _historical_sector_sums(t, as_of, span, keys, group)
    else:
        per_device = _recent_device_sums(t, as_of, span, keys)
        places = (_current_sector_devices(t)
                  .join(t.sector.select("id_sector", "id_lote", F.col("nombre").alias("sector")), "id_sector")
                  .join(t.lote.select("id_lote", F.col("nombre").alias("lote")), "id_lote"))
        per_sector = (places.join(per_device, "id_dispositivo")
                      .groupBy(*group)
                      .agg(*[F.sum(f"{p}_{k}").alias(f"{p}_{k}") for k in keys for p in ("s", "c")]))
    return (per_sector
            .select("id_sector", "sector", "id_lote", "lote",
                    exact_mean_2dp(F.col("s_temperatura_suelo"), F.col("c_temperatura_suelo")).alias("temp_promedio"),
                    exact_mean_2dp(F.col("s_humedad_suelo"), F.col("c_humedad_suelo")).alias("humedad_promedio"))
            .orderBy("lote", "sector", "id_lote", "id_sector"))


def active_pivots(t: Tables) -> DataFrame:
    """Open pivot assignments with pivot and plot names, by pivot."""
    return (current_rows(t.asignacion_pivote)
            .join(t.pivote.select("id_pivote", F.col("nombre").alias("pivote")), "id_pivote")
            .join(t.lote.select("id_lote", F.col("nombre").alias("lote")), "id_lote")
            .select("id_pivote", "pivote", "id_lote", "lote", "fecha_inicio", "fecha_fin")
            .orderBy("id_pivote", "fecha_inicio", "id_lote"))


def low_battery_devices(t: Tables, below: float = 20) -> DataFrame:
    """Devices whose latest reading reports battery below the threshold, lowest first.

    The latest reading is chosen first (by time, ties to the highest id) and
    only then tested; a latest reading without a battery value drops the device.
    """
    # only readings at each device's latest time can be its latest reading
    last = (t.medicion.groupBy("id_dispositivo").agg(F.max("fecha_hora").alias("fecha_hora"))
            .join(t.dispositivo.select("id_dispositivo"), "id_dispositivo", "left_semi"))
    last = broadcast_if_bounded(last, t.dispositivo, 32)
    r = distinct_readings(t.medicion.join(last, ["id_dispositivo", "fecha_hora"], "left_semi"))
    latest = (r.groupBy("id_dispositivo")
              .agg(F.max_by("valores_medidos", F.struct("fecha_hora", "id_medicion")).alias("p")))
    bat = latest.select("id_dispositivo", payload_values("p", ["bateria"])["bateria"].alias("bateria_actual"))
    return (bat.where(F.col("bateria_actual") < F.lit(below).cast("decimal(18,6)"))
            .join(t.dispositivo.select("id_dispositivo", F.col("tipo").alias("tipo_dispositivo")),
                  "id_dispositivo")
            .select("id_dispositivo", "tipo_dispositivo", "bateria_actual")
            .orderBy(F.col("bateria_actual").asc(), F.col("id_dispositivo").asc()))


def hourly_summary(t: Tables) -> DataFrame:
    """Unrounded mean soil moisture, soil temperature and flow per device and UTC hour."""
    return hourly_means(distinct_readings(t.medicion))


def hourly_means(readings: DataFrame) -> DataFrame:
    """Hourly means over already deduplicated readings (shared with the stream)."""
    keys = ["humedad_suelo", "temperatura_suelo", "caudal"]
    v = readings.select("id_dispositivo", F.date_trunc("hour", "fecha_hora").alias("hora"),
                        payload_values("valores_medidos", keys).alias("v"))
    return (v.groupBy("id_dispositivo", "hora")
            .agg(F.avg(F.col("v.humedad_suelo")).cast("double").alias("humedad_promedio"),
                 F.avg(F.col("v.temperatura_suelo")).cast("double").alias("temp_promedio"),
                 F.avg(F.col("v.caudal")).cast("double").alias("caudal_promedio")))


DIRECTORY_COLUMNS = ["id_dispositivo", "id_tipo", "tipo", "categoria", "fabricante", "modelo",
                     "numero_serie", "dev_eui", "intervalo_transmision", "estado_operativo",
                     "estado_comunicacion"]


def device_directory(t: Tables, visible: DataFrame | None = None) -> DataFrame:
    """Devices without secrets; restricted to ``visible`` device ids when given."""
    d = t.dispositivo.select(*DIRECTORY_COLUMNS)
    if visible is not None:
        d = d.join(visible.select("id_dispositivo"), "id_dispositivo", "left_semi")
    return d


def user_directory(t: Tables) -> DataFrame:
    """Users with their profile and without passwords."""
    return t.usuario.select("id_usuario", "nombre", "apellido", "email", "perfil")


__all__ = ["plot_moisture", "sector_conditions", "active_pivots", "low_battery_devices",
           "hourly_summary", "hourly_means", "device_directory", "user_directory", "located_readings"]
