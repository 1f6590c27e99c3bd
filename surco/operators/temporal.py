"""Validity-interval history: current rows, point-in-time joins, places.

History rows are half-open ``[fecha_inicio, fecha_fin)``; a null end means the
period is still open.  A reading at the instant of a move matches only the new
period.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surco.sources.tables import Tables


def current_rows(history: DataFrame) -> DataFrame:
    """Rows whose period is still open."""
    return history.where(F.col("fecha_fin").isNull())


def in_period(ts: Column, start: Column, end: Column) -> Column:
    """``start <= ts < end``, an open end being infinite."""
    return (ts >= start) & (end.isNull() | (ts < end))


def current_device_field(t: Tables) -> DataFrame:
    """Each open installation resolved to its place and the place's field.

    The place is the first of id_campo, id_sector, id_pivote that is set.  A
    field place is its own field; a sector resolves through its plot; a pivot
    through pivote.id_campo.  Missing places or parents give a null field.
    """
    return (place_fields(t, current_rows(t.instalacion_dispositivo))
            .select("id_instalacion", "id_dispositivo", "tipo_lugar", "id_lugar", "id_campo"))


def place_fields(t: Tables, inst: DataFrame) -> DataFrame:
    """Installation rows resolved to their place and field, as in ``current_device_field``."""
    sector_field = (t.sector.select("id_sector", "id_lote")
                    .join(t.lote.select("id_lote", F.col("id_campo").alias("_campo_lote")), "id_lote")
                    .select("id_sector", "_campo_lote"))
    pivot_field = t.pivote.select("id_pivote", F.col("id_campo").alias("_campo_pivote"))
    kind = (F.when(F.col("id_campo").isNotNull(), F.lit("campo"))
            .when(F.col("id_sector").isNotNull(), F.lit("sector"))
            .when(F.col("id_pivote").isNotNull(), F.lit("pivote")))
    return (inst.join(sector_field, "id_sector", "left")
            .join(pivot_field, "id_pivote", "left")
            .select(
                "id_instalacion", "id_dispositivo", "fecha_inicio", "fecha_fin",
                kind.alias("tipo_lugar"),
                F.coalesce("id_campo", "id_sector", "id_pivote").alias("id_lugar"),
                F.when(F.col("id_campo").isNotNull(), F.col("id_campo"))
                 .when(F.col("id_sector").isNotNull(), F.col("_campo_lote"))
                 .when(F.col("id_pivote").isNotNull(), F.col("_campo_pivote"))
                 .alias("id_campo"),
            ))


def placed_installations(t: Tables, resolve_pivots: bool = False) -> DataFrame:
    """All installation periods with their sector, plot and field names.

    Dimensions are joined together first so the fact table is joined once.
    A field placement shows its field; a sector placement its plot's field;
    a pivot placement resolves to nothing, as in the analytic view, unless
    ``resolve_pivots`` gives it the pivot's field (plot and sector stay null).
    """
    sector = t.sector.select("id_sector", F.col("id_lote").alias("_lote_sector"),
                             F.col("nombre").alias("sector"))
    lote = t.lote.select(F.col("id_lote").alias("_lote_sector"),
                         F.col("id_campo").alias("_campo_lote"), F.col("nombre").alias("lote"))
    campo = t.campo.select(F.col("id_campo").alias("_campo"), F.col("nombre").alias("campo"))
    inst = t.instalacion_dispositivo.select(
        "id_instalacion", "id_dispositivo", F.col("id_campo").alias("_campo_inst"),
        "id_sector", "id_pivote", "fecha_inicio", "fecha_fin")
    placed = inst.join(sector, "id_sector", "left").join(lote, "_lote_sector", "left")
    refs = [F.col("_campo_lote"), F.col("_campo_inst")]
    if resolve_pivots:
        pivot = t.pivote.select(F.col("id_pivote").alias("_pivote"), F.col("id_campo").alias("_campo_pivote"))
        placed = placed.join(pivot, F.col("id_pivote") == F.col("_pivote"), "left")
        refs.append(F.col("_campo_pivote"))
    placed = (placed.withColumn("_campo_ref", F.coalesce(*refs))
              .join(campo, F.col("_campo_ref") == F.col("_campo"), "left"))
    return placed.select(
        "id_instalacion", "id_dispositivo", "fecha_inicio", "fecha_fin",
        F.col("_campo").alias("id_campo"), "campo",
        F.when(F.col("lote").isNotNull(), F.col("_lote_sector")).alias("id_lote"), "lote",
        F.when(F.col("sector").isNotNull(), F.col("id_sector")).alias("id_sector"), "sector",
    )


def locate(readings: DataFrame, t: Tables, resolve_pivots: bool = False) -> DataFrame:
    """Readings joined to the placement in force when each was taken (left join).

    Placements have one row per installation, so the installation count
    decides whether they are broadcast.
    """
    from surco.operators.sizing import broadcast_if_bounded
    placed = broadcast_if_bounded(placed_installations(t, resolve_pivots).drop("id_instalacion"),
                                  t.instalacion_dispositivo)
    r = readings.alias("_r")
    p = placed.alias("_p")
    cond = (F.col("_r.id_dispositivo") == F.col("_p.id_dispositivo")) & in_period(
        F.col("_r.fecha_hora"), F.col("_p.fecha_inicio"), F.col("_p.fecha_fin"))
    return r.join(p, cond, "left").select(
        "_r.*", "_p.id_campo", "_p.campo", "_p.id_lote", "_p.lote", "_p.id_sector", "_p.sector")


def located_readings(t: Tables, resolve_pivots: bool = False) -> DataFrame:
    """Each stored reading of a known device with its location at that time.

    As in the analytic view, a pivot-mounted device has no field unless
    ``resolve_pivots`` is set.
    """
    dev = t.dispositivo.select("id_dispositivo", F.col("tipo").alias("tipo_dispositivo"),
                               F.col("categoria").alias("categoria_dispositivo"))
    readings = t.medicion.join(dev, "id_dispositivo")
    located = locate(readings, t, resolve_pivots)
    return located.select(
        "id_medicion", "fecha_hora", "id_dispositivo", "tipo_dispositivo", "categoria_dispositivo",
        "id_campo", "campo", "id_lote", "lote", "id_sector", "sector",
        "valores_medidos", "rssi", "snr")


# Order of a device's periods; later keys break ties between equal starts.
MOVE_ORDER = ["fecha_inicio", "id_instalacion", "fecha_fin", "tipo_lugar", "id_lugar", "id_campo"]


def device_moves(t: Tables) -> DataFrame:
    """Every move of a device: one installation period and the period before it.

    Periods are ordered per device by start (then id); each period after the
    first is a move from the previous period's place and field to its own.
    ``cambia_de_campo`` flags moves between fields (tenants) and
    ``anterior_abierto`` a previous period that was never closed.  Periods
    without a device, id or start cannot be placed in the sequence and are
    left out; exact repeats count once, and a period whose place resolves to
    several fields takes the smallest.

    The previous period is found per (device, 30-day chunk) and stitched
    across chunks, so a device with a very long history is not one task.
    """
    from surco.functions.timeutil import MICROS_PER_DAY
    from surco.operators.sequences import time_chunk, with_previous
    inst = (t.instalacion_dispositivo
            .where(F.col("id_dispositivo").isNotNull() & F.col("id_instalacion").isNotNull()
                   & F.col("fecha_inicio").isNotNull())
            .distinct())
    periods = (place_fields(t, inst)
               .groupBy("id_instalacion", "id_dispositivo", "fecha_inicio", "fecha_fin", "tipo_lugar", "id_lugar")
               .agg(F.min("id_campo").alias("id_campo")))
    cols = ["id_instalacion", "tipo_lugar", "id_lugar", "id_campo", "fecha_fin"]
    paired = with_previous(periods, ["id_dispositivo"], MOVE_ORDER, cols,
                           time_chunk("fecha_inicio", 30 * MICROS_PER_DAY))
    return (paired.where(F.col("prev_id_instalacion").isNotNull())
            .select("id_dispositivo",
                    F.col("fecha_inicio").alias("fecha_movimiento"),
                    F.col("prev_id_instalacion").alias("id_instalacion_anterior"),
                    "id_instalacion",
                    F.col("prev_tipo_lugar").alias("tipo_lugar_anterior"),
                    F.col("prev_id_lugar").alias("id_lugar_anterior"),
                    "tipo_lugar", "id_lugar",
                    F.col("prev_id_campo").alias("id_campo_anterior"), "id_campo",
                    (~F.col("prev_id_campo").eqNullSafe(F.col("id_campo"))).alias("cambia_de_campo"),
                    F.col("prev_fecha_fin").isNull().alias("anterior_abierto")))
