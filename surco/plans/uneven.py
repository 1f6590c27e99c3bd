"""Sectors that stay wetter or drier than the rest of their plot: blocked nozzles, leaks or faulty probes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surco.plans.forecast import located_moisture
from surco.sources.tables import Tables

TOLERANCE = 0.000001  # a difference this close to the margin is rounding


def sector_differences(t: Tables) -> DataFrame:
    """Per sector and UTC day, its mean moisture less the mean of the plot's other sectors; no row without another sector."""
    daily = (located_moisture(t.medicion, t).dropDuplicates(["id_medicion", "id_sector"])
             .groupBy("id_lote", "id_sector", F.to_date("fecha_hora").alias("dia"))
             .agg((F.sum("humedad").cast("double") / F.count("*")).alias("humedad")))
    plot = Window.partitionBy("id_lote", "dia")
    others = daily.withColumns({"_sum": F.sum("humedad").over(plot), "_n": F.count("*").over(plot)}).where("_n > 1")
    return others.select("id_lote", "id_sector", "dia", (F.col("humedad") - (F.col("_sum") - F.col("humedad")) / (F.col("_n") - 1)).alias("diferencia"))


def uneven_sectors(t: Tables, margin: float = 5.0, days: int = 3) -> DataFrame:
    """Longest runs of at least ``days`` calendar days on which a sector is over ``margin`` points wetter, or drier, than the others."""
    wet, limit = F.col("diferencia") > 0, margin + TOLERANCE
    apart = sector_differences(t).where(F.abs("diferencia") > limit).withColumn("_wet", wet)
    # consecutive days of one kind keep the same distance between the date and their number
    number = F.row_number().over(Window.partitionBy("id_lote", "id_sector", "_wet").orderBy("dia"))
    return (apart.withColumn("_run", F.unix_date("dia") - number).groupBy("id_sector", "id_lote", "_wet", "_run")
            .agg(F.min("dia").alias("desde"), F.max("dia").alias("hasta"), F.count("*").alias("dias"), F.avg("diferencia").alias("diferencia"))
            .where(F.col("dias") >= days).drop("_wet", "_run"))
