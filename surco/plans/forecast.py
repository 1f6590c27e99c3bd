"""Soil moisture forecasts per plot and day, learned from earlier days only."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surco.functions.payload import payload_value
from surco.functions.timeutil import day
from surco.operators.readings import READING_KEY, distinct_readings
from surco.operators.temporal import locate
from surco.sources.tables import Tables

RECENT_DAYS = 7


def located_moisture(medicion: DataFrame, t: Tables) -> DataFrame:
    """Counted soil moisture values of distinct readings, with the plot and sector where each was taken."""
    values = medicion.join(t.dispositivo.select("id_dispositivo"), "id_dispositivo", "left_semi").select(
        "id_medicion", *READING_KEY, payload_value("valores_medidos", "humedad_suelo").alias("humedad"))
    return locate(distinct_readings(values).where("humedad is not null"), t).where("id_lote is not null")


def plot_moisture_days(t: Tables, end: str | date) -> DataFrame:
    """Sum and number of the moisture values of each plot and UTC day before ``end``; a reading counts once per plot."""
    placed = located_moisture(t.medicion.where(F.col("fecha_hora") < F.lit(day(end)).cast("timestamp")), t)
    return (placed.dropDuplicates(["id_medicion", "id_lote"]).groupBy("id_lote", F.to_date("fecha_hora").alias("dia"))
            .agg(F.sum("humedad").cast("double").alias("suma"), F.count("*").alias("n")))


def forecast_plot_moisture(t: Tables, start: str | date = "2025-11-23", end: str | date = "2025-11-29") -> DataFrame:
    """Forecast moisture of each plot for the days from ``start`` to ``end``, and whether it will need irrigation.

    A plot's forecast lies between the mean of its last seven days and its mean of
    all earlier days.  How far is learned by least squares over all plots and all
    days before the one forecast, so no later reading has an effect.  A plot without
    values in the seven days before has no row.
    """
    daily = plot_moisture_days(t, end)
    later = F.explode(F.sequence(F.date_add("dia", 1), F.date_add("dia", RECENT_DAYS)))
    recent = daily.select("id_lote", later.alias("dia"), "suma", "n").groupBy("id_lote", "dia").agg(
        (F.sum("suma") / F.sum("n")).alias("reciente"))
    before = Window.partitionBy("id_lote").orderBy("dia").rowsBetween(Window.unboundedPreceding, -1)
    rows = (recent.join(daily, ["id_lote", "dia"], "full_outer")
            .select("id_lote", "dia", "reciente", (F.col("suma") / F.col("n")).alias("real"),
                    (F.sum("suma").over(before) / F.sum("n").over(before)).alias("habitual"))
            .where("reciente is not null").withColumn("hueco", F.col("habitual") - F.col("reciente")))

    # one row per day: the least-squares share of the gap between recent and usual moisture that closes
    sums = rows.where("real is not null").groupBy("dia").agg(
        F.sum((F.col("real") - F.col("reciente")) * F.col("hueco")).alias("_xy"), F.sum(F.col("hueco") ** 2).alias("_xx"))
    days = sums.select("dia", "_xy", "_xx").unionByName(rows.select("dia", F.lit(0.0).alias("_xy"), F.lit(0.0).alias("_xx")).distinct())
    so_far = Window.orderBy(F.unix_date("dia")).rangeBetween(Window.unboundedPreceding, -1)
    share = F.coalesce(F.try_divide(F.sum("_xy").over(so_far), F.sum("_xx").over(so_far)), F.lit(0.0))
    learned = days.select("dia", F.greatest(F.lit(0.0), F.least(F.lit(1.0), share)).alias("parte")).distinct()

    dry = t.regla_alarma.where("habilitada and clave_json = 'humedad_suelo'").agg(F.max("umbral_inferior").cast("double")).scalar()
    forecast = F.col("reciente") + F.col("parte") * F.col("hueco")
    return (rows.where(F.col("dia").between(F.lit(day(start)), F.lit(day(end)))).join(learned, "dia")
            .select("id_lote", "dia", forecast.alias("humedad_prevista"), F.coalesce(forecast < dry, F.lit(False)).alias("necesita_riego")))
