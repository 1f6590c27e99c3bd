"""Water: what irrigation gives to each plot, what the weather takes, and the balance of both."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surco.functions.payload import payload_value, payload_values
from surco.functions.timeutil import MICROS_PER_HOUR
from surco.operators.periods import merged_periods
from surco.operators.readings import READING_KEY, distinct_readings
from surco.operators.sequences import time_chunk, with_previous
from surco.operators.sizing import broadcast_if_bounded
from surco.operators.temporal import locate
from surco.sources.tables import Tables

OUTAGE_HOURS = 2  # a meter silent for longer may have been off
WEATHER = {"temperatura": "temperatura", "humedad": "humedad_relativa", "radiacion": "radiacion_solar"}
SQUARE_METRES = 10_000  # of a hectare; a litre per square metre is a millimetre


def metered_steps(t: Tables) -> DataFrame:
    """Times over which a flow meter's rate held: id_dispositivo, desde, hasta and caudal (litres per hour).

    A rate holds until the device's next reading with a rate.  Longer steps than
    an outage are left out.
    """
    meters = t.instalacion_dispositivo.where("id_pivote is not null").select("id_dispositivo")
    rates = (t.medicion.join(meters, "id_dispositivo", "left_semi")
             .select("id_medicion", *READING_KEY, payload_value("valores_medidos", "caudal").alias("caudal")))
    rates = distinct_readings(rates).where("caudal is not null")
    steps = with_previous(rates, ["id_dispositivo"], ["fecha_hora", "id_medicion"], ["fecha_hora", "caudal"], time_chunk("fecha_hora"))
    length = F.unix_micros("hasta") - F.unix_micros("desde")
    return (steps.select("id_dispositivo", F.col("prev_fecha_hora").alias("desde"), F.col("fecha_hora").alias("hasta"),
                         F.col("prev_caudal").alias("caudal"))
            .where((length > 0) & (length <= OUTAGE_HOURS * MICROS_PER_HOUR)))


def metered_water(t: Tables, served: DataFrame) -> DataFrame:
    """The parts of metered steps that fall into the periods in which a device feeds what its pivot serves.

    ``served`` has id_pivote, desde, hasta and columns that name what is served;
    those come back with id_dispositivo, desde, hasta and caudal.
    """
    overlap = [F.greatest("a.desde", "b.desde").alias("desde"), F.least("a.hasta", "b.hasta").alias("hasta")]
    names = [c for c in served.columns if c not in ("id_pivote", "desde", "hasta")]
    mounted = merged_periods(t.instalacion_dispositivo.where("id_pivote is not null"), ["id_dispositivo", "id_pivote"])
    fed = (mounted.alias("a").join(served.alias("b"), "id_pivote")
           .select("id_dispositivo", *names, *overlap).where("desde < hasta"))
    meets = F.expr("a.id_dispositivo = b.id_dispositivo and a.desde < b.hasta and b.desde < a.hasta")
    return (metered_steps(t).alias("a").join(broadcast_if_bounded(fed, fed, 64).alias("b"), meets)
            .select("a.id_dispositivo", "a.caudal", *names, *overlap))


def litres() -> F.Column:
    """Sum of rate x time over (desde, hasta, caudal), exact up to the last division."""
    micros = (F.unix_micros("hasta") - F.unix_micros("desde")).cast("decimal(16,0)")
    return F.sum(F.col("caudal") * micros).cast("double") / MICROS_PER_HOUR


def irrigation_water_use(t: Tables) -> DataFrame:
    """Litres, metered hours and meters of every pivot assignment; all zero if nothing was metered."""
    assigned = t.asignacion_pivote.select("id_asignacion", "id_lote", "id_pivote", "fecha_inicio", "fecha_fin")
    water = (metered_water(t, merged_periods(assigned, ["id_asignacion", "id_pivote"])).groupBy("id_asignacion").agg(
        litres().alias("litros"), (F.sum(F.unix_micros("hasta") - F.unix_micros("desde")) / MICROS_PER_HOUR).alias("horas"),
        F.countDistinct("id_dispositivo").alias("medidores")))
    return (assigned.join(water, "id_asignacion", "left").fillna(0, ["litros", "horas", "medidores"])
            .select("id_asignacion", "id_lote", "id_pivote", "litros", "horas", "medidores"))


def field_weather(t: Tables) -> DataFrame:
    """Means of the weather variables and the rain of each field and UTC day (null where nothing was measured).

    A reading counts once in each field where its device stood.  Rain is the mean
    over devices of each one's sum.
    """
    keys = [*WEATHER.values(), "precipitaciones"]
    values = t.medicion.join(t.dispositivo.select("id_dispositivo"), "id_dispositivo", "left_semi").select(
        "id_medicion", *READING_KEY, payload_values("valores_medidos", keys).alias("v"))
    measured = distinct_readings(values).where(" or ".join(f"v.{k} is not null" for k in keys))
    placed = locate(measured, t).where("id_campo is not null").dropDuplicates(["id_medicion", "id_campo"])
    sums = (placed.groupBy("id_campo", F.to_date("fecha_hora").alias("dia"), "id_dispositivo")
            .agg(*[f(F.col("v")[k]).alias(f"{name}_{k}") for k in keys for name, f in (("sum", F.sum), ("n", F.count))]))
    mean = lambda k: F.sum(f"sum_{k}").cast("double") / F.nullif(F.sum(f"n_{k}"), F.lit(0))
    return sums.groupBy("id_campo", "dia").agg(
        *[mean(k).alias(name) for name, k in WEATHER.items()],
        (F.sum("sum_precipitaciones").cast("double") / F.nullif(F.count("sum_precipitaciones"), F.lit(0))).alias("lluvia"))


def with_evapotranspiration(weather: DataFrame) -> DataFrame:
    """Days with all weather variables, and ``et0``: the millimetres that a short green crop would use, after Turc."""
    warm, dry = F.col("temperatura"), F.col("humedad")
    daily = F.col("radiacion") * 0.0864  # W/m2 to MJ/m2 and day
    arid = F.when(dry < 50, 1 + (50 - dry) / 70).otherwise(1.0)
    return (weather.dropna(subset=list(WEATHER))
            .withColumn("et0", F.when(warm <= 0, 0.0).otherwise(0.31 * arid * (daily + 2.09) * warm / (warm + 15))))


def field_evapotranspiration(t: Tables) -> DataFrame:
    """Daily mean weather and reference evapotranspiration of each field."""
    return with_evapotranspiration(field_weather(t)).select("id_campo", "dia", *WEATHER, "et0")


def daily_irrigation(t: Tables) -> DataFrame:
    """Litres that reach each plot per UTC day; a pivot assigned twice at once to a plot gives its water once."""
    water = metered_water(t, merged_periods(t.asignacion_pivote, ["id_pivote", "id_lote"]))
    last = F.col("hasta") - F.expr("interval 1 microsecond")
    days = water.withColumn("dia", F.explode(F.sequence(F.to_date("desde"), F.to_date(last))))
    inside = days.withColumns({"desde": F.greatest("desde", F.col("dia").cast("timestamp")),
                               "hasta": F.least("hasta", F.date_add("dia", 1).cast("timestamp"))})
    return inside.groupBy("id_lote", "dia").agg(litres().alias("litros"))


def plot_water_balance(t: Tables) -> DataFrame:
    """Rain plus irrigation minus evapotranspiration of each plot and day, in millimetres, and the running sum."""
    weather = with_evapotranspiration(field_weather(t)).where("lluvia is not null").select("id_campo", "dia", "lluvia", "et0")
    plots = t.lote.where("superficie > 0").select("id_lote", "id_campo", "superficie")
    rows = (plots.join(weather, "id_campo").join(daily_irrigation(t), ["id_lote", "dia"], "left")
            .withColumn("riego", F.coalesce(F.col("litros") / (SQUARE_METRES * F.col("superficie").cast("double")), F.lit(0.0)))
            .withColumn("balance", F.col("lluvia") + F.col("riego") - F.col("et0")))
    so_far = Window.partitionBy("id_lote").orderBy("dia").rowsBetween(Window.unboundedPreceding, 0)
    return rows.select("id_lote", "dia", "lluvia", "riego", "et0", "balance", F.sum("balance").over(so_far).alias("acumulado"))
