"""What the readings themselves tell: unusual days, the variables that are sent, and what each gateway hears."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surco.functions.payload import VALUE, counted_entries, with_payload_map
from surco.operators.readings import READING_KEY, distinct_readings
from surco.operators.sizing import broadcast_if_bounded
from surco.operators.writes import insert_if_absent
from surco.sources.store import TableStore
from surco.sources.tables import Tables

UNITS = {"humedad_suelo": "%", "humedad_relativa": "%", "bateria": "%", "temperatura_suelo": "°C", "temperatura": "°C",
         "conductividad_electrica": "dS/m", "velocidad_viento": "km/h", "radiacion_solar": "W/m²", "precipitaciones": "mm", "caudal": "L/h"}


def reading_anomalies(t: Tables, days: int = 14, least_days: int = 7, least_spread: float = 0.05, limit: float = 3.0) -> DataFrame:
    """Days whose mean of a variable lies over ``limit`` deviations from the device's mean of the ``days`` before.

    The deviation is that of the earlier daily means, at least ``least_spread``.  A
    day with fewer than ``least_days`` earlier means is not judged.
    """
    parsed = with_payload_map(t.medicion.select("id_medicion", *READING_KEY, "valores_medidos"), "_m")
    values = distinct_readings(parsed.select("id_medicion", *READING_KEY, counted_entries(F.col("_m")).alias("v")))
    daily = (values.select("id_dispositivo", F.to_date("fecha_hora").alias("dia"), F.inline("v"))
             .groupBy("id_dispositivo", "clave", "dia").agg((F.sum("valor").cast("double") / F.count("valor")).alias("media")))
    before = Window.partitionBy("id_dispositivo", "clave").orderBy(F.unix_date("dia")).rangeBetween(-days, -1)
    judged = daily.select("*", F.count("media").over(before).alias("_n"), F.avg("media").over(before).alias("media_previa"),
                          F.greatest(F.stddev_samp("media").over(before), F.lit(least_spread)).alias("desviacion")).where(F.col("_n") >= least_days)
    z = (F.col("media") - F.col("media_previa")) / F.col("desviacion")
    return judged.withColumn("z", z).where(F.abs("z") > limit).drop("_n").select(
        "id_dispositivo", "clave", "dia", "media", "media_previa", "desviacion", "z")


def sent_variables(t: Tables) -> DataFrame:
    """One row per device type and payload key that its devices really sent, with coverage and range."""
    kinds = broadcast_if_bounded(t.dispositivo.select("id_dispositivo", "id_tipo"), t.dispositivo, 32)
    parsed = with_payload_map(t.medicion.select("id_medicion", *READING_KEY, "valores_medidos"), "_m")
    readings = distinct_readings(parsed.select("id_medicion", *READING_KEY, "_m")).join(kinds, "id_dispositivo")
    # first per device, which keeps the distinct devices countable without shuffling all readings by key
    devices = (readings.select("id_tipo", "id_dispositivo", "fecha_hora", F.explode("_m").alias("clave", "texto"))
               .withColumn("valor", F.col("texto").try_cast(VALUE))
               .groupBy("id_tipo", "clave", "id_dispositivo")
               .agg(F.count("*").alias("lecturas"), F.count("valor").alias("numericas"), F.min("valor").alias("minimo"),
                    F.max("valor").alias("maximo"), F.min("fecha_hora").alias("primera"), F.max("fecha_hora").alias("ultima")))
    unit = F.create_map(*[F.lit(x) for pair in UNITS.items() for x in pair])
    return (devices.groupBy("id_tipo", "clave")
            .agg(F.count("*").alias("dispositivos"), F.sum("lecturas").alias("lecturas"), F.sum("numericas").alias("numericas"),
                 F.min("minimo").alias("minimo"), F.max("maximo").alias("maximo"), F.min("primera").alias("primera"), F.max("ultima").alias("ultima"))
            .select("id_tipo", "clave", F.try_element_at(unit, F.col("clave")).alias("unidad"), "dispositivos", "lecturas", "numericas",
                    "minimo", "maximo", "primera", "ultima"))


def load_variable_catalog(t: Tables, store: TableStore) -> DataFrame:
    """Store the catalogue: entries found now replace stored ones of the same type and key, and the others stay."""
    found = store.write("catalogo_nuevo", sent_variables(t), keep_schema=True)
    if store.has_data("catalogo_variable"):
        stored = store.read("catalogo_variable", found.schema)
        found = store.write("catalogo_unido", insert_if_absent(found, stored, ["id_tipo", "clave"])[0], keep_schema=True)
    return store.write("catalogo_variable", found, keep_schema=True)


def gateway_coverage(t: Tables) -> DataFrame:
    """What each gateway hears, and the messages and devices that no other gateway hears."""
    eui = lambda c: F.upper(F.trim(c))
    known = t.dispositivo.select(eui("dev_eui").alias("dev")).distinct()
    message = ["dev", "contador_mensajes", "fecha_hora"]
    heard = (t.uplink.where("fecha_hora is not null and contador_mensajes is not null")
             .select(eui("dev_eui").alias("dev"), "contador_mensajes", "fecha_hora", "gateway_eui", "rssi")
             .join(broadcast_if_bounded(known, t.dispositivo, 64), "dev", "left_semi")
             .groupBy(*message, "gateway_eui").agg(F.max("rssi").alias("rssi")))
    alone = lambda keys: (F.count("*").over(Window.partitionBy(*keys)) == 1).cast("long").alias("_alone")
    per_device = (heard.select("*", alone(message)).groupBy("dev", "gateway_eui")
                  .agg(F.count("*").alias("mensajes"), F.sum("_alone").alias("exclusivos"), F.sum("rssi").alias("_rssi"), F.count("rssi").alias("_n")))
    return (per_device.select("*", alone(["dev"])).groupBy("gateway_eui")
            .agg(F.sum("mensajes").alias("mensajes"), F.sum("exclusivos").alias("exclusivos"), F.count("*").alias("dispositivos"),
                 F.sum("_alone").alias("dispositivos_exclusivos"), (F.sum("_rssi") / F.nullif(F.sum("_n"), F.lit(0))).alias("rssi_promedio")))
