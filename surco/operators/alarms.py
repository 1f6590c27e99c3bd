"""Threshold alarms: rule bindings, evaluation and alarm reports.

The rule table is a small configuration table: it is broadcast after one row
count shows it fits the broadcast threshold, and left to the optimizer's
skew-splitting shuffle join otherwise.  Readings meet it through the device
type.  A global rule (null id_tipo) applies to every device:
each reading carries two join keys, its device type and "any type", which turns
the binding into an equi-join instead of a product.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surco.functions.payload import counted_value, payload_variant_map, with_payload_map
from surco.functions.timeutil import instant
from surco.operators.readings import distinct_readings, in_time_range
from surco.operators.sizing import broadcast_if_bounded
from surco.operators.temporal import locate
from surco.sources.tables import Tables

AS_OF = "2025-11-30T00:00:00Z"


def with_rule_keys(df: DataFrame) -> DataFrame:
    """Add ``_k``: the device type and null (\"any type\"), one row each."""
    return df.withColumn("_k", F.explode(F.array_distinct(F.array(F.col("id_tipo"), F.lit(None).cast("long")))))


def _small_rules(rules: DataFrame) -> DataFrame:
    """Rule rows (a selection of the rule table), broadcast when their count fits."""
    return broadcast_if_bounded(rules, rules, 256)


def rules_on(rules: DataFrame, df: DataFrame) -> DataFrame:
    """Each row of ``df`` (from ``with_rule_keys``) with every rule for its device type or for any."""
    rules = _small_rules(rules)
    return df.join(rules, df["_k"].eqNullSafe(rules["id_tipo"])).drop(rules["id_tipo"])


def rules_for_devices(t: Tables) -> DataFrame:
    """(id_regla, id_dispositivo) for every rule that applies to a device."""
    rules = t.regla_alarma.select("id_regla", "id_tipo", "habilitada", "clave_json")
    dev = with_rule_keys(t.dispositivo.select("id_dispositivo", "id_tipo"))
    return rules_on(rules, dev).select("id_regla", "id_dispositivo", "habilitada", "clave_json")


def breaches(value: Column, low: Column, high: Column) -> Column:
    """Strictly below the lower or above the upper bound; a null bound is open."""
    return F.coalesce(value < low, F.lit(False)) | F.coalesce(value > high, F.lit(False))


def evaluate_readings(readings: DataFrame, devices: DataFrame, rules: DataFrame) -> DataFrame:
    """Alarm events of already deduplicated readings against the enabled rules."""
    enabled = rules.where(F.col("habilitada")).select(
        "id_regla", "id_tipo", "clave_json", "umbral_inferior", "umbral_superior")
    r = with_payload_map(readings.select("id_medicion", "id_dispositivo", "fecha_hora", "valores_medidos"),
                         "_p").drop("valores_medidos")
    typed = with_rule_keys(r.join(devices.select("id_dispositivo", "id_tipo"), "id_dispositivo"))
    bound = rules_on(enabled, typed)
    valued = bound.withColumn("valor_detectado", counted_value(F.col("_p"), F.col("clave_json")))
    return (valued.where(breaches(F.col("valor_detectado"), F.col("umbral_inferior"), F.col("umbral_superior")))
            .select("id_medicion", "id_regla", "id_dispositivo", "fecha_hora", "valor_detectado"))


def evaluate_alarms(t: Tables, start=None, end=None) -> DataFrame:
    """One event per distinct reading and enabled bound rule whose threshold it breaks.

    Optional ``[start, end)`` bounds are applied at the scan, before the dedupe.
    """
    readings = distinct_readings(in_time_range(t.medicion, start, end))
    return evaluate_readings(readings, t.dispositivo, t.regla_alarma)


def alarms_in_period(t: Tables, start: str | datetime = "2025-11-23T00:00:00Z",
                     end: str | datetime = "2025-11-30T00:00:00Z") -> DataFrame:
    """Alarm events in ``[start, end)`` with their rule."""
    ev = evaluate_alarms(t, start, end)
    rules = t.regla_alarma.select("id_regla", "descripcion", "clave_json", "umbral_inferior", "umbral_superior")
    return ev.join(_small_rules(rules), "id_regla").select(
        "id_medicion", "id_regla", "descripcion", "clave_json", "umbral_inferior", "umbral_superior",
        "id_dispositivo", "fecha_hora", "valor_detectado")


def alarm_counts_by_rule(t: Tables, as_of: str | datetime = AS_OF, days: int = 30) -> DataFrame:
    """Events per rule over the trailing days, most first."""
    ev = evaluate_alarms(t, instant(as_of) - timedelta(days=days))
    counts = ev.groupBy("id_regla").agg(F.count(F.lit(1)).alias("total_eventos"))
    return (counts.join(_small_rules(t.regla_alarma.select("id_regla", "descripcion")), "id_regla")
            .select("id_regla", "descripcion", "total_eventos")
            .orderBy(F.col("total_eventos").desc(), F.col("id_regla").asc()))


def alarms_by_plot(t: Tables, as_of: str | datetime = AS_OF, days: int = 30) -> DataFrame:
    """Events over the trailing days traced to the plot where the device stood then.

    An event placed in several plots counts in each; events with no plot are
    grouped under a null plot.
    """
    ev = evaluate_alarms(t, instant(as_of) - timedelta(days=days))
    placed = locate(ev, t)
    return (placed.groupBy("id_lote", "id_regla")
            .agg(F.count_distinct("id_medicion").alias("eventos"),
                 F.count_distinct("id_dispositivo").alias("dispositivos")))


EVENT_COLUMNS = ["id_evento_alarma", "id_regla", "id_medicion", "id_dispositivo", "fecha_hora", "valor_detectado"]
EVENT_KEY = ["id_medicion", "id_regla"]


def store_alarm_events(store, events: DataFrame, name: str = "evento_alarma") -> DataFrame:
    """Append events not stored yet to the alarm-event table, with their own ids.

    An event is identified by (reading, rule): loading the same readings
    again adds nothing.  New events are numbered above the largest stored id
    in (time, reading, rule) order: a range-partitioned sort followed by
    per-partition offsets, so no task holds all events.  The table is
    partitioned by UTC day of the event.  Returns the whole stored table.
    """
    from surco.operators.keys import assign_keys
    schema = (events.select(F.lit(None).cast("long").alias("id_evento_alarma"), *EVENT_COLUMNS[1:])
              .withColumn("dia", F.to_date("fecha_hora")).schema)
    stored = (store.read(name, schema=schema) if store.exists(name)
              else events.sparkSession.createDataFrame([], schema))
    fresh = (events.select(*EVENT_COLUMNS[1:]).dropDuplicates(EVENT_KEY)
             .join(stored.select(*EVENT_KEY), EVENT_KEY, "left_anti")
             .orderBy("fecha_hora", "id_medicion", "id_regla"))
    numbered = assign_keys(fresh, "id_evento_alarma", stored).select(*EVENT_COLUMNS)
    stored = store.append(name, numbered.withColumn("dia", F.to_date("fecha_hora")), partition_by=["dia"],
                          cluster_by=["fecha_hora", "id_medicion"], keep_schema=True)
    return stored.select(*EVENT_COLUMNS)


# A rule's events on one device more than an hour apart belong to different episodes.
EPISODE_GAP_MICROS = 3_600_000_000


def alarm_episodes(t: Tables, gap_micros: int = EPISODE_GAP_MICROS) -> DataFrame:
    """Alarm episodes: runs of one rule's events on one device with no gap over ``gap_micros``.

    One row per episode with its first and last event time, the number of
    events and the lowest and highest value detected.  The previous event and
    the running episode number are computed per (device, rule, day) and
    stitched across days, so a device that fires all the time is not one task.
    """
    from surco.functions.timeutil import micros_between
    from surco.operators.sequences import time_chunk, with_previous, with_running_sum
    keys = ["id_dispositivo", "id_regla"]
    order = ["fecha_hora", "id_medicion"]
    ev = evaluate_alarms(t).select("id_medicion", "id_regla", "id_dispositivo", "fecha_hora",
                                   "valor_detectado").distinct()
    p = with_previous(ev, keys, order, ["fecha_hora"], time_chunk("fecha_hora"))
    starts = p.withColumn("_start", (F.col("prev_fecha_hora").isNull()
                                     | (micros_between(F.col("prev_fecha_hora"), F.col("fecha_hora")) > gap_micros))
                          .cast("long"))
    numbered = with_running_sum(starts, keys, order, "_start", time_chunk("fecha_hora"), "_episodio")
    return (numbered.groupBy(*keys, "_episodio")
            .agg(F.min("fecha_hora").alias("inicio"), F.max("fecha_hora").alias("fin"),
                 F.count(F.lit(1)).alias("eventos"),
                 F.min("valor_detectado").alias("valor_min"), F.max("valor_detectado").alias("valor_max"))
            .select(*keys, "inicio", "fin", "eventos", "valor_min", "valor_max"))


def silences(t: Tables) -> DataFrame:
    """Each time a rule was switched off, from the change log: the starting row, and when the rule came on again."""
    log = t.registro_cambios.where("tabla = 'regla_alarma'")
    value = lambda image, key: F.try_element_at(payload_variant_map(image), F.lit(key))
    switched = value("datos_nuevos", "habilitada")
    rows = log.select("id_registro", "usuario_app", "fecha_hora", F.try_variant_get(value("clave_registro", "id_regla"), "$", "long").alias("id_regla"),
                      F.when(F.schema_of_variant(switched) == "BOOLEAN", F.try_variant_get(switched, "$", "boolean")).alias("_on"))
    order = Window.partitionBy("id_regla").orderBy("fecha_hora", "id_registro")
    later = order.rowsBetween(1, Window.unboundedFollowing)
    return (rows.where("id_regla is not null and _on is not null")
            .withColumns({"_before": F.lag("_on").over(order), "hasta": F.first(F.when(F.col("_on"), F.col("fecha_hora")), ignorenulls=True).over(later)})
            .where("not _on and coalesce(_before, true)")
            .select("id_registro", "id_regla", "usuario_app", F.col("fecha_hora").alias("desde"), "hasta"))


def silenced_alarms(t: Tables) -> DataFrame:
    """Every silence of a rule with the events, and their devices, that the rule as it now stands would have given meanwhile."""
    silent = silences(t)
    rules = t.regla_alarma.join(silent.select("id_regla"), "id_regla", "left_semi").withColumn("habilitada", F.lit(True))
    events = evaluate_readings(distinct_readings(t.medicion), t.dispositivo, rules).select(F.col("id_regla").alias("_regla"), "id_dispositivo", "fecha_hora")
    during = (F.col("_regla") == F.col("id_regla")) & (F.col("fecha_hora") >= F.col("desde")) & (
        F.col("hasta").isNull() | (F.col("fecha_hora") < F.col("hasta")))
    # counted per device first, so that no task holds all events of a rule
    missed = (events.join(broadcast_if_bounded(silent, silent, 64), during).groupBy("id_registro", "id_dispositivo").agg(F.count("*").alias("n"))
              .groupBy("id_registro").agg(F.sum("n").alias("eventos"), F.count("*").alias("dispositivos")))
    return silent.join(missed, "id_registro", "left").fillna(0, ["eventos", "dispositivos"])
