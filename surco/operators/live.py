"""The latest value of every variable of every device, for the monitoring screen."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surco.functions.payload import counted_entries, with_payload_map
from surco.operators.alarms import breaches, rules_on, with_rule_keys
from surco.operators.sizing import broadcast_if_bounded
from surco.sources.tables import Tables


def counted_readings(medicion: DataFrame) -> DataFrame:
    """One row per reading and payload key whose value counts."""
    parsed = with_payload_map(medicion.select("id_dispositivo", "fecha_hora", "id_medicion", "valores_medidos"), "_m")
    return parsed.select("id_dispositivo", "fecha_hora", "id_medicion", F.inline(counted_entries(F.col("_m"))))


def latest_values(values: DataFrame) -> DataFrame:
    """Per device and key the value of the latest reading, ties going to the highest id.

    An aggregate that each task starts on its own rows, so a device with very many
    readings sends one row per task and key.  Applied to its own results it gives
    the latest of them.  Time and id are compared as one number, which Spark can
    aggregate by hashing: a task then holds its devices and keys, not its sorted values.
    """
    whole = lambda n: F.lit(n).cast("decimal(20,0)")
    time = F.coalesce(F.unix_micros("fecha_hora"), F.lit(-(1 << 61))).cast("decimal(19,0)")
    number = F.coalesce(F.col("id_medicion").cast("decimal(19,0)") + whole(str((1 << 63) + 1)), whole("0"))
    keyed = values.withColumn("_when", (time * whole(str(1 << 65)) + number).cast("decimal(38,0)"))
    return keyed.groupBy("id_dispositivo", "clave").agg(*[F.max_by(c, "_when").alias(c) for c in ("valor", "fecha_hora", "id_medicion")])


def with_alarm_state(latest: DataFrame, devices: DataFrame, rules: DataFrame) -> DataFrame:
    """Values of known devices with ``en_alarma``: true when an enabled rule for the key and device type is broken."""
    types = devices.select("id_dispositivo", "id_tipo").distinct()
    typed = latest.join(broadcast_if_bounded(types, devices, 32), "id_dispositivo")
    enabled = rules.where("habilitada").select("id_tipo", F.col("clave_json").alias("clave"), "umbral_inferior", "umbral_superior")
    broken = (rules_on(enabled.withColumnRenamed("clave", "_clave"), with_rule_keys(typed.select("id_dispositivo", "id_tipo", "clave", "valor")))
              .where((F.col("_clave") == F.col("clave")) & breaches(F.col("valor"), F.col("umbral_inferior"), F.col("umbral_superior")))
              .select("id_dispositivo", "clave").distinct().withColumn("_broken", F.lit(True)))
    return (typed.join(broken, ["id_dispositivo", "clave"], "left")
            .select("id_dispositivo", "clave", "valor", "fecha_hora", "id_medicion", F.coalesce("_broken", F.lit(False)).alias("en_alarma")))


def live_values(t: Tables) -> DataFrame:
    """The latest values over all stored readings."""
    return with_alarm_state(latest_values(counted_readings(t.medicion)), t.dispositivo, t.regla_alarma)
