"""Signs of misuse: radio identities that two senders share, and changes that a user had no right to make."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surco.functions.payload import payload_variant_map
from surco.operators.sequences import time_chunk, with_earlier_max, with_previous
from surco.operators.sizing import broadcast_if_bounded
from surco.operators.temporal import current_device_field, current_rows
from surco.sources.tables import Tables

# Tables whose records belong to a field, and the column that identifies a record.
PLACED_TABLES = {"campo": "id_campo", "lote": "id_lote", "sector": "id_sector", "pivote": "id_pivote",
                 "dispositivo": "id_dispositivo", "instalacion_dispositivo": "id_instalacion"}
ACCOUNT_TABLES = ["usuario", "perfil"]


def cloned_devices(t: Tables, returns: int = 3) -> DataFrame:
    """Identities whose message counter keeps falling back and returning to new heights.

    One sender restarts its counter now and then, which gives one return each
    time; two senders that take turns under one identity give many.
    """
    eui = F.upper(F.trim("dev_eui")).alias("dev_eui")
    order, day = ["fecha_hora", "contador_mensajes"], time_chunk("fecha_hora")
    messages = t.uplink.select(eui, *order).dropna().distinct()
    judged = with_earlier_max(messages, ["dev_eui"], order, "contador_mensajes", day, "_high").withColumn(
        "_ahead", F.col("_high").isNull() | (F.col("contador_mensajes") > F.col("_high")))
    back = F.when(F.col("_ahead") & ~F.col("prev__ahead"), F.col("fecha_hora"))
    found = (with_previous(judged, ["dev_eui"], order, ["_ahead"], day).withColumn("_back", back).groupBy("dev_eui")
             .agg(F.count("*").alias("mensajes"), F.count("_back").alias("retornos"), F.min("_back").alias("primero"), F.max("_back").alias("ultimo"))
             .where(F.col("retornos") >= returns))
    owners = t.dispositivo.groupBy(eui).agg(F.count("*").alias("dispositivos"))
    return found.join(owners, "dev_eui", "left").fillna(0, ["dispositivos"])


def record_fields(t: Tables) -> DataFrame:
    """(tabla, id, _fields, _free) per record that belongs to a field; free ones are open to every user.

    A device belongs to the fields of its open installations and is free without one.
    """
    def placed(rows: DataFrame, table: str, fields=F.array("id_campo"), free=F.lit(False)) -> DataFrame:
        return rows.select(F.lit(table).alias("tabla"), F.col(PLACED_TABLES[table]).alias("id"), fields.alias("_fields"), free.alias("_free"))

    installed = current_rows(t.instalacion_dispositivo).select("id_dispositivo").distinct().withColumn("_open", F.lit(True))
    places = current_device_field(t).groupBy("id_dispositivo").agg(F.collect_set("id_campo").alias("_at"))
    devices = (t.dispositivo.select("id_dispositivo").distinct().join(installed, "id_dispositivo", "left").join(places, "id_dispositivo", "left")
               .select("id_dispositivo", "_at", F.col("_open").isNull().alias("_loose")))
    periods = t.instalacion_dispositivo.select("id_instalacion", "id_dispositivo").join(devices, "id_dispositivo", "left")
    plots = t.lote.select("id_lote", "id_campo")
    parts = [placed(t.campo, "campo"), placed(t.lote, "lote"), placed(t.pivote, "pivote"),
             placed(t.sector.select("id_sector", "id_lote").join(plots, "id_lote", "left"), "sector"),
             placed(devices, "dispositivo", F.col("_at"), F.col("_loose")),
             placed(periods, "instalacion_dispositivo", F.col("_at"), F.coalesce("_loose", F.lit(False)))]
    return (reduce(DataFrame.unionByName, parts).groupBy("tabla", "id")
            .agg(F.flatten(F.collect_set("_fields")).alias("_fields"), F.max("_free").alias("_free")))


def unauthorized_changes(t: Tables) -> DataFrame:
    """Logged changes that the application user had no right to make, judged by today's rights and placements.

    ``motivo`` is the first that applies: ``usuario`` (no such user), ``perfil``
    (the profile may not change that table, or not in that way) or ``campo`` (the
    record lies outside the fields of a Configurador).  Records that are gone are
    not judged by field.
    """
    users = t.usuario.select(F.col("id_usuario").alias("usuario_app"), "perfil", "campos", F.lit(True).alias("_known")).dropDuplicates(["usuario_app"])
    id_column = F.create_map(*[F.lit(x) for pair in PLACED_TABLES.items() for x in pair])
    key = F.try_element_at(payload_variant_map("clave_registro"), F.try_element_at(id_column, F.col("tabla")))
    log = (t.registro_cambios.where("usuario_app is not null")
           .select("id_registro", "fecha_hora", "usuario_app", "tabla", "operacion", F.try_variant_get(key, "$", "long").alias("id")).distinct())
    configures = F.col("perfil") == "Configurador"
    may = F.col("operacion").isin("INSERT", "UPDATE", "DELETE") & (
        (F.col("perfil") == "Administrador") | (configures & ~F.col("tabla").isin(ACCOUNT_TABLES)))
    inside = F.col("_free") | F.coalesce(F.arrays_overlap("_fields", "campos"), F.lit(False))
    reason = (F.when(F.col("_known").isNull(), "usuario").when(~F.coalesce(may, F.lit(False)), "perfil")
              .when(configures & F.col("_free").isNotNull() & ~inside, "campo"))
    return (log.join(broadcast_if_bounded(users, t.usuario, 256), "usuario_app", "left").join(record_fields(t), ["tabla", "id"], "left")
            .withColumn("motivo", reason).where("motivo is not null")
            .select("id_registro", "fecha_hora", "usuario_app", "tabla", "operacion", "motivo"))
