"""The masked change log: capture, reports, verification and leak search.

Parquet tables have no triggers, so changes are captured by diffing two
snapshots of a table (a full outer join on its key).  Secrets are masked in
the row images, the changed columns are computed before masking, and the log
is only ever appended to.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surco.functions.jsonops import json_contains, json_values_differ
from surco.functions.payload import payload_variant_map, variant_is_number, with_payload_map
from surco.functions.timeutil import micros_between, since, ts_lit
from surco.operators.sequences import time_chunk, with_previous
from surco.sources.tables import SCHEMAS, Tables

AS_OF = "2025-11-30T00:00:00Z"
MASK = "***"
# Columns whose values never reach the log in clear.
SENSITIVE = ["contrasena", "app_key", "at_pin", "ota_pin"]
# Tables whose changes the configuration timeline shows.
CONFIG_TABLES = ["dispositivo", "instalacion_dispositivo", "asignacion_pivote", "regla_alarma",
                 "alarma_dispositivo"]
OUTSIDE_APP = "(fuera de la aplicación)"
LOG_SCHEMA = SCHEMAS["registro_cambios"]


def _emails(t: Tables) -> DataFrame:
    return t.usuario.select(F.col("id_usuario").alias("usuario_app"), "email")


def config_change_timeline(t: Tables, as_of: str | datetime = AS_OF, days: int = 30) -> DataFrame:
    """Recent configuration changes, newest first, with the gap since the record's previous change.

    Rows are filtered first; the look-back runs over the kept rows only.
    """
    log = t.registro_cambios.where(since("fecha_hora", as_of, timedelta(days=days))
                                   & F.col("tabla").isin(CONFIG_TABLES))
    log = log.withColumn("_clave", F.col("clave_registro").cast("string"))
    prev = with_previous(log, ["tabla", "_clave"], ["fecha_hora", "id_registro"], ["fecha_hora"],
                         time_chunk("fecha_hora"))
    out = prev.join(_emails(t), "usuario_app", "left")
    return (out.select(
        "fecha_hora", F.col("usuario_bd").alias("rol_de_base"),
        F.coalesce(F.col("email"), F.lit(OUTSIDE_APP)).alias("usuario"),
        "tabla", "operacion", F.col("_clave").alias("clave_registro"),
        F.array_join("columnas_modificadas", ", ").alias("columnas"),
        micros_between(F.col("prev_fecha_hora"), F.col("fecha_hora")).alias("desde_el_cambio_anterior"),
        "id_registro")
        .orderBy(F.col("fecha_hora").desc(), F.col("id_registro").desc())
        .drop("id_registro"))


def disabled_alarm_rules(t: Tables) -> DataFrame:
    """Every logged update that switched a rule's enabled flag off, newest first."""
    log = t.registro_cambios.where(
        (F.col("tabla") == "regla_alarma") & (F.col("operacion") == "UPDATE")
        & F.coalesce(F.array_contains("columnas_modificadas", "habilitada"), F.lit(False)))
    log = log.withColumn("quedo", F.get_json_object("datos_nuevos", "$.habilitada")).where(F.col("quedo") == "false")
    out = log.join(_emails(t), "usuario_app", "left")
    return (out.select(
        "fecha_hora", F.coalesce("email", "usuario_bd").alias("quien"),
        F.get_json_object("clave_registro", "$.id_regla").alias("id_regla"),
        F.get_json_object("datos_nuevos", "$.descripcion").alias("regla"),
        F.get_json_object("datos_anteriores", "$.habilitada").alias("estaba"),
        "quedo", "id_registro")
        .orderBy(F.col("fecha_hora").desc(), F.col("id_registro").desc())
        .drop("id_registro"))


def change_summary(t: Tables, as_of: str | datetime = AS_OF, days: int = 30) -> DataFrame:
    """Per-table change counts over the trailing days, most changed first."""
    log = t.registro_cambios.where(since("fecha_hora", as_of, timedelta(days=days)))
    op = F.col("operacion")
    return (log.groupBy("tabla").agg(
        F.count(F.lit(1)).alias("cambios"),
        F.count_if(op == "INSERT").alias("altas"),
        F.count_if(op == "UPDATE").alias("modificaciones"),
        F.count_if(op == "DELETE").alias("bajas"),
        F.count_if(F.col("usuario_app").isNull()).alias("sin_usuario_app"),
        F.count_distinct("usuario_app").alias("usuarios_distintos"),
        F.max("fecha_hora").alias("ultimo_cambio"))
        .orderBy(F.col("cambios").desc(), F.col("tabla").asc()))


def untracked_changes(t: Tables) -> DataFrame:
    """Changes made outside the application (no app user), newest first."""
    return (t.registro_cambios.where(F.col("usuario_app").isNull())
            .select("id_registro", "fecha_hora", "usuario_bd", "tabla", "operacion")
            .orderBy(F.col("fecha_hora").desc(), F.col("id_registro").desc()))


def record_history(t: Tables, tabla: str = "dispositivo", key: dict[str, Any] | str | None = None,
                   since_ts: str | datetime = "2025-10-01T00:00:00Z") -> DataFrame:
    """Who changed a table, or one record of it, since a time, newest first."""
    log = t.registro_cambios.where((F.col("tabla") == tabla) & (F.col("fecha_hora") >= ts_lit(since_ts)))
    if key:
        log = log.where(json_contains("clave_registro", key))
    out = log.join(_emails(t), "usuario_app", "left")
    return (out.select("id_registro", "fecha_hora", "usuario_bd", "email", "operacion",
                       "clave_registro", "columnas_modificadas")
            .orderBy(F.col("fecha_hora").desc(), F.col("id_registro").desc()))


def changed_keys(a: Column, b: Column) -> Column:
    """Sorted keys whose values differ between two parsed images (columns of typed maps); null if none."""
    keys = F.array_distinct(F.concat(F.map_keys(a), F.map_keys(b)))
    diff = F.array_sort(F.filter(keys, lambda k: json_values_differ(F.try_element_at(a, k), F.try_element_at(b, k))))
    return F.when(F.size(diff) > 0, diff)


def recompute_changed_columns(t: Tables) -> DataFrame:
    """Recompute each update's changed columns from its images and compare with the log."""
    log = t.registro_cambios.where(F.col("operacion") == "UPDATE")
    parsed = with_payload_map(with_payload_map(log, "_a", "datos_anteriores", typed=True), "_b", "datos_nuevos", typed=True)
    out = parsed.where(F.col("_a").isNotNull() & F.col("_b").isNotNull()).select(
        "id_registro", "tabla", changed_keys(F.col("_a"), F.col("_b")).alias("calculadas"),
        F.col("columnas_modificadas").alias("registradas"))
    return out.withColumn("coincide", F.coalesce(F.col("calculadas") == F.col("registradas"),
                                                 F.col("calculadas").isNull() & F.col("registradas").isNull()))


def _leaks_unmasked(log: DataFrame) -> DataFrame:
    causes = []
    for img in ["datos_anteriores", "datos_nuevos"]:
        m = payload_variant_map(img)
        for k in SENSITIVE:
            v = F.try_element_at(m, F.lit(k))
            exposed = v.isNotNull() & ~F.is_variant_null(v) & (
                F.coalesce(F.try_variant_get(v, "$", "string"), F.to_json(v)) != F.lit(MASK))
            causes.append(F.when(exposed, F.lit(f"unmasked:{k}")))
    return log.select("id_registro", "tabla", F.explode(F.array_compact(F.array(*causes))).alias("causa"))


def rows_containing(texts: DataFrame, secrets: DataFrame, gram: int = 8) -> DataFrame:
    """(id_registro, s) for each text ``_img`` that contains a secret ``s`` of at least ``gram`` characters.

    Each secret is keyed by its last ``gram`` characters and each row by all
    substrings of that length in its text, so candidates come from an equi-join;
    ``contains`` then confirms them.  The secrets (one per device and user)
    are broadcast when their count fits, so the substrings are matched
    where they are made: substrings shared by every image, such as pieces of
    column names, never gather in one shuffle partition.
    """
    from surco.operators.sizing import broadcast_if_bounded
    keyed = broadcast_if_bounded(
        secrets.where(F.length("s") >= gram).distinct().withColumn("_g", F.substring(F.col("s"), -gram, gram)),
        secrets, 128)
    grams = texts.select("id_registro", F.explode(F.array_distinct(F.expr(
        f"transform(sequence(1, greatest(length(_img) - {gram - 1}, 1)), i -> substr(_img, i, {gram}))"))).alias("_g"))
    candidates = grams.join(keyed, "_g").select("id_registro", "s").distinct()
    return texts.join(candidates, "id_registro").where(F.col("_img").contains(F.col("s"))).select("id_registro", "s")


def _leaks_containing(log: DataFrame, secrets: DataFrame) -> DataFrame:
    texts = log.select("id_registro", "tabla", F.concat_ws("\n", "datos_anteriores", "datos_nuevos").alias("_img"))
    hits = rows_containing(texts, secrets)
    return log.join(hits, "id_registro", "left_semi").select("id_registro", "tabla", F.lit("contains_secret").alias("causa"))


def find_secret_leaks(t: Tables) -> DataFrame:
    """Log rows exposing a device secret or an unmasked sensitive key; secrets never appear."""
    log = t.registro_cambios
    secrets = (t.dispositivo.select(F.col("app_key").alias("s"))
               .unionByName(t.usuario.select(F.col("contrasena").alias("s")))
               .where(F.col("s").isNotNull()))
    return _leaks_unmasked(log).unionByName(_leaks_containing(log, secrets)).distinct()


def row_image(df: DataFrame, mask: bool = True) -> Column:
    """The row as a JSON object of all columns, nulls kept, secrets masked."""
    cols = [F.lit(MASK).alias(c) if (mask and c in SENSITIVE) else F.col(c) for c in df.columns]
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})


def mask_columns(t: Tables) -> DataFrame:
    """Device and user extracts as JSON images with secrets replaced by the mask."""
    d = t.dispositivo
    u = t.usuario
    return (d.select(F.lit("dispositivo").alias("tabla"), F.col("id_dispositivo").alias("id"), row_image(d).alias("imagen"))
            .unionByName(u.select(F.lit("usuario").alias("tabla"), F.col("id_usuario").alias("id"),
                                  row_image(u).alias("imagen"))))


def capture_changes(before: DataFrame, after: DataFrame, keys: list[str], table: str,
                    actor: str, at: str | datetime, app_user: int | None = None,
                    first_id: Column | int = 1) -> DataFrame:
    """Log rows for the differences between two snapshots of one table.

    A full outer join on the key classifies each key as inserted, deleted or
    updated; updates with no changed column produce no row.  Changed columns
    are found on the unmasked images; the stored images are masked.
    """
    b = before.select(*[F.col(c).alias(f"_b_{c}") for c in before.columns],
                      row_image(before, mask=False).alias("_b_raw"), row_image(before).alias("_b_img"))
    a = after.select(*[F.col(c).alias(f"_a_{c}") for c in after.columns],
                     row_image(after, mask=False).alias("_a_raw"), row_image(after).alias("_a_img"))
    cond = [F.col(f"_b_{k}") == F.col(f"_a_{k}") for k in keys]
    j = b.join(a, cond, "full_outer")
    j = with_payload_map(with_payload_map(j, "_b_map", "_b_raw", typed=True), "_a_map", "_a_raw", typed=True)
    in_b = F.col(f"_b_{keys[0]}").isNotNull()
    in_a = F.col(f"_a_{keys[0]}").isNotNull()
    op = F.when(in_b & in_a, "UPDATE").when(in_a, "INSERT").otherwise("DELETE")
    key_json = F.to_json(F.struct(*[F.coalesce(F.col(f"_a_{k}"), F.col(f"_b_{k}")).alias(k) for k in sorted(keys)]))
    changed = F.when(op == "UPDATE", changed_keys(F.col("_b_map"), F.col("_a_map")))
    rows = (j.select(op.alias("operacion"), key_json.alias("clave_registro"),
                     F.when(in_b, F.col("_b_img")).alias("datos_anteriores"),
                     F.when(in_a, F.col("_a_img")).alias("datos_nuevos"),
                     changed.alias("columnas_modificadas"))
            .where((F.col("operacion") != "UPDATE") | F.col("columnas_modificadas").isNotNull()))
    base = F.lit(first_id) if isinstance(first_id, int) else first_id
    from surco.operators.keys import with_sequential_ids
    rows = with_sequential_ids(rows, "_seq")
    return rows.select(
        (base + F.col("_seq")).cast("long").alias("id_registro"),
        ts_lit(at).alias("fecha_hora"), F.lit(actor).alias("usuario_bd"),
        F.lit(app_user).cast("long").alias("usuario_app"), F.lit(None).cast("string").alias("direccion_ip"),
        F.lit(table).alias("tabla"), "operacion", "clave_registro", "datos_anteriores", "datos_nuevos",
        "columnas_modificadas")


def log_truncation(spark, tables: list[str], actor: str, at: str | datetime,
                   first_id: Column | int = 1, app_user: int | None = None) -> DataFrame:
    """One TRUNCATE log row per emptied table, with null key and images."""
    names = spark.createDataFrame([(i, n) for i, n in enumerate(tables)], "_seq long, tabla string")
    base = F.lit(first_id) if isinstance(first_id, int) else first_id
    return names.select(
        (base + F.col("_seq")).cast("long").alias("id_registro"), ts_lit(at).alias("fecha_hora"),
        F.lit(actor).alias("usuario_bd"), F.lit(app_user).cast("long").alias("usuario_app"),
        F.lit(None).cast("string").alias("direccion_ip"), "tabla", F.lit("TRUNCATE").alias("operacion"),
        F.lit(None).cast("string").alias("clave_registro"), F.lit(None).cast("string").alias("datos_anteriores"),
        F.lit(None).cast("string").alias("datos_nuevos"),
        F.lit(None).cast("array<string>").alias("columnas_modificadas"))


def next_log_id(log: DataFrame) -> Column:
    """Scalar-subquery column: one above the largest logged id."""
    return log.agg((F.coalesce(F.max("id_registro"), F.lit(0)) + 1).cast("long").alias("_next")).scalar()


def apply_moves(history: DataFrame, moves: DataFrame, key: str, period_id: str,
                place_cols: list[str], first_id: int | Column = 1) -> DataFrame:
    """The next snapshot of a placement history after ``moves`` of devices or pivots.

    ``moves`` holds ``key``, ``fecha`` (the move instant) and the new place
    columns.  A key's periods still running at its first move end there; each
    new period ends at the key's next move and the last one stays open.  A move
    not after the start of all stored periods of its key would rewrite history
    and is refused (see ``refused_moves``); of moves at one instant the
    smallest place counts.
    """
    accepted = moves.join(refused_moves(history, moves, key).select(key, "fecha"), [key, "fecha"], "left_anti")
    accepted = accepted.groupBy(key, "fecha").agg(F.min(F.struct(*place_cols)).alias("_place")).select(key, "fecha", "_place.*")
    first = accepted.groupBy(F.col(key)).agg(F.min("fecha").alias("_first"))
    runs_on = F.col("fecha_fin").isNull() | (F.col("fecha_fin") > F.col("_first"))
    closed = (history.join(first, key, "left")
              .withColumn("fecha_fin", F.when(F.col("_first").isNotNull() & runs_on, F.col("_first")).otherwise(F.col("fecha_fin")))
              .select(*history.columns))
    following = F.lead("fecha").over(Window.partitionBy(key).orderBy("fecha"))
    from surco.operators.keys import with_sequential_ids
    base = F.lit(first_id) if isinstance(first_id, int) else first_id
    new = (with_sequential_ids(accepted.withColumn("fecha_fin", following), "_seq")
           .withColumn(period_id, base + F.col("_seq")).withColumnRenamed("fecha", "fecha_inicio"))
    return closed.unionByName(new.select(*[
        (F.col(c) if c in new.columns else F.lit(None)).cast(history.schema[c].dataType).alias(c) for c in history.columns]))


def refused_moves(history: DataFrame, moves: DataFrame, key: str) -> DataFrame:
    """Moves that do not come after the start of every stored period of their key."""
    last = history.groupBy(key).agg(F.max("fecha_inicio").alias("_last"))
    return moves.join(last, key).where(F.col("fecha") <= F.col("_last")).drop("_last")


def record_name(key: Column) -> Column:
    """A text that is equal for keys that are equal as JSON objects, whatever their order and white space."""
    entries = F.map_entries(payload_variant_map(key))
    value = lambda v: F.when(variant_is_number(v), F.coalesce(F.try_variant_get(v, "$", "decimal(38,18)").cast("string"), F.to_json(v))
                             ).otherwise(F.to_json(v))
    named = F.array_sort(F.transform(entries, lambda e: F.struct(e["key"].alias("k"), F.coalesce(value(e["value"]), F.lit("null")).alias("v"))))
    return F.coalesce(F.concat(F.lit("object "), F.to_json(named)), F.concat(F.lit("text "), key))


def config_state_at(t: Tables, at: str | datetime = "2025-11-15T12:00:00Z") -> DataFrame:
    """The records in force at an instant, each as its last logged image, rebuilt from the change log.

    A deletion ends its record, and a truncation all records of its table.
    """
    place = F.struct("fecha_hora", "id_registro")
    log = t.registro_cambios.where(F.col("fecha_hora") <= ts_lit(at)).withColumn("_place", place)
    emptied = log.where("operacion = 'TRUNCATE'").groupBy("tabla").agg(F.max("_place").alias("_emptied"))
    kept = (log.where("clave_registro is not null and operacion != 'TRUNCATE'").join(emptied, "tabla", "left")
            .where(F.col("_emptied").isNull() | (F.col("_place") > F.col("_emptied"))))
    latest = Window.partitionBy("tabla", "_name").orderBy(F.desc("_place"))
    last = (kept.withColumn("_name", record_name(F.col("clave_registro")))
            .withColumn("_n", F.row_number().over(latest)).where("_n = 1 and operacion in ('INSERT', 'UPDATE')"))
    return last.select("tabla", "clave_registro", F.col("datos_nuevos").alias("datos"), "id_registro",
                       F.col("fecha_hora").alias("desde"), "usuario_app")
