"""Data-quality checks: each returns violations ``(regla, tabla, clave, detalle)``.

Parquet tables accept any row, so the integrity rules of the model become
jobs.  ``quarantine_nulls`` keeps rows without a required value out of a write.
Every check is one pass of built-in expressions, anti-joins and aggregates.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surco.functions.payload import COMMON_KEYS, EXPECTED_KEYS, variant_is_number, with_payload_map
from surco.operators.temporal import current_rows
from surco.sources.store import TableStore
from surco.sources.tables import Tables

VIOLATION_COLUMNS = ["regla", "tabla", "clave", "detalle"]


def _v(df: DataFrame, regla: str | Column, tabla: str, clave: Column, detalle: Column | str) -> DataFrame:
    det = F.lit(detalle) if isinstance(detalle, str) else detalle
    reg = F.lit(regla) if isinstance(regla, str) else regla
    return df.select(reg.alias("regla"), F.lit(tabla).alias("tabla"),
                     clave.cast("string").alias("clave"), det.cast("string").alias("detalle"))


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


# Required (non-null) columns per table.
REQUIRED: dict[str, list[str] | None] = {
    "campo": None, "lote": None, "sector": None, "pivote": None, "dispositivo": None,
    "asignacion_pivote": ["id_asignacion", "id_pivote", "id_lote", "fecha_inicio"],
    "instalacion_dispositivo": ["id_instalacion", "id_dispositivo", "fecha_inicio"],
    "medicion": ["id_medicion", "id_dispositivo", "id_gateway", "fecha_hora", "valores_medidos",
                 "contador_mensajes", "rssi", "snr"],
    "regla_alarma": ["id_regla", "clave_json", "descripcion", "habilitada"],
    "usuario": ["id_usuario", "nombre", "apellido", "email", "contrasena", "perfil"],
    "registro_cambios": ["id_registro", "fecha_hora", "usuario_bd", "tabla", "operacion"],
}


def check_not_null(t: Tables) -> DataFrame:
    """One violation per row and missing required value; one pass per table."""
    out = []
    for name, cols in REQUIRED.items():
        df = t.table(name)
        cols = cols or df.columns
        missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols]))
        rows = df.select(F.col(df.columns[0]).alias("_k"), F.explode(missing).alias("_c"))
        out.append(_v(rows, "not_null", name, F.col("_k"), F.col("_c")))
    return union_all(out)


def quarantine_nulls(t: Tables, store: TableStore) -> DataFrame:
    """Write every table, rows without a required value to ``<table>_cuarentena``; return the violations."""
    for name, required in REQUIRED.items():
        rows = t.table(name)
        missing = reduce(Column.__or__, [F.col(c).isNull() for c in required or rows.columns])
        store.write(name, rows.where(~missing), keep_schema=True)
        store.write(f"{name}_cuarentena", rows.where(missing), keep_schema=True)
    return check_not_null(t)


def _dupes(df: DataFrame, tabla: str, keys: list[Column], names: list[str]) -> DataFrame:
    g = df.select(*[k.alias(f"_k{i}") for i, k in enumerate(keys)])
    kc = [f"_k{i}" for i in range(len(keys))]
    counts = g.groupBy(*kc).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    def text(c: str) -> Column:
        if isinstance(g.schema[c].dataType, T.TimestampType):
            return F.date_format(F.col(c), "yyyy-MM-dd HH:mm:ss.SSSSSS")
        return F.col(c).cast("string")
    clave = F.concat_ws("|", *[text(c) for c in kc])
    det = F.concat(F.lit(",".join(names) + ":"), F.col("_n").cast("string"))
    return _v(counts, "unique", tabla, clave, det)


def check_unique(t: Tables) -> DataFrame:
    """Key values held by two or more rows."""
    out = []
    for name in REQUIRED:
        df = t.table(name)
        first = df.columns[0]
        out.append(_dupes(df, name, [F.col(first)], [first]))
    key = ["id_dispositivo", "contador_mensajes", "fecha_hora"]
    out.append(_dupes(t.medicion, "medicion", [F.col(c) for c in key], key))
    out.append(_dupes(t.dispositivo.where(F.col("dev_eui").isNotNull()), "dispositivo",
                      [F.upper(F.trim("dev_eui"))], ["dev_eui"]))
    out.append(_dupes(t.usuario.where(F.col("email").isNotNull()), "usuario",
                      [F.lower(F.trim("email"))], ["email"]))
    return union_all(out)


# (child table, column, parent table, parent key)
FOREIGN_KEYS = [
    ("lote", "id_campo", "campo", "id_campo"),
    ("pivote", "id_campo", "campo", "id_campo"),
    ("instalacion_dispositivo", "id_campo", "campo", "id_campo"),
    ("sector", "id_lote", "lote", "id_lote"),
    ("asignacion_pivote", "id_lote", "lote", "id_lote"),
    ("instalacion_dispositivo", "id_sector", "sector", "id_sector"),
    ("asignacion_pivote", "id_pivote", "pivote", "id_pivote"),
    ("instalacion_dispositivo", "id_pivote", "pivote", "id_pivote"),
    ("instalacion_dispositivo", "id_dispositivo", "dispositivo", "id_dispositivo"),
    ("medicion", "id_dispositivo", "dispositivo", "id_dispositivo"),
]


def check_foreign_keys(t: Tables) -> DataFrame:
    """Rows whose non-null foreign key names no parent row (repeats included)."""
    out = []
    for child, col, parent, pkey in FOREIGN_KEYS:
        c = t.table(child)
        first = c.columns[0]
        rows = c.select(F.col(first).alias("_k"), F.col(col).alias("_fk")).where(F.col("_fk").isNotNull())
        keys = t.table(parent).select(F.col(pkey).alias("_fk"))
        orphans = rows.join(keys, "_fk", "left_anti")
        out.append(_v(orphans, "foreign_key", child, F.col("_k"), f"{col}->{parent}"))
    grants = (t.usuario.select("id_usuario", F.explode("campos").alias("_fk"))
              .where(F.col("_fk").isNotNull()))
    bad = grants.join(t.campo.select(F.col("id_campo").alias("_fk")), "_fk", "left_anti")
    out.append(_v(bad, "foreign_key", "usuario", F.col("id_usuario"), "campos->campo"))
    return union_all(out)


# Allowed values per column, compared exactly.
ENUMS = [
    ("dispositivo", "estado_operativo", ["on", "off"]),
    ("dispositivo", "estado_comunicacion", ["connected", "disconnected"]),
    ("usuario", "perfil", ["Operador", "Configurador", "Administrador"]),
    ("registro_cambios", "operacion", ["INSERT", "UPDATE", "DELETE", "TRUNCATE"]),
]


def check_enums(t: Tables) -> DataFrame:
    out = []
    for table, col, allowed in ENUMS:
        df = t.table(table)
        bad = df.where(F.col(col).isNotNull() & ~F.col(col).isin(allowed))
        out.append(_v(bad, "enum", table, F.col(df.columns[0]),
                      F.concat(F.lit(col + "="), F.col(col))))
    return union_all(out)


def check_single_active(t: Tables) -> DataFrame:
    """Pivots and devices with two or more open periods."""
    out = []
    for table, key in [("asignacion_pivote", "id_pivote"), ("instalacion_dispositivo", "id_dispositivo")]:
        n = (current_rows(t.table(table)).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
             .where("_n >= 2"))
        out.append(_v(n, "single_active", table, F.col(key), F.col("_n")))
    return union_all(out)


def check_exactly_one(t: Tables) -> DataFrame:
    """Installations that do not name exactly one place."""
    n = sum(F.col(c).isNotNull().cast("int") for c in ["id_campo", "id_sector", "id_pivote"])
    rows = t.instalacion_dispositivo.withColumn("_n", n).where("_n != 1")
    return _v(rows, "exactly_one", "instalacion_dispositivo", F.col("id_instalacion"), F.col("_n"))


def check_rule_thresholds(t: Tables) -> DataFrame:
    r = t.regla_alarma
    detail = (F.when(F.col("umbral_inferior").isNull() & F.col("umbral_superior").isNull(), "no_bounds")
              .when(F.col("umbral_inferior") > F.col("umbral_superior"), "inverted"))
    rows = r.withColumn("_d", detail).where(F.col("_d").isNotNull())
    return _v(rows, "rule_thresholds", "regla_alarma", F.col("id_regla"), F.col("_d"))


def overlapping_pairs(history: DataFrame, id_col: str, group: str) -> DataFrame:
    """Pairs of rows of one group whose half-open periods overlap.

    Rows are ordered by start; the rows overlapping row i from later in that
    order form a contiguous run ending at the last row starting before i
    ends.  Counting starts before each end gives the run, which is exploded
    and equi-joined back by position, so only overlapping pairs are produced.
    """
    h = history.select(F.col(id_col).alias("_id"), F.col(group).alias("_g"),
                       "fecha_inicio", "fecha_fin").where(F.col("_g").isNotNull() & F.col("fecha_inicio").isNotNull())
    w = Window.partitionBy("_g").orderBy("fecha_inicio", "_id")
    ranked = h.withColumn("_pos", F.row_number().over(w))
    # Starts strictly before each end: a timeline of start (+1) and end events.
    starts = ranked.select("_g", F.col("fecha_inicio").alias("_t"), F.lit(1).alias("_s"),
                           F.lit(None).cast("long").alias("_pos"))
    ends = ranked.where(F.col("fecha_fin").isNotNull()).select(
        "_g", F.col("fecha_fin").alias("_t"), F.lit(0).alias("_s"), "_pos")
    tw = (Window.partitionBy("_g").orderBy(F.col("_t"), F.col("_s"))
          .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    before_end = (starts.unionByName(ends)
                  .withColumn("_n", F.sum("_s").over(tw))
                  .where(F.col("_s") == 0).select("_g", "_pos", F.col("_n").alias("_last")))
    size = ranked.groupBy("_g").agg(F.count(F.lit(1)).alias("_size"))
    runs = (ranked.join(before_end, ["_g", "_pos"], "left").join(size, "_g")
            .withColumn("_last", F.coalesce("_last", "_size"))
            .where(F.col("_last") > F.col("_pos"))
            .select("_g", F.col("_pos").alias("_i"), F.col("_id").alias("_id_i"),
                    F.col("fecha_inicio").alias("_s_i"),
                    F.explode(F.sequence(F.col("_pos") + 1, F.col("_last"))).alias("_pos")))
    other = ranked.select("_g", "_pos", F.col("_id").alias("_id_j"), F.col("fecha_fin").alias("_e_j"))
    pairs = runs.join(other, ["_g", "_pos"])
    return (pairs.where(F.col("_e_j").isNull() | (F.col("_s_i") < F.col("_e_j")))
            .select("_g", F.least("_id_i", "_id_j").alias("_a"), F.greatest("_id_i", "_id_j").alias("_b")))


def check_overlaps(t: Tables) -> DataFrame:
    out = []
    for table, id_col, group, regla in [
        ("instalacion_dispositivo", "id_instalacion", "id_dispositivo", "overlap_device"),
        ("asignacion_pivote", "id_asignacion", "id_pivote", "overlap_pivot"),
        ("asignacion_pivote", "id_asignacion", "id_lote", "overlap_plot"),
    ]:
        p = overlapping_pairs(t.table(table), id_col, group)
        out.append(_v(p, regla, table, F.concat_ws("|", F.col("_a").cast("string"), F.col("_b").cast("string")),
                      F.col("_g")))
    return union_all(out)


def _norm(c: str) -> Column:
    return F.lower(F.trim(F.col(c)))


def check_device_state(t: Tables) -> DataFrame:
    installed = current_rows(t.instalacion_dispositivo).select("id_dispositivo").distinct().withColumn("_inst", F.lit(True))
    d = (t.dispositivo.join(installed, "id_dispositivo", "left")
         .withColumn("_inst", F.coalesce("_inst", F.lit(False))))
    on = _norm("estado_operativo") == "on"
    off = _norm("estado_operativo") == "off"
    connected = _norm("estado_comunicacion") == "connected"
    failed = F.array_compact(F.array(
        F.when(on & ~F.col("_inst"), F.lit("on_not_installed")),
        F.when(connected & off, F.lit("connected_off")),
        F.when(connected & ~F.col("_inst"), F.lit("connected_not_installed")),
    ))
    rows = d.select("id_dispositivo", F.explode(failed).alias("_r"))
    return _v(rows, F.col("_r"), "dispositivo", F.col("id_dispositivo"), "")


def type_keys(t: Tables) -> DataFrame:
    """(id_tipo, clave): top-level payload keys seen from each type, plus bateria."""
    per_device = (t.medicion.select("id_dispositivo", F.explode(F.json_object_keys("valores_medidos")).alias("clave"))
                  .distinct())
    seen = per_device.join(t.dispositivo.select("id_dispositivo", "id_tipo"), "id_dispositivo").select("id_tipo", "clave")
    common = t.dispositivo.select("id_tipo").distinct().select(
        "id_tipo", F.explode(F.array(*[F.lit(k) for k in COMMON_KEYS])).alias("clave"))
    return seen.unionByName(common).distinct()


def check_catalog(t: Tables) -> DataFrame:
    """Rules bound to a type that never sends the rule's payload key."""
    rules = t.regla_alarma.where(F.col("id_tipo").isNotNull())
    keys = type_keys(t).withColumnRenamed("clave", "clave_json")
    bad = rules.join(keys, ["id_tipo", "clave_json"], "left_anti")
    return _v(bad, "rule_key_not_sensed", "regla_alarma", F.col("id_regla"),
              F.concat(F.lit("id_tipo="), F.col("id_tipo").cast("string")))


def _tagged(keys: Column, regla: Column | None, values: Column | None) -> Column:
    """array<struct<k, r, v>> zipping keys with a rule name (or null) and values (or null)."""
    n = F.size(keys)
    r = F.array_repeat(regla, n) if regla is not None else F.array_repeat(F.lit(None).cast("string"), n)
    v = values if values is not None else F.array_repeat(F.lit(None).cast("variant"), n)
    return F.arrays_zip(keys, r, v).cast("array<struct<k:string,r:string,v:variant>>")


def check_payloads(t: Tables) -> DataFrame:
    """Unknown, missing, repeated, non-numeric keys and non-JSON payloads per reading.

    Each reading's problems are one array built without per-element lambdas
    (only readings that repeat a key search for the repeats), exploded once.
    """
    expected = F.create_map(*[x for tipo, keys in EXPECTED_KEYS.items()
                              for x in (F.lit(tipo), F.array(*[F.lit(k) for k in keys + COMMON_KEYS]))])
    m = t.medicion.join(t.dispositivo.select("id_dispositivo", "id_tipo"), "id_dispositivo")
    m = m.select("id_medicion", F.col("valores_medidos").alias("_j"),
                 F.coalesce(F.try_element_at(expected, F.col("id_tipo")),
                            F.array(*[F.lit(k) for k in COMMON_KEYS])).alias("_exp"))
    m = with_payload_map(m, "_m", "_j", typed=True)
    m = m.select("id_medicion", "_exp", "_m",
                 F.coalesce(F.json_object_keys("_j"), F.array().cast("array<string>")).alias("_keys"))
    exp, keys = F.col("_exp"), F.col("_keys")
    present = F.map_keys("_m")
    repeated = F.when(F.size(keys) == F.size(F.array_distinct(keys)), F.array().cast("array<string>")).otherwise(
        F.array_distinct(F.filter(keys, lambda k: F.size(F.filter(keys, lambda x: x == k)) > 1)))
    problems = F.when(F.col("_m").isNull(), _tagged(F.array(F.lit("")), F.lit("payload_not_json"), None)).otherwise(
        F.concat(_tagged(present, None, F.map_values("_m")),
                 _tagged(F.array_except(exp, present), F.lit("payload_missing_key"), None),
                 _tagged(repeated, F.lit("payload_repeated_key"), None)))
    rows = m.select("id_medicion", "_exp", F.explode(problems).alias("_p"))
    # A present key must be known for the type, and must hold a JSON number.
    present_rules = F.array_compact(F.array(
        F.when(~F.array_contains(exp, F.col("_p.k")), F.lit("payload_unknown_key")),
        F.when(~F.coalesce(variant_is_number(F.col("_p.v")), F.lit(False)), F.lit("payload_not_number"))))
    reglas = F.when(F.col("_p.r").isNotNull(), F.array("_p.r")).otherwise(present_rules)
    rows = rows.select("id_medicion", F.explode(reglas).alias("_r"), F.col("_p.k").alias("_d"))
    return _v(rows, F.col("_r"), "medicion", F.col("id_medicion"), F.col("_d"))


def find_plaintext_secrets(t: Tables) -> DataFrame:
    """Users whose password lacks a bcrypt prefix; only the key is returned."""
    rows = t.usuario.where(~F.coalesce(F.col("contrasena").rlike(r"^\$2[aby]\$"), F.lit(False)))
    return _v(rows, "plaintext_secret", "usuario", F.col("id_usuario"), "contrasena")
