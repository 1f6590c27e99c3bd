"""Row changes on immutable Parquet tables, written as new snapshots.

Parquet has no UPDATE or DELETE, so each change produces the next snapshot of
the table and reports the rows it affected.  Inserts are idempotent: a key
already stored keeps its stored row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surco.operators.audit import log_truncation, next_log_id
from surco.sources.store import TableStore
from surco.sources.tables import Tables


def insert_if_absent(target: DataFrame, rows: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """(next snapshot, inserted rows): rows whose key is not stored, one per key."""
    fresh = rows.dropDuplicates(keys).join(target.select(*keys), keys, "left_anti")
    return target.unionByName(fresh.select(*target.columns)), fresh


def update_where(df: DataFrame, cond: Column, values: dict[str, Column | object]) -> tuple[DataFrame, DataFrame]:
    """(next snapshot, affected rows after the change). A null condition does not match."""
    hit = F.coalesce(cond, F.lit(False))
    flagged = df.withColumn("_hit", hit)
    new_cols = {c: F.when(F.col("_hit"), v if isinstance(v, Column) else F.lit(v)).otherwise(F.col(c))
                for c, v in values.items()}
    updated = flagged.withColumns(new_cols)
    return updated.drop("_hit"), updated.where("_hit").drop("_hit")


# Child tables that refer to each parent (child, column); grants cascade, the rest refuse.
CHILDREN = {
    "campo": [("lote", "id_campo"), ("pivote", "id_campo"), ("instalacion_dispositivo", "id_campo")],
    "lote": [("sector", "id_lote"), ("asignacion_pivote", "id_lote")],
    "sector": [("instalacion_dispositivo", "id_sector")],
    "pivote": [("asignacion_pivote", "id_pivote"), ("instalacion_dispositivo", "id_pivote")],
    "dispositivo": [("instalacion_dispositivo", "id_dispositivo"), ("medicion", "id_dispositivo")],
}


def delete_where(t: Tables, table: str, cond: Column) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(next snapshot, deleted rows, refused rows) for deleting rows matching ``cond``.

    A matching row with children in any other table is refused and kept.
    Deleting a field also removes its grants from ``usuario.campos``.
    """
    df = t.table(table)
    key = df.columns[0]
    match = df.where(F.coalesce(cond, F.lit(False)))
    blocked = [match.join(t.table(child).select(F.col(col).alias(key)).distinct(), key, "left_semi")
               for child, col in CHILDREN.get(table, [])]
    refused = reduce(DataFrame.unionByName, blocked).distinct() if blocked else match.where(F.lit(False))
    deleted = match.join(refused.select(key), key, "left_anti")
    remaining = df.join(deleted.select(key), key, "left_anti")
    return remaining, deleted, refused


def cascade_grants(usuario: DataFrame, deleted_fields: DataFrame) -> DataFrame:
    """Users with grants to deleted fields removed (a field deletion cascades to grants)."""
    gone = deleted_fields.select(F.col("id_campo").alias("_gone"))
    pairs = usuario.select("id_usuario", F.posexplode_outer("campos").alias("_pos", "_c"))
    kept = pairs.join(gone, pairs["_c"] == gone["_gone"], "left_anti")
    lists = kept.groupBy("id_usuario").agg(
        F.array_sort(F.collect_list(F.when(F.col("_c").isNotNull(), F.struct("_pos", "_c")))).alias("_l"))
    new = lists.select("id_usuario", F.transform("_l", lambda x: x["_c"]).alias("_campos"))
    return (usuario.join(new, "id_usuario", "left")
            .withColumn("campos", F.when(F.col("campos").isNotNull(), F.coalesce("_campos", F.array().cast("array<bigint>"))))
            .drop("_campos").select(*usuario.columns))


def delete_fields(t: Tables, store: TableStore, cond: Column) -> DataFrame:
    """Delete the matching fields that have no children, with their grants; store campo and usuario anew.

    Returns (tabla, id, resultado): ``deleted``, or ``refused`` for a field with children.
    """
    remaining, deleted, refused = delete_where(t, "campo", cond)
    deleted = store.write("campo_borrado", deleted)
    store.write("campo", remaining)
    store.write("usuario", cascade_grants(t.usuario, deleted))
    outcome = lambda rows, result: rows.select(F.lit("campo").alias("tabla"), F.col("id_campo").alias("id"), F.lit(result).alias("resultado"))
    return outcome(deleted, "deleted").unionByName(outcome(refused, "refused"))


def reload_tables(t: Tables, store: TableStore, names: list[str], actor: str = "rol_administrador",
                  at=None) -> DataFrame:
    """Replace each listed table in ``store`` with its contents in ``t`` and add the truncations to its change log.

    Returns (tabla, filas) counted from the stored tables after the load.
    """
    from datetime import datetime, timezone
    at = at or datetime.now(timezone.utc)
    counts = []
    for name in names:
        stored = store.write(name, t.table(name))
        counts.append(stored.agg(F.count(F.lit(1)).alias("filas")).select(F.lit(name).alias("tabla"), "filas"))
    if not store.exists("registro_cambios"):
        store.write("registro_cambios", t.registro_cambios)
    first = next_log_id(store.read("registro_cambios"))
    store.append("registro_cambios", log_truncation(t.spark, names, actor, at, first))
    return reduce(DataFrame.unionByName, counts)
