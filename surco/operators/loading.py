"""Loading tables under the model's constraints: rows that break one are kept apart with the reason."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surco.operators.quality import ENUMS, FOREIGN_KEYS
from surco.operators.sizing import broadcast_if_bounded
from surco.sources.store import TableStore
from surco.sources.tables import Tables

# parents come before their children
LOAD_ORDER = ["campo", "lote", "sector", "pivote", "dispositivo", "asignacion_pivote", "instalacion_dispositivo", "medicion",
              "regla_alarma", "usuario"]
PLACES = ["id_campo", "id_sector", "id_pivote"]
IS_OPEN = "fecha_fin is null"
# per table: columns that no two stored rows may share, and the rows to which that applies
UNIQUE = {
    "asignacion_pivote": ("id_pivote", IS_OPEN),
    "instalacion_dispositivo": ("id_dispositivo", IS_OPEN),
    "usuario": ("email", "true"),
    "medicion": ("id_medicion", "true"),
}


def broken_check(table: str) -> Column:
    """Whether a row has a value that its table refuses; nulls pass, except where a value is required."""
    wrong = [F.col(c).isNotNull() & ~F.col(c).isin(allowed) for name, c, allowed in ENUMS if name == table]
    if table == "instalacion_dispositivo":
        wrong.append(sum(F.col(c).isNotNull().cast("int") for c in PLACES) != 1)
    if table == "regla_alarma":
        wrong.append(F.col("umbral_inferior").isNull() & F.col("umbral_superior").isNull())
    out = F.lit(False)
    for w in wrong:
        out = out | w
    return out


def judged(table: str, rows: DataFrame, accepted: dict[str, DataFrame]) -> DataFrame:
    """``rows`` with ``motivo``: the first constraint that a row breaks, null if it may be stored.

    References are looked up among the accepted parents, so the children of a
    refused row are refused as well.  Of rows that share a unique value, the one
    with the lowest first column stays.
    """
    orphan = F.lit(False)
    for child, column, parent, key in FOREIGN_KEYS:
        if child == table:
            keys = accepted[parent].select(F.col(key).alias(f"_{column}")).where(f"_{column} is not null").distinct()
            rows = rows.join(broadcast_if_bounded(keys, accepted[parent], 32), F.col(column) == F.col(f"_{column}"), "left")
            orphan = orphan | (F.col(column).isNotNull() & F.col(f"_{column}").isNull())
    columns = [c for c in rows.columns if c[0] != "_"]
    rows = rows.select(*columns, F.when(broken_check(table), "check").when(orphan, "foreign_key").alias("motivo"))
    if table not in UNIQUE:
        return rows
    column, applies = UNIQUE[table]
    # rows to which the constraint does not apply are spread by their own id, so that they never gather under one value
    free = ~F.expr(applies) | F.col("motivo").isNotNull() | F.col(column).isNull()
    same = Window.partitionBy("_free", F.when(F.col("_free"), F.xxhash64(columns[0])).otherwise(F.xxhash64(column)),
                              F.when(~F.col("_free"), F.col(column))).orderBy(columns[0])
    rows = rows.withColumn("_free", free).withColumn("_n", F.row_number().over(same))
    return rows.withColumn("motivo", F.when(~F.col("_free") & (F.col("_n") > 1), "unique").otherwise(F.col("motivo"))).drop("_free", "_n")


def load_checked_tables(t: Tables, store: TableStore) -> DataFrame:
    """Store each table's rows that keep all constraints, and the others in ``cuarentena_<table>`` with the reason.

    Returns one row per refused row: tabla, id (its first column) and motivo.
    """
    accepted, refused = {}, None
    for table in LOAD_ORDER:
        rows = judged(table, t.table(table), accepted)
        accepted[table] = store.write(table, rows.where("motivo is null").drop("motivo"), keep_schema=True)
        apart = store.write(f"cuarentena_{table}", rows.where("motivo is not null"), keep_schema=True)
        apart = apart.select(F.lit(table).alias("tabla"), F.col(apart.columns[0]).alias("id"), "motivo")
        refused = apart if refused is None else refused.unionByName(apart)
    return refused
