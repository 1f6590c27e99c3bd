"""Governed extracts: one folder per field with what that field's operator may see.

For every field, the principal is an operator granted only that field.  Its
extract holds the hierarchy rows of the field (campo, lote, pivote, sector),
the devices it sees with all their installation periods, and every reading of
those devices, each table with the operator's columns only, so device secrets
are never written.

Devices with no open installation are visible to every operator.  Copying
them, with their installations and readings, into each field's folder would
multiply a growing table by the number of fields, so they are written once
into a shared folder that belongs to every extract.  A field's extract is its
own folder plus the shared folder; the reported counts are of that union,
repeated rows included.

Layout under the store::

    campos/<tabla>/campo_extracto=<id_campo>/   rows of one field
    compartido/<tabla>/                         rows in every field's extract
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surco.operators.sizing import broadcast_if_bounded
from surco.operators.temporal import current_device_field, current_rows
from surco.operators.tenancy import extract_for_role
from surco.sources.store import TableStore
from surco.sources.tables import Tables

KEY = "campo_extracto"
ROLE = "operador"
DEVICE_TABLES = ["dispositivo", "instalacion_dispositivo", "medicion"]
# Sort keys inside one field's folder, so a field with most of the rows is
# written by several tasks.
CLUSTER = {
    "campo": ["id_campo"],
    "lote": ["id_lote"],
    "pivote": ["id_pivote"],
    "sector": ["id_sector"],
    "dispositivo": ["id_dispositivo"],
    "instalacion_dispositivo": ["id_dispositivo", "id_instalacion"],
    "medicion": ["id_dispositivo", "fecha_hora"],
}


def extract_fields(t: Tables) -> DataFrame:
    """One row per field that gets an extract (every id_campo of campo)."""
    return t.campo.select(F.col("id_campo").alias(KEY)).where(F.col(KEY).isNotNull()).distinct()


def placed_devices(t: Tables, fields: DataFrame) -> DataFrame:
    """Distinct (id_dispositivo, field) pairs: existing devices an open installation places in the field."""
    return (current_device_field(t).where(F.col("id_campo").isNotNull())
            .select("id_dispositivo", F.col("id_campo").alias(KEY)).distinct()
            .join(fields, KEY, "left_semi")
            .join(t.dispositivo.select("id_dispositivo"), "id_dispositivo", "left_semi"))


def loose_devices(t: Tables) -> DataFrame:
    """Distinct ids of devices with no open installation (seen by every operator)."""
    open_ids = current_rows(t.instalacion_dispositivo).select("id_dispositivo")
    return (t.dispositivo.select("id_dispositivo").where(F.col("id_dispositivo").isNotNull())
            .join(open_ids, "id_dispositivo", "left_anti").distinct())


def field_rows(t: Tables, fields: DataFrame) -> dict[str, DataFrame]:
    """Rows of each table that belong to one field's extract, tagged with that field."""
    plots = (t.lote.select("id_lote", F.col("id_campo").alias(KEY)).distinct()
             .join(fields, KEY, "left_semi"))
    placed = placed_devices(t, fields)
    # Placement pairs are bounded by the installation table: broadcast them to
    # the readings when that table is small, shuffle otherwise.
    placed_small = broadcast_if_bounded(placed, t.instalacion_dispositivo, 16)
    return {
        "campo": t.campo.withColumn(KEY, F.col("id_campo")).join(fields, KEY, "left_semi"),
        "lote": t.lote.withColumn(KEY, F.col("id_campo")).join(fields, KEY, "left_semi"),
        "pivote": t.pivote.withColumn(KEY, F.col("id_campo")).join(fields, KEY, "left_semi"),
        "sector": t.sector.join(plots, "id_lote"),
        "dispositivo": t.dispositivo.join(placed, "id_dispositivo"),
        "instalacion_dispositivo": t.instalacion_dispositivo.join(placed, "id_dispositivo"),
        "medicion": t.medicion.join(placed_small, "id_dispositivo"),
    }


def shared_rows(t: Tables) -> dict[str, DataFrame]:
    """Rows that belong to every field's extract: devices with no open installation."""
    loose = loose_devices(t)
    loose_small = broadcast_if_bounded(loose, t.dispositivo, 16)
    return {
        "dispositivo": t.dispositivo.join(loose, "id_dispositivo", "left_semi"),
        "instalacion_dispositivo": t.instalacion_dispositivo.join(loose, "id_dispositivo", "left_semi"),
        "medicion": t.medicion.join(loose_small, "id_dispositivo", "left_semi"),
    }


def _operator_columns(t: Tables, tabla: str) -> list[str]:
    return extract_for_role(t.table(tabla), tabla, ROLE).columns


def write_field_extracts(t: Tables, store: TableStore) -> DataFrame:
    """Write every field's extract and return (id_campo, tabla, filas) for non-empty tables.

    ``filas`` counts the rows of the field's extract for the table as read
    back from storage: its own folder plus the shared folder.
    """
    fields = extract_fields(t)
    counts = []
    for tabla, df in field_rows(t, fields).items():
        cols = _operator_columns(t, tabla)
        stored = store.write(f"campos/{tabla}", df.select(*cols, KEY), partition_by=[KEY],
                             cluster_by=CLUSTER[tabla], keep_schema=True)
        counts.append(stored.groupBy(KEY).agg(F.count(F.lit(1)).alias("filas"))
                      .withColumn("tabla", F.lit(tabla)))
    shared = []
    for tabla, df in shared_rows(t).items():
        cols = _operator_columns(t, tabla)
        stored = store.write(f"compartido/{tabla}", df.select(*cols), keep_schema=True)
        shared.append(stored.agg(F.count(F.lit(1)).alias("filas")).withColumn("tabla", F.lit(tabla)))
    shared_counts = F.broadcast(reduce(DataFrame.unionByName, shared))
    # Every field reads the shared tables: one row per field and shared table.
    per_field_shared = (fields.select(KEY, F.explode(F.array(*[F.lit(x) for x in DEVICE_TABLES])).alias("tabla"))
                        .join(shared_counts, "tabla"))
    total = reduce(DataFrame.unionByName, counts + [per_field_shared.select(KEY, "filas", "tabla")])
    return (total.groupBy(KEY, "tabla").agg(F.sum("filas").cast("long").alias("filas"))
            .where(F.col("filas") > 0)
            .select(F.col(KEY).cast("long").alias("id_campo"), "tabla", "filas"))


def read_field_extract(spark: SparkSession, root: str, tabla: str, id_campo: int) -> DataFrame:
    """The rows of one table in one field's extract: its own folder plus the shared folder."""
    store = TableStore(spark, root)
    own = (store.read(f"campos/{tabla}").where(F.col(KEY) == F.lit(int(id_campo))).drop(KEY)
           if store.has_data(f"campos/{tabla}") else None)
    parts = [own] if own is not None else []
    if tabla in DEVICE_TABLES and store.has_data(f"compartido/{tabla}"):
        parts.append(store.read(f"compartido/{tabla}"))
    if not parts:
        raise FileNotFoundError(f"no extract of {tabla} under {root}")
    return reduce(DataFrame.unionByName, parts)
