"""Tenant scoping: which fields, plots, devices, readings and events a user sees.

These build filtered datasets for a principal; they are not access control,
since anyone who can read the files can bypass them.  The user is resolved
inside the plan (a scalar subquery), never collected to the driver.

Visibility follows the row filter of the source model: a device is visible
when an open installation places it in a visible field, and every device with
no open installation is visible to all.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surco.operators.alarms import evaluate_alarms, rules_for_devices
from surco.operators.temporal import current_device_field, current_rows
from surco.sources.tables import SCHEMAS, Tables


class _Default:
    def __repr__(self) -> str:
        return "DEFAULT_OPERATOR"


# The smallest id_usuario whose perfil is 'Operador'.
DEFAULT_OPERATOR = _Default()
UNRESTRICTED_ROLES = ["administrador", "ingesta"]


def user_rows(t: Tables, user=DEFAULT_OPERATOR) -> DataFrame:
    """The usuario row of the principal (none for a null or unknown user)."""
    u = t.usuario
    if user is None:
        return u.where(F.lit(False))
    if user is DEFAULT_OPERATOR:
        uid = u.where(F.col("perfil") == "Operador").agg(F.min("id_usuario")).scalar()
        return u.where(F.col("id_usuario") == uid)
    return u.where(F.col("id_usuario") == F.lit(int(user)))


def granted_fields(t: Tables, user=DEFAULT_OPERATOR) -> DataFrame:
    """Distinct field ids in the principal's grants."""
    return (user_rows(t, user).select(F.explode("campos").alias("id_campo"))
            .where(F.col("id_campo").isNotNull()).distinct())


def visible_fields(t: Tables, user=DEFAULT_OPERATOR) -> DataFrame:
    """Granted fields that exist."""
    return granted_fields(t, user).join(t.campo.select("id_campo"), "id_campo", "left_semi")


def visible_plots(t: Tables, user=DEFAULT_OPERATOR) -> DataFrame:
    return (t.lote.join(granted_fields(t, user), "id_campo", "left_semi")
            .select("id_lote", "id_campo"))


def visible_devices(t: Tables, user=DEFAULT_OPERATOR, include_uninstalled: bool = True) -> DataFrame:
    """Devices placed now in a visible field, plus every device with no open installation.

    The second group is visible to every principal, even one with no user,
    together with all its past readings: that is the source model's row
    filter.  ``include_uninstalled=False`` keeps only the devices placed in a
    visible field.
    """
    fields = granted_fields(t, user)
    in_field = (current_device_field(t).join(fields, "id_campo", "left_semi")
                .select("id_dispositivo").distinct())
    d = t.dispositivo.select("id_dispositivo")
    by_field = d.join(in_field, "id_dispositivo", "left_semi").withColumn("motivo", F.lit("campo"))
    if not include_uninstalled:
        return by_field
    open_devices = current_rows(t.instalacion_dispositivo).select("id_dispositivo")
    loose = d.join(open_devices, "id_dispositivo", "left_anti").withColumn("motivo", F.lit("sin_instalacion"))
    return by_field.unionByName(loose)


def sees_everything(t: Tables, user=DEFAULT_OPERATOR, role: str | None = None) -> Column:
    """True for an unrestricted role or a user whose profile is administrator."""
    if role is not None and role.lower() in UNRESTRICTED_ROLES:
        return F.lit(True)
    admin = user_rows(t, user).agg(F.coalesce(F.max(F.col("perfil") == "Administrador"), F.lit(False)))
    return admin.scalar()


def _tag(df: DataFrame, tabla: str, id_col: str) -> DataFrame:
    return df.select(F.lit(tabla).alias("tabla"), F.col(id_col).cast("long").alias("id"))


def _keep(df: DataFrame, visible: DataFrame, key: str, everything: Column) -> DataFrame:
    """Rows whose key is visible, or all rows when the principal is unrestricted."""
    flagged = df.join(visible.select(key).distinct().withColumn("_vis", F.lit(True)), key, "left")
    return flagged.where(everything | F.col("_vis").isNotNull()).drop("_vis")


def scope_hierarchy(t: Tables, user=DEFAULT_OPERATOR, role: str | None = None) -> DataFrame:
    """Fields, plots, pivots and sectors in the principal's scope, as (tabla, id)."""
    every = sees_everything(t, user, role)
    fields = granted_fields(t, user)
    plots = visible_plots(t, user)
    parts = [
        _tag(_keep(t.campo, fields, "id_campo", every), "campo", "id_campo"),
        _tag(_keep(t.lote, fields, "id_campo", every), "lote", "id_lote"),
        _tag(_keep(t.pivote, fields, "id_campo", every), "pivote", "id_pivote"),
        _tag(_keep(t.sector, plots, "id_lote", every), "sector", "id_sector"),
    ]
    return reduce(DataFrame.unionByName, parts)


def scope_devices(t: Tables, user=DEFAULT_OPERATOR, include_uninstalled: bool = True) -> DataFrame:
    """Visible devices and all their installation periods, as (tabla, id)."""
    vis = visible_devices(t, user, include_uninstalled).select("id_dispositivo")
    devices = t.dispositivo.join(vis, "id_dispositivo", "left_semi")
    inst = t.instalacion_dispositivo.join(vis, "id_dispositivo", "left_semi")
    return _tag(devices, "dispositivo", "id_dispositivo").unionByName(
        _tag(inst, "instalacion_dispositivo", "id_instalacion"))


def _visible_ids(t: Tables, user, include_uninstalled: bool = True) -> DataFrame:
    """Visible device ids, broadcast when the device table is small enough."""
    from surco.operators.sizing import broadcast_if_bounded
    return broadcast_if_bounded(visible_devices(t, user, include_uninstalled).select("id_dispositivo"),
                                t.dispositivo, 16)


def scope_readings(t: Tables, user=DEFAULT_OPERATOR, include_uninstalled: bool = True) -> DataFrame:
    """Every stored reading (past included) of the visible devices."""
    vis = _visible_ids(t, user, include_uninstalled)
    m = t.medicion
    return m.join(vis, "id_dispositivo", "left_semi").select(*m.columns)


def scope_alarm_events(t: Tables, user=DEFAULT_OPERATOR, include_uninstalled: bool = True) -> DataFrame:
    """Events of any rule bound to at least one visible device, whichever device fired."""
    vis = visible_devices(t, user, include_uninstalled).select("id_dispositivo")
    rules = rules_for_devices(t).join(vis, "id_dispositivo", "left_semi").select("id_regla").distinct()
    return evaluate_alarms(t).join(rules, "id_regla", "left_semi").select("id_medicion", "id_regla")


def split_writes_by_scope(rows: DataFrame, table: str, t: Tables, user=DEFAULT_OPERATOR,
                          role: str | None = None) -> DataFrame:
    """New rows flagged ``dentro``: inside the principal's scope or not.

    Rows of unfiltered tables (such as alarm events) always pass, as do all
    rows of an administrator or an unrestricted role.
    """
    fields = granted_fields(t, user)
    if table in ("campo", "lote", "pivote"):
        vis = fields.select("id_campo")
        key = "id_campo"
    elif table == "sector":
        vis = visible_plots(t, user).select("id_lote")
        key = "id_lote"
    elif table in ("dispositivo", "medicion"):
        vis = visible_devices(t, user).select("id_dispositivo")
        key = "id_dispositivo"
    elif table == "instalacion_dispositivo":
        place = t.with_table("instalacion_dispositivo", rows.withColumn("fecha_fin", F.lit(None).cast("timestamp")))
        ok = current_device_field(place).join(fields, "id_campo", "left_semi").select("id_instalacion")
        vis, key = ok, "id_instalacion"
    else:
        return rows.withColumn("dentro", F.lit(True))
    flag = vis.select(key).distinct().withColumn("dentro", F.lit(True))
    return rows.join(flag, key, "left").withColumn(
        "dentro", F.coalesce("dentro", F.lit(False)) | sees_everything(t, user, role))


def grant_field_access(t: Tables) -> DataFrame:
    """Distinct (id_usuario, id_campo) pairs of granted fields that exist."""
    pairs = (t.usuario.select("id_usuario", F.explode("campos").alias("id_campo"))
             .where(F.col("id_campo").isNotNull()).distinct())
    return pairs.join(t.campo.select("id_campo"), "id_campo", "left_semi").select("id_usuario", "id_campo")


# Columns each role may read in extracts (table -> excluded columns, or an explicit list).
OPERATOR_TABLES = ["campo", "lote", "sector", "pivote", "asignacion_pivote", "instalacion_dispositivo",
                   "medicion", "regla_alarma", "dispositivo"]
DEVICE_SECRETS = ["app_key", "at_pin", "ota_pin"]
INGEST_DEVICE_COLUMNS = ["id_dispositivo", "dev_eui", "estado_operativo", "estado_comunicacion"]


def role_columns(columns: dict[str, list[str]]) -> list[tuple[str, str, str]]:
    """(rol, tabla, columna) allowed, given each table's actual columns."""
    out: list[tuple[str, str, str]] = []
    for rol in ("operador", "configurador"):
        for tabla in OPERATOR_TABLES:
            skip = DEVICE_SECRETS if tabla == "dispositivo" else []
            out += [(rol, tabla, c) for c in columns[tabla] if c not in skip]
    for tabla, cols in columns.items():
        if tabla not in ("medicion", "uplink"):
            out += [("administrador", tabla, c) for c in cols]
    out += [("ingesta", "dispositivo", c) for c in INGEST_DEVICE_COLUMNS if c in columns["dispositivo"]]
    return out


def project_for_role(t: Tables) -> DataFrame:
    """Allow-list of readable columns per role over the tables' actual columns."""
    columns = {name: t.stored_columns(name) for name in SCHEMAS}
    return t.spark.createDataFrame(role_columns(columns), "rol string, tabla string, columna string")


def extract_for_role(df: DataFrame, table: str, role: str) -> DataFrame:
    """Select only the columns ``role`` may read; refuse a table it may not read."""
    allowed = [c for r, tb, c in role_columns({table: df.columns, **{n: [] for n in SCHEMAS if n != table}})
               if r == role and tb == table]
    if not allowed:
        raise PermissionError(f"role {role} may not read {table}")
    return df.select(*allowed)


def scoped_recent_readings(t: Tables, user=DEFAULT_OPERATOR, as_of="2025-11-30T00:00:00Z", days: int = 7) -> DataFrame:
    """Readings of the last ``days`` the principal may see, counted per visible device.

    The row filter is resolved once (visible devices, a small semi-join side)
    rather than tested per reading.
    """
    from datetime import timedelta
    from surco.functions.timeutil import since
    vis = _visible_ids(t, user)
    recent = t.medicion.where(since("fecha_hora", as_of, timedelta(days=days)))
    return (recent.join(vis, "id_dispositivo", "left_semi")
            .groupBy("id_dispositivo").agg(F.count(F.lit(1)).alias("lecturas")))
