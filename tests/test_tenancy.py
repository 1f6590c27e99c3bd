"""Two tenants: each operator sees its own field, plus the uninstalled stock."""

from __future__ import annotations

from surco.operators import tenancy
from tests.frames import device, reading, tables, ts


def _world(spark):
    return tables(
        spark,
        campo=[(1, "A", "x", None), (2, "B", "y", None)],
        lote=[(10, 1, "LA", None), (20, 2, "LB", None)],
        sector=[(100, 10, "SA"), (200, 20, "SB")],
        pivote=[(7, 2, "PB", "F", "M")],
        dispositivo=[device(1), device(2), device(3, tipo=3), device(4)],
        instalacion_dispositivo=[
            (1, 1, None, 100, None, ts("2025-10-01 00:00:00"), None),
            (2, 2, None, 100, None, ts("2025-10-01 00:00:00"), ts("2025-10-05 00:00:00")),
            (3, 2, None, 200, None, ts("2025-10-05 00:00:00"), None),     # moved to tenant B
            (4, 3, None, None, 7, ts("2025-10-01 00:00:00"), None),
        ],
        medicion=[reading(1, 1, "2025-10-02 00:00:00", "{}"), reading(2, 2, "2025-10-02 00:00:00", "{}"),
                  reading(3, 3, "2025-10-02 00:00:00", "{}"), reading(4, 4, "2025-10-02 00:00:00", "{}")],
        usuario=[(1, "a", "a", "a@x", "$2b$x", "Operador", [1, 1]), (2, "b", "b", "b@x", "$2b$x", "Operador", [2]),
                 (3, "c", "c", "c@x", "$2b$x", "Administrador", []), (4, "d", "d", "d@x", "$2b$x", "Operador", None)],
    )


def _ids(df, col="id_dispositivo"):
    return sorted(r[col] for r in df.collect())


def test_visibility_per_user(spark):
    t = _world(spark)
    assert _ids(tenancy.visible_fields(t), "id_campo") == [1]                  # default: smallest operator
    assert _ids(tenancy.visible_devices(t)) == [1, 4]
    assert _ids(tenancy.visible_devices(t, 2)) == [2, 3, 4]                    # history moves with the device
    assert _ids(tenancy.visible_devices(t, None)) == [4]                        # no user: only the stock
    assert _ids(tenancy.visible_devices(t, 4)) == [4]
    assert _ids(tenancy.scope_readings(t, 2)) == [2, 3, 4]


def test_scope_hierarchy_and_admin(spark):
    t = _world(spark)
    got = sorted((r.tabla, r.id) for r in tenancy.scope_hierarchy(t, 2).collect())
    assert got == [("campo", 2), ("lote", 20), ("pivote", 7), ("sector", 200)]
    assert len(tenancy.scope_hierarchy(t, 3).collect()) == 7
    assert len(tenancy.scope_hierarchy(t, None, role="ingesta").collect()) == 7


def test_grants_and_role_columns(spark):
    t = _world(spark)
    assert sorted(tuple(r) for r in tenancy.grant_field_access(t).collect()) == [(1, 1), (2, 2)]
    cols = {(r.rol, r.tabla, r.columna) for r in tenancy.project_for_role(t).collect()}
    assert ("operador", "dispositivo", "app_key") not in cols
    assert ("administrador", "dispositivo", "app_key") in cols
    assert not any(r == "analitico" for r, _, _ in cols)
    assert not any(tb == "medicion" for r, tb, _ in cols if r == "administrador")


def test_uninstalled_devices_can_be_left_out(spark):
    t = _world(spark)
    assert _ids(tenancy.visible_devices(t, None, include_uninstalled=False)) == []
    assert _ids(tenancy.visible_devices(t, 2, include_uninstalled=False)) == [2, 3]
    assert _ids(tenancy.scope_readings(t, 2, include_uninstalled=False)) == [2, 3]
    assert _ids(tenancy.scope_readings(t, 2)) == [2, 3, 4]
    kept = tenancy.scope_devices(t, 1, include_uninstalled=False).collect()
    assert sorted((r.tabla, r.id) for r in kept) == [("dispositivo", 1), ("instalacion_dispositivo", 1)]
