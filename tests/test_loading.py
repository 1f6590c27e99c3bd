"""Loading under constraints: a refused row takes its children along."""

from __future__ import annotations

from surco.operators.loading import LOAD_ORDER, load_checked_tables
from surco.sources.store import TableStore
from tests.frames import d, device, reading, tables, ts

START, END = ts("2025-10-01T00:00:00"), ts("2025-10-02T00:00:00")


def test_children_of_refused_rows_are_refused(spark):
    copy = reading(1, 1, "2025-11-01T00:00:00", "{}")
    t = tables(
        spark, campo=[(1, "C", "x", d(9))], lote=[(1, 1, "A", d(2)), (2, 8, "B", d(2)), (3, None, "no field", d(2))],
        sector=[(1, 1, "S"), (2, 2, "S")], pivote=[(1, 1, "P", "f", "m")],
        dispositivo=[device(1), device(2, op="ON"), device(3)],
        instalacion_dispositivo=[(1, 1, None, 1, None, START, None), (2, 3, None, 2, None, START, None), (3, 3, 1, None, 1, START, None),
                                 (4, 1, 1, None, None, START, None), (5, 1, 1, None, None, START, END), (6, 2, 1, None, None, START, None)],
        asignacion_pivote=[(9, 1, 1, START, None), (8, 1, 2, START, None), (7, 1, 1, START, None)],
        medicion=[copy, copy, copy, reading(2, 2, "2025-11-01T00:00:00", "{}"), reading(3, None, "2025-11-01T00:00:00", "{}")],
        regla_alarma=[(1, "k", "x", None, None, True, None)],
        usuario=[(i, "n", "a", mail, "p", role, None) for i, mail, role in
                 [(3, "a@x", "Operador"), (2, "a@x", "Operador"), (1, "a@x", "operador"), (4, None, "Operador"), (5, None, "Operador"), (6, "A@x", None)]])
    store = TableStore.fresh(spark, "loading")
    refused = sorted(tuple(r) for r in load_checked_tables(t, store).collect())
    assert refused == sorted([
        ("lote", 2, "foreign_key"), ("sector", 2, "foreign_key"), ("dispositivo", 2, "check"), ("medicion", 1, "unique"), ("medicion", 1, "unique"),
        ("instalacion_dispositivo", 2, "foreign_key"), ("instalacion_dispositivo", 3, "check"), ("instalacion_dispositivo", 4, "unique"),
        ("instalacion_dispositivo", 6, "foreign_key"), ("asignacion_pivote", 8, "foreign_key"), ("asignacion_pivote", 9, "unique"),
        ("medicion", 2, "foreign_key"), ("regla_alarma", 1, "check"), ("usuario", 1, "check"), ("usuario", 3, "unique")])
    for name in LOAD_ORDER:
        rows = store.read(name, t.table(name).schema)
        assert rows.columns == t.table(name).columns and rows.exceptAll(t.table(name)).count() == 0
        assert rows.count() + sum(r[0] == name for r in refused) == t.table(name).count()
        assert store.read(f"cuarentena_{name}").count() == sum(r[0] == name for r in refused)
