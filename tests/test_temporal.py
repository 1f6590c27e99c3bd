"""Half-open validity periods, gaps, overlaps and place resolution."""

from __future__ import annotations

from surco.operators.temporal import current_device_field, located_readings
from tests.frames import device, reading, tables, ts


def _world(spark):
    return tables(
        spark,
        campo=[(1, "C1", "x", None), (2, "C2", "y", None)],
        lote=[(10, 1, "L", None), (20, 2, "L", None)],
        sector=[(100, 10, "A"), (200, 20, "A")],
        pivote=[(7, 2, "P", "F", "M")],
        dispositivo=[device(1), device(2), device(3), device(4, tipo=3)],
        instalacion_dispositivo=[
            (1, 1, None, 100, None, ts("2025-10-01 00:00:00"), ts("2025-10-10 00:00:00")),
            (2, 1, None, 200, None, ts("2025-10-10 00:00:00"), None),      # move at an instant
            (3, 2, 1, None, None, ts("2025-10-01 00:00:00"), ts("2025-10-05 00:00:00")),  # then a gap
            (4, 3, None, 100, None, ts("2025-10-01 00:00:00"), None),      # two open, overlapping
            (5, 3, 2, None, None, ts("2025-10-02 00:00:00"), None),
            (6, 4, None, None, 7, ts("2025-10-01 00:00:00"), None),        # on a pivot
            (7, 2, None, 999, None, ts("2025-10-20 00:00:00"), None),      # unknown sector
        ],
        medicion=[
            reading(1, 1, "2025-10-10 00:00:00", "{}"),   # exactly at the move: only the new period
            reading(2, 1, "2025-10-09 23:59:59", "{}"),
            reading(3, 2, "2025-10-07 00:00:00", "{}"),   # in the gap
            reading(4, 3, "2025-10-03 00:00:00", "{}"),   # in both overlapping periods
            reading(5, 4, "2025-10-03 00:00:00", "{}"),
            reading(6, 99, "2025-10-03 00:00:00", "{}"),  # unknown device: not in the view
        ],
    )


def test_located_readings(spark):
    rows = located_readings(_world(spark)).select("id_medicion", "id_campo", "id_lote", "id_sector").collect()
    got = sorted((r[0], r[1], r[2], r[3]) for r in rows)
    assert got == sorted([
        (1, 2, 20, 200), (2, 1, 10, 100), (3, None, None, None),
        (4, 1, 10, 100), (4, 2, None, None), (5, None, None, None),
    ])


def test_current_device_field(spark):
    rows = current_device_field(_world(spark)).collect()
    got = sorted((r.id_instalacion, r.tipo_lugar, r.id_lugar, r.id_campo) for r in rows)
    assert got == [(2, "sector", 200, 2), (4, "sector", 100, 1), (5, "campo", 2, 2), (6, "pivote", 7, 2),
                   (7, "sector", 999, None)]


def test_pivot_mounted_devices_resolve_only_on_request(spark):
    from surco.operators.temporal import located_readings
    from tests.frames import device, reading, tables, ts
    t = tables(
        spark,
        campo=[(1, "A", "x", None), (2, "B", "y", None)],
        lote=[(10, 1, "LA", None)],
        sector=[(100, 10, "SA")],
        pivote=[(7, 2, "PB", "F", "M")],
        dispositivo=[device(1), device(2)],
        instalacion_dispositivo=[
            (1, 1, None, None, 7, ts("2025-10-01 00:00:00"), None),      # on a pivot of field 2
            (2, 2, None, 100, None, ts("2025-10-01 00:00:00"), None),
        ],
        medicion=[reading(1, 1, "2025-10-02 00:00:00", "{}"), reading(2, 2, "2025-10-02 00:00:00", "{}")],
    )
    cols = ["id_medicion", "id_campo", "campo", "id_lote", "id_sector"]
    plain = sorted(tuple(r) for r in located_readings(t).select(*cols).collect())
    resolved = sorted(tuple(r) for r in located_readings(t, resolve_pivots=True).select(*cols).collect())
    assert plain == [(1, None, None, None, None), (2, 1, "A", 10, 100)]
    assert resolved == [(1, 2, "B", None, None), (2, 1, "A", 10, 100)]
