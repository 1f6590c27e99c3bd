"""Device moves between consecutive installation periods."""

from __future__ import annotations

from surco.operators.temporal import device_moves
from tests.frames import device, tables, ts


def _world(spark):
    periods = [
        (1, 1, None, 100, None, ts("2025-01-01 00:00:00"), ts("2025-02-15 00:00:00")),
        (2, 1, None, 100, None, ts("2025-02-20 00:00:00"), None),                      # left open
        (3, 1, None, 200, None, ts("2025-06-01 00:00:00"), ts("2025-06-02 00:00:00")),  # field 1 -> 2
        (4, 1, None, None, 7, ts("2025-06-02 00:00:00"), None),                         # pivot of field 2
        (4, 1, None, None, 7, ts("2025-06-02 00:00:00"), None),                         # exact repeat
        (5, 1, 1, None, None, ts("2025-06-02 00:00:00"), None),                          # same start: id breaks the tie
        (6, 2, None, 100, None, ts("2025-03-01 00:00:00"), None),                        # one period: no move
        (7, 3, None, 300, None, None, None),                                            # no start: left out
        (8, 3, None, 300, None, ts("2025-03-01 00:00:00"), None),
        (9, 3, None, 999, None, ts("2025-03-02 00:00:00"), None),                        # unknown sector
    ]
    return tables(
        spark,
        campo=[(1, "A", "x", None), (2, "B", "y", None)],
        lote=[(10, 1, "LA", None), (20, 2, "LB", None)],
        sector=[(100, 10, "SA"), (200, 20, "SB"), (300, 20, "SC")],
        pivote=[(7, 2, "PB", "F", "M")],
        dispositivo=[device(1), device(2), device(3)],
        instalacion_dispositivo=periods,
    )


def test_moves_in_order_across_chunks(spark):
    rows = sorted(tuple(r) for r in device_moves(_world(spark))
                  .select("id_dispositivo", "id_instalacion_anterior", "id_instalacion", "id_campo_anterior",
                          "id_campo", "cambia_de_campo", "anterior_abierto").collect())
    assert rows == [
        (1, 1, 2, 1, 1, False, False),
        (1, 2, 3, 1, 2, True, True),
        (1, 3, 4, 2, 2, False, False),
        (1, 4, 5, 2, 1, True, True),
        (3, 8, 9, 2, None, True, True),
    ]


def test_move_time_and_places(spark):
    row = (device_moves(_world(spark)).where("id_instalacion = 4")
           .selectExpr("date_format(fecha_movimiento, 'yyyy-MM-dd HH:mm:ss') AS t", "tipo_lugar_anterior",
                       "id_lugar_anterior", "tipo_lugar", "id_lugar").collect())
    assert [tuple(r) for r in row] == [("2025-06-02 00:00:00", "sector", 200, "pivote", 7)]
