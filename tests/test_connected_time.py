"""Daily connected time: sessions split at UTC midnight."""

from __future__ import annotations

from surco.operators.monitoring import daily_connected_time
from tests.frames import device, reading, tables


def test_sessions_split_at_midnight(spark):
    t = tables(
        spark,
        dispositivo=[device(1), device(2)],
        medicion=[
            reading(1, 1, "2025-10-01 22:00:00", "{}"), reading(2, 1, "2025-10-01 23:30:00", "{}"),
            reading(3, 1, "2025-10-02 01:00:00", "{}"),                       # same session across midnight
            reading(4, 1, "2025-10-02 06:00:00", "{}"),                       # after a 5 h gap: a lone reading
            reading(5, 1, "2025-10-02 06:00:00", "{}"),                       # a copy of the same time
            reading(6, 2, "2025-10-03 00:00:00", "{}"),
            reading(7, 2, "2025-10-03 02:00:00", "{}"),                       # exactly 2 h: same session
            reading(8, 9, "2025-10-03 02:00:00", "{}"),                       # unknown device
        ],
    )
    got = {(r.id_dispositivo, str(r.dia)): (r.sesiones, r.segundos_conectado)
           for r in daily_connected_time(t).collect()}
    assert got == {
        (1, "2025-10-01"): (1, 2 * 3600.0),
        (1, "2025-10-02"): (2, 3600.0),
        (2, "2025-10-03"): (1, 7200.0),
    }
