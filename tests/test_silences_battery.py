"""Missed alarms while a rule was off, and battery trends, over small made-up tables."""

from __future__ import annotations

import pytest

from surco.operators import alarms, monitoring
from tests.frames import d, device, reading, tables, ts


def test_silences_and_their_missed_alarms(spark):
    def log(i, when, rule, on, tabla="regla_alarma"):
        return (i, ts(f"2025-11-{when}:00:00"), "rol", 7, None, tabla, "UPDATE", f'{{"id_regla": {rule}}}', None, f'{{"habilitada": {on}}}', None)

    rows = [log(1, "02T00", 1, "false"), log(2, "03T00", 1, "false"), log(3, "03T12", 1, '"true"'), log(4, "04T00", 1, "true"), log(5, "05T00", 1, "false"),
            log(6, "01T00", 9, "false"), log(7, "01T00", 2, "true"), log(8, "01T00", 2, "false", "otra")]
    readings = [reading(i, dev, f"2025-11-{when}:00:00", f'{{"caudal": {v}}}') for i, (dev, when, v) in enumerate(
        [(1, "01T23", 1), (1, "02T00", 1), (2, "03T05", 1), (2, "03T06", 1), (2, "03T07", 50), (1, "04T00", 1), (2, "09T00", 1), (7, "09T00", 1)], 1)]
    t = tables(spark, registro_cambios=rows, medicion=readings, dispositivo=[device(1, 3), device(2, 3)],
               regla_alarma=[(1, "caudal", "x", d(10), None, False, None), (2, "caudal", "x", d(10), None, True, None)])
    found = {(r.id_registro, r.id_regla, r.desde.day, r.hasta and r.hasta.day, r.eventos, r.dispositivos) for r in alarms.silenced_alarms(t).collect()}
    assert found == {(1, 1, 2, 4, 3, 2), (5, 1, 5, None, 1, 1), (6, 9, 1, None, 0, 0)}


def test_battery_falls_along_a_straight_line(spark):
    rows = [reading(100 * dev + k, dev, f"2025-11-{k:02}T0{h}:00:00", f'{{"bateria": {level(k) + h - 1}}}', counter=10 * k + h)
            for dev, level in ((1, lambda k: 90 - 2 * k), (2, lambda k: 50), (3, lambda k: 40 - k), (9, lambda k: 50)) for k in range(10, 30) for h in (0, 2)]
    rows += [reading(5000 + k, 4, f"2025-11-{k}T00:00:00", '{"bateria": 30}') for k in range(20, 26)]
    found = {r.id_dispositivo: tuple(r)[1:] for r in monitoring.battery_forecast(tables(spark, medicion=rows, dispositivo=[device(i) for i in (1, 2, 3, 4)])).collect()}
    assert found.keys() == {1, 2, 3}  # the fourth has six days only
    assert found[1] == pytest.approx((20, 31.0, -2.0, 5.5))  # at noon of the 29th it stood at 32
    assert found[2][:3] == pytest.approx((20, 50.0, 0.0)) and found[2][3] is None
    assert found[3] == pytest.approx((20, 10.5, -1.0, 0.0))
