"""Water use and balance over small made-up tables, against a minute-by-minute count."""

from __future__ import annotations

import random
from datetime import timedelta

import pytest

from surco.operators.periods import one_at_a_time
from surco.plans import water
from tests.frames import d, device, reading, tables, ts

START = ts("2025-11-01T20:00:00")


def minutes(n: int):
    return START + timedelta(minutes=n)


def made_up(rng: random.Random) -> dict:
    """Meters, pivots and plots whose periods overlap at random; all times are whole minutes."""
    period = lambda: (lambda a, b: (minutes(a), None if rng.random() < 0.3 else minutes(b)))(*sorted(rng.sample(range(900), 2)))
    installs = [(i, rng.randrange(1, 4), None, None, rng.randrange(1, 3), *period()) for i in range(1, 9)]
    assigned = [(i, rng.randrange(1, 3), rng.randrange(1, 3), *period()) for i in range(1, 7)]
    readings = [reading(i, rng.randrange(1, 4), minutes(rng.randrange(900)).isoformat()[:19], f'{{"caudal": {rng.randrange(5) * 60}}}')
                for i in range(1, 60)]
    return {"instalacion_dispositivo": installs, "asignacion_pivote": assigned, "medicion": readings}


def per_minute(rows: dict):
    """(assignment, plot, device, pivot, minute, litres) for every metered minute of every assignment."""
    inside = lambda m, a, b: a <= m and (b is None or m < b)
    for dev in (1, 2, 3):
        own = sorted((r[3], r[0], float(r[4][11:-1])) for r in rows["medicion"] if r[1] == dev)
        for (a, _, rate), (b, _, _) in zip(own, own[1:]):
            for k in range(int((b - a).total_seconds() // 60) if b - a <= timedelta(hours=2) else 0):
                m = a + timedelta(minutes=k)
                for pivot in {i[4] for i in rows["instalacion_dispositivo"] if i[1] == dev and inside(m, i[5], i[6])}:
                    for g in rows["asignacion_pivote"]:
                        if g[1] == pivot and inside(m, g[3], g[4]):
                            yield g[0], g[2], dev, pivot, m, rate / 60


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_water_of_assignments_and_days_equals_a_count_by_minutes(spark, seed):
    rows = made_up(random.Random(seed))
    t, counted = tables(spark, **rows), list(per_minute(rows))
    for r in water.irrigation_water_use(t).collect():
        own = [c for c in counted if c[0] == r.id_asignacion]
        assert (r.litros, r.horas) == pytest.approx((sum(c[5] for c in own), len(own) / 60))
        assert r.medidores == len({c[2] for c in own})
    daily = {}
    for plot, dev, pivot, m, litres in {c[1:] for c in counted}:  # a pivot's overlapping assignments count once
        daily[plot, m.date()] = daily.get((plot, m.date()), 0) + litres
    found = {(r.id_lote, r.dia): r.litros for r in water.daily_irrigation(t).collect()}
    assert found == pytest.approx(daily) and len({day for _, day in found}) == 2


def test_balance_adds_rain_and_irrigation_and_runs_on(spark):
    weather = lambda rain: f'{{"temperatura": 20, "humedad_relativa": 40, "radiacion_solar": 200, "precipitaciones": {rain}}}'
    t = tables(
        spark, campo=[(1, "C", "x", d(9))], lote=[(10, 1, "A", d(2)), (11, 1, "B", d(0))], dispositivo=[device(1, 2), device(2, 2), device(3, 3)],
        instalacion_dispositivo=[(1, 1, 1, None, None, START, None), (2, 2, 1, None, None, START, None), (3, 3, None, None, 5, START, None)],
        asignacion_pivote=[(1, 5, 10, START, None)],
        medicion=[reading(1, 1, "2025-11-02T10:00:00", weather(3)), reading(2, 1, "2025-11-02T11:00:00", weather(5)),
                  reading(3, 2, "2025-11-02T11:00:00", weather(2)), reading(4, 1, "2025-11-03T11:00:00", weather(0)),
                  reading(5, 3, "2025-11-02T10:00:00", '{"caudal": 40000}'), reading(6, 3, "2025-11-02T11:00:00", '{"caudal": 1}')])
    et0 = 0.31 * (1 + 10 / 70) * (0.0864 * 200 + 2.09) * 20 / 35
    rows = sorted(water.plot_water_balance(t).collect(), key=lambda r: r.dia)
    assert [r.id_lote for r in rows] == [10, 10]
    assert (rows[0].lluvia, rows[0].riego, rows[0].et0) == pytest.approx((5.0, 2.0, et0))  # rain: mean of 8 and 2
    assert rows[1].riego == 0 and rows[1].acumulado == pytest.approx(7 - 2 * et0)


def test_a_second_repair_changes_nothing(spark):
    history = tables(spark, **made_up(random.Random(4))).instalacion_dispositivo
    once = one_at_a_time(history, "id_instalacion", "id_dispositivo")
    assert once.where("corregida").count() > 0 and once.where("fecha_fin is null").groupBy("id_dispositivo").count().where("count > 1").count() == 0
    again = one_at_a_time(once.drop("corregida"), "id_instalacion", "id_dispositivo")
    assert again.where("corregida").count() == 0
