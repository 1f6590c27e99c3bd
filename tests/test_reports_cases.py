"""Report boundaries: rounding, null order, trailing bounds, latest-reading rules."""

from __future__ import annotations

import pytest

from decimal import Decimal

from surco.operators import alarms
from surco.plans import reports
from tests.frames import device, reading, tables, ts


def _world(spark, medicion):
    return tables(
        spark,
        lote=[(10, 1, "Norte", None), (11, 1, "Sur", None), (12, 1, "Este", None)],
        sector=[(100, 10, "A"), (110, 11, "A"), (120, 12, "A")],
        dispositivo=[device(1), device(2), device(3, tipo=4)],
        instalacion_dispositivo=[
            (1, 1, None, 100, None, ts("2025-01-01 00:00:00"), None),
            (2, 2, None, 110, None, ts("2025-01-01 00:00:00"), None),
            (3, 3, None, 120, None, ts("2025-01-01 00:00:00"), None),
        ],
        medicion=medicion,
        regla_alarma=[(1, "bateria", "Batería baja", Decimal(20), None, True, None),
                      (2, "humedad_suelo", "Humedad", Decimal(15), Decimal(50), True, 1),
                      (3, "humedad_suelo", "Off", Decimal(99), None, False, 1)],
    )


def test_plot_moisture_rounds_half_up_and_orders_nulls_last(spark):
    t = _world(spark, [
        reading(1, 1, "2025-11-23 00:00:00", '{"humedad_suelo": 12.34}'),  # exactly at the bound: kept
        reading(2, 1, "2025-11-25 00:00:00", '{"humedad_suelo": 12.35}'),  # mean 12.345 -> 12.35
        reading(3, 1, "2025-11-22 23:59:59", '{"humedad_suelo": 90.0}'),   # before the window
        reading(4, 2, "2025-12-25 00:00:00", '{"humedad_suelo": 10.0}'),   # after as_of: no upper bound
        reading(5, 3, "2025-11-26 00:00:00", '{"humedad_n1": 20.0}'),      # plot with readings, no value
    ])
    rows = [tuple(r) for r in reports.plot_moisture(t).collect()]
    assert rows == [(11, "Sur", Decimal("10.00")), (10, "Norte", Decimal("12.35")), (12, "Este", None)]


def test_low_battery_uses_only_the_latest_reading(spark):
    t = _world(spark, [
        reading(1, 1, "2025-11-01 00:00:00", '{"bateria": 5}'),
        reading(2, 1, "2025-11-02 00:00:00", '{"humedad_suelo": 30}'),           # latest lacks bateria
        reading(3, 2, "2025-11-02 00:00:00", '{"bateria": 15}', counter=1),
        reading(4, 2, "2025-11-02 00:00:00", '{"bateria": 25}', counter=2),      # same instant, higher id wins
        reading(5, 3, "2025-11-02 00:00:00", '{"bateria": 19.9}'),
        reading(6, 3, "2025-11-02 00:00:00", '{"bateria": 50}'),                 # copy: lowest id kept
        reading(7, 9, "2025-11-02 00:00:00", '{"bateria": 1}'),                  # unknown device
    ])
    t6 = t.with_table("medicion", t.medicion.where("id_medicion != 6"))
    assert [tuple(r) for r in reports.low_battery_devices(t6).collect()] == [(3, "Sonda multinivel", Decimal("19.900000"))]


def test_alarm_evaluation(spark):
    t = _world(spark, [
        reading(1, 1, "2025-11-01 00:00:00", '{"bateria": 19.9, "humedad_suelo": 15}'),  # bound itself: no alarm
        reading(2, 1, "2025-11-01 01:00:00", '{"bateria": 20, "humedad_suelo": 50.1}'),
        reading(3, 3, "2025-11-01 01:00:00", '{"bateria": "10", "humedad_suelo": 1}'),   # rule 2 not bound to type 4
        reading(4, 9, "2025-11-01 01:00:00", '{"bateria": 1}'),                          # unknown device
    ])
    got = sorted((r.id_medicion, r.id_regla, r.valor_detectado) for r in alarms.evaluate_alarms(t).collect())
    assert got == [(1, 1, Decimal("19.900000")), (2, 2, Decimal("50.100000")), (3, 1, Decimal("10.000000"))]
    bind = sorted((r.id_regla, r.id_dispositivo) for r in alarms.rules_for_devices(t).collect())
    assert bind == [(1, 1), (1, 2), (1, 3), (2, 1), (2, 2), (3, 1), (3, 2)]


def test_historical_location_credits_the_sector_of_the_time(spark):
    from surco.plans import reports
    from tests.frames import device, reading, tables, ts
    t = tables(
        spark,
        campo=[(1, "A", "x", None)],
        lote=[(10, 1, "LA", None), (20, 1, "LB", None)],
        sector=[(100, 10, "SA"), (200, 20, "SB")],
        dispositivo=[device(1)],
        instalacion_dispositivo=[
            (1, 1, None, 100, None, ts("2025-11-01 00:00:00"), ts("2025-11-28 00:00:00")),
            (2, 1, None, 200, None, ts("2025-11-28 00:00:00"), None),      # moved within the week
        ],
        medicion=[
            reading(1, 1, "2025-11-27 12:00:00", '{"humedad_suelo": 20, "temperatura_suelo": 10}'),
            reading(2, 1, "2025-11-29 12:00:00", '{"humedad_suelo": 40, "temperatura_suelo": 12}'),
            reading(3, 1, "2025-11-29 23:00:00", '{"humedad_suelo": 30, "temperatura_suelo": 14}'),
        ],
    )
    now = [(r.id_lote, float(r.humedad_promedio)) for r in reports.plot_moisture(t).collect()]
    then = [(r.id_lote, float(r.humedad_promedio)) for r in reports.plot_moisture(t, location="historical").collect()]
    assert now == [(20, 30.0)]
    assert then == [(10, 20.0), (20, 35.0)]
    day = [(r.id_sector, float(r.humedad_promedio), float(r.temp_promedio))
           for r in reports.sector_conditions(t, location="historical").collect()]
    assert day == [(200, 35.0, 13.0)]
    with pytest.raises(ValueError):
        reports.plot_moisture(t, location="everywhere")
