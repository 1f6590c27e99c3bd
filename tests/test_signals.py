"""Unusual days and the catalogue of sent variables, over small made-up readings."""

from __future__ import annotations

from datetime import date, timedelta
from statistics import mean, stdev

import pytest

from surco.plans import signals
from surco.sources.store import TableStore
from tests.frames import d, device, reading, tables, ts


def test_days_are_judged_by_the_calendar_days_before(spark):
    start, values = date(2025, 10, 1), {}
    for k in range(30):
        if k not in (3, 4, 20, 21):  # days without readings
            values[k] = 20 + k % 3 + (15 if k in (6, 12, 25) else 0)
    rows = [reading(100 * k + i, 1, f"{start + timedelta(days=k)}T0{i}:00:00", f'{{"caudal": {v + i - 1}, "Caudal": 5, "bateria": "x"}}')
            for k, v in values.items() for i in range(3)]
    expected = {}
    for k, v in values.items():
        before = [values[j] for j in range(k - 14, k) if j in values]
        if len(before) >= 7:
            z = (v - mean(before)) / max(stdev(before), 0.05)
            if abs(z) > 3:
                expected["caudal", start + timedelta(days=k)] = (v, mean(before), max(stdev(before), 0.05), z)
    found = {(r.clave, r.dia): tuple(r)[3:] for r in signals.reading_anomalies(tables(spark, medicion=rows)).collect()}
    assert found.keys() == expected.keys() and len(found) == 1  # the 7th day has 4 means before it; constant values never stand out
    assert all(found[k] == pytest.approx(expected[k]) for k in expected)


def test_catalogue_counts_keys_and_merges_repeated_loads(spark):
    devices = [device(1, 1), device(2, 1), device(3, 3)]
    rows = [reading(1, 1, "2025-11-01T00:00:00", '{"humedad_suelo": "12.5", "humedad_suelo": 30, "Bateria": null}'),
            reading(2, 2, "2025-11-02T00:00:00", '{"humedad_suelo": "err"}'), reading(3, 2, "2025-11-02T00:00:00", '{"humedad_suelo": 1}', counter=2),
            reading(4, 9, "2025-11-01T00:00:00", '{"caudal": 3}'), reading(5, 3, "2025-11-01T00:00:00", "no object")]
    store = TableStore.fresh(spark, "catalogue")
    first = signals.load_variable_catalog(tables(spark, dispositivo=devices, medicion=rows), store).collect()
    day = lambda k: ts(f"2025-11-0{k}T00:00:00")
    utc = lambda rows: {tuple(v.astimezone(day(1).tzinfo) if hasattr(v, "astimezone") else v for v in r) for r in rows}
    bateria = (1, "Bateria", None, 1, 1, 0, None, None, day(1), day(1))
    assert utc(first) == {(1, "humedad_suelo", "%", 2, 2, 1, d("30.000000"), d("30.000000"), day(1), day(2)), bateria}
    later = [reading(7, 1, "2025-11-03T00:00:00", '{"humedad_suelo": 7}'), reading(8, 3, "2025-11-03T00:00:00", '{"caudal": 7}')]
    merged = signals.load_variable_catalog(tables(spark, dispositivo=devices, medicion=later), store).collect()
    assert utc(merged) == {(1, "humedad_suelo", "%", 1, 1, 1, d(7), d(7), day(3), day(3)), bateria,
                           (3, "caudal", "L/h", 1, 1, 1, d(7), d(7), day(3), day(3))}
