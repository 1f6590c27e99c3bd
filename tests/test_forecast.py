"""Moisture forecasts: better than the recent mean, and blind to later readings."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from surco.plans.forecast import forecast_plot_moisture, plot_moisture_days
from surco.sources.tables import Tables
from tests.frames import d, device, reading, tables, ts


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_error_is_no_higher_than_that_of_the_recent_mean(spark, data_root, scale):
    t = Tables(spark, str(data_root / scale))
    daily = plot_moisture_days(t, "2025-12-01")
    actual = daily.select("id_lote", "dia", (F.col("suma") / F.col("n")).alias("real"))
    recent = (daily.select("id_lote", F.explode(F.sequence(F.date_add("dia", 1), F.date_add("dia", 7))).alias("dia"), "suma", "n")
              .groupBy("id_lote", "dia").agg((F.sum("suma") / F.sum("n")).alias("reciente")))
    rows = forecast_plot_moisture(t).join(actual, ["id_lote", "dia"]).join(recent, ["id_lote", "dia"])
    own, plain, n = rows.agg(F.avg((F.col("humedad_prevista") - F.col("real")) ** 2), F.avg((F.col("reciente") - F.col("real")) ** 2), F.count("*")).first()
    assert n > 10 and own <= plain


def test_later_readings_have_no_effect(spark):
    place = {"campo": [(1, "C", "x", d(9))], "lote": [(1, 1, "A", d(2)), (2, 1, "B", d(2))], "sector": [(1, 1, "S"), (2, 2, "S")],
             "dispositivo": [device(1), device(2)], "regla_alarma": [(1, "humedad_suelo", "x", d(25), None, True, None), (2, "humedad_suelo", "x", d(90), None, False, None)],
             "instalacion_dispositivo": [(i, i, None, i, None, ts("2025-10-01T00:00:00"), None) for i in (1, 2)]}
    rows = [reading(100 * i + k, i, f"2025-11-{k:02}T10:00:00", f'{{"humedad_suelo": {20 + 9 * i + k % 4 * 3}}}')
            for i in (1, 2) for k in range(1, 29) if i == 1 or k < 18]
    found = {}
    for last in (23, 28):
        t = tables(spark, medicion=[r for r in rows if r[3] < ts(f"2025-11-{last}T00:00:00")], **place)
        found[last] = {(r.id_lote, r.dia.day): (r.humedad_prevista, r.necesita_riego) for r in forecast_plot_moisture(t, "2025-11-22", "2025-11-26").collect()}
    assert {k for k in found[28]} == {(1, k) for k in range(22, 27)} | {(2, k) for k in range(22, 25)}
    assert all(found[23][k] == pytest.approx(found[28][k]) for k in found[28] if k[1] <= 23)
    assert not any(dry for _, dry in found[28].values())
