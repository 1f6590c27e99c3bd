"""Change capture: a rotated secret is logged as changed and never stored in clear."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from surco.operators import audit
from tests.frames import device, tables, ts


def test_capture_changes_masks_and_diffs(spark):
    # The keys below are made up for the test.
    before = tables(spark, dispositivo=[device(1, key="A" * 32), device(2, key="B" * 32), device(3)]).dispositivo
    after = (before.where("id_dispositivo != 3")
             .withColumn("app_key", F.when(F.col("id_dispositivo") == 1, F.lit("C" * 32)).otherwise(F.col("app_key")))
             .unionByName(tables(spark, dispositivo=[device(4, op="off")]).dispositivo))
    log = audit.capture_changes(before, after, ["id_dispositivo"], "dispositivo", "rol_configurador",
                                "2025-11-30T00:00:00Z", first_id=100).collect()
    by_op = sorted((r.operacion, r.clave_registro, r.columnas_modificadas, r.id_registro) for r in log)
    assert [x[:3] for x in by_op] == [("DELETE", '{"id_dispositivo":3}', None), ("INSERT", '{"id_dispositivo":4}', None),
                                      ("UPDATE", '{"id_dispositivo":1}', ["app_key"])]
    assert sorted(x[3] for x in by_op) == [100, 101, 102]
    text = " ".join(str(r.datos_anteriores) + str(r.datos_nuevos) for r in log)
    assert "A" * 32 not in text and "C" * 32 not in text
    upd = [r for r in log if r.operacion == "UPDATE"][0]
    assert json.loads(upd.datos_nuevos)["app_key"] == "***"
    assert json.loads(upd.datos_nuevos)["id_dispositivo"] == 1


def test_recompute_changed_columns(spark):
    t = tables(spark, registro_cambios=[
        (1, ts("2025-11-01 00:00:00"), "r", 1, None, "regla_alarma", "UPDATE", '{"id_regla": 7}',
         '{"id_regla": 7, "umbral": 19, "x": null}', '{"id_regla": 7, "umbral": 19.0, "y": null}', None),
        (2, ts("2025-11-01 00:00:00"), "r", 1, None, "regla_alarma", "UPDATE", '{"id_regla": 7}',
         '{"id_regla": 7, "habilitada": true}', '{"id_regla": 7, "habilitada": false, "k": "***"}', ["habilitada"]),
        (3, ts("2025-11-01 00:00:00"), "r", 1, None, "regla_alarma", "UPDATE", '{"id_regla": 7}',
         '{"a": "1"}', '{"a": 1}', ["a"]),
    ])
    got = {r.id_registro: (r.calculadas, r.coincide) for r in audit.recompute_changed_columns(t).collect()}
    assert got == {1: (None, True), 2: (["habilitada", "k"], False), 3: (["a"], True)}


def test_secret_leaks(spark):
    # Made-up secrets and log images.
    t = tables(spark,
               dispositivo=[device(1, key="0123456789ABCDEF0123456789ABCDEF")],
               usuario=[(1, "a", "b", "a@x", "$2b$12$zzzzzzzzzzzzzzzzzzzz", "Operador", [1])],
               registro_cambios=[
                   (1, ts("2025-11-01 00:00:00"), "r", 1, None, "dispositivo", "UPDATE", "{}",
                    '{"app_key": "***"}', '{"app_key": "XYZ"}', ["app_key"]),
                   (2, ts("2025-11-01 00:00:00"), "r", 1, None, "dispositivo", "UPDATE", "{}",
                    '{"nota": "key 0123456789ABCDEF0123456789ABCDEF"}', '{"app_key": null}', None),
                   (3, ts("2025-11-01 00:00:00"), "r", 1, None, "dispositivo", "UPDATE", "{}",
                    '{"app_key": "***"}', '{"app_key": "***"}', None)])
    got = sorted((r.id_registro, r.causa) for r in audit.find_secret_leaks(t).collect())
    assert got == [(1, "unmasked:app_key"), (2, "contains_secret")]


def test_timeline_gap_follows_filter(spark):
    t = tables(spark, registro_cambios=[
        (1, ts("2025-10-01 00:00:00"), "r", None, None, "dispositivo", "UPDATE", '{"id_dispositivo": 1}', None, None, ["a"]),
        (2, ts("2025-11-10 00:00:00"), "r", 5, None, "dispositivo", "UPDATE", '{"id_dispositivo": 1}', None, None, ["a", "b"]),
        (3, ts("2025-11-10 00:00:00"), "r", None, None, "dispositivo", "UPDATE", '{"id_dispositivo": 1}', None, None, None),
        (4, ts("2025-11-11 00:00:00"), "r", None, None, "lote", "UPDATE", '{"id_lote": 1}', None, None, None),
    ], usuario=[(5, "n", "a", "u@x", "$2b$x", "Operador", None)])
    rows = [tuple(r) for r in audit.config_change_timeline(t).select(
        "usuario", "columnas", "desde_el_cambio_anterior").collect()]
    assert rows == [("(fuera de la aplicación)", None, 0), ("u@x", "a, b", None)]
