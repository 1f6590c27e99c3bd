"""Each check finds its planted violation and nothing else."""

from __future__ import annotations

import itertools
import random
from datetime import timedelta

from surco.operators import quality
from tests.frames import device, reading, tables, ts


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_exactly_one_and_single_active(spark):
    t = tables(spark, instalacion_dispositivo=[
        (1, 1, 1, None, None, ts("2025-10-01 00:00:00"), None),
        (2, 1, None, 5, None, ts("2025-10-02 00:00:00"), None),
        (3, 2, 1, 5, None, ts("2025-10-01 00:00:00"), None),
        (4, 3, None, None, None, ts("2025-10-01 00:00:00"), ts("2025-10-03 00:00:00")),
    ])
    assert _rows(quality.check_exactly_one(t)) == [
        ("exactly_one", "instalacion_dispositivo", "3", "2"), ("exactly_one", "instalacion_dispositivo", "4", "0")]
    assert _rows(quality.check_single_active(t)) == [("single_active", "instalacion_dispositivo", "1", "2")]


def test_device_state_and_enums(spark):
    t = tables(spark,
               dispositivo=[device(1, op=" ON", link="Connected"), device(2, op="off", link="connected"),
                            device(3, op="on", link="disconnected")],
               instalacion_dispositivo=[(1, 3, 1, None, None, ts("2025-10-01 00:00:00"), None)])
    assert _rows(quality.check_device_state(t)) == [
        ("connected_not_installed", "dispositivo", "1", ""), ("connected_not_installed", "dispositivo", "2", ""),
        ("connected_off", "dispositivo", "2", ""), ("on_not_installed", "dispositivo", "1", "")]
    assert _rows(quality.check_enums(t)) == [
        ("enum", "dispositivo", "1", "estado_comunicacion=Connected"), ("enum", "dispositivo", "1", "estado_operativo= ON")]


def test_unique_and_foreign_keys(spark):
    t = tables(spark,
               campo=[(1, "C", "x", None)],
               lote=[(10, 1, "L", None), (11, 9, "L", None), (11, 1, "L2", None)],
               dispositivo=[device(1, eui="70B3D5AAAAAAAAAA"), device(2, eui=" 70b3d5aaaaaaaaaa")],
               medicion=[reading(1, 1, "2025-10-01 00:00:00", "{}", counter=5),
                         reading(2, 1, "2025-10-01 00:00:00", "{}", counter=5),
                         reading(2, 1, "2025-10-01 00:00:00", "{}", counter=5),
                         reading(3, 7, "2025-10-01 00:00:00", "{}", counter=6)])
    got = _rows(quality.check_unique(t))
    assert ("unique", "lote", "11", "id_lote:2") in got
    assert ("unique", "medicion", "2", "id_medicion:2") in got
    assert ("unique", "dispositivo", "70B3D5AAAAAAAAAA", "dev_eui:2") in got
    assert any(r[1] == "medicion" and r[3] == "id_dispositivo,contador_mensajes,fecha_hora:3" for r in got)
    assert len(got) == 4
    fk = _rows(quality.check_foreign_keys(t))
    assert fk == [("foreign_key", "lote", "11", "id_campo->campo"), ("foreign_key", "medicion", "3", "id_dispositivo->dispositivo")]


def test_one_violation_per_unknown_granted_field(spark):
    t = tables(spark, campo=[(1, "C", "x", None)], usuario=[(5, "n", "a", "m@x", "p", "Operador", [1, 8, None, 9])])
    assert _rows(quality.check_foreign_keys(t)) == [("foreign_key", "usuario", "5", "campos->campo")] * 2


def test_any_device_type_sends_the_common_keys(spark):
    t = tables(spark, dispositivo=[device(1, tipo=9)], medicion=[
        reading(1, 1, "2025-10-01 00:00:00", '{"bateria": 50}'), reading(2, 1, "2025-10-01 00:01:00", "{}")])
    assert _rows(quality.check_payloads(t)) == [("payload_missing_key", "medicion", "2", "bateria")]


def _brute_pairs(rows):
    out = set()
    for a, b in itertools.combinations(rows, 2):
        ia, sa, ea = a
        ib, sb, eb = b
        if (ea is None or sb < ea) and (eb is None or sa < eb):
            out.add((min(ia, ib), max(ia, ib)))
    return out


def test_overlapping_pairs_match_brute_force(spark):
    rnd = random.Random(11)
    rows = []
    base = ts("2025-10-01 00:00:00")
    for i in range(1, 120):
        s = base + timedelta(hours=rnd.randrange(0, 200))
        e = None if rnd.random() < 0.15 else s + timedelta(hours=rnd.choice([0, 1, 5, 30]))
        rows.append((i, rnd.choice([1, 1, 1, 2, 3]), 7, s, e))
    t = tables(spark, asignacion_pivote=rows)
    got = quality.overlapping_pairs(t.asignacion_pivote, "id_asignacion", "id_pivote").collect()
    for g in (1, 2, 3):
        exp = _brute_pairs([(r[0], r[3], r[4]) for r in rows if r[1] == g])
        assert {(r._a, r._b) for r in got if r._g == g} == exp


def test_payload_problems(spark):
    t = tables(spark, dispositivo=[device(1, tipo=3)], medicion=[
        reading(1, 1, "2025-10-01 00:00:00", '{"caudal": 1.0, "bateria": 50}'),
        reading(2, 1, "2025-10-01 00:01:00", '{"caudal ": 1.0, "bateria": "err"}'),
        reading(3, 1, "2025-10-01 00:02:00", '{"caudal": 1.0, "caudal": 2.0, "bateria": "50"}'),
        reading(4, 1, "2025-10-01 00:03:00", '{"caudal": 1.0,'),
        reading(5, 9, "2025-10-01 00:03:00", '{"x": 1}'),
    ])
    assert _rows(quality.check_payloads(t)) == sorted([
        ("payload_unknown_key", "medicion", "2", "caudal "), ("payload_missing_key", "medicion", "2", "caudal"),
        ("payload_not_number", "medicion", "2", "bateria"), ("payload_repeated_key", "medicion", "3", "caudal"),
        ("payload_not_number", "medicion", "3", "bateria"), ("payload_not_json", "medicion", "4", "")])


def test_plaintext_secrets_return_keys_only(spark):
    t = tables(spark, usuario=[(1, "a", "b", "a@x", "$2b$12$abc", "Operador", [1]),
                               (2, "c", "d", "c@x", "hunter2-plain", "Operador", None)])  # made-up credentials
    out = quality.find_plaintext_secrets(t)
    assert _rows(out) == [("plaintext_secret", "usuario", "2", "contrasena")]
    assert "hunter2" not in str(out.collect())
