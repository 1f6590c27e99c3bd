"""Shared radio identities against a plain loop, and changes without the right to make them."""

from __future__ import annotations

import random
from datetime import timedelta

from surco.operators import misuse
from tests.frames import device, frame, tables, ts


def _uplinks(spark, messages):
    """(dev_eui, minutes, counter) as uplink rows, all else null."""
    start = ts("2025-10-01 00:00:00")
    cols = frame(spark, "uplink", []).columns
    rows = [{"dev_eui": e, "fecha_hora": None if m is None else start + timedelta(minutes=m), "contador_mensajes": c} for e, m, c in messages]
    return [tuple(r.get(c) for c in cols) for r in rows]


def _returns(messages):
    ahead, high, times = True, None, []
    for minute, counter in sorted(set(messages)):
        now = high is None or counter > high
        if now and not ahead:
            times.append(minute)
        ahead, high = now, counter if high is None else max(high, counter)
    return times


def test_returns_equal_a_plain_loop(spark):
    rng = random.Random(4)
    sent = {f"70B3D5{i:010X}": [(rng.randrange(6000), rng.randrange(60)) for _ in range(rng.randrange(1, 60))] for i in range(30)}
    sent["70B3D5000000AAAA"] = [(m, m) for m in range(0, 6000, 100)]                      # one sender
    sent["70B3D5000000BBBB"] = [(m, m if m % 200 else m // 9) for m in range(0, 6000, 100)]  # two that take turns
    rows = [(f" {e.lower()} " if rng.random() < 0.5 else e, m, c) for e, ms in sent.items() for m, c in ms]
    rows += [(None, 1, 1), ("70B3D5000000AAAA", None, 1), ("70B3D5000000AAAA", 5, None)] + rows[:20]
    t = tables(spark, uplink=_uplinks(spark, rows), dispositivo=[device(1), device(50, eui="70b3d5000000bbbb"), device(51, eui="70B3D5000000BBBB")])
    got = {r.dev_eui: (r.mensajes, r.retornos, r.dispositivos) for r in misuse.cloned_devices(t).collect()}
    owners = {"70B3D5000000BBBB": 2, "70B3D50000000001": 1}
    assert got == {e: (len(set(ms)), len(_returns(ms)), owners.get(e, 0)) for e, ms in sent.items() if len(_returns(ms)) >= 3}
    assert "70B3D5000000BBBB" in got and "70B3D5000000AAAA" not in got


def test_changes_without_the_right(spark):
    day = ts("2025-10-01 00:00:00")
    changes = [  # user, table, operation, key, expected reason
        (9, "lote", "UPDATE", '{"id_lote": 10}', "usuario"),
        (1, "usuario", "DELETE", '{"id_usuario": 2}', None),
        (1, "lote", "TRUNCATE", None, "perfil"),
        (2, "usuario", "UPDATE", '{"id_usuario": 2}', "perfil"),
        (3, "lote", "UPDATE", '{"id_lote": 10}', "perfil"),
        (2, "lote", "UPDATE", '{"id_lote": 10}', None),
        (2, "lote", "UPDATE", '{"id_lote": 20}', "campo"),
        (2, "lote", "DELETE", '{"id_lote": 99}', None),                # no longer there
        (2, "sector", "UPDATE", '{ "id_sector" : 200 }', "campo"),
        (2, "campo", "UPDATE", '{"id_campo": 1}', None),
        (2, "pivote", "UPDATE", '{"id_pivote": 7}', "campo"),
        (2, "dispositivo", "UPDATE", '{"id_dispositivo": 1}', None),
        (2, "dispositivo", "UPDATE", '{"id_dispositivo": 2}', "campo"),
        (2, "dispositivo", "UPDATE", '{"id_dispositivo": 3}', None),   # not installed: open to all
        (2, "instalacion_dispositivo", "INSERT", '{"id_instalacion": 2}', "campo"),
        (2, "regla_alarma", "INSERT", '{"id_regla": 1}', None),
        (4, "lote", "UPDATE", '{"id_lote": 10}', "campo"),             # no fields at all
        (None, "lote", "UPDATE", '{"id_lote": 20}', None),
    ]
    t = tables(
        spark,
        campo=[(1, "A", "x", None), (2, "B", "y", None)], lote=[(10, 1, "LA", None), (20, 2, "LB", None)],
        sector=[(100, 10, "SA"), (200, 20, "SB")], pivote=[(7, 2, "PB", "F", "M")], dispositivo=[device(1), device(2), device(3)],
        instalacion_dispositivo=[(1, 1, None, 100, None, day, None), (2, 2, None, 200, None, day, None)],
        usuario=[(1, "a", "a", "a@x", "x", "Administrador", None), (2, "b", "b", "b@x", "x", "Configurador", [1]),
                 (3, "c", "c", "c@x", "x", "Operador", [1]), (4, "d", "d", "d@x", "x", "Configurador", None)],
        registro_cambios=[(i, day, "app", u, None, table, op, key, None, None, None) for i, (u, table, op, key, _) in enumerate(changes)])
    got = {r.id_registro: r.motivo for r in misuse.unauthorized_changes(t).collect()}
    assert got == {i: c[4] for i, c in enumerate(changes) if c[4]}
