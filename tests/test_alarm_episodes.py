"""Alarm episodes: a rule's events on one device merged while they are at most an hour apart."""

from __future__ import annotations

from decimal import Decimal

from surco.operators.alarms import alarm_episodes
from tests.frames import device, reading, tables


def _moist(i, dev, when, value, counter=None):
    return reading(i, dev, when, f'{{"humedad_suelo": {value}}}', counter=counter)


def test_episodes_split_on_gaps_and_span_midnight(spark):
    t = tables(
        spark,
        dispositivo=[device(1), device(2)],
        regla_alarma=[(1, "humedad_suelo", "Seco", Decimal(20), None, True, 1)],
        medicion=[
            _moist(1, 1, "2025-10-01 10:00:00", 15), _moist(2, 1, "2025-10-01 10:30:00", 12),
            _moist(3, 1, "2025-10-01 12:00:00", 18),       # 90 minutes later: a new episode
            _moist(4, 1, "2025-10-01 12:30:00", 30),       # no event
            _moist(5, 1, "2025-10-01 13:00:00", 10),       # exactly one hour after the last event: same episode
            _moist(6, 2, "2025-10-01 23:30:00", 5),
            _moist(7, 2, "2025-10-02 00:20:00", 7),        # across midnight: same episode
            _moist(8, 2, "2025-10-02 00:20:00", 7, counter=7),  # a second gateway's copy, deduplicated
        ],
    )
    rows = sorted((r.id_dispositivo, str(r.inicio)[:19], str(r.fin)[:19], r.eventos, float(r.valor_min),
                   float(r.valor_max)) for r in alarm_episodes(t).collect())
    assert rows == [
        (1, "2025-10-01 10:00:00", "2025-10-01 10:30:00", 2, 12.0, 15.0),
        (1, "2025-10-01 12:00:00", "2025-10-01 13:00:00", 2, 10.0, 18.0),
        (2, "2025-10-01 23:30:00", "2025-10-02 00:20:00", 2, 5.0, 7.0),
    ]
