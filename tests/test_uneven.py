"""Uneven sectors against a plain loop over small fields made up for the test."""

from __future__ import annotations

import random
from datetime import timedelta
from statistics import mean

import pytest

from surco.plans.uneven import uneven_sectors
from tests.frames import d, device, reading, tables, ts


def test_runs_equal_a_plain_loop(spark):
    rng = random.Random(6)
    start = ts("2025-10-01 00:00:00")
    sectors = {1: 1, 2: 1, 3: 1, 4: 2, 5: 3, 6: 3}  # plot 2 has a single sector
    values, rows = {}, []
    for sector in sectors:
        level = 30
        for day in range(40):
            level = rng.choice([20, 30, 35, 45]) if rng.random() < 0.3 else level
            for hour in range(rng.choice([0, 1, 1, 2, 2, 2])):
                value = level + hour
                values.setdefault((sector, day), []).append(value)
                rows.append(reading(len(rows) + 1, sector, (start + timedelta(days=day, hours=hour)).isoformat()[:19], f'{{"humedad_suelo": {value}}}'))
    copies = [(r[0] + 10_000, *r[1:]) for r in rows[::3]]
    t = tables(spark, campo=[(1, "C", "x", d(9))], lote=[(i, 1, "L", d(2)) for i in (1, 2, 3)], sector=[(s, p, "S") for s, p in sectors.items()],
               dispositivo=[device(s) for s in sectors], medicion=rows + copies,
               instalacion_dispositivo=[(s, s, None, s, None, start, None) for s in sectors])

    means = {k: mean(v) for k, v in values.items()}
    want = {}
    for sector, plot in sectors.items():
        run = []
        for day in range(41):
            rest = [means[s, day] for s, p in sectors.items() if p == plot and s != sector and (s, day) in means]
            apart = means[sector, day] - mean(rest) if rest and (sector, day) in means else 0
            side = (apart > 5.000001) - (apart < -5.000001)
            if run and side != run[0][0]:
                if len(run) >= 3:
                    want[sector, run[0][1]] = (plot, run[-1][1], len(run), mean(r[2] for r in run))
                run = []
            if side:
                run.append((side, day, apart))
    got = {(r.id_sector, (r.desde - start.date()).days): (r.id_lote, (r.hasta - start.date()).days, r.dias, r.diferencia) for r in uneven_sectors(t).collect()}
    assert len(want) > 5 and got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k]) for k in want)
