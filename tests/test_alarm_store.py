"""The stored alarm-event table: ids above the stored ones, no event stored twice."""

from __future__ import annotations

from pyspark.sql import functions as F

from surco import Tables
from surco.operators import alarms
from surco.sources.store import TableStore


def _pairs(df):
    return sorted((r.id_medicion, r.id_regla) for r in df.select("id_medicion", "id_regla").collect())


def test_incremental_loads_append_only_new_events(spark, sf001):
    t = Tables(spark, sf001)
    cut = "2025-11-15 00:00:00"
    first = alarms.evaluate_alarms(t).where(F.col("fecha_hora") < F.to_timestamp(F.lit(cut)))
    every = alarms.evaluate_alarms(t)
    store = TableStore.fresh(spark, "test_alarm_store")
    once = alarms.store_alarm_events(store, first)
    n1 = once.count()
    assert n1 > 0
    before = {(r.id_medicion, r.id_regla): r.id_evento_alarma for r in once.collect()}
    assert sorted(before.values()) == list(range(1, n1 + 1))

    twice = alarms.store_alarm_events(store, every)
    rows = twice.collect()
    assert _pairs(twice) == _pairs(every.dropDuplicates(["id_medicion", "id_regla"]))
    assert sorted(r.id_evento_alarma for r in rows) == list(range(1, len(rows) + 1))
    assert all(before[(r.id_medicion, r.id_regla)] == r.id_evento_alarma
               for r in rows if (r.id_medicion, r.id_regla) in before)
    # New events are numbered after the stored ones, in time order.
    new = sorted((r.id_evento_alarma, r.fecha_hora, r.id_medicion, r.id_regla) for r in rows
                 if (r.id_medicion, r.id_regla) not in before)
    assert [x[0] for x in new] == list(range(n1 + 1, len(rows) + 1))
    assert [x[1:] for x in new] == sorted(x[1:] for x in new)

    again = alarms.store_alarm_events(store, every)
    assert again.count() == len(rows)


def test_empty_first_load(spark, sf001):
    t = Tables(spark, sf001)
    store = TableStore.fresh(spark, "test_alarm_store")
    empty = alarms.store_alarm_events(store, alarms.evaluate_alarms(t).where(F.lit(False)))
    assert empty.count() == 0
    stored = alarms.store_alarm_events(store, alarms.evaluate_alarms(t))
    assert sorted(r.id_evento_alarma for r in stored.collect()) == list(range(1, stored.count() + 1))
