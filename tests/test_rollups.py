"""Rollups merge exactly across grains; late repair equals a full recompute."""

from __future__ import annotations

from pyspark.sql import functions as F

from surco.operators.readings import distinct_readings
from surco.plans import rollups
from surco.sources.store import TableStore


def test_daily_equals_merged_hourly(spark, sf001):
    from surco import Tables
    t = Tables(spark, sf001)
    r = distinct_readings(t.medicion)
    daily = rollups.rollup(r, "day")
    merged = rollups.merge_to_day(rollups.rollup(r, "hour"))
    assert daily.exceptAll(merged).count() == 0 and merged.exceptAll(daily).count() == 0


def test_repair_late_buckets_matches_full_rollup(spark, sf001):
    from surco import Tables
    t = Tables(spark, sf001)
    m = t.medicion
    early = m.where(F.col("id_medicion") % 10 != 3)
    late = m.where(F.col("id_medicion") % 10 == 3)
    store = TableStore.fresh(spark, "test_repair")
    store.write("rollup_hora", rollups.with_day(rollups.rollup(distinct_readings(early), "hour")), partition_by=["dia"])
    repaired_touched = rollups.repair_late_buckets(store, m, late)
    full = rollups.rollup(distinct_readings(m), "hour")
    stored = store.read("rollup_hora").select(*rollups.ROLLUP_COLUMNS)
    assert stored.exceptAll(full).count() == 0 and full.exceptAll(stored).count() == 0
    touched = late.select("id_dispositivo", F.date_trunc("hour", "fecha_hora").alias("bucket")).distinct()
    exp = full.join(touched, ["id_dispositivo", "bucket"], "left_semi")
    assert repaired_touched.exceptAll(exp).count() == 0 and exp.exceptAll(repaired_touched).count() == 0


def test_history_from_retention_equals_full_daily_rollup(spark, data_root):
    from surco import Tables
    for scale in ["sf0.01", "odd"]:
        t = Tables(spark, str(data_root / scale))
        store = TableStore.fresh(spark, "test_retention_history")
        rollups.apply_retention(t, store)
        rebuilt = rollups.rollup_from_retention(store)
        full = rollups.rollup(distinct_readings(t.medicion), "day").select(*rollups.ROLLUP_COLUMNS)
        assert rebuilt.exceptAll(full).count() == 0 and full.exceptAll(rebuilt).count() == 0, scale


def test_history_from_retention_when_nothing_is_old(spark, sf001):
    from surco import Tables
    t = Tables(spark, sf001)
    store = TableStore.fresh(spark, "test_retention_history")
    rollups.apply_retention(t, store, as_of="2000-01-01T00:00:00Z")
    rebuilt = rollups.rollup_from_retention(store)
    full = rollups.rollup(distinct_readings(t.medicion), "day").select(*rollups.ROLLUP_COLUMNS)
    assert rebuilt.exceptAll(full).count() == 0 and full.exceptAll(rebuilt).count() == 0


def test_readings_are_shuffled_once_for_a_stored_hourly_rollup(spark, sf001):
    from surco import Tables
    m = Tables(spark, sf001).medicion
    once = rollups.hourly_by_day(m)
    full = rollups.with_day(rollups.rollup(distinct_readings(m), "hour"))
    assert once.schema.names == full.schema.names
    assert once.exceptAll(full).count() == 0 and full.exceptAll(once).count() == 0
    assert once._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
