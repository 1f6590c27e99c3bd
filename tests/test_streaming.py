"""Streams equal their batch form, also after a stop and a restart from the checkpoint."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from surco import Tables
from surco.operators import alarms
from surco.plans import reports
from surco.sources.store import TableStore
from surco.sources.tables import table_path
from surco.streaming import readings_streams


def _split(spark, df, folder: str, parts: int) -> str:
    """Copy a table into a folder of ``parts`` files, in their original order."""
    src = f"{folder}/src"
    n = df.count()
    ranked = df.withColumn("_i", F.monotonically_increasing_id())
    for k in range(parts):
        lo, hi = k * n // parts, (k + 1) * n // parts
        chunk = ranked.orderBy("_i").limit(hi).offset(lo).drop("_i")
        chunk.coalesce(1).write.mode("append").parquet(src)
    return src


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_alarm_stream_with_restart_equals_batch(spark, sf001):
    t = Tables(spark, sf001)
    tmp = tempfile.mkdtemp(prefix="surco-stream-")
    src = _split(spark, t.medicion, tmp, 4)
    store = TableStore.fresh(spark, "test_alarm_stream")
    # First run: one file per batch, stopped after it has caught up; the second run resumes.
    for _ in range(2):
        q = readings_streams.alarm_stream(spark, src, table_path(sf001, "regla_alarma"),
                                          table_path(sf001, "dispositivo"), store, max_files_per_trigger=1, part_hours=24)
        q.awaitTermination()
    got = store.read("evento_alarma").select("id_medicion", "id_regla", "id_dispositivo", "fecha_hora", "valor_detectado")
    _same(got, alarms.evaluate_alarms(t))


def test_rollup_stream_equals_batch(spark, sf001):
    t = Tables(spark, sf001)
    tmp = tempfile.mkdtemp(prefix="surco-stream-")
    src = _split(spark, t.medicion, tmp, 3)
    store = TableStore.fresh(spark, "test_rollup_stream")
    readings_streams.rollup_stream(spark, src, store, max_files_per_trigger=1, part_hours=24).awaitTermination()
    got = store.read("resumen_horario").select("id_dispositivo", "hora", "humedad_promedio", "temp_promedio", "caudal_promedio")
    exp = reports.hourly_summary(t)
    r = lambda df: sorted((x[0], x[1], *[None if v is None else round(v, 9) for v in x[2:]]) for x in df.collect())
    assert r(got) == r(exp)


def test_connectivity_stream_equals_batch(spark, sf001):
    t = Tables(spark, sf001)
    tmp = tempfile.mkdtemp(prefix="surco-stream-")
    src = _split(spark, t.medicion, tmp, 3)
    store = TableStore.fresh(spark, "test_conn_stream")
    readings_streams.connectivity_stream(spark, src, table_path(sf001, "dispositivo"), store,
                                         max_files_per_trigger=1).awaitTermination()
    known = t.medicion.join(t.dispositivo.select("id_dispositivo"), "id_dispositivo", "left_semi")
    _same(store.read("sesiones").select("id_dispositivo", "inicio", "fin", "lecturas", "estado"),
          readings_streams.sessions(known))


def test_alarm_stream_whose_first_batch_raises_nothing(spark, sf001):
    t = Tables(spark, sf001)
    # The first file holds only devices that never raise an alarm, copies included.
    fired = alarms.evaluate_alarms(t).select("id_dispositivo").distinct()
    quiet = t.medicion.join(fired, "id_dispositivo", "left_anti")
    loud = t.medicion.join(fired, "id_dispositivo", "left_semi")
    assert quiet.count() > 0
    tmp = tempfile.mkdtemp(prefix="surco-stream-")
    src = f"{tmp}/src"
    quiet.coalesce(1).write.parquet(src)
    loud.coalesce(1).write.mode("append").parquet(src)
    store = TableStore.fresh(spark, "test_alarm_stream_quiet")
    q = readings_streams.alarm_stream(spark, src, table_path(sf001, "regla_alarma"),
                                      table_path(sf001, "dispositivo"), store, max_files_per_trigger=1, part_hours=24)
    q.awaitTermination()
    got = store.read("evento_alarma").select("id_medicion", "id_regla", "id_dispositivo", "fecha_hora", "valor_detectado")
    _same(got, alarms.evaluate_alarms(t))


def test_stream_that_derives_nothing_reads_as_empty(spark, sf001):
    t = Tables(spark, sf001)
    # Only devices that never raise an alarm: the stream stores no event at all.
    fired = alarms.evaluate_alarms(t).select("id_dispositivo").distinct()
    quiet = t.medicion.join(fired, "id_dispositivo", "left_anti")
    tmp = tempfile.mkdtemp(prefix="surco-stream-")
    quiet.coalesce(1).write.parquet(f"{tmp}/src")
    store = TableStore.fresh(spark, "test_alarm_stream_empty")
    readings_streams.alarm_stream(spark, f"{tmp}/src", table_path(sf001, "regla_alarma"),
                                  table_path(sf001, "dispositivo"), store).awaitTermination()
    assert not store.has_data("evento_alarma")
    got = store.read_or_empty("evento_alarma", lambda: alarms.evaluate_alarms(t))
    assert got.count() == 0 and got.columns == alarms.evaluate_alarms(t).columns


def test_read_or_empty_prefers_stored_rows(spark):
    store = TableStore.fresh(spark, "test_read_or_empty")
    store.write("x", spark.range(3))
    assert store.has_data("x") and not store.has_data("missing")
    assert store.read_or_empty("x", lambda: spark.range(0)).count() == 3
    assert store.read_or_empty("missing", lambda: spark.range(5)).count() == 0


def test_late_reading_merges_sessions_across_midnight(spark):
    from tests.frames import device, frame, reading
    tmp = tempfile.mkdtemp(prefix="surco-stream-")
    dev_path = f"{tmp}/dispositivo"
    frame(spark, "dispositivo", [device(1), device(2)]).write.parquet(dev_path)
    batches = [
        [reading(1, 1, "2025-10-01 22:00:00", "{}"), reading(2, 1, "2025-10-02 01:30:00", "{}"),
         reading(3, 2, "2025-10-01 08:00:00", "{}")],
        [reading(4, 1, "2025-10-01 23:45:00", "{}")],      # late: closes the 3.5 h gap across midnight
        [reading(5, 2, "2025-10-01 09:00:00", "{}"),       # late, in an old day
         reading(6, 1, "2025-10-02 01:30:00", "{}", counter=2)],  # a copy of an existing time
    ]
    src = f"{tmp}/src"
    for rows in batches:
        frame(spark, "medicion", rows).coalesce(1).write.mode("append").parquet(src)
    store = TableStore.fresh(spark, "test_conn_late")
    readings_streams.connectivity_stream(spark, src, dev_path, store, max_files_per_trigger=1).awaitTermination()
    got = store.read("sesiones").select("id_dispositivo", "inicio", "fin", "lecturas", "estado")
    everything = frame(spark, "medicion", [r for rows in batches for r in rows])
    _same(got, readings_streams.sessions(everything))
    assert sorted((r.id_dispositivo, r.lecturas) for r in got.collect()) == [(1, 3), (2, 2)]


def test_stored_alarms_stay_when_the_rules_change(spark):
    from datetime import datetime
    from surco.sources.tables import SCHEMAS
    folder = tempfile.mkdtemp(prefix="surco-stream-")
    store = TableStore.fresh(spark, "test_alarm_rules")
    at = datetime(2025, 11, 1, 12)
    devices = spark.createDataFrame([(1, 1)], "id_dispositivo long, id_tipo long")
    devices.write.parquet(f"{folder}/devices")

    def run(rule: int, readings: list) -> set:
        rows = [(i, 1, 9, at, f'{{"humedad_suelo": {v}}}', None, None, n) for i, n, v in readings]
        spark.createDataFrame(rows, SCHEMAS["medicion"]).coalesce(1).write.mode("append").parquet(f"{folder}/readings")
        spark.createDataFrame([(rule, "humedad_suelo", "d", None, None, True, None)], SCHEMAS["regla_alarma"]).withColumn(
            "umbral_superior", F.lit(10).cast("decimal(18,6)")).write.parquet(f"{folder}/rules{rule}")
        readings_streams.alarm_stream(spark, f"{folder}/readings", f"{folder}/rules{rule}", f"{folder}/devices", store).awaitTermination()
        return {(r.id_medicion, r.id_regla) for r in store.read("evento_alarma").collect()}

    assert run(1, [(10, 1, 50), (11, 2, 5), (12, 3, 60)]) == {(10, 1), (12, 1)}
    # a copy with a lower id, a copy with a higher one, and a new reading, under another rule
    assert run(2, [(7, 1, 50), (20, 3, 60), (21, 4, 70)]) == {(7, 1), (12, 1), (21, 2)}


def test_a_batch_reads_only_the_parts_it_touches(spark):
    from surco.streaming.incremental import PART
    store = TableStore.fresh(spark, "test_parts")
    rows = spark.range(6).withColumn(PART, F.col("id").cast("string"))
    store.replace_partitions("t", rows, [PART])
    stored = store.read_parts("t", PART, ["2", "4", "9"], rows.schema)
    assert {(r.id, r[PART]) for r in stored.collect()} == {(2, "2"), (4, "4")}
    assert {f.split(f"{PART}=")[1][0] for f in stored.inputFiles()} == {"2", "4"}
    assert store.read_parts("t", PART, ["9"]) is None and store.read_parts("missing", PART, ["2"]) is None


def test_a_batch_rewrites_only_its_hours(spark):
    from tests.frames import frame, reading
    src = f"{tempfile.mkdtemp(prefix='surco-stream-')}/src"
    store = TableStore.fresh(spark, "test_hours")

    def run(*readings) -> dict:
        frame(spark, "medicion", list(readings)).coalesce(1).write.mode("append").parquet(src)
        readings_streams.rollup_stream(spark, src, store).awaitTermination()
        rows = store.read("resumen_horario").select("hora", "humedad_promedio", F.input_file_name().alias("file")).collect()
        return {r.hora.hour: (r.humedad_promedio, r.file) for r in rows}

    first = run(reading(1, 1, "2025-10-01 08:10:00", '{"humedad_suelo": 10}'),
                reading(2, 1, "2025-10-01 09:10:00", '{"humedad_suelo": 20}'))
    # One late reading in the later hour of the same day.
    second = run(reading(3, 1, "2025-10-01 09:05:00", '{"humedad_suelo": 40}'))
    assert second[8] == first[8]
    assert (first[9][0], second[9][0]) == (20, 30) and second[9][1] != first[9][1]


def test_live_values_in_any_order_and_after_a_restart(spark):
    from decimal import Decimal
    from surco.operators.live import live_values
    from tests.frames import d, device, frame, reading, tables
    rules = [(1, 1, "humedad_suelo", "dry", d(10), None, True), (2, None, "bateria", "flat", d(20), None, True),
             (3, None, "bateria", "off", d(99), None, False)]
    names = ["id_regla", "id_tipo", "clave_json", "descripcion", "umbral_inferior", "umbral_superior", "habilitada"]
    rules = [tuple(dict(zip(names, r))[f] for f in frame(spark, "regla_alarma", []).columns) for r in rules]
    batches = [
        [reading(5, 1, "2025-10-02 10:00:00", '{"humedad_suelo": 5, "bateria": 50}'), reading(9, 77, "2025-10-02 10:00:00", '{"bateria": 1}')],
        # late, a tie won by the higher id, a newer reading without the key, and one whose value does not count
        [reading(4, 1, "2025-10-01 10:00:00", '{"humedad_suelo": 30, "caudal": 2}'), reading(6, 1, "2025-10-02 10:00:00", '{"bateria": "15"}'),
         reading(7, 1, "2025-10-03 10:00:00", '{"humedad_suelo": "wet"}'), reading(8, 2, "2025-10-01 00:00:00", None)],
        [reading(5, 1, "2025-10-02 10:00:00", '{"humedad_suelo": 5, "bateria": 50}')],
    ]
    folder = tempfile.mkdtemp(prefix="surco-stream-")
    frame(spark, "dispositivo", [device(1), device(2)]).write.parquet(f"{folder}/devices")
    frame(spark, "regla_alarma", rules).write.parquet(f"{folder}/rules")
    store = TableStore.fresh(spark, "test_live")
    for rows in batches:
        frame(spark, "medicion", rows).coalesce(1).write.mode("append").parquet(f"{folder}/src")
        readings_streams.live_values_stream(spark, f"{folder}/src", f"{folder}/rules", f"{folder}/devices", store).awaitTermination()
    got = store.read("valores_actuales")
    assert {(r.id_dispositivo, r.clave, r.valor, r.id_medicion, r.en_alarma) for r in got.collect()} == {
        (1, "humedad_suelo", Decimal(5), 5, True), (1, "bateria", Decimal(15), 6, True), (1, "caudal", Decimal(2), 4, False)}
    everything = tables(spark, medicion=[r for rows in batches for r in rows], dispositivo=[device(1), device(2)], regla_alarma=rules)
    batch = live_values(everything)
    _same(got.select(*batch.columns), batch)


def test_latest_values_are_hashed_and_order_by_time_then_id(spark):
    from surco.operators.live import latest_values
    rows = [(1, "a", 1, "1950-01-01 00:00:00", 5), (1, "a", 2, "1950-01-01 00:00:00.000001", -7), (1, "a", 3, None, 9),
            (2, "a", 4, "2025-01-01 00:00:00", -2), (2, "a", 5, "2025-01-01 00:00:00", -1), (2, "a", 6, "2025-01-01 00:00:00", None),
            (3, "a", 7, "2025-01-01 00:00:00", 2 ** 63 - 1), (3, "a", 8, "2025-01-01 00:00:00.000001", -2 ** 63), (4, "a", 9, None, None)]
    values = spark.createDataFrame(rows, "id_dispositivo long, clave string, valor int, fecha_hora string, id_medicion long").selectExpr(
        "id_dispositivo", "clave", "cast(valor as decimal(18,6)) valor", "cast(fecha_hora as timestamp) fecha_hora", "id_medicion")
    latest = latest_values(values)
    assert {(r.id_dispositivo, int(r.valor), r.id_medicion) for r in latest.collect()} == {(1, 2, -7), (2, 5, -1), (3, 8, -2 ** 63), (4, 9, None)}
    plan = latest._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "Sort" not in plan
