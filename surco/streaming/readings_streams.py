"""Streams over stored readings: alarms on arrival, hourly rollup, connectivity.

The rollup and the connectivity stream stage the readings they receive and
recompute only what a batch touched (see ``surco.streaming.incremental``).  The
dedupe of repeated readings spans batches because the recompute reads every
staged copy of the touched part.  Alarms are appended: each reading is evaluated
once, when it first arrives.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surco.functions.timeutil import MICROS_PER_DAY, MICROS_PER_HOUR, instant, micros_between, ts_lit
from surco.operators.alarms import evaluate_readings
from surco.operators.live import counted_readings, latest_values, with_alarm_state
from surco.operators.readings import READING_KEY, distinct_readings
from surco.operators.sequences import time_chunk, with_previous, with_running_sum
from surco.plans.reports import hourly_means
from surco.sources.store import TableStore
from surco.sources.tables import SCHEMAS
from surco.streaming.incremental import (BATCH, PART, bucket_part, day_part, file_stream, maintain, time_part, touched_parts)

AS_OF = "2025-11-30T00:00:00Z"
COPY = "_copia"
GAP_MICROS = 2 * MICROS_PER_HOUR


def alarm_stream(spark: SparkSession, medicion_path: str, regla_path: str, dispositivo_path: str,
                 store: TableStore, max_files_per_trigger: int | None = None, part_hours: int = 1):
    """Append alarm events to ``evento_alarma`` from the readings stream.

    Each reading is evaluated once, with the rules and devices of the batch it
    first arrives in; ``lecturas_evaluadas`` remembers the keys per hour.  If a
    copy with a lower id arrives later, the stored events take that id and are
    not evaluated again.  A batch that runs again replaces its own partitions.
    """
    def earlier(name: str, parts: list[str], batch_id: int) -> DataFrame | None:
        stored = store.read_parts(name, PART, parts)
        return None if stored is None else stored.where(F.col(BATCH) != batch_id)

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        rows = distinct_readings(batch).withColumn(PART, time_part("fecha_hora", part_hours)).persist()
        try:
            parts = touched_parts(rows)
            seen, new = earlier("lecturas_evaluadas", parts, batch_id), rows
            if seen is not None:
                known = seen.groupBy(PART, *READING_KEY).agg(F.min("id_medicion").alias("_id"))
                new = rows.join(known, [PART, *READING_KEY], "left_anti")
                lower = rows.join(known, [PART, *READING_KEY]).where(F.col("id_medicion") < F.col("_id"))
                _renumber(lower.select(F.col("_id").alias("id_medicion"), F.col("id_medicion").alias("_new")), parts, batch_id)
            rules = spark.read.schema(SCHEMAS["regla_alarma"]).parquet(regla_path)
            devices = spark.read.schema(SCHEMAS["dispositivo"]).parquet(dispositivo_path)
            staged = lambda df: df.withColumn(PART, time_part("fecha_hora", part_hours)).withColumn(BATCH, F.lit(int(batch_id)))
            store.replace_partitions("evento_alarma", staged(evaluate_readings(new, devices, rules)), [PART, BATCH])
            store.replace_partitions("lecturas_evaluadas", staged(rows.select("id_medicion", *READING_KEY)), [PART, BATCH])
        finally:
            rows.unpersist()

    def _renumber(ids: DataFrame, parts: list[str], batch_id: int) -> None:
        events = earlier("evento_alarma", parts, batch_id)
        if events is None:
            return
        touched = events.join(ids, "id_medicion", "left_semi").select(PART, BATCH).distinct()
        changed = (events.join(touched, [PART, BATCH], "left_semi").join(ids, "id_medicion", "left")
                   .withColumn("id_medicion", F.coalesce("_new", "id_medicion")).select(*events.columns).checkpoint())
        store.replace_partitions("evento_alarma", changed, [PART, BATCH])

    stream = file_stream(spark, medicion_path, SCHEMAS["medicion"], max_files_per_trigger)
    return (stream.writeStream.foreachBatch(run_batch).option("checkpointLocation", store.path("_checkpoint_evento_alarma"))
            .trigger(availableNow=True).start())


def rollup_stream(spark: SparkSession, medicion_path: str, store: TableStore,
                  max_files_per_trigger: int | None = None, part_hours: int = 1):
    """Maintain the hourly per-device summary ``resumen_horario`` (by hour)."""
    def derive(rows: DataFrame) -> DataFrame:
        means = hourly_means(distinct_readings(rows.drop(PART)))
        return means.withColumn(PART, time_part("hora", part_hours))

    stream = file_stream(spark, medicion_path, SCHEMAS["medicion"], max_files_per_trigger)
    return maintain(stream, store, "resumen_horario", lambda df: time_part("fecha_hora", part_hours), derive)


def live_values_stream(spark: SparkSession, medicion_path: str, regla_path: str, dispositivo_path: str, store: TableStore,
                       max_files_per_trigger: int | None = None):
    """Keep the latest value of every device and payload key in ``valores_actuales`` (by device bucket).

    A batch meets only the current values of the buckets it touches, never old
    readings.  Taking the latest twice changes nothing, so late, repeated and
    re-run readings do no harm.  ``valores_copias`` holds two copies of a bucket and
    a batch replaces the older one, so a crash while writing leaves the other whole.
    Alarm flags follow the rules and devices as they stand when a bucket is written.
    """
    bucket = bucket_part("id_dispositivo")

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        new = latest_values(counted_readings(batch))
        new = new.withColumn(PART, bucket(new)).persist()
        try:
            parts = touched_parts(new)
            if not parts:
                return
            merged = new.withColumns({COPY: F.lit(0), BATCH: F.lit(int(batch_id))})
            stored = store.read_parts("valores_copias", PART, parts, merged.schema)
            if stored is not None:
                newest = stored.groupBy(PART).agg(F.max_by(COPY, BATCH).alias("_newest"))
                both = latest_values(new.unionByName(stored.select(*new.columns)))
                merged = (both.withColumn(PART, bucket(both)).join(newest, PART, "left")
                          .withColumns({COPY: 1 - F.coalesce("_newest", F.lit(1)), BATCH: F.lit(int(batch_id))}).drop("_newest"))
            merged = merged.checkpoint()
            store.replace_partitions("valores_copias", merged, [PART, COPY])
            devices = spark.read.schema(SCHEMAS["dispositivo"]).parquet(dispositivo_path)
            rules = spark.read.schema(SCHEMAS["regla_alarma"]).parquet(regla_path)
            live = with_alarm_state(merged.drop(PART, COPY, BATCH), devices, rules)
            store.replace_partitions("valores_actuales", live.withColumn(PART, bucket(live)), [PART])
        finally:
            new.unpersist()

    stream = file_stream(spark, medicion_path, SCHEMAS["medicion"], max_files_per_trigger)
    return (stream.writeStream.foreachBatch(run_batch).option("checkpointLocation", store.path("_checkpoint_valores_actuales"))
            .trigger(availableNow=True).start())


def sessions(readings: DataFrame, as_of: str | datetime = AS_OF, gap_micros: int = GAP_MICROS) -> DataFrame:
    """Connected periods per device: a silence longer than the gap ends a period.

    The previous reading time and the running session number are computed per
    (device, day) and stitched across days, so a hot device is split up.
    """
    times = readings.select("id_dispositivo", "fecha_hora").distinct()
    p = with_previous(times, ["id_dispositivo"], ["fecha_hora"], ["fecha_hora"], time_chunk("fecha_hora"))
    starts = p.withColumn("_start", (F.col("prev_fecha_hora").isNull()
                                     | (micros_between(F.col("prev_fecha_hora"), F.col("fecha_hora")) > gap_micros))
                          .cast("long"))
    numbered = with_running_sum(starts, ["id_dispositivo"], ["fecha_hora"], "_start",
                                time_chunk("fecha_hora"), "_session")
    s = numbered.groupBy("id_dispositivo", "_session").agg(
        F.min("fecha_hora").alias("inicio"), F.max("fecha_hora").alias("fin"),
        F.count(F.lit(1)).alias("lecturas"))
    return _with_state(s, as_of, gap_micros)


def _with_state(s: DataFrame, as_of, gap_micros: int) -> DataFrame:
    """Sessions numbered per device with ``estado``: connected for a last session ending recently."""
    last = s.groupBy("id_dispositivo").agg(F.max("_session").alias("_last"))
    cut = ts_lit(instant(as_of) - timedelta(microseconds=gap_micros))
    return (s.join(last, "id_dispositivo")
            .withColumn("estado", F.when((F.col("_session") == F.col("_last")) & (F.col("fin") >= cut),
                                         "connected").otherwise("disconnected"))
            .select("id_dispositivo", "inicio", "fin", "lecturas", "estado"))


def day_fragments(readings: DataFrame, gap_micros: int = GAP_MICROS) -> DataFrame:
    """Connected runs of each device inside each UTC day.

    One row per run: (id_dispositivo, dia, inicio, fin, lecturas), where a
    silence longer than the gap ends a run and ``lecturas`` counts distinct
    reading times.  A window spans one device's readings of one day.
    """
    times = (readings.select("id_dispositivo", "fecha_hora").distinct()
             .withColumn("dia", F.to_date("fecha_hora")))
    w = Window.partitionBy("id_dispositivo", "dia").orderBy("fecha_hora")
    prev = F.lag("fecha_hora").over(w)
    starts = times.withColumn("_start", (prev.isNull() | (micros_between(prev, F.col("fecha_hora")) > gap_micros))
                              .cast("long"))
    runs = starts.withColumn("_run", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding,
                                                                         Window.currentRow)))
    return (runs.groupBy("id_dispositivo", "dia", "_run")
            .agg(F.min("fecha_hora").alias("inicio"), F.max("fecha_hora").alias("fin"),
                 F.count(F.lit(1)).alias("lecturas"))
            .drop("_run"))


def sessions_from_fragments(fragments: DataFrame, as_of: str | datetime = AS_OF,
                            gap_micros: int = GAP_MICROS) -> DataFrame:
    """The sessions of ``sessions`` rebuilt from day fragments.

    Consecutive fragments of a device merge when the silence between them is
    at most the gap; the result equals sessions over the readings themselves.
    Fragments number about one per device and day, far fewer than readings.
    """
    chunk = time_chunk("inicio", 30 * MICROS_PER_DAY)
    p = with_previous(fragments, ["id_dispositivo"], ["inicio"], ["fin"], chunk)
    starts = p.withColumn("_start", (F.col("prev_fin").isNull()
                                     | (micros_between(F.col("prev_fin"), F.col("inicio")) > gap_micros))
                          .cast("long"))
    numbered = with_running_sum(starts, ["id_dispositivo"], ["inicio"], "_start", chunk, "_session")
    s = numbered.groupBy("id_dispositivo", "_session").agg(
        F.min("inicio").alias("inicio"), F.max("fin").alias("fin"), F.sum("lecturas").alias("lecturas"))
    return _with_state(s, as_of, gap_micros)


def connectivity_stream(spark: SparkSession, medicion_path: str, dispositivo_path: str, store: TableStore,
                        as_of: str | datetime = AS_OF, max_files_per_trigger: int | None = None):
    """Maintain ``sesiones`` (by device bucket) from the readings of known devices.

    Each batch recomputes the day fragments of the days it touches
    (``fragmentos``, by day), then the sessions of the device buckets it
    touches from the fragments alone, so a batch never re-reads the whole
    reading history.
    """
    bucket = bucket_part("id_dispositivo")

    def known(rows: DataFrame) -> DataFrame:
        devices = spark.read.schema(SCHEMAS["dispositivo"]).parquet(dispositivo_path).select("id_dispositivo")
        return rows.join(devices, "id_dispositivo", "left_semi")

    def derive(rows: DataFrame) -> DataFrame:
        return day_fragments(known(rows.drop(PART))).withColumn(PART, F.col("dia").cast("string"))

    def refresh_sessions(batch: DataFrame, batch_id: int) -> None:
        touched = batch.select(bucket(batch).alias("_bucket")).distinct()
        if not store.has_data("fragmentos"):
            return
        frags = store.read("fragmentos").drop(PART)
        frags = frags.withColumn("_bucket", bucket(frags)).join(touched, "_bucket", "left_semi").drop("_bucket")
        rebuilt = sessions_from_fragments(frags.drop("dia"), as_of)
        store.replace_partitions("sesiones", rebuilt.withColumn(PART, bucket(rebuilt)), [PART])

    stream = file_stream(spark, medicion_path, SCHEMAS["medicion"], max_files_per_trigger)
    return maintain(stream, store, "fragmentos", day_part("fecha_hora"), derive, after_batch=refresh_sessions)


def update_link_state(dispositivo: DataFrame, sesiones: DataFrame) -> DataFrame:
    """Next snapshot of dispositivo with estado_comunicacion from each device's last session."""
    last = (sesiones.groupBy("id_dispositivo")
            .agg(F.max_by("estado", "inicio").alias("_estado")))
    return (dispositivo.join(last, "id_dispositivo", "left")
            .withColumn("estado_comunicacion", F.coalesce("_estado", "estado_comunicacion"))
            .select(*dispositivo.columns))
