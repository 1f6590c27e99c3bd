"""Exactly-once incremental maintenance of derived tables from a file stream.

Each micro-batch is staged into a table partitioned by (part, batch); the
derived table is then recomputed for the parts the batch touched and written
with dynamic partition overwrite.  A batch that is re-run after a failure
rewrites the same partitions, so a restart from the checkpoint neither loses
nor repeats rows, and late rows are never dropped: they just touch an older
part.  Parts are UTC hours for readings and hourly results, so a batch reads and
rewrites the hours it has readings of rather than whole days (a one-off load can
ask for longer spans); UTC days for runs
inside a day; hash buckets of the device for per-device state.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surco.sources.store import TableStore

PART = "_part"
BATCH = "_lote"


def stream_path(path: str) -> str:
    """A file-source path that also accepts a single file (the name as a glob)."""
    head, tail = os.path.split(path.rstrip("/"))
    return f"{head}/{tail.replace('.', '[.]')}" if "." in tail else path


def file_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A declared-schema Parquet stream in file order."""
    r = spark.readStream.schema(schema)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return r.parquet(stream_path(path))


def touched_parts(rows: DataFrame) -> list[str]:
    """The parts of a batch: a few hours, days or buckets, however many rows it has."""
    return sorted(r[0] for r in rows.select(PART).distinct().collect() if r[0] is not None)


def maintain(stream: DataFrame, store: TableStore, name: str, part: Callable[[DataFrame], Column],
             derive: Callable[[DataFrame], DataFrame], on_batch: Callable[[DataFrame, int], None] | None = None,
             available_now: bool = True, after_batch: Callable[[DataFrame, int], None] | None = None):
    """Run ``stream`` into ``<name>_staged`` and keep ``name`` = derive(staged) per part.

    ``derive`` receives the staged rows of the touched parts (with ``_part``)
    and must return rows carrying ``_part``.  ``on_batch`` sees each raw batch
    before it is staged, ``after_batch`` after ``name`` is updated (to keep a
    second table derived from ``name``).  Returns the started query
    (``awaitTermination`` for available-now runs).
    """
    staged_name = f"{name}_staged"

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            if on_batch is not None:
                on_batch(batch, batch_id)
            staged = batch.withColumn(PART, part(batch)).withColumn(BATCH, F.lit(int(batch_id)))
            store.replace_partitions(staged_name, staged, [PART, BATCH])
            rows = store.read_parts(staged_name, PART, touched_parts(staged), staged.schema)
            if rows is not None:
                store.replace_partitions(name, derive(rows.drop(BATCH)), [PART])
            if after_batch is not None:
                after_batch(batch, batch_id)
        finally:
            batch.unpersist()

    writer = (stream.writeStream.foreachBatch(run_batch)
              .option("checkpointLocation", store.path(f"_checkpoint_{name}")))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def day_part(ts: str) -> Callable[[DataFrame], Column]:
    return lambda df: F.to_date(F.col(ts)).cast("string")


def time_part(ts: str, hours: int = 1) -> Column:
    """Start of the UTC span of ``hours`` (a divisor of 24) that holds a time, as text that no reader takes for a date.

    A stream with a batch every few seconds wants single hours.  A one-off load of
    a long history touches every span once, so there whole days save folders.
    """
    width = 3600 * hours
    return F.date_format(F.timestamp_seconds(F.floor(F.unix_seconds(ts) / width) * width), "yyyy-MM-dd_HH")


def bucket_part(key: str, buckets: int = 64) -> Callable[[DataFrame], Column]:
    return lambda df: F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("string")
