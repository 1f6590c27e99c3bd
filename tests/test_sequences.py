"""Chunked per-key sequences equal plain per-key windows, including a hot key."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

from pyspark.sql import Window
from pyspark.sql import functions as F

from surco.operators.sequences import time_chunk, with_previous, with_running_sum, with_trailing_mean

START = datetime(2025, 10, 1, tzinfo=timezone.utc)


def _rows(n=3000, seed=7):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        key = 1 if rnd.random() < 0.4 else rnd.choice([2, 3, 4, None])   # key 1 is hot
        t = START + timedelta(minutes=rnd.randrange(0, 60 * 24 * 9))     # ties happen
        out.append((i, key, t, rnd.randrange(0, 100)))
    return out


def _df(spark):
    return spark.createDataFrame(_rows(), "id long, k long, t timestamp, v long")


def test_previous_matches_lag(spark):
    df = _df(spark)
    got = with_previous(df, ["k"], ["t", "id"], ["v", "t"], time_chunk("t")).select("id", "prev_v", "prev_t")
    w = Window.partitionBy("k").orderBy("t", "id")
    exp = df.select("id", F.lag("v").over(w).alias("prev_v"), F.lag("t").over(w).alias("prev_t"))
    assert sorted(got.collect()) == sorted(exp.collect())


def test_running_sum_matches_window(spark):
    df = _df(spark)
    got = with_running_sum(df, ["k"], ["t", "id"], "v", time_chunk("t"), "s").select("id", "s")
    w = Window.partitionBy("k").orderBy("t", "id").rowsBetween(Window.unboundedPreceding, 0)
    exp = df.select("id", F.sum("v").over(w).alias("s"))
    assert sorted(got.collect()) == sorted(exp.collect())


def test_trailing_mean_matches_range_window(spark):
    df = _df(spark).withColumn("v", F.col("v").cast("decimal(18,6)"))
    span = 6 * 3_600_000_000
    got = with_trailing_mean(df, ["k"], "t", "v", span, "m", "n").select("id", "m", "n").collect()
    w = Window.partitionBy("k").orderBy(F.unix_micros("t")).rangeBetween(-span, 0)
    exp = df.select("id", F.avg(F.col("v").cast("double")).over(w).alias("m"), F.count("v").over(w).alias("n")).collect()
    g = {r.id: (round(r.m, 9), r.n) for r in got}
    e = {r.id: (round(r.m, 9), r.n) for r in exp}
    assert g == e
