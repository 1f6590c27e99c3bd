"""Surrogate keys and rank cut-offs without a global window."""

from __future__ import annotations

import random

import pandas as pd

from surco.operators.keys import assign_keys, with_sequential_ids
from surco.operators.ranking import rank_at_most, with_global_rank


def test_sequential_ids_are_consecutive(spark):
    df = spark.range(0, 5000, numPartitions=7).withColumnRenamed("id", "x")
    ids = [r[0] for r in with_sequential_ids(df, "n", 100).select("n").collect()]
    assert sorted(ids) == list(range(100, 5100))


def test_assign_keys_above_existing(spark):
    existing = spark.createDataFrame([(5,), (41,)], "k long")
    new = spark.createDataFrame([("a",), ("b",), ("c",)], "v string")
    assert sorted(r.k for r in assign_keys(new, "k", existing).collect()) == [42, 43, 44]


def test_global_rank_matches_pandas(spark):
    rnd = random.Random(3)
    vals = [rnd.randrange(0, 500) for _ in range(3000)]       # many ties
    df = spark.createDataFrame([(v,) for v in vals], "c long")
    got = sorted((r.c, r._rank) for r in with_global_rank(df, "c").collect())
    exp = pd.Series(vals).rank(method="min").astype(int)
    assert got == sorted(zip(vals, exp.tolist()))


def test_rank_cut(spark):
    df = spark.createDataFrame([(i,) for i in [1, 2, 2, 3, 4, 5, 6, 7, 8, 9]], "c long")
    early, late = rank_at_most(df, "c", 0.3)
    assert sorted(r.c for r in early.collect()) == [1, 2, 2]
    assert sorted(r.c for r in late.collect()) == [3, 4, 5, 6, 7, 8, 9]
