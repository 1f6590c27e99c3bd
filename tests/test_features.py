"""Profiles of one field equal that field's rows among all profiles; the nearest days follow from them."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from surco import Tables
from surco.plans import features


def test_profiles_of_one_field_and_its_similar_days(spark, sf001):
    t = Tables(spark, sf001)
    field = t.campo.agg(F.min("id_campo")).first()[0]
    days = {r.dia: [r[k] for k in features.PROFILE_KEYS]
            for r in features.daily_field_profiles(t).where(F.col("id_campo") == field).collect()}
    alone = features.daily_field_profiles(t, F.lit(field)).where(F.col("id_campo") == field).collect()
    assert {r.dia: [r[k] for k in features.PROFILE_KEYS] for r in alone} == days
    full = {d: v for d, v in days.items() if None not in v}
    if full:
        target = min(full)
        nearest = sorted((math.dist(v, full[target]), d) for d, v in full.items() if d != target)[:3]
        found = features.similar_days(t, field, target, 3).orderBy("rango").collect()
        assert [r.dia for r in found] == [d for _, d in nearest]
