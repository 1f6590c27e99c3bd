"""Exact vector searches against brute force over plain integers."""

from __future__ import annotations

import random
from math import floor, inf, isfinite, nan

import numpy as np
import pytest
from pyspark.sql import functions as F

from surco.llm import hard_negatives, pivot_search
from surco.llm.vectors import in_units

SCHEMA = "vec_id long, embedding array<float>, label int, number long, score string, vector int"


def made_up(seed: int, count: int = 300, width: int = 8) -> list[tuple]:
    """Vectors with many equal ones, large ones, and some that are null or hold odd values."""
    rng = random.Random(seed)
    rows = [(i, [rng.choice([-1.0, -0.3, 0.0, 0.25, 0.5, 0.51]) for _ in range(width)], rng.randrange(3)) for i in range(count)]
    rows += [(count + i, [0.5] * width, i % 2) for i in range(100)]
    rows += [(1000, None, 1), (1010, [1.0, None], 1), (1020, [nan] * width, 1), (1030, [inf] * width, 1), (1040, [0.5] * width, None),
             (1050, [], 1), (1060, [900.0, 0.5], 1), (1061, [-900.5, 0.5], 2), (None, [1.0] * width, 1), (1070, [3e38] * width, 1)]
    return rows


def table(spark, rows: list[tuple]):
    return spark.createDataFrame([(*r, 5, "x", 0) for r in rows], SCHEMA)


def usable(rows: list[tuple], width: int = 8) -> dict[int, tuple]:
    out = {}
    for i, v, label in rows:
        if i is not None and v is not None and all(x is not None and isfinite(x) and abs(x) < 1e30 for x in v):
            v = [floor(256 * float(np.float32(x))) for x in v]
            out[i] = (v + [0] * (width - len(v)), label)
    return out


def ranked(vectors: dict, ids: list, own: int) -> list[tuple]:
    return sorted((-sum(a * b for a, b in zip(vectors[own][0], vectors[i][0])), i) for i in ids)


def test_hard_negatives_equal_brute_force(spark):
    rows = made_up(2)
    vectors = {i: v for i, v in usable(rows).items() if v[1] is not None}
    expected = set()
    for a in (i for i in vectors if i % 10 == 0):
        for s, p in ranked(vectors, [i for i in vectors if i != a and vectors[i][1] == vectors[a][1]], a)[:3]:
            others = [(t, n) for t, n in ranked(vectors, [i for i in vectors if vectors[i][1] != vectors[a][1]], a) if -80 * s <= -100 * t <= -100 * s]
            expected |= {(a, p, k, n, -s, -t) for k, (t, n) in enumerate(others[:4], 1)}
    found = hard_negatives.hard_negatives(table(spark, rows), F.col("vec_id") % 10 == 0, positives=3, negatives=4).collect()
    assert len(found) == len(expected) > 50 and {tuple(r) for r in found} == expected


@pytest.mark.parametrize("search", [hard_negatives.hard_negatives, pivot_search.top_products])
def test_tiles_lose_no_pair(spark, monkeypatch, search):
    whole = search(table(spark, made_up(4)), F.col("vec_id") % 5 == 0).collect()
    monkeypatch.setattr("surco.llm.vectors.TILE", 30)
    assert sorted(search(table(spark, made_up(4)), F.col("vec_id") % 5 == 0).collect()) == sorted(whole)


@pytest.mark.parametrize("k", [1, 5, 500])
def test_highest_products_equal_brute_force(spark, k):
    rows = made_up(3)
    vectors = usable(rows)
    expected = {(q, rank, i, -s) for q in vectors if q % 10 == 0
                for rank, (s, i) in enumerate(ranked(vectors, [i for i in vectors if i != q], q)[:k], 1)}
    found = pivot_search.top_products(table(spark, rows), F.col("vec_id") % 10 == 0, k).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_far_rings_stay_closed(spark, monkeypatch):
    """Queries of one cluster never meet the rows of clusters far away."""
    monkeypatch.setattr("surco.llm.vectors.TILE", 100)
    rng = random.Random(1)
    rows = [(i, [float(i // 200 == c) + rng.random() / 20 for c in range(5)], 0) for i in range(1000)]
    met = []
    monkeypatch.setattr(pivot_search, "in_units", lambda asks, found, *more: met.append(found.count()) or in_units(asks, found, *more))
    assert pivot_search.top_products(table(spark, rows), F.col("vec_id") == 7).count() == 5
    assert 200 <= met[0] <= 500


@pytest.mark.parametrize("width, size", [(1, 2 ** 27), (64, 300), (5000, 10), (700, 2 ** 22)])
def test_residues_give_exact_scores(width, size):
    rng = np.random.default_rng(width)
    a, b = rng.integers(-size, size + 1, (5, width)), rng.integers(-size, size + 1, (7, width))
    a[0], b[0], b[1] = size, size, -size
    expected = [[sum(int(x) * int(y) for x, y in zip(u, v)) for v in b] for u in a]
    assert hard_negatives.exact_scores(a, b).tolist() == expected


def test_nothing_to_search(spark):
    empty = table(spark, made_up(1)).where("false")
    assert hard_negatives.hard_negatives(empty, F.lit(True)).count() == 0
    assert hard_negatives.hard_negatives(table(spark, made_up(1)), F.lit(None).cast("boolean")).count() == 0
    assert pivot_search.top_products(empty, F.lit(True)).count() == 0
