"""Held-out accuracy of the models, and the rules of packing."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from surco.llm import language_id, packing, quality_model
from tests.llm.rows import documents


def test_languages_of_documents_not_learned_from(spark, sf001):
    found = language_id.document_languages(spark, sf001)
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    share = found.join(docs, "doc_id").where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert share > 0.98


def probability(model: language_id.PieceModel, word: str, language: int) -> float:
    """Sum over all segmentations, one by one."""
    if not word:
        return 1.0
    rows = {int(k): i for i, k in enumerate(model.keys)}
    total = 0.0
    for length in range(1, len(word) + 1):
        row = rows.get(int(model._key(word[:length])), model.unknown if length == 1 else None)
        if row is not None:
            total += model.p[row, language] * probability(model, word[length:], language)
    return total


def test_scores_sum_all_segmentations_long_pieces_included():
    model = language_id.PieceModel(["▁", "a", "b", "ab", "ba", "▁aba", "abababababab", "bbbbbbbbbbbbbbb"], ["x", "y"])
    model.learn([Counter({"abababababab": 5, "ab": 2, "b" * 15: 3, "ab" * 300: 1}), Counter({"ba": 4, "c": 1})])
    words = ["a", "abab", "abababababab", "b" * 15, "abcab", "cc"]
    found = model.log_scores(words)
    for w, row in zip(words, found):
        assert np.allclose(row, [math.log(probability(model, "▁" + w, k)) for k in (0, 1)])
    x, y = model.p[model.pieces(language_id.characters(["b" * 15]))[14][0, 0]]
    assert x > 5 * y  # only the first language has the long piece


def test_very_long_words_have_finite_scores():
    model = language_id.PieceModel(["▁", "a", "b", "aaaa"], ["x"])
    short, long = model.log_scores(["a" * 1000, "a" * 50_000])[:, 0]
    assert np.isfinite(long) and 49 < long / short < 51


def test_junk_late_in_a_long_chunk_changes_the_score():
    rows = [(f"plain {'a' * (70 + i)} plain", 1) for i in range(1000)] + [(f"noise {'a' * (70 + i)}#$%&123 noise", 0) for i in range(1000)]
    clean, junk = quality_model.QualityModel(lambda: iter(rows)).score(["a" * 200, "a" * 200 + "#$%&123"])
    assert clean > 1.5 * junk


def test_documents_in_other_languages_are_dropped(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang")
    others = ["Il governo ha annunciato ieri che le nuove misure entreranno in vigore dal prossimo mese, mentre gli agricoltori "
              "chiedono più acqua per i loro campi.", "Правительство вчера объявило, что новые меры вступят в силу со следующего месяца."]
    foreign = documents(spark, others, first=-2).select(docs.columns)
    kept = corpus_pipeline.keep_languages(spark, docs.unionByName(foreign), sf001)
    n, least = kept.agg(F.count("*"), F.min("doc_id")).first()
    assert least >= 0 and n >= 0.99 * docs.count()


def test_documents_stay_when_no_language_is_labelled(spark, sf001):
    docs = documents(spark, ["Some words.", "12 34", None, "Слова"])
    assert {r.doc_id for r in corpus_pipeline.keep_languages(spark, docs, sf001).collect()} == {1, 4}


def test_quality_of_documents_not_learned_from(spark, sf001):
    scores = quality_model.document_quality(spark, sf001)
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    row = scores.join(labels, "doc_id").where("held_out").agg(
        F.avg((F.col("predicted") == F.col("quality")).cast("int")), F.min("score"), F.max("score")).first()
    assert row[0] > 0.93 and 0 <= row[1] <= row[2] <= 1


def test_best_fit_equals_a_plain_search():
    rng = random.Random(8)
    for _ in range(200):
        capacity = rng.randrange(5, 40)
        pieces = [(rng.randrange(1, capacity + 1), rng.randrange(6), rng.randrange(8)) for _ in range(rng.randrange(40))]
        bins, want = [], []
        for length, source, cluster in pieces:
            fits = [(capacity - sum(p[0] for p in b), n) for n, b in enumerate(bins)
                    if sum(p[0] for p in b) + length <= capacity and all(p[1] != source and p[2] != cluster for p in b)]
            n = min(fits)[1] if fits else len(bins)
            if not fits:
                bins.append([])
            bins[n].append((length, source, cluster))
            want.append(n)
        assert packing.best_fit(pieces, capacity) == want


def test_best_fit_takes_the_tightest_compatible_sequence():
    # the first 3 would fill the sequence of the 7, but has its source; the last 1 is a copy of the 6
    assert packing.best_fit([(7, 0, 0), (6, 1, 1), (3, 0, 2), (3, 2, 3), (1, 3, 1)], 10) == [0, 1, 1, 0, 2]


def test_no_sequence_overflows_or_holds_a_conflict(spark):
    rng = random.Random(1)
    rows = [(i, rng.choice([0, 5, 40, 90, 250]), rng.choice(["hot", f"s{i % 7}", None]), i % 50) for i in range(600)]
    table = spark.createDataFrame(rows, "id long, length long, source string, cluster long")
    packed = packing.pack(table, capacity=100, group=150).collect()
    source, length = {r[0]: r[2] for r in rows}, {r[0]: r[1] for r in rows}
    held: dict[int, list] = {}
    for p in packed:
        if p.sequence is not None:
            held.setdefault(p.sequence, []).append(p)
    for some in held.values():
        some.sort(key=lambda p: p.offset)
        assert all(a.offset + a.n_tokens == b.offset for a, b in zip(some, some[1:])) and some[-1].offset + some[-1].n_tokens <= 100
        assert len({p.id % 50 for p in some}) == len(some)
        named = [source[p.id] for p in some if source[p.id]]
        assert len(set(named)) == len(named)
    totals: dict[int, int] = {}
    for p in packed:
        totals[p.id] = totals.get(p.id, 0) + p.n_tokens
    assert totals == length
