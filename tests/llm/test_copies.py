"""Exact copies, near copies and components against brute force."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from surco.llm import exact_dedup, jaccard_join
from surco.llm.components import components
from tests.llm.rows import documents


def test_the_largest_id_stays_also_for_frequent_texts(spark):
    texts = ["common"] * 60 + ["twice", "twice", None, ""] + [f"single {i}" for i in range(30)]
    docs = documents(spark, texts)
    sizes = Counter(t or "" for t in texts)
    last = {t or "": i for i, t in enumerate(texts, 1)}
    for counters in (4, 1024):
        rows = exact_dedup.mark_copies(docs, counters).collect()
        assert len(rows) == len(texts)
        for r in rows:
            text = texts[r.doc_id - 1] or ""
            assert (r.keep_id, r.group_size, r.kept) == (last[text], sizes[text], r.doc_id == last[text])
        assert {r.doc_id for r in exact_dedup.drop_copies(docs, counters).collect()} == set(last.values())


def brute_force(texts: list, words: int, percent: int) -> dict[int, tuple[int, int]]:
    sets = {}
    for i, text in enumerate(texts, 1):
        w = (text or "").lower().split()
        sets[i] = {tuple(w[k:k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()
    least = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= percent * len(a | b) and least[i] > least[j]:
                    least[i], changed = least[j], True
    return {i: (len(s), least[i]) for i, s in sets.items()}


def test_near_copies_equal_brute_force(spark):
    rng = random.Random(3)
    texts = [None, "", "one", "One", "one two", "a b c", "a  b\nC"]
    for size in (5, 8, 12, 20, 40, 90):
        base = [f"w{rng.randrange(10 ** 6)}" for _ in range(size)]
        for _ in range(14):  # changed copies, from very close to clearly different
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(size)] = f"new{rng.randrange(10 ** 6)}"
            texts.append(" ".join(copy[:size - rng.randrange(3)]))
    docs = documents(spark, texts)
    for words, percent in ((3, 90), (5, 80), (1, 50)):
        found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.near_copies(docs, words, percent).collect()}
        assert found == brute_force(texts, words, percent)


def test_groups_and_blocks_of_bounded_size_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "GROUP", 100)
    base = [f"w{i}" for i in range(60)]
    texts = [" ".join(base[:k] + [f"x{k}"] + base[k + 1:]) for k in range(40)] + ["alone in the world"]
    found = {r.component_id for r in jaccard_join.near_copies(documents(spark, texts), 3, 80).collect()}
    assert found == {1, 41}


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(10, 40)]
    star = [(100, i) for i in range(101, 130)]
    links = spark.createDataFrame([*chain, *star, (7, 7), (3, 2), (2, 3)], "a long, b long")
    found = {r.node: r.component for r in components(links).collect()}
    assert found == {**{i: 10 for i in range(10, 41)}, **{i: 100 for i in range(100, 130)}, 2: 2, 3: 2}


def test_rows_that_share_an_id_are_told_apart(spark):
    """Of near copies one row stays, whatever their ids; an unrelated text with the same id stays as well."""
    base = [f"w{i}" for i in range(60)]
    near = " ".join(base), " ".join([*base[:59], "end"])
    docs = documents(spark, [near[0], "another text with the same id as a copy", "", None]).unionByName(
        documents(spark, [near[1], near[1], near[0]], first=2)).unionByName(documents(spark, [near[0]]))
    kept = sorted((r.doc_id, r.text) for r in jaccard_join.drop_near_copies(docs).fillna("-", "text").collect())
    assert kept == [(1, near[0]), (2, "another text with the same id as a copy"), (3, ""), (4, "-")]


def test_common_shingles_only_change_the_order(spark, monkeypatch):
    """Texts made of common passages and of few words of their own."""
    monkeypatch.setattr(jaccard_join, "SAMPLE", 1000)
    rng = random.Random(8)
    passages = [" ".join(f"p{k}w{i}" for i in range(12)) for k in range(4)]
    texts = [" ".join([*rng.sample(passages, 3), *(f"own{rng.randrange(40)}" for _ in range(rng.randrange(9)))]) for _ in range(150)]
    docs = documents(spark, texts)
    assert len(jaccard_join.common_shingles(docs, 3)) > 20
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.near_copies(docs, 3, 80).collect()}
    assert found == brute_force(texts, 3, 80)


def test_unrelated_texts_share_no_tokens_when_they_have_rare_words(spark):
    """Texts of a few frequent words, whose runs recur by chance, and some words of their own."""
    rng = random.Random(5)
    texts = [" ".join([*(f"often{rng.randrange(6)}" for _ in range(90)), *(f"own{k}x{i}" for i in range(30))]) for k in range(60)]
    docs = documents(spark, texts).withColumn("copy", F.lit(0))
    found = jaccard_join.with_tokens(docs, 3, 90, jaccard_join.frequencies(docs, 3)).collect()
    assert all(len(r.tokens) > 10 for r in found)
    assert max(Counter(t for r in found for t in r.tokens).values()) == 1


def test_the_filter_before_a_join_loses_no_id(spark):
    docs = documents(spark, ["text"] * 3000).select("doc_id", "text").unionByName(spark.createDataFrame([(None, "no id")], "doc_id long, text string"))
    ids = docs.where("doc_id % 50 = 0 or doc_id is null").select("doc_id")
    passed = jaccard_join.may_be_among(docs, F.col("doc_id"), ids)
    assert passed.columns == docs.columns
    found = {r.doc_id for r in passed.collect()}
    assert {r.doc_id for r in ids.collect()} <= found and len(found) < 600
    assert jaccard_join.may_be_among(docs, F.col("doc_id"), ids.limit(0)).count() == 0
