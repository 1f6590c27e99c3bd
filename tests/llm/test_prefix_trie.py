"""The conversation trie against one built with plain dictionaries."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from surco.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, path long, a int"


def brute_force(conversations: dict[int, list]) -> set:
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    rows = set()
    for path, convs in members.items():
        below = [p for p in members if p[:len(path)] == path]
        leaves = [p for p in below if not any(len(q) == len(p) + 1 and q[:len(p)] == p for q in members)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(path))
        rows.add((min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs),
                  sum(len(q) == len(path) + 1 for q in below), len(leaves), saved, sha256(ends.encode()).hexdigest()))
    return rows


def made_up(rng: random.Random, count: int, longest: int) -> dict[int, list]:
    """Invented chat turns from few words, so that many conversations share their first turns."""
    return {c * 3: [(rng.choice("ua"), rng.choice(["", "é", "hello", "yes"])) for _ in range(rng.randrange(longest))]
            for c in range(count)}


def table(spark, conversations: dict[int, list]):
    rows = [(c, 10 * i if i else None, role or None, text or None, "x", 1, 2)
            for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    return spark.createDataFrame(rows, SCHEMA), ids


@pytest.mark.parametrize("small", [True, False])
def test_equals_brute_force(spark, monkeypatch, small):
    if small:  # bands and pieces of a few rows give the same trie
        for name, size in (("BAND", 2), ("CHUNK", 20), ("PIECE", 7)):
            monkeypatch.setattr(prefix_trie, name, size)
    conversations = made_up(random.Random(5), 120, 6)
    found = prefix_trie.prefix_trie(*table(spark, conversations)).collect()
    assert {tuple(r) for r in found} == brute_force(conversations) and len(found) == len(brute_force(conversations))


def test_long_and_repeated_conversations(spark):
    """600 turns cross two bands; copies end at one node."""
    long = [("u", f"turn {i}") for i in range(600)]
    conversations = {1: long, 2: long[:300], 3: long, 4: long[:256], 5: [("u", "x" * 200_000)]}
    found = {tuple(r) for r in prefix_trie.prefix_trie(*table(spark, conversations)).collect()}
    # brute force over all prefixes of the long conversation is slow, so the widest nodes are checked
    assert (1, 0, None, 5, 2, 2, sum(len(f"turn {i}") * n for i, n in [(i, 3 if i < 256 else 2 if i < 300 else 1) for i in range(600)]),
            sha256(b"").hexdigest()) in found
    assert (1, 600, 1, 2, 0, 1, len("turn 599"), sha256(b"1,3").hexdigest()) in found
    assert len(found) == 602


def test_odd_rows(spark):
    """Rows given twice are turns of their own; ids may be missing; a table may be empty."""
    turns = spark.createDataFrame([(1, 0, "u", "a", "", 0, 0), (1, 0, "u", "a", "", 0, 0), (None, 0, "u", "a", "", 0, 0),
                                   (2, None, None, None, None, None, None)], SCHEMA)
    found = {(r.conv_id, r.depth, r.n_convs, r.n_children) for r in prefix_trie.prefix_trie(turns).collect()}
    assert found == {(1, 0, 2, 2), (1, 1, 1, 1), (1, 2, 1, 0), (2, 1, 1, 0)}
    assert prefix_trie.prefix_trie(turns.where("false")).count() == 0
