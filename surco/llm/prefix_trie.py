"""Prefix trie of conversations, from vertical bitmaps.

Conversations that open with the same turns share the work of those turns.  The
trie has one node per distinct sequence of first turns.  Conversations are dealt
in shards; a shard indexes (position, turn) to a bitset of the conversations with
that turn there.  Depth first, a node's bitset is intersected with the postings of
the next position, which yields its children; the set bits are its members.  Nodes
of different shards are then merged by their path.

A path is the exclusive or of 128-bit hashes of (position, turn), so that long
conversations can be cut into bands of positions that different tasks follow.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from hashlib import sha256
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from surco.llm.documents import stored
from surco.operators.sequences import with_running_sum

BAND = 256  # positions of a conversation that one task follows
SHARD = 1024  # conversations whose bitsets are intersected together
CHUNK = 1024  # turn numbers that are counted together
PIECE = 1 << 16  # ids whose text is joined before it is hashed

Path = tuple[int, int]


class Node(NamedTuple):
    depth: int
    path: Path
    parent: Path  # the root is its own
    size: int  # bytes of the node's own turn
    before: int  # bytes of all turns above it
    members: int  # bitset over the shard's conversations


def bits(members: int) -> Iterator[int]:
    while members:
        low = members & -members
        yield low.bit_length() - 1
        members ^= low


def walk(shard: pd.DataFrame) -> Iterator[Node]:
    """All nodes that the shard's bands of conversations pass, parents first."""
    postings, longer, starts = defaultdict(int), defaultdict(int), defaultdict(int)
    turns = [list(zip(a.tolist(), b.tolist())) for a, b in zip(shard["a"], shard["b"])]
    for c, (start, a, b, before) in enumerate(zip(shard["start"], shard["start_a"], shard["start_b"], shard["before"])):
        starts[start, (a, b), before] |= 1 << c
        for i, turn in enumerate(turns[c]):
            postings[i, turn] |= 1 << c
            longer[i] |= 1 << c
    sizes = shard["sizes"].to_numpy()
    for (start, path, before), members in starts.items():
        if start == 0:
            yield Node(0, path, path, 0, 0, members)
        ahead = [(members, 0, path, before)]
        while ahead:
            members, i, path, before = ahead.pop()
            rest = members & longer[i]
            while rest:
                first = (rest & -rest).bit_length() - 1
                a, b = turn = turns[first][i]
                child = members & postings[i, turn]
                rest ^= child
                node = Node(start + i + 1, (path[0] ^ a, path[1] ^ b), path, int(sizes[first][i]), before, child)
                yield node
                ahead.append((child, i + 1, node.path, before + node.size))


def shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Bounded runs of rows; the lowest set bit of a bitset is the smallest conv_id."""
    for found in batches:
        for first in range(0, len(found), SHARD):
            yield found.iloc[first:first + SHARD].sort_values("conv_id", ignore_index=True)


def local_nodes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each shard's nodes with their member count, smallest member and the members that end there."""
    for shard in shards(batches):
        ids, ending = shard["conv_id"].tolist(), defaultdict(int)
        for c, (start, turns, last) in enumerate(zip(shard["start"], shard["a"], shard["last"])):
            if last:
                ending[start + len(turns)] |= 1 << c
        rows = [(*n.path, *n.parent, n.depth, n.size, n.before, n.members.bit_count(),
                 ids[(n.members & -n.members).bit_length() - 1], [ids[c] for c in bits(n.members & ending[n.depth])])
                for n in walk(shard)]
        yield pd.DataFrame(rows, columns=["a", "b", "parent_a", "parent_b", "depth", "size", "before", "n_convs", "conv_id", "ends"])


def local_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each shard's share of the sums over subtrees.

    A conversation owns the nodes of which it is the smallest member: the lower
    end of its path.  The turns above are stored for another conversation, so
    every member saves those from the node down to where it starts to own.
    """
    for shard in shards(batches):
        leaves = sum(1 << c for c, leaf in enumerate(shard["leaf"]) if leaf)
        shared = shard["shared"].tolist()
        rows = [(*n.path, (n.members & leaves).bit_count(), sum(max(0, shared[c] - n.before) for c in bits(n.members)))
                for n in walk(shard)]
        yield pd.DataFrame(rows, columns=["a", "b", "n_leaves", "saved"])


def end_digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each node's joined pieces; pieces arrive in order, also across batches."""
    node, running = None, None
    for found in batches:
        done = []
        for a, b, text in zip(found["a"], found["b"], found["text"]):
            if (a, b) == node:
                running.update(b",")
            else:
                if node:
                    done.append((*node, running.hexdigest()))
                node, running = (a, b), sha256()
            running.update(text.encode())
        yield pd.DataFrame(done, columns=["a", "b", "ends_sha256"]).astype({"a": "int64", "b": "int64"})
    if node:
        yield pd.DataFrame([(*node, running.hexdigest())], columns=["a", "b", "ends_sha256"])


def banded(turns: DataFrame, ids: DataFrame | None) -> DataFrame:
    """One row per conversation and band: the hashes and sizes of its turns there, and the depth, path and bytes before them."""
    text = [F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))]
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.lit(1).alias("one"), F.octet_length(text[1]).cast("long").alias("size"),
        F.xxhash64(F.lit(1), *text).alias("a"), F.xxhash64(F.lit(2), *text).alias("b"))
    hashed = stored(rows, "hashed_turns")  # texts are read once
    rows = with_running_sum(hashed, ["conv_id"], ["turn", "a", "b"], "one", F.floor(F.col("turn") / CHUNK), "depth")
    bands = (rows.select("conv_id", (F.floor((F.col("depth") - 1) / BAND) * BAND).alias("start"), "depth", "size",
                         F.xxhash64("depth", "a").alias("a"), F.xxhash64("depth", "b", F.lit(2)).alias("b"))
             .groupBy("conv_id", "start")
             .agg(F.sort_array(F.collect_list(F.struct("depth", "a", "b", "size"))).alias("turns"),
                  F.bit_xor("a").alias("xor_a"), F.bit_xor("b").alias("xor_b"), F.sum("size").alias("bytes"))
             .select("conv_id", "start", F.col("turns.a").alias("a"), F.col("turns.b").alias("b"), F.col("turns.size").alias("sizes"),
                     "xor_a", "xor_b", "bytes"))
    if ids is not None:
        none, zero = F.array().cast("array<long>"), F.lit(0).cast("long")
        silent = (ids.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
                  .join(hashed.select("conv_id"), "conv_id", "left_anti"))
        bands = bands.unionByName(silent.select("conv_id", zero.alias("start"), none.alias("a"), none.alias("b"), none.alias("sizes"),
                                                zero.alias("xor_a"), zero.alias("xor_b"), zero.alias("bytes")))
    same = W.partitionBy("conv_id")
    earlier = same.orderBy("start").rowsBetween(W.unboundedPreceding, -1)
    before = lambda c: F.coalesce(c.over(earlier), F.lit(0).cast("long"))
    return bands.select("conv_id", "start", "a", "b", "sizes", before(F.bit_xor("xor_a")).alias("start_a"),
                        before(F.bit_xor("xor_b")).alias("start_b"), before(F.sum("bytes")).alias("before"),
                        F.sum("bytes").over(same).alias("total"), (F.max("start").over(same) == F.col("start")).alias("last"))


def dealt(bands: DataFrame) -> DataFrame:
    """Conversations with the same next turn side by side; very many of them are spread over several tasks."""
    near = ["start", "start_a", "start_b", F.coalesce(F.get("a", F.lit(0)), F.lit(0)), "conv_id"]
    return bands.repartitionByRange(*near).sortWithinPartitions(*near)


def prefix_trie(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns, from the empty one at depth 0.

    ``turns`` has conv_id, turn, role and text; ``ids`` may name further
    conversations, which then have no turns.  Turns are ordered by ``turn``, null
    first; turns with the same number by a hash of role and text.  A null role or
    text is empty; rows without a conv_id are left out.  Other columns are ignored.

    conv_id is the smallest member, so conv_id and depth name a node.
    parent_conv_id is the parent's (null at the root), n_convs the number of
    members, n_children that of children and n_leaves that of nodes without
    children in the subtree.  saved_tokens is the size of the turns that members
    share with smaller ones from this node down, in UTF-8 bytes; ends_sha256 is the
    SHA-256 of the comma-joined ids of the conversations that end at the node.
    """
    bands = stored(banded(turns, ids), "conversation_bands")
    found = stored(dealt(bands).mapInPandas(local_nodes, (
        "a long, b long, parent_a long, parent_b long, depth long, size long, before long, n_convs long, conv_id long, ends array<long>")), "shard_nodes")
    merged = found.groupBy("a", "b").agg(
        *[F.first(c).alias(c) for c in ("parent_a", "parent_b", "depth", "before")],
        F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"))
    merged = stored(merged, "merged_nodes")
    children = merged.where("depth > 0").groupBy(F.col("parent_a").alias("a"), F.col("parent_b").alias("b")).agg(F.count("*").alias("n_children"))
    nodes = stored(merged.join(children, ["a", "b"], "left").fillna(0, "n_children"), "nodes")

    owned = nodes.groupBy("conv_id").agg(F.min_by("before", "depth").alias("above"),
                                         (F.max_by("n_children", "depth") == 0).alias("leaf"))
    settled = bands.join(owned, "conv_id", "left").withColumns(
        {"shared": F.coalesce("above", "total"), "leaf": F.coalesce("leaf", F.lit(False))})
    sums = (dealt(settled).mapInPandas(local_sums, "a long, b long, n_leaves long, saved long")
            .groupBy("a", "b").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens")))

    end = F.col("end")
    pieces = (found.select("a", "b", F.explode("ends").alias("end")).groupBy("a", "b", F.floor(end / PIECE).alias("piece"))
              .agg(F.array_join(F.sort_array(F.collect_list(end)), ",").alias("text")))
    digests = (pieces.repartition("a", "b").sortWithinPartitions("a", "b", "piece")
               .mapInPandas(end_digests, "a long, b long, ends_sha256 string"))

    parents = nodes.select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(sums, ["a", "b"]).join(digests, ["a", "b"], "left").join(parents, ["parent_a", "parent_b"])
            .select("conv_id", "depth", F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))
