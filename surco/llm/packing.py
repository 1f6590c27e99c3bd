"""Best-fit packing of documents into training sequences of equal length.

Pieces go, longest first, into the fullest sequence that still has room and
holds neither a document of the same source nor a copy of the text.  Sequences
are kept in order of the room they have left, each with a bitmap of its sources
and one of its duplicate clusters; the search starts at the tightest fit and
moves on until both bitmaps allow the piece.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surco.llm.documents import read_documents, stored
from surco.llm.token_counts import count_tokens, default_model_file

CAPACITY = 2048  # tokens of a sequence
GROUP = 4096  # pieces packed by one task at a time, on average


def best_fit(pieces: list[tuple[int, int, int]], capacity: int) -> list[int]:
    """Sequence number for each (length, source, cluster), taken in the given order.

    Sources and clusters are small numbers, used as places in the bitmaps.
    """
    room: list[tuple[int, int]] = []  # (room left, sequence), ordered
    sources, clusters, out = [], [], []
    for length, source, cluster in pieces:
        at = bisect_left(room, (length, -1))
        while at < len(room) and (sources[room[at][1]] >> source | clusters[room[at][1]] >> cluster) & 1:
            at += 1
        if at < len(room):
            left, n = room.pop(at)
        else:
            left, n = capacity, len(sources)
            sources.append(0)
            clusters.append(0)
        sources[n] |= 1 << source
        clusters[n] |= 1 << cluster
        out.append(n)
        if left > length:
            insort(room, (left - length, n))
    return out


def pack(rows: DataFrame, capacity: int = CAPACITY, group: int = GROUP) -> DataFrame:
    """Pack ``rows`` (id, length, source, cluster), ids being unique: id, part, first_token, n_tokens, sequence, offset.

    A row longer than ``capacity`` is cut into parts of that length and a
    shorter last one.  A row of length 0 or null has one part without a
    sequence.  Null sources never conflict, nor do null clusters.  The rows are
    dealt at random into groups of bounded size that are packed side by side,
    so at most the last sequences of each group stay half empty.
    """
    length = F.coalesce("length", F.lit(0)).cast("long")
    parts = rows.select("id", "source", "cluster", length.alias("length"), F.explode(
        F.sequence(F.lit(0).cast("long"), F.greatest(F.ceil(length / capacity) - 1, F.lit(0)))).alias("part"))
    pieces = parts.select("id", "source", "cluster", "part", (F.col("part") * capacity).alias("first_token"),
                          F.least(F.lit(capacity), F.col("length") - F.col("part") * capacity).alias("n_tokens"))
    groups = max(1, -(-pieces.count() // group))

    def one_group(key: tuple, found: pd.DataFrame) -> pd.DataFrame:
        found = found.sort_values(["n_tokens", "id", "part"], ascending=[False, True, True], ignore_index=True)
        number = {}
        for name in ("source", "cluster"):
            codes, values = pd.factorize(found[name])
            number[name] = [c if c >= 0 else len(values) + i for i, c in enumerate(codes.tolist())]
        found["sequence"] = best_fit(list(zip(found["n_tokens"].tolist(), number["source"], number["cluster"])), capacity)
        found["offset"] = found.groupby("sequence")["n_tokens"].cumsum() - found["n_tokens"]
        found["sequence"] += key[0] << 32
        return found[["id", "part", "first_token", "n_tokens", "sequence", "offset"]]

    schema = "id long, part long, first_token long, n_tokens long, sequence long, offset long"
    packed = (pieces.where("n_tokens > 0").withColumn("group", F.pmod(F.xxhash64("id", "part"), F.lit(groups)))
              .groupBy("group").applyInPandas(one_group, schema))
    none = F.lit(None).cast("long")
    return packed.unionByName(pieces.where("n_tokens <= 0").select(
        "id", "part", "first_token", "n_tokens", none.alias("sequence"), none.alias("offset")))


def pack_documents(docs: DataFrame, model_file: str, capacity: int = CAPACITY) -> DataFrame:
    """The place of every document: doc_id, part, first_token, n_tokens, sequence, offset.

    Lengths are word-piece tokens.  Equal texts form a duplicate cluster.  A
    text without tokens, null included, has a row without a sequence.  Rows that
    repeat a doc_id are packed one by one.
    """
    counted = count_tokens(docs.select("doc_id", "source", "text"), model_file)
    rows = stored(counted.select(
        F.monotonically_increasing_id().alias("id"), "doc.doc_id", "doc.source", F.xxhash64("doc.text").alias("cluster"),
        F.col("n_tokens").alias("length")), "text_lengths")
    return pack(rows, capacity).join(rows.select("id", "doc_id"), "id").drop("id").select(
        "doc_id", "part", "first_token", "n_tokens", "sequence", "offset")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in the training sequences."""
    return pack_documents(read_documents(spark, folder), default_model_file())
