"""Hard negatives for contrastive training, with exact scores from residue arithmetic.

An anchor's positives are the nearest rows of its own label; its hard negatives
are rows of other labels that score almost as high.  Scores are inner products of
integer vectors.  They are multiplied modulo several small primes, so small that
float32 holds every sum exactly, and put together again by the Chinese remainder
theorem.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from surco.llm.documents import stored
from surco.llm.vectors import ASKING, BLOCK, Best, every_pair, in_units, integer_vectors, matrix

EXACT = 1 << 24  # float32 holds all whole numbers up to here
STRIPE = 4096  # columns multiplied at a time


def moduli(width: int, bound: int) -> list[int]:
    """Odd primes, largest first: sums of ``width`` products of residues stay exact, and scores up to ``bound`` stay apart."""
    half, found, product = isqrt(EXACT // width), [], 1
    for p in range(2 * half + 1, 2, -2):
        if product > 2 * bound:
            break
        if all(p % d for d in range(3, isqrt(p) + 1, 2)):
            found.append(p)
            product *= p
    return found


def balanced(numbers: np.ndarray, p: int) -> np.ndarray:
    """Residues between -(p // 2) and p // 2."""
    return (numbers + p // 2) % p - p // 2


def longest(vectors: np.ndarray) -> int:
    return isqrt(int(np.einsum("ij,ij->i", vectors, vectors).max(initial=0))) + 1


def exact_scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of all rows of ``a`` with all rows of ``b``."""
    total = np.zeros((len(a), len(b)), dtype=np.int64)
    for first in range(0, a.shape[1], STRIPE):
        x, y = (v[:, first:first + STRIPE].astype(np.int64) for v in (a, b))
        part, product = 0, 1
        for p in moduli(x.shape[1], longest(x) * longest(y)):
            residue = balanced(x, p).astype(np.float32) @ balanced(y, p).astype(np.float32).T
            part = part + product * balanced((residue.astype(np.int64) - part) % p * pow(product, -1, p), p)
            product *= p
        total += part
    return total


def scored(asks: pd.DataFrame, rows: pd.DataFrame, width: int) -> Iterator[tuple]:
    """Runs of anchors, each with an iterator over (ids, labels, scores) of all rows."""
    vectors, ids, labels = matrix(rows["vector"], width), rows["id"].to_numpy(), rows["label"].to_numpy()

    def all_rows(own: np.ndarray) -> Iterator[tuple]:
        for first in range(0, len(ids), BLOCK):
            some = slice(first, first + BLOCK)
            yield ids[some], labels[some], exact_scores(own, vectors[some])

    for first in range(0, len(asks), ASKING):
        anchors = asks.iloc[first:first + ASKING]
        yield anchors, all_rows(matrix(anchors["vector"], width))


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, percent: int = 80, scale: int = 256) -> DataFrame:
    """For every anchor and positive, the best rows of other labels that score ``percent`` to 100 % of the positive.

    ``vectors`` has vec_id, embedding and label; ``anchors`` is a condition on its
    columns.  Components count as floor(scale * x).  Rows with a null in any of the
    three columns, and vectors that ``integer_vectors`` leaves out, take no part.
    Higher scores come first, ties by smaller vec_id.  Rows with the anchor's own
    vec_id are never its positives; repeated anchors get results of their own.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score.  An anchor or positive without negatives has no row.
    """
    rows, width = integer_vectors(
        vectors.where("label is not null").select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector"),
                                                  F.col("label").cast("long").alias("label"), F.coalesce(anchors, F.lit(False)).alias("anchor")), scale)
    asks, rows = rows.where("anchor").select("number", "id", "label", "vector"), rows.select("number", "id", "label", "vector")

    def nearest(asks: pd.DataFrame, rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        for own, others in scored(asks, rows, width):
            best, own_ids, own_labels = Best(len(own), positives), own["id"].to_numpy()[:, None], own["label"].to_numpy()[:, None]
            for ids, labels, score in others:
                best.add(score, (own_labels == labels) & (own_ids != ids), ids)
            yield pd.DataFrame({"number": own["number"].to_numpy()[best.owner], "score": best.score, "id": best.ids})

    def close(asks: pd.DataFrame, rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        for own, others in scored(asks, rows, width):
            # one window of scores for each anchor and distinct score of a positive
            owner = np.repeat(np.arange(len(own)), own["windows"].str.len())
            top = np.concatenate(own["windows"].to_list())[:, None]
            best, own_labels = Best(len(owner), negatives), own["label"].to_numpy()[owner][:, None]
            for ids, labels, score in others:
                score = score[owner]
                best.add(score, (own_labels != labels) & (score <= top) & (100 * score >= percent * top), ids)
            yield pd.DataFrame({"number": own["number"].to_numpy()[owner[best.owner]], "positive_score": top[best.owner, 0],
                                "score": best.score, "id": best.ids})

    first = lambda k, *keys: F.row_number().over(W.partitionBy(*keys).orderBy(F.desc("score"), "id")) <= k
    found = in_units(*every_pair(asks, rows), nearest, "number long, score long, id long")
    found = stored(found.withColumn("best", first(positives, "number")).where("best")
                   .select("number", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    windows = found.groupBy("number").agg(F.collect_set("positive_score").alias("windows"))
    near = in_units(*every_pair(stored(asks.join(windows, "number"), "anchors"), rows), close,
                    "number long, positive_score long, score long, id long")
    order = W.partitionBy("number", "positive_score").orderBy(F.desc("score"), "id")
    near = near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    return (near.join(found, ["number", "positive_score"]).join(asks.select("number", F.col("id").alias("anchor_id")), "number")
            .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
