"""Exact search for the highest inner products, over an index of distances to pivots.

One more component brings all vectors to the same length, so that a higher inner
product is a smaller distance.  Each vector is keyed by its nearest pivot and its
distance from it, and the keys are sorted: neighbouring rows form thin rings around a
pivot.  By the triangle inequality a ring can hold a near vector only if the query's
distance from the pivot is close to the ring's.  A query opens the rings around it in
order of that difference, and stops when the next one can't improve its results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from surco.llm.documents import stored
from surco.llm.vectors import ASKING, BLOCK, Best, in_units, integer_vectors, matrix, tiles

PIVOTS = 64
SAMPLE = 4096  # vectors that give the pivots and every query's first bound
SLACK = 1e-6  # relative error that distances may have


class Pivots:
    """Distances from the pivots once all vectors have length ``radius``."""

    def __init__(self, vectors: np.ndarray, radius: float):
        self.vectors, self.radius = vectors.astype(np.float64), radius
        self.lift = self.lifted(np.linalg.norm(self.vectors, axis=1))

    def lifted(self, lengths: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(self.radius ** 2 - lengths ** 2, 0))

    def of_rows(self, vectors: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        products = vectors @ self.vectors.T + self.lifted(lengths)[:, None] * self.lift
        return np.sqrt(np.maximum(2 * self.radius ** 2 - 2 * products, 0))

    def of_queries(self, vectors: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """A query keeps its length, so its extra component is zero."""
        return np.sqrt(np.maximum(self.reach(lengths)[:, None] - 2 * vectors @ self.vectors.T, 0))

    def reach(self, lengths: np.ndarray) -> np.ndarray:
        return lengths ** 2 + self.radius ** 2


def exact_scores(a: np.ndarray, b: np.ndarray, bound: float) -> np.ndarray:
    """Inner products in the fastest type that holds all sums up to ``bound`` exactly."""
    kind = np.float32 if bound < 1 << 24 else np.float64 if bound < 1 << 53 else np.int64
    return a.astype(kind) @ b.astype(kind).T


def first_bounds(vectors: np.ndarray, ids: np.ndarray, lengths: np.ndarray, sample: np.ndarray, sample_ids: np.ndarray, k: int) -> np.ndarray:
    """The k-th best score of each query within the sample: no result can be lower."""
    if len(sample) <= k:
        return np.full(len(ids), np.iinfo(np.int64).min)
    score = exact_scores(vectors, sample, lengths.max(initial=0) * np.linalg.norm(sample.astype(np.float64), axis=1).max()).astype(np.float64)
    score[ids[:, None] == sample_ids] = -np.inf
    least = np.partition(score, -k, axis=1)[:, -k]
    return np.where(np.isfinite(least), np.floor(least - np.abs(least) * SLACK), np.iinfo(np.int64).min).astype(np.int64)


def top_products(vectors: DataFrame, queries: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` rows with the highest inner product for every query.

    ``vectors`` has vec_id and embedding; ``queries`` is a condition on its columns.
    Components count as floor(scale * x).  Vectors that ``integer_vectors`` leaves
    out take no part.  Ties go to the smaller vec_id.  Rows with the query's own
    vec_id are never its results; repeated queries get results of their own.

    Returns query_id, rank (from 1), vec_id and score.  The pivots come from a sample
    of 4,096 rows; results are exact all the same.
    """
    rows, width = integer_vectors(vectors.select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector"),
                                                 F.coalesce(queries, F.lit(False)).alias("query")), scale)
    sample = rows.orderBy(F.xxhash64("id", "number")).limit(SAMPLE).select("id", "vector").toPandas()
    sample_ids, sampled = sample["id"].to_numpy(dtype=np.int64), matrix(sample["vector"], width)
    longest = rows.agg(F.max("length")).first()[0] or 0.0
    pivots = Pivots(sampled[:PIVOTS], longest)

    @F.pandas_udf("pivot int, distance double")
    def keyed(found: pd.Series, lengths: pd.Series) -> pd.DataFrame:
        away = pivots.of_rows(matrix(found, width), lengths.to_numpy())
        return pd.DataFrame({"pivot": away.argmin(axis=1).astype(np.int32), "distance": away.min(axis=1)})

    @F.pandas_udf("least long, near array<double>, far array<double>")
    def bounded(found: pd.Series, ids: pd.Series, lengths: pd.Series) -> pd.DataFrame:
        own, lengths = matrix(found, width), lengths.to_numpy()
        least = np.concatenate([first_bounds(own[i:i + ASKING], ids.to_numpy()[i:i + ASKING], lengths[i:i + ASKING], sampled, sample_ids, k)
                                for i in range(0, len(own), ASKING)] or [np.zeros(0, dtype=np.int64)])
        away = pivots.of_queries(own, lengths)
        within = np.sqrt(np.maximum(pivots.reach(lengths) - 2.0 * least, 0))[:, None] + SLACK * longest
        return pd.DataFrame({"least": least, "near": list(away - within), "far": list(away + within)})

    # the index: rows sorted by pivot and distance, cut into tiles; a hot pivot or distance fills several tiles
    key = ["pivot", "distance", "id"]
    count = tiles(rows, rows.sparkSession.sparkContext.defaultParallelism)
    index = rows.select("number", "id", "vector", keyed("vector", "length").alias("key")).select("number", "id", "vector", "key.*")
    index = stored(index.repartitionByRange(count, *key).withColumn("tile", F.spark_partition_id()), "pivot_index")
    rings = index.groupBy("tile", "pivot").agg(F.min("distance").alias("from"), F.max("distance").alias("to"))

    asks = rows.where("query").select("number", "id", "vector", "length", bounded("vector", "id", "length").alias("bound"))
    asks = stored(asks.select("number", "id", "vector", "length", "bound.*", F.pmod(F.xxhash64("number"), F.lit(tiles(rows.where("query")))).alias("group")), "queries")
    around = (asks.select("group", F.posexplode(F.arrays_zip("near", "far")).alias("pivot", "reach"))
              .groupBy("group", "pivot").agg(F.min("reach.near").alias("near"), F.max("reach.far").alias("far")))
    # units: pairs of a group of queries and a tile with a ring that one of them has to open
    units = (around.join(rings, "pivot").where((F.col("from") <= F.col("far")) & (F.col("to") >= F.col("near")))
             .select("group", "tile").distinct().withColumn("unit", F.shiftleft(F.col("group").cast("long"), 32) + F.col("tile")))

    def search(asks: pd.DataFrame, rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        rows = rows.sort_values(["pivot", "distance"])
        vectors, ids = matrix(rows["vector"], width), rows["id"].to_numpy(dtype=np.int64)
        pivot, distance = rows["pivot"].to_numpy(dtype=np.int64), rows["distance"].to_numpy()
        cuts = np.union1d(np.arange(0, len(rows), BLOCK), np.flatnonzero(pivot[1:] != pivot[:-1]) + 1)
        rings = [slice(a, b) for a, b in zip(cuts, [*cuts[1:], len(rows)])]
        for first in range(0, len(asks), ASKING):
            some = asks.iloc[first:first + ASKING]
            own, lengths, own_ids = matrix(some["vector"], width), some["length"].to_numpy(), some["id"].to_numpy(dtype=np.int64)
            away, best = pivots.of_queries(own, lengths), Best(len(some), k, some["least"].to_numpy(dtype=np.int64))
            gaps = np.array([np.maximum(np.maximum(distance[r.start] - away[:, pivot[r.start]], away[:, pivot[r.start]] - distance[r.stop - 1]), 0)
                             for r in rings])
            for ring in np.argsort(gaps.min(axis=1)):  # the nearest rings first
                within = np.sqrt(np.maximum(pivots.reach(lengths) - 2.0 * best.least, 0)) + SLACK * longest
                if gaps[ring].min() > within.max():
                    break
                reached = gaps[ring] <= within
                if reached.any():
                    score = exact_scores(own, vectors[rings[ring]], longest ** 2)
                    best.add(score, reached[:, None] & (own_ids[:, None] != ids[rings[ring]]), ids[rings[ring]])
            yield pd.DataFrame({"number": some["number"].to_numpy()[best.owner], "query_id": own_ids[best.owner], "score": best.score, "id": best.ids})

    found = in_units(asks.select("number", "id", "vector", "length", "least", "group").join(units, "group").drop("group", "tile"),
                     index.join(units, "tile").drop("group", "tile"), search, "number long, query_id long, score long, id long")
    order = W.partitionBy("number").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias("vec_id"), "score"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest of all embeddings for every fiftieth one."""
    return top_products(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
