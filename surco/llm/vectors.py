"""Integer vectors, and the comparison of chosen vectors with all others in tiles.

Both sides of a comparison are cut into tiles of bounded size, and a pair of tiles is
one unit of work, so no task holds more than two tiles however large a side is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surco.llm.documents import stored

TILE = 1 << 18  # vectors of a tile, about
BLOCK = 4096  # rows of a tile that are scored at a time
ASKING = 256  # asking vectors that are scored at a time
LONGEST = 2.0 ** 28  # length from which a hundred times a score might not fit in 64 bits


def integer_vectors(rows: DataFrame, scale: int) -> tuple[DataFrame, int]:
    """``rows`` (id, vector, any others) stored with floor(scale * x) for each component, and the vectors' width.

    Adds ``number``, unique per row, and ``length``.  Left out are rows without an id
    and vectors that are null, hold a null, nan or infinity, or are 2^28 long or
    longer once scaled.  Shorter vectors are filled up with zeros.
    """
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    width = max(width, 0)

    @F.pandas_udf("vector binary, length double")
    def whole(vectors: pd.Series) -> pd.DataFrame:
        out, present = np.zeros((len(vectors), width)), vectors.notna().to_numpy()
        for row, v in zip(out, vectors):
            if v is not None:
                row[:len(v)] = v
        with np.errstate(invalid="ignore", over="ignore"):
            out = np.floor(scale * out)
            length = np.sqrt(np.einsum("ij,ij->i", out, out))
        present &= length < LONGEST  # false for nan and infinity as well
        out[~present] = 0
        kind = np.int16 if np.abs(out).max(initial=0) < 1 << 15 else np.int32
        return pd.DataFrame({"vector": [v.tobytes() if ok else None for v, ok in zip(out.astype(kind), present)], "length": length})

    found = (rows.where("id is not null").withColumn("v", whole.asNondeterministic()("vector")).drop("vector")
             .select("*", "v.*", F.monotonically_increasing_id().alias("number")).drop("v").where("vector is not null"))
    return stored(found, "integer_vectors"), width


def matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Stored vectors as the rows of a matrix."""
    out = np.zeros((len(vectors), width), dtype=np.int32)
    short = vectors.str.len().to_numpy() == 2 * width
    for kind, some in ((np.int16, short), (np.int32, ~short)):
        out[some] = np.frombuffer(b"".join(vectors[some]), dtype=kind).reshape(-1, width) if width else 0
    return out


def tiles(rows: DataFrame, least: int = 1) -> int:
    """How many tiles to cut ``rows`` into: ``least`` even if fewer would do, as long as each fills a block."""
    count = rows.count()
    return max(1, -(-count // TILE), min(least, count // BLOCK))


def every_pair(asks: DataFrame, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both sides with a ``unit`` for every pair of their tiles."""
    across, down = tiles(asks), tiles(rows, rows.sparkSession.sparkContext.defaultParallelism)
    tile = lambda count: F.pmod(F.xxhash64("number"), F.lit(count))
    each = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    return (asks.withColumn("other", each(down)).withColumn("unit", tile(across) * down + F.col("other")).drop("other"),
            rows.withColumn("other", each(across)).withColumn("unit", F.col("other") * down + tile(down)).drop("other"))


def in_units(asks: DataFrame, rows: DataFrame, compare: Callable[[pd.DataFrame, pd.DataFrame], Iterator[pd.DataFrame]], schema: str) -> DataFrame:
    """``compare`` the rows that ask with the other rows of the same ``unit``."""
    empty = pd.DataFrame({f.split()[0]: [] for f in schema.split(", ")}, dtype="int64")

    def run(found: pd.DataFrame) -> pd.DataFrame:
        return pd.concat([empty, *compare(found[found["asks"]], found[~found["asks"]])], ignore_index=True)

    both = asks.withColumn("asks", F.lit(True)).unionByName(rows.withColumn("asks", F.lit(False)), allowMissingColumns=True)
    return both.groupBy("unit").applyInPandas(run, schema)


class Best:
    """The k highest scores of each owner so far, ties by smaller id."""

    def __init__(self, owners: int, k: int, least: np.ndarray | None = None):
        self.k = k
        self.least = np.full(owners, np.iinfo(np.int64).min) if least is None else least.copy()  # lower scores can't enter
        self.last = np.full(owners, np.iinfo(np.int64).max)  # nor can this score with a larger id
        self.owner, self.score, self.ids = (np.zeros(0, dtype=np.int64) for _ in range(3))

    def add(self, score: np.ndarray, allowed: np.ndarray, ids: np.ndarray) -> None:
        """Scores of all owners (rows) with some ids (columns), where ``allowed``."""
        owner, place = np.nonzero(allowed & (score >= self.least[:, None]))
        score, ids = score[owner, place].astype(np.int64), ids[place]
        new = (score > self.least[owner]) | (ids <= self.last[owner])
        if not new.any():
            return
        owner, score, ids = (np.concatenate(v) for v in
                             ((self.owner, owner[new]), (self.score, score[new]), (self.ids, ids[new])))
        order = np.lexsort((ids, -score, owner))
        owner = owner[order]
        starts = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
        rank = np.arange(len(owner)) - np.repeat(starts, np.diff(np.append(starts, len(owner))))
        keep = order[rank < self.k]
        self.owner, self.score, self.ids = owner[rank < self.k], score[keep], ids[keep]
        full = order[rank == self.k - 1]
        whose = owner[rank == self.k - 1]
        self.least[whose], self.last[whose] = score[full], ids[full]
