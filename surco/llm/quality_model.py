"""Text quality scores from random-indexing word vectors and a small neural network.

Every token has a sparse random index vector derived from its spelling.  A
token's meaning is the sum of the index vectors of its neighbours in the
training texts; a text is the mean of its tokens.  A two-layer network maps
that mean to a probability, calibrated with a temperature on texts it was not
trained on.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surco.llm.documents import held_out, portions, read_documents, stored

SAMPLE = 4000  # labelled documents, at most, that the model is fitted on
WORDS = 20_000  # most frequent tokens with a vector of their own
LEAST_COUNT = 5
SIZE, ONES = 64, 6  # length of the vectors, and entries of an index vector that are not zero
NEIGHBOURS = 2
HIDDEN, EPOCHS, BATCH, RATE, DECAY = 32, 40, 64, 0.003, 1e-3
REMEMBERED = 600_000  # chunks of text whose token a task keeps
LONGEST_REMEMBERED = 64
AGAIN = "again again"  # stands for a chunk that repeats the one before it
RUN = re.compile(r"(.)\1+")


def shape(chunk: str) -> str:
    """Case and symbols of a chunk, runs shortened: ``Word***`` becomes ``Aa*``."""
    kinds = "".join("A" if c.isupper() else "a" if c.isalpha() else "0" if c.isdigit() else c for c in chunk)
    return "shape " + RUN.sub(r"\1", kinds)


def index_vector(token: str) -> np.ndarray:
    rng = np.random.default_rng(zlib.crc32(token.encode("utf-8")))
    vector = np.zeros(SIZE, dtype=np.float32)
    vector[rng.choice(SIZE, ONES, replace=False)] = rng.choice([-1, 1], ONES)
    return vector


class QualityModel:
    """Fitted on texts and their labels (1 good, 0 bad); with a single label it gives that label's share to every text.

    ``read`` yields them anew at each call, so that no more than one text is held at a time.
    """

    def __init__(self, read: Callable[[], Iterable[tuple[str, int]]]):
        counts = Counter()
        for text, _ in read():
            counts.update(text.split())
        words = [w for w, n in counts.most_common(WORDS) if n >= LEAST_COUNT]
        shapes = Counter(shape(c) for c in counts)
        self.tokens = {t: i for i, t in enumerate(["", AGAIN, *words, *[s for s, n in shapes.most_common(WORDS) if n >= LEAST_COUNT]])}
        self.known: dict[str, int] = {}
        rows = [(self.ids(text).astype(np.int32), label) for text, label in read()]
        self.vectors = self.context([ids for ids, _ in rows])
        self.layers, self.temperature = self.train(np.array([self.pooled(ids) for ids, _ in rows]).reshape(len(rows), SIZE + 1),
                                                   np.array([label for _, label in rows], dtype=np.float64))
        self.known = {}

    def ids(self, text: str) -> np.ndarray:
        """Token numbers: the chunk itself if frequent, else its shape; 0 if neither is known."""
        chunks, known = text.split(), self.known
        ids = list(map(known.get, chunks))
        if None in ids:
            for i, chunk in enumerate(chunks):
                if ids[i] is None:
                    ids[i] = known.get(chunk)
                if ids[i] is None:
                    ids[i] = self.tokens.get(chunk) or self.tokens.get(shape(chunk), 0)
                    if len(chunk) <= LONGEST_REMEMBERED:
                        known[chunk] = ids[i]
        out = np.array(ids, dtype=np.int64)
        for i in np.flatnonzero(out[1:] == out[:-1]):
            if chunks[i] == chunks[i + 1]:
                out[i + 1] = 1
        return out

    def context(self, texts: list[np.ndarray]) -> np.ndarray:
        """Unit vector per token: the summed index vectors of its neighbours."""
        index = np.array([index_vector(t) for t in self.tokens])
        vectors = np.zeros_like(index)
        for ids in texts:
            for away in range(1, NEIGHBOURS + 1):
                np.add.at(vectors, ids[away:], index[ids[:-away]])
                np.add.at(vectors, ids[:-away], index[ids[away:]])
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)

    def pooled(self, ids: np.ndarray) -> np.ndarray:
        """Mean vector of the tokens, and the logarithm of their number."""
        mean = self.vectors[ids].mean(axis=0) if len(ids) else np.zeros(SIZE)
        return np.append(mean, np.log1p(len(ids)) / 10)

    @staticmethod
    def train(x: np.ndarray, y: np.ndarray) -> tuple[list[np.ndarray], float]:
        """Weights of both layers by Adam on four fifths of the texts, and the temperature that suits the others best."""
        width = x.shape[1]
        share = np.clip(y.mean() if len(y) else 0.5, 0.01, 0.99)
        rng = np.random.default_rng(0)
        mean, spread = (x.mean(axis=0), x.std(axis=0) + 1e-6) if len(x) else (np.zeros(width), np.ones(width))
        w = [rng.normal(0, width ** -0.5, (width, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.array(np.log(share / (1 - share)))]
        if len(set(y)) < 2:
            return [mean, spread, *w], 1.0
        x = (x - mean) / spread
        order = rng.permutation(len(y))
        fitted, rest = order[len(y) // 5:], order[:len(y) // 5]
        moments, squares, step = [np.zeros_like(v) for v in w], [np.zeros_like(v) for v in w], 0
        for _ in range(EPOCHS):
            fitted = rng.permutation(fitted)
            for k in range(0, len(fitted), BATCH):
                some, step = fitted[k:k + BATCH], step + 1
                hidden = np.tanh(x[some] @ w[0] + w[1])
                error = (1 / (1 + np.exp(-(hidden @ w[2] + w[3]))) - y[some]) / len(some)
                back = np.outer(error, w[2]) * (1 - hidden ** 2)
                for i, slope in enumerate((x[some].T @ back + DECAY * w[0], back.sum(axis=0), hidden.T @ error + DECAY * w[2], error.sum())):
                    moments[i] = 0.9 * moments[i] + 0.1 * slope
                    squares[i] = 0.999 * squares[i] + 0.001 * slope ** 2
                    w[i] = w[i] - RATE * moments[i] / (1 - 0.9 ** step) / (np.sqrt(squares[i] / (1 - 0.999 ** step)) + 1e-8)
        if not len(rest):
            return [mean, spread, *w], 1.0
        logits = np.tanh(x[rest] @ w[0] + w[1]) @ w[2] + w[3]
        loss = lambda t: np.logaddexp(0, np.where(y[rest] == 1, -logits, logits) / t).mean()
        return [mean, spread, *w], min(np.geomspace(1, 8, 60), key=loss)

    def score(self, texts: list[str]) -> np.ndarray:
        """Probability of label 1 for each text."""
        if len(self.known) > REMEMBERED:
            self.known = {}
        mean, spread, *w = self.layers
        x = (np.array([self.pooled(self.ids(t)) for t in texts]) - mean) / spread
        return 1 / (1 + np.exp(-(np.tanh(x @ w[0] + w[1]) @ w[2] + w[3]) / self.temperature))


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> QualityModel:
    """Fit on at most ``sample`` labelled documents that are not held out, chosen by a hash of their id."""
    chosen = (labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
              .groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    rows = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy("doc_id", "text"), "labelled_texts")
    return QualityModel(lambda: ((r.text or "", int(r.quality)) for r in rows.toLocalIterator()))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id and score (0 to 1) of every row of ``docs``; null counts as empty text, which has a score too."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.concatenate([shared.value.score(some) for some in portions(texts)]) if len(texts) else [], dtype=float)

    return docs.select("doc_id", score("text").alias("score"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document: doc_id, held_out, score, predicted."""
    docs = read_documents(spark, folder)
    scored = score_quality(docs, fit(docs, spark.read.parquet(f"{folder}/labels.parquet")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
