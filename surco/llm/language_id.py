"""Language identification with piece probabilities summed over all segmentations.

The pieces come from a fixed public vocabulary.  Each language has a
probability for every piece; a word's probability is the sum over all ways to
cut it into pieces, which a forward pass computes position by position.  The
piece probabilities are learned by expectation maximisation over the same
segmentations, from a bounded sample of labelled documents.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from surco.llm.documents import held_out, portions, read_documents

WORD_START = "▁"
SPAN = 32  # characters after which probabilities are scaled, so that none underflows
TOGETHER = 1 << 16  # characters of the words that are scored at a time
SAMPLE = 400  # labelled documents per language that the probabilities are learned from
ROUNDS = 3  # of expectation maximisation
SMOOTHING = 0.01  # added to every piece's expected count
REMEMBERED = 500_000  # words whose scores a task keeps
WORSE = 1.5  # log score per letter that a text may lose against the labelled texts of its language
ODD_WORDS = 20.0  # log score that a text may lose besides, so that a name or two do not reject a short one
BASE = np.uint64(1_000_003)
LETTERS = re.compile(r"[^\W\d_]+")


def vocabulary(model_file: str) -> list[str]:
    """The lower-case letter pieces of a sentencepiece model."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    return [p for p in pieces if p == p.lower() and p.lstrip(WORD_START).isalpha()]


def characters(words: list[str]) -> np.ndarray:
    """Code points of the words, one row each, zero after the end."""
    width = max(map(len, words))
    return np.array(words, dtype=f"U{width}").view(np.uint32).reshape(len(words), width).astype(np.uint64)


def batches(words: list[str]) -> Iterator[np.ndarray]:
    """Places of the words, shorter ones first, in batches of bounded size (one word at least)."""
    lengths = np.array(list(map(len, words)), dtype=np.int64)
    order, first = np.argsort(lengths, kind="stable"), 0
    while first < len(order):
        some = order[first:first + TOGETHER]
        some = some[:max(1, np.count_nonzero(lengths[some] * np.arange(1, len(some) + 1) <= TOGETHER))]
        yield some
        first += len(some)


def has_letters(words: list[str]) -> bool:
    return any(map(str.isalpha, "".join(words)))


class PieceModel:
    """Piece probabilities per language; ``languages`` is sorted and may be empty."""

    def __init__(self, pieces: list[str], languages: list[str]):
        self.languages = languages
        self.longest = max(map(len, pieces), default=1)
        keys = np.array([self._key(p) for p in pieces], dtype=np.uint64)
        self.keys = np.sort(keys)
        n = len(self.keys)
        self.none, self.unknown = n, n + 1  # rows for "not a piece" and for a letter without a piece
        self.p = np.full((n + 2, len(languages)), 1 / (n + 1))
        self.p[self.none] = 0
        self.typical = np.zeros(len(languages))  # log score per letter of the labelled texts, each in its language
        self.known: dict[str, int] = {}
        self.scores = np.zeros((0, len(languages)))

    @staticmethod
    def _key(piece: str) -> np.uint64:
        key = 0
        for c in piece:
            key = (key * int(BASE) + ord(c)) % (1 << 64)
        return np.uint64(key)

    def pieces(self, codes: np.ndarray) -> list[np.ndarray]:
        """Per piece length, the piece row that starts at each character of each word."""
        found, key = [], np.zeros_like(codes)
        for length in range(1, min(self.longest, codes.shape[1]) + 1):
            key = key[:, :codes.shape[1] - length + 1] * BASE + codes[:, length - 1:]
            at = np.minimum(np.searchsorted(self.keys, key), self.none - 1)
            rows = np.where(self.keys[at] == key, at, self.unknown if length == 1 else self.none)
            found.append(rows)
        return found

    def log_scores(self, words: list[str]) -> np.ndarray:
        """Log probability of each word in each language: all ways to cut it, summed position by position."""
        out, marked = np.zeros((len(words), len(self.languages))), [WORD_START + w for w in words]
        for some in batches(marked):
            codes = characters([marked[i] for i in some])
            found, lengths = self.pieces(codes), np.array([len(marked[i]) for i in some])
            recent, scale = [np.ones((len(some), len(self.languages)))], 0.0  # sums up to the latest positions
            for end in range(1, codes.shape[1] + 1):
                here = recent[-1] * self.p[found[0][:, end - 1]]
                for length in range(2, min(end, self.longest) + 1):
                    rows = found[length - 1][:, end - length]
                    use = np.flatnonzero(rows != self.none)
                    here[use] += recent[-length][use] * self.p[rows[use]]
                recent = [*recent[1 - self.longest:], here] if self.longest > 1 else [here]
                done = lengths == end
                if done.any():
                    out[some[done]] = (np.log(np.maximum(here, 1e-300)) + scale)[done]
                if end % SPAN == 0:
                    here = np.where(lengths[:, None] > end, here, 1.0)
                    recent, scale = [r / here for r in recent], scale + np.log(here)
        return out

    def learn(self, counts: list[Counter]) -> None:
        """One round of expectation maximisation over each language's word counts."""
        expected = np.full_like(self.p, SMOOTHING)
        with np.errstate(divide="ignore"):
            logs = np.log(self.p)
        for language, words in enumerate(counts):
            log_p, marked = logs[:, language], [WORD_START + w for w in sorted(words)]
            for some in batches(marked):
                codes = characters([marked[i] for i in some])
                width, found, own = codes.shape[1], self.pieces(codes), np.arange(len(some))
                lengths, times = np.array([len(marked[i]) for i in some]), np.array([words[marked[i][1:]] for i in some])
                # log sums over all ways to cut what lies before and behind each position
                ahead, behind = (np.full((width + 1, len(some)), -np.inf) for _ in range(2))
                ahead[0], behind[lengths, own] = 0, 0
                steps = [(start, length) for start in range(width) for length in range(1, min(width - start, self.longest) + 1)]
                cuts = [(start, length, use, found[length - 1][use, start]) for start, length in steps
                        if len(use := np.flatnonzero(found[length - 1][:, start] != self.none))]
                for start, length, use, rows in cuts:
                    ahead[start + length, use] = np.logaddexp(ahead[start + length, use], ahead[start, use] + log_p[rows])
                for start, length, use, rows in reversed(cuts):
                    behind[start, use] = np.logaddexp(behind[start, use], behind[start + length, use] + log_p[rows])
                for start, length, use, rows in cuts:
                    share = np.exp(ahead[start, use] + log_p[rows] + behind[start + length, use] - behind[0, use])
                    np.add.at(expected[:, language], rows, share * times[use])
        expected[self.none] = 0
        self.p = expected / expected.sum(axis=0)

    def measure(self, counts: list[Counter]) -> None:
        """Set ``typical`` from each language's word counts."""
        for language, words in enumerate(counts):
            listed = sorted(words)
            if listed:
                times = np.array([words[w] for w in listed])
                self.typical[language] = times @ self.log_scores(listed)[:, language] / (times @ np.array(list(map(len, listed))))

    def texts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Log score per text and language, and its number of letters."""
        split = [LETTERS.findall(t.lower()) for t in texts]
        if len(self.known) > REMEMBERED:
            self.known, self.scores = {}, self.scores[:0]
        new = sorted(w for w in {w for words in split for w in words} if w not in self.known)
        if new:
            self.known |= {w: i for i, w in enumerate(new, len(self.scores))}
            self.scores = np.concatenate([self.scores, self.log_scores(new)])
        out = np.array([self.scores[[self.known[w] for w in words]].sum(axis=0) for words in split])
        return out, np.array([sum(map(len, words)) if has_letters(words) else 0 for words in split])


def labelled_sample(docs: DataFrame, per_language: int) -> DataFrame:
    """lang and text of at most ``per_language`` training documents per language, chosen by a hash of their id."""
    learned = docs.where(F.col("lang").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", "lang", F.xxhash64("doc_id").alias("hash"))
    # of a large language only ids with a small hash are ranked, a few times as many as are wanted
    share = learned.groupBy("lang").agg((F.lit(4.0 * per_language) / F.count("*")).alias("share"))
    few = learned.join(share, "lang").where(F.pmod("hash", F.lit(1 << 30)) < F.col("share") * (1 << 30))
    order = W.partitionBy("lang").orderBy(F.pmod("hash", F.lit(1 << 30)), "hash", "doc_id")
    chosen = few.select("doc_id", "lang", F.row_number().over(order).alias("place")).where(F.col("place") <= per_language)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("lang", "text")


def fit(docs: DataFrame, model_file: str, per_language: int = SAMPLE) -> PieceModel:
    """Learn piece probabilities from at most ``per_language`` labelled documents of each language."""
    counts: dict[str, Counter] = {}
    for row in labelled_sample(docs, per_language).toLocalIterator():
        counts.setdefault(row.lang, Counter()).update(LETTERS.findall((row.text or "").lower()))
    model = PieceModel(vocabulary(model_file), sorted(counts))
    for _ in range(ROUNDS):
        model.learn([counts[x] for x in model.languages])
    model.measure([counts[x] for x in model.languages])
    return model


def identify(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Every row of ``docs`` as struct ``doc``, with lang_pred, score and fits.

    ``score`` is the posterior probability of the predicted language, all
    languages being equally likely before.  A text that is null or has no
    letter gets ``und`` and 0; so does every text if nothing was learned.  Of
    languages that tie, the first in alphabetical order wins.  The score only
    compares the learned languages; ``fits`` tells whether the text is about as
    likely in the predicted one as that language's labelled texts.  If nothing
    was learned, every text with a letter fits.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, fits boolean")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        m = shared.value
        for texts in batches:
            names, scores, fits = [], [], []
            for some in portions(texts):
                if not m.languages:
                    names += ["und"] * len(some)
                    scores += [0.0] * len(some)
                    fits += [has_letters(LETTERS.findall(t)) for t in some]
                    continue
                logs, letters = m.texts(some)
                lettered, best = letters > 0, logs.argmax(axis=1)
                share = 1 / np.exp(logs - logs.max(axis=1, keepdims=True)).sum(axis=1)
                names += [m.languages[b] if ok else "und" for b, ok in zip(best, lettered)]
                scores += list(np.where(lettered, share, 0.0))
                fits += list(lettered & (logs.max(axis=1) >= letters * (m.typical[best] - WORSE) - ODD_WORDS))
            yield pd.DataFrame({"lang_pred": names, "score": scores, "fits": fits})

    return docs.select(F.struct("*").alias("doc"), predict("text").alias("l")).select("doc", "l.*")


def default_model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document: doc_id, held_out, lang_pred, score."""
    docs = read_documents(spark, folder)
    found = identify(docs.select("doc_id", "text"), fit(docs, default_model_file()))
    return found.select("doc.doc_id", held_out(F.col("doc.doc_id")).alias("held_out"), "lang_pred", "score")
