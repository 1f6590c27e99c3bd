"""Byte-pair encoding and decoding of whole texts with a public word-level vocabulary.

The merges of a word are found with a segment tree over its adjacent pairs.
A leaf holds the pair's merge rank and position, an inner node the smaller of
its children, so the root is always the leftmost pair of lowest rank.  A merge
changes three leaves, each updated in logarithmic time; the word is encoded
once the root is empty.  Words of ordinary length are encoded together, one tree
per row of an array; a word of a million characters has a tree to itself.  Words
repeat, so each task remembers those it has encoded.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surco.llm.documents import portions, read_documents

NONE = 1 << 62  # a leaf without a mergeable pair
SHIFT = 32  # a key is rank << SHIFT | position
POSITION = (1 << SHIFT) - 1
REMEMBERED = 600_000  # chunks of text kept per task; they are encoded again when they return later
BATCH = 2048  # words encoded together, so that their trees fit a processor cache
TOGETHER = 64  # longest word, in bytes, that is encoded together with others; longer ones are not remembered


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves; the others take the
    characters from U+0100 on, in order.
    """
    spare = iter(range(256, 512))
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class WordBytePairs:
    """Encoder and decoder for a tokenizer file whose words end in a suffix.

    Texts are normalised as the file says: NFC, white space as one space,
    lower case per character.  Special tokens written in a text are kept whole.
    """

    def __init__(self, definition: str):
        d = json.loads(definition)
        model = d["model"]
        self.vocab = model["vocab"]
        self.suffix = model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in d["added_tokens"]}
        self.names = {i: s for s, i in (self.vocab | self.special).items()}
        self.merged = np.array([self.vocab[a + b] for a, b in model["merges"]])
        self.ranks = {self.vocab[a] << SHIFT | self.vocab[b]: rank << SHIFT for rank, (a, b) in enumerate(model["merges"])}
        self.pairs = np.array(sorted(self.ranks))
        self.pair_ranks = np.array([self.ranks[p] for p in self.pairs.tolist()])
        split = d["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = regex.compile(split)
        self.parts = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.spaces = regex.compile(r"\s+")
        self.separators = re.compile("[\x1c-\x1f]")
        letters = byte_letters()
        self.inside = np.array([self.vocab[c] for c in letters])
        self.ending = np.array([self.vocab[c + self.suffix] for c in letters])
        self.known: dict[str, tuple[str, str, int]] = {}
        self.long: list[str] = []  # words to forget once their texts are encoded

    def merge(self, ids: list[int]) -> list[int]:
        """Apply all merges to the symbols of one word."""
        n = len(ids)
        if n < 2:
            return ids
        rank_of, merged = self.ranks.get, self.merged.tolist()
        size = 1 << (n - 2).bit_length()
        tree = [NONE] * size
        tree += [rank_of(a << SHIFT | b, NONE) | i for i, (a, b) in enumerate(zip(ids, ids[1:]))]
        tree += [NONE] * (2 * size - len(tree))
        for i in range(size - 1, 0, -1):
            a, b = tree[2 * i], tree[2 * i + 1]
            tree[i] = a if a < b else b
        after, before = list(range(1, n + 2)), list(range(-1, n))
        while (root := tree[1]) < NONE:
            i = root & POSITION
            gone, left = after[i], before[i]
            after[i] = right = after[gone]
            before[right] = i
            ids[i] = new = merged[root >> SHIFT]
            ids[gone] = -1
            changed = [(i, rank_of(new << SHIFT | ids[right], NONE) | i if right < n else NONE)]
            if right < n:
                changed.append((gone, NONE))
            if left >= 0:
                changed.append((left, rank_of(ids[left] << SHIFT | new, NONE) | left))
            for leaf, key in changed:
                at = size + leaf
                while tree[at] != key:
                    tree[at] = key
                    if at == 1:
                        break
                    other = tree[at ^ 1]
                    if other < key:
                        key = other
                    at >>= 1
        return [x for x in ids if x >= 0]

    def rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Shifted merge rank of each pair of ids, ``NONE`` if it can't merge."""
        pair = a << SHIFT | b
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where((self.pairs[at] == pair) & (a >= 0) & (b >= 0), self.pair_ranks[at], NONE)

    def merge_together(self, ids: np.ndarray) -> np.ndarray:
        """Apply all merges to words of up to n - 1 symbols, n a power of two; unused places and merged symbols hold -1."""
        count, n = ids.shape
        tree = np.full((count, 2 * n), NONE)
        place = np.arange(n - 1)
        tree[:, n:-1] = self.rank(ids[:, :-1], ids[:, 1:]) | place
        for k in range(n - 1, 0, -1):
            tree[:, k] = np.minimum(tree[:, 2 * k], tree[:, 2 * k + 1])
        after = np.tile(np.minimum(np.arange(1, n + 1), n - 1), (count, 1))
        before = np.tile(np.arange(-1, n - 1), (count, 1))
        rows = np.arange(count)
        while True:
            root = tree[rows, 1]
            rows, root = rows[root < NONE], root[root < NONE]
            if not len(rows):
                return ids
            i = root & POSITION
            gone, left = after[rows, i], before[rows, i]
            right = after[rows, gone]
            after[rows, i], before[rows, right] = right, i
            ids[rows, i] = new = self.merged[root >> SHIFT]
            ids[rows, gone] = -1
            tree[rows, n + i] = self.rank(new, ids[rows, right]) | i
            tree[rows, n + gone] = NONE
            first = left < 0
            left = np.where(first, i, left)
            tree[rows, n + left] = np.where(first, tree[rows, n + i], self.rank(ids[rows, left], new) | left)
            for leaf in (i, gone, left):
                at = (n + leaf) >> 1
                while at[0]:
                    tree[rows, at] = np.minimum(tree[rows, 2 * at], tree[rows, 2 * at + 1])
                    at = at >> 1

    def entry(self, ids: list[int]) -> tuple[str, str, int]:
        """Ids and decoded text, each token ending in a space, and the number of ids."""
        return "".join([f"{i} " for i in ids]), "".join([f"{self.names[i]} " for i in ids]), len(ids)

    def learn_words(self, words: list[str]) -> None:
        """Remember the entries of words that are new."""
        by_width: dict[int, list[tuple[str, bytes]]] = {}
        for word in words:
            raw = word.encode("utf-8")
            if len(raw) <= TOGETHER:
                by_width.setdefault(1 << len(raw).bit_length(), []).append((word, raw))
            else:
                codes = np.frombuffer(raw, dtype=np.uint8)
                self.long.append(word)
                self.known[word] = self.entry(self.merge([*self.inside[codes[:-1]].tolist(), int(self.ending[codes[-1]])]))
        batches = [(width, some[k:k + BATCH]) for width, some in by_width.items() for k in range(0, len(some), BATCH)]
        for width, some in batches:
            codes = np.frombuffer(b"".join([raw.ljust(width, b"\0") for _, raw in some]), dtype=np.uint8).reshape(-1, width)
            last = np.array([len(raw) - 1 for _, raw in some])[:, None]
            place = np.arange(width)
            ids = np.where(place < last, self.inside[codes], np.where(place == last, self.ending[codes], -1))
            for (word, _), row in zip(some, self.merge_together(ids).tolist()):
                self.known[word] = self.entry([i for i in row if i >= 0])

    def chunks(self, text: str) -> Iterator[list[str]]:
        """The normalised text cut at white space, special tokens in lists of their own, after a space.

        The space tells them from ordinary text that looks like one once it is in lower case.
        No word of the vocabulary's split pattern reaches over white space.
        """
        parts = self.parts.split(text) if "<|" in text else [text]
        for k, part in enumerate(parts):
            if k % 2:
                yield [" " + part]
                continue
            if not part.isascii():
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ")
            part = part.lower()
            # str.split also cuts at four control characters that the pattern keeps
            yield self.spaces.split(part) if self.separators.search(part) else part.split()

    def learn(self, chunks: set[str]) -> None:
        """Remember the entries of chunks that are new."""
        words = {c: [c] if c.isalpha() else self.words.findall(c) for c in chunks if c[:1] != " "}
        self.known |= {c: self.entry([self.special[c[1:]]]) for c in chunks if c[:1] == " "}
        self.learn_words(list({w for some in words.values() for w in some if w not in self.known}))
        for chunk, some in words.items():
            if chunk not in self.known:
                ids, decoded, counts = zip(*[self.known[w] for w in some]) if some else ((), (), ())
                self.known[chunk] = "".join(ids), "".join(decoded), sum(counts)

    def encode(self, texts: list[str]) -> Iterator[tuple[str, str, int]]:
        """Per text its ids, joined by spaces, its decoded text and the number of ids.

        The file names no way of joining tokens, so the decoded text has a space between them.
        """
        known = self.known
        if len(known) > REMEMBERED:
            known.clear()
        found, missing = [], {}
        for n, text in enumerate(texts):
            chunks = [c for some in self.chunks(text) for c in some]
            entries = list(map(known.get, chunks))
            if None in entries:
                missing[n] = [(i, chunks[i]) for i, e in enumerate(entries) if e is None]
            found.append(entries)
        new = {c for places in missing.values() for _, c in places}
        self.learn(new)
        for n, places in missing.items():
            for i, chunk in places:
                found[n][i] = known[chunk]
        for long in [*self.long, *(c for c in new if len(c.encode("utf-8")) > TOGETHER)]:
            known.pop(long, None)
        self.long.clear()
        for entries in found:
            ids, decoded, counts = zip(*entries) if entries else ((), (), ())
            yield "".join(ids)[:-1], "".join(decoded)[:-1], sum(counts)


@lru_cache(maxsize=2)
def load(definition: str) -> WordBytePairs:
    return WordBytePairs(definition)


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """doc_id, n_tokens, ids (decimal, joined by spaces) and decoded text of every row of ``docs``.

    Null text counts as empty, which has no tokens; repeated rows each give a
    row; columns other than doc_id and text are not read.
    """
    definition = docs.sparkSession.sparkContext.broadcast(open(tokenizer_file, encoding="utf-8").read())

    @F.pandas_udf("ids string, decoded string, n_tokens long")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        coder = load(definition.value)
        for texts in batches:
            yield pd.DataFrame([e for some in portions(texts) for e in coder.encode(some)],
                               columns=["ids", "decoded", "n_tokens"])

    return docs.select("doc_id", encode("text").alias("e")).select("doc_id", "e.n_tokens", "e.ids", "e.decoded")


def encoding_digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Like ``encode_documents``, with the SHA-256 of ids and decoded text in their place, made where they are encoded."""
    definition = docs.sparkSession.sparkContext.broadcast(open(tokenizer_file, encoding="utf-8").read())

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        coder, sha = load(definition.value), lambda x: hashlib.sha256(x.encode("utf-8")).hexdigest()
        for texts in batches:
            yield pd.DataFrame([(n, sha(ids), sha(decoded)) for some in portions(texts) for ids, decoded, n in coder.encode(some)],
                               columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", encode("text").alias("e")).select("doc_id", "e.*")


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of the encoded and decoded text of every document."""
    return encoding_digests(read_documents(spark, folder), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
