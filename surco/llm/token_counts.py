"""Word-piece token counts without building the pieces.

Greedy longest-match word pieces are counted in one pass over each word.  The
vocabulary is a trie; where a word leaves the trie, a failure link leads to
the node that holds the characters not yet covered, and a count stored with
the link says how many tokens were completed on the way.
"""

from __future__ import annotations

import os
import re
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surco.llm.documents import read_documents

WORD_START = "▁"
WORD, REST = 0, 1  # the roots for pieces that start a word and for pieces inside one
REMEMBERED = 400_000  # chunks between white space whose counts a task keeps
LONGEST_REMEMBERED = 64
WORDS = re.compile(r"\w+|[^\w\s]")


class LongestMatch:
    """Automaton over pieces that start a word (``first``) and pieces that go on inside it (``inner``)."""

    def __init__(self, first: list[str], inner: list[str]):
        self.children: list[dict[str, int]] = [{}, {}]
        ends = set()
        for root, pieces in ((WORD, first), (REST, inner)):
            for piece in pieces:
                node = root
                for c in piece:
                    if c not in self.children[node]:
                        self.children[node][c] = len(self.children)
                        self.children.append({})
                    node = self.children[node][c]
                ends.add(node)
        self.link, self.popped = [-1] * len(self.children), [0] * len(self.children)
        todo = deque([WORD, REST])
        while todo:
            parent = todo.popleft()
            for c, node in self.children[parent].items():
                todo.append(node)
                if node in ends:
                    self.link[node], self.popped[node] = REST, 1
                    continue
                at, count = self.link[parent], self.popped[parent]
                while at >= 0 and c not in self.children[at]:
                    count += self.popped[at]
                    at = self.link[at]
                if at >= 0:
                    self.link[node], self.popped[node] = self.children[at][c], count
        self.known: dict[str, tuple[int, int, int]] = {}

    def pieces(self, word: str) -> int:
        """Number of pieces of a word, 0 if the vocabulary can't cover it."""
        children, link, popped = self.children, self.link, self.popped
        node, count = WORD, 0
        for c in word:
            while c not in children[node]:
                if link[node] < 0:
                    return 0
                count += popped[node]
                node = link[node]
            node = children[node][c]
        while node != REST:
            if link[node] < 0:
                return 0
            count += popped[node]
            node = link[node]
        return count

    def chunk(self, chunk: str) -> tuple[int, int, int]:
        """Words, tokens and unknown words of a text without white space."""
        counts = [self.pieces(w) for w in WORDS.findall(chunk)]
        unknown = counts.count(0)
        entry = len(counts), sum(counts) + unknown, unknown
        if len(chunk) <= LONGEST_REMEMBERED:
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            self.known[chunk] = entry
        return entry

    def text(self, text: str) -> tuple[int, int, int]:
        known = self.known
        found = [known.get(c) or self.chunk(c) for c in text.split()]
        return tuple(map(sum, zip(*found))) if found else (0, 0, 0)


def vocabulary(model_file: str) -> tuple[list[str], list[str]]:
    """Pieces of a sentencepiece model that start a word, and all pieces that may follow inside one."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    inner = [p for p in pieces if WORD_START not in p]
    first = [p[1:] for p in pieces if p.startswith(WORD_START) and WORD_START not in p[1:] and len(p) > 1]
    return first + [p for p in inner if len(p) == 1], inner


@lru_cache(maxsize=2)
def automaton(first: tuple[str, ...], inner: tuple[str, ...]) -> LongestMatch:
    return LongestMatch(list(first), list(inner))


def count_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """Every row of ``docs`` as struct ``doc``, with n_words, n_tokens and n_unknown.

    Words are runs of word characters and single punctuation marks.  A word
    that the vocabulary can't cover is one unknown token.  Null and empty
    texts have zero of each.
    """
    pieces = docs.sparkSession.sparkContext.broadcast(tuple(map(tuple, vocabulary(model_file))))

    @F.pandas_udf("n_words long, n_tokens long, n_unknown long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        match = automaton(*pieces.value)
        for texts in batches:
            yield pd.DataFrame([match.text(t or "") for t in texts], columns=["n_words", "n_tokens", "n_unknown"])

    return docs.select(F.struct("*").alias("doc"), count("text").alias("c")).select("doc", "c.*")


def default_model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Word-piece token count of every document, for budgeting and for packing."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    return count_tokens(docs, default_model_file()).select("doc.doc_id", "n_words", "n_tokens", "n_unknown")
