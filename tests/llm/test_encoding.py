"""Encoding, decoding and word-piece counts against the tokenizers library."""

from __future__ import annotations

import os

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from surco.llm import byte_pair, token_counts

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
LIBRARY = Tokenizer.from_file(FILE)
OWN = byte_pair.load(open(FILE, encoding="utf-8").read())
FIRST, INNER = token_counts.vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
MATCH = token_counts.LongestMatch(FIRST, INNER)
TEXT = st.text(st.characters(max_codepoint=0x24F) | st.sampled_from("ΑΣσ中文​ 😀'"), max_size=80)


def check(text: str) -> None:
    ids = LIBRARY.encode(text, add_special_tokens=False).ids
    assert next(OWN.encode([text])) == (" ".join(map(str, ids)), LIBRARY.decode(ids, skip_special_tokens=False), len(ids))


@settings(max_examples=300, deadline=None)
@given(TEXT)
def test_same_ids_and_decoded_text(text):
    check(text)


def test_special_tokens_long_words_and_white_space():
    for text in ("", "a<|endoftext|>b <|startoftext|><|endoftext", "it's I'LL x'd 12³", "\x1c a\x1d\x85b", "x" * 64, "x" * 65,
                 "abcdefgh" * 500, "İstanbul ΟΔΟΣ Straße"):
        check(text)


def test_long_words_are_forgotten():
    next(OWN.encode(["(" + "ab" * 2500 + ") " + "é" * 40 + " <|endoftext|>" + "cd" * 2500]))
    assert max(len(w.encode()) for w in OWN.known) <= byte_pair.TOGETHER and not OWN.long


def word_pieces() -> Tokenizer:
    vocabulary: dict[str, int] = {}
    for piece in ["[UNK]", *FIRST, *("##" + p for p in INNER)]:
        vocabulary.setdefault(piece, len(vocabulary))
    library = Tokenizer(models.WordPiece(vocabulary, unk_token="[UNK]", max_input_chars_per_word=10 ** 9))
    library.pre_tokenizer = pre_tokenizers.Sequence([
        pre_tokenizers.WhitespaceSplit(), pre_tokenizers.Split(Regex(r"\w+|[^\w\s]"), "removed", invert=True)])
    return library


WORD_PIECES = word_pieces()


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("abcdefgheinorstu ABC.,'é中~"), max_size=80))
def test_word_piece_count_equals_greedy_pieces(text):
    assert MATCH.text(text)[1] == len(WORD_PIECES.encode(text).ids)


def test_unknown_word_is_one_token():
    assert token_counts.LongestMatch(["ab"], ["c"]).text("abcc abx ab") == (3, 5, 1)
