"""Every operator over odd rows and over an empty table: one result per row, no failure."""

from __future__ import annotations

import os

import pytest

from surco.llm import (byte_pair, exact_dedup, jaccard_join, language_id, license_scan, packing, quality_model,
                       quality_rules, secret_scan, token_counts)
from tests.llm.rows import documents, odd

FILES = os.environ["TOKENIZER_DIR"]
PIECES = f"{FILES}/piece_bpe_32k.model"


def scored(docs):
    labels = docs.sparkSession.createDataFrame([(1, 1), (1, 0), (5, None), (None, 1)], "doc_id long, quality int")
    return quality_model.score_quality(docs, quality_model.fit(docs, labels))


OPERATORS = {
    "encode": lambda d: byte_pair.encode_documents(d, f"{FILES}/word_bpe_49k.json"),
    "encoding digests": lambda d: byte_pair.encoding_digests(d, f"{FILES}/word_bpe_49k.json"),
    "languages": lambda d: language_id.identify(d, language_id.fit(d, PIECES)),
    "token counts": lambda d: token_counts.count_tokens(d, PIECES),
    "secrets": secret_scan.scan,
    "redaction": secret_scan.redact_secrets,
    "licenses": license_scan.scan_licenses,
    "copies": exact_dedup.mark_copies,
    "quality": scored,
    "rules": quality_rules.judge,
    "near copies": jaccard_join.near_copies,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_one_result_per_row(spark, name):
    docs = odd(spark)
    assert OPERATORS[name](docs).count() == docs.count()
    assert OPERATORS[name](docs.where("false")).count() == 0


def test_packing_places_every_row(spark):
    docs = odd(spark)
    packed = packing.pack_documents(docs, PIECES, capacity=1000)
    assert packed.where("part = 0").count() == docs.count()
    assert packed.where("sequence is null").select("n_tokens").distinct().collect()[0][0] == 0
    assert packing.pack_documents(docs.where("false"), PIECES).count() == 0


def test_dropping_copies_keeps_all_columns(spark):
    docs = odd(spark)
    texts = {r.text or "" for r in docs.collect()}
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(texts)
    assert jaccard_join.drop_near_copies(documents(spark, ["a b c d e f", "A b c d e f", "other"])).columns == docs.columns
