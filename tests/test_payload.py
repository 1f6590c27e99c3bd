"""Payload value rules: exact keys, last of repeated keys, numbers and numeric strings."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from surco.functions.jsonops import json_contains
from surco.functions.payload import counted_value, payload_values, with_payload_map

PAYLOADS = [
    ('{"humedad_suelo": 1.5, "bateria": 3}',),
    ('{"humedad_suelo": 1.5, "humedad_suelo": 2.5}',),   # repeated key: last wins
    ('{"humedad_suelo": "4.5"}',),                       # number written as a string counts
    ('{"humedad_suelo": "err"}',),                       # text does not count
    ('{"Humedad_Suelo": 7.0, "humedad_suelo ": 8.0}',),  # case and blanks matter
    ('{"humedad_suelo": true}',),
    ('{"humedad_suelo": 1.0',),                          # cut short: not JSON
    ('[1, 2]',),
]
EXPECTED = [Decimal("1.5"), Decimal("2.5"), Decimal("4.5"), None, None, None, None, None]


def test_struct_values(spark):
    df = spark.createDataFrame(PAYLOADS, "j string")
    got = [r[0] for r in df.select(payload_values("j", ["humedad_suelo"])["humedad_suelo"]).collect()]
    assert got == EXPECTED


def test_map_values_match_struct_values(spark):
    df = with_payload_map(spark.createDataFrame(PAYLOADS, "j string"), "_m", "j")
    got = [r[0] for r in df.select(counted_value(F.col("_m"), "humedad_suelo")).collect()]
    assert got == EXPECTED


def test_repeated_keys_keep_last_in_map(spark):
    df = with_payload_map(spark.createDataFrame([('{"a": 1, "b": 2, "a": 3}',)], "j string"), "_m", "j")
    assert df.select("_m").first()[0] == {"a": "3", "b": "2"}


def test_json_contains_types_and_values(spark):
    rows = [('{"caudal": 0}',), ('{"caudal": 0.0, "x": 1}',), ('{"caudal": "0.0"}',), ('{"caudal": 1, "caudal": 0}',),
            ('{"Caudal": 0}',), ('not json',)]
    df = spark.createDataFrame(rows, "j string")
    got = [r[0] for r in df.select(json_contains("j", {"caudal": 0.0})).collect()]
    assert got == [True, True, False, True, False, False]
    got = [r[0] for r in df.select(json_contains("j", '{"caudal": "0.0"}')).collect()]
    assert got == [False, False, True, False, False, False]
