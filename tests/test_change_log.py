"""Rebuilding and redacting the change log; all rows, keys and secrets are made up for the test."""

from __future__ import annotations

import json

from surco.operators import audit, redaction
from surco.sources.store import TableStore
from tests.frames import device, tables, ts

SECRET = "Made/up-key-0001"


def log(i, when, op, key, new=None, old=None, tabla="regla_alarma"):
    return (i, ts(f"2025-11-{when}:00:00"), "rol", 7, None, tabla, op, key, old, new, None)


def test_state_follows_deletions_truncations_and_equal_keys(spark):
    rows = [
        log(1, "01T10", "INSERT", '{"a": 1, "b": "x"}', "first"), log(2, "01T10", "UPDATE", '{"b":"x","a":1.0}', "second"),
        log(3, "02T10", "INSERT", '{"a":2}', "gone"), log(4, "03T10", "DELETE", '{"a": 2}'),
        log(5, "02T10", "INSERT", '{"a":"1","b":"x"}', "text is no number"), log(6, "02T10", "INSERT", "plain", "as stored"),
        log(7, "02T11", "INSERT", "plain ", "other text"), log(8, "04T10", "INSERT", None, "no record"),
        log(9, "02T10", "INSERT", '{"a":1}', "emptied", tabla="lote"), log(10, "03T10", "TRUNCATE", None, tabla="lote"),
        log(11, "03T10", "INSERT", '{"a":1}', "same instant, later row", tabla="lote"), log(12, "20T10", "UPDATE", '{"a":1,"b":"x"}', "too late")]
    found = {(r.tabla, r.id_registro, r.datos) for r in audit.config_state_at(tables(spark, registro_cambios=rows)).collect()}
    assert found == {("regla_alarma", 2, "second"), ("regla_alarma", 5, "text is no number"), ("regla_alarma", 6, "as stored"),
                     ("regla_alarma", 7, "other text"), ("lote", 11, "same instant, later row")}


def test_only_exposing_values_are_rewritten():
    image = '{ "app_key" : null,"n":1.50, "x": "see ' + SECRET + '!",\n "x":[1, {"app_key": 2}], "x": {"k": "' + SECRET + '"}, "at\\u005fpin":"***" }'
    expected = '{ "app_key" : "***","n":1.50, "x": "***",\n "x":[1, {"app_key": 2}], "x": "***", "at\\u005fpin":"***" }'
    assert redaction.redacted(image, [SECRET]) == expected == redaction.redacted(expected, [SECRET])
    assert redaction.redacted(json.dumps({"a": SECRET}).replace("/", "\\/"), [SECRET]) == '{"a": "***"}'
    for text in ("", "{}", " { } ", "[1]", '{"a":1', '{"a" 1}', '{"a":1,}', '{a:1}', '{"a":1} x', "null", "{" * 5000):
        assert redaction.redacted(text, [SECRET]) == text
        if not redaction.members(text):
            assert redaction.redacted(text + SECRET, [SECRET]) == '"***"'


def test_a_second_redaction_changes_nothing(spark):
    escaped = '{"nota":"' + SECRET.replace("/", "\\/") + '"}'
    rows = [log(1, "01T10", "UPDATE", "k", '{"app_key":"old"}', '{"nota":"' + SECRET + '"}'), log(2, "01T10", "UPDATE", "k", escaped, None),
            log(3, "01T10", "INSERT", "k", "broken " + SECRET, '{"a": 1}'), log(4, "01T10", "INSERT", "k", '{"nota":"made/up-key-0001"}', "")]
    t = tables(spark, registro_cambios=rows, dispositivo=[device(1, key=SECRET), device(2, key="short")])
    store = TableStore.fresh(spark, "redaction")
    found = {r.id_registro: (r.datos_nuevos, r.datos_anteriores, r.enmascarada) for r in redaction.redact_change_log(t, store).collect()}
    assert found == {1: ('{"app_key":"***"}', '{"nota":"***"}', True), 2: ('{"nota":"***"}', None, True),
                     3: ('"***"', '{"a": 1}', True), 4: ('{"nota":"made/up-key-0001"}', "", False)}
    log_again = store.read("registro_cambios", t.registro_cambios.schema)
    assert log_again.columns == t.registro_cambios.columns
    again = redaction.redact_change_log(t.with_table("registro_cambios", log_again), TableStore.fresh(spark, "redaction"))
    assert again.where("enmascarada").count() == 0
