"""Reading payloads: JSON objects whose keys vary by device type.

A payload value *counts* when its key is present exactly (case and blanks
matter) and holds a JSON number or a string holding a number.  When a key is
given twice the last value counts.  Values are read as ``decimal(18,6)``.

All helpers are built-in expressions, so they stay inside whole-stage code
generation; the payload is parsed once per row, below any join.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

VALUE = T.DecimalType(18, 6)
_TEXT_MAP = T.MapType(T.StringType(), T.StringType())
_VARIANT_MAP = T.MapType(T.StringType(), T.VariantType())

# Payload keys each device type sends (id_tipo -> keys); every type also sends bateria.
EXPECTED_KEYS: dict[int, list[str]] = {
    1: ["humedad_suelo", "temperatura_suelo", "conductividad_electrica"],
    2: ["temperatura", "humedad_relativa", "velocidad_viento", "radiacion_solar", "precipitaciones"],
    3: ["caudal"],
    4: ["humedad_n1", "humedad_n2", "humedad_n3", "humedad_n4", "humedad_n5", "humedad_n6",
        "temperatura_suelo"],
}
COMMON_KEYS = ["bateria"]



def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def payload_values(payload: str | Column, keys: Iterable[str]) -> Column:
    """Struct of the counted values of known keys (null where a key does not count).

    Parsing into a struct keeps only the listed keys, matches them exactly and
    lets the last of repeated keys win.
    """
    keys = list(keys)
    schema = T.StructType([T.StructField(k, T.StringType(), True) for k in keys])
    parsed = F.from_json(_col(payload), schema)
    return F.struct(*[parsed[k].try_cast(VALUE).alias(k) for k in keys])


def payload_value(payload: str | Column, key: str) -> Column:
    """Counted value of one known key."""
    return payload_values(payload, [key])[key]


def _last_wins(m: Column) -> Column:
    """``m`` without earlier copies of repeated keys; ``m`` itself when no key repeats.

    ``m`` should be a column reference: the lambda re-reads it per element.
    """
    keys = F.map_keys(m)
    entries = F.map_entries(m)
    dedup = F.map_from_entries(F.filter(
        entries,
        lambda e, i: ~F.exists(
            F.slice(entries, i + 2, F.greatest(F.size(entries), F.lit(1))),
            lambda later: later["key"] == e["key"],
        ),
    ))
    return F.when(F.size(keys) == F.size(F.array_distinct(keys)), m).otherwise(dedup)


def with_payload_map(df: DataFrame, name: str = "_p", src: str = "valores_medidos",
                     typed: bool = False) -> DataFrame:
    """Add the payload as a map, parsed once per row; repeated keys keep the last value.

    ``typed`` gives ``map<string,variant>`` (JSON types kept), otherwise
    ``map<string,string>`` (numbers keep their text, strings their content).
    A payload that is not a JSON object gives null.
    """
    raw = f"{name}_raw"
    schema = _VARIANT_MAP if typed else _TEXT_MAP
    return (df.withColumn(raw, F.from_json(F.col(src), schema))
            .withColumn(name, _last_wins(F.col(raw)))
            .drop(raw))


def payload_text_map(payload: str | Column) -> Column:
    """Column form of the text map, for small tables (parses inside the expression)."""
    return _last_wins(F.from_json(_col(payload), _TEXT_MAP))


def payload_variant_map(payload: str | Column) -> Column:
    """Column form of the typed map, for small tables such as the change log."""
    return _last_wins(F.from_json(_col(payload), _VARIANT_MAP))


def counted_value(text_map: Column, key: str | Column) -> Column:
    """Counted value of a key looked up in a ``payload_text_map``."""
    k = F.lit(key) if isinstance(key, str) else key
    return F.try_element_at(text_map, k).try_cast(VALUE)


def counted_entries(text_map: Column) -> Column:
    """Array of ``struct(clave, valor)`` for every key whose value counts."""
    typed = F.transform(
        F.map_entries(text_map),
        lambda e: F.struct(e["key"].alias("clave"), e["value"].try_cast(VALUE).alias("valor")),
    )
    return F.filter(typed, lambda e: e["valor"].isNotNull())


def is_json_object(payload: str | Column) -> Column:
    """True when the text parses as a JSON object."""
    return F.from_json(_col(payload), _TEXT_MAP).isNotNull()


def variant_is_number(v: Column) -> Column:
    """True when a variant holds a JSON number (its JSON text starts with a digit or '-')."""
    return F.substring(F.to_json(v), 1, 1).isin(list("-0123456789"))
