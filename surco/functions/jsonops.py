"""JSON value comparison and containment for flat objects.

Values are compared with their JSON type: numbers by value (0 equals 0.0),
strings, booleans and null by type and value, so the string "1.5" never
equals the number 1.5.  Repeated keys use their last value.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from surco.functions.payload import payload_variant_map, variant_is_number


def _matches(v: Column, expected: Any) -> Column:
    kind = F.schema_of_variant(v)
    if expected is None:
        return F.is_variant_null(v)
    if isinstance(expected, bool):
        return (kind == "BOOLEAN") & (F.try_variant_get(v, "$", "boolean") == F.lit(expected))
    if isinstance(expected, (int, float)):
        return variant_is_number(v) & (
            F.try_variant_get(v, "$", "decimal(38,18)") == F.lit(expected).cast("decimal(38,18)"))
    if isinstance(expected, str):
        return (kind == "STRING") & (F.try_variant_get(v, "$", "string") == F.lit(expected))
    return F.to_json(v) == F.lit(json.dumps(expected, separators=(",", ":")))


def json_contains(doc: str | Column, fragment: Mapping[str, Any] | str) -> Column:
    """True when the JSON object ``doc`` holds every pair of the flat ``fragment``."""
    return map_contains(payload_variant_map(doc), fragment)


def map_contains(m: Column, fragment: Mapping[str, Any] | str) -> Column:
    """True when a typed payload map holds every pair of the flat ``fragment``."""
    frag = json.loads(fragment) if isinstance(fragment, str) else dict(fragment)
    cond = m.isNotNull()
    for k, expected in frag.items():
        v = F.try_element_at(m, F.lit(k))
        cond = cond & v.isNotNull() & F.coalesce(_matches(v, expected), F.lit(False))
    return cond


def json_values_differ(a: Column, b: Column) -> Column:
    """Null-safe inequality of two variant values; a missing value counts as JSON null."""
    a_null = a.isNull() | F.is_variant_null(a)
    b_null = b.isNull() | F.is_variant_null(b)
    both_numbers = variant_is_number(a) & variant_is_number(b)
    num_equal = (F.try_variant_get(a, "$", "decimal(38,18)") == F.try_variant_get(b, "$", "decimal(38,18)"))
    text_equal = F.to_json(a) == F.to_json(b)
    equal = (F.when(a_null & b_null, F.lit(True))
             .when(a_null | b_null, F.lit(False))
             .when(both_numbers, F.coalesce(num_equal, text_equal))
             .otherwise(text_equal))
    return ~equal
