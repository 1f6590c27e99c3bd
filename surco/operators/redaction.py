"""A change log whose stored row images expose no secret.

Images are JSON texts that must keep their key order, white space and repeated keys, so
single values are replaced inside the text instead of writing the object anew.
"""

from __future__ import annotations

import re
from json import JSONDecoder
from json.decoder import scanstring

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surco.functions.payload import payload_text_map
from surco.operators.audit import MASK, SENSITIVE, rows_containing
from surco.sources.store import TableStore
from surco.sources.tables import Tables

SPACE = re.compile(r"[ \t\n\r]*")
MASKED = f'"{MASK}"'
IMAGES = ["datos_anteriores", "datos_nuevos"]
decode = JSONDecoder().raw_decode


def members(text: str) -> list[tuple[str, str, int, int]] | None:
    """Key, decoded text, start and end of each top-level value of a JSON object; None for any other text."""
    def after(at: int, sign: str) -> int:
        if text[at:at + 1] != sign:
            raise ValueError(sign)
        return SPACE.match(text, at + 1).end()

    found = []
    try:
        at = after(SPACE.match(text).end(), "{")
        while text[at:at + 1] != "}" or found:
            if found:
                at = after(at, ",")
            key, at = scanstring(text, at + 1 if text[at:at + 1] == '"' else len(text) + 1)
            start = after(SPACE.match(text, at).end(), ":")
            value, end = decode(text, start)
            found.append((key, value if isinstance(value, str) else text[start:end], start, end))
            at = SPACE.match(text, end).end()
            if text[at:at + 1] == "}":
                break
        return found if after(at, "}") == len(text) else None
    except (ValueError, IndexError, RecursionError):
        return None


def redacted(text: str, secrets: list[str]) -> str:
    """``text`` with the mask in place of sensitive keys' values and of values that contain a secret."""
    shows = lambda value: any(s in value for s in secrets)
    found = members(text)
    if found is None:
        return MASKED if shows(text) else text
    for key, value, start, end in reversed(found):
        if key in SENSITIVE or shows(value) or shows(text[start:end]):
            text = text[:start] + MASKED + text[end:]
    return text


def redact_change_log(t: Tables, store: TableStore, least: int = 8) -> DataFrame:
    """Store the whole log with redacted images; return each row's images and whether one changed.

    Sensitive keys are masked whatever their value; other values are masked if they
    contain a device's app_key or a user's password of ``least`` characters or more.
    """
    @F.pandas_udf("string")
    def redact(images: pd.Series, secrets: pd.Series) -> pd.Series:
        return pd.Series([None if i is None else redacted(i, [] if s is None else list(s)) for i, s in zip(images, secrets)], dtype=object)

    log = t.registro_cambios
    secrets = (t.dispositivo.select(F.col("app_key").alias("s")).unionByName(t.usuario.select(F.col("contrasena").alias("s")))
               .where(F.length("s") >= least))
    # values are also searched with their escapes resolved
    texts = F.concat_ws("\n", *IMAGES, *[F.array_join(F.map_values(payload_text_map(i)), "\n") for i in IMAGES])
    shown = rows_containing(log.select("id_registro", texts.alias("_img")), secrets, least)
    shown = shown.groupBy("id_registro").agg(F.collect_set("s").alias("_secrets"))
    masked = (log.join(shown, "id_registro", "left").withColumns({f"_{i}": redact(i, "_secrets") for i in IMAGES})
              .withColumn("enmascarada", ~F.col("_datos_anteriores").eqNullSafe(F.col("datos_anteriores"))
                          | ~F.col("_datos_nuevos").eqNullSafe(F.col("datos_nuevos"))))
    stored = store.write("registro_revisado", masked.select(*[F.col(f"_{c}").alias(c) if c in IMAGES else F.col(c) for c in log.columns], "enmascarada"),
                         keep_schema=True)
    store.write("registro_cambios", stored.drop("enmascarada"), keep_schema=True)
    return stored.select("id_registro", *IMAGES, "enmascarada")
