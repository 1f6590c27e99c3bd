"""Small hand-built tables for boundary cases (all rows are made up for the tests)."""

from __future__ import annotations

from datetime import datetime, timezone
from decimal import Decimal

from surco.sources.tables import SCHEMAS, Tables


def ts(s: str) -> datetime:
    return datetime.fromisoformat(s).replace(tzinfo=timezone.utc)


def d(x) -> Decimal | None:
    return None if x is None else Decimal(str(x))


def frame(spark, name: str, rows: list[tuple]):
    return spark.createDataFrame(rows, SCHEMAS[name])


def reading(i, dev, when, payload, counter=None, gw=1, rssi=-90, snr=1):
    return (i, dev, gw, ts(when), payload, d(rssi), d(snr), counter if counter is not None else i)


def device(i, tipo=1, eui=None, op="on", link="connected", key="K" * 32):
    names = {1: ("Sonda de humedad", "Suelo"), 2: ("Estación meteorológica", "Meteorológico"),
             3: ("Caudalímetro", "Riego"), 4: ("Sonda multinivel", "Suelo")}
    tipo_n, cat = names.get(tipo, ("Otro", "Otro"))
    return (i, tipo, tipo_n, cat, "F", "M", f"SN-{i}", eui or f"70B3D5{i:010X}", "AE", key, "1111", "2222",
            300, op, link)


def tables(spark, **rows) -> Tables:
    frames = {name: frame(spark, name, r) for name, r in rows.items()}
    for name in SCHEMAS:
        frames.setdefault(name, spark.createDataFrame([], SCHEMAS[name]))
    return Tables.of(spark, **frames)
