"""Row comparison between Spark results and DuckDB statements."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path

import duckdb

TABLES = ["campo", "lote", "sector", "pivote", "asignacion_pivote", "dispositivo", "instalacion_dispositivo",
          "medicion", "uplink", "regla_alarma", "usuario", "registro_cambios"]


def duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(folder) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def key(row):
    return tuple((x is None, str(x)) for x in row)


def spark_rows(df):
    return [df.columns, [tuple(r) for r in df.collect()]]


def assert_same(spark_df, folder: str, sql: str, ordered: bool = False):
    names, expected = duck_rows(folder, sql)
    got_names, got = spark_rows(spark_df)
    assert got_names == names, (got_names, names)
    e = [tuple(norm(v) for v in r) for r in expected]
    g = [tuple(norm(v) for v in r) for r in got]
    assert len(g) == len(e), (len(g), len(e))
    if not ordered:
        e, g = sorted(e, key=key), sorted(g, key=key)
    diffs = [(a, b) for a, b in zip(g, e) if a != b]
    assert not diffs, diffs[:5]
