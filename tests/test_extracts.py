"""Per-field governed extracts: counts, layout, secrets and the shared stock."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from surco import jobs
from surco.operators import tenancy
from surco.plans import extracts
from surco.sources.store import TableStore
from surco.sources.tables import SCHEMAS, Tables
from tests.frames import device, reading, tables, ts


def _world(spark):
    return tables(
        spark,
        campo=[(1, "A", "x", None), (2, "B", "y", None), (3, "C", "z", None), (3, "C", "z", None)],
        lote=[(10, 1, "LA", None), (20, 2, "LB", None), (20, 2, "LB", None)],
        sector=[(100, 10, "SA"), (200, 20, "SB"), (300, None, "SX")],
        pivote=[(7, 2, "PB", "F", "M")],
        dispositivo=[device(1), device(2), device(3, tipo=3), device(4), device(4), device(5)],
        instalacion_dispositivo=[
            (1, 1, None, 100, None, ts("2025-10-01 00:00:00"), None),
            (2, 2, None, 100, None, ts("2025-10-01 00:00:00"), ts("2025-10-05 00:00:00")),
            (3, 2, None, 200, None, ts("2025-10-05 00:00:00"), None),     # moved to field 2
            (4, 3, None, None, 7, ts("2025-10-01 00:00:00"), None),       # on a pivot of field 2
            (5, 4, None, 100, None, ts("2025-09-01 00:00:00"), ts("2025-09-02 00:00:00")),
            (6, 5, None, 300, None, ts("2025-10-01 00:00:00"), None),     # sector without plot
            (7, 9, 1, None, None, ts("2025-10-01 00:00:00"), None),       # unknown device
        ],
        medicion=[reading(1, 1, "2025-10-02 00:00:00", "{}"), reading(2, 2, "2025-10-02 00:00:00", "{}"),
                  reading(3, 3, "2025-10-02 00:00:00", "{}"), reading(4, 4, "2025-10-02 00:00:00", "{}"),
                  reading(4, 4, "2025-10-02 00:00:00", "{}"), reading(5, 5, "2025-10-02 00:00:00", "{}"),
                  reading(6, 9, "2025-10-02 00:00:00", "{}")],
    )


def _counts(df) -> dict[tuple[int, str], int]:
    return {(r["id_campo"], r["tabla"]): r["filas"] for r in df.collect()}


def _brute_force(t: Tables) -> dict[tuple[int, str], int]:
    """Each field's counts from the scope operators, run for an operator granted only that field."""
    out: dict[tuple[int, str], int] = {}
    fields = sorted({r[0] for r in t.campo.select("id_campo").collect() if r[0] is not None})
    for c in fields:
        # A made-up operator granted only field c.
        user = t.spark.createDataFrame([(1, "n", "a", "op@x", "$2b$x", "Operador", [c])], SCHEMAS["usuario"])
        scoped = t.with_table("usuario", user)
        counts = Counter(r["tabla"] for r in tenancy.scope_hierarchy(scoped, 1).collect())
        counts.update(r["tabla"] for r in tenancy.scope_devices(scoped, 1).collect())
        counts["medicion"] += tenancy.scope_readings(scoped, 1).count()
        out.update({(c, tabla): n for tabla, n in counts.items() if n > 0})
    return out


def test_counts_match_one_operator_per_field(spark):
    t = _world(spark)
    store = TableStore.fresh(spark, "test_extracts")
    got = _counts(extracts.write_field_extracts(t, store))
    assert got == _brute_force(t)
    # Device 4 (no open installation, listed twice) is in every field's extract; device 5 sits in a
    # sector with no plot, so no field sees it; device 9 is unknown.
    assert got[(1, "dispositivo")] == 1 + 2 and got[(3, "dispositivo")] == 2
    assert got[(3, "campo")] == 2 and (3, "lote") not in got
    assert got[(2, "medicion")] == 2 + 2


def test_layout_secrets_and_round_trip(spark):
    t = _world(spark)
    store = TableStore.fresh(spark, "test_extracts")
    extracts.write_field_extracts(t, store)
    root = Path(store.root.removeprefix("file:"))
    for tabla in ["campo", "lote", "sector", "dispositivo", "instalacion_dispositivo", "medicion"]:
        assert (root / "campos" / tabla / "campo_extracto=1").is_dir(), tabla
    assert (root / "campos" / "pivote" / "campo_extracto=2").is_dir()
    assert not (root / "campos" / "pivote" / "campo_extracto=1").exists()
    devices = extracts.read_field_extract(spark, store.root, "dispositivo", 2)
    assert not set(tenancy.DEVICE_SECRETS) & set(devices.columns)
    assert sorted(r[0] for r in devices.select("id_dispositivo").collect()) == [2, 3, 4, 4]
    readings = extracts.read_field_extract(spark, store.root, "medicion", 1)
    assert sorted(r[0] for r in readings.select("id_medicion").collect()) == [1, 4, 4]
    assert readings.columns == t.medicion.columns
    hierarchy = extracts.read_field_extract(spark, store.root, "lote", 2)
    assert hierarchy.count() == 2 and "campo_extracto" not in hierarchy.columns


def test_no_secret_column_in_any_written_table(spark, data_root):
    t = jobs.tables(spark, str(data_root / "odd"))
    store = TableStore.fresh(spark, "test_extracts")
    extracts.write_field_extracts(t, store)
    for part in ["campos", "compartido"]:
        for tabla in ["dispositivo"]:
            cols = store.read(f"{part}/{tabla}").columns
            assert not set(tenancy.DEVICE_SECRETS) & set(cols)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_brute_force(spark, data_root, scale):
    folder = str(data_root / scale)
    got = _counts(jobs.per_tenant_extract(spark, folder))
    assert got == _brute_force(jobs.tables(spark, folder))
    assert all(isinstance(n, int) and n > 0 for n in got.values())


def test_empty_table_is_absent(spark):
    t = _world(spark).with_table("pivote", spark.createDataFrame([], SCHEMAS["pivote"]))
    store = TableStore.fresh(spark, "test_extracts")
    got = _counts(extracts.write_field_extracts(t, store))
    assert not any(tabla == "pivote" for _, tabla in got)
    with pytest.raises(FileNotFoundError):
        extracts.read_field_extract(spark, store.root, "pivote", 2)
    assert got[(2, "dispositivo")] == 1 + 2          # device 3 loses its pivot, so its field


def test_schema(spark, data_root):
    df = jobs.per_tenant_extract(spark, str(data_root / "sf0.001"))
    assert [(f.name, f.dataType.simpleString()) for f in df.schema] == [
        ("id_campo", "bigint"), ("tabla", "string"), ("filas", "bigint")]
    assert df.where(F.col("filas") <= 0).count() == 0
