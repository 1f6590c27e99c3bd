"""Moves, deletions, reloads, quarantine and rights, on small hand-made tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from surco.operators import audit, quality, sequences, tenancy, writes
from surco.sources.store import TableStore
from surco.sources.tables import SCHEMAS, Tables, table_path

DAY = lambda n: dt.datetime(2025, 11, n)


def periods(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["asignacion_pivote"])


def moves(spark, rows):
    return spark.createDataFrame(rows, "id_pivote long, id_lote long, fecha timestamp")


def after(history, wanted):
    out = audit.apply_moves(history, wanted, "id_pivote", "id_asignacion", ["id_lote"], 100)
    return sorted((r.id_pivote, r.id_lote, r.fecha_inicio.day, r.fecha_fin and r.fecha_fin.day) for r in out.collect())


def test_two_moves_in_one_batch_follow_each_other(spark):
    history = periods(spark, [(1, 7, 70, DAY(1), DAY(5)), (2, 7, 71, DAY(5), None), (3, 8, 80, DAY(1), None)])
    assert after(history, moves(spark, [(7, 73, DAY(20)), (7, 72, DAY(10))])) == [
        (7, 70, 1, 5), (7, 71, 5, 10), (7, 72, 10, 20), (7, 73, 20, None), (8, 80, 1, None)]


def test_an_early_move_is_refused(spark):
    history = periods(spark, [(1, 7, 70, DAY(10), None)])
    early = moves(spark, [(7, 71, DAY(3))])
    assert after(history, early) == [(7, 70, 10, None)]
    assert audit.refused_moves(history, early, "id_pivote").count() == 1


def small_tables(spark, **rows):
    empty = {n: spark.createDataFrame([], s) for n, s in SCHEMAS.items()}
    return Tables.of(spark, **empty | {n: spark.createDataFrame(r, SCHEMAS[n]) for n, r in rows.items()})


def user(number, profile, fields):
    return (number, "n", "a", f"{number}@x", "$2b$x", profile, fields)  # made up for the test


def test_deleting_a_field_removes_its_grants_only(spark):
    t = small_tables(spark, campo=[(1, "a", "x", None), (2, "b", "x", None)], lote=[(5, 1, "p", None)],
                     usuario=[user(1, "Operador", [2, 1, 2]), user(2, "Operador", None), user(3, "Operador", [2])])
    store = TableStore.fresh(spark, "test_delete")
    assert {(r.id, r.resultado) for r in writes.delete_fields(t, store, F.lit(True)).collect()} == {(2, "deleted"), (1, "refused")}
    assert {r.id_usuario: r.campos for r in store.read("usuario").collect()} == {1: [1], 2: None, 3: []}


def test_reloads_log_truncations_with_new_ids(spark):
    t = small_tables(spark, campo=[(1, "a", "x", None)])
    store = TableStore.fresh(spark, "test_reload")
    for _ in range(2):
        assert [tuple(r) for r in writes.reload_tables(t, store, ["campo", "lote"], at="2025-11-30T00:00:00Z").collect()] == [
            ("campo", 1), ("lote", 0)]
    assert sorted(r.id_registro for r in store.read("registro_cambios").collect()) == [1, 2, 3, 4]


def test_rows_without_a_required_value_are_quarantined(spark):
    t = small_tables(spark, lote=[(1, 1, "p", None), (2, 1, None, None)], sector=[(1, 1, "A"), (2, None, "B")])
    store = TableStore.fresh(spark, "test_nulls")
    found = {(r.tabla, r.clave, r.detalle) for r in quality.quarantine_nulls(t, store).collect()}
    assert ("sector", "2", "id_lote") in found and ("lote", "2", "nombre") in found
    assert [r.id_sector for r in store.read("sector").collect()] == [1]
    assert [r.id_sector for r in store.read("sector_cuarentena").collect()] == [2]


def test_administrators_write_anywhere(spark):
    t = small_tables(spark, campo=[(1, "a", "x", None)], lote=[(5, 1, "p", None)],
                     usuario=[user(1, "Administrador", None), user(2, "Operador", [9])])
    inside = lambda **who: [r.dentro for r in tenancy.split_writes_by_scope(t.lote, "lote", t, **who).collect()]
    assert (inside(user=1), inside(user=2), inside(user=2, role="ingesta")) == ([True], [False], [True])


def test_roles_are_listed_over_the_columns_in_the_files(spark, sf001):
    folder = TableStore.fresh(spark, "test_columns").root
    for name in SCHEMAS:
        rows = spark.read.parquet(table_path(sf001, name)).limit(1)
        (rows.withColumn("extra", F.lit(1)) if name == "lote" else rows).write.parquet(table_path(folder, name))
    found = tenancy.project_for_role(Tables(spark, folder)).where("columna = 'extra'").collect()
    assert {(r.rol, r.tabla) for r in found} == {(r, "lote") for r in ("operador", "configurador", "administrador")}


def test_trailing_mean_counts_ties_and_both_ends_of_the_span(spark):
    rows = [(k, dt.datetime(2025, 11, 1) + dt.timedelta(seconds=s), v) for k in (1, 2)
            for s, v in ((0, 1), (5, 2), (5, 4), (10, 8), (11, 16), (40, 32), (50, 64))]
    df = spark.createDataFrame(rows, "k long, at timestamp, v long").withColumn("v", F.col("v").cast("decimal(18,6)"))
    found = sequences.with_trailing_mean(df, ["k"], "at", "v", 10_000_000, "mean", "n").collect()
    for r in found:
        span = [v for k, at, v in rows if k == r.k and dt.timedelta(0) <= r.at - at <= dt.timedelta(seconds=10)]
        assert (r.n, r["mean"]) == (len(span), sum(span) / len(span))
