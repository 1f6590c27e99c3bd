"""SQL over registered views equals the operators over the same tables."""

from __future__ import annotations

from pathlib import Path

from surco import Tables
from surco.operators import tenancy
from surco.plans import reports
from surco.plans.views import register_views


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_sql_over_views(spark, sf001):
    names = register_views(spark, sf001)
    assert {"medicion", "dispositivo", "hourly_summary", "located_readings", "visible_devices"} <= set(names)
    t = Tables(spark, sf001)
    assert spark.sql("SELECT COUNT(*) FROM medicion").collect()[0][0] == t.medicion.count()
    _same(spark.sql("SELECT * FROM visible_devices"), tenancy.visible_devices(t))
    _same(spark.sql("SELECT * FROM hourly_summary"), reports.hourly_summary(t))
    # A report written in SQL against the table names: readings per device type.
    by_type = spark.sql("""SELECT d.tipo, COUNT(*) AS n FROM medicion m
                           JOIN dispositivo d ON d.id_dispositivo = m.id_dispositivo GROUP BY d.tipo""")
    assert sum(r.n for r in by_type.collect()) == t.medicion.join(t.dispositivo, "id_dispositivo").count()


def test_missing_tables_are_skipped(spark, sf001, tmp_path):
    # A folder holding only the device table.
    (tmp_path / "dispositivo.parquet").symlink_to(Path(sf001) / "dispositivo.parquet")
    names = register_views(spark, str(tmp_path))
    assert "dispositivo" in names and "medicion" not in names and "hourly_summary" not in names
    assert "device_directory" in names


def test_visible_views_follow_the_given_user(spark, sf001):
    t = Tables(spark, sf001)
    admin = t.usuario.where("perfil = 'Administrador'").select("id_usuario").orderBy("id_usuario").first()
    user = admin[0] if admin is not None else None
    register_views(spark, sf001, user=user)
    _same(spark.sql("SELECT * FROM visible_fields"), tenancy.visible_fields(t, user))
    _same(spark.sql("SELECT * FROM visible_devices"), tenancy.visible_devices(t, user))
    register_views(spark, sf001, user=None)     # no user: only the devices with no open installation
    rows = spark.sql("SELECT DISTINCT motivo FROM visible_devices").collect()
    assert {r.motivo for r in rows} <= {"sin_instalacion"}
