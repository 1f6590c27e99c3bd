"""SQL access: the tables and the standing views as temporary views of a session.

SQL written against the source model's tables runs through ``spark.sql`` once
the views are registered: every table under its own name, the analytic views
(``hourly_summary``, ``device_directory``, ``user_directory``,
``located_readings``) and a principal's visible sets (``visible_fields``,
``visible_plots``, ``visible_devices``).  Each view is a lazy plan over the
Parquet tables, so the optimizer still prunes columns and pushes filters into
the scans of whatever query uses it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from surco.operators import tenancy
from surco.operators.temporal import located_readings
from surco.plans import reports
from surco.session import prepare_session
from surco.sources.store import TableStore
from surco.sources.tables import SCHEMAS, Tables


def register_views(spark: SparkSession, folder: str, user=tenancy.DEFAULT_OPERATOR) -> list[str]:
    """Register the tables of ``folder`` and the derived views; return the names registered.

    Tables missing from the folder, and views that need them, are skipped.
    """
    prepare_session(spark)
    t = Tables(spark, folder)
    files = TableStore(spark, folder)
    names = []
    for name in SCHEMAS:
        if files.exists(f"{name}.parquet"):
            t.table(name).createOrReplaceTempView(name)
            names.append(name)
    derived: dict[str, Callable[[], DataFrame]] = {
        "hourly_summary": lambda: reports.hourly_summary(t),
        "device_directory": lambda: reports.device_directory(t),
        "user_directory": lambda: reports.user_directory(t),
        "located_readings": lambda: located_readings(t),
        "visible_fields": lambda: tenancy.visible_fields(t, user),
        "visible_plots": lambda: tenancy.visible_plots(t, user),
        "visible_devices": lambda: tenancy.visible_devices(t, user),
    }
    for name, build in derived.items():
        try:
            build().createOrReplaceTempView(name)
        except (AnalysisException, KeyError):
            continue
        names.append(name)
    return names
