"""Each job that has reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from surco import jobs
from surco.sql import reference_sql
from tests.compare import assert_same

# Jobs whose result order is part of their definition.
ORDERED = {"plot_moisture", "sector_conditions", "active_pivots", "low_battery_devices", "alarm_counts_by_rule",
           "config_change_timeline", "change_summary", "untracked_changes", "record_history",
           "disabled_alarm_rules", "export_readings_csv"}

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, scale):
    folder = str(data_root / scale)
    df = getattr(jobs, name)(spark, folder)
    assert_same(df, folder, SQL[name], ordered=name in ORDERED)
