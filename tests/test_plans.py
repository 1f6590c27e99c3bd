"""Plan properties: pushed time filters, partial dedupe, no Python and no products."""

from __future__ import annotations

import pytest

from surco import jobs

READ_ONLY = ["plot_moisture", "sector_conditions", "active_pivots", "low_battery_devices", "hourly_summary",
             "located_readings", "current_device_field", "rules_for_devices", "alarms_in_period",
             "alarm_counts_by_rule", "alarms_by_plot", "inventory_by_location", "network_status", "link_quality",
             "silent_devices", "variable_history", "pivot_at", "moving_average", "cumulative_rain", "degree_days",
             "depth_profile", "similar_days", "irrigation_effect", "moisture_during_irrigation",
             "config_change_timeline", "disabled_alarm_rules", "change_summary", "untracked_changes",
             "record_history", "find_secret_leaks", "recompute_changed_columns", "mask_columns",
             "check_not_null", "check_unique", "check_foreign_keys", "check_enums", "check_single_active",
             "check_exactly_one", "check_rule_thresholds", "check_overlaps", "check_device_state",
             "check_catalog", "check_payloads", "find_plaintext_secrets", "visible_fields", "visible_plots",
             "visible_devices", "scope_hierarchy", "scope_devices", "scope_readings", "scope_alarm_events",
             "json_contains_search", "split_writes_by_scope"]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY)
def test_no_python_and_no_products(spark, sf001, name):
    p = plan(getattr(jobs, name)(spark, sf001))
    for node in ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]:
        assert node not in p, f"{name}: {node}"


def test_time_filter_reaches_the_scan_and_dedupe_is_partial(spark, sf001):
    df = jobs.plot_moisture(spark, sf001)
    text = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "GreaterThanOrEqual(fecha_hora,2025-11-23" in text
    assert "WindowGroupLimit" in text and "Partial" in text
    assert "ReadSchema: struct<id_medicion:bigint,id_dispositivo:bigint,fecha_hora:timestamp,valores_medidos:string,contador_mensajes:bigint>" in text


def test_broadcast_only_within_the_checked_bound(spark):
    from surco.operators.sizing import broadcast_if_bounded

    def hinted(df):
        return "broadcast" in df._jdf.queryExecution().analyzed().toString().lower()

    small = spark.range(100).withColumnRenamed("id", "k")
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1MB")
        assert hinted(broadcast_if_bounded(small, small))            # 100 rows x 256 B fit in 1 MB
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1KB")
        assert not hinted(broadcast_if_bounded(small, small))        # 25.6 KB do not fit in 1 KB
        assert hinted(broadcast_if_bounded(small, spark.range(2)))   # the bound, not the frame, is counted
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        assert not hinted(broadcast_if_bounded(small, small))        # broadcasts turned off
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
