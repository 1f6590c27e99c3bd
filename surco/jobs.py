"""Runnable jobs: each takes a session and the folder holding the tables.

A job reads the tables it needs from ``folder`` (``<folder>/<table>.parquet``),
runs one report, check or maintenance step with its default parameters and
returns the result as a DataFrame.  Jobs that must store something write into
a fresh workspace under the cluster's shared checkpoint folder and return the
stored rows read back.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from surco.operators import alarms, audit, live, loading, misuse, monitoring, periods, quality, redaction, tenancy, writes
from surco.operators.readings import dedupe_readings as _dedupe, json_contains_search as _search
from surco.operators.temporal import current_device_field as _cdf, device_moves as _moves, located_readings as _located
from surco.plans import extracts, features, forecast, irrigation, reports, rollups, signals, uneven, water
from surco.session import prepare_session
from surco.sources import readings_io
from surco.sources.store import TableStore
from surco.sources.tables import Tables, table_path
from surco.streaming import readings_streams, uplinks

RELOADED_TABLES = ["campo", "lote", "sector", "pivote", "asignacion_pivote", "dispositivo",
                   "instalacion_dispositivo", "medicion", "regla_alarma", "usuario"]


def tables(spark: SparkSession, folder: str) -> Tables:
    prepare_session(spark)
    return Tables(spark, folder)


# Reports and views
def plot_moisture(spark, folder): return reports.plot_moisture(tables(spark, folder))
def sector_conditions(spark, folder): return reports.sector_conditions(tables(spark, folder))
def active_pivots(spark, folder): return reports.active_pivots(tables(spark, folder))
def low_battery_devices(spark, folder): return reports.low_battery_devices(tables(spark, folder))
def hourly_summary(spark, folder): return reports.hourly_summary(tables(spark, folder))
def device_directory(spark, folder): return reports.device_directory(tables(spark, folder))
def user_directory(spark, folder): return reports.user_directory(tables(spark, folder))
def located_readings(spark, folder): return _located(tables(spark, folder))
def current_device_field(spark, folder): return _cdf(tables(spark, folder))
def device_moves_history(spark, folder): return _moves(tables(spark, folder))


# Faults in the field
def uneven_sectors(spark, folder): return uneven.uneven_sectors(tables(spark, folder))


# Misuse
def cloned_devices(spark, folder): return misuse.cloned_devices(tables(spark, folder))
def unauthorized_changes(spark, folder): return misuse.unauthorized_changes(tables(spark, folder))


# Alarms
def rules_for_devices(spark, folder): return alarms.rules_for_devices(tables(spark, folder))
def alarms_in_period(spark, folder): return alarms.alarms_in_period(tables(spark, folder))
def alarm_counts_by_rule(spark, folder): return alarms.alarm_counts_by_rule(tables(spark, folder))
def alarms_by_plot(spark, folder): return alarms.alarms_by_plot(tables(spark, folder))
def alarm_episodes(spark, folder): return alarms.alarm_episodes(tables(spark, folder))


def evaluate_alarms(spark, folder):
    """Evaluate every reading and append the events to a stored alarm-event table."""
    t = tables(spark, folder)
    store = TableStore.fresh(spark, "evaluate_alarms")
    return store.append("evento_alarma", alarms.evaluate_alarms(t))


def store_alarm_events(spark, folder):
    """Evaluate every reading and store the events with their own event ids."""
    t = tables(spark, folder)
    store = TableStore.fresh(spark, "store_alarm_events")
    return alarms.store_alarm_events(store, alarms.evaluate_alarms(t))


# Monitoring and inventory
def inventory_by_location(spark, folder): return monitoring.inventory_by_location(tables(spark, folder))
def network_status(spark, folder): return monitoring.network_status(tables(spark, folder))
def link_quality(spark, folder): return monitoring.link_quality(tables(spark, folder))
def silent_devices(spark, folder): return monitoring.silent_devices(tables(spark, folder))
def daily_connected_time(spark, folder): return monitoring.daily_connected_time(tables(spark, folder))
def variable_history(spark, folder): return monitoring.variable_history(tables(spark, folder))
def pivot_at(spark, folder): return monitoring.pivot_at(tables(spark, folder))
def battery_forecast(spark, folder): return monitoring.battery_forecast(tables(spark, folder))
def silenced_alarms(spark, folder): return alarms.silenced_alarms(tables(spark, folder))
def gateway_coverage(spark, folder): return signals.gateway_coverage(tables(spark, folder))
def reading_anomalies(spark, folder): return signals.reading_anomalies(tables(spark, folder))


def variable_catalog(spark, folder):
    """Build and store the catalogue of the variables that each device type sends."""
    return signals.load_variable_catalog(tables(spark, folder), TableStore.fresh(spark, "variable_catalog"))


# Features and irrigation
def moving_average(spark, folder): return features.moving_average(tables(spark, folder))
def cumulative_rain(spark, folder): return features.cumulative_rain(tables(spark, folder))
def degree_days(spark, folder): return features.degree_days(tables(spark, folder))
def depth_profile(spark, folder): return features.depth_profile(tables(spark, folder))
def similar_days(spark, folder): return features.similar_days(tables(spark, folder))
def irrigation_effect(spark, folder): return irrigation.irrigation_effect(tables(spark, folder))
def moisture_during_irrigation(spark, folder): return irrigation.moisture_during_irrigation(tables(spark, folder))
def irrigation_water_use(spark, folder): return water.irrigation_water_use(tables(spark, folder))
def field_evapotranspiration(spark, folder): return water.field_evapotranspiration(tables(spark, folder))
def forecast_plot_moisture(spark, folder): return forecast.forecast_plot_moisture(tables(spark, folder))
def plot_water_balance(spark, folder): return water.plot_water_balance(tables(spark, folder))


# Change log
def config_change_timeline(spark, folder): return audit.config_change_timeline(tables(spark, folder))
def disabled_alarm_rules(spark, folder): return audit.disabled_alarm_rules(tables(spark, folder))
def change_summary(spark, folder): return audit.change_summary(tables(spark, folder))
def untracked_changes(spark, folder): return audit.untracked_changes(tables(spark, folder))
def record_history(spark, folder): return audit.record_history(tables(spark, folder))
def find_secret_leaks(spark, folder): return audit.find_secret_leaks(tables(spark, folder))
def recompute_changed_columns(spark, folder): return audit.recompute_changed_columns(tables(spark, folder))
def mask_columns(spark, folder): return audit.mask_columns(tables(spark, folder))
def config_state_at(spark, folder): return audit.config_state_at(tables(spark, folder))


def redact_change_log(spark, folder):
    """Store the change log without the secrets that its images expose; return the images."""
    return redaction.redact_change_log(tables(spark, folder), TableStore.fresh(spark, "redact_change_log"))


def log_truncation(spark, folder):
    """Append one TRUNCATE row per reloadable table to a stored copy of the change log."""
    t = tables(spark, folder)
    store = TableStore.fresh(spark, "log_truncation")
    first = audit.next_log_id(t.registro_cambios)
    rows = audit.log_truncation(spark, RELOADED_TABLES, "rol_administrador", "2025-11-30T00:00:00Z", first)
    store.write("registro_cambios", t.registro_cambios)
    store.append("registro_cambios", rows)
    return store.read("registro_cambios").where(F.col("operacion") == "TRUNCATE").where(
        F.col("id_registro") >= first)


# Data quality
def check_not_null(spark, folder):
    """Store every table, rows without a required value apart in quarantine; return the violations."""
    return quality.quarantine_nulls(tables(spark, folder), TableStore.fresh(spark, "check_not_null"))


def check_unique(spark, folder): return quality.check_unique(tables(spark, folder))
def check_foreign_keys(spark, folder): return quality.check_foreign_keys(tables(spark, folder))
def check_enums(spark, folder): return quality.check_enums(tables(spark, folder))
def check_single_active(spark, folder): return quality.check_single_active(tables(spark, folder))
def check_exactly_one(spark, folder): return quality.check_exactly_one(tables(spark, folder))
def check_rule_thresholds(spark, folder): return quality.check_rule_thresholds(tables(spark, folder))
def check_overlaps(spark, folder): return quality.check_overlaps(tables(spark, folder))
def check_device_state(spark, folder): return quality.check_device_state(tables(spark, folder))
def check_catalog(spark, folder): return quality.check_catalog(tables(spark, folder))
def check_payloads(spark, folder): return quality.check_payloads(tables(spark, folder))
def find_plaintext_secrets(spark, folder): return quality.find_plaintext_secrets(tables(spark, folder))


def load_checked_tables(spark, folder):
    """Load every table under the model's constraints; return the refused rows with the reason."""
    return loading.load_checked_tables(tables(spark, folder), TableStore.fresh(spark, "load_checked_tables"))


def repair_periods(spark, folder):
    """Store both placement histories with one placement at a time and return their periods."""
    return periods.repair_periods(tables(spark, folder), TableStore.fresh(spark, "repair_periods"))


# Tenancy
def visible_fields(spark, folder): return tenancy.visible_fields(tables(spark, folder))
def visible_plots(spark, folder): return tenancy.visible_plots(tables(spark, folder))
def visible_devices(spark, folder): return tenancy.visible_devices(tables(spark, folder))
def scope_hierarchy(spark, folder): return tenancy.scope_hierarchy(tables(spark, folder))
def scope_devices(spark, folder): return tenancy.scope_devices(tables(spark, folder))
def scope_readings(spark, folder): return tenancy.scope_readings(tables(spark, folder))
def scope_alarm_events(spark, folder): return tenancy.scope_alarm_events(tables(spark, folder))
def project_for_role(spark, folder): return tenancy.project_for_role(tables(spark, folder))
def scoped_recent_readings(spark, folder): return tenancy.scoped_recent_readings(tables(spark, folder))
def daily_field_profiles(spark, folder): return features.daily_field_profiles(tables(spark, folder))


def split_writes_by_scope(spark, folder):
    """Flag each device row as inside or outside the default operator's scope."""
    t = tables(spark, folder)
    return tenancy.split_writes_by_scope(t.dispositivo, "dispositivo", t)


def per_tenant_extract(spark, folder):
    """Write one governed extract per field into a fresh store; report rows per field and table."""
    t = tables(spark, folder)
    return extracts.write_field_extracts(t, TableStore.fresh(spark, "per_tenant_extract"))


def grant_field_access(spark, folder):
    """Build the user-field access table and store it as a new snapshot."""
    t = tables(spark, folder)
    store = TableStore.fresh(spark, "grant_field_access")
    return store.write("acceso_campo", tenancy.grant_field_access(t))


# Readings maintenance
def json_contains_search(spark, folder): return _search(tables(spark, folder).medicion)


def dedupe_readings(spark, folder):
    """Deduplicate stored readings and store the result as a new snapshot."""
    t = tables(spark, folder)
    store = TableStore.fresh(spark, "dedupe_readings")
    return store.write("medicion", _dedupe(t.medicion))


def write_time_partitioned(spark, folder):
    """Rewrite stored readings laid out by UTC day and read the folder back."""
    t = tables(spark, folder)
    store = TableStore.fresh(spark, "write_time_partitioned")
    return readings_io.write_time_partitioned(t.medicion, store.path("medicion"))


def export_readings_csv(spark, folder):
    """Export the 100 oldest readings as one CSV file and return the rows written."""
    t = tables(spark, folder)
    store = TableStore.fresh(spark, "export_readings_csv")
    return readings_io.export_readings_csv(t, store.path("mediciones_csv"), 100)


def read_readings_csv(spark, folder):
    """Export every reading of a known device and read the CSV back with its schema."""
    t = tables(spark, folder)
    store = TableStore.fresh(spark, "read_readings_csv")
    path = store.path("mediciones_csv")
    readings_io.write_readings_csv(readings_io.oldest_readings(t, None), path, single_file=False)
    return readings_io.read_readings_csv(spark, path)


def reload_tables(spark, folder):
    """Reload the model tables into a fresh store, logging the truncations."""
    t = tables(spark, folder)
    store = TableStore.fresh(spark, "reload_tables")
    return writes.reload_tables(t, store, RELOADED_TABLES, at="2025-11-30T00:00:00Z")


def rollup_readings(spark, folder):
    """Write hourly and daily rollups partitioned by day; return the hourly rows."""
    t = tables(spark, folder)
    store = TableStore.fresh(spark, "rollup_readings")
    from surco.operators.readings import distinct_readings
    hourly, _ = rollups.write_rollups(store, distinct_readings(t.medicion))
    return hourly.select(*rollups.ROLLUP_COLUMNS)


def apply_retention(spark, folder):
    """Apply the default retention into a fresh store and return the kept detail."""
    t = tables(spark, folder)
    return rollups.apply_retention(t, TableStore.fresh(spark, "apply_retention"))


def rollup_from_retention(spark, folder):
    """Apply the default retention, then rebuild all-history daily rollups from what it kept."""
    t = tables(spark, folder)
    store = TableStore.fresh(spark, "rollup_from_retention")
    rollups.apply_retention(t, store)
    return rollups.rollup_from_retention(store)


def update_where(spark, folder):
    """Switch off devices that are on but report disconnected; store the new snapshot."""
    t = tables(spark, folder)
    store = TableStore.fresh(spark, "update_where")
    norm = lambda c: F.lower(F.trim(F.col(c)))
    snapshot, affected = writes.update_where(
        t.dispositivo, (norm("estado_operativo") == "on") & (norm("estado_comunicacion") == "disconnected"),
        {"estado_operativo": "off"})
    store.write("dispositivo", snapshot)
    return store.write("dispositivo_afectado", affected)


# Ingestion and streams
def quarantine_uplinks(spark, folder):
    """Write the uplinks the ingestion rejects, with the reason, to a quarantine table."""
    t = tables(spark, folder)
    store = TableStore.fresh(spark, "quarantine_uplinks")
    return store.write("cuarentena", uplinks.quarantine_uplinks(t.uplink, t.dispositivo))


def ingest_uplinks(spark, folder):
    """Stream the uplinks into stored readings (available-now trigger) and return them."""
    prepare_session(spark)
    store = TableStore.fresh(spark, "ingest_uplinks")
    q = uplinks.ingest_stream(spark, table_path(folder, "uplink"), table_path(folder, "dispositivo"), store, part_hours=24)
    q.awaitTermination()
    t = tables(spark, folder)
    return store.read_or_empty("lecturas", lambda: uplinks.accepted_readings(t.uplink, t.dispositivo)).select(
        *uplinks.READING_COLUMNS)


def store_new_readings(spark, folder):
    """Merge accepted uplinks into a stored copy of the readings; return the merged view."""
    t = tables(spark, folder)
    store = TableStore.fresh(spark, "store_new_readings")
    store.write("medicion", t.medicion)
    return uplinks.store_new_readings(store, uplinks.accepted_readings(t.uplink, t.dispositivo))


def stream_alarms(spark, folder):
    """Raise alarm events from the readings stream and return the stored events."""
    prepare_session(spark)
    store = TableStore.fresh(spark, "stream_alarms")
    q = readings_streams.alarm_stream(spark, table_path(folder, "medicion"), table_path(folder, "regla_alarma"),
                                      table_path(folder, "dispositivo"), store, part_hours=24)
    q.awaitTermination()
    cols = ["id_medicion", "id_regla", "id_dispositivo", "fecha_hora", "valor_detectado"]
    return store.read_or_empty("evento_alarma", lambda: alarms.evaluate_alarms(tables(spark, folder))).select(*cols)


def continuous_rollup(spark, folder):
    """Keep the hourly per-device summary from the readings stream."""
    prepare_session(spark)
    store = TableStore.fresh(spark, "continuous_rollup")
    q = readings_streams.rollup_stream(spark, table_path(folder, "medicion"), store, part_hours=24)
    q.awaitTermination()
    cols = ["id_dispositivo", "hora", "humedad_promedio", "temp_promedio", "caudal_promedio"]
    return store.read_or_empty("resumen_horario", lambda: reports.hourly_summary(tables(spark, folder))).select(*cols)


def live_values(spark, folder):
    """Keep the latest value of every device's variables from the readings stream and return them."""
    prepare_session(spark)
    store = TableStore.fresh(spark, "live_values")
    readings_streams.live_values_stream(spark, table_path(folder, "medicion"), table_path(folder, "regla_alarma"),
                                        table_path(folder, "dispositivo"), store).awaitTermination()
    cols = ["id_dispositivo", "clave", "valor", "fecha_hora", "id_medicion", "en_alarma"]
    return store.read_or_empty("valores_actuales", lambda: live.live_values(tables(spark, folder))).select(*cols)


def track_connectivity(spark, folder):
    """Derive connected periods from the readings stream and update the device states."""
    t = tables(spark, folder)
    store = TableStore.fresh(spark, "track_connectivity")
    q = readings_streams.connectivity_stream(spark, table_path(folder, "medicion"),
                                             table_path(folder, "dispositivo"), store)
    q.awaitTermination()
    sesiones = (store.read_or_empty("sesiones", lambda: readings_streams.sessions(t.medicion))
                .select("id_dispositivo", "inicio", "fin", "lecturas", "estado"))
    store.write("dispositivo", readings_streams.update_link_state(t.dispositivo, sesiones))
    return sesiones
