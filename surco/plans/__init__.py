"""Report and analysis plans over the telemetry tables."""
