"""Structured Streaming jobs: ingestion of uplinks, alarms, rollups, connectivity."""
