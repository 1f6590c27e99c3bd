"""Typed table scans, CSV exchange and time-partitioned layout of readings."""
