"""Reusable operators: readings dedupe, validity-interval joins, skew-safe sequences."""
