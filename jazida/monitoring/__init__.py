"""Monitoring of freshness, alerts, latency and storage."""
