"""Data tests, quarantine, reconciliation and profiling."""
