"""Data governance: PII, access control, lineage and retention."""
