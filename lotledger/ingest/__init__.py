"""Ingestion of raw per-state listing files into typed, deduplicated snapshots, with data quality audits."""
