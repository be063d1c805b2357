"""Readers: parquet tables, CSV exports, landed snapshots."""
