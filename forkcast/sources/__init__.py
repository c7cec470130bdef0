"""Readers and writers: Parquet tables, JSON lines, delivered CSV
submission files, bracketed text hand-off files, CSV exports and factor
models."""
