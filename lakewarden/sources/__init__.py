"""Readers and writers for raw CSV loads, Parquet tables, uploads, events and the catalog."""
