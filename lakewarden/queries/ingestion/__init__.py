"""Ingestion queries that land and register CSV loads, and read and validate uploads."""
