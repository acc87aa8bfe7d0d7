"""Queries that run each streaming job until it has processed all exported data."""
