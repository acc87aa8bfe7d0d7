"""Queries for access control, privacy, retention and data quality."""
