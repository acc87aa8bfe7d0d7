"""Queries on newly uploaded files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakewarden.commerce import CUSTOMERS, ENTITIES, ORDER_ITEMS
from lakewarden.operators.cleaning import conform_to_schema
from lakewarden.plans import upload_checks
from lakewarden.sources.export import ExportReader
from lakewarden.sources.uploads import read_by_header, read_conforming


def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all uploaded customer files as strings, mapping columns by each file's header."""
    return read_by_header(ExportReader(spark, data_dir).uploads(), CUSTOMERS)


def scan_csv_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read order item files whose header matches the schema and cast to the declared types."""
    raw_df = read_conforming(ExportReader(spark, data_dir).uploads(), ORDER_ITEMS)
    return conform_to_schema(raw_df, ORDER_ITEMS, keep=["object_key"])


def validate_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each upload can be loaded and how many rows have the wrong field count."""
    return upload_checks.validate_uploads(
        ExportReader(spark, data_dir).uploads(), ENTITIES
    )


def header_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report added, missing or reordered upload columns relative to the declared schemas."""
    return upload_checks.detect_header_drift(
        ExportReader(spark, data_dir).uploads(), ENTITIES
    )
