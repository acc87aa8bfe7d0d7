"""Queries on the raw layer's CSV loads."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lakewarden.commerce import (
    CUSTOMERS,
    ENTITIES,
    ORDER_TIMESTAMP_COLUMNS,
    ORDERS,
    PAYMENTS,
)
from lakewarden.jobs.processed import land
from lakewarden.model import LOAD_DATE, RAW
from lakewarden.operators.cleaning import conform_to_schema
from lakewarden.plans import raw_quality, reports
from lakewarden.plans.loads import loaded_after, loaded_by
from lakewarden.queries.support import HISTORY_END_DATE, read_raw_tables, scratch_lake
from lakewarden.sources import catalog
from lakewarden.sources.export import ExportReader
from lakewarden.sources.scratch import materialize

END_OF_FIRST_DELIVERY = date(2026, 4, 1)
SOURCE_ZONE = "America/New_York"


def land_raw_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all loads as CSV in two batches, read them back and fingerprint each load."""
    lake = scratch_lake(spark)
    raw_tables = read_raw_tables(spark, data_dir)
    for batch_id, load_filter in (("first", loaded_by), ("second", loaded_after)):
        batch_tables = {
            entity: load_filter(raw_tables[entity], END_OF_FIRST_DELIVERY)
            for entity in raw_tables
        }
        land(lake, batch_tables, batch_id)
    landed_tables = {entity: lake.loads(entity).read() for entity in ENTITIES}
    return raw_quality.report_per_table(landed_tables, raw_quality.load_fingerprints)


def recover_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payment rows per load in the catalog table before and after partition discovery."""
    lake = scratch_lake(spark)
    raw_df = ExportReader(spark, data_dir).raw(PAYMENTS)
    payment_loads = lake.loads(PAYMENTS)
    payment_loads.append(loaded_by(raw_df, HISTORY_END_DATE))
    table_name = catalog.register_loads(payment_loads, lake.database(RAW))
    payment_loads.append(loaded_after(raw_df, HISTORY_END_DATE))
    before_df = materialize(
        reports.count_rows_by(spark.table(table_name), [LOAD_DATE], "rows_before")
    )
    catalog.discover_partitions(spark, table_name)
    after_df = reports.count_rows_by(spark.table(table_name), [LOAD_DATE], "rows_after")
    counts_df = after_df.join(before_df, LOAD_DATE, "left").fillna(0, ["rows_before"])
    return counts_df.select(LOAD_DATE, "rows_before", "rows_after")


def preview_raw_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten arbitrary raw customer rows, unmodified, as an ingestion smoke test."""
    return reports.preview(ExportReader(spark, data_dir).raw(CUSTOMERS))


def normalize_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize raw order timestamps to UTC, treating the source time zone as New York."""
    typed_df = conform_to_schema(
        ExportReader(spark, data_dir).raw(ORDERS), ORDERS, zone=SOURCE_ZONE
    )
    return typed_df.select("order_id", *ORDER_TIMESTAMP_COLUMNS, LOAD_DATE)
