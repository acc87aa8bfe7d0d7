"""Storage steps: reading, writing, registering and publishing a single table."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from lakewarden.commerce import (
    ORDER_ITEMS,
    ORDERS,
    PAYMENT_DETAILS,
    PAYMENTS,
    PRODUCTS,
    PURCHASES,
)
from lakewarden.jobs import processed, reporting
from lakewarden.operators.cleaning import clean
from lakewarden.plans import reports
from lakewarden.plans.loads import loaded_after, loaded_by
from lakewarden.queries.streams.raw_files import run_streaming_ingest
from lakewarden.queries.support import (
    HISTORY_END_DATE,
    RUN_DATE,
    get_cleaned_tables,
    build_curated_lake,
    build_processed_lake,
    scratch_lake,
)
from lakewarden.sources.export import ExportReader


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read stored order items using the declared schema, including the partition column."""
    return (
        build_processed_lake(spark, data_dir, ORDER_ITEMS)
        .table(ORDER_ITEMS.processed)
        .read()
    )


def external_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read stored products through an external table that omits undeclared measurement columns."""
    return spark.table(
        build_processed_lake(spark, data_dir, PRODUCTS).register(PRODUCTS.processed)
    )


def land_raw_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land historical product loads as CSV, append new loads and read all rows back."""
    lake = scratch_lake(spark)
    raw_df = ExportReader(spark, data_dir).raw(PRODUCTS)
    processed.land(lake, {PRODUCTS: loaded_by(raw_df, HISTORY_END_DATE)}, "history")
    processed.land(lake, {PRODUCTS: loaded_after(raw_df, HISTORY_END_DATE)}, "new")
    return lake.loads(PRODUCTS).read()


def sink_by_load_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored payments after two daily runs. The second replaces the first's partition."""
    table = scratch_lake(spark).table(PAYMENTS.processed)
    raw_df = ExportReader(spark, data_dir).raw(PAYMENTS)
    for run_date in (RUN_DATE - timedelta(days=1), RUN_DATE):
        table.overwrite(clean(raw_df, PAYMENTS, run_date))
    return table.read()


def sink_by_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write orders partitioned by purchase year and month and read back, including null dates."""
    return build_processed_lake(spark, data_dir, ORDERS).table(ORDERS.processed).read()


def sink_unpartitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the curated payment details to an unpartitioned table and read them back."""
    return (
        build_curated_lake(spark, data_dir, PAYMENT_DETAILS)
        .table(PAYMENT_DETAILS)
        .read()
    )


def publish_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish an ad hoc report of order counts by status and read it back from the catalog."""
    counts_df = reports.count_rows_by(
        *get_cleaned_tables(spark, data_dir, PURCHASES),
        ["order_status"],
        "total_orders",
    )
    return spark.table(
        reporting.publish(scratch_lake(spark), "orders_by_status", counts_df)
    )


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten arbitrary processed products."""
    return reports.preview(*get_cleaned_tables(spark, data_dir, PRODUCTS))


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw files into the processed payments table, which has a composite key."""
    return run_streaming_ingest(spark, data_dir, PAYMENTS)
