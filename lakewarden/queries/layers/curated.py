"""Queries that build the curated layer or run a full lake refresh."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lakewarden.commerce import (
    CUSTOMER_ORDERS_SUMMARY,
    CUSTOMERS,
    ORDER_DETAILS_ENRICHED,
    ORDER_DETAILS_PER_ITEM,
    ORDERS,
    PAYMENTS,
    SALES_METRICS,
)
from lakewarden.jobs import audits, incremental, refresh
from lakewarden.model import Dataset
from lakewarden.plans.loads import loaded_after, loaded_by
from lakewarden.queries.support import (
    HISTORY_END_DATE,
    build_curated_lake,
    read_raw_tables,
    build_refreshed_lake,
    scratch_lake,
)

AUDIT_DATE = date(2025, 12, 31)


def customer_orders_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the curated order count, total spend and average payment per customer."""
    return _build_and_read_dataset(spark, data_dir, CUSTOMER_ORDERS_SUMMARY)


def order_details_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return curated order items with customer, timestamp and category, repeated per payment."""
    return _build_and_read_dataset(spark, data_dir, ORDER_DETAILS_ENRICHED)


def order_details_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return curated order details with exactly one row per item, so prices are safe to sum."""
    return _build_and_read_dataset(spark, data_dir, ORDER_DETAILS_PER_ITEM)


def sales_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the curated revenue, paid order count and average payment per purchase month."""
    return _build_and_read_dataset(spark, data_dir, SALES_METRICS)


def incremental_sales_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales metrics before and after an incremental update from new loads."""
    lake = scratch_lake(spark)
    raw_dfs = read_raw_tables(spark, data_dir, [ORDERS, PAYMENTS]).values()
    historical_loads = (loaded_by(df, HISTORY_END_DATE) for df in raw_dfs)
    new_loads = (loaded_after(df, HISTORY_END_DATE) for df in raw_dfs)
    incremental.update_sales(lake, *historical_loads, "history")
    return incremental.update_sales(lake, *new_loads, "new_loads")


def customer_summary_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the customer summary as of the audit date from the raw loads."""
    raw_tables = read_raw_tables(spark, data_dir, [CUSTOMERS, ORDERS, PAYMENTS])
    return audits.customer_summary_as_of(*raw_tables.values(), AUDIT_DATE)


def refresh_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all eleven datasets from CSV loads and return their row counts and amount totals."""
    return refresh.build_inventory(build_refreshed_lake(spark, data_dir))


def _build_and_read_dataset(
    spark: SparkSession, data_dir: str, dataset: Dataset
) -> DataFrame:
    return build_curated_lake(spark, data_dir, dataset).table(dataset).read()
