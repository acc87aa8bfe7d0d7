"""Queries that build and read the processed layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakewarden.commerce import (
    CUSTOMERS,
    ENTITIES,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
)
from lakewarden.jobs import processed, refresh, upserts
from lakewarden.model import LOAD_DATE, Entity
from lakewarden.operators.cleaning import clean
from lakewarden.plans.loads import loaded_after, loaded_by
from lakewarden.queries.support import (
    HISTORY_END_DATE,
    RUN_DATE,
    build_processed_lake,
    build_raw_lake,
    scratch_lake,
)
from lakewarden.sources.export import ExportReader

FIRST_MONTH = (2025, 11)
LAST_MONTH = (2026, 1)


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild processed customers from CSV loads, deduplicated and with city and zip masked."""
    return _rebuild_processed_table(spark, data_dir, CUSTOMERS)


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild processed orders from CSV loads, deduplicated, in UTC and partitioned by month."""
    return _rebuild_processed_table(spark, data_dir, ORDERS)


def clean_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild processed order items from CSV loads, requiring a valid price and freight value."""
    return _rebuild_processed_table(spark, data_dir, ORDER_ITEMS)


def clean_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild processed payments from CSV loads, requiring an order ID and a valid amount."""
    return _rebuild_processed_table(spark, data_dir, PAYMENTS)


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild processed products from CSV loads, deduplicated and with typed measurements."""
    return _rebuild_processed_table(spark, data_dir, PRODUCTS)


def refresh_processed_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the five cleaning steps in order and return input and output row counts per step."""
    lake = build_raw_lake(spark, data_dir, *ENTITIES)
    refresh.refresh_processed_layer(lake, RUN_DATE)
    return refresh.count_rows_per_step(lake)


def external_table_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read processed orders through an external table that exposes only the declared columns."""
    return spark.table(
        build_processed_lake(spark, data_dir, ORDERS).register(ORDERS.processed)
    )


def scan_partition_pruned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read three purchase months of stored orders using partition pruning."""
    table = build_processed_lake(spark, data_dir, ORDERS).table(ORDERS.processed)
    return table.read_months(FIRST_MONTH, LAST_MONTH)


def merge_orders_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new loads and return the stored orders with each row's merge action."""
    lake = scratch_lake(spark)
    raw_df = ExportReader(spark, data_dir).raw(ORDERS)
    lake.table(ORDERS.processed).overwrite(
        clean(loaded_by(raw_df, HISTORY_END_DATE), ORDERS)
    )
    changes = upserts.merge_orders(
        lake, loaded_after(raw_df, HISTORY_END_DATE), "new_loads"
    )
    return upserts.with_merge_actions(lake, ORDERS, changes)


def merge_uploaded_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert uploaded files and return the stored payments with each row's merge action."""
    lake = build_processed_lake(spark, data_dir, PAYMENTS)
    uploads = ExportReader(spark, data_dir).uploads()
    changes = upserts.merge_uploads(lake, PAYMENTS, uploads, "uploads", RUN_DATE)
    return upserts.with_merge_actions(lake, PAYMENTS, changes).drop(LOAD_DATE)


def _rebuild_processed_table(
    spark: SparkSession, data_dir: str, entity: Entity
) -> DataFrame:
    lake = build_raw_lake(spark, data_dir, entity)
    return processed.rebuild_table(
        spark, entity, lake.raw, lake.processed, RUN_DATE
    ).read()
