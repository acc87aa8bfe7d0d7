"""Table-level steps: joins, aggregations and access restrictions on processed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakewarden.access import ANALYST, DEFAULT_POLICY
from lakewarden.commerce import (
    ACCOUNTS,
    CATEGORY,
    CUSTOMER_ORDERS_SUMMARY,
    CUSTOMERS,
    ORDER_DETAILS_ENRICHED,
    ORDER_ITEMS,
    PAYMENTS,
    PRODUCT_CATEGORIES,
    PURCHASED_AT,
    PURCHASES,
    SALES_METRICS,
)
from lakewarden.jobs.curated import BUILD_SPECS
from lakewarden.model import MONTH_KEYS, Dataset
from lakewarden.operators.cleaning import blanks_to_null
from lakewarden.operators.joins import lookup_join
from lakewarden.plans import curated, reports
from lakewarden.queries.support import get_cleaned_tables
from lakewarden.sources.export import ExportReader


def join_customer_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join orders to customers to add `customer_unique_id`."""
    customers_df, orders_df = get_cleaned_tables(spark, data_dir, ACCOUNTS, PURCHASES)
    customer_ids_df = customers_df.select("customer_id", "customer_unique_id")
    return lookup_join(
        orders_df.select("order_id", "customer_id"), customer_ids_df, ["customer_id"]
    )


def join_payments_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join orders to their payment totals. Unpaid orders have null totals."""
    orders_df, payments_df = get_cleaned_tables(spark, data_dir, PURCHASES, PAYMENTS)
    totals_df = curated.with_payment_totals(orders_df, payments_df)
    return totals_df.select("order_id", "customer_id", "paid", "payments")


def join_paid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that have a payment, with their purchase month and amount paid."""
    return curated.paid_orders(
        *get_cleaned_tables(spark, data_dir, PURCHASES, PAYMENTS)
    )


def join_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join order items to orders to add `customer_id`."""
    orders_df, items_df = get_cleaned_tables(spark, data_dir, PURCHASES, ORDER_ITEMS)
    item_keys_df = items_df.select(*ORDER_ITEMS.key, "product_id")
    return lookup_join(
        item_keys_df, orders_df.select("order_id", "customer_id"), ["order_id"]
    )


def join_item_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join order items to products to add the category."""
    items_df, products_df = get_cleaned_tables(
        spark, data_dir, ORDER_ITEMS, PRODUCT_CATEGORIES
    )
    item_keys_df = items_df.select(*ORDER_ITEMS.key, "product_id")
    return lookup_join(
        item_keys_df, products_df.select("product_id", CATEGORY), ["product_id"]
    )


def join_payments_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each enriched item's order and product IDs, fanned out to one row per payment."""
    return _compute_dataset(spark, data_dir, ORDER_DETAILS_ENRICHED).select(
        "order_id", "product_id"
    )


def select_qualified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order, item and product columns selected by the four-way join."""
    return _compute_dataset(spark, data_dir, ORDER_DETAILS_ENRICHED).drop("total_price")


def agg_count_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact distinct count of paid orders per purchase month."""
    return _compute_dataset(spark, data_dir, SALES_METRICS).select(
        *MONTH_KEYS, "total_orders"
    )


def agg_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total spend per customer, or null for customers with no payments."""
    return _compute_dataset(spark, data_dir, CUSTOMER_ORDERS_SUMMARY).select(
        "customer_id", "total_spent"
    )


def agg_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average payment per purchase month."""
    return _compute_dataset(spark, data_dir, SALES_METRICS).select(
        *MONTH_KEYS, "avg_order_value"
    )


def agg_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw customer rows with null and non-null IDs."""
    raw_df = blanks_to_null(ExportReader(spark, data_dir).raw(CUSTOMERS), CUSTOMERS)
    return reports.null_counts(raw_df, "customer_id")


def agg_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest purchase timestamp in the processed orders."""
    return reports.latest(
        *get_cleaned_tables(spark, data_dir, PURCHASES),
        PURCHASED_AT,
        "latest_order_time",
    )


def agg_group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count processed orders by purchase month and status."""
    (orders_df,) = get_cleaned_tables(spark, data_dir, PURCHASES)
    return reports.count_rows_by(
        orders_df, [*MONTH_KEYS, "order_status"], "total_orders"
    )


def role_view_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer summary restricted to the two columns granted to the analyst role."""
    summary_df = _compute_dataset(spark, data_dir, CUSTOMER_ORDERS_SUMMARY)
    return DEFAULT_POLICY.restrict(summary_df, ANALYST, CUSTOMER_ORDERS_SUMMARY)


def role_view_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales metrics under the analyst role's table-level grant."""
    sales_df = _compute_dataset(spark, data_dir, SALES_METRICS)
    return DEFAULT_POLICY.restrict(sales_df, ANALYST, SALES_METRICS)


def _compute_dataset(spark: SparkSession, data_dir: str, dataset: Dataset) -> DataFrame:
    build_spec = BUILD_SPECS[dataset]
    return build_spec.plan(*get_cleaned_tables(spark, data_dir, *build_spec.inputs))
