"""Exact analyses of sales, customers and fulfilment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakewarden.commerce import (
    ACCOUNTS,
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCT_CATEGORIES,
    PURCHASES,
    SHIPPED_AT,
)
from lakewarden.plans import curated, customers, fulfilment, sales
from lakewarden.queries.support import get_cleaned_tables
from lakewarden.sources.export import ExportReader

TOP_N_PER_CATEGORY = 10
MIN_SHARED_ORDERS = 3


def category_sales_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate units, orders, revenue and revenue share per category and purchase month."""
    return sales.category_sales_monthly(_lines(spark, data_dir))


def best_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products in each category by units sold."""
    return sales.best_products_per_category(_lines(spark, data_dir), TOP_N_PER_CATEGORY)


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that co-occur in at least three orders and compute their lift."""
    return sales.products_bought_together(_lines(spark, data_dir), MIN_SHARED_ORDERS)


def payment_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down monthly revenue by payment type, with the mean number of installments."""
    return sales.payment_type_mix(
        *get_cleaned_tables(spark, data_dir, PURCHASES, PAYMENTS)
    )


def regional_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue by masked zip, by state and overall."""
    return sales.regional_sales_rollup(
        *get_cleaned_tables(spark, data_dir, CUSTOMERS, PURCHASES, PAYMENTS)
    )


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue with its running total, month-over-month and year-over-year ratios."""
    monthly_sales = curated.sales_metrics(
        *get_cleaned_tables(spark, data_dir, PURCHASES, PAYMENTS)
    )
    return sales.revenue_trend(monthly_sales)


def daily_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per day and flag anomalies against the trailing four-week median."""
    return sales.daily_volume_anomalies(*get_cleaned_tables(spark, data_dir, PURCHASES))


def seller_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each seller's sales and missed shipping deadlines."""
    tables = get_cleaned_tables(
        spark, data_dir, ORDERS.through(SHIPPED_AT), ORDER_ITEMS
    )
    return fulfilment.seller_performance(*tables)


def delivery_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize delivery times and late deliveries per customer state and purchase month."""
    return fulfilment.delivery_performance(
        *get_cleaned_tables(spark, data_dir, CUSTOMERS, ORDERS)
    )


def person_orders_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders and spend per person across all their accounts."""
    return customers.person_orders_summary(
        *get_cleaned_tables(spark, data_dir, ACCOUNTS, PURCHASES, PAYMENTS)
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each month's first-time buyers who order again in later months."""
    return customers.cohort_retention(
        *get_cleaned_tables(spark, data_dir, ACCOUNTS, PURCHASES)
    )


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the accounts that belong to the same person, resolving merges across all loads."""
    return customers.resolve_identities(ExportReader(spark, data_dir).raw(CUSTOMERS))


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = get_cleaned_tables(
        spark, data_dir, PURCHASES, ORDER_ITEMS, PRODUCT_CATEGORIES
    )
    return curated.order_details_per_item(*tables)
