"""Queries that train a model and return its predictions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lakewarden.commerce import (
    ACCOUNTS,
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    PURCHASES,
)
from lakewarden.models import (
    categories,
    forecast,
    late_delivery,
    payment_anomalies,
    segments,
)
from lakewarden.queries.support import RUN_DATE, get_cleaned_tables
from lakewarden.sources.export import ExportReader

# Training cutoffs: models train on data before these dates and predict from these dates onward.
FIRST_SCORED_DAY = date(2026, 1, 1)
FIRST_FORECAST_DAY = date(2026, 3, 1)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into five segments by recency, frequency and monetary value (RFM)."""
    tables = get_cleaned_tables(spark, data_dir, ACCOUNTS, PURCHASES, PAYMENTS)
    return segments.customer_segments(*tables, RUN_DATE)


def late_delivery_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recent order's predicted late-delivery probability and actual outcome."""
    tables = get_cleaned_tables(
        spark, data_dir, CUSTOMERS, ORDERS, ORDER_ITEMS, PRODUCTS
    )
    return late_delivery.predict_late_probabilities(*tables, FIRST_SCORED_DAY)


def product_category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for every new or uncategorized product."""
    return categories.suggest_categories(
        ExportReader(spark, data_dir).raw(PRODUCTS), FIRST_SCORED_DAY
    )


def order_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a four-week forecast of daily order volume alongside the actuals."""
    return forecast.forecast_daily_orders(
        *get_cleaned_tables(spark, data_dir, PURCHASES), FIRST_FORECAST_DAY
    )


def payment_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each paid order's payment anomaly score and its main contributing factor."""
    tables = get_cleaned_tables(spark, data_dir, PURCHASES, ORDER_ITEMS, PAYMENTS)
    return payment_anomalies.payment_anomaly_scores(*tables)
