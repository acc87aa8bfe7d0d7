"""Seller shipping and order delivery performance metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, count_if, try_divide

from lakewarden.commerce import (
    DELIVERED,
    ESTIMATED_DELIVERY_AT,
    PURCHASED_AT,
    SHIPPED_AT,
)
from lakewarden.functions.times import SECONDS_PER_DAY, seconds_between, utc_date
from lakewarden.model import MONTH_KEYS
from lakewarden.operators.joins import lookup_join
from lakewarden.operators.medians import exact_median
from lakewarden.sources.scratch import materialize


def is_late_delivery() -> Column:
    """Return whether an order arrived after its estimated date, or null if either date is null."""
    return utc_date(DELIVERED) > utc_date(ESTIMATED_DELIVERY_AT)


def seller_performance(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compute each seller's sales and the share of units shipped after their deadline."""
    shipped_late = col(SHIPPED_AT) > col("shipping_limit_date")
    totals = (
        lookup_join(items, orders.select("order_id", SHIPPED_AT), ["order_id"])
        .groupBy("seller_id")
        .agg(
            count("*").alias("units"),
            count_distinct("order_id").alias("total_orders"),
            count_distinct("product_id").alias("products"),
            F.sum("price").alias("item_revenue"),
            count(shipped_late).alias("timed_units"),
            count_if(shipped_late).alias("late_units"),
        )
    )
    return totals.withColumn("late_share", try_divide("late_units", "timed_units"))


def delivery_performance(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute mean and exact median delivery days and late orders per state and purchase month.

    Only orders delivered at or after their purchase time are included.
    """
    group_keys = ["customer_state", *MONTH_KEYS]
    delivered = orders.filter(col(DELIVERED) >= col(PURCHASED_AT)).select(
        "customer_id",
        *MONTH_KEYS,
        (seconds_between(PURCHASED_AT, DELIVERED) / SECONDS_PER_DAY).alias("days"),
        is_late_delivery().alias("late"),
    )
    customer_states = customers.select("customer_id", "customer_state")
    deliveries = materialize(
        lookup_join(delivered, customer_states, ["customer_id"]).drop("customer_id")
    )
    totals = deliveries.groupBy(*group_keys).agg(
        count("*").alias("delivered_orders"),
        avg("days").alias("avg_days"),
        count_if("late").alias("late_orders"),
    )
    medians = exact_median(deliveries, group_keys, "days", "median_days")
    return lookup_join(totals, medians, group_keys).select(
        *group_keys, "delivered_orders", "avg_days", "median_days", "late_orders"
    )
