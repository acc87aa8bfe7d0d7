"""Curated datasets: customer totals, enriched order lines and monthly sales.

Payments are aggregated per order before any join. This keeps the joins one-to-one and lets a
plain count replace every distinct count of orders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, sort_array, struct

from lakewarden.commerce import (
    CATEGORY,
    CITY,
    CUSTOMERS,
    ENTITIES,
    ORDER_DETAILS_ENRICHED,
    ORDER_DETAILS_PER_ITEM,
    PAYMENTS,
    PURCHASED_AT,
    SUBTOTALS,
)
from lakewarden.model import BUCKET, MONTH_KEYS
from lakewarden.operators.joins import (
    split_into_chunks,
    lookup_join,
    bucketed_lookup_join,
    repeat,
)
from lakewarden.operators.keysets import bucket_id

COPIES = "copies"


def drop_restricted_columns(df: DataFrame) -> DataFrame:
    """Drop every column that any entity classifies as restricted."""
    return df.drop(*(name for entity in ENTITIES for name in entity.restricted))


def total_price() -> Column:
    """Return the item price including freight."""
    return col("price") + col("freight_value")


def payments_per_order(payments: DataFrame) -> DataFrame:
    """Aggregate payments by order into the amount `paid` and the number of `payments`."""
    return payments.groupBy("order_id").agg(
        F.sum("payment_value").alias("paid"), count("*").alias("payments")
    )


def with_payment_totals(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Add payment totals to each order. The totals are null for unpaid orders."""
    return orders.join(payments_per_order(payments), "order_id", "left")


def paid_orders(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Return the orders that have a payment, with their purchase month and payment totals."""
    return orders.select("order_id", *MONTH_KEYS).join(
        payments_per_order(payments), "order_id"
    )


def monthly_sales(paid: DataFrame) -> DataFrame:
    """Aggregate the output of `paid_orders` into monthly revenue, order count and mean payment."""
    return paid.groupBy(*MONTH_KEYS).agg(
        F.sum("paid").alias("total_revenue"),
        count("*").alias("total_orders"),
        (F.sum("paid") / F.sum("payments")).alias("avg_order_value"),
    )


def sales_metrics(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute sales per purchase month for paid orders of any status.

    `avg_order_value` is the mean per payment, not per order. Orders without a purchase timestamp
    are grouped under a null year and month.
    """
    return monthly_sales(paid_orders(orders, payments))


def sales_subtotals(orders: DataFrame, payments: DataFrame, buckets: int) -> DataFrame:
    """Compute the amount paid and the order and payment counts per month and order ID bucket."""
    paid = paid_orders(orders, payments).withColumn(
        "bucket", bucket_id("order_id", buckets)
    )
    return paid.groupBy(*MONTH_KEYS, "bucket").agg(
        F.sum("paid").alias("paid"),
        count("*").alias("orders"),
        F.sum("payments").alias("payments"),
    )


def sales_from_subtotals(subtotals: DataFrame) -> DataFrame:
    """Roll subtotals up into `sales_metrics` rows, each with its subtotals (at most one per bucket)."""
    bucket_subtotals = collect_list(struct("bucket", "paid", "orders", "payments"))
    return subtotals.groupBy(*MONTH_KEYS).agg(
        F.sum("paid").alias("total_revenue"),
        F.sum("orders").alias("total_orders"),
        (F.sum("paid") / F.sum("payments")).alias("avg_order_value"),
        sort_array(bucket_subtotals).alias(SUBTOTALS),
    )


def sales_with_subtotals(
    orders: DataFrame, payments: DataFrame, buckets: int
) -> DataFrame:
    """Compute `sales_metrics` in its stored schema, which includes per-bucket subtotals."""
    return sales_from_subtotals(sales_subtotals(orders, payments, buckets))


def account_totals(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Aggregate orders by `customer_id` into counts, spend, and first and last purchase times."""
    by_account = with_payment_totals(orders, payments).groupBy("customer_id")
    return by_account.agg(
        count("*").alias("total_orders"),
        count("paid").alias("paid_orders"),
        F.sum("paid").alias("total_spent"),
        F.sum("payments").alias("payments"),
        F.min(PURCHASED_AT).alias("first_purchase"),
        F.max(PURCHASED_AT).alias("last_purchase"),
    )


def customer_orders_summary(
    customers: DataFrame, orders: DataFrame, payments: DataFrame
) -> DataFrame:
    """Compute order count, spend and mean payment for each known customer with an order.

    Spend and mean payment are null, not 0, for customers with no payments.
    """
    customer_totals = account_totals(orders, payments).join(
        customers, "customer_id", "left_semi"
    )
    return customer_totals.select(
        "customer_id",
        "total_orders",
        "total_spent",
        (col("total_spent") / col("payments")).alias("avg_order_value"),
        CUSTOMERS.masks[CITY].apply(CITY).alias(CITY),
    )


def order_lines(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    *,
    buckets: int | None = None,
) -> DataFrame:
    """Inner-join items to orders and products, adding all order columns and the product category.

    Pass `buckets` when orders and items are co-bucketed and evenly distributed. They are then
    joined bucket by bucket, without a shuffle that could split a skewed order. The output is
    bucketed by order into that many buckets and includes the bucket ID as a column.
    """
    lines = items.select(
        "order_id", "order_item_id", "product_id", "price", "freight_value"
    )
    categories = products.select("product_id", CATEGORY)
    if buckets:
        lines_with_orders = lines.join(orders, "order_id")
        bucket = bucket_id("order_id", buckets)
        enriched = bucketed_lookup_join(
            lines_with_orders,
            categories,
            "product_id",
            wanted=lines,
            bucket=bucket,
            buckets=buckets,
        )
    else:
        enriched = lookup_join(
            lookup_join(lines, orders, ["order_id"]), categories, ["product_id"]
        )
    return enriched.withColumn("total_price", total_price())


def order_details_per_item(
    orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Return one enriched line per item, so that prices can be summed without double counting."""
    return order_lines(orders, items, products).select(*ORDER_DETAILS_PER_ITEM.columns)


def order_details_enriched(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    payments: DataFrame,
    *,
    buckets: int | None = None,
) -> DataFrame:
    """Return each enriched line once per payment on its order, or once if the order is unpaid.

    Sums over this table overcount orders with multiple payments; aggregate
    `order_details_per_item` instead. Lines are replicated last to avoid shuffling the duplicates.
    """
    chunked_orders = split_into_chunks(with_copy_count(orders, payments), COPIES)
    lines = order_lines(chunked_orders, items, products, buckets=buckets)
    columns = (*ORDER_DETAILS_ENRICHED.columns, *([BUCKET] if buckets else []))
    return repeat(lines.select(*columns, COPIES), COPIES)


def with_copy_count(df: DataFrame, payments: DataFrame) -> DataFrame:
    """Add a `COPIES` column to orders or items: how many times each enriched line is emitted."""
    counts = (
        payments.groupBy("order_id")
        .agg(count("*").alias(COPIES))
        .filter(col(COPIES) > 1)
    )
    return df.join(counts, "order_id", "left").fillna(1, [COPIES])


def payment_details(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Join payments to their order's customer and purchase time, dropping restricted columns."""
    order_lookup = orders.select("order_id", "customer_id", PURCHASED_AT)
    return drop_restricted_columns(
        lookup_join(payments.select(*PAYMENTS.columns), order_lookup, ["order_id"])
    )
