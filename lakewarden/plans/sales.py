"""Sales analyses. `order_lines` are the rows of `order_details_per_item`, one per unit sold."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    expr,
    lag,
    lit,
    make_date,
    row_number,
    size,
    sort_array,
    try_divide,
    when,
)

from lakewarden.commerce import CATEGORY, PURCHASED_AT, ZIP
from lakewarden.functions.rows import rollup_level
from lakewarden.functions.times import utc_date
from lakewarden.model import MONTH_KEYS
from lakewarden.operators.calendar import fill_gaps
from lakewarden.operators.cleaning import with_month
from lakewarden.operators.cooccurrence import find_frequent_pairs
from lakewarden.operators.joins import lookup_join
from lakewarden.plans.curated import account_totals
from lakewarden.sources.scratch import materialize

BASELINE_DAYS = 28


def category_sales_monthly(order_lines: DataFrame) -> DataFrame:
    """Aggregate units, orders, revenue and monthly revenue share by category and purchase month."""
    totals = (
        with_month(order_lines, PURCHASED_AT)
        .groupBy(*MONTH_KEYS, CATEGORY)
        .agg(*_item_aggregates(), F.sum("freight_value").alias("freight_total"))
    )
    return totals.withColumn(
        "revenue_share", _share_of_total("item_revenue", MONTH_KEYS)
    )


def best_products_per_category(order_lines: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each category's `top_n` products by units sold, breaking ties by lowest product ID.

    Spark applies the rank limit within each task before shuffling by category.
    """
    totals = order_lines.groupBy(CATEGORY, "product_id").agg(*_item_aggregates())
    rank_window = Window.partitionBy(CATEGORY).orderBy(desc("units"), "product_id")
    ranked = totals.withColumn("sales_rank", row_number().over(rank_window))
    return ranked.filter(col("sales_rank") <= top_n).select(
        CATEGORY, "sales_rank", "product_id", "units", "total_orders", "item_revenue"
    )


def products_bought_together(order_lines: DataFrame, min_orders: int = 3) -> DataFrame:
    """Find product pairs that co-occur in at least `min_orders` orders and compute their lift."""
    baskets = materialize(
        order_lines.selectExpr("order_id AS group", "product_id AS member").distinct()
    )
    total_orders = baskets.agg(count_distinct("group")).scalar()
    orders_per_product = baskets.groupBy("member").count()
    pairs = find_frequent_pairs(baskets, min_orders).toDF(
        "product_a", "product_b", "orders_together"
    )
    for side in "ab":
        counts = orders_per_product.toDF(f"product_{side}", f"orders_{side}")
        pairs = lookup_join(pairs, counts, [f"product_{side}"])
    expected_orders = col("orders_a").cast("double") * col("orders_b") / total_orders
    return pairs.withColumn("lift", col("orders_together") / expected_orders)


def payment_type_mix(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Break down monthly revenue by payment type, with the mean number of installments."""
    per_order = payments.groupBy("order_id", "payment_type").agg(
        count("*").alias("payments"),
        F.sum("payment_value").alias("paid"),
        F.sum("payment_installments").alias("installments"),
        count("payment_installments").alias("with_installments"),
    )
    totals = (
        lookup_join(per_order, orders.select("order_id", *MONTH_KEYS), ["order_id"])
        .groupBy(*MONTH_KEYS, "payment_type")
        .agg(
            F.sum("payments").alias("payments"),
            count("*").alias("total_orders"),
            F.sum("paid").alias("total_revenue"),
            try_divide(F.sum("installments"), F.sum("with_installments")).alias("mean"),
        )
    )
    shares = totals.withColumn(
        "revenue_share", _share_of_total("total_revenue", MONTH_KEYS)
    )
    return shares.withColumn("avg_installments", col("mean")).drop("mean")


def regional_sales_rollup(
    customers: DataFrame, orders: DataFrame, payments: DataFrame
) -> DataFrame:
    """Roll up revenue, paid orders and paying persons by masked zip, by state and overall."""
    paying_accounts = account_totals(orders, payments).filter("paid_orders > 0")
    by_region = paying_accounts.join(customers, "customer_id").rollup(
        "customer_state", ZIP
    )
    totals = by_region.agg(
        rollup_level("zip", "state", "all").alias("level"),
        F.sum("total_spent").alias("total_revenue"),
        F.sum("paid_orders").alias("total_orders"),
        count_distinct("customer_unique_id").alias("persons"),
    )
    return totals.select(
        "level", "customer_state", ZIP, "total_revenue", "total_orders", "persons"
    )


def revenue_trend(monthly_sales: DataFrame) -> DataFrame:
    """Fill missing months and add running revenue, month-over-month and year-over-year ratios."""
    with_month_start = monthly_sales.withColumn(
        "month_start", make_date(*MONTH_KEYS, lit(1))
    )
    months = fill_gaps(
        with_month_start.filter(col("month_start").isNotNull()),
        "month_start",
        "month",
        ["total_revenue", "total_orders"],
    )
    month_window = Window.orderBy("month_start")

    def revenue_ratio(lag_months: int) -> Column:
        return try_divide(
            "total_revenue", lag("total_revenue", lag_months).over(month_window)
        )

    return months.withColumns(
        {
            "running_revenue": F.sum("total_revenue").over(month_window),
            "ratio_to_last_month": revenue_ratio(1),
            "ratio_to_last_year": revenue_ratio(12),
        }
    )


def daily_orders(orders: DataFrame) -> DataFrame:
    """Count orders per UTC purchase date. Dates with no orders are omitted."""
    by_date = orders.groupBy(utc_date(PURCHASED_AT).alias("order_date"))
    return by_date.agg(count("*").alias("total_orders")).filter(
        col("order_date").isNotNull()
    )


def daily_volume_anomalies(orders: DataFrame) -> DataFrame:
    """Flag days with more than twice, or less than half, the trailing four-week median volume."""
    daily_counts = fill_gaps(
        daily_orders(orders), "order_date", "day", ["total_orders"]
    )
    baseline_window = Window.orderBy("order_date").rowsBetween(-BASELINE_DAYS, -1)
    recent_counts = col("recent")
    median = (
        recent_counts[(BASELINE_DAYS - 1) // 2] + recent_counts[BASELINE_DAYS // 2]
    ) / 2
    flag = (
        when(expr("total_orders > 2 * baseline"), "spike")
        .when(expr("total_orders < baseline / 2"), "drop")
        .when(col("baseline").isNotNull(), "normal")
    )
    return (
        daily_counts.withColumn(
            "recent", sort_array(collect_list("total_orders").over(baseline_window))
        )
        .withColumn("baseline", when(size(recent_counts) == BASELINE_DAYS, median))
        .select("order_date", "total_orders", "baseline", flag.alias("flag"))
    )


def _item_aggregates() -> list[Column]:
    return [
        count("*").alias("units"),
        count_distinct("order_id").alias("total_orders"),
        F.sum("price").alias("item_revenue"),
    ]


def _share_of_total(amount_col: str, partition_cols: Sequence[str]) -> Column:
    return try_divide(
        amount_col, F.sum(amount_col).over(Window.partitionBy(*partition_cols))
    )
