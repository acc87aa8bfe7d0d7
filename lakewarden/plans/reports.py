"""Governance reports on the completeness, freshness and volume of the processed layer."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, from_json, lit, timestamp_micros, when

from lakewarden.commerce import CUSTOMERS, ORDERS, PURCHASED_AT
from lakewarden.model import MONTH_KEYS
from lakewarden.operators.multisets import gain

# Exceeds the number of months in the supported timestamp range. With capacity for every item, the
# frequent-items sketch evicts nothing and its counts are exact.
_ALL_MONTHS = 2**17

# Mergeable aggregates per entity, collected while its processed table is written.
WRITE_METRICS = {
    CUSTOMERS.name: {"records": "count(*)", "ids": "count(customer_id)"},
    ORDERS.name: {
        "latest": f"max(unix_micros({PURCHASED_AT}))",
        "months": "approx_top_k(coalesce(order_year * 100 + order_month, 0), "
        f"{_ALL_MONTHS}, {_ALL_MONTHS})",
    },
}


def null_counts(df: DataFrame, column: str) -> DataFrame:
    """Return one row with the total, non-null and null record counts for `column`."""
    return df.agg(
        F.count("*").alias("total_records"),
        F.count(column).alias(f"non_null_{column}"),
        (F.count("*") - F.count(column)).alias(f"null_{column}"),
    )


def latest(df: DataFrame, column: str, output_col: str) -> DataFrame:
    """Return one row with the maximum of `column`, or null if it has no values."""
    return df.agg(F.max(column).alias(output_col))


def count_rows_by(
    df: DataFrame, group_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Count the rows in each group."""
    return df.groupBy(*group_cols).agg(F.count("*").alias(output_col))


def customer_quality(customers: DataFrame) -> DataFrame:
    """Count customers and null customer IDs. There should be no null IDs after cleaning."""
    return null_counts(customers, "customer_id")


def measured_quality(spark: SparkSession, metrics: Mapping[str, Any]) -> DataFrame:
    """Build the `customer_quality` report from the customers table's `WRITE_METRICS`."""
    return _single_row_df(spark).select(
        _id_counts(lit(metrics["records"]), lit(metrics["ids"]))
    )


def carried_quality(last: DataFrame, changes: DataFrame) -> DataFrame:
    """Incrementally update the previous `customer_quality` report with changed customers."""
    id_delta = when(col("customer_id").isNotNull(), gain()).otherwise(0)
    deltas = changes.select(_id_counts(gain(), id_delta))
    return (
        last.select(deltas.columns)
        .union(deltas)
        .agg(*(F.sum(c).alias(c) for c in deltas.columns))
    )


def freshness(orders: DataFrame) -> DataFrame:
    """Return the latest purchase timestamp in the lake."""
    return latest(orders, PURCHASED_AT, "latest_order_time")


def measured_freshness(spark: SparkSession, metrics: Mapping[str, Any]) -> DataFrame:
    """Build the `freshness` report from the orders table's `WRITE_METRICS`."""
    latest_time = timestamp_micros(lit(metrics["latest"]).cast("bigint"))
    return _single_row_df(spark).select(latest_time.alias("latest_order_time"))


def carried_freshness(last: DataFrame, changes: DataFrame) -> DataFrame | None:
    """Incrementally update the previous `freshness` report with changed orders.

    Return None if the previous latest timestamp may have been removed.
    """
    deltas = changes.groupBy(PURCHASED_AT).agg(F.sum(gain()).alias("gain"))
    previous_max = last.select(col("latest_order_time").alias(PURCHASED_AT))
    if (
        not deltas.filter("gain < 0")
        .join(previous_max, PURCHASED_AT, "left_semi")
        .isEmpty()
    ):
        return None
    return freshness(previous_max.union(deltas.filter("gain > 0").select(PURCHASED_AT)))


def orders_volume(orders: DataFrame) -> DataFrame:
    """Count orders per purchase month, including unpaid orders."""
    return count_rows_by(orders, MONTH_KEYS, "total_orders")


def measured_volume(spark: SparkSession, metrics: Mapping[str, Any]) -> DataFrame:
    """Build the `orders_volume` report from the orders table's `WRITE_METRICS`."""
    month_counts = from_json(lit(json.dumps(metrics["months"])), "array<array<bigint>>")
    return (
        _single_row_df(spark)
        .select(explode(month_counts).alias("counted"))
        .selectExpr(
            "int(nullif(counted[0], 0) div 100) AS order_year",
            "int(nullif(counted[0], 0) % 100) AS order_month",
            "counted[1] AS total_orders",
        )
    )


def carried_volume(last: DataFrame, changes: DataFrame) -> DataFrame:
    """Incrementally update the previous `orders_volume` report with changed orders."""
    combined = last.unionByName(
        changes.select(*MONTH_KEYS, gain().alias("total_orders"))
    )
    totals = combined.groupBy(*MONTH_KEYS).agg(
        F.sum("total_orders").alias("total_orders")
    )
    return totals.filter("total_orders > 0")


def preview(df: DataFrame, num_rows: int = 10) -> DataFrame:
    """Return a few arbitrary rows to check that a table is readable. Spark stops the scan early."""
    return df.limit(num_rows)


def _single_row_df(spark: SparkSession) -> DataFrame:
    return spark.range(1, numPartitions=1)


def _id_counts(total: Column, non_null: Column) -> list[Column]:
    names = ("total_records", "non_null_customer_id", "null_customer_id")
    return [
        count.cast("bigint").alias(name)
        for count, name in zip((total, non_null, total - non_null), names)
    ]
