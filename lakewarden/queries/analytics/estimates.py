"""Approximate aggregates that are cheap enough to run on every refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakewarden.commerce import ORDER_ITEMS, ORDERS, PAYMENTS, PURCHASES
from lakewarden.jobs import audits
from lakewarden.plans import estimates, raw_quality
from lakewarden.queries.support import get_cleaned_tables, read_raw_tables, scratch_lake
from lakewarden.sources.export import ExportReader

HEAVY_HITTER_SHARE = 0.01


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column's non-empty count, maximum length and approximate distinct count."""
    return raw_quality.report_per_table(
        read_raw_tables(spark, data_dir), estimates.column_profile
    )


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per month, per year and overall from stored monthly sketches."""
    (orders,) = get_cleaned_tables(spark, data_dir, PURCHASES)
    sketch_table = audits.store_buyer_sketches(scratch_lake(spark), orders)
    return estimates.estimate_active_customers(sketch_table.read())


def approx_payment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of payment amounts per payment type."""
    return estimates.payment_quantiles(*get_cleaned_tables(spark, data_dir, PAYMENTS))


def approx_dominant_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers, products and sellers that make up at least 1% of their table's raw rows."""
    reader = ExportReader(spark, data_dir)
    customer_heavy_hitters = estimates.find_heavy_hitters(
        reader.raw(ORDERS), ["customer_id"], HEAVY_HITTER_SHARE
    )
    item_heavy_hitters = estimates.find_heavy_hitters(
        reader.raw(ORDER_ITEMS), ["product_id", "seller_id"], HEAVY_HITTER_SHARE
    )
    return customer_heavy_hitters.unionByName(item_heavy_hitters)
