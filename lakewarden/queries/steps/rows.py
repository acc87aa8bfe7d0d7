"""Row-level steps: type casting, filtering, deduplication and masking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakewarden.commerce import (
    CITY,
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    PURCHASED_AT,
    PURCHASES,
    ZIP,
)
from lakewarden.functions.parsing import to_amount, to_time
from lakewarden.model import LOAD_DATE, MONTH_KEYS, Entity
from lakewarden.operators import cleaning
from lakewarden.plans import curated, monitoring
from lakewarden.queries.support import RUN_DATE, get_cleaned_tables
from lakewarden.sources.events import extract_storage_events
from lakewarden.sources.export import ExportReader


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast raw products to their declared types. Invalid values become null."""
    return _typed(spark, data_dir, PRODUCTS)


def require_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw orders where both required IDs are non-null."""
    return cleaning.filter_not_null(
        ExportReader(spark, data_dir).raw(ORDERS), ORDERS.required
    )


def require_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed order items whose price and freight are both parseable and non-negative."""
    return cleaning.filter_non_negative(
        _typed(spark, data_dir, ORDER_ITEMS), ORDER_ITEMS.amounts
    )


def dedupe_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate products by key, keeping each retained row's load date."""
    return _deduplicate_entity(spark, data_dir, PRODUCTS)


def dedupe_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate order items by composite key. Null item numbers share one key per order."""
    return _deduplicate_entity(spark, data_dir, ORDER_ITEMS)


def mask_redact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw customer's ID and redacted city. Null cities are also redacted."""
    return _mask_customer_column(spark, data_dir, CITY)


def mask_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw customer's ID and the first two characters of the zip code."""
    return _mask_customer_column(spark, data_dir, ZIP)


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw purchase time and its parsed timestamp (null if unparseable)."""
    raw_df = ExportReader(spark, data_dir).raw(ORDERS)
    return raw_df.select(
        "order_id", PURCHASED_AT, to_time(PURCHASED_AT).alias("purchased_at")
    )


def cast_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw price and its parsed numeric value (null if unparseable)."""
    raw_df = ExportReader(spark, data_dir).raw(ORDER_ITEMS)
    return raw_df.select("order_id", "price", to_amount("price").alias("amount"))


def derive_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the UTC purchase year and month for each raw order."""
    with_month_df = cleaning.with_month(
        _typed(spark, data_dir, PURCHASES), PURCHASED_AT
    )
    return with_month_df.select("order_id", PURCHASED_AT, *MONTH_KEYS)


def stamp_run_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed products with the load date replaced by the run date."""
    return cleaning.stamp(_typed(spark, data_dir, PRODUCTS), LOAD_DATE, RUN_DATE)


def total_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price plus freight for each processed order item."""
    (items_df,) = get_cleaned_tables(spark, data_dir, ORDER_ITEMS)
    return items_df.select(*ORDER_ITEMS.key, curated.total_price().alias("total_price"))


def drop_restricted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the columns classified as restricted from the processed payments."""
    return curated.drop_restricted_columns(
        *get_cleaned_tables(spark, data_dir, PAYMENTS)
    )


def match_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event deliveries that match the raw file arrival rule, with bucket and object key."""
    return extract_storage_events(ExportReader(spark, data_dir).events())


def skip_empty_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each object version would have triggered a refresh, based on its size."""
    return monitoring.flag_empty_arrivals(ExportReader(spark, data_dir).objects()).drop(
        "last_modified"
    )


def _typed(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    return cleaning.conform_to_schema(ExportReader(spark, data_dir).raw(entity), entity)


def _deduplicate_entity(
    spark: SparkSession, data_dir: str, entity: Entity
) -> DataFrame:
    valid_df = cleaning.filter_valid_rows(
        ExportReader(spark, data_dir).raw(entity), entity
    )
    return cleaning.deduplicate_by_key(valid_df, entity)


def _mask_customer_column(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    customers_df = _typed(spark, data_dir, CUSTOMERS).select("customer_id", column)
    return cleaning.apply_masks(customers_df, {column: CUSTOMERS.masks[column]})
