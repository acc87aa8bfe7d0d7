"""Table definitions and governance rules for the e-commerce lake."""

from __future__ import annotations

from lakewarden.functions.masks import KeepPrefix, Redact
from lakewarden.model import (
    CURATED,
    LOAD_DATE,
    MONTH_KEYS,
    MONTH_COLUMNS,
    PROCESSED,
    RAW,
    REPORTING,
    Dataset,
    Entity,
)

PURCHASED_AT = "order_purchase_timestamp"
APPROVED_AT = "order_approved_at"
SHIPPED_AT = "order_delivered_carrier_date"
DELIVERED = "order_delivered_customer_date"
ESTIMATED_DELIVERY_AT = "order_estimated_delivery_date"
ORDER_TIMESTAMP_COLUMNS = (
    PURCHASED_AT,
    APPROVED_AT,
    SHIPPED_AT,
    DELIVERED,
    ESTIMATED_DELIVERY_AT,
)

CITY = "customer_city"
ZIP = "customer_zip_code_prefix"
CATEGORY = "product_category_name"

# The "lenght" misspelling matches the source headers.
PRODUCT_MEASURES = (
    "product_name_lenght",
    "product_description_lenght",
    "product_photos_qty",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)

CUSTOMERS = Entity(
    "customers",
    {
        "customer_id": "string",
        "customer_unique_id": "string",
        ZIP: "string",
        CITY: "string",
        "customer_state": "string",
    },
    key=("customer_id",),
    required=("customer_id", "customer_unique_id"),
    classification="confidential",
    masks={CITY: Redact(), ZIP: KeepPrefix(2)},
)

ORDERS = Entity(
    "orders",
    {
        "order_id": "string",
        "customer_id": "string",
        "order_status": "string",
        **dict.fromkeys(ORDER_TIMESTAMP_COLUMNS, "timestamp"),
    },
    key=("order_id",),
    required=("order_id", "customer_id"),
    classification="internal",
    month_of=PURCHASED_AT,
    hidden=(APPROVED_AT, SHIPPED_AT, DELIVERED, ESTIMATED_DELIVERY_AT, LOAD_DATE),
)

ORDER_ITEMS = Entity(
    "order_items",
    {
        "order_id": "string",
        "order_item_id": "int",
        "product_id": "string",
        "seller_id": "string",
        "shipping_limit_date": "timestamp",
        "price": "double",
        "freight_value": "double",
    },
    key=("order_id", "order_item_id"),
    required=("order_id", "product_id"),
    classification="internal",
    amounts=("price", "freight_value"),
    hidden=("seller_id", "shipping_limit_date"),
)

PRODUCTS = Entity(
    "products",
    {
        "product_id": "string",
        CATEGORY: "string",
        **dict.fromkeys(PRODUCT_MEASURES, "int"),
    },
    key=("product_id",),
    required=("product_id",),
    classification="public",
    hidden=PRODUCT_MEASURES,
)

PAYMENTS = Entity(
    "payments",
    {
        "order_id": "string",
        "payment_sequential": "int",
        "payment_type": "string",
        "payment_installments": "int",
        "payment_value": "double",
    },
    key=("order_id", "payment_sequential"),
    required=("order_id",),
    classification="confidential",
    amounts=("payment_value",),
    restricted=("payment_value",),
)

# Listed in processing order: parent tables come before the tables that reference them.
ENTITIES = (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS, PAYMENTS)


def get_entity(name: str) -> Entity:
    """Return the entity with the given name, with its full schema."""
    return next(entity for entity in ENTITIES if entity.name == name)


# Projections of three entities onto their leading columns, which are all that most jobs need.
ACCOUNTS = CUSTOMERS.through("customer_unique_id")
PURCHASES = ORDERS.through(PURCHASED_AT)
PRODUCT_CATEGORIES = PRODUCTS.through(CATEGORY)

CUSTOMER_ORDERS_SUMMARY = Dataset(
    "customer_orders_summary",
    CURATED,
    {
        "customer_id": "string",
        "total_orders": "bigint",
        "total_spent": "double",
        "avg_order_value": "double",
        CITY: "string",
    },
    hidden=(CITY,),
    versioned=True,
    bucket_by="customer_id",
)

_LINE_COLUMNS = {
    "customer_id": "string",
    PURCHASED_AT: "timestamp",
    "product_id": "string",
    "price": "double",
    "freight_value": "double",
    CATEGORY: "string",
    "total_price": "double",
}

ORDER_DETAILS_ENRICHED = Dataset(
    "order_details_enriched",
    CURATED,
    {"order_id": "string", **_LINE_COLUMNS},
    versioned=True,
    bucket_by="order_id",
)

ORDER_DETAILS_PER_ITEM = Dataset(
    "order_details_per_item",
    CURATED,
    {"order_id": "string", "order_item_id": "int", **_LINE_COLUMNS},
    versioned=True,
)

PAYMENT_DETAILS = Dataset(
    "payment_details",
    CURATED,
    {
        "order_id": "string",
        "payment_sequential": "int",
        "payment_type": "string",
        "payment_installments": "int",
        "customer_id": "string",
        PURCHASED_AT: "timestamp",
    },
    versioned=True,
)

# Monthly sales subtotals per order bucket, so an update only re-aggregates the affected buckets.
SUBTOTALS = "subtotals"

SALES_METRICS = Dataset(
    "sales_metrics",
    CURATED,
    {
        **MONTH_COLUMNS,
        "total_revenue": "double",
        "total_orders": "bigint",
        "avg_order_value": "double",
    },
    partition_by=MONTH_KEYS,
    versioned=True,
    internal={
        SUBTOTALS: "array<struct<bucket:int,paid:double,orders:bigint,payments:bigint>>"
    },
)

CUSTOMER_DATA_QUALITY = Dataset(
    "customer_data_quality",
    REPORTING,
    {
        "report_date": "date",
        "total_records": "bigint",
        "non_null_customer_id": "bigint",
        "null_customer_id": "bigint",
    },
    versioned=True,
)

DATA_FRESHNESS = Dataset(
    "data_freshness",
    REPORTING,
    {"report_date": "date", "latest_order_time": "timestamp"},
    versioned=True,
)

ORDERS_VOLUME = Dataset(
    "orders_volume",
    REPORTING,
    {**MONTH_COLUMNS, "total_orders": "bigint"},
    versioned=True,
)

# Datasets that a full refresh builds downstream of the processed layer.
CURATED_DATASETS = (CUSTOMER_ORDERS_SUMMARY, ORDER_DETAILS_ENRICHED, SALES_METRICS)
REPORT_DATASETS = (CUSTOMER_DATA_QUALITY, DATA_FRESHNESS, ORDERS_VOLUME)
DERIVED_DATASETS = (*CURATED_DATASETS, *REPORT_DATASETS)
DATASETS = (*(entity.processed for entity in ENTITIES), *DERIVED_DATASETS)

# Tables across all four layers that roles can be granted access to.
GOVERNED_DATASETS = (*(entity.raw for entity in ENTITIES), *DATASETS)

# Retention period in days and object store bucket for each layer.
RETENTION_DAYS = {RAW: 30, PROCESSED: 90, CURATED: 365}
BUCKETS = {RAW: "lake-raw", PROCESSED: "lake-processed", CURATED: "lake-curated"}
BUCKET_RETENTION_DAYS = {BUCKETS[layer]: days for layer, days in RETENTION_DAYS.items()}
