"""Audit jobs that record or verify data quality and compliance evidence for the lake."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame

from lakewarden.commerce import ACCOUNTS, CITY, ENTITIES, PAYMENTS, PURCHASES
from lakewarden.jobs.reporting import publish
from lakewarden.lake import Lake
from lakewarden.model import LOAD_DATE, MONTH_COLUMNS, PROCESSED, RAW, Dataset, Entity
from lakewarden.operators.cleaning import clean
from lakewarden.plans import (
    corrections,
    curated,
    estimates,
    loads,
    privacy,
    raw_quality,
    retention,
)
from lakewarden.sources.tables import Table

# Rejected rows are unmasked, so they stay in the raw layer.
QUARANTINE = Dataset(
    "quarantine",
    RAW,
    {
        "table_name": "string",
        LOAD_DATE: "date",
        "record_id": "string",
        "failed_column": "string",
        "reason": "string",
        "failed_value": "string",
        "record": "map<string,string>",
    },
    partition_by=("table_name",),
)

MONTHLY_BUYERS = Dataset(
    "monthly_buyers",
    PROCESSED,
    {**MONTH_COLUMNS, "total_orders": "bigint", "buyers": "binary"},
)


def quarantine_rejected_rows(lake: Lake, raw_dfs: Mapping[Entity, DataFrame]) -> Table:
    """Overwrite the quarantine table with the raw rows that fail validation and the reasons."""
    table = lake.table(QUARANTINE)
    table.overwrite(raw_quality.report_per_table(raw_dfs, raw_quality.rejected_rows))
    return table


def quarantine_active_loads(lake: Lake) -> Table:
    """Rebuild the quarantine table from the lake's active loads, excluding repaired rows."""
    raw_dfs = {}
    for history in map(lake.history, ENTITIES):
        active_df = history.without_withdrawn(history.read())
        if not history.repairs.was_never_filled():
            active_df = corrections.exclude_repaired_rows(
                active_df, history.repairs.read(), history.entity
            )
        raw_dfs[history.entity] = active_df
    return quarantine_rejected_rows(lake, raw_dfs)


def check_masking(lake: Lake, entity: Entity, raw_df: DataFrame) -> DataFrame:
    """Count unmasked values in an entity's raw rows and in its stored processed table."""
    dfs_by_layer = {RAW: raw_df, PROCESSED: lake.table(entity.processed).read()}
    return privacy.masking_compliance(dfs_by_layer, entity)


def list_expired_objects(
    lake: Lake, objects_df: DataFrame, retention_days: Mapping[str, int], run_date: date
) -> DataFrame:
    """Publish the `object_ages` and `expired_objects` reports and return `object_ages`."""
    ages_df = retention.object_expiry(objects_df, retention_days, run_date)
    published_df = lake.spark.table(publish(lake, "object_ages", ages_df, refresh=True))
    publish(
        lake,
        "expired_objects",
        published_df.filter("expired").drop("expired"),
        refresh=True,
    )
    return published_df


def backfill_order_reports(lake: Lake, raw_orders: DataFrame) -> DataFrame:
    """Publish the order report metrics as of each historical load."""
    history_df = loads.order_report_history(raw_orders)
    return lake.spark.table(
        publish(lake, "order_report_history", history_df, refresh=True)
    )


def customer_summary_as_of(
    raw_customers: DataFrame,
    raw_orders: DataFrame,
    raw_payments: DataFrame,
    as_of_date: date,
) -> DataFrame:
    """Build the customer summary from loads up to a date. No stored table is read or modified."""
    cleaned_dfs = (
        clean(loads.loaded_by(raw_df, as_of_date), entity, as_of_date)
        for raw_df, entity in zip(
            (raw_customers, raw_orders, raw_payments), (ACCOUNTS, PURCHASES, PAYMENTS)
        )
    )
    return curated.customer_orders_summary(*cleaned_dfs).drop(CITY)


def store_buyer_sketches(lake: Lake, orders: DataFrame) -> Table:
    """Store monthly buyer sketches, which can be merged to estimate any longer period."""
    table = lake.table(MONTHLY_BUYERS)
    table.overwrite(estimates.monthly_buyer_sketches(orders))
    return table
