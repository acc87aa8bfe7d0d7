"""Queries that stream raw CSV files in several micro-batches and return the resulting table."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from lakewarden.commerce import (
    CUSTOMERS,
    ENTITIES,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
)
from lakewarden.jobs.incremental import MonthlySales, OrderLinesJob
from lakewarden.jobs.refresh import build_monthly_inventory, refresh_table
from lakewarden.lake import Lake
from lakewarden.model import MONTH_KEYS, Entity
from lakewarden.parallel import parallel_map
from lakewarden.queries.support import RUN_DATE, build_raw_lake, build_refreshed_lake
from lakewarden.sources.export import ExportReader
from lakewarden.streaming import arrivals, loads
from lakewarden.streaming.runner import await_all

NUM_MICRO_BATCHES = 3
MAX_REJECTED_RATIO = 1 / 20


def stream_ingest_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a stream of raw customer files and return the masked processed table."""
    return run_streaming_ingest(spark, data_dir, CUSTOMERS)


def stream_ingest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a stream of raw order files and return the processed table."""
    return run_streaming_ingest(spark, data_dir, ORDERS)


def stream_sales_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales, updated incrementally from order and payment streams."""
    lake = build_raw_lake(spark, data_dir, ORDERS, PAYMENTS)
    job = MonthlySales(lake)
    await_all(
        loads.start_incremental(
            job, files_per_batch=_get_files_per_batch(lake, *job.inputs)
        )
    )
    return job.table.read()


def stream_order_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return enriched order lines, updated incrementally from item, order and product streams."""
    lake = build_raw_lake(spark, data_dir, ORDERS, ORDER_ITEMS, PRODUCTS)
    job = OrderLinesJob(lake)
    await_all(
        loads.start_incremental(
            job, files_per_batch=_get_files_per_batch(lake, *job.inputs)
        )
    )
    return job.table.read().drop(*MONTH_KEYS)


def stream_load_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratio of invalid order items per load, computed as the files arrive."""
    lake = build_raw_lake(spark, data_dir, ORDER_ITEMS)
    files_per_batch = _get_files_per_batch(lake, ORDER_ITEMS)
    await_all(
        loads.start_load_quality(
            lake, ORDER_ITEMS, MAX_REJECTED_RATIO, files_per_batch=files_per_batch
        )
    )
    return lake.table(loads.define_quality_dataset(ORDER_ITEMS)).read()


def refresh_on_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a stream of uploads into a cleaned lake and summarize its contents per table."""
    lake = build_raw_lake(spark, data_dir, *ENTITIES)
    parallel_map(spark, ENTITIES, lambda entity: refresh_table(lake, entity, RUN_DATE))
    arrivals.refresh_on_arrival(
        lake, ExportReader(spark, data_dir).upload_stream(), RUN_DATE
    )
    return arrivals.summarize_intake(lake)


def refresh_curated_on_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate a stream of uploads through a lake and summarize its curated data and reports."""
    lake = build_refreshed_lake(spark, data_dir)
    arrivals.refresh_curated_on_arrival(
        lake, ExportReader(spark, data_dir).upload_stream(), RUN_DATE
    )
    return build_monthly_inventory(lake)


def run_streaming_ingest(
    spark: SparkSession, data_dir: str, entity: Entity
) -> DataFrame:
    """Ingest a stream of an entity's raw files and return its processed table."""
    lake = build_raw_lake(spark, data_dir, entity)
    await_all(
        loads.start_ingest(
            lake, entity, RUN_DATE, files_per_batch=_get_files_per_batch(lake, entity)
        )
    )
    return lake.table(entity.processed).read()


def _get_files_per_batch(lake: Lake, *entities: Entity) -> int:
    return math.ceil(
        max(lake.loads(entity).file_count() for entity in entities) / NUM_MICRO_BATCHES
    )
