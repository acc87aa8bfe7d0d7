"""Queries that publish governance reports and read them back from the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakewarden.commerce import (
    CUSTOMER_DATA_QUALITY,
    DATA_FRESHNESS,
    ORDERS,
    ORDERS_VOLUME,
)
from lakewarden.jobs import audits, reporting
from lakewarden.model import Dataset
from lakewarden.queries.support import RUN_DATE, build_processed_lake, scratch_lake
from lakewarden.sources.export import ExportReader


def customer_data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the total number of processed customers and the number with a null ID."""
    return _publish_and_read_report(spark, data_dir, CUSTOMER_DATA_QUALITY)


def data_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the latest purchase timestamp in the processed orders."""
    return _publish_and_read_report(spark, data_dir, DATA_FRESHNESS)


def orders_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of processed orders per purchase month."""
    return _publish_and_read_report(spark, data_dir, ORDERS_VOLUME)


def order_report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the order volume and freshness reports as of each historical load."""
    return audits.backfill_order_reports(
        scratch_lake(spark), ExportReader(spark, data_dir).raw(ORDERS)
    )


def _publish_and_read_report(
    spark: SparkSession, data_dir: str, dataset: Dataset
) -> DataFrame:
    lake = build_processed_lake(spark, data_dir, reporting.REPORTS[dataset].source)
    return spark.table(reporting.publish_report(lake, dataset, RUN_DATE))
