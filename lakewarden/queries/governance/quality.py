"""Data quality queries for raw rows, loads and processed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakewarden.commerce import (
    ACCOUNTS,
    CUSTOMERS,
    ENTITIES,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCT_CATEGORIES,
    PRODUCTS,
    PURCHASES,
)
from lakewarden.jobs import audits
from lakewarden.jobs.curated import SOURCES
from lakewarden.plans import integrity, loads, monitoring, raw_quality
from lakewarden.plans.raw_quality import report_per_table
from lakewarden.queries.support import (
    RUN_DATE,
    get_cleaned_tables,
    read_raw_tables,
    scratch_lake,
)
from lakewarden.sources.export import ExportReader


def raw_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in every column of the raw tables."""
    return report_per_table(
        read_raw_tables(spark, data_dir), raw_quality.missing_values
    )


def raw_type_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report values that cannot be cast to their declared type, per typed column and load."""
    raw_tables = read_raw_tables(
        spark, data_dir, [ORDERS, ORDER_ITEMS, PRODUCTS, PAYMENTS]
    )
    return report_per_table(raw_tables, raw_quality.type_violations)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys in each raw table and whether their rows conflict."""
    return report_per_table(read_raw_tables(spark, data_dir), raw_quality.repeated_keys)


def quarantine_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine raw rows that fail validation and return the rejection reason for each."""
    quarantine_table = audits.quarantine_rejected_rows(
        scratch_lake(spark), read_raw_tables(spark, data_dir)
    )
    return quarantine_table.read().drop("record")


def cleaning_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each load's row count against its rejected, superseded and kept rows."""
    return report_per_table(
        read_raw_tables(spark, data_dir), raw_quality.reconciliation
    )


def load_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each raw table's latest load date, load volume and longest gap between loads."""
    return report_per_table(
        read_raw_tables(spark, data_dir),
        lambda raw_df, _: loads.compute_freshness(raw_df, RUN_DATE),
    )


def load_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the keys in each load that are new, changed or resent unchanged."""
    return report_per_table(read_raw_tables(spark, data_dir), loads.change_counts)


def load_amount_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in each load's price, freight and payment amounts against earlier loads."""
    return report_per_table(
        read_raw_tables(spark, data_dir, [ORDER_ITEMS, PAYMENTS]), loads.amount_drift
    )


def order_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report order status transitions between loads, flagging reopened orders."""
    return loads.order_status_changes(ExportReader(spark, data_dir).raw(ORDERS))


def late_order_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report order ingestion lag and count late-arriving orders that missed an earlier load."""
    return loads.late_order_arrivals(ExportReader(spark, data_dir).raw(ORDERS))


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's masked version history with validity dates (SCD Type 2)."""
    return loads.customer_history(ExportReader(spark, data_dir).raw(CUSTOMERS))


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys in the processed tables that have no matching parent row."""
    return integrity.orphan_references(_cleaned_tables_by_name(spark, data_dir))


def repairable_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match orphaned foreign keys to existing IDs that differ only in case or whitespace."""
    return integrity.repairable_orphans(_cleaned_tables_by_name(spark, data_dir))


def order_timeline_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find processed orders with missing or out-of-order lifecycle timestamps."""
    return integrity.timeline_violations(*get_cleaned_tables(spark, data_dir, ORDERS))


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each order's payments against its item and freight total."""
    tables = get_cleaned_tables(spark, data_dir, PURCHASES, ORDER_ITEMS, PAYMENTS)
    return integrity.payment_reconciliation(*tables)


def payment_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each load's payment total into resent, orphaned and published revenue amounts."""
    raw_df = ExportReader(spark, data_dir).raw(PAYMENTS)
    return integrity.payment_lineage(
        raw_df, *get_cleaned_tables(spark, data_dir, PURCHASES)
    )


def job_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each job's failure rate, longest failure streak, latest state and typical duration."""
    return monitoring.job_health(ExportReader(spark, data_dir).events())


def unannounced_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw files that had no storage event and so were never picked up by a refresh."""
    reader = ExportReader(spark, data_dir)
    return monitoring.unannounced_objects(reader.events(), reader.objects())


def upload_to_refresh_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily latency from upload to the next successful run of the table's cleaning job."""
    return monitoring.upload_to_refresh_delay(
        ExportReader(spark, data_dir).events(), ENTITIES
    )


def curated_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how long each curated dataset lagged behind its upstream processed tables."""
    return monitoring.curated_staleness(ExportReader(spark, data_dir).events(), SOURCES)


def _cleaned_tables_by_name(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    entities = (ACCOUNTS, PURCHASES, ORDER_ITEMS, PRODUCT_CATEGORIES, PAYMENTS)
    return dict(
        zip(
            (entity.name for entity in entities),
            get_cleaned_tables(spark, data_dir, *entities),
        )
    )
