"""Queries for access control, privacy and data retention."""

from __future__ import annotations

from contextlib import suppress
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from lakewarden.access import ANALYST, DEFAULT_POLICY, AccessDenied, Policy
from lakewarden.commerce import (
    BUCKET_RETENTION_DAYS,
    CITY,
    CURATED_DATASETS,
    CUSTOMER_ORDERS_SUMMARY,
    CUSTOMERS,
    GOVERNED_DATASETS,
    ORDER_DETAILS_ENRICHED,
    ORDER_ITEMS,
    PAYMENTS,
    PURCHASES,
    RETENTION_DAYS,
    SALES_METRICS,
)
from lakewarden.jobs import audits, erasure, purge, refresh, views
from lakewarden.model import LOAD_DATE, RAW, Dataset
from lakewarden.operators.cleaning import blanks_to_null
from lakewarden.parallel import parallel_map
from lakewarden.plans import curated, privacy, raw_quality, retention
from lakewarden.queries.support import (
    RUN_DATE,
    get_cleaned_tables,
    build_curated_lake,
    build_processed_lake,
    read_raw_tables,
    build_refreshed_lake,
    scratch_lake,
)
from lakewarden.sources.export import ExportReader
from lakewarden.sources.scratch import create_scratch_folder, materialize
from lakewarden.streaming import arrivals

MIN_PERSONS_PER_GROUP = 5

# Requests each role makes in an access review: SQL, or (dataset, columns) where () means all.
REVIEW_REQUESTS = {
    1: (SALES_METRICS, ()),
    2: (CUSTOMER_ORDERS_SUMMARY, ()),
    3: (ORDER_DETAILS_ENRICHED, ()),
    4: "SELECT customer_id FROM curated_customer_orders_summary WHERE total_spent IS NOT NULL",
    5: "SELECT order_status, payment_value "
    "FROM processed_orders JOIN processed_payments USING (order_id)",
    6: (CUSTOMERS.raw, (CITY,)),
}


def analyst_customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the customer summary through the analyst view, which has only IDs and order counts."""
    datasets = (CUSTOMER_ORDERS_SUMMARY, SALES_METRICS)
    lake = build_curated_lake(spark, data_dir, *datasets)
    views.publish_views(lake, DEFAULT_POLICY, datasets)
    return views.read_as_role(lake, DEFAULT_POLICY, ANALYST, CUSTOMER_ORDERS_SUMMARY)


def role_views_from_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish curated views from the grants table and report each role's access."""
    policy = Policy.from_table(ExportReader(spark, data_dir).grants())
    lake = build_curated_lake(spark, data_dir, *CURATED_DATASETS)
    views.publish_views(lake, policy, CURATED_DATASETS)
    return views.build_access_report(lake, policy, CURATED_DATASETS).drop("layer")


def role_access_all_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the granted views for all four layers and report each role's access."""
    policy = Policy.from_table(ExportReader(spark, data_dir).grants())
    lake = build_refreshed_lake(spark, data_dir)
    views.publish_views(lake, policy, GOVERNED_DATASETS)
    return views.build_access_report(lake, policy, GOVERNED_DATASETS)


def access_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every access review request as every role and return the resulting audit trail."""
    policy = Policy.from_table(ExportReader(spark, data_dir).grants())
    lake = build_refreshed_lake(spark, data_dir)
    views.publish_views(lake, policy, GOVERNED_DATASETS)

    def run_request(role: str, request_number: int) -> None:
        with suppress(AccessDenied):
            if isinstance(request := REVIEW_REQUESTS[request_number], str):
                views.run_sql_as_role(
                    lake, policy, role, request, GOVERNED_DATASETS, request_number
                )
            else:
                views.read_as_role(lake, policy, role, *request, request_number)

    parallel_map(
        spark, product(policy.roles, REVIEW_REQUESTS), lambda args: run_request(*args)
    )
    return spark.table(lake.register_trail()).drop("request_id", "requested_at")


def erase_requested_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply erasure requests across the lake and count the rows deleted from each table."""
    requests_df = ExportReader(spark, data_dir).erasure_requests()
    return erasure.erase_persons(
        build_refreshed_lake(spark, data_dir), requests_df, RUN_DATE
    )


def drop_restricted_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments with the order's customer and timestamp, minus the restricted amount."""
    return curated.payment_details(
        *get_cleaned_tables(spark, data_dir, PURCHASES, PAYMENTS)
    )


def masked_group_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count persons per masked zip and state, flagging groups below the k-anonymity threshold."""
    return privacy.masked_group_sizes(
        *get_cleaned_tables(spark, data_dir, CUSTOMERS), MIN_PERSONS_PER_GROUP
    )


def masking_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unmasked city and zip values in the raw and stored processed customer tables."""
    lake = build_processed_lake(spark, data_dir, CUSTOMERS)
    return audits.check_masking(
        lake, CUSTOMERS, ExportReader(spark, data_dir).raw(CUSTOMERS)
    )


def dormant_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return erasure candidates: persons with no purchase or customer record in the past year."""
    raw_df = ExportReader(spark, data_dir).raw(CUSTOMERS)
    return privacy.dormant_persons(
        raw_df, *get_cleaned_tables(spark, data_dir, PURCHASES), RUN_DATE
    )


def apply_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw order items within the raw layer's retention period."""
    raw_df = blanks_to_null(ExportReader(spark, data_dir).raw(ORDER_ITEMS), ORDER_ITEMS)
    return retention.apply_retention(raw_df, RETENTION_DAYS[RAW], RUN_DATE)


def purge_expired_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge expired raw loads, ingest uploads, and report row counts before and after each step.

    The lake is in a scratch folder created by this run, so the expired files are also deleted.
    """
    scratch_folder = create_scratch_folder(spark)
    lake = build_refreshed_lake(spark, data_dir, scratch_folder)
    join_keys = ["layer", "dataset"]
    table_names = dict(
        zip(GOVERNED_DATASETS, parallel_map(spark, GOVERNED_DATASETS, lake.register))
    )

    def build_oldest_load_agg(dataset: Dataset) -> list[Column]:
        min_load_date = (
            F.min(LOAD_DATE) if dataset.layer == RAW else lit(None).cast("date")
        )
        return [min_load_date.alias("oldest_load")]

    def count_rows(count_column: str) -> DataFrame:
        totals_df = refresh.compute_dataset_totals(
            lambda dataset: spark.table(table_names[dataset]), build_oldest_load_agg
        )
        return totals_df.withColumnRenamed("row_count", count_column)

    before_purge_df = materialize(
        count_rows("rows_before").select(*join_keys, "rows_before")
    )
    scratch_folder.remove_parts(purge.expire_loads(lake, RETENTION_DAYS[RAW], RUN_DATE))
    after_purge_df = materialize(
        count_rows("rows_after_purge").select(*join_keys, "rows_after_purge")
    )
    arrivals.refresh_curated_on_arrival(
        lake, ExportReader(spark, data_dir).upload_stream(), RUN_DATE
    )
    return before_purge_df.join(after_purge_df, join_keys).join(
        count_rows("rows_at_end"), join_keys
    )


def raw_expiry_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the processed rows that a rebuild would lose after old raw loads expire."""
    return raw_quality.report_per_table(
        read_raw_tables(spark, data_dir),
        lambda raw_df, entity: retention.expiry_impact(
            raw_df, entity, RETENTION_DAYS[RAW], RUN_DATE
        ),
    )


def expire_lake_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored object's age and whether it exceeds its layer's retention period."""
    lake = scratch_lake(spark)
    objects_df = ExportReader(spark, data_dir).objects()
    return audits.list_expired_objects(
        lake, objects_df, BUCKET_RETENTION_DAYS, RUN_DATE
    )


def storage_by_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count objects, bytes, noncurrent versions and empty files per bucket and dataset."""
    return retention.storage_by_dataset(ExportReader(spark, data_dir).objects())


def small_file_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find object store folders with too many small files for their total size."""
    return retention.small_file_folders(ExportReader(spark, data_dir).objects())
