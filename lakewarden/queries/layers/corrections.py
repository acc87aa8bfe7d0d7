"""Queries that apply data corrections, schema changes and rollbacks, and report the impact."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from lakewarden.access import DEFAULT_POLICY, ENGINEER
from lakewarden.commerce import ENTITIES, GOVERNED_DATASETS, ORDER_ITEMS
from lakewarden.jobs import audits, corrections, processed, refresh, restore, views
from lakewarden.lake import Lake
from lakewarden.model import Dataset
from lakewarden.parallel import parallel_map
from lakewarden.plans.loads import loaded_after, loaded_by
from lakewarden.queries.support import (
    HISTORY_END_DATE,
    RUN_DATE,
    build_raw_lake,
    read_raw_tables,
    build_refreshed_lake,
    scratch_lake,
)
from lakewarden.sources.export import ExportReader
from lakewarden.sources.scratch import materialize
from lakewarden.streaming import arrivals

FAULTY_LOAD_DATE = date(2026, 3, 11)
LAST_LOAD_DATE = date(2026, 4, 2)
NEW_COLUMN = "channel"


def withdraw_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back one load and report the outcome for each key it had written."""
    lake = build_refreshed_lake(spark, data_dir)
    return corrections.withdraw_load(lake, ENTITIES, FAULTY_LOAD_DATE, RUN_DATE)


def replay_quarantined_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay quarantined rows with decimal commas fixed and return upserted items and payments."""
    lake = build_refreshed_lake(spark, data_dir)
    audits.quarantine_active_loads(lake)
    return corrections.replay_quarantine(lake, RUN_DATE)


def add_declared_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a column, ingest uploads in both schema versions and return processed order items."""
    lake = build_raw_lake(spark, data_dir, ORDER_ITEMS)
    uploads = ExportReader(spark, data_dir).uploads()
    refresh.refresh_table(lake, ORDER_ITEMS, RUN_DATE)
    corrections.add_column(lake, ORDER_ITEMS, NEW_COLUMN, uploads, "uploads", RUN_DATE)
    return lake.table(ORDER_ITEMS.processed).read()


def migrate_lake_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a column across a live lake and count the rows in the engineer's views at each stage.

    The views are published before the column exists. They are read after uploads in both schema
    versions are ingested (`arrived`), and again after the last load is rolled back (`withdrawn`).
    """
    lake = build_refreshed_lake(spark, data_dir)
    views.publish_views(lake, DEFAULT_POLICY, GOVERNED_DATASETS)
    parallel_map(
        spark,
        ENTITIES,
        lambda entity: corrections.declare_column(lake, entity, NEW_COLUMN),
    )
    arrivals.refresh_curated_on_arrival(
        lake, ExportReader(spark, data_dir).upload_stream(), RUN_DATE
    )
    after_ingest_df = materialize(_engineer_view_counts(lake, "arrived"))
    corrections.withdraw(lake, ENTITIES, LAST_LOAD_DATE, RUN_DATE)
    return after_ingest_df.union(_engineer_view_counts(lake, "withdrawn"))


def restore_lake_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish two releases, restore the first and report the reverted changes."""
    lake = scratch_lake(spark)
    raw_tables = read_raw_tables(spark, data_dir)
    for load_filter, run_date in (
        (loaded_by, HISTORY_END_DATE + timedelta(1)),
        (loaded_after, RUN_DATE),
    ):
        batch_tables = {
            entity: load_filter(df, HISTORY_END_DATE)
            for entity, df in raw_tables.items()
        }
        processed.land(lake, batch_tables, str(run_date), gather=False)
        refresh.refresh_lake(lake, run_date)
    return restore.restore_release(lake, 1)


def _engineer_view_counts(lake: Lake, stage: str) -> DataFrame:
    def read_view(dataset: Dataset) -> DataFrame:
        return lake.spark.table(views.view_name(lake, ENGINEER, dataset))

    def build_non_null_count_agg(dataset: Dataset) -> list[Column]:
        non_null_count = (
            count(NEW_COLUMN)
            if NEW_COLUMN in lake.declared(dataset).columns
            else lit(None)
        )
        return [non_null_count.cast("bigint").alias("filled")]

    return refresh.compute_dataset_totals(
        read_view, build_non_null_count_agg
    ).selectExpr(
        f"'{stage}' AS stage",
        "layer",
        "dataset AS table_name",
        "row_count",
        f"filled AS {NEW_COLUMN}_rows",
        "amount_total",
    )
