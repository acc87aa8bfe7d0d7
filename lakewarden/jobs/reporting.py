"""Publish reports as named, Snappy-compressed Parquet tables in the reporting database.

The three governance reports reuse metrics collected while their source table was written, or
update their previous metrics incrementally from changed rows. They fall back to a full table scan
only when neither is possible, for example when the latest purchase was withdrawn.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from lakewarden.commerce import (
    ACCOUNTS,
    CUSTOMER_DATA_QUALITY,
    DATA_FRESHNESS,
    ORDERS_VOLUME,
    PURCHASES,
)
from lakewarden.jobs.curated import BUILT_FROM
from lakewarden.lake import Lake
from lakewarden.model import REPORTING, VERSION, Dataset, Entity
from lakewarden.operators.cleaning import stamp
from lakewarden.plans import reports
from lakewarden.sources import files
from lakewarden.sources.trail import ACCESS_TRAIL
from lakewarden.sources.versioned import VersionedTable

REPORT_DATE = "report_date"


class ReportExists(FileExistsError):
    """Raised when publishing would overwrite an existing report without `refresh=True`."""


@dataclass(frozen=True)
class ReportSpec:
    """A report's source entity and three equivalent ways to compute its metrics.

    Attributes:
        scanned: Computes them with a full scan of the source table.
        measured: Derives them from the metrics collected when the table was written.
        carried: Updates the previous metrics from changed rows; returns None if that is not possible.
    """

    source: Entity
    scanned: Callable[[DataFrame], DataFrame]
    measured: Callable[[SparkSession, Mapping[str, Any]], DataFrame]
    carried: Callable[[DataFrame, DataFrame], DataFrame | None]


REPORTS = {
    CUSTOMER_DATA_QUALITY: ReportSpec(
        ACCOUNTS,
        reports.customer_quality,
        reports.measured_quality,
        reports.carried_quality,
    ),
    DATA_FRESHNESS: ReportSpec(
        PURCHASES,
        reports.freshness,
        reports.measured_freshness,
        reports.carried_freshness,
    ),
    ORDERS_VOLUME: ReportSpec(
        PURCHASES,
        reports.orders_volume,
        reports.measured_volume,
        reports.carried_volume,
    ),
}


def publish(
    lake: Lake,
    name: str,
    df: DataFrame,
    *,
    refresh: bool = False,
    notes: Mapping[str, Any] | None = None,
) -> str:
    """Write a DataFrame as a report and return its SQL table name.

    Reports are audit evidence, so overwriting one raises `ReportExists` unless `refresh` is set.
    """
    dataset = Dataset(name, REPORTING, dict(df.dtypes), versioned=True)
    table = lake.table(dataset)
    entries = files.glob_paths(lake.spark, table.path, files.VISIBLE_FILES_GLOB)
    if name.lower() == ACCESS_TRAIL.name or not all(
        e.startswith(VERSION) for e in entries
    ):
        raise ValueError(f"{name} is a table of one of the lake's own jobs")
    if VERSION in map(str.lower, df.columns):
        raise ValueError(f"a report cannot have a column called {VERSION}")
    if not refresh and not table.is_blank():
        raise ReportExists(f"report {name} exists; ask for a refresh to replace it")
    table.overwrite(df, notes=notes)
    return lake.register(dataset)


def publish_report(
    lake: Lake, dataset: Dataset, run_date: date, *, refresh: bool = False
) -> str:
    """Publish a governance report from the stored processed layer and return its SQL table name."""
    source = lake.table(REPORTS[dataset].source.processed).at()
    metrics_df = _compute_metrics(REPORTS[dataset], source, lake.table(dataset))
    report_df = stamp(metrics_df, REPORT_DATE, run_date).select(*dataset.columns)
    lineage = _build_lineage_metadata(dataset, source, run_date)
    return publish(lake, dataset.name, report_df, refresh=refresh, notes=lineage)


def is_current(lake: Lake, dataset: Dataset, run_date: date) -> bool:
    """Return whether a report matches its source's current version and, if dated, `run_date`."""
    table = lake.table(dataset)
    source = lake.table(REPORTS[dataset].source.processed)
    return not table.is_blank() and table.current().notes == _build_lineage_metadata(
        dataset, source, run_date
    )


def _build_lineage_metadata(
    dataset: Dataset, source: VersionedTable, run_date: date
) -> dict[str, Any]:
    date_metadata = (
        {REPORT_DATE: str(run_date)} if REPORT_DATE in dataset.columns else {}
    )
    return {BUILT_FROM: [source.current().number], **date_metadata}


def _compute_metrics(
    spec: ReportSpec, source: VersionedTable, report_table: VersionedTable
) -> DataFrame:
    if write_metrics := source.current().metrics:
        return spec.measured(source.spark, write_metrics)
    source_versions = (
        None
        if report_table.is_blank()
        else report_table.current().notes.get(BUILT_FROM)
    )
    if (
        source_versions
        and (change_sets := source.change_sets_since(*source_versions)) is not None
    ):
        updated_df = spec.carried(report_table.read(), source.read_changes(change_sets))
        if updated_df is not None:
            return updated_df
    return spec.scanned(source.read())
