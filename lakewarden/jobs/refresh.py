"""Refresh individual datasets or entire layers.

Each step is logged in `Lake.runs` and publishes a complete version, so it is safe to rerun.
Once all datasets are up to date, their versions are recorded together in `Lake.releases`.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from lakewarden.commerce import (
    DATASETS,
    DERIVED_DATASETS,
    ENTITIES,
    GOVERNED_DATASETS,
    PURCHASED_AT,
)
from lakewarden.jobs import curated, reporting
from lakewarden.jobs.curated import BUILD_SPECS
from lakewarden.jobs.processed import rebuild_table
from lakewarden.jobs.reporting import REPORTS
from lakewarden.jobs.updates import catch_up
from lakewarden.lake import Lake
from lakewarden.model import MONTH_KEYS, RAW, Dataset, Entity
from lakewarden.operators.cleaning import with_month
from lakewarden.operators.joins import union_all
from lakewarden.parallel import run_and_collect_errors
from lakewarden.sources.catalog import quoted

logger = logging.getLogger(__name__)

# Monetary column summed per dataset to detect amounts dropped or duplicated between layers.
CONTROL_TOTAL_COLUMNS = {
    "order_items": "price",
    "payments": "payment_value",
    "customer_orders_summary": "total_spent",
    "order_details_enriched": "total_price",
    "sales_metrics": "total_revenue",
}


class RefreshFailed(RuntimeError):
    """Raised when a refresh fails. Lists the `failed` datasets, their errors, and those `skipped`."""

    def __init__(self, failed: Mapping[str, Exception], skipped: Sequence[str]) -> None:
        super().__init__(
            f"failed: {', '.join(failed)}; not run: {', '.join(skipped) or 'none'}"
        )
        self.failed = dict(failed)
        self.skipped = list(skipped)


def refresh_table(lake: Lake, entity: Entity, run_date: date) -> None:
    """Rebuild one processed table from its raw loads."""
    with lake.runs.run(entity.job_name):
        rebuild_table(lake.spark, entity, lake.raw, lake.processed, run_date)


def refresh_dataset(
    lake: Lake, dataset: Dataset, run_date: date, *, whole: bool = True
) -> None:
    """Build and register one curated dataset or governance report from the processed layer.

    With `whole=False`, only the rows affected by changes to its inputs are recomputed.
    """
    with lake.runs.run(dataset.name):
        if dataset in REPORTS:
            reporting.publish_report(lake, dataset, run_date, refresh=True)
        else:
            build_fn = curated.build_dataset if whole else curated.update_dataset
            build_fn(lake.spark, dataset, lake.processed, lake.curated)
            lake.register(dataset)


def refresh_stale(
    lake: Lake, run_date: date, failed: Mapping[str, Exception] | None = None
) -> None:
    """Update the curated datasets and reports whose processed tables or run date have changed.

    Staleness is read from the lake, so a run also completes work left unfinished by earlier runs.
    Datasets downstream of `failed` tables keep their last version, and `RefreshFailed` is raised.
    """
    _refresh_derived(lake, run_date, DERIVED_DATASETS, failed or {})


def update_lake(
    lake: Lake, run_date: date, failed: Mapping[str, Exception] | None = None
) -> None:
    """Apply recorded corrections and the run date to all layers, recomputing only affected keys.

    The `failed` tables and their downstream datasets are left unchanged.
    """
    failed = failed or {}
    healthy_entities = [entity for entity in ENTITIES if entity.name not in failed]
    refresh_stale(
        lake,
        run_date,
        {**failed, **_refresh_tables(lake, run_date, healthy_entities, catch_up)},
    )


def refresh_processed_layer(lake: Lake, run_date: date) -> None:
    """Rebuild the five processed tables sequentially, stopping at the first failure."""
    for step, entity in enumerate(ENTITIES, start=1):
        logger.info("step %d of %d: cleaning %s", step, len(ENTITIES), entity.name)
        try:
            refresh_table(lake, entity, run_date)
        except Exception as error:
            skipped = [remaining.name for remaining in ENTITIES[step:]]
            raise RefreshFailed({entity.name: error}, skipped) from error


def refresh_lake(
    lake: Lake, run_date: date, changed_entities: Sequence[Entity] = ENTITIES
) -> None:
    """Rebuild and register processed tables, then their downstream curated datasets and reports.

    `changed_entities` limits the refresh to entities with new loads. If a table fails, its
    downstream datasets are skipped and keep their last version. The others are still built, and
    `RefreshFailed` is raised at the end.
    """
    failed = _refresh_tables(lake, run_date, changed_entities, refresh_table)
    _refresh_derived(
        lake,
        run_date,
        _get_downstream_datasets(entity.name for entity in changed_entities),
        failed,
    )


def count_rows_per_step(lake: Lake) -> DataFrame:
    """Return the raw and processed row counts for each cleaning step."""
    return union_all(
        lake.table(entity.processed)
        .read()
        .agg(count("*").alias("processed_rows"))
        .select(
            lit(entity.name).alias("table_name"),
            lit(step).alias("step"),
            lake.history(entity).read().agg(count("*")).scalar().alias("raw_rows"),
            "processed_rows",
        )
        for step, entity in enumerate(ENTITIES, start=1)
    )


def compute_control_totals(
    df: DataFrame, dataset_name: str | None, *extra_aggs: Column
) -> DataFrame:
    """Return one row with `row_count`, `amount_total` (null if not monetary) and `extra_aggs`."""
    amount = (
        col(CONTROL_TOTAL_COLUMNS[dataset_name])
        if dataset_name in CONTROL_TOTAL_COLUMNS
        else lit(None)
    )
    return df.agg(
        count("*").alias("row_count"),
        F.sum(amount.cast("double")).alias("amount_total"),
        *extra_aggs,
    )


def compute_dataset_totals(
    read_fn: Callable[[Dataset], DataFrame],
    extra_aggs_fn: Callable[[Dataset], Sequence[Column]] = lambda _: (),
) -> DataFrame:
    """Return control totals per `layer` and `dataset`, including raw tables, read via `read_fn`."""
    return union_all(
        compute_control_totals(
            read_fn(ds), None if ds.layer == RAW else ds.name, *extra_aggs_fn(ds)
        ).select(lit(ds.layer).alias("layer"), lit(ds.name).alias("dataset"), "*")
        for ds in GOVERNED_DATASETS
    )


def build_inventory(lake: Lake) -> DataFrame:
    """Return control totals for every dataset in a refreshed lake, read through the catalog."""
    return union_all(
        compute_control_totals(_read_from_catalog(lake, dataset), dataset.name).select(
            lit(dataset.name).alias("dataset"), lit(dataset.layer).alias("layer"), "*"
        )
        for dataset in DATASETS
    )


def build_monthly_inventory(lake: Lake) -> DataFrame:
    """Return counts, amounts and the latest time per curated dataset or report and purchase month.

    Metrics that a dataset lacks are null, as are the month keys of a dataset without months.
    """

    def summarize_dataset(dataset: Dataset) -> DataFrame:
        df = _read_from_catalog(lake, dataset)
        df = with_month(df, PURCHASED_AT) if PURCHASED_AT in df.columns else df

        def column_or_null(data_type: str, *candidates: str | None) -> Column:
            return coalesce(
                *(set(candidates) & set(df.columns)), lit(None).cast(data_type)
            )

        return df.groupBy(
            lit(dataset.name).alias("dataset"),
            *(column_or_null("int", key).alias(key) for key in MONTH_KEYS),
        ).agg(
            count("*").alias("row_count"),
            F.sum(column_or_null("bigint", "total_orders", "total_records")).alias(
                "count_total"
            ),
            F.sum(
                column_or_null("double", CONTROL_TOTAL_COLUMNS.get(dataset.name))
            ).alias("amount_total"),
            F.max(column_or_null("timestamp", PURCHASED_AT, "latest_order_time")).alias(
                "latest_time"
            ),
        )

    return union_all(map(summarize_dataset, DERIVED_DATASETS))


def _read_from_catalog(lake: Lake, dataset: Dataset) -> DataFrame:
    return lake.spark.table(quoted(lake.database(dataset.layer), dataset.name))


def _refresh_tables(
    lake: Lake,
    run_date: date,
    entities: Sequence[Entity],
    refresh_fn: Callable[..., None],
) -> dict[str, Exception]:
    def refresh(entity: Entity) -> None:
        refresh_fn(lake, entity, run_date)
        lake.register(entity.processed)

    return {
        entity.name: error
        for entity, error in run_and_collect_errors(
            lake.spark, entities, refresh
        ).items()
    }


def _refresh_derived(
    lake: Lake,
    run_date: date,
    datasets: Sequence[Dataset],
    failed: Mapping[str, Exception],
) -> None:
    def refresh(dataset: Dataset) -> None:
        if _is_current(lake, dataset, run_date):
            lake.register(dataset)
        else:
            refresh_dataset(lake, dataset, run_date, whole=False)

    skipped = _get_downstream_datasets(failed)
    errors = run_and_collect_errors(
        lake.spark, [ds for ds in datasets if ds not in skipped], refresh
    )
    failed = {**failed, **{dataset.name: error for dataset, error in errors.items()}}
    if failed:
        cause = next(iter(failed.values()))
        raise RefreshFailed(failed, [dataset.name for dataset in skipped]) from cause
    if all(
        ds in datasets or _is_current(lake, ds, run_date) for ds in DERIVED_DATASETS
    ):
        lake.releases.add({ds.name: lake.table(ds).current().number for ds in DATASETS})


def _is_current(lake: Lake, dataset: Dataset, run_date: date) -> bool:
    if dataset in REPORTS:
        return reporting.is_current(lake, dataset, run_date)
    return curated.is_current(lake.spark, dataset, lake.processed, lake.curated)


def _get_input_entities(dataset: Dataset) -> Sequence[Entity]:
    return (
        [REPORTS[dataset].source] if dataset in REPORTS else BUILD_SPECS[dataset].inputs
    )


def _get_downstream_datasets(table_names: Iterable[str]) -> list[Dataset]:
    """Return the curated datasets and reports that read any of the given processed tables."""
    names = set(table_names)
    return [
        ds
        for ds in DERIVED_DATASETS
        if any(e.name in names for e in _get_input_entities(ds))
    ]
