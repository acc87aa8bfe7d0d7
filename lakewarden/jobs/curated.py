"""Build and incrementally update curated datasets from the processed layer."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lakewarden.commerce import (
    ACCOUNTS,
    CURATED_DATASETS,
    CUSTOMER_ORDERS_SUMMARY,
    ORDER_DETAILS_ENRICHED,
    ORDER_DETAILS_PER_ITEM,
    ORDER_ITEMS,
    PAYMENT_DETAILS,
    PAYMENTS,
    PRODUCT_CATEGORIES,
    PURCHASES,
    SALES_METRICS,
)
from lakewarden.jobs import deltas
from lakewarden.model import BUCKET, Dataset, Entity
from lakewarden.operators.keysets import bucket_id
from lakewarden.plans import curated
from lakewarden.sources.versioned import (
    VersionedTable,
    are_buckets_balanced,
    read_for_joins,
)

# Version metadata key that records the input table versions a dataset was built from.
BUILT_FROM = "built_from"


@dataclass(frozen=True)
class BuildSpec:
    """A dataset's query plan and its processed input entities, in argument order.

    Attributes:
        patch: Finds the keys affected by input changes and recomputes their rows.
        bucketed_plan: Optional alternative plan for co-bucketed inputs. Receives the dataset's
            bucket count.
        stored_plan: Plan that adds the dataset's internal columns. Receives the bucket count of
            the first input. When set, `patch` also receives the dataset's stored table.
    """

    plan: Callable[..., DataFrame]
    inputs: Sequence[Entity]
    patch: Callable[..., AbstractContextManager] | None = None
    bucketed_plan: Callable[..., DataFrame] | None = None
    stored_plan: Callable[..., DataFrame] | None = None


def _build_bucketed_order_details(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    payments: DataFrame,
    buckets: int,
) -> DataFrame:
    """Build bucketed order lines, unless the items-by-payments join fan-out would skew a bucket."""
    lines_df = curated.with_copy_count(items, payments)
    is_balanced = are_buckets_balanced(
        lines_df, bucket_id("order_id", buckets), buckets, curated.COPIES
    )
    input_dfs = orders, items, products, payments
    return curated.order_details_enriched(
        *input_dfs, buckets=buckets if is_balanced else None
    )


BUILD_SPECS = {
    CUSTOMER_ORDERS_SUMMARY: BuildSpec(
        curated.customer_orders_summary,
        (ACCOUNTS, PURCHASES, PAYMENTS),
        deltas.customer_totals,
    ),
    ORDER_DETAILS_ENRICHED: BuildSpec(
        curated.order_details_enriched,
        (PURCHASES, ORDER_ITEMS, PRODUCT_CATEGORIES, PAYMENTS),
        deltas.enriched_lines,
        _build_bucketed_order_details,
    ),
    ORDER_DETAILS_PER_ITEM: BuildSpec(
        curated.order_details_per_item, (PURCHASES, ORDER_ITEMS, PRODUCT_CATEGORIES)
    ),
    PAYMENT_DETAILS: BuildSpec(curated.payment_details, (PURCHASES, PAYMENTS)),
    SALES_METRICS: BuildSpec(
        curated.sales_metrics,
        (PURCHASES, PAYMENTS),
        deltas.monthly_sales,
        stored_plan=curated.sales_with_subtotals,
    ),
}

# Maps each dataset in a full refresh to the upstream entities whose changes make it stale.
SOURCES = {dataset.name: BUILD_SPECS[dataset].inputs for dataset in CURATED_DATASETS}


def build_dataset(
    spark: SparkSession,
    dataset: Dataset,
    processed_location: str,
    curated_location: str,
) -> VersionedTable:
    """Build a curated dataset from the processed tables and overwrite its table.

    Restricted columns are dropped, so the write fails if the dataset's schema declares one.
    """
    input_tables = get_input_tables(spark, dataset, processed_location)
    table = VersionedTable.under(spark, curated_location, dataset)
    df = build_dataset_plan(dataset, input_tables, internal=True)
    metadata = {BUILT_FROM: _current_versions(input_tables)}
    table.overwrite(
        df, _max_bucket_count(input_tables), metadata, gather=BUCKET not in df.columns
    )
    return table


def update_dataset(
    spark: SparkSession,
    dataset: Dataset,
    processed_location: str,
    curated_location: str,
) -> VersionedTable:
    """Incrementally apply input changes to a curated dataset, matching a full rebuild's result.

    Falls back to a full build if the dataset has no `patch` function, has never been built, or
    has an input that was fully rebuilt since the last update.
    """
    input_tables = get_input_tables(spark, dataset, processed_location)
    patch_fn = BUILD_SPECS[dataset].patch
    table = VersionedTable.under(spark, curated_location, dataset)
    change_sets = [
        t.change_sets_since(version)
        for t, version in zip(input_tables, _recorded_input_versions(table))
    ]
    if not patch_fn or not change_sets or None in change_sets:
        return build_dataset(spark, dataset, processed_location, curated_location)
    metadata = {BUILT_FROM: _current_versions(input_tables)}
    if any(change_sets):
        incremental_inputs = (
            deltas.IncrementalInput(t, t.read_changes(sets))
            for t, sets in zip(input_tables, change_sets)
        )
        extra_args = [table.at()] if BUILD_SPECS[dataset].stored_plan else []
        with patch_fn(*incremental_inputs, *extra_args) as (affected_keys, updated_df):
            table.replace_keys(
                affected_keys,
                curated.drop_restricted_columns(updated_df),
                notes=metadata,
            )
    else:
        table.annotate(notes=metadata)
    return table


def is_current(
    spark: SparkSession,
    dataset: Dataset,
    processed_location: str,
    curated_location: str,
) -> bool:
    """Return whether a curated dataset was built from the current versions of its inputs."""
    recorded_versions = _recorded_input_versions(
        VersionedTable.under(spark, curated_location, dataset)
    )
    return bool(recorded_versions) and recorded_versions == _current_versions(
        get_input_tables(spark, dataset, processed_location)
    )


def get_input_tables(
    spark: SparkSession, dataset: Dataset, location: str
) -> list[VersionedTable]:
    """Return a dataset's processed input tables, pinned to their current versions."""
    entities = BUILD_SPECS[dataset].inputs
    return [
        VersionedTable.under(spark, location, entity.processed).at()
        for entity in entities
    ]


def build_dataset_plan(
    dataset: Dataset, input_tables: Sequence[VersionedTable], *, internal: bool = False
) -> DataFrame:
    """Return the DataFrame for a dataset, optionally including its internal columns.

    Orders, items and payments use a bucketed join where possible. If the output is already
    grouped by the dataset's buckets, the bucket ID is included as an extra internal column.
    """
    spec = BUILD_SPECS[dataset]
    input_dfs, is_bucketed = read_for_joins(input_tables, "order_id")
    plan = spec.plan
    if is_bucketed and spec.bucketed_plan:
        plan = partial(spec.bucketed_plan, buckets=_max_bucket_count(input_tables))
    if spec.stored_plan:
        plan = partial(spec.stored_plan, buckets=input_tables[0].current().buckets)
    df = curated.drop_restricted_columns(plan(*input_dfs))
    return df if internal else df.drop(BUCKET, *dataset.internal)


def _max_bucket_count(input_tables: Sequence[VersionedTable]) -> int:
    return max(table.current().buckets for table in input_tables)


def _current_versions(input_tables: Sequence[VersionedTable]) -> list[int]:
    return [table.current().number for table in input_tables]


def _recorded_input_versions(table: VersionedTable) -> list[int]:
    return [] if table.is_blank() else table.current().notes.get(BUILT_FROM, [])
