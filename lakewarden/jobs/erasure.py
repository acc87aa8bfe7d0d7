"""Process erasure requests by deleting persons, their accounts and their orders from the lake.

IDs are recorded before anything is deleted, because deleting rows also removes the join keys used
to find them. Every later step stages its rows first, so the next run completes an interrupted
erasure. No other job may write to the lake concurrently.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from lakewarden.commerce import (
    CUSTOMERS,
    ENTITIES,
    GOVERNED_DATASETS,
    ORDERS,
    get_entity,
)
from lakewarden.directory import (
    recover_pending_rewrites,
    list_published_datasets,
    list_stored_tables,
)
from lakewarden.jobs.processed import get_erased_ids_table
from lakewarden.jobs.refresh import compute_control_totals, refresh_stale
from lakewarden.jobs.reporting import publish
from lakewarden.jobs.updates import catch_up
from lakewarden.lake import Lake
from lakewarden.model import LOAD_DATE, RAW, REPORTING, Dataset, Entity
from lakewarden.operators.joins import union_all
from lakewarden.operators.keysets import KeySet, key_set
from lakewarden.parallel import parallel_map
from lakewarden.plans.erasure import (
    DIGEST_COLUMN,
    KINDS,
    hash_id,
    erased_ids,
    find_erased,
    get_id_digests,
    exclude_erased_rows,
)
from lakewarden.sources import files
from lakewarden.sources.merge import PartitionRewrite, rewrite_partitions
from lakewarden.sources.raw import RawLoads
from lakewarden.sources.scratch import materialize
from lakewarden.sources.tables import Table, partition_filter_sql

_COUNTS_BEFORE = Dataset(
    "counts_before",
    REPORTING,
    {"layer": "string", "dataset": "string", "rows_before": "bigint"},
)


class ErasureIncomplete(RuntimeError):
    """Raised when post-erasure verification still finds rows with an erased ID."""


def erase_persons(lake: Lake, requests_df: DataFrame, run_date: date) -> DataFrame:
    """Process all erasure requests up to the run date, then publish and return the audit report.

    `requests_df` has the columns `customer_unique_id` and `request_date`. Matching rows are deleted
    from the raw files, and the eleven datasets are updated by key. The rows are then purged from
    every earlier version, change set, log, staged delivery, quarantine and report with an ID
    column. Rows with those IDs cannot be ingested again.

    The report is published as `erasure_YYYYMMDD`. For each raw table and dataset, it lists the row
    counts before and after, the total amount, and the number of remaining rows with an erased ID.
    """
    spark = lake.spark
    work_dir = lake.work_folder(RAW, "erasure")
    all_loads = [
        loads for entity in ENTITIES for loads in lake.history(entity).versions
    ]
    all_loads += [
        staged
        for loads in all_loads
        for staged in _recover_staged_deliveries(lake, loads)
    ]
    parallel_map(spark, all_loads, lambda loads: _finish_load_rewrite(loads, work_dir))
    recover_pending_rewrites(lake)

    # When resuming an interrupted run, reuse the row counts recorded before that run.
    counts_table = Table.under(spark, work_dir, _COUNTS_BEFORE)
    marker_path = f"{work_dir}/running"
    if not files.read_text(spark, marker_path, default=""):
        counts_table.overwrite(
            union_all(_count(lake, dataset) for dataset in GOVERNED_DATASETS)
        )
        files.write_text(spark, marker_path, str(run_date))

    with key_set(
        _record_erased_ids(lake, requests_df, run_date), [DIGEST_COLUMN]
    ) as erased_keys:
        parallel_map(
            spark,
            all_loads,
            lambda loads: _erase_from_loads(loads, work_dir, erased_keys),
        )
        parallel_map(
            spark,
            ENTITIES,
            lambda entity: _erase_keys(lake, entity, erased_keys, run_date),
        )
        refresh_stale(lake, run_date)
        parallel_map(
            spark,
            list_stored_tables(lake),
            lambda table: _erase_from_table(table, erased_keys),
        )
        parallel_map(spark, list_published_datasets(lake), lake.follow)
        verification_dfs = parallel_map(
            spark,
            GOVERNED_DATASETS,
            lambda dataset: _verify_erasure(lake, dataset, erased_keys),
        )

    report_df = counts_table.read().join(
        union_all(verification_dfs), ["layer", "dataset"]
    )
    published_df = spark.table(
        publish(lake, f"erasure_{run_date:%Y%m%d}", report_df, refresh=True)
    )
    if not published_df.filter("erased_rows_left > 0").isEmpty():
        raise ErasureIncomplete(
            "rows with an erased id are left; see the erasure's report"
        )
    files.write_text(spark, marker_path)
    return published_df


def _record_erased_ids(lake: Lake, requests_df: DataFrame, run_date: date) -> DataFrame:
    """Add the IDs covered by the requests to the erased IDs table and return the full table."""

    def read_join_keys(entity: Entity) -> DataFrame:
        # Merged rows exist only in the processed table, and expired loads only in the archive.
        history = lake.history(entity)
        processed_table = lake.table(entity.processed)
        processed_df = (
            processed_table.no_rows()
            if processed_table.is_blank()
            else processed_table.read()
        )
        source_dfs = history.with_archive(history.read()), processed_df
        return union_all(df.select(*entity.required) for df in source_dfs)

    table = get_erased_ids_table(lake)
    customers = read_join_keys(CUSTOMERS)
    orders = read_join_keys(ORDERS)
    if table.was_never_filled():
        table.overwrite(
            erased_ids(customers, orders, requests_df, table.no_rows(), run_date)
        )
    else:
        table.rewrite(
            lambda existing_df: erased_ids(
                customers, orders, requests_df, existing_df, run_date
            )
        )
    return table.read()


def _recover_staged_deliveries(lake: Lake, loads: RawLoads) -> list[RawLoads]:
    """Complete interrupted deliveries and return those that still contain staged files."""
    root, staged_loads = lake.location(RAW), []
    pattern = (
        f"_work/*/*/{loads.entity.raw.name}/{LOAD_DATE}=*/{files.VISIBLE_FILES_GLOB}"
    )
    for delivery in {
        path.rsplit("/", 3)[0] for path in files.glob_paths(lake.spark, root, pattern)
    }:
        loads.finish_delivery(f"{root}/{delivery}")
        staged_loads.append(replace(loads, location=f"{root}/{delivery}"))
    return staged_loads


def _get_rewrite_staging(loads: RawLoads, work_dir: str) -> tuple[Table, str]:
    """Return the staging table for retained rows and the path of the manifest of loads to rewrite."""
    delivery = loads.location.partition("/_work/")[2].replace("/", "-")
    name = f"{loads.entity.raw.name}-{delivery}".rstrip("-")
    table = Table.under(
        loads.spark, work_dir, replace(loads.entity.raw, name=name, partition_by=())
    )
    return table, f"{table.path}_loads"


def _erase_from_loads(loads: RawLoads, work_dir: str, erased_keys: KeySet) -> None:
    """Delete erased rows, rewriting only the loads that contain an erased ID."""
    raw_df, (staging_table, manifest_path) = loads.read(), _get_rewrite_staging(
        loads, work_dir
    )
    matched_ids, affected_partitions = find_erased(
        raw_df, erased_keys, get_id_digests(raw_df), [LOAD_DATE]
    )
    if affected_partitions:
        staging_table.overwrite(
            exclude_erased_rows(
                raw_df.filter(partition_filter_sql([LOAD_DATE], affected_partitions)),
                erased_keys,
                matched_ids,
            )
        )
        files.write_text(loads.spark, manifest_path, "\n".join(affected_partitions))
        _finish_load_rewrite(loads, work_dir)


def _finish_load_rewrite(loads: RawLoads, work_dir: str) -> None:
    staging_table, manifest_path = _get_rewrite_staging(loads, work_dir)
    if affected_partitions := files.read_text(
        loads.spark, manifest_path, default=""
    ).splitlines():
        loads.replace_loads(staging_table.read(), affected_partitions)
        files.write_text(loads.spark, manifest_path)
    if affected_partitions or staging_table.is_incomplete():
        staging_table.overwrite(staging_table.no_rows())


def _erase_keys(
    lake: Lake, entity: Entity, erased_keys: KeySet, run_date: date
) -> None:
    """Delete erased accounts or orders from a processed table as a regular incremental update."""
    catch_up(lake, entity, run_date)
    table = lake.table(entity.processed)
    key_column = entity.key[0]
    if key_column in KINDS:
        matched_df = erased_keys.within(
            table.read().withColumn(DIGEST_COLUMN, hash_id(key_column))
        )
        with key_set(matched_df, [key_column]) as affected_keys:
            table.replace_keys(affected_keys, table.no_rows(), run_date)
    lake.register(entity.processed)
    lake.follow(entity.raw)


def _erase_from_table(table: Table, erased_keys: KeySet) -> None:
    """Rewrite the partitions that contain an erased ID and verify that no such rows remain."""
    partition_columns = table.dataset.partition_by
    id_digests = get_id_digests(
        table.no_rows(), under_any_name=table.dataset.layer == REPORTING
    )
    matched_ids, affected_partitions = find_erased(
        table.read(), erased_keys, id_digests, partition_columns
    )
    if not affected_partitions:
        return
    if partition_columns:
        retained_df = exclude_erased_rows(
            table.read().filter(
                partition_filter_sql(partition_columns, affected_partitions)
            ),
            erased_keys,
            matched_ids,
        )
        rewrite_partitions(table, PartitionRewrite(retained_df, affected_partitions))
    else:
        table.rewrite(lambda df: exclude_erased_rows(df, erased_keys, matched_ids))
    if find_erased(
        table.read().filter(
            partition_filter_sql(partition_columns, affected_partitions)
        ),
        erased_keys,
        matched_ids,
        partition_columns,
    )[1]:
        raise ErasureIncomplete(f"rows with an erased id are left in {table.path}")


def _rows(lake: Lake, dataset: Dataset) -> DataFrame:
    if dataset.layer == RAW:
        return lake.history(get_entity(dataset.name)).read()
    return lake.table(dataset).read()


def _count(lake: Lake, dataset: Dataset) -> DataFrame:
    return _with_dataset_labels(
        _rows(lake, dataset).agg(count("*").alias("rows_before")), dataset
    )


def _verify_erasure(lake: Lake, dataset: Dataset, erased_keys: KeySet) -> DataFrame:
    df = _rows(lake, dataset)
    retained_count_df = exclude_erased_rows(df, erased_keys).agg(count("*"))
    totals_df = compute_control_totals(
        df, None if dataset.layer == RAW else dataset.name
    ).select(
        col("row_count").alias("rows_after"),
        "amount_total",
        (col("row_count") - retained_count_df.scalar()).alias("erased_rows_left"),
    )
    return materialize(_with_dataset_labels(totals_df, dataset))


def _with_dataset_labels(df: DataFrame, dataset: Dataset) -> DataFrame:
    layer_col = lit(dataset.layer).alias("layer")
    dataset_col = lit(dataset.name).alias("dataset")
    return df.select(layer_col, dataset_col, "*")
