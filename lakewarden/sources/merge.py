"""Crash-safe updates to a partitioned Parquet table that rewrite only the affected partitions.

Spark overwrites a partition by deleting it and then moving the new files in, so a job interrupted
in between would lose the rows it had read from that partition. The new data is therefore staged
inside the table first. Once it is marked ready, the next writer can complete the update.
Concurrent writers to the same table are not supported.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from lakewarden.operators.keysets import KeySet, key_set
from lakewarden.sources import files
from lakewarden.sources.scratch import cached
from lakewarden.sources.tables import Table, collect_partition_paths

STAGING_DIR = "_staging"
_PARTITIONS = "_PARTITIONS"
_READY = "_READY"
_APPLIED = "_APPLIED"

CombineFn = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class PartitionRewrite:
    """The complete replacement data for a set of table partitions."""

    rows: DataFrame
    partitions: list[str]


def upsert(
    table: Table,
    changes_df: DataFrame,
    key_columns: Sequence[str],
    combine_fn: CombineFn | None = None,
) -> None:
    """Upsert `changes_df` into the table, matching rows on `key_columns`.

    Key matching is null-safe, and a row may move to another partition. If given, `combine_fn`
    receives the union of existing and new rows for the changed keys and returns the rows to keep.
    """
    if recover_and_check_empty(table):
        table.overwrite(changes_df)
        return
    with cached(changes_df.select(*table.dataset.columns)) as new_df, key_set(
        new_df, key_columns
    ) as affected_keys:
        rewrite_partitions(
            table, _plan_rewrite(table, affected_keys, new_df, combine_fn)
        )


def replace_keys(table: Table, affected_keys: KeySet, df: DataFrame) -> None:
    """Delete the existing rows that match `affected_keys` and insert `df`."""
    recover(table)
    with cached(df.select(*table.dataset.columns)) as new_df:
        rewrite_partitions(table, _plan_rewrite(table, affected_keys, new_df))


def recover(table: Table) -> None:
    """Finishes an update that was stopped after its rows had been staged."""
    table.finish_rewrite()
    staging_root = f"{table.path}/{STAGING_DIR}"
    for marker in files.glob_paths(table.spark, staging_root, f"*/{_READY}"):
        staging_path = f"{staging_root}/{marker.split('/')[0]}"
        if not files.exists(table.spark, f"{staging_path}/{_APPLIED}"):
            _apply_staged_rewrite(table, staging_path)


def recover_and_check_empty(table: Table) -> bool:
    """Recover the table and return whether it was never populated, so a plain write is enough.

    A table that lost its rows in a failed overwrite does not count as empty; reading it raises.
    """
    recover(table)
    return table.was_never_filled()


def _plan_rewrite(
    table: Table,
    affected_keys: KeySet,
    new_df: DataFrame,
    combine_fn: CombineFn | None = None,
) -> PartitionRewrite:
    """Find the partitions with an affected key or a new row, and build their replacement data."""
    partition_columns = table.dataset.partition_by
    # Keys that include the partition columns identify their partitions; others need a table scan.
    has_partition_columns = set(partition_columns) <= set(affected_keys.rows.columns)
    old_df = (
        affected_keys.rows
        if has_partition_columns
        else affected_keys.within(table.read())
    )
    partitions = collect_partition_paths(
        new_df.select(*partition_columns).union(old_df.select(*partition_columns)),
        partition_columns,
    )
    existing_df = table.read_partitions(partitions)
    merged_df = (
        combine_fn(affected_keys.within(existing_df).unionByName(new_df))
        if combine_fn
        else new_df
    )
    return PartitionRewrite(
        affected_keys.outside(existing_df).unionByName(merged_df), partitions
    )


def rewrite_partitions(table: Table, rewrite: PartitionRewrite) -> None:
    """Overwrite the listed partitions. The new rows may be derived from those same partitions."""
    if not rewrite.partitions:
        return
    with files.ManagedFolder(
        table.spark, f"{table.path}/{STAGING_DIR}"
    ).kept_on_success() as staging_folder:
        _get_staging_table(table, staging_folder.path).overwrite(rewrite.rows)
    files.write_text(
        table.spark,
        f"{staging_folder.path}/{_PARTITIONS}",
        "\n".join(rewrite.partitions),
    )
    files.write_text(table.spark, f"{staging_folder.path}/{_READY}")
    _apply_staged_rewrite(table, staging_folder.path)
    staging_folder.remove(marker=_READY)


def _get_staging_table(table: Table, staging_path: str) -> Table:
    return replace(table, path=f"{staging_path}/rows")


def _apply_staged_rewrite(table: Table, staging_path: str) -> None:
    spark = table.spark
    partition_columns = table.dataset.partition_by
    staging_table = _get_staging_table(table, staging_path)
    staged_partitions = files.glob_paths(
        spark, staging_table.path, "/".join(f"{name}=*" for name in partition_columns)
    )
    target_partitions = files.read_text(
        spark, f"{staging_path}/{_PARTITIONS}"
    ).splitlines()
    with table.changing():
        table.overwrite_partitions(staging_table.read(), gather=False)
        table.empty_partitions(set(target_partitions) - set(staged_partitions))
    files.write_text(spark, f"{staging_path}/{_APPLIED}")
