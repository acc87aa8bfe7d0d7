"""Roll back the derived layers to an earlier release to recover from a bad refresh.

Every successful refresh creates a release. A restore only switches manifests and views: it reads
no raw files, writes no rows, and can itself be reverted. The next refresh or ingestion builds from
the raw layer again, so withdraw the faulty load before then.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from lakewarden.commerce import DATASETS
from lakewarden.directory import list_published_datasets
from lakewarden.jobs.incremental import get_sales_ledger
from lakewarden.jobs.refresh import build_inventory
from lakewarden.lake import Lake
from lakewarden.operators.joins import union_all
from lakewarden.parallel import parallel_map
from lakewarden.plans.corrections import restore_effects
from lakewarden.sources.sessions import clone_session
from lakewarden.sources.versioned import VersionedTable
from lakewarden.statements import find_referenced_datasets, get_sql_name


def sql_at(lake: Lake, number: int, statement: str) -> DataFrame:
    """Runs SQL over the datasets as a release has them, under names like `curated_sales_metrics`.

    The tables of a release fit together even while a refresh runs. The lake's own names still give
    the present rows, so one query can show what a restore would change before it is made.
    """
    versions = lake.releases.versions(number)
    session = clone_session(lake.spark)
    for dataset in find_referenced_datasets(statement, DATASETS):
        table = replace(lake, spark=session).table(dataset).at(versions[dataset.name])
        table.require_files()
        visible_df = table.read().select(*table.dataset.visible_columns)
        visible_df.createOrReplaceTempView(get_sql_name(dataset))
    return session.sql(statement)


def restore_release(lake: Lake, number: int) -> DataFrame:
    """Restore all eleven datasets to a release and return a summary of the changes.

    For each dataset, the summary has row counts and amounts before and after, the rows removed
    (`rows_undone`) and the rows added back (`rows_restored`). Each dataset is restored atomically,
    and rerunning an interrupted restore completes it.
    """
    versions = lake.releases.versions(number)
    previous_tables = {dataset: lake.table(dataset).at() for dataset in DATASETS}
    restored_tables = {
        dataset: lake.table(dataset).at(versions[dataset.name]) for dataset in DATASETS
    }
    parallel_map(lake.spark, restored_tables.values(), VersionedTable.require_files)
    parallel_map(lake.spark, DATASETS, lake.register)

    before_df = _current_control_totals(lake, "before")
    with lake.runs.run("restore"):
        parallel_map(
            lake.spark, DATASETS, lambda ds: lake.table(ds).restore(versions[ds.name])
        )
    diff_df = union_all(
        restore_effects(
            _read_unshared_folders(previous_tables[dataset], restored_tables[dataset]),
            _read_unshared_folders(restored_tables[dataset], previous_tables[dataset]),
        ).withColumn("dataset", lit(dataset.name))
        for dataset in DATASETS
    )
    totals_df = before_df.join(
        _current_control_totals(lake, "after"), ["dataset", "layer"]
    ).select(
        "dataset", "layer", "rows_before", "rows_after", "amount_before", "amount_after"
    )
    return totals_df.join(diff_df, "dataset")


def list_superseded_folders(lake: Lake, keep: int) -> list[str]:
    """List the data and change set folders unused by current tables and the last `keep` releases.

    Tables that belong to no release, such as ad hoc reports or streaming tables, retain their last
    `keep` versions. This library does not delete the folders. Remove them with the storage
    system's own cleanup while no job is writing.
    """
    retained_releases = [
        lake.releases.versions(number)
        for number in lake.releases.numbers()[::-1][:keep]
    ]
    released_paths = {lake.table(dataset).path for dataset in DATASETS}

    def list_unused_folders(table: VersionedTable) -> list[str]:
        if table.is_blank():
            return []
        if retained_releases and table.path in released_paths:
            return table.unused_folders(
                release[table.dataset.name] for release in retained_releases
            )
        return table.unused_folders(range(table.current().number, 0, -1)[:keep])

    tables = [
        lake.table(dataset)
        for dataset in list_published_datasets(lake)
        if dataset.versioned
    ]
    folders_per_table = parallel_map(
        lake.spark, [*tables, get_sales_ledger(lake)], list_unused_folders
    )
    return [folder for folders in folders_per_table for folder in folders]


def _current_control_totals(lake: Lake, suffix: str) -> DataFrame:
    """Return the current control totals. Views resolve eagerly, so later changes do not affect them."""
    column_renames = {"row_count": f"rows_{suffix}", "amount_total": f"amount_{suffix}"}
    return build_inventory(lake).withColumnsRenamed(column_renames)


def _read_unshared_folders(table: VersionedTable, other: VersionedTable) -> DataFrame:
    return table.read_folders(
        sorted({*table.current().folders} - {*other.current().folders})
    )
