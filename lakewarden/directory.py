"""Dataset registry, table discovery and SQL catalog registration for a lake."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace

from lakewarden.commerce import ENTITIES, REPORT_DATASETS
from lakewarden.jobs.audits import MONTHLY_BUYERS, QUARANTINE
from lakewarden.jobs.curated import BUILD_SPECS
from lakewarden.jobs.incremental import ORDER_LINES
from lakewarden.lake import Lake
from lakewarden.model import CURATED, PROCESSED, RAW, REPORTING, VERSION, Dataset
from lakewarden.operators.cleaning import conform_to_schema
from lakewarden.parallel import parallel_map
from lakewarden.sources import catalog, files
from lakewarden.sources.merge import STAGING_DIR, recover
from lakewarden.sources.tables import COPIES_DIR, Table
from lakewarden.sources.versioned import CHANGES_DIR, MANIFESTS_DIR
from lakewarden.streaming import arrivals, events, loads

DECLARED_DATASETS = (
    QUARANTINE,
    MONTHLY_BUYERS,
    *BUILD_SPECS,
    ORDER_LINES,
    *REPORT_DATASETS,
    *(loads.define_quality_dataset(entity) for entity in ENTITIES),
    arrivals.UPLOAD_RECEIPTS,
    *events.DATASETS,
)

_LAYERS = (RAW, PROCESSED, CURATED, REPORTING)

# (parent, name) glob patterns that match the Parquet directories within a layer.
_TABLE_PATH_PATTERNS = [
    (base_dir + subdir, name)
    for base_dir in ("", f"_work/{files.VISIBLE_FILES_GLOB}/")
    for subdir, name in (
        ("", files.VISIBLE_FILES_GLOB),
        (f"{files.VISIBLE_FILES_GLOB}/", f"{VERSION}=*"),
        (f"{files.VISIBLE_FILES_GLOB}/{CHANGES_DIR}/", files.VISIBLE_FILES_GLOB),
    )
]
_STAGED = f"/{STAGING_DIR}/*/rows"


def register_all(lake: Lake) -> list[str]:
    """Register the raw loads and all stored tables for SQL, including their latest partitions.

    Returns the registered names. Tables with no data yet are skipped. Raw loads are stored as
    strings; a temporary view such as `lake_typed_orders` casts all their rows to the declared types.
    """
    table_names = []
    for history in map(lake.history, ENTITIES):
        if any(
            files.has_visible_entries(lake.spark, raw.path) for raw in history.versions
        ):
            typed_view = catalog.quoted(f"{lake.name}_typed_{history.entity.name}")
            conform_to_schema(history.read(), history.entity).createOrReplaceTempView(
                typed_view
            )
            table_names += [lake.register(history.first.raw), typed_view]
    if files.has_visible_entries(lake.spark, lake.trail.path):
        table_names.append(lake.register_trail())
    return table_names + parallel_map(
        lake.spark, list_published_datasets(lake), lake.register
    )


def list_published_datasets(lake: Lake) -> list[Dataset]:
    """List the Parquet datasets written to any of the four layers, including ad hoc reports."""
    datasets = (*(entity.processed for entity in ENTITIES), *DECLARED_DATASETS)
    return [
        dataset for dataset in datasets if not lake.table(dataset).is_blank()
    ] + _list_ad_hoc_reports(lake)


def list_stored_tables(lake: Lake) -> list[Table]:
    """List every Parquet directory in the lake, declared or not, with its inferred schema.

    Includes each version and change set of a versioned table, as well as job logs and staged
    rows.
    """
    return _discover_tables(
        lake,
        (
            parent + name + suffix
            for parent, name in _TABLE_PATH_PATTERNS
            for suffix in ("", _STAGED)
        ),
    )


def recover_pending_rewrites(lake: Lake) -> None:
    """Complete all interrupted in-place rewrites and truncate their working copies."""
    for working_copy in _discover_tables(
        lake, (f"{parent}{COPIES_DIR}/{name}" for parent, name in _TABLE_PATH_PATTERNS)
    ):
        replace(
            working_copy, path=working_copy.path.replace(f"/{COPIES_DIR}/", "/")
        ).finish_rewrite()
        if working_copy.is_incomplete() or not working_copy.read().isEmpty():
            working_copy.overwrite(working_copy.no_rows())
    for layer in _LAYERS:
        for parent, name in _TABLE_PATH_PATTERNS:
            for staged_path in files.glob_paths(
                lake.spark, lake.location(layer), parent + name + _STAGED
            ):
                target_path = staged_path.rpartition(f"/{STAGING_DIR}/")[0]
                if table := _load_table(lake, layer, staged_path) or _load_table(
                    lake, layer, target_path
                ):
                    recover(
                        replace(table, path=f"{lake.location(layer)}/{target_path}")
                    )


def _discover_tables(lake: Lake, patterns: Iterable[str]) -> list[Table]:
    locations = [
        (layer, name)
        for pattern in patterns
        for layer in _LAYERS
        for name in files.glob_paths(lake.spark, lake.location(layer), pattern)
    ]
    return list(
        filter(
            None,
            parallel_map(
                lake.spark, locations, lambda location: _load_table(lake, *location)
            ),
        )
    )


def _load_table(lake: Lake, layer: str, name: str) -> Table | None:
    spark = lake.spark
    path = f"{lake.location(layer)}/{name}"
    partition_glob = ""
    partition_columns = ()
    while partitions := files.glob_paths(spark, path, f"{partition_glob}*=*"):
        partition_glob = f"{partition_glob}*=*/"
        partition_columns = tuple(p.split("=")[0] for p in partitions[0].split("/"))
    if VERSION in partition_columns or not files.glob_paths(
        spark, path, f"{partition_glob}{files.VISIBLE_FILES_GLOB}.parquet"
    ):
        return None
    df = spark.read.option("mergeSchema", "true").parquet(path)
    columns = {**dict(df.dtypes), **dict.fromkeys(partition_columns, "string")}
    return Table(spark, Dataset(name, layer, columns, partition_columns), path)


def _list_ad_hoc_reports(lake: Lake) -> list[Dataset]:
    """List the published reports that are not declared, with their current schemas."""
    manifest_paths = files.glob_paths(
        lake.spark, lake.location(REPORTING), f"*/{MANIFESTS_DIR}/1"
    )
    names = {path.split("/")[0] for path in manifest_paths} - {
        dataset.name for dataset in REPORT_DATASETS
    }
    schemaless_datasets = (
        Dataset(name, REPORTING, {}, versioned=True) for name in sorted(names)
    )
    return [
        replace(dataset, columns=lake.table(dataset).current().columns)
        for dataset in schemaless_datasets
    ]
