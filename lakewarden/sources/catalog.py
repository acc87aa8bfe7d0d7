"""Register tables and views in the catalog for SQL access. No data is copied or deleted."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Mapping
from dataclasses import replace

from pyspark.sql import SparkSession

from lakewarden.model import LAYER_CLASSIFICATION, LOAD_DATE, Dataset, to_ddl
from lakewarden.sources import files
from lakewarden.sources.history import RawHistory
from lakewarden.sources.raw import RawLoads
from lakewarden.sources.tables import NULL_PARTITION, Table

# Database for the external tables that back the views. Only the lake's jobs need access to it.
FILES_DATABASE_CONFIG_KEY = "spark.lakewarden.filesDatabase"

_PARTITIONS_PER_STATEMENT = 1000


def quoted(*parts: str) -> str:
    """Return a backtick-quoted SQL identifier, qualified if several parts are given."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_database(spark: SparkSession, name: str, location: str) -> None:
    """Create a database at `location` if none with that name exists."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quoted(name)} LOCATION {_text(location)}"
    )


def register_table(table: Table, database: str) -> str:
    """Register a Parquet table with its visible columns and all partitions, and return its name."""
    table.require_complete()
    name = quoted(database, table.dataset.name)
    return register_external_table(
        table.spark, name, table.dataset, table.path, "parquet", {}
    )


def register_loads(loads: RawLoads, database: str) -> str:
    """Register an entity's CSV loads as a partitioned table of strings and return its name."""
    name = quoted(database, loads.entity.raw.name)
    unregister_table(loads.spark, name)
    return _register_loads(loads, name)


def register_history(history: RawHistory, database: str) -> str:
    """Register a view over the unexpired loads of all schema versions and return its name.

    Columns added in later versions are null for rows from older versions.
    """
    dataset = replace(history.entity.raw, name=history.first.name)
    where_clause = (
        f" WHERE {LOAD_DATE} > DATE '{cutoff_date}'"
        if (cutoff_date := history.expired_through)
        else ""
    )

    def build_version_query(loads: RawLoads) -> str:
        version_columns = loads.entity.raw.columns
        table_name = get_backing_table_name(loads.spark, loads.path)
        select_exprs = (
            f"`{col}`" if col in version_columns else f"string(NULL) AS `{col}`"
            for col in dataset.columns
        )
        return f"SELECT {', '.join(select_exprs)} FROM {_register_loads(loads, table_name)}{where_clause}"

    view_name = quoted(database, dataset.name)
    create_or_alter_view(
        history.spark,
        view_name,
        " UNION ALL ".join(map(build_version_query, history.versions)),
        dataset,
    )
    return view_name


def get_backing_table_name(spark: SparkSession, *key_parts: object) -> str:
    """Return a deterministic name for a view's backing table, based on a hash of `key_parts`."""
    digest = hashlib.sha256(repr(key_parts).encode()).hexdigest()[:24]
    return quoted(
        spark.conf.get(FILES_DATABASE_CONFIG_KEY, "default"), f"lake_files_{digest}"
    )


def register_backing_table(
    spark: SparkSession,
    dataset: Dataset,
    path: str,
    partition_folders: Iterable[str],
    buckets: int,
) -> str:
    """Ensure an external Parquet table exists with at least these partitions and return its name.

    Each schema and bucket count gets its own table, so existing views keep their backing tables.
    """
    name, missing_partitions = get_backing_table_name(
        spark, path, dataset.visible_columns, buckets
    ), set(partition_folders)
    if spark.catalog.tableExists(name):
        missing_partitions -= {
            row[0] for row in spark.sql(f"SHOW PARTITIONS {name}").collect()
        }
        spark.catalog.refreshTable(name)
    else:
        _create_external_table(spark, name, dataset, path, "parquet", {}, buckets)
    partition_specs = [
        _partition_spec_sql(folder) for folder in sorted(missing_partitions)
    ]
    for start in range(0, len(partition_specs), _PARTITIONS_PER_STATEMENT):
        batch_sql = " ".join(partition_specs[start : start + _PARTITIONS_PER_STATEMENT])
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {batch_sql}")
    return name


def create_or_alter_view(
    spark: SparkSession, name: str, query: str, dataset: Dataset, comment: str = ""
) -> None:
    """Create a view, or alter an existing one in place so that it stays available to readers."""
    properties = f"{_classification_sql(dataset)}, comment {_text(comment)}"
    if (
        spark.catalog.tableExists(name)
        and spark.catalog.getTable(name).tableType == "VIEW"
    ):
        spark.sql(f"ALTER VIEW {name} AS {query}")
        spark.sql(f"ALTER VIEW {name} SET TBLPROPERTIES ({properties})")
    else:
        unregister_table(spark, name)
        clauses = (
            f"COMMENT {_text(comment)} TBLPROPERTIES ({_classification_sql(dataset)})"
        )
        spark.sql(f"CREATE VIEW {name} {clauses} AS {query}")


def description(spark: SparkSession, name: str) -> str:
    """Return a table or view's comment, or an empty string if it has none or does not exist."""
    return (
        spark.catalog.tableExists(name) and spark.catalog.getTable(name).description
    ) or ""


def discover_partitions(spark: SparkSession, name: str) -> None:
    """Add partition folders created since the table was registered to the catalog."""
    spark.catalog.recoverPartitions(name)


def unregister_table(spark: SparkSession, name: str) -> None:
    """Drop an external table or view from the catalog without deleting its files."""
    if not spark.catalog.tableExists(name):
        return
    table_type = spark.catalog.getTable(name).tableType
    if table_type not in ("EXTERNAL", "VIEW"):
        raise ValueError(
            f"{name} is not an external table; dropping it could delete data"
        )
    spark.sql(f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {name}")


def register_external_table(
    spark: SparkSession,
    name: str,
    dataset: Dataset,
    path: str,
    file_format: str,
    options: Mapping[str, str],
) -> str:
    """Register a folder as an external table with all its partitions and return `name`."""
    unregister_table(spark, name)
    _create_external_table(spark, name, dataset, path, file_format, options)
    if dataset.partition_by:
        discover_partitions(spark, name)
    return name


def _register_loads(loads: RawLoads, name: str) -> str:
    """Register the loads if not already registered, and discover new partitions and files."""
    files.make_folder(loads.spark, loads.path)
    _create_external_table(
        loads.spark, name, loads.entity.raw, loads.path, "csv", loads.read_options
    )
    discover_partitions(loads.spark, name)
    return name


def _create_external_table(
    spark: SparkSession,
    name: str,
    dataset: Dataset,
    path: str,
    file_format: str,
    options: Mapping[str, str],
    buckets: int = 1,
) -> None:
    clauses = [f"({to_ddl(dataset.visible_columns)}) USING {file_format}"]
    if options:
        clauses.append(
            f"OPTIONS ({', '.join(f'{k} {_text(v)}' for k, v in options.items())})"
        )
    if dataset.partition_by:
        clauses.append(f"PARTITIONED BY ({', '.join(dataset.partition_by)})")
    if buckets > 1:
        bucket_key = dataset.bucket_by
        clauses.append(
            f"CLUSTERED BY ({bucket_key}) SORTED BY ({bucket_key}) INTO {buckets} BUCKETS"
        )
    clauses.append(
        f"LOCATION {_text(path)} TBLPROPERTIES ({_classification_sql(dataset)})"
    )
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} {' '.join(clauses)}")


def _classification_sql(dataset: Dataset) -> str:
    return f"classification {_text(dataset.classification or LAYER_CLASSIFICATION[dataset.layer])}"


def _partition_spec_sql(folder: str) -> str:
    key_value_pairs = (segment.split("=", 1) for segment in folder.split("/"))
    assignments = (
        f"{key} = {'null' if value == NULL_PARTITION else _text(value)}"
        for key, value in key_value_pairs
    )
    return f"PARTITION ({', '.join(assignments)})"
