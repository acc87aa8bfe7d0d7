"""Test helpers for building input data, injecting failures and inspecting job output."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import concat, lit, raise_error, rand
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakewarden.lake import Lake
from lakewarden.model import Entity, to_ddl
from lakewarden.sources.tables import Table
from lakewarden.sources.versioned import TableVersion, VersionedTable

RUN_DATE = date(2026, 4, 3)


class SimulatedCrash(Exception):
    """Raised to simulate the process being killed mid-run."""


def make_df(spark: SparkSession, schema: str, rows: Sequence[Sequence]) -> DataFrame:
    """Create a DataFrame from rows, treating naive datetimes as UTC."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, map(_to_utc_aware, row))) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def make_raw_df(
    spark: SparkSession, entity: Entity, rows: Sequence[Sequence]
) -> DataFrame:
    """Create a raw DataFrame from `(*leading_values, load_date)` rows. Omitted columns are null."""
    num_columns = len(entity.columns)
    padded_rows = [
        (*row[:-1], *[None] * (num_columns - len(row) + 1), row[-1]) for row in rows
    ]
    return make_df(spark, to_ddl(entity.raw.columns), padded_rows)


def uploads(spark: SparkSession, files: Mapping[str, str]) -> DataFrame:
    """Create a DataFrame of uploaded files from a mapping of object key to content."""
    return make_df(spark, "object_key string, content string", list(files.items()))


def put_raw_file(lake: Lake, key: str, content: str) -> None:
    """Write a file directly to the raw layer, as an external producer would."""
    path = Path(lake.raw, key)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode())


def list_data_files(folder: str) -> dict[str, int]:
    """Map the relative path of each non-hidden file under a folder to its modification time."""
    files = {
        path.relative_to(folder): path
        for path in Path(folder).rglob("*")
        if path.is_file()
    }
    return {
        str(name): path.stat().st_mtime_ns
        for name, path in files.items()
        if not any(part.startswith(("_", ".")) for part in name.parts)
    }


def list_current_files(table: VersionedTable) -> dict[str, int]:
    """Map each data file in the table's current version to its modification time."""
    current_folders = table.current().folders
    return {
        name: mtime
        for name, mtime in list_data_files(table.path).items()
        if str(Path(name).parent) in current_folders
    }


def get_changed_month_buckets(before: TableVersion, after: TableVersion) -> set[str]:
    """Return the month and bucket partitions whose folders differ between two table versions."""
    return {
        "/".join(
            segment
            for segment in folder.split("/")
            if segment.startswith(("order_", "key_"))
        )
        for folder in {*before.folders} ^ {*after.folders}
    }


def find_files_containing(lake: Lake, values: set[str]) -> set[Path]:
    """Return all data files in the lake, including hidden ones, that contain any of the values."""

    def contains_any_value(path: Path) -> bool:
        if path.suffix == ".parquet":
            text = str(pq.ParquetFile(path).read().to_pydict())
            return any(f"'{value}'" in text for value in values)
        return path.suffix == ".csv" and not values.isdisjoint(
            re.split("[,\n]", path.read_text())
        )

    return set(filter(contains_any_value, Path(lake.raw).parent.rglob("*")))


@contextmanager
def unreadable(paths: Iterable[Path]) -> Iterator[None]:
    """Temporarily corrupt files so that any job reading them fails."""
    originals = {path: (path.read_bytes(), path.stat().st_mtime_ns) for path in paths}
    assert originals
    for path, (content, _) in originals.items():
        path.write_bytes(b"?" * len(content))
    try:
        yield
    finally:
        for path, (content, mtime) in originals.items():
            path.write_bytes(content)
            os.utime(path, ns=(mtime, mtime))


def get_rewritten_folders(
    before: Mapping[str, int], after: Mapping[str, int]
) -> set[str]:
    """Return the folders in which a file was added, removed or modified."""
    return {str(Path(name).parent) for name, _ in before.items() ^ after.items()}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration values."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@contextmanager
def stopping_after(owner: object, method: str, calls: int) -> Iterator[None]:
    """Inject a crash after the given number of method calls and assert that the block raises it."""
    original = getattr(owner, method)
    completed_calls = []

    def crashing_wrapper(*args, **kwargs):
        result = original(*args, **kwargs)
        completed_calls.append(True)
        if len(completed_calls) == calls:
            raise SimulatedCrash(f"stopped after {method}")
        return result

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped after"
    ):
        patch.setattr(owner, method, crashing_wrapper)
        yield


@contextmanager
def failing_write_tasks(name: str, layer: str | None = None) -> Iterator[None]:
    """Make writes to the named table fail in their final stage, while tasks are writing files."""
    original_writer = Table.writer

    def failing_writer(
        table: Table, df: DataFrame, mode: str = "static"
    ) -> DataFrameWriter:
        if table.dataset.name == name and layer in (None, table.dataset.layer):
            error_message = concat(lit("broken on purpose "), rand())
            df = df.withColumn(df.columns[0], raise_error(error_message))
        return original_writer(table, df, mode)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "writer", failing_writer)
        yield


def get_executed_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _to_utc_aware(value: object) -> object:
    return value.replace(tzinfo=timezone.utc) if isinstance(value, datetime) else value
