"""Parquet tables that are updated in place: job logs, working tables and summaries.

Spark deletes existing files before overwriting them, so a failed write can leave a table empty or
partial. Each table therefore has a small state file next to its folder, and reads fail from the
moment its files are modified until a write succeeds.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from lakewarden.model import REPORTING, Dataset, to_ddl
from lakewarden.sources import files

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_COMPLETE = "_COMPLETE"
COPIES_DIR = "_copies"
STATES_DIR = "_states"

# States of a table with an unfinished write. Any other state is the table's version ID.
_FILLING = "filling"
_REPLACING = "replacing"
_CHANGING = "changing"
_COPYING = "copying"


class IncompleteTableError(RuntimeError):
    """A write to the table is in progress or has failed. Rerun the writing job to recover."""


def partition_path_sql(partition_columns: Iterable[str]) -> str:
    """SQL for the folder, such as `order_year=2026/order_month=3`, in which a row belongs."""
    segments = [
        f"concat('{name}=', coalesce(CAST(`{name}` AS STRING), '{NULL_PARTITION}'))"
        for name in partition_columns
    ]
    return f"concat_ws('/', array({', '.join(segments)}))"


def partition_filter_sql(
    partition_columns: Iterable[str], partition_paths: Iterable[str]
) -> str:
    """Build a SQL predicate that matches rows in the given partitions."""
    in_list = ", ".join(f"'{partition}'" for partition in sorted(partition_paths))
    return (
        f"({partition_path_sql(partition_columns)} IN ({in_list}))"
        if in_list
        else "false"
    )


def collect_partition_paths(
    df: DataFrame, partition_columns: Iterable[str]
) -> list[str]:
    """Collect the distinct partition paths of the rows in `df`, sorted.

    Tables are partitioned by day or month, so the result is small enough to collect.
    """
    return sorted(
        row[0]
        for row in df.selectExpr(partition_path_sql(partition_columns))
        .distinct()
        .collect()
    )


def no_rows(spark: SparkSession, columns: Mapping[str, str]) -> DataFrame:
    """Return an empty DataFrame with the given column names and types."""
    null_exprs = (
        f"CAST(NULL AS {data_type}) AS `{name}`" for name, data_type in columns.items()
    )
    return spark.range(0).selectExpr(*null_exprs)


def conform_to_schema(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Select the given columns in order and cast them to their declared types."""
    return df.selectExpr(
        *(
            f"CAST(`{name}` AS {data_type}) AS `{name}`"
            for name, data_type in columns.items()
        )
    )


@dataclass(frozen=True)
class Table:
    """A dataset stored as Parquet at a given path."""

    spark: SparkSession
    dataset: Dataset
    path: str

    @classmethod
    def under(cls, spark: SparkSession, location: str, dataset: Dataset) -> Table:
        """Return the dataset's table under a layer's location."""
        return cls(
            spark,
            dataset,
            f"{location.rstrip('/')}/{files.validate_folder_name(dataset.name)}",
        )

    def create(self) -> Table:
        """Create the table's folder if missing, so it can be read before its first write."""
        files.make_folder(self.spark, self.path)
        return self

    def is_blank(self) -> bool:
        """Return whether the table is missing or has no data files or partitions yet."""
        return not files.has_visible_entries(self.spark, self.path)

    def version(self) -> str:
        """Return a token that changes when the table is replaced or updated; initially empty."""
        return files.read_text(self.spark, self._state_path, default="")

    def is_incomplete(self) -> bool:
        """Return whether an unfinished write has modified the table's files.

        An overwrite deletes the completion marker along with the old files. If it fails before
        that point, the table is still intact.
        """
        state = self.version()
        if state in (_FILLING, _REPLACING):
            return not files.exists(self.spark, f"{self.path}/{_COMPLETE}")
        return state in (_CHANGING, _COPYING)

    def was_never_filled(self) -> bool:
        """Return whether the table was never populated: it is blank, or its first write failed."""
        return self.version() == _FILLING if self.is_incomplete() else self.is_blank()

    def require_complete(self) -> None:
        """Raise `IncompleteTableError` if the table is incomplete, to prevent partial reads."""
        if self.is_incomplete():
            raise IncompleteTableError(
                f"{self.path} is half written; run the job that writes it again"
            )

    def read(self) -> DataFrame:
        """Read all rows. A table with no files is empty; a missing or incomplete one raises."""
        self.require_complete()
        return self._read([self.path])

    def read_partitions(self, partition_paths: Iterable[str]) -> DataFrame:
        """Read the given partitions without listing the rest of the table."""
        self.require_complete()
        existing_paths = self._existing(partition_paths)
        return self._read(existing_paths) if existing_paths else self.no_rows()

    def no_rows(self) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        return no_rows(self.spark, self.dataset.columns)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table, leaving no stale partitions from earlier runs."""
        if not self.is_incomplete():
            self._set_state(_FILLING if self.is_blank() else _REPLACING)
        self._replace_files(df)

    def rewrite(self, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Overwrite the table with `transform` applied to its rows. An interruption loses no data."""
        self.finish_rewrite()
        self._copy.overwrite(transform(self.read()))
        self._set_state(_COPYING)
        self.finish_rewrite()

    def finish_rewrite(self) -> None:
        """Complete a pending `rewrite` whose new rows are already staged, if any."""
        if self.version() == _COPYING:
            self._replace_files(self._copy.read())
            self._copy.overwrite(self.no_rows())

    @contextmanager
    def changing(self) -> Iterator[None]:
        """Mark the table incomplete while partitions are updated. It stays so if the block fails."""
        self._set_state(_CHANGING)
        yield
        self._set_state(uuid.uuid4().hex)

    def append(self, df: DataFrame) -> None:
        """Append the rows without modifying existing files."""
        self.writer(self._gathered(df)).mode("append").parquet(self.path)

    def overwrite_partitions(self, df: DataFrame, *, gather: bool = True) -> None:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite).

        Use `gather=False` to skip the shuffle when rows are already clustered by partition.
        """
        self.writer(self._gathered(df) if gather else df, "dynamic").parquet(self.path)

    def empty_partitions(self, partition_paths: Iterable[str]) -> None:
        """Truncate the given partitions, skipping any that do not exist."""
        for path in self._existing(partition_paths):
            self.no_rows().drop(*self.dataset.partition_by).write.mode(
                "overwrite"
            ).parquet(path)

    def write_once(self, df: DataFrame) -> None:
        """Write the table unless an earlier write has already completed."""
        if not files.exists(self.spark, f"{self.path}/{_COMPLETE}"):
            self.overwrite(df)

    def writer(self, df: DataFrame, overwrite_mode: str = "static") -> DataFrameWriter:
        """Return a writer for `df` with the dataset's schema and partitioning."""
        # Snappy does not compress IDs such as hash digests. Reports are small, so they still use it.
        compression = "snappy" if self.dataset.layer == REPORTING else "zstd"
        return (
            conform_to_schema(df, self.dataset.columns)
            .write.mode("overwrite")
            .options(partitionOverwriteMode=overwrite_mode, compression=compression)
            .partitionBy(*self.dataset.partition_by)
        )

    @property
    def _state_path(self) -> str:
        parent, name = self.path.rsplit("/", 1)
        return f"{parent}/{STATES_DIR}/{name}"

    @property
    def _copy(self) -> Table:
        parent, name = self.path.rsplit("/", 1)
        return replace(self, path=f"{parent}/{COPIES_DIR}/{name}")

    def _set_state(self, state: str) -> None:
        files.write_text(self.spark, self._state_path, state)

    def _replace_files(self, df: DataFrame) -> None:
        self.writer(self._gathered(df)).parquet(self.path)
        files.write_text(self.spark, f"{self.path}/{_COMPLETE}")
        self._set_state(uuid.uuid4().hex)

    def _existing(self, partition_paths: Iterable[str]) -> list[str]:
        paths = (f"{self.path}/{partition}" for partition in partition_paths)
        return [path for path in paths if files.exists(self.spark, path)]

    def _read(self, paths: list[str]) -> DataFrame:
        reader = self.spark.read.schema(to_ddl(self.dataset.columns)).option(
            "basePath", self.path
        )
        return reader.parquet(*paths).selectExpr(
            *(f"`{name}`" for name in self.dataset.columns)
        )

    def _gathered(self, df: DataFrame) -> DataFrame:
        # Rebalance so that tasks do not each write a small file into every partition. Unlike
        # repartition, rebalance also splits skewed partitions that are too large for one task.
        rebalance_columns = self.dataset.partition_by[
            : -1 if self.dataset.stamped else None
        ]
        return df.hint("rebalance", *rebalance_columns) if rebalance_columns else df
