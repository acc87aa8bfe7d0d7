"""Versioned tables: each write adds a folder, and a view selects the active folders.

    orders/table_version=7/order_year=2026/order_month=3/key_bucket=12/part-....parquet

A write never modifies existing files. It commits by adding a small manifest and repointing the
table's views, so readers see a complete version even after a failure, and earlier versions stay
readable. An update rewrites only the folders with removed rows, and records a change set for
downstream tables. Tables assume a single writer: if two writes overlap, the second to commit fails.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date
from itertools import accumulate
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, substring_index, when

from lakewarden.model import BUCKET, MONTH_KEYS, VERSION, Dataset, to_ddl
from lakewarden.operators.joins import repeat
from lakewarden.operators.keysets import KeySet, bucket_id, key_set
from lakewarden.operators.multisets import AFTER, BEFORE, diff_row_counts, gain
from lakewarden.parallel import parallel_map
from lakewarden.sources import catalog, files
from lakewarden.sources.sessions import (
    CONCURRENT_WRITERS_CONFIG,
    with_cloned_session,
    observe_metrics,
)
from lakewarden.sources.tables import (
    STATES_DIR,
    Table,
    conform_to_schema,
    partition_path_sql,
    partition_filter_sql,
    no_rows,
)

CHANGES_DIR = "_changes"
MANIFESTS_DIR = "_manifests"
_NAMES_DIR = "_names"
_AWAITED = "_awaited"

# Maximum number of folders per bucket of a partition. Beyond this, the small ones are compacted.
MAX_PIECES = 8

# Change set columns holding the numbers of the first and last write that contained a row.
_FIRST_WRITE, _LAST_WRITE = _SPAN = "_first_write", "_last_write"

# A bucket is skewed if its row count exceeds _SKEW_FACTOR times the mean plus _SKEW_ROWS.
_SKEW_FACTOR, _SKEW_ROWS = 3, 10_000

# Spark lists up to this many paths on the driver. Above that, it launches one task per path.
_PATHS_LISTED_DIRECTLY = 32

_BUCKET_FILE_REGEX = re.compile(r"_\d+\.c\d+\.")


class TableNotFoundError(FileNotFoundError):
    """Raised when a table or table version has not been published or no longer exists."""


@dataclass(frozen=True)
class TableVersion:
    """Metadata for one snapshot of a table.

    Attributes:
        folders: The active data folders, which may come from several writes.
        replaced: The superseded folders of those writes.
        stamp: Override for the date stamp column, if it has changed since the rows were written.
        parent: The version this one was updated from, or None after a full overwrite.
        changes: The change set folder with the rows that differ from the parent, if any.
        notes: Custom metadata recorded by the writing job.
        metrics: Metrics observed during a full overwrite.
        restored: Whether this version was restored, or derives from a restored one via updates.
    """

    number: int
    columns: dict[str, str]
    buckets: int
    folders: list[str]
    replaced: list[str] = field(default_factory=list)
    stamp: str | None = None
    parent: int | None = None
    changes: str | None = None
    notes: dict[str, Any] = field(default_factory=dict)
    metrics: dict[str, Any] = field(default_factory=dict)
    restored: bool = False


@dataclass(frozen=True)
class VersionedTable:
    """A dataset stored at a path, read at the `pinned` version if set and the latest otherwise."""

    spark: SparkSession
    dataset: Dataset
    path: str
    pinned: TableVersion | None = None

    @classmethod
    def under(
        cls, spark: SparkSession, location: str, dataset: Dataset
    ) -> VersionedTable:
        """Return the dataset's table under a layer's location."""
        return cls(spark, dataset, Table.under(spark, location, dataset).path)

    def create(self) -> VersionedTable:
        """Make the table read as empty until its first write, e.g. while a stream awaits data."""
        files.make_folder(self.spark, f"{self.path}/{_AWAITED}")
        return self

    def current(self) -> TableVersion:
        """Return the pinned version if set, otherwise the latest one."""
        return self.pinned or self._manifest(self._last_entry())

    def at(self, number: int | None = None) -> VersionedTable:
        """Return the table pinned to the given or current version, ignoring later writes."""
        return replace(
            self, pinned=self.current() if number is None else self._manifest(number)
        )

    def is_blank(self) -> bool:
        """Return True if no version has been published yet."""
        return not files.exists(self.spark, f"{self.path}/{MANIFESTS_DIR}/1")

    def was_restored(self) -> bool:
        """Return True if an earlier version was restored since the last full overwrite."""
        return self.current().restored

    def fingerprint(self) -> str:
        """Return a hash that changes whenever the rows do, ignoring their date stamp."""
        folders = [] if self.is_blank() else self.current().folders
        return hashlib.sha256("\n".join(folders).encode()).hexdigest()

    def read(self, *, internal: bool = False) -> DataFrame:
        """Read all rows, optionally including the dataset's internal columns."""
        if (
            not self.pinned
            and self.is_blank()
            and files.glob_paths(self.spark, self.path, _AWAITED)
        ):
            return self.no_rows()
        return self.read_folders(self.current().folders, internal=internal)

    def read_keys(self, keys: KeySet, *, internal: bool = False) -> DataFrame:
        """Read the rows for the given keys, pruning buckets if the table is bucketed by them."""
        table = self.at()
        bucket_ids = keys.buckets(self.dataset.bucket_by, table.pinned.buckets)
        return keys.within(
            table.read_buckets(bucket_ids, table.pinned.buckets, internal=internal)
        )

    def read_buckets(
        self, wanted: Iterable[int], num_buckets: int, *, internal: bool = False
    ) -> DataFrame:
        """Read the buckets that overlap the `wanted` buckets of a table with `num_buckets`."""
        return self.read_folders(
            _filter_folders_by_bucket(self.current(), wanted, num_buckets),
            internal=internal,
        )

    def read_partitions(self, partitions: Iterable[str]) -> DataFrame:
        """The rows of partitions such as `order_year=2026/order_month=3`."""
        requested = set(partitions)
        partition_cols = self.dataset.partition_by
        return self.read_folders(
            [
                f
                for f in self.current().folders
                if _get_partition_subpath(f, partition_cols) in requested
            ]
        )

    def read_months(self, start: tuple[int, int], end: tuple[int, int]) -> DataFrame:
        """Read an inclusive (year, month) range, pruning all other partitions."""
        year, month = map(col, MONTH_KEYS)
        return self.read().filter(
            (year * 12 + month).between(start[0] * 12 + start[1], end[0] * 12 + end[1])
        )

    def read_folders(
        self, folders: Sequence[str], *, internal: bool = False
    ) -> DataFrame:
        """Read a subset of the version's folders."""
        columns = self.dataset.stored_columns if internal else self.dataset.columns
        return self._scan(folders).selectExpr(*self._shown(columns))

    def read_bucketed(self) -> DataFrame:
        """Read the visible columns so joins and aggregations on the bucket key avoid a shuffle."""
        return self.spark.sql(self._statement(self.dataset.visible_columns))

    def is_balanced(self) -> bool:
        """Return True if no bucket is skewed. Only row counts are read."""
        version = self.current()
        return are_buckets_balanced(
            self._scan(version.folders), col(BUCKET), version.buckets
        )

    def no_rows(self) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        return no_rows(self.spark, self.dataset.columns)

    def change_sets_since(self, number: int | None) -> list[str] | None:
        """Return the change sets since a version, or None if there is no complete chain from it."""
        version, change_sets = self.current(), []
        while version.number != number:
            if version.parent is None:
                return None
            change_sets += filter(None, [version.changes])
            version = self._manifest(version.parent)
        exists = (
            files.exists(self.spark, f"{self.path}/{CHANGES_DIR}/{name}")
            for name in change_sets
        )
        return change_sets if all(exists) else None

    def read_changes(self, change_sets: Sequence[str]) -> DataFrame:
        """Read each row that an update added or removed, with its counts before and after."""
        return self._scan_changes(change_sets).drop(*_SPAN)

    def overwrite(
        self,
        df: DataFrame,
        buckets: int = 1,
        notes: Mapping[str, Any] | None = None,
        metrics: Mapping[str, str] | None = None,
        *,
        gather: bool = True,
        in_order: bool = False,
    ) -> None:
        """Overwrite the table with `df`. `metrics` are SQL aggregates observed during the write.

        `gather=False` skips the shuffle for data already partitioned by bucket. `in_order` also
        skips the sort if each task holds one bucket of one partition, sorted by the bucket key.
        """
        number = self._last_entry() + 1
        buckets = buckets if self.dataset.bucket_by else 1
        df = (self._gathered if gather else self._bucketed)(self._complete(df), buckets)
        folders, observed_metrics = self._write(
            number, df, buckets, metrics or {}, in_order
        )
        columns = dict(self.dataset.columns)
        notes = dict(notes or {})
        self._publish(
            TableVersion(
                number, columns, buckets, folders, notes=notes, metrics=observed_metrics
            )
        )

    def replace_keys(
        self,
        affected_keys: KeySet | None,
        df: DataFrame,
        stamp: date | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Replace the rows for `affected_keys` (all rows if None) with `df`, keeping duplicates.

        Only folders with removed rows are rewritten, so correcting a recent batch leaves older rows
        in the same buckets untouched. New rows go to a new folder, and rows that are already stored
        are a no-op. If the table has a stamp column, `stamp` applies to all rows without a rewrite.
        """
        number = self._last_entry() + 1
        table = self.at(number - 1)
        if dropped_cols := table.pinned.columns.keys() - self.dataset.columns.keys():
            raise ValueError(
                f"an update of {self.path} would lose {', '.join(sorted(dropped_cols))}"
            )
        with files.ManagedFolder(
            self.spark, f"{self.path}/{CHANGES_DIR}"
        ).kept_on_success() as folder:
            table._differences(affected_keys, df).write.mode("append").parquet(
                folder.path
            )
            new_version = table._with_changes(number, folder.name, stamp)
        if new_version:
            self._publish(self._annotated(new_version, stamp, notes))
        else:
            folder.remove()
            self.annotate(stamp, notes)

    def annotate(
        self, stamp: date | None = None, notes: Mapping[str, Any] | None = None
    ) -> None:
        """Publish a metadata-only version if the stamp or notes have changed."""
        number = self._last_entry() + 1
        version = self._manifest(number - 1)
        if (new_version := self._annotated(version, stamp, notes)) != version:
            self._publish(
                replace(new_version, number=number, parent=version.number, changes=None)
            )

    def restore(self, number: int) -> None:
        """Roll back to an earlier version without reading or writing any rows."""
        if self.current().number == number:
            self.refresh_names()
        else:
            self._publish(
                replace(self._manifest(number), restored=True), self._last_entry() + 1
            )

    def require_files(self) -> None:
        """Raise `TableNotFoundError` if any of the version's folders has been deleted."""
        folders = self.current().folders
        existing = {
            folder
            for write_id in _get_write_ids(folders)
            for folder in self._folders_of(write_id)
        }
        if not existing.issuperset(folders):
            raise TableNotFoundError(
                f"files of version {self.current().number} of {self.path} are gone"
            )

    def unused_folders(self, kept: Iterable[int]) -> list[str]:
        """Return the folders not referenced by the current version or any `kept` version.

        This includes the change sets up to the oldest of those versions.
        """
        versions = [self.current(), *map(self._manifest, kept)]
        used = {folder for version in versions for folder in version.folders}
        used_write_ids = _get_write_ids(used)
        unused = list(
            set(files.glob_paths(self.spark, self.path, f"{VERSION}=*"))
            - used_write_ids
        )
        unused += [
            f
            for write_id in used_write_ids
            for f in self._folders_of(write_id)
            if f not in used
        ]
        later_manifest_ids = range(
            min(version.number for version in versions) + 1, self._last_entry() + 1
        )
        retained_changes = {
            self._manifest(manifest_id).changes for manifest_id in later_manifest_ids
        }
        change_sets = files.glob_paths(
            self.spark, f"{self.path}/{CHANGES_DIR}", files.VISIBLE_FILES_GLOB
        )
        unused += [
            f"{CHANGES_DIR}/{name}"
            for name in change_sets
            if name not in retained_changes
        ]
        return [f"{self.path}/{folder}" for folder in sorted(unused)]

    def register(self, database: str) -> str:
        """Register a view of the visible columns in `database`. Every write updates the view."""
        name = catalog.quoted(database, self.dataset.name)
        if catalog.description(self.spark, name) != self._description():
            files.make_folder(self.spark, f"{self.path}/{_NAMES_DIR}/{database}")
            self._switch(name)
        return name

    def refresh_names(self) -> None:
        """Point the table's views in this session's catalog at the current version."""
        for database in files.glob_paths(self.spark, f"{self.path}/{_NAMES_DIR}", "*"):
            name = catalog.quoted(database, self.dataset.name)
            if catalog.description(self.spark, name).startswith(
                f"{self.path} in version"
            ):
                self._switch(name)

    def _switch(self, name: str) -> None:
        table, dataset = self.at(), self.dataset
        columns = sorted(
            dataset.visible_columns, key=lambda column: column in dataset.partition_by
        )
        query = table._statement(columns)
        catalog.create_or_alter_view(
            self.spark, name, query, dataset, table._description()
        )

    def _description(self) -> str:
        number = self.current().number
        num_columns = len(self.dataset.visible_columns)
        return f"{self.path} in version {number} with {num_columns} columns"

    @property
    def _layout(self) -> tuple[str, ...]:
        """The physical partition columns of a write, including the bucket column if any."""
        return (
            *self.dataset.partition_by,
            *([BUCKET] if self.dataset.bucket_by else []),
        )

    @property
    def _cell(self) -> list[str]:
        """The `_layout` columns that identify a partition across writes (all but the stamp)."""
        return [name for name in self._layout if name != self.dataset.stamp]

    @property
    def _compared(self) -> dict[str, str]:
        stored_cols = self.dataset.stored_columns
        return {
            name: dtype
            for name, dtype in stored_cols.items()
            if name != self.dataset.stamp
        }

    @property
    def _on_disk(self) -> dict[str, str]:
        return self.dataset.stored_columns | (
            {BUCKET: "int"} if self.dataset.bucket_by else {}
        )

    def _last_entry(self) -> int:
        return files.find_last_sequence_number(
            self.spark, f"{self.path}/{MANIFESTS_DIR}"
        )

    def _manifest(self, manifest_id: int) -> TableVersion:
        if not (
            text := files.read_text(
                self.spark, f"{self.path}/{MANIFESTS_DIR}/{manifest_id}", ""
            )
        ):
            raise TableNotFoundError(
                f"{self.path} has no version {manifest_id or 'yet'}"
            )
        return TableVersion(**json.loads(text))

    def _folders_of(self, write_id: str) -> list[str]:
        return files.glob_paths(
            self.spark, self.path, "/".join([write_id, *(["*=*"] * len(self._layout))])
        )

    def _publish(self, version: TableVersion, manifest_id: int | None = None) -> None:
        path = f"{self.path}/{MANIFESTS_DIR}/{manifest_id or version.number}"
        files.publish_text(self.spark, path, json.dumps(vars(version)))
        replace(self, pinned=version).refresh_names()

    def _annotated(
        self, version: TableVersion, stamp: date | None, notes: Mapping[str, Any] | None
    ) -> TableVersion:
        version = replace(version, notes={**version.notes, **(notes or {})})
        if not (stamp and self.dataset.stamp):
            return version
        matches_stored = all(
            _parse_partition_values(f)[self.dataset.stamp] == str(stamp)
            for f in version.folders
        )
        return replace(version, stamp=None if matches_stored else str(stamp))

    def _differences(self, affected_keys: KeySet | None, df: DataFrame) -> DataFrame:
        """Compute the change set from the stored rows for `affected_keys` (all if None) to `df`."""
        version = self.current()
        if affected_keys:
            bucket_ids = affected_keys.buckets(self.dataset.bucket_by, version.buckets)
            existing_df = affected_keys.within(
                self._scan(
                    _filter_folders_by_bucket(version, bucket_ids, version.buckets)
                )
            )
        else:
            existing_df = self._scan(version.folders)
        write_number = substring_index(VERSION, "-", 1).cast("int")
        return diff_row_counts(
            existing_df.select(*self._compared, VERSION),
            conform_to_schema(self._complete(df), self._compared),
            F.min(write_number).alias(_FIRST_WRITE),
            F.max(write_number).alias(_LAST_WRITE),
        )

    def _retired(self, delete_ranges: Sequence[tuple[str, int, int]]) -> list[str]:
        """Return the folders to rewrite, given each changed partition's writes with deletes."""
        folders_by_partition = defaultdict(set)
        for folder in self.current().folders:
            folders_by_partition[_get_partition_subpath(folder, self._cell)].add(folder)
        folders_with_deletes = {
            folder
            for partition, first, last in delete_ranges
            for folder in folders_by_partition[partition]
            if first
            <= int(_parse_partition_values(folder)[VERSION].partition("-")[0])
            <= last
        }

        def plan_compaction(folders: set[str]) -> list[str]:
            return select_folders_to_compact(
                {f: files.size(self.spark, f"{self.path}/{f}") for f in folders}
            )

        remaining = (
            folders_by_partition[p] - folders_with_deletes
            for p in {p for p, _, _ in delete_ranges}
        )
        fragmented = [folders for folders in remaining if len(folders) >= MAX_PIECES]
        return sorted(
            folders_with_deletes.union(
                *parallel_map(self.spark, fragmented, plan_compaction)
            )
        )

    def _streamed(
        self,
        rewrite_folders: Sequence[str],
        delete_ranges: Sequence[tuple[str, int, int]],
    ) -> set[str]:
        """Return the folders whose remaining rows can be copied to new files without a shuffle.

        Copying does not compact files, so a partition with many files is shuffled instead.
        """
        if self.current().buckets == 1:
            return set()
        pattern = "*=*/" * len(self._layout) + "*.parquet"
        file_counts = Counter(
            name.rpartition("/")[0]
            for write_id in _get_write_ids(rewrite_folders)
            for name in files.glob_paths(self.spark, self.path, f"{write_id}/{pattern}")
        )
        partitions_with_deletes = {p for p, first, _ in delete_ranges if first}
        files_per_partition = Counter()
        for folder in rewrite_folders:
            files_per_partition[
                _get_partition_subpath(folder, self._cell)
            ] += file_counts[folder]
        unfragmented = {
            p for p in partitions_with_deletes if files_per_partition[p] < MAX_PIECES
        }
        return {
            folder
            for folder in rewrite_folders
            if _get_partition_subpath(folder, self._cell) in unfragmented
        }

    def _with_changes(
        self, number: int, change_set: str, stamp: date | None
    ) -> TableVersion | None:
        """Apply a change set and return the new, unpublished version, or None if the set is empty."""
        version, is_delete = self.current(), gain() < 0
        changes_df = self._bucketed(self._scan_changes([change_set]), version.buckets)
        # Write numbers start at 1, so the (0, 0) range used for inserts matches no write.
        write_range = (when(is_delete, col(bound)).otherwise(0) for bound in _SPAN)
        delete_ranges = (
            changes_df.select(expr(partition_path_sql(self._cell)), *write_range)
            .distinct()
            .collect()
        )
        if not delete_ranges:
            return None

        columns = list(self._compared)
        rewrite_folders = self._retired(delete_ranges)
        no_shuffle_folders = self._streamed(rewrite_folders, delete_ranges)
        copies_to_write = when(is_delete, col(AFTER)).otherwise(gain())
        counts_df = changes_df.select(*columns, copies_to_write.alias(AFTER))
        stamp_cols = {self.dataset.stamp: lit(stamp)} if self.dataset.stamp else {}

        def read_existing(folders: Iterable[str]) -> DataFrame:
            return self.read_folders(sorted(folders), internal=True).select(*columns)

        with key_set(changes_df.filter(is_delete), columns) as deleted_keys:
            no_shuffle_df = read_existing(no_shuffle_folders)
            other_df = read_existing({*rewrite_folders} - no_shuffle_folders)
            if deleted_keys.sieve:
                passthrough_df = deleted_keys.sieve.passing(no_shuffle_df, False)
                candidates_df = deleted_keys.sieve.passing(
                    read_existing(rewrite_folders)
                )
                shuffle_df = replace(deleted_keys, sieve=None).outside(candidates_df)
                shuffle_df = shuffle_df.union(
                    deleted_keys.sieve.passing(other_df, False)
                )
            else:
                passthrough_df, shuffle_df = deleted_keys.outside(
                    no_shuffle_df
                ), deleted_keys.outside(other_df)
            shuffle_df = shuffle_df.union(
                repeat(counts_df.filter(col(AFTER) > 0), AFTER)
            )
            output_df = self._gathered(
                shuffle_df.withColumns(stamp_cols), version.buckets
            )
            output_df = output_df.unionByName(
                self._bucketed(passthrough_df.withColumns(stamp_cols), version.buckets)
            )
            new_folders, _ = self._write(number, output_df, version.buckets, {})

        folders = sorted({*version.folders, *new_folders} - set(rewrite_folders))
        write_ids = _get_write_ids(folders)
        replaced = [
            f
            for f in (*version.replaced, *rewrite_folders)
            if f.split("/")[0] in write_ids
        ]
        return TableVersion(
            number,
            dict(self.dataset.columns),
            version.buckets,
            folders,
            replaced,
            parent=version.number,
            changes=change_set,
            notes=version.notes,
            restored=version.restored,
        )

    def _gathered(self, df: DataFrame, buckets: int) -> DataFrame:
        """Add the bucket column and rebalance so that few tasks write to each partition."""
        df = self._bucketed(df, buckets)
        # Unlike repartition, rebalance splits a partition that is too large for one task.
        rebalance_cols = [name for name in self._cell if name != BUCKET or buckets > 1]
        return df.hint("rebalance", *rebalance_cols) if rebalance_cols else df

    def _write(
        self,
        number: int,
        df: DataFrame,
        buckets: int,
        metrics: Mapping[str, str],
        in_order: bool = False,
    ) -> tuple[list[str], dict[str, Any]]:
        """Write `df` to a new version folder. Return its partition folders and observed metrics."""
        if in_order:
            # Spark eliminates this sort when it knows the ordering, but never does for `sortBy`.
            df = with_cloned_session(
                df.sortWithinPartitions(self.dataset.bucket_by),
                CONCURRENT_WRITERS_CONFIG,
            )

        # Observe in the final stage, the only one where Spark counts a retried task exactly once.
        df, observation = observe_metrics(df, metrics) if metrics else (df, None)

        # A killed writer may have left an orphaned folder with no manifest. Leave it untouched.
        name = f"{VERSION}={number}"
        if files.exists(self.spark, f"{self.path}/{name}"):
            name += f"-{uuid.uuid4().hex[:8]}"
        with files.ManagedFolder(
            self.spark, self.path, name
        ).kept_on_success() as output_folder:
            dataset = replace(
                self.dataset, columns=self._on_disk, partition_by=self._layout
            )
            writer = (
                Table(self.spark, dataset, output_folder.path).writer(df).mode("append")
            )
            if buckets > 1:
                # Spark puts the bucket ID in file names only when writing to a catalog table.
                key = self.dataset.bucket_by
                temp_table = catalog.get_backing_table_name(self.spark, uuid.uuid4())
                writer = writer.bucketBy(buckets, key)
                writer = writer if in_order else writer.sortBy(key)
                writer.saveAsTable(temp_table, "parquet", path=output_folder.path)
                catalog.unregister_table(self.spark, temp_table)
            else:
                writer.parquet(output_folder.path)
        return self._folders_of(output_folder.name), observation.get if metrics else {}

    def _complete(self, df: DataFrame) -> DataFrame:
        missing_cols = (
            item for item in self.dataset.internal.items() if item[0] not in df.columns
        )
        return df.withColumns(
            {name: lit(None).cast(dtype) for name, dtype in missing_cols}
        )

    def _bucketed(self, df: DataFrame, buckets: int) -> DataFrame:
        if not (key := self.dataset.bucket_by):
            return df
        return df.withColumn(BUCKET, bucket_id(key, buckets))

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        columns = {**self._on_disk, VERSION: "string"}
        if not folders:
            return no_rows(self.spark, columns).limit(0)
        for write_id in self._erased_from(folders):
            Table(
                self.spark, self.dataset, f"{self.path}/{write_id}"
            ).require_complete()
        reader = self.spark.read.schema(to_ddl(columns)).option("basePath", self.path)
        if len(folders) <= _PATHS_LISTED_DIRECTLY:
            return reader.parquet(*(f"{self.path}/{folder}" for folder in folders))
        write_paths = (
            f"{self.path}/{write_id}" for write_id in sorted(_get_write_ids(folders))
        )
        return reader.parquet(*write_paths).filter(self._condition(folders))

    def _scan_changes(self, change_sets: Sequence[str]) -> DataFrame:
        columns = (
            self._compared
            | {BEFORE: "bigint", AFTER: "bigint"}
            | dict.fromkeys(_SPAN, "int")
        )
        if not change_sets:
            return no_rows(self.spark, columns).limit(0)
        paths = (f"{self.path}/{CHANGES_DIR}/{name}" for name in change_sets)
        return self.spark.read.schema(to_ddl(columns)).parquet(*paths)

    def _condition(self, folders: Sequence[str]) -> str:
        """Build a SQL partition filter that includes `folders`, or excludes the rest if fewer."""
        version = self.current()
        write_ids = _get_write_ids(folders)
        excluded = {*version.folders, *version.replaced} - set(folders)
        excluded = [folder for folder in excluded if folder.split("/")[0] in write_ids]
        partition_cols = (VERSION, *self._layout)
        if len(folders) <= len(excluded):
            return partition_filter_sql(partition_cols, folders)
        return f"{partition_filter_sql([VERSION], write_ids)} AND NOT {partition_filter_sql(partition_cols, excluded)}"

    def _shown(self, columns: Iterable[str]) -> list[str]:
        stamp = self.dataset.stamp and self.current().stamp
        return [
            (
                f"DATE '{stamp}' AS `{name}`"
                if stamp and name == self.dataset.stamp
                else f"`{name}`"
            )
            for name in columns
        ]

    def _statement(self, columns: Iterable[str]) -> str:
        """Register an external table over the version's folders and return a query for its rows."""
        table = self.at()
        folders = table.pinned.folders
        name = catalog.register_backing_table(
            self.spark,
            replace(
                self.dataset,
                columns={**self._on_disk, VERSION: "string"},
                partition_by=(VERSION, *self._layout),
            ),
            self.path,
            folders,
            table.pinned.buckets if table._has_bucket_files() else 1,
        )
        select_list = ", ".join(table._shown(columns))
        return f"SELECT {select_list} FROM {name} WHERE {table._condition(folders)}"

    def _erased_from(self, folders: Iterable[str]) -> set[str]:
        """Return the write IDs of `folders` in which a data erasure has rewritten files."""
        erased_write_ids = files.glob_paths(
            self.spark, f"{self.path}/{STATES_DIR}", f"{VERSION}=*"
        )
        return _get_write_ids(folders).intersection(erased_write_ids)

    def _has_bucket_files(self) -> bool:
        """Return True if all active file names have a bucket ID. Erasure rewrites drop that ID."""
        pattern = "*=*/" * len(self._layout) + "*.parquet"
        active_folders = set(self.current().folders)
        path_parts = (
            name.rpartition("/")
            for write_id in self._erased_from(active_folders)
            for name in files.glob_paths(self.spark, self.path, f"{write_id}/{pattern}")
        )
        return all(
            _BUCKET_FILE_REGEX.search(file)
            for folder, _, file in path_parts
            if folder in active_folders
        )


def are_buckets_balanced(
    df: DataFrame, bucket: Column, buckets: int, weight_col: str | None = None
) -> bool:
    """Return True if no bucket is skewed, so that each can be processed by a single task.

    `weight_col` optionally names a column giving the number of times each row counts.
    """
    counts_df = df.groupBy(bucket).agg(
        (F.sum(weight_col) if weight_col else count("*")).alias("count")
    )
    largest, total = counts_df.agg(F.max("count"), F.sum("count")).first()
    return not total or largest <= _SKEW_FACTOR * total / buckets + _SKEW_ROWS


def read_for_joins(
    tables: Sequence[VersionedTable], key: str
) -> tuple[list[DataFrame], bool]:
    """Return the tables' DataFrames and whether those bucketed by `key` join without a shuffle.

    Each bucket is processed by one task. If a hot key makes its bucket much larger than the rest,
    the tables are read without bucketing so that a shuffle can split the skewed key.
    """
    bucketed_tables = [table for table in tables if table.dataset.bucket_by == key]
    bucket_counts = {table.current().buckets for table in bucketed_tables}
    use_bucketing = (
        len(bucket_counts) == 1
        and bucket_counts != {1}
        and all(table.is_balanced() for table in bucketed_tables)
    )
    return [
        table.read_bucketed() if use_bucketing else table.read() for table in tables
    ], use_bucketing


def select_folders_to_compact(sizes: Mapping[str, int]) -> list[str]:
    """Select the smallest folders for size-tiered compaction.

    Takes at least two, and more until each remaining folder exceeds all smaller ones combined.
    Compacting them leaves sizes that grow geometrically, so a large folder is rewritten only once
    a comparable amount of data has been added.
    """
    sorted_folders = sorted(sizes, key=lambda folder: (sizes[folder], folder))
    prefix_sums = list(accumulate(map(sizes.get, sorted_folders), initial=0))
    undersized_indices = (
        i for i, folder in enumerate(sorted_folders) if sizes[folder] <= prefix_sums[i]
    )
    return sorted_folders[: max([1, *undersized_indices]) + 1]


def _filter_folders_by_bucket(
    version: TableVersion, wanted: Iterable[int], num_buckets: int
) -> list[str]:
    modulus = min(num_buckets, version.buckets)
    bucket_ids = {bucket % modulus for bucket in wanted}
    return [
        f
        for f in version.folders
        if int(_parse_partition_values(f).get(BUCKET, 0)) % modulus in bucket_ids
    ]


def _parse_partition_values(folder: str) -> dict[str, str]:
    return dict(segment.split("=", 1) for segment in folder.split("/"))


def _get_partition_subpath(folder: str, columns: Sequence[str]) -> str:
    return "/".join(
        segment for segment in folder.split("/") if segment.split("=")[0] in columns
    )


def _get_write_ids(folders: Iterable[str]) -> set[str]:
    return {folder.split("/")[0] for folder in folders}
