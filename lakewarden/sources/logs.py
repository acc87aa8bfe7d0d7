"""Append-only tables that tolerate replayed deliveries."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from lakewarden.model import BUCKET, LOAD_DATE, RAW, Dataset, Entity
from lakewarden.operators.cleaning import deduplicate_by_key
from lakewarden.operators.keysets import KeySet, bucket_id, key_set
from lakewarden.sources import files
from lakewarden.sources.merge import PartitionRewrite, recover, rewrite_partitions
from lakewarden.sources.scratch import cached
from lakewarden.sources.tables import Table, collect_partition_paths

DELIVERY_COLUMN = "delivery"

# Compact a log once its partitions average more than this many deliveries.
MAX_DELIVERIES = 12
_COMPACTED = "folded"


def define_log_dataset(
    name: str, layer: str, columns: Mapping[str, str], partition_by: Iterable[str] = ()
) -> Dataset:
    """Define a dataset that stores each delivery in separate partitions."""
    partition_columns = (*partition_by, DELIVERY_COLUMN)
    return Dataset(
        name,
        layer,
        {**columns, DELIVERY_COLUMN: "string"},
        partition_columns,
        stamped=True,
    )


@dataclass(frozen=True)
class DeliveryLog:
    """A table defined with `define_log_dataset`. A replayed delivery overwrites its own rows."""

    table: Table

    @classmethod
    def open(cls, table: Table) -> DeliveryLog:
        """Open the log at the table's path, creating an empty one if it does not exist."""
        table.finish_rewrite()
        return cls(table.create())

    def compact(
        self, incoming_delivery: str, compact_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Compact the log if it exceeds `MAX_DELIVERIES`, before `incoming_delivery` is added.

        This keeps the file count bounded. Compaction is skipped for a replayed delivery, so that
        it can still overwrite its own rows.
        """
        path_parts = [
            folder.rpartition(f"{DELIVERY_COLUMN}=") for folder in self.folders_of(None)
        ]
        partitions = {parts[0] for parts in path_parts}
        deliveries = {parts[2] for parts in path_parts}
        if (
            len(path_parts) > MAX_DELIVERIES * len(partitions)
            and incoming_delivery not in deliveries
        ):
            self.table.rewrite(
                lambda df: compact_fn(df.drop(DELIVERY_COLUMN)).withColumn(
                    DELIVERY_COLUMN, lit(_COMPACTED)
                )
            )

    def add(self, delivery: str, df: DataFrame) -> None:
        """Write the rows of one delivery."""
        delivery_df = df.withColumn(
            DELIVERY_COLUMN, lit(files.validate_folder_name(delivery))
        )
        self.table.overwrite_partitions(delivery_df)

    def read(self) -> DataFrame:
        """Read the rows of all deliveries."""
        return self.table.read().drop(DELIVERY_COLUMN)

    def read_partitions(self, partition_paths: Iterable[str]) -> DataFrame:
        """Read the given partitions of the log, across all deliveries they contain."""
        return self.table.read_partitions(partition_paths).drop(DELIVERY_COLUMN)

    def folders_of(self, delivery: str | None) -> list[str]:
        """List the partition paths of one delivery, or of all deliveries if it is None."""
        glob_parts = [f"{name}=*" for name in self.table.dataset.partition_by]
        if delivery is not None:
            glob_parts[-1] = f"{DELIVERY_COLUMN}={files.validate_folder_name(delivery)}"
        return files.glob_paths(self.table.spark, self.table.path, "/".join(glob_parts))

    def delivered(self, delivery: str) -> DataFrame:
        """Read the rows of one delivery."""
        return self.read_partitions(self.folders_of(delivery))


@dataclass(frozen=True)
class RowVersionLog:
    """A log of an entity's valid rows, deduplicated by key within each delivery.

    Masked or aggregated rows cannot determine whether a new row supersedes an earlier one. This
    log can, without rereading raw files. It is unmasked and must stay inside the raw layer.
    It is partitioned by key-hash bucket, so a lookup or compaction reads only the buckets that a
    delivery affects. A replayed delivery is appended again, which does not change the
    deduplicated result.
    """

    entity: Entity
    table: Table
    buckets: int

    @classmethod
    def open(
        cls, spark: SparkSession, folder: str, entity: Entity, buckets: int = 1
    ) -> RowVersionLog:
        """Open the entity's log in a job's working folder. Changing `buckets` needs a `restart`."""
        columns = {**entity.typed_columns, DELIVERY_COLUMN: "string", BUCKET: "int"}
        table = Table.under(
            spark, folder, Dataset(entity.name, RAW, columns, (BUCKET,))
        )
        recover(table)
        return cls(entity, table.create(), buckets)

    def add(self, delivery: str, valid_df: DataFrame) -> DataFrame:
        """Deduplicate a delivery's valid rows, append them to the log and return them."""
        with cached(
            self._logged(valid_df, files.validate_folder_name(delivery))
        ) as deduped_df:
            partitions = collect_partition_paths(deduped_df, [BUCKET])
            self._compact(partitions, delivery)
            self.table.append(deduped_df)
        return self._typed(
            self.table.read_partitions(partitions).filter(
                col(DELIVERY_COLUMN) == delivery
            )
        )

    def restart(self, valid_df: DataFrame) -> None:
        """Overwrite all deliveries with the deduplicated rows of `valid_df`."""
        self.table.overwrite(self._logged(valid_df, _COMPACTED))

    def expire(self, cutoff_date: date) -> None:
        """Compact all deliveries into one and mask rows loaded on or before `cutoff_date`.

        Unmasked values only break ties within a load, and an expired load receives no more rows.
        """
        is_expired = col(LOAD_DATE) <= cutoff_date
        masked_columns = {
            name: when(is_expired, mask.apply(name)).otherwise(col(name))
            for name, mask in self.entity.masks.items()
        }
        self.table.rewrite(lambda df: self._folded(df).withColumns(masked_columns))

    @contextmanager
    def changed_by(self, delivery: str, added_df: DataFrame) -> Iterator[KeySet]:
        """Yield the keys that a delivery inserted or updated, excluding those resent unchanged."""
        columns = self.entity.columns
        with key_set(added_df, self.entity.key) as affected_keys:
            log_df = self._of(affected_keys)
            before_df = deduplicate_by_key(
                log_df.filter(col(DELIVERY_COLUMN) != delivery), self.entity
            )
            after_df = deduplicate_by_key(log_df, self.entity)
            changed_df = after_df.select(*columns).exceptAll(before_df.select(*columns))
            with key_set(changed_df, self.entity.key) as changed_keys:
                yield changed_keys

    def read(self, wanted: KeySet | None = None) -> DataFrame:
        """Read the logged row versions, optionally filtered to the `wanted` key set."""
        return self._typed(self._of(wanted) if wanted else self.table.read())

    def current(self, wanted: KeySet | None = None) -> DataFrame:
        """Return the current row for each key, optionally filtered to the `wanted` key set."""
        return deduplicate_by_key(self.read(wanted), self.entity)

    def _of(self, wanted: KeySet) -> DataFrame:
        buckets = sorted(wanted.buckets(self.entity.key[0], self.buckets))
        return wanted.within(
            self.table.read_partitions(f"{BUCKET}={bucket}" for bucket in buckets)
        )

    def _compact(self, partitions: list[str], incoming_delivery: str) -> None:
        """Compact earlier deliveries in each given partition with over `MAX_DELIVERIES` writes."""
        if not partitions:
            return
        file_paths = files.glob_paths(
            self.table.spark, self.table.path, f"{{{','.join(partitions)}}}/part-*"
        )
        # File names from the same write differ only in their task and file numbers.
        writes = {
            (path.split("/")[0], path.split("-", 2)[2].split(".")[0])
            for path in file_paths
        }
        write_counts = Counter(partition for partition, _ in writes)
        if to_compact := [
            partition
            for partition in partitions
            if write_counts[partition] > MAX_DELIVERIES
        ]:
            log_df = self.table.read_partitions(to_compact)
            is_replay = col(DELIVERY_COLUMN) == incoming_delivery
            compacted_df = self._folded(log_df.filter(~is_replay)).unionByName(
                log_df.filter(is_replay)
            )
            rewrite_partitions(self.table, PartitionRewrite(compacted_df, to_compact))

    def _folded(self, log_df: DataFrame) -> DataFrame:
        deduped_df = deduplicate_by_key(
            log_df, self.entity, also={BUCKET: F.min(BUCKET)}
        )
        return deduped_df.withColumn(DELIVERY_COLUMN, lit(_COMPACTED))

    def _logged(self, valid_df: DataFrame, delivery: str) -> DataFrame:
        bucket = bucket_id(self.entity.key[0], self.buckets)
        deduped_df = deduplicate_by_key(valid_df, self.entity)
        return deduped_df.withColumns({DELIVERY_COLUMN: lit(delivery), BUCKET: bucket})

    def _typed(self, log_df: DataFrame) -> DataFrame:
        return log_df.select(*self.entity.typed_columns)
