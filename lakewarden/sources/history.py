"""An entity's full raw history: its loads across schema versions and the changes applied to them.

Raw files are immutable. Added columns, withdrawn or expired loads, and repaired rows are recorded
alongside them, and every job that builds from the raw layer reads it through `RawHistory`.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property
from itertools import accumulate
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lakewarden.model import LOAD_DATE, RAW, Entity
from lakewarden.operators.joins import union_all
from lakewarden.sources import files
from lakewarden.sources.logs import DeliveryLog, define_log_dataset
from lakewarden.sources.raw import RawLoads
from lakewarden.sources.tables import Table

WITHDRAWN, REPAIRS = "withdrawn", "repairs"

# Matches the archive folders of all entities, relative to the raw layer.
ARCHIVE_GLOB = "_work/*_decisions/archive"


@dataclass(frozen=True)
class RawHistory:
    """An entity's history in the raw layer at `location`. `first` is its initial schema version."""

    spark: SparkSession
    first: Entity
    location: str

    @cached_property
    def added_columns(self) -> list[str]:
        """The columns added after the initial schema version, in the order they were added."""
        return [marker.split("-", 1)[1] for marker in self._notes("columns")]

    @cached_property
    def versions(self) -> list[RawLoads]:
        """The loads of each schema version, oldest first. Each version has its own folder."""
        entities = accumulate(
            self.added_columns, Entity.with_column, initial=self.first
        )
        return [RawLoads(self.spark, entity, self.location) for entity in entities]

    @property
    def entity(self) -> Entity:
        """The entity definition with the latest schema."""
        return self.versions[-1].entity

    @property
    def repairs(self) -> Table:
        """The table of rejected rows that were repaired, stored as strings with their load date."""
        dataset = replace(self.entity.raw, name=REPAIRS, partition_by=())
        return Table.under(self.spark, self._folder, dataset)

    @property
    def archive(self) -> DeliveryLog:
        """Expired rows still needed downstream: the top-ranked row per key, masked, as strings."""
        dataset = define_log_dataset("archive", RAW, self.entity.raw.columns)
        return DeliveryLog(Table.under(self.spark, self._folder, dataset))

    @property
    def withdrawn(self) -> list[date]:
        """The dates of withdrawn loads, which are excluded from downstream tables."""
        return [date.fromisoformat(marker) for marker in self._notes(WITHDRAWN)]

    @property
    def expired_through(self) -> date | None:
        """The latest expired load date. Files through this date are ignored even if not deleted."""
        return max(map(date.fromisoformat, self._notes("expired")), default=None)

    def read(self) -> DataFrame:
        """Read the unexpired loads of all schema versions, filling missing columns with null."""
        df = union_all((loads.read() for loads in self.versions), fill_missing=True)
        return self.unexpired(df).select(*self.entity.raw.columns)

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Read all schema versions as a stream that processes each file once."""
        streams = (loads.stream(files_per_batch) for loads in self.versions)
        return union_all(streams, fill_missing=True)

    def in_force(self, loaded_df: DataFrame | None = None) -> DataFrame:
        """Return the effective raw data: loads, repairs and archive, excluding withdrawn loads.

        Pass `loaded_df` to use in place of the raw files when a stream has read only some of them.
        """
        df = self.read() if loaded_df is None else self.admitted(loaded_df)
        return self.without_withdrawn(self.with_archive(self.with_repairs(df)))

    def admitted(self, df: DataFrame) -> DataFrame:
        """Align incoming rows to the latest schema and filter out withdrawn and expired loads."""
        missing_columns = (
            name for name in self.added_columns if name not in df.columns
        )
        aligned_df = df.withColumns(
            {name: lit(None).cast("string") for name in missing_columns}
        )
        return self.unexpired(self.without_withdrawn(aligned_df))

    def with_repairs(self, df: DataFrame) -> DataFrame:
        """Union raw rows with the unexpired repaired rows."""
        if self.repairs.was_never_filled():
            return df
        return df.unionByName(self.unexpired(self.repairs.read()))

    def with_archive(self, df: DataFrame) -> DataFrame:
        """Union raw rows with the rows archived from expired loads."""
        if not (cutoff_date := self.expired_through):
            return df
        return df.unionByName(self.archive.read().filter(col(LOAD_DATE) <= cutoff_date))

    def without_withdrawn(self, df: DataFrame, but: date | None = None) -> DataFrame:
        """Filter out rows from withdrawn loads, except for the load dated `but`."""
        excluded_dates = [load_date for load_date in self.withdrawn if load_date != but]
        return df.filter(~col(LOAD_DATE).isin(excluded_dates)) if excluded_dates else df

    def unexpired(self, df: DataFrame) -> DataFrame:
        """Filter out rows from expired loads."""
        cutoff_date = self.expired_through
        return df.filter(col(LOAD_DATE) > cutoff_date) if cutoff_date else df

    def withdraw(self, load_date: date) -> None:
        """Mark the load for `load_date` as withdrawn. An expired load cannot be withdrawn."""
        if (
            load_date <= (self.expired_through or date.min)
            and load_date not in self.withdrawn
        ):
            raise ValueError(
                f"the load of {load_date} has expired, and so has what it overwrote"
            )
        files.write_text(self.spark, f"{self._folder}/{WITHDRAWN}/{load_date}")

    def expire(self, cutoff_date: date, retained_df: DataFrame) -> None:
        """Archive `retained_df`, then mark the loads through `cutoff_date` as expired."""
        DeliveryLog.open(self.archive.table).add(
            f"after-{self.expired_through or 'nothing'}", retained_df
        )
        files.write_text(self.spark, f"{self._folder}/expired/{cutoff_date}")

    def declare_column(self, name: str) -> RawHistory:
        """Add a string column to the schema if not already added, and return the updated history."""
        if name not in self.added_columns:
            new_version = RawLoads(
                self.spark, self.entity.with_column(name), self.location
            )
            files.make_folder(self.spark, new_version.path)
            files.write_text(
                self.spark,
                f"{self._folder}/columns/{new_version.entity.version:04}-{name}",
            )
        return replace(self)

    def decisions(self) -> dict[str, Any]:
        """Return the withdrawn dates and repairs version, which tables record to detect changes."""
        return {WITHDRAWN: self._notes(WITHDRAWN), REPAIRS: self.repairs.version()}

    @property
    def _folder(self) -> str:
        return f"{self.location.rstrip('/')}/_work/{self.first.name}_decisions"

    def _notes(self, marker_type: str) -> list[str]:
        return files.glob_paths(
            self.spark, f"{self._folder}/{marker_type}", files.VISIBLE_FILES_GLOB
        )
