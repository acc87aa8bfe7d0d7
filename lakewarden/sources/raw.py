"""The raw layer: CSV files with a header under `TABLE/ingestion_date=YYYY-MM-DD/`.

Loads are only ever added, short of an erasure. Nothing is inferred or trimmed, so text reads back
as it was written, except that empty text becomes null.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, raise_error, when

from lakewarden.model import LOAD_DATE, Entity, to_ddl
from lakewarden.sources import files
from lakewarden.sources.sessions import CONCURRENT_WRITERS_CONFIG, with_cloned_session
from lakewarden.sources.tables import collect_partition_paths

# Multiline CSV files are not splittable, so keep each file small enough for a single task to
# read.
_MAX_ROWS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    # This defaults to the NUL character, which would then be dropped from values.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_WRITE_OPTIONS = {**_CSV_OPTIONS, "maxRecordsPerFile": str(_MAX_ROWS_PER_FILE)}

# BEST_SPEED compresses nearly as well as the default level in a fraction of the time.
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}

LOAD_FILES_GLOB = f"{LOAD_DATE}=*/{files.VISIBLE_FILES_GLOB}"
_STAGED, _DELIVERED = "_STAGED", "_DELIVERED"

# Moves are I/O-bound and run in the storage system, so many can be in flight at once.
_MAX_CONCURRENT_MOVES = 64


@dataclass(frozen=True)
class RawLoads:
    """Reader and writer for all loads of one entity in the raw layer."""

    spark: SparkSession
    entity: Entity
    location: str

    @property
    def path(self) -> str:
        """The table's root folder, which contains the load date partitions."""
        return f"{self.location.rstrip('/')}/{self.entity.raw.name}"

    @property
    def read_options(self) -> dict[str, str]:
        """The Spark CSV reader options for these loads."""
        multi_line = "false" if self.entity.single_line else "true"
        # Without enforceSchema=false, a file with a different column order is silently misread.
        return {**_CSV_OPTIONS, "multiLine": multi_line, "enforceSchema": "false"}

    def read(self) -> DataFrame:
        """Read all loads as strings. A file with a mismatched header fails the read."""
        schema = to_ddl(self.entity.raw.columns)
        return (
            self.spark.read.schema(schema).options(**self.read_options).csv(self.path)
        )

    def stream(self, max_files_per_trigger: int | None = None) -> DataFrame:
        """Read the loads as a stream that processes each file once."""
        files.make_folder(self.spark, self.path)
        reader = self.spark.readStream.schema(to_ddl(self.entity.raw.columns))
        reader = reader.options(**self.read_options, **files.NO_FILE_AGE_LIMIT_OPTIONS)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.csv(self.path)

    def file_count(self) -> int:
        """Return the approximate number of load files; Spark's marker files are counted too."""
        return files.count(self.spark, self.path)

    def append(self, df: DataFrame, *, gather: bool = True) -> None:
        """Append rows to their `ingestion_date` partitions without modifying existing files.

        Use `gather=False` for bulk imports, where every task has enough rows for its own files.
        This skips the shuffle, and each task writes one gzip file per partition it encounters.
        """
        self._writer(df, gather).mode("append").csv(self.path)

    def deliver(
        self, df: DataFrame, staging_folder: str, *, gather: bool = True
    ) -> None:
        """Append rows idempotently: retrying a delivery, even after a crash, adds no duplicates.

        Files are first written to the delivery's staging folder on the same file system, then
        moved into the table in parallel. A retry moves only the files that remain.
        """
        staging_path = f"{staging_folder}/{self.entity.raw.name}"
        if not files.exists(self.spark, f"{staging_path}/{_STAGED}"):
            writer = self._writer(df, gather).option("partitionOverwriteMode", "static")
            writer.mode("overwrite").csv(staging_path)
            files.write_text(self.spark, f"{staging_path}/{_STAGED}")
        self.finish_delivery(staging_folder)

    def finish_delivery(self, staging_folder: str) -> None:
        """Move a delivery's files into the table if it is fully staged but not yet delivered."""
        staging_path = f"{staging_folder}/{self.entity.raw.name}"
        if files.glob_paths(
            self.spark, staging_path, f"{{{_STAGED},{_DELIVERED}}}"
        ) != [_STAGED]:
            return
        files.make_folder(self.spark, self.path)

        def move_file(relative_path: str) -> None:
            # Object stores move by copy and delete, so a crash can leave a file in both places.
            # Spark's file names are unique, so an existing destination must be the same file.
            if not files.exists(self.spark, f"{self.path}/{relative_path}"):
                files.publish_file(
                    self.spark,
                    f"{staging_path}/{relative_path}",
                    f"{self.path}/{relative_path}",
                )

        with ThreadPoolExecutor(_MAX_CONCURRENT_MOVES) as pool:
            list(
                pool.map(
                    move_file,
                    files.glob_paths(self.spark, staging_path, LOAD_FILES_GLOB),
                )
            )
        files.write_text(self.spark, f"{staging_path}/{_DELIVERED}")

    def replace_loads(self, df: DataFrame, partition_paths: Iterable[str]) -> None:
        """Overwrite the given load partitions with `df`. Only erasures may change earlier loads."""
        writer = self._writer(df).option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite").csv(self.path)
        empty_writer = (
            df.select(*self.entity.columns).limit(0).write.options(**_WRITE_OPTIONS)
        )
        for partition in set(partition_paths) - set(
            collect_partition_paths(df, [LOAD_DATE])
        ):
            empty_writer.mode("overwrite").csv(f"{self.path}/{partition}")

    def _writer(self, df: DataFrame, gather: bool = True) -> DataFrameWriter:
        if self.entity.single_line:
            df = df.withColumns(
                {name: _require_single_line(name) for name in self.entity.columns}
            )
        df = df.selectExpr(*self.entity.raw.columns)
        df = (
            df.hint("rebalance", LOAD_DATE)
            if gather
            else with_cloned_session(df, CONCURRENT_WRITERS_CONFIG)
        )
        options = _WRITE_OPTIONS if gather else _WRITE_OPTIONS | _GZIP_OPTIONS
        return df.write.options(**options).partitionBy(LOAD_DATE)


def _require_single_line(column: str) -> Column:
    """Return the column, raising on values with a line break, which would read back as two rows."""
    error_expr = raise_error(
        f"{column} holds a line break, but its table is declared single_line"
    )
    return when(col(column).rlike(r"[\r\n]"), error_expr).otherwise(col(column))
