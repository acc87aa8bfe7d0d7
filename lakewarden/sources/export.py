"""Read a folder of Parquet tables exported from external systems.

Each table is a file or folder named `NAME.parquet`: `raw_<entity>` (all loads of an entity, as
strings), `upload_files`, `lake_objects`, `bus_events`, `access_grants` and `erasure_requests`.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length

from lakewarden.model import Entity, to_ddl
from lakewarden.sources import files
from lakewarden.sources.events import EVENT_COLUMNS
from lakewarden.sources.uploads import UPLOAD_COLUMNS

OBJECT_COLUMNS = {
    "version_id": "string",
    "bucket": "string",
    "object_key": "string",
    "size_bytes": "bigint",
    "last_modified": "timestamp",
}

GRANT_COLUMNS = {
    "principal": "string",
    "layer": "string",
    "table_name": "string",
    "column_names": "array<string>",
    "permissions": "array<string>",
}

REQUEST_COLUMNS = {
    "request_id": "bigint",
    "customer_unique_id": "string",
    "request_date": "date",
}

# Caps the micro-batch size when a stream starts with a large backlog.
_BYTES_PER_BATCH = 64 * 2**30


@dataclass(frozen=True)
class ExportReader:
    """Reader for the exported tables, using explicit schemas."""

    spark: SparkSession
    folder: str

    def raw(self, entity: Entity) -> DataFrame:
        """Read all loads of an entity, with its source columns as strings plus the load date."""
        return self._read(f"raw_{entity.name}", entity.raw.columns)

    def raw_size(self, entity: Entity) -> int:
        """Estimate the CSV size of an entity's loads in bytes, several times their Parquet size."""
        field_sizes = (
            coalesce(octet_length(name), lit(0)) + 1 for name in entity.columns
        )
        return self.raw(entity).agg(F.sum(sum(field_sizes))).first()[0] or 0

    def uploads(self) -> DataFrame:
        """Read the uploaded files that have not yet been ingested into the raw layer."""
        return self._read("upload_files", UPLOAD_COLUMNS)

    def upload_stream(self) -> DataFrame:
        """Read the uploaded files as a stream."""
        return self._stream("upload_files", UPLOAD_COLUMNS)

    def objects(self) -> DataFrame:
        """Read the object store listing, with one row per object version."""
        return self._read("lake_objects", OBJECT_COLUMNS)

    def events(self) -> DataFrame:
        """Read the events delivered by the event bus."""
        return self._read("bus_events", EVENT_COLUMNS)

    def event_stream(self) -> DataFrame:
        """Read the delivered events as a stream."""
        return self._stream("bus_events", EVENT_COLUMNS)

    def grants(self) -> DataFrame:
        """Read the access grants."""
        return self._read("access_grants", GRANT_COLUMNS)

    def erasure_requests(self) -> DataFrame:
        """Read the personal data erasure requests."""
        return self._read("erasure_requests", REQUEST_COLUMNS)

    def _read(self, name: str, columns: Mapping[str, str]) -> DataFrame:
        return self.spark.read.schema(to_ddl(columns)).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def _stream(self, name: str, columns: Mapping[str, str]) -> DataFrame:
        # The file stream source accepts a single file only if its path is a glob pattern.
        pattern = f"{files.escape_glob(self.folder)}/{{{name}.parquet}}"
        reader = self.spark.readStream.schema(to_ddl(columns))
        reader = reader.options(
            maxBytesPerTrigger=_BYTES_PER_BATCH, **files.NO_FILE_AGE_LIMIT_OPTIONS
        )
        return reader.parquet(pattern)
