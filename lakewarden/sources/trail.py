"""Persistent audit log of every request made by a role, whether allowed or denied."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from lakewarden.model import REPORTING, Dataset, to_ddl
from lakewarden.sources import catalog, files

ACCESS_TRAIL = Dataset(
    "access_trail",
    REPORTING,
    {
        "request_id": "string",
        "requested_at": "timestamp",
        "principal": "string",
        "request_no": "int",
        "layer": "string",
        "table_name": "string",
        "used_columns": "string",
        "allowed": "boolean",
        "rows_returned": "bigint",
    },
)

_READ_OPTIONS = {"recursiveFileLookup": "true"}

# Maps each table in a request to the columns that it selects, filters or joins on.
ColumnUsage = Mapping[Dataset, Iterable[str]]


@dataclass(frozen=True)
class AccessTrail:
    """An append-only audit log with one small JSON file per request, in daily folders.

    Safe for concurrent writers. Query text is not stored, because its literals may contain
    table data.
    """

    spark: SparkSession
    path: str
    name: str

    def record(
        self,
        role: str,
        request_no: int | None,
        usage: ColumnUsage,
        allowed: bool,
        rows_returned: int | None,
    ) -> None:
        """Log one row per table in the request, or a single row with a null table if it has none."""
        request_id = uuid.uuid4().hex
        now = datetime.now(timezone.utc)
        table_usages = [
            (dataset.layer, dataset.name, ",".join(sorted(set(columns))) or None)
            for dataset, columns in usage.items()
        ]
        entries = (
            (
                request_id,
                now.isoformat(),
                role,
                request_no,
                *table_usage,
                allowed,
                rows_returned,
            )
            for table_usage in table_usages or [(None, None, None)]
        )
        json_lines = "\n".join(
            json.dumps(dict(zip(ACCESS_TRAIL.columns, entry))) for entry in entries
        )
        files.publish_text(
            self.spark, f"{self.path}/{now.date()}/{request_id}.json", json_lines
        )
        if self.spark.catalog.tableExists(self.name):
            self.spark.catalog.refreshTable(self.name)

    def read(self) -> DataFrame:
        """Read the audit log. An `allowed` row with null `rows_returned` means the query failed."""
        files.make_folder(self.spark, self.path)
        reader = self.spark.read.schema(to_ddl(ACCESS_TRAIL.columns))
        return reader.options(**_READ_OPTIONS).json(self.path)

    def register(self) -> str:
        """Register the log as an external table that also shows later requests; return its name."""
        files.make_folder(self.spark, self.path)
        return catalog.register_external_table(
            self.spark, self.name, ACCESS_TRAIL, self.path, "json", _READ_OPTIONS
        )
