"""Log the lake's own job runs as job events for the monitoring jobs to consume."""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from lakewarden.model import to_ddl
from lakewarden.sources import files
from lakewarden.sources.events import (
    EVENT_COLUMNS,
    FAILED,
    JOB_EVENT_PATTERN,
    RUNNING,
    STOPPED,
    SUCCEEDED,
)

_READ_OPTIONS = {"recursiveFileLookup": "true"}


@dataclass(frozen=True)
class RunLog:
    """A log with one small JSON file per event, in daily folders. Safe for concurrent writers."""

    spark: SparkSession
    path: str

    @contextmanager
    def run(self, job_name: str) -> Iterator[None]:
        """Log the start and final state of a job run. Exceptions are logged and re-raised."""
        run_info = {"jobName": job_name, "jobRunId": uuid.uuid4().hex}
        self._add({**run_info, "state": RUNNING})
        start_time = time.monotonic()
        outcome = {"state": STOPPED}
        try:
            yield
            outcome = {"state": SUCCEEDED}
        except Exception as error:
            outcome = {"state": FAILED, "message": _get_error_summary(error)}
            raise
        finally:
            self._add(
                {
                    **run_info,
                    **outcome,
                    "executionTime": round(time.monotonic() - start_time, 3),
                }
            )

    def events(self) -> DataFrame:
        """Read the logged events with the event bus schema."""
        files.make_folder(self.spark, self.path)
        return (
            self.spark.read.schema(to_ddl(EVENT_COLUMNS))
            .options(**_READ_OPTIONS)
            .json(self.path)
        )

    def event_stream(self) -> DataFrame:
        """Read the logged events as a stream."""
        files.make_folder(self.spark, self.path)
        reader = self.spark.readStream.schema(to_ddl(EVENT_COLUMNS))
        return reader.options(**_READ_OPTIONS, **files.NO_FILE_AGE_LIMIT_OPTIONS).json(
            self.path
        )

    def _add(self, detail: dict[str, object]) -> None:
        event_id = uuid.uuid4().hex
        now = datetime.now(timezone.utc)
        payload = {
            **{field: values[0] for field, values in JOB_EVENT_PATTERN.items()},
            "detail": detail,
        }
        event = dict(
            zip(EVENT_COLUMNS, (event_id, now.isoformat(), json.dumps(payload)))
        )
        path = f"{self.path}/{now.date()}/{event_id}.json"
        files.publish_text(self.spark, path, json.dumps(event))


def _get_error_summary(error: Exception) -> str:
    """Return only the error's first line, as its causes may leak rows from the raw layer."""
    java_exception = getattr(error, "java_exception", None)
    message = (
        java_exception.toString()
        if java_exception
        else f"{type(error).__name__}: {error}"
    )
    return message.splitlines()[0]
