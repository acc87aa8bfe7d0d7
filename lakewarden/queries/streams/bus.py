"""Queries that run a streaming job over the event bus and return its output table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lakewarden.lake import Lake
from lakewarden.model import Dataset
from lakewarden.queries.support import scratch_lake
from lakewarden.sources.export import ExportReader
from lakewarden.streaming import events
from lakewarden.streaming.runner import await_all


def arrival_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each new object in the raw bucket triggers a refresh. Empty objects do not."""

    def start_query(lake: Lake, stream_df: DataFrame) -> StreamingQuery:
        return events.start_arrival_gate(
            lake, stream_df, ExportReader(spark, data_dir).objects
        )

    return _streamed(spark, data_dir, start_query, events.ARRIVAL_DECISIONS)


def failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for every event that reports a failed, timed-out or stopped job run."""
    return _streamed(
        spark, data_dir, events.start_failure_alerts, events.FAILURE_ALERTS
    )


def job_metrics_5min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return success and failure counts and mean run time per job and five-minute window."""
    return _streamed(spark, data_dir, events.start_job_metrics, events.JOB_METRICS)


def stream_event_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deliveries and distinct events per hour and route."""
    return _streamed(spark, data_dir, events.start_event_routing, events.ROUTE_COUNTS)


def stream_new_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate object creation events to one record per raw object."""
    return _streamed(spark, data_dir, events.start_new_objects, events.NEW_OBJECTS)


def stream_upload_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each raw table's uploads into sessions."""
    return _streamed(
        spark, data_dir, events.start_upload_sessions, events.UPLOAD_SESSIONS
    )


def stream_alert_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each job's failures into incidents."""
    return _streamed(spark, data_dir, events.start_alert_bursts, events.INCIDENTS)


def stream_job_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job run with its start, end and duration, including runs that never finished."""
    return _streamed(spark, data_dir, events.start_job_runs, events.JOB_RUNS)


def _streamed(
    spark: SparkSession,
    data_dir: str,
    start_query: Callable[[Lake, DataFrame], StreamingQuery],
    dataset: Dataset,
) -> DataFrame:
    lake = scratch_lake(spark)
    await_all(start_query(lake, ExportReader(spark, data_dir).event_stream()))
    return lake.table(dataset).read().drop(*dataset.partition_by, *dataset.hidden)
