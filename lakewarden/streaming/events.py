"""Streaming jobs for the event bus. `events` has columns `event_id`, `event_time` and `payload`."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce
from pyspark.sql.streaming import StreamingQuery

from lakewarden.commerce import ENTITIES
from lakewarden.functions.times import period_start, utc_date
from lakewarden.lake import Lake
from lakewarden.model import REPORTING, Dataset
from lakewarden.operators.keysets import key_set
from lakewarden.plans import monitoring
from lakewarden.sources.events import (
    JOB_FAILURE_PATTERN,
    RAW_ARRIVAL_PATTERN,
    EventPattern,
    extract_storage_events,
)
from lakewarden.sources.logs import DeliveryLog, define_log_dataset
from lakewarden.sources.merge import upsert
from lakewarden.sources.scratch import cached
from lakewarden.streaming.runner import start, start_foreach_batch
from lakewarden.streaming.summaries import (
    DAY_COLUMN,
    GroupedSummary,
    SessionSummary,
    define_daily_dataset,
    start_summary,
)

ROUTES: Mapping[str, EventPattern] = {
    "ingest": RAW_ARRIVAL_PATTERN,
    "alert": JOB_FAILURE_PATTERN,
}
METRICS_WINDOW = timedelta(minutes=5)
UPLOAD_SESSION_GAP = timedelta(minutes=10)
ALERT_SESSION_GAP = timedelta(minutes=30)

_BASE_EVENT_COLUMNS = {"event_id": "string", "event_time": "timestamp"}

FAILURE_ALERTS = Dataset(
    "failure_alerts",
    REPORTING,
    {
        **_BASE_EVENT_COLUMNS,
        "job_name": "string",
        "state": "string",
        "message": "string",
    },
)
ARRIVAL_DECISIONS = define_log_dataset(
    "arrival_decisions",
    REPORTING,
    {
        **_BASE_EVENT_COLUMNS,
        "object_key": "string",
        "size_bytes": "bigint",
        "decision": "string",
    },
)
JOB_METRICS = define_daily_dataset(
    "job_metrics",
    {
        "job_name": "string",
        "window_start": "timestamp",
        "successes": "bigint",
        "failures": "bigint",
        "avg_run_seconds": "double",
    },
)
ROUTE_COUNTS = define_daily_dataset(
    "route_counts",
    {
        "hour_start": "timestamp",
        "route": "string",
        "deliveries": "bigint",
        "distinct_events": "bigint",
    },
)
NEW_OBJECTS = define_daily_dataset(
    "new_objects",
    {
        "object_key": "string",
        "first_event_id": "string",
        "first_seen": "timestamp",
        "last_seen": "timestamp",
        "distinct_events": "bigint",
        "deliveries": "bigint",
    },
)
UPLOAD_SESSIONS = define_daily_dataset(
    "upload_sessions",
    {
        "table_name": "string",
        "session_start": "timestamp",
        "session_end": "timestamp",
        "events": "bigint",
        "objects": "bigint",
    },
)
INCIDENTS = define_daily_dataset(
    "incidents",
    {
        "job_name": "string",
        "burst_start": "timestamp",
        "burst_end": "timestamp",
        "failures": "bigint",
        "first_message": "string",
        "last_state": "string",
    },
)
JOB_RUNS = define_daily_dataset(
    "job_runs",
    {
        "run_id": "string",
        "job_name": "string",
        "started_at": "timestamp",
        "ended_at": "timestamp",
        "state": "string",
        "duration_seconds": "double",
        "end_event_id": "string",
    },
    hidden=("end_event_id",),
)
DATASETS = (
    FAILURE_ALERTS,
    ARRIVAL_DECISIONS,
    JOB_METRICS,
    ROUTE_COUNTS,
    NEW_OBJECTS,
    UPLOAD_SESSIONS,
    INCIDENTS,
    JOB_RUNS,
)


def start_failure_alerts(
    lake: Lake, events: DataFrame, *, every: str | None = None
) -> StreamingQuery:
    """Append an alert for each failure event using Spark's exactly-once file sink."""
    path = lake.table(FAILURE_ALERTS).create().path
    writer = (
        monitoring.failure_alerts(events)
        .writeStream.format("parquet")
        .option("path", path)
    )
    return start(writer, lake.work_folder(REPORTING, FAILURE_ALERTS.name), every)


@contextmanager
def gated(arrivals: DataFrame, objects: DataFrame) -> Iterator[DataFrame]:
    """Yield the arrival decisions for a micro-batch, shuffling only the objects it references."""
    with cached(arrivals), key_set(arrivals, ["bucket", "object_key"]) as arrival_keys:
        yield monitoring.classify_arrivals(arrivals, arrival_keys.within(objects))


def start_arrival_gate(
    lake: Lake,
    events: DataFrame,
    list_objects: Callable[[], DataFrame],
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Classify each object created in the raw bucket and log the decision.

    `list_objects` returns the object store listing. It is called for each micro-batch because
    the listing changes while the stream runs.
    """
    decision_log = DeliveryLog.open(lake.table(ARRIVAL_DECISIONS))

    def process_batch(batch_df: DataFrame, delivery_id: str) -> None:
        with gated(batch_df, list_objects()) as decisions_df:
            decision_log.add(delivery_id, decisions_df)

    work_dir = lake.work_folder(REPORTING, ARRIVAL_DECISIONS.name)
    return start_foreach_batch(
        extract_storage_events(events), process_batch, work_dir, every
    )


def start_job_metrics(
    lake: Lake,
    events: DataFrame,
    window: timedelta = METRICS_WINDOW,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain success counts, failure counts and mean run time per job and window."""
    if timedelta(days=1) % window:
        raise ValueError("the window must divide a day evenly")
    runs_df = monitoring.filter_run_end_events(events).withColumn(
        "window_start", period_start("event_time", window)
    )
    summarize = partial(monitoring.job_metrics, every=window)
    summary = GroupedSummary(["job_name", "window_start"], "window_start", summarize)
    return start_summary(lake, JOB_METRICS, runs_df, summary, every)


def build_live_job_metrics(
    events: DataFrame, lateness: str, window: timedelta = METRICS_WINDOW
) -> DataFrame:
    """Return job metrics as a streaming DataFrame with bounded state. The caller picks the sink.

    Suitable for live dashboards. Unlike `start_job_metrics`, this uses a watermark and drops
    events more than `lateness` (e.g. `"1 hour"`) behind the latest event time.
    """
    runs_df = monitoring.filter_run_end_events(events).withWatermark(
        "event_time", lateness
    )
    return monitoring.job_metrics(
        runs_df.dropDuplicates(["event_id", "event_time"]), window
    )


def start_event_routing(
    lake: Lake,
    events: DataFrame,
    routes: Mapping[str, EventPattern] = ROUTES,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain hourly event counts per route, including malformed and unmatched events."""
    summary = GroupedSummary(
        ["hour_start", "route"], "hour_start", monitoring.route_counts
    )
    routed_df = monitoring.route_events(events, routes)
    return start_summary(lake, ROUTE_COUNTS, routed_df, summary, every)


def start_new_objects(
    lake: Lake, events: DataFrame, *, every: str | None = None
) -> StreamingQuery:
    """Maintain one record per raw object, deduplicating repeated creation events."""
    summary = GroupedSummary(["object_key"], "first_seen", monitoring.new_objects)
    return start_summary(
        lake, NEW_OBJECTS, monitoring.filter_raw_arrivals(events), summary, every
    )


def start_upload_sessions(
    lake: Lake,
    events: DataFrame,
    gap: timedelta = UPLOAD_SESSION_GAP,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Sessionize uploads per table so that a single refresh can cover a whole session."""
    summary = SessionSummary(
        "table_name", gap, "session_start", "session_end", monitoring.upload_sessions
    )
    arrivals_df = monitoring.filter_table_arrivals(events, ENTITIES)
    return start_summary(lake, UPLOAD_SESSIONS, arrivals_df, summary, every)


def start_alert_bursts(
    lake: Lake,
    events: DataFrame,
    gap: timedelta = ALERT_SESSION_GAP,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Sessionize failures per job, recording one incident for each session."""
    summary = SessionSummary(
        "job_name", gap, "burst_start", "burst_end", monitoring.alert_bursts
    )
    return start_summary(
        lake, INCIDENTS, monitoring.failure_alerts(events), summary, every
    )


def start_job_runs(
    lake: Lake, events: DataFrame, *, every: str | None = None
) -> StreamingQuery:
    """Maintain one row per job run, matching start and end events in any arrival order.

    An end event can arrive days after its start, so a watermark cannot bound the state. The
    query is stateless instead: each micro-batch is merged with an idempotent upsert.
    """
    table = lake.table(JOB_RUNS).create()

    def merge_run_states(run_states_df: DataFrame) -> DataFrame:
        day = coalesce(utc_date("started_at"), utc_date("ended_at"))
        return monitoring.merge_runs(run_states_df).withColumn(DAY_COLUMN, day)

    def upsert_batch(run_states_df: DataFrame, _: str) -> None:
        upsert(table, merge_run_states(run_states_df), ["run_id"], merge_run_states)

    work_dir = lake.work_folder(REPORTING, JOB_RUNS.name)
    return start_foreach_batch(
        monitoring.extract_run_states(events), upsert_batch, work_dir, every
    )
