"""Upload and job monitoring based on event bus data.

`events` are rows from the bus. The aggregations expect parsed events that have been deduplicated
by `collapse_copies`, and their results do not depend on arrival order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    lit,
    max_by,
    min_by,
    struct,
    substring_index,
    when,
)

from lakewarden.commerce import BUCKETS
from lakewarden.functions.rows import explode_rows
from lakewarden.functions.times import period_start, seconds_between, utc_date
from lakewarden.model import RAW, Entity
from lakewarden.operators.joins import as_of_join, lookup_join
from lakewarden.operators.medians import exact_median
from lakewarden.operators.streaks import longest_streak
from lakewarden.sources.events import (
    TERMINAL_STATES,
    JOB_END_PATTERN,
    JOB_FAILURE_PATTERN,
    JOB_START_OR_END_PATTERN,
    RUNNING,
    SUCCEEDED,
    EventPattern,
    extract_job_events,
    parse_events,
    matches_pattern,
    extract_storage_events,
)
from lakewarden.sources.scratch import materialize

ACCEPTED = "accepted"
MALFORMED = "malformed"
UNMATCHED = "unmatched"


def collapse_copies(parsed: DataFrame) -> DataFrame:
    """Deduplicate events and count their `deliveries`. Can be reapplied to merge results."""
    if "deliveries" not in parsed.columns:
        parsed = parsed.withColumn("deliveries", lit(1))
    group_cols = [name for name in parsed.columns if name != "deliveries"]
    return parsed.groupBy(*group_cols).agg(F.sum("deliveries").alias("deliveries"))


def failure_alerts(events: DataFrame) -> DataFrame:
    """Return one alert per delivery of an event for a failed, timed-out or stopped run."""
    failures = extract_job_events(events, JOB_FAILURE_PATTERN)
    return failures.select("event_id", "event_time", "job_name", "state", "message")


def flag_empty_arrivals(arrivals: DataFrame) -> DataFrame:
    """Add a `decision` column to each arrival. Only non-empty objects trigger a refresh."""
    size = col("size_bytes")
    decision = (
        when(size.isNull(), "missing").when(size == 0, "skipped").otherwise(ACCEPTED)
    )
    return arrivals.withColumn("decision", decision)


def classify_arrivals(arrivals: DataFrame, objects: DataFrame) -> DataFrame:
    """Classify each storage event by the size of its object as of the event time."""
    with_size = as_of_join(
        arrivals,
        objects,
        keys=["bucket", "object_key"],
        time="event_time",
        precedence=["last_modified", "version_id"],
        values=["size_bytes"],
    )
    return flag_empty_arrivals(
        with_size.select("event_id", "event_time", "object_key", "size_bytes")
    )


def changed_tables(decisions: DataFrame, entities: Sequence[Entity]) -> DataFrame:
    """Return the `table_name` of each entity with at least one accepted arrival."""
    accepted = decisions.filter(col("decision") == ACCEPTED)
    return _filter_entity_tables(accepted, entities).select("table_name").distinct()


def route_events(events: DataFrame, routes: Mapping[str, EventPattern]) -> DataFrame:
    """Label each event with its hour and the first route whose pattern it matches."""
    route = when(~col("well_formed"), MALFORMED)
    for name, pattern in routes.items():
        route = route.when(matches_pattern(pattern), name)
    return parse_events(events).select(
        "event_id",
        "event_time",
        period_start("event_time", timedelta(hours=1)).alias("hour_start"),
        route.otherwise(UNMATCHED).alias("route"),
    )


def route_counts(routed: DataFrame) -> DataFrame:
    """Count deliveries and distinct events per hour and route."""
    return routed.groupBy("hour_start", "route").agg(
        F.sum("deliveries").alias("deliveries"), count("*").alias("distinct_events")
    )


def filter_run_end_events(events: DataFrame) -> DataFrame:
    """Return the events that mark the end of a job run."""
    end_events = extract_job_events(events, JOB_END_PATTERN)
    return end_events.select(
        "event_id", "event_time", "job_name", "state", "run_seconds"
    )


def job_metrics(runs: DataFrame, every: timedelta) -> DataFrame:
    """Aggregate successes, failures and mean run time per job and window. Supports streaming."""
    window = F.window("event_time", f"{int(every.total_seconds())} seconds")
    metrics = runs.groupBy("job_name", window).agg(
        count_if(col("state") == SUCCEEDED).alias("successes"),
        count_if(col("state") != SUCCEEDED).alias("failures"),
        avg("run_seconds").alias("avg_run_seconds"),
    )
    return metrics.selectExpr(
        "job_name",
        "window.start AS window_start",
        "successes",
        "failures",
        "avg_run_seconds",
    )


def job_health(events: DataFrame) -> DataFrame:
    """Compute each job's failure rate, longest failure streak, latest state and median run time.

    The median covers successful runs only.
    """
    runs = materialize(
        filter_run_end_events(events)
        .distinct()
        .withColumn("failed", col("state") != SUCCEEDED)
    )
    job_key = ["job_name"]
    order_cols = ["event_time", "event_id"]
    totals = runs.groupBy(*job_key).agg(
        count("*").alias("runs"),
        count_if("failed").alias("failures"),
        max_by("state", struct(*order_cols)).alias("last_state"),
    )
    streaks = longest_streak(
        runs, job_key, order_cols, "failed", "longest_failure_streak"
    )
    medians = exact_median(
        runs.filter("NOT failed"), job_key, "run_seconds", "median_run_seconds"
    )
    return lookup_join(
        lookup_join(totals, streaks, job_key), medians, job_key, "left"
    ).selectExpr(
        "job_name",
        "runs",
        "failures",
        "failures / runs AS failure_rate",
        "longest_failure_streak",
        "last_state",
        "median_run_seconds",
    )


def job_runs(events: DataFrame) -> DataFrame:
    """Return each run's job, start, end, state and duration. Runs with no end event are RUNNING."""
    return merge_runs(extract_run_states(events)).drop("end_event_id")


def extract_run_states(events: DataFrame) -> DataFrame:
    """Convert start and end events to run state rows in the input schema of `merge_runs`."""
    run_events = extract_job_events(events, JOB_START_OR_END_PATTERN).filter(
        col("run_id").isNotNull()
    )
    is_start = col("state") == RUNNING
    return run_events.select(
        "run_id",
        "job_name",
        when(is_start, col("event_time")).alias("started_at"),
        when(~is_start, col("event_time")).alias("ended_at"),
        "state",
        col("event_id").alias("end_event_id"),
    )


def merge_runs(run_states: DataFrame) -> DataFrame:
    """Merge run states, or earlier results of this function, into one row per run.

    Only min and max aggregates are used, so duplicates and arrival order do not affect the result.
    """
    end_state = when(
        col("state").isin(*TERMINAL_STATES), struct("ended_at", "end_event_id", "state")
    )
    runs = run_states.groupBy("run_id").agg(
        F.min("job_name").alias("job_name"),
        F.min("started_at").alias("started_at"),
        F.max(end_state).alias("ending"),
    )
    return runs.select(
        "run_id",
        "job_name",
        "started_at",
        "ending.ended_at",
        coalesce("ending.state", lit(RUNNING)).alias("state"),
        seconds_between("started_at", "ending.ended_at").alias("duration_seconds"),
        "ending.end_event_id",
    )


def filter_raw_arrivals(events: DataFrame) -> DataFrame:
    """Return the raw bucket's object-created events that have an object key."""
    return (
        extract_storage_events(events)
        .filter(col("object_key").isNotNull())
        .drop("bucket")
    )


def new_objects(arrivals: DataFrame) -> DataFrame:
    """Return each object's first and last event times and its event and delivery counts."""
    return arrivals.groupBy("object_key").agg(
        min_by("event_id", struct("event_time", "event_id")).alias("first_event_id"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
        count("*").alias("distinct_events"),
        F.sum("deliveries").alias("deliveries"),
    )


def unannounced_objects(events: DataFrame, objects: DataFrame) -> DataFrame:
    """Find raw object versions that had no subsequent event and so never triggered a refresh.

    Only versions written between the first and the last event on the bus can be checked.
    """
    min_time, max_time = (
        events.agg(agg_fn("event_time")).scalar() for agg_fn in (F.min, F.max)
    )
    versions = objects.filter(col("bucket") == BUCKETS[RAW]).drop("bucket")
    latest_events = (
        filter_raw_arrivals(events)
        .groupBy("object_key")
        .agg(F.max("event_time").alias("heard"))
    )
    versions_in_range = versions.filter(
        col("last_modified").between(min_time, max_time)
    )
    joined = lookup_join(versions_in_range, latest_events, ["object_key"], "left")
    return joined.filter("heard IS NULL OR heard < last_modified").drop("heard")


def filter_table_arrivals(events: DataFrame, entities: Sequence[Entity]) -> DataFrame:
    """Return the raw arrivals under an entity's prefix, with that entity's `table_name`."""
    return _filter_entity_tables(filter_raw_arrivals(events), entities)


def upload_sessions(arrivals: DataFrame) -> DataFrame:
    """Count events and distinct objects per session. `arrivals` must have a `session_start`."""
    return arrivals.groupBy("table_name", "session_start").agg(
        F.max("event_time").alias("session_end"),
        count("*").alias("events"),
        count_distinct("object_key").alias("objects"),
    )


def alert_bursts(alerts: DataFrame) -> DataFrame:
    """Aggregate alerts into one incident per burst. `alerts` must have a `burst_start`."""
    sort_key = struct("event_time", "event_id")
    return alerts.groupBy("job_name", "burst_start").agg(
        F.max("event_time").alias("burst_end"),
        count("*").alias("failures"),
        min_by("message", sort_key).alias("first_message"),
        max_by("state", sort_key).alias("last_state"),
    )


def upload_to_refresh_delay(events: DataFrame, entities: Sequence[Entity]) -> DataFrame:
    """Compute the latency from upload to processed table refresh, per table and day.

    Each upload is matched to the first successful run of its table's cleaning job that starts at
    or after it, and latency is measured to the end of that run. Runs already in progress at upload
    time do not count.
    """
    job_by_table = create_map(
        *(lit(name) for entity in entities for name in (entity.name, entity.job_name))
    )
    job_name = job_by_table[col("table_name")]
    uploads = filter_table_arrivals(events, entities).distinct()
    requests = uploads.select("table_name", "event_time").withColumn(
        "job_name", job_name
    )
    return _aggregate_wait_times(
        requests, _successful_runs(events), ["table_name"], "uploads"
    )


def curated_staleness(
    events: DataFrame, sources: Mapping[str, Sequence[Entity]]
) -> DataFrame:
    """Compute how long each curated dataset lagged its source tables, per table and day.

    Each successful cleaning run makes its table's downstream datasets stale. A dataset stays stale
    until the end of the first successful run of its own job that starts at or after that point.
    `sources` maps each dataset to its upstream entities; a dataset's job has the dataset's name.
    """
    dependencies = explode_rows(
        {
            "dataset": lit(dataset),
            "table_name": lit(entity.name),
            "cause": lit(entity.job_name),
        }
        for dataset, entities in sources.items()
        for entity in entities
    )
    runs = _successful_runs(events)
    upstream_runs = runs.select("job_name", "ended_at", dependencies).filter(
        "job_name = cause"
    )
    requests = upstream_runs.selectExpr(
        "dataset", "table_name", "ended_at AS event_time", "dataset AS job_name"
    )
    return _aggregate_wait_times(requests, runs, ["dataset", "table_name"], "rebuilds")


def _filter_entity_tables(arrivals: DataFrame, entities: Sequence[Entity]) -> DataFrame:
    with_prefix = arrivals.filter(col("object_key").contains("/"))
    with_table_name = with_prefix.withColumn(
        "table_name", substring_index("object_key", "/", 1)
    )
    return with_table_name.filter(
        col("table_name").isin([entity.name for entity in entities])
    )


def _successful_runs(events: DataFrame) -> DataFrame:
    runs = job_runs(events).filter(col("state") == SUCCEEDED)
    return materialize(runs.select("job_name", "started_at", "ended_at"))


def _aggregate_wait_times(
    requests: DataFrame, runs: DataFrame, group_cols: Sequence[str], count_col: str
) -> DataFrame:
    """Aggregate total requests, requests with no matching run, and wait times per group and day."""
    with_next_run = as_of_join(
        materialize(requests),
        runs.filter("started_at <= ended_at"),
        keys=["job_name"],
        time="event_time",
        precedence=["started_at", "ended_at"],
        values=["ended_at"],
        forward=True,
    )
    wait_seconds = seconds_between("event_time", "ended_at")
    return with_next_run.groupBy(*group_cols, utc_date("event_time").alias("day")).agg(
        count("*").alias(count_col),
        count_if(wait_seconds.isNull()).alias("still_waiting"),
        avg(wait_seconds).alias("avg_wait_seconds"),
        F.max(wait_seconds).alias("max_wait_seconds"),
    )
