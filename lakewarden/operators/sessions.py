"""Sessionization of events by inactivity gap."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, when

from lakewarden.functions.times import period_start, seconds_between
from lakewarden.operators.joins import lookup_join


def with_session_start(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap: timedelta,
    output_col: str,
) -> DataFrame:
    """Add each event's session start time as `output_col`.

    A session ends when the key's next event is more than `gap` later. Spark's session window
    sorts all events of a key in one task. Here events are first aggregated into time buckets of
    width `gap`, which cannot contain a session boundary, and only the buckets are sorted. The
    number of buckets is bounded by the time range.
    """
    bucketed_events = events.withColumn("_slot", period_start(time_col, gap))
    time_buckets = bucketed_events.groupBy(*keys, "_slot").agg(
        F.min(time_col).alias("_first"), F.max(time_col).alias("_last")
    )
    key_window = Window.partitionBy(*keys).orderBy("_slot")
    idle_seconds = seconds_between(lag("_last").over(key_window), "_first")
    new_session_start = when(
        idle_seconds.isNull() | (idle_seconds > gap.total_seconds()), col("_first")
    )
    session_starts = time_buckets.withColumn("_opening", new_session_start).select(
        *keys, "_slot", F.max("_opening").over(key_window).alias(output_col)
    )
    return lookup_join(bucketed_events, session_starts, [*keys, "_slot"]).drop("_slot")
