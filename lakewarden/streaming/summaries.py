"""Materialized stream aggregations that count each event once, however late it arrives.

Without a watermark, Spark's streaming deduplication would keep every event ID in state
indefinitely. It also shuffles all duplicates of an event to one task. These jobs instead
deduplicate within each micro-batch, append the result to a log partitioned by day, and recompute
only the affected groups. Writes to both the log and the table are idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from lakewarden.functions.times import seconds_between, utc_date
from lakewarden.lake import Lake
from lakewarden.model import REPORTING, Dataset
from lakewarden.operators.joins import lookup_join
from lakewarden.operators.keysets import key_set
from lakewarden.operators.sessions import with_session_start
from lakewarden.plans.monitoring import collapse_copies
from lakewarden.sources.logs import DeliveryLog, define_log_dataset
from lakewarden.sources.merge import replace_keys, recover_and_check_empty
from lakewarden.sources.scratch import cached
from lakewarden.sources.tables import Table
from lakewarden.streaming.runner import start_foreach_batch

DAY_COLUMN = "day"

SummarizeFn = Callable[[DataFrame], DataFrame]


def define_daily_dataset(
    name: str, columns: Mapping[str, str], hidden: tuple[str, ...] = ()
) -> Dataset:
    """Define a reporting dataset partitioned by day. The day is not a result column."""
    return Dataset(
        name,
        REPORTING,
        {**columns, DAY_COLUMN: "date"},
        partition_by=(DAY_COLUMN,),
        hidden=hidden,
    )


@dataclass(frozen=True)
class GroupedSummary:
    """An aggregation grouped by `keys` and partitioned by the date of its `time` column.

    If `time` is a grouping key, it must fall on the same day as the group's events. In that case,
    only the day partitions affected by a batch are read.
    """

    keys: Sequence[str]
    time: str
    summarize: SummarizeFn

    def update(self, table: Table, log: DeliveryLog, delivery_id: str) -> None:
        """Recompute the groups affected by a delivery and merge them into the table."""
        if self.time in self.keys:
            partitions = {
                folder.split("/")[0] for folder in log.folders_of(delivery_id)
            }
            keys = [*self.keys, DAY_COLUMN]
            events_df = log.read_partitions(sorted(partitions))
        else:
            keys, events_df = self.keys, log.read()
        with key_set(log.delivered(delivery_id), keys) as affected_keys:
            replace_keys(
                table, affected_keys, self.rows(affected_keys.within(events_df))
            )

    def rows(self, events_df: DataFrame) -> DataFrame:
        """Deduplicate and aggregate logged events into summary rows."""
        return self.summarize(collapse_copies(events_df)).withColumn(
            DAY_COLUMN, utc_date(self.time)
        )


@dataclass(frozen=True)
class SessionSummary:
    """An aggregation with one row per `key` and session, bounded by columns `start` and `end`."""

    key: str
    gap: timedelta
    start: str
    end: str
    summarize: SummarizeFn

    def update(self, table: Table, log: DeliveryLog, delivery_id: str) -> None:
        """Recompute sessions for each affected key, from the earliest one that may have changed.

        A late event can extend an existing session or merge two, so those sessions are replaced.
        """
        keys = [self.key]
        earliest_df = (
            log.delivered(delivery_id)
            .groupBy(*keys)
            .agg(F.min("event_time").alias("since"))
        )
        is_affected = seconds_between(self.end, "since") <= self.gap.total_seconds()
        affected_df = lookup_join(table.read(), earliest_df, keys).filter(is_affected)
        candidates_df = earliest_df.unionByName(
            affected_df.select(*keys, col(self.start).alias("since"))
        )
        with cached(
            candidates_df.groupBy(*keys).agg(F.min("since").alias("since"))
        ) as cutoffs_df:
            first_day = cutoffs_df.agg(F.min(utc_date("since"))).first()[0]
            recent_df = lookup_join(
                log.read().filter(col(DAY_COLUMN) >= lit(first_day)), cutoffs_df, keys
            )
            events_df = recent_df.filter("event_time >= since").drop("since")
            with key_set(affected_df, [*keys, self.start, DAY_COLUMN]) as stale_keys:
                replace_keys(table, stale_keys, self.rows(events_df))

    def rows(self, events_df: DataFrame) -> DataFrame:
        """Deduplicate, sessionize and aggregate logged events into summary rows."""
        sessionized_df = with_session_start(
            collapse_copies(events_df), [self.key], "event_time", self.gap, self.start
        )
        return self.summarize(sessionized_df).withColumn(
            DAY_COLUMN, utc_date(self.start)
        )


def start_summary(
    lake: Lake,
    dataset: Dataset,
    events_df: DataFrame,
    summary: GroupedSummary | SessionSummary,
    every: str | None,
) -> StreamingQuery:
    """Incrementally update a `define_daily_dataset` table from a stream of parsed events."""
    table = lake.table(dataset).create()
    work_dir = lake.work_folder(dataset.layer, dataset.name)
    columns = {**dict(events_df.dtypes), "deliveries": "bigint", DAY_COLUMN: "date"}
    log_dataset = define_log_dataset(
        "events", REPORTING, columns, partition_by=[DAY_COLUMN]
    )
    log = DeliveryLog.open(Table.under(lake.spark, work_dir, log_dataset))

    def process_batch(batch_df: DataFrame, delivery_id: str) -> None:
        log.compact(delivery_id, collapse_copies)
        log.add(
            delivery_id,
            collapse_copies(batch_df).withColumn(DAY_COLUMN, utc_date("event_time")),
        )
        if recover_and_check_empty(table):
            table.overwrite(summary.rows(log.read()))
        elif log.folders_of(delivery_id):
            summary.update(table, log, delivery_id)

    return start_foreach_batch(events_df, process_batch, work_dir, every)
