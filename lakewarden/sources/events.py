"""Parse and filter event bus messages: JSON events for object creation and job state changes.

All transformations are stateless and work on both batch and streaming DataFrames. Delivery is
at-least-once, so rows with the same `event_id` are duplicates.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    from_json,
    lit,
    md5,
    when,
)

from lakewarden.commerce import BUCKETS
from lakewarden.functions.rows import evaluate_once
from lakewarden.model import RAW

EVENT_COLUMNS = {"event_id": "string", "event_time": "timestamp", "payload": "string"}

PAYLOAD_SCHEMA = """
    source string,
    `detail-type` string,
    detail struct<
        bucket struct<name string>,
        object struct<key string>,
        jobName string,
        jobRunId string,
        state string,
        message string,
        executionTime double
    >
"""

# A pattern maps payload fields to their allowed values. An event must match on every field.
EventPattern = Mapping[str, Sequence[str]]

# Sources, detail types and job states exactly as they appear on the event bus.
STORAGE_EVENT_PATTERN: EventPattern = {
    "source": ["aws.s3"],
    "detail-type": ["Object Created"],
}
JOB_EVENT_PATTERN: EventPattern = {
    "source": ["aws.glue"],
    "detail-type": ["Glue Job State Change"],
}
RUNNING = "RUNNING"
SUCCEEDED = "SUCCEEDED"
FAILED = "FAILED"
TIMEOUT = "TIMEOUT"
STOPPED = "STOPPED"
FAILURE_STATES = (FAILED, TIMEOUT, STOPPED)
TERMINAL_STATES = (SUCCEEDED, *FAILURE_STATES)

RAW_ARRIVAL_PATTERN: EventPattern = {
    **STORAGE_EVENT_PATTERN,
    "detail.bucket.name": [BUCKETS[RAW]],
}
JOB_FAILURE_PATTERN: EventPattern = {
    **JOB_EVENT_PATTERN,
    "detail.state": FAILURE_STATES,
}
JOB_END_PATTERN: EventPattern = {**JOB_EVENT_PATTERN, "detail.state": TERMINAL_STATES}
JOB_START_OR_END_PATTERN: EventPattern = {
    **JOB_EVENT_PATTERN,
    "detail.state": (RUNNING, *TERMINAL_STATES),
}

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}


def _parse_wrapped_payload(schema: str) -> Column:
    # The JSON parser stops after the first value and returns partial results for malformed input,
    # so wrap the payload in an array between two sentinel objects. A truncated payload or one with
    # trailing text then fails to parse as a three-element array. The payload cannot forge a
    # sentinel, because the sentinel contains the payload's own hash.
    sentinel = concat(lit('{"seal":"'), md5("payload"), lit('"}'))
    elements = concat_ws(",", sentinel, "payload", sentinel)
    wrapped_json = concat(lit('{"objects":['), elements, lit("]}"))
    wrapper_schema = f"objects array<struct<{schema}, seal string>>, unreadable string"
    return from_json(wrapped_json, wrapper_schema, _STRICT_JSON_OPTIONS)


def _is_single_json_object(column: str) -> Column:
    return expr(
        f"coalesce({column}.unreadable IS NULL AND size({column}.objects) = 3 "
        f"AND get({column}.objects, 0).seal = md5(payload) "
        f"AND get({column}.objects, 1) IS NOT NULL "
        f"AND get({column}.objects, 2).seal = md5(payload), false)"
    )


def parse_events(events_df: DataFrame) -> DataFrame:
    """Replace `payload` with its parsed fields and a `well_formed` flag. Never raises.

    All fields are null unless the payload is a single valid JSON object. In a valid payload, a
    non-string value in a string field is returned as JSON text, and other type mismatches are null.
    """
    # A type mismatch also marks the record as corrupt, so reparse those rows with a minimal schema
    # to check only the syntax.
    fallback_parse = when(
        ~_is_single_json_object("_typed"), _parse_wrapped_payload("source string")
    )
    return (
        events_df.withColumn(
            "_typed", evaluate_once(_parse_wrapped_payload(PAYLOAD_SCHEMA))
        )
        .withColumn("_syntax", evaluate_once(fallback_parse))
        .withColumn(
            "well_formed",
            _is_single_json_object("_typed") | _is_single_json_object("_syntax"),
        )
        .withColumn("_fields", expr("if(well_formed, get(_typed.objects, 1), NULL)"))
        .select("event_id", "event_time", "well_formed", "_fields.*")
        .drop("seal")
    )


def matches_pattern(pattern: EventPattern) -> Column:
    """Return whether a parsed event matches `pattern`. A missing field never matches."""
    conditions = (col(field).isin(list(values)) for field, values in pattern.items())
    return coalesce(reduce(and_, conditions, col("well_formed")), lit(False))


def match_events(events_df: DataFrame, pattern: EventPattern) -> DataFrame:
    """Return the parsed events that match `pattern`.

    A payload without escape sequences contains its values verbatim, so a substring prefilter drops
    those missing a required value before the much more expensive JSON parse.
    """
    payload = col("payload")
    for values in pattern.values():
        events_df = events_df.filter(
            reduce(or_, map(payload.contains, values), payload.contains("\\"))
        )
    return parse_events(events_df).filter(matches_pattern(pattern))


def extract_storage_events(
    events_df: DataFrame, pattern: EventPattern = RAW_ARRIVAL_PATTERN
) -> DataFrame:
    """Return the matching events with their bucket and object key."""
    return match_events(events_df, pattern).selectExpr(
        "event_id",
        "event_time",
        "detail.bucket.name AS bucket",
        "detail.object.key AS object_key",
    )


def extract_job_events(events_df: DataFrame, pattern: EventPattern) -> DataFrame:
    """Return the matching events with their job name, run ID, state, message and run time."""
    return match_events(events_df, pattern).selectExpr(
        "event_id",
        "event_time",
        "detail.jobName AS job_name",
        "detail.jobRunId AS run_id",
        "detail.state AS state",
        "detail.message AS message",
        "detail.executionTime AS run_seconds",
    )
