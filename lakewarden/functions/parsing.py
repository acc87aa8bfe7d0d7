"""Strict type casting for raw strings. Invalid values become null instead of raising an error.

A plain cast is too lenient for raw data: it accepts `NaN` and `1d` as amounts, and `2024` or
`10:30` as timestamps. Each cast is therefore guarded by a regex of the accepted formats.
"""

from __future__ import annotations

from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql.functions import expr

UTC = "UTC"

DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[ T]\d\d:\d\d:\d\d(?:\.\d++)?"
_LOCAL_TIMESTAMP_PATTERN = rf"{DATE_PATTERN}(?:{_TIME_PATTERN})?"
_OFFSET_TIMESTAMP_PATTERN = rf"{DATE_PATTERN}{_TIME_PATTERN}(?:Z|[+-]\d\d:\d\d)"
_INT_PATTERN = r"[+-]?\d++"
_AMOUNT_PATTERN = r"[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?"


def _matches_pattern_sql(column: str, pattern: str) -> str:
    return rf"`{column}` RLIKE r'^\s*+{pattern}\s*+\z'"


def to_text(column: str) -> Column:
    """Return the string unchanged, or null if it is empty."""
    return expr(f"nullif(`{column}`, '')")


def to_int(column: str) -> Column:
    """Parse an optional sign followed by ASCII digits as a 32-bit integer."""
    return expr(
        f"CASE WHEN {_matches_pattern_sql(column, _INT_PATTERN)} THEN try_cast(`{column}` AS INT) END"
    )


def to_amount(column: str) -> Column:
    """Parse a finite double with optional sign, decimal point and exponent. `-0` becomes `0`."""
    cast_sql = f"try_cast(`{column}` AS DOUBLE)"
    is_valid_sql = f"{_matches_pattern_sql(column, _AMOUNT_PATTERN)} AND abs({cast_sql}) < double('Infinity')"
    return expr(f"CASE WHEN {is_valid_sql} THEN {cast_sql} + 0D END")


def to_time(column: str, zone: str = UTC) -> Column:
    """Parse an ISO date, or an ISO date and time with an optional UTC offset, as a timestamp.

    Values without an offset are interpreted as local time in `zone`. An ambiguous local time (DST
    overlap) resolves to the earlier instant, and a nonexistent one (DST gap) uses the offset before
    the transition.
    """
    ntz_sql = f"try_cast(`{column}` AS TIMESTAMP_NTZ)"
    if zone != UTC:
        ntz_sql = f"convert_timezone('{ZoneInfo(zone).key}', '{UTC}', {ntz_sql})"
    # Use epoch seconds, since casting TIMESTAMP_NTZ to TIMESTAMP depends on the session time zone.
    epoch_seconds_sql = (
        f"CAST({ntz_sql} - TIMESTAMP_NTZ '1970-01-01 00:00:00' AS DECIMAL(18, 6))"
    )
    return expr(
        f"CASE WHEN {_matches_pattern_sql(column, _LOCAL_TIMESTAMP_PATTERN)} THEN timestamp_seconds({epoch_seconds_sql}) "
        f"WHEN {_matches_pattern_sql(column, _OFFSET_TIMESTAMP_PATTERN)} THEN try_cast(`{column}` AS TIMESTAMP) END"
    )


def cast_to_type(column: str, data_type: str, zone: str = UTC) -> Column:
    """Cast a string column to its declared type: string, int, double or timestamp."""
    if data_type == "timestamp":
        return to_time(column, zone)
    return {"string": to_text, "int": to_int, "double": to_amount}[data_type](column)


def is_non_empty(column: str) -> Column:
    """Return true where the string is neither null nor empty. The result is never null."""
    return expr(f"`{column}` IS NOT NULL AND `{column}` <> ''")
