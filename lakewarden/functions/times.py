"""Date and timestamp arithmetic, always in UTC."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import expr, month, unix_micros, year

SECONDS_PER_DAY = 86_400


def today() -> date:
    """Return the current UTC date."""
    return datetime.now(timezone.utc).date()


def _periods_since_epoch(column: str, period_seconds: int) -> str:
    return f"floor(unix_seconds(`{column}`) / {period_seconds})"


def utc_date(column: str) -> Column:
    """Return the UTC date of a timestamp column."""
    epoch_days_sql = _periods_since_epoch(column, SECONDS_PER_DAY)
    return expr(f"date_from_unix_date(CAST({epoch_days_sql} AS INT))")


def period_start(column: str, duration: timedelta) -> Column:
    """Floor a timestamp to the start of its epoch-aligned period of `duration` (whole seconds)."""
    period_seconds = int(duration.total_seconds())
    return expr(
        f"timestamp_seconds({_periods_since_epoch(column, period_seconds)} * {period_seconds})"
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return `end` minus `start` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / 1_000_000


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar months from `start` to `end`, ignoring the day of the month."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)
