"""Gap filling for time series that are already aggregated to one row per day or month."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    expr,
    lead,
    lit,
    sequence,
)

from lakewarden.functions.times import calendar_months_between


def fill_gaps(
    series: DataFrame,
    period_col: str,
    unit: Literal["day", "month"],
    measures: Sequence[str],
) -> DataFrame:
    """Return one row per day or month in the series' date range, filling missing periods with 0.

    The series is sorted in a single task, which is safe because its date range bounds its length.
    """
    next_period = lead(period_col).over(Window.orderBy(period_col))
    if unit == "day":
        periods_to_next = datediff(next_period, period_col)
        add_periods = date_add
    else:
        periods_to_next = calendar_months_between(period_col, next_period)
        add_periods = add_months
    return (
        series.withColumn("_distance", coalesce(periods_to_next, lit(1)))
        .withColumn("_step", explode(sequence(lit(0), col("_distance") - 1)))
        .select(
            add_periods(period_col, col("_step")).alias(period_col),
            *(expr(f"if(_step = 0, `{name}`, 0)").alias(name) for name in measures),
        )
    )
