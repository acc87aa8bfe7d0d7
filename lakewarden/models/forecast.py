"""Daily order volume forecast using a linear trend with multiplicative weekly seasonality."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    coalesce,
    col,
    collect_list,
    date_add,
    datediff,
    floor,
    get,
    greatest,
    lit,
    pmod,
    size,
    try_divide,
    when,
)

from lakewarden.plans.sales import daily_orders
from lakewarden.sources.scratch import materialize

# Exponential decay half-lives in days: one for trend and seasonality, one for the level.
TREND_HALF_LIFE = 60
LEVEL_HALF_LIFE = 10

# Counts this close to the median are not outliers, even if they are more than twice as large.
_COUNT_SLACK = 3
_NEARBY_WEEKS = 8


def forecast_daily_orders(
    orders: DataFrame, first_day: date, days: int = 28
) -> DataFrame:
    """Return forecast and actual order counts for `days` days, fitted on data before `first_day`.

    The history spans the first to the last day with an order, and recent days get the most weight.
    Outliers such as sale days and outages, which are far from the rolling median for their weekday,
    are excluded. Orders are aggregated by day first, so window size is independent of order volume.
    """
    day = col("day")
    order_count = col("total_orders")
    days_ahead = datediff("order_date", lit(first_day))
    daily = materialize(daily_orders(orders).withColumn("day", days_ahead))
    history_start, history_end = (
        daily.filter(day < 0).agg(F.min(day), F.max(day)).first()
    )
    series = (
        orders.sparkSession.range(history_start or 0, days, numPartitions=1)
        .select(col("id").cast("int").alias("day"))
        .join(daily.drop("order_date"), "day", "left")
        .fillna(0, ["total_orders"])
    )

    def weighted_mean(value: Column, half_life: int, window: WindowSpec) -> Column:
        weight = when(
            value.isNotNull(), F.pow(0.5, ((history_end or 0) - day) / half_life)
        )
        return try_divide(
            F.sum(weight * value).over(window), F.sum(weight).over(window)
        )

    global_window = Window.partitionBy()
    weekday_window = Window.partitionBy(pmod(day, lit(7)))
    rolling_window = weekday_window.orderBy(day).rowsBetween(
        -_NEARBY_WEEKS, _NEARBY_WEEKS
    )
    observed, inliers, deseasonalized = map(col, ("seen", "ordinary", "adjusted"))
    sorted_counts = array_sort(collect_list(observed).over(rolling_window))
    median = get(sorted_counts, floor(size(sorted_counts) / 2).cast("int"))
    is_inlier = observed.between(median / 2 - _COUNT_SLACK, median * 2 + _COUNT_SLACK)
    seasonality = try_divide(
        *(
            weighted_mean(inliers, TREND_HALF_LIFE, window)
            for window in (weekday_window, global_window)
        )
    )
    training_day = when(deseasonalized.isNotNull(), day)
    centred_day = col("centred")
    slope = try_divide(
        weighted_mean(centred_day * deseasonalized, TREND_HALF_LIFE, global_window),
        greatest(
            weighted_mean(centred_day * centred_day, TREND_HALF_LIFE, global_window),
            lit(1.0),
        ),
    )
    level = weighted_mean(
        deseasonalized - col("slope") * day, LEVEL_HALF_LIFE, global_window
    )
    fitted = (
        series.withColumn("seen", when(day <= (history_end or -1), order_count))
        .withColumn("ordinary", when(is_inlier, observed))
        .withColumn("rhythm", coalesce(seasonality, lit(1.0)))
        .withColumn("adjusted", try_divide("ordinary", "rhythm"))
        .withColumn(
            "centred",
            training_day - weighted_mean(training_day, TREND_HALF_LIFE, global_window),
        )
        .withColumn("slope", coalesce(slope, lit(0.0)))
        .withColumn("forecast", (level + col("slope") * day) * col("rhythm"))
    )
    return fitted.filter(day >= 0).select(
        date_add(lit(first_day), day).alias("order_date"),
        greatest("forecast", lit(0.0)).alias("forecast_orders"),
        order_count.alias("actual_orders"),
    )
