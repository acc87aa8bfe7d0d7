"""Exact medians of groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, log1p, signum

from lakewarden.operators.joins import lookup_join

# Relative bin width is about 1 in 4,000 in the first pass and 1 in 4 billion in the second, at any
# magnitude. Each pass therefore ranks at most a few million rows per group.
_BINS_PER_LOG_UNIT = (2**12, 2**32)


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return the exact median for each group with a non-null value, averaging two middle values.

    Spark's built-in median collects all values of a group in one task. Here a coarse histogram
    locates the one or two bins that contain the median, a finer histogram narrows them down, and
    only the remaining distinct values are ranked.
    """
    value = col(value_col)
    group_window = Window.partitionBy(*keys)
    value_counts = df.filter(value.isNotNull()).groupBy(*keys, value_col).count()
    candidates = value_counts.selectExpr(
        "*", "CAST(NULL AS BIGINT) AS _size", "0 AS _before"
    )
    for scale in _BINS_PER_LOG_UNIT:
        bin_id = (signum(value) * floor(log1p(F.abs(value)) * scale)).alias("_bin")
        histogram = (
            candidates.groupBy(*keys, bin_id)
            .agg(
                F.sum("count").alias("count"),
                *(F.min(c).alias(c) for c in ("_size", "_before")),
            )
            .withColumn("_size", coalesce("_size", F.sum("count").over(group_window)))
        )
        median_runs = _filter_median_runs(histogram, group_window, "_bin").drop("count")
        candidates = lookup_join(
            value_counts.select("*", bin_id), median_runs, [*keys, "_bin"]
        )
    median_runs = _filter_median_runs(candidates, group_window, value_col)
    return median_runs.groupBy(*keys).agg(
        (F.min(value_col) / 2 + F.max(value_col) / 2).alias(output_col)
    )


def _filter_median_runs(
    runs: DataFrame, group_window: WindowSpec, order_col: str
) -> DataFrame:
    """Filter consecutive runs of `count` ranks to those holding a median rank of `_size` values.

    `_before` is the number of ranks preceding a run. On input, only the first run's must be right.
    """
    end_rank = F.min("_before").over(group_window) + F.sum("count").over(
        group_window.orderBy(order_col)
    )
    ranked = runs.withColumn("_before", end_rank - col("count"))
    return ranked.filter("2 * _before <= _size AND 2 * (_before + count) >= _size")
