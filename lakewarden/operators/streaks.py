"""Compute the longest run of consecutive flagged rows in groups too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count_if,
    expr,
    greatest,
    max_by,
    sort_array,
    spark_partition_id,
    struct,
    when,
)


def longest_streak(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    flag_col: str,
    output_col: str,
) -> DataFrame:
    """Return the length of each group's longest run of rows where `flag_col` is true.

    Rows are range-partitioned into evenly sized partitions. Each partition is reduced to its
    leading, trailing and longest streak, and each group's few summaries are then merged in order.
    The `order_by` columns define the row order and must be unique within a group.
    """
    partitioned = (
        df.select(*keys, *order_by, flag_col)
        .repartitionByRange(*keys, *order_by)
        .withColumn("_slice", spark_partition_id())
    )
    running_window = Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    streaks = (
        partitioned.withColumn("_breaks", count_if(~col(flag_col)).over(running_window))
        .groupBy(*keys, "_slice", "_breaks")
        .agg(count_if(flag_col).alias("_length"))
    )
    summary = struct(
        "_slice",
        (F.max("_breaks") == 0).alias("unbroken"),
        expr("sum(if(_breaks = 0, _length, 0))").alias("leading"),
        max_by("_length", "_breaks").alias("trailing"),
        F.max("_length").alias("longest"),
    )
    partition_summaries = streaks.groupBy(*keys, "_slice").agg(
        summary.alias("_summary")
    )
    initial_state = expr("named_struct('open', 0L, 'longest', 0L)")
    merged = aggregate(
        sort_array(collect_list("_summary")), initial_state, _merge_streaks
    )
    return partition_summaries.groupBy(*keys).agg(merged["longest"].alias(output_col))


def _merge_streaks(before: Column, piece: Column) -> Column:
    combined_length = before["open"] + piece["leading"]
    return struct(
        when(piece["unbroken"], combined_length)
        .otherwise(piece["trailing"])
        .alias("open"),
        greatest(before["longest"], combined_length, piece["longest"]).alias("longest"),
    )
