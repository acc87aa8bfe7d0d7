"""Multiset diffs between tables, where the number of duplicate rows is significant."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

BEFORE, AFTER = "_copies_before", "_copies_after"


def diff_row_counts(
    old_df: DataFrame, new_df: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Return each distinct row whose count changed, with its `BEFORE` and `AFTER` counts.

    Columns found only in `old_df` are not compared, but `extra_aggs` can aggregate them over a
    row's duplicates.
    """
    before_df = old_df.withColumn(AFTER, lit(False))
    after_df = new_df.withColumn(AFTER, lit(True))
    combined = before_df.unionByName(after_df, allowMissingColumns=True)
    row_counts = combined.groupBy(*new_df.columns).agg(
        count_if(~col(AFTER)).alias(BEFORE), count_if(AFTER).alias(AFTER), *extra_aggs
    )
    return row_counts.filter(col(BEFORE) != col(AFTER))


def gain() -> Column:
    """Return the count delta for a row of `diff_row_counts`; negative if copies were removed."""
    return col(AFTER) - col(BEFORE)


def net_changed_values(changes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct values of `columns` with a non-zero net change in row count.

    Updates to other columns cancel out, as do changes that were later reverted.
    """
    net_deltas = changes.groupBy(*columns).agg(F.sum(gain()).alias("_gain"))
    return net_deltas.filter("_gain <> 0").drop("_gain")
