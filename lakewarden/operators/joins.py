"""Skew-resistant joins that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    collect_set,
    desc_nulls_first,
    explode,
    expr,
    least,
    lit,
    sequence,
    struct,
)

from lakewarden.functions.times import period_start
from lakewarden.model import BUCKET

_COPIES_PER_CHUNK = 1024
_AS_OF_BUCKET_WIDTH = timedelta(minutes=1)


def lookup_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `right` onto `left` on identically named keys, using null-safe equality.

    Adaptive query execution (AQE) splits a skewed key across tasks only if both sides come directly
    from the join's own shuffle and no later step relies on its partitioning. A plain join to a
    table just grouped by the same key does not qualify. A null-safe join is planned on derived
    keys, so it always does. Spark decides whether to broadcast, since it knows the input sizes.
    """
    aliases = {key: f"_other_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    joined = left.join(right.withColumnsRenamed(aliases), join_condition, how)
    if how == "full":
        joined = joined.withColumns(
            {key: coalesce(key, alias) for key, alias in aliases.items()}
        )
    return joined.drop(*aliases.values())


def bucketed_lookup_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    *,
    wanted: DataFrame,
    bucket: Column,
    buckets: int,
) -> DataFrame:
    """Inner-join `right` onto `left` on `key`, producing one partition per `bucket`.

    Rows of `left` are shuffled only to their bucket, which is added as a column. Rows of `right`
    are replicated once per bucket that contains their key, regardless of its frequency. `wanted`
    supplies those buckets. It may be `left` or a cheaper DataFrame covering its keys and buckets.
    """
    buckets_by_key = wanted.groupBy(key).agg(collect_set(bucket).alias(BUCKET))
    replicated = right.join(buckets_by_key, key).withColumn(BUCKET, explode(BUCKET))
    bucketed = left.withColumn(BUCKET, bucket).repartitionById(buckets, BUCKET)
    return bucketed.join(replicated.repartitionById(buckets, BUCKET), [key, BUCKET])


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `left` whose key exists in `right`."""
    return lookup_join(left, right.select(*keys).distinct(), keys, "left_semi")


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name, optionally filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, fill_missing), dfs)


def split_into_chunks(df: DataFrame, count_col: str) -> DataFrame:
    """Split each row with a very large `count_col` into rows whose counts sum to the original.

    Applied to the small side of a join, this lets later shuffles distribute the work of `repeat`.
    """
    count = col(count_col)
    chunk_size = lit(_COPIES_PER_CHUNK)
    return (
        df.withColumn("_done", explode(sequence(lit(0), count - 1, chunk_size)))
        .withColumn(count_col, least(count - col("_done"), chunk_size))
        .drop("_done")
    )


def repeat(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row the number of times given in `count_col`, which must be at least 1."""
    return df.withColumn(count_col, explode(sequence(lit(1), col(count_col)))).drop(
        count_col
    )


def as_of_join(
    df: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    time: str,
    precedence: Sequence[str],
    values: Sequence[str],
    *,
    forward: bool = False,
) -> DataFrame:
    """Add to each row the `values` of its key's latest version at or before the row's `time`.

    `precedence` orders the versions of a key and starts with their timestamp column. The values
    are null if no version matches. `forward` selects the first version at or after `time` instead.

    Rows and versions are unioned into one timeline to avoid a range join. Each key's timeline is
    scanned in one-minute buckets, each seeded with the version in effect at its start. Both windows
    are bounded by the time range, regardless of how many rows or versions a key has.
    """
    version_agg = (F.min if forward else F.max)("_version")
    sort_order = desc_nulls_first if forward else asc_nulls_first
    version_struct = struct(
        *precedence, *(name for name in values if name not in precedence)
    )
    changes = versions.select(
        *keys, col(precedence[0]).alias(time), version_struct.alias("_version")
    )
    timeline = (
        changes.unionByName(df.select(*keys, time), allowMissingColumns=True)
        .groupBy(*keys, time)
        .agg(version_agg.alias("_version"))
        .withColumn("_slot", period_start(time, _AS_OF_BUCKET_WIDTH))
    )
    key_window = Window.partitionBy(*keys).orderBy(sort_order("_slot"))
    preceding_buckets = key_window.rowsBetween(Window.unboundedPreceding, -1)
    initial_versions = (
        timeline.groupBy(*keys, "_slot")
        .agg(version_agg.alias("_version"))
        .withColumn("_version", version_agg.over(preceding_buckets))
        .filter(col("_version").isNotNull())
    )
    bucket_window = Window.partitionBy(*keys, "_slot").orderBy(sort_order(time))
    effective_versions = (
        timeline.unionByName(initial_versions, allowMissingColumns=True)
        .withColumn("_version", version_agg.over(bucket_window))
        .filter(col(time).isNotNull())
        .select(*keys, time, *(f"_version.{name}" for name in values))
    )
    return lookup_join(df, effective_versions, [*keys, time], "left")
