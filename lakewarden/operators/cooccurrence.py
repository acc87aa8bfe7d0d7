"""Find pairs of members that co-occur in at least a given number of groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from lakewarden.operators.joins import lookup_join, semi_join
from lakewarden.sources.scratch import materialize

LARGE_GROUP_THRESHOLD = 64
_BLOCK_SIZE = 512


def find_frequent_pairs(
    memberships: DataFrame,
    min_shared: int,
    large_group_threshold: int = LARGE_GROUP_THRESHOLD,
) -> DataFrame:
    """Return pairs `first` < `second` whose exact `shared` group count is at least `min_shared`.

    `memberships` holds distinct rows of `group` and `member`. A full self-join would be quadratic
    in the size of the largest group, so candidates are pruned first, with no false negatives:

    1. A member of fewer than `min_shared` groups cannot be in a qualifying pair.
    2. With groups sorted by size, a qualifying pair's smallest shared group precedes at least
       `min_shared - 1` others, so it is never among either member's `min_shared - 1` largest
       (the prefix filter of Chaudhuri, Ganti and Kaushik, 2006). Those memberships are deferred
       if the group has more than `large_group_threshold` members. They generate no candidate
       pairs, and are only looked up to complete the counts of existing candidates.

    A large group is therefore self-joined only on members of at least `min_shared` large groups.
    """
    if min_shared < 1:
        raise ValueError("min_shared must be at least 1")
    frequent_members = (
        memberships.groupBy("member").count().filter(col("count") >= min_shared)
    )
    eligible = semi_join(memberships, frequent_members, ["member"])
    group_sizes = (
        eligible.groupBy("group").agg(count("*").alias("size")).filter("size > 1")
    )
    with_sizes = materialize(lookup_join(eligible, group_sizes, ["group"]))

    large_groups = with_sizes.filter(col("size") > large_group_threshold)
    largest_first = Window.partitionBy("member").orderBy(desc("size"), "group")
    deferred = (
        large_groups.withColumn("place", row_number().over(largest_first))
        .filter(col("place") < min_shared)
        .select("group", "member")
    )
    prefix_memberships = large_groups.select("group", "member").join(
        deferred, ["group", "member"], "left_anti"
    )
    block_counts = prefix_memberships.groupBy("group").agg(
        ceil(count("*") / _BLOCK_SIZE).alias("blocks")
    )
    small_groups = with_sizes.filter(col("size") <= large_group_threshold).selectExpr(
        "group", "member", "1 AS blocks"
    )
    candidates = _count_pairs(
        lookup_join(prefix_memberships, block_counts, ["group"]).unionByName(
            small_groups
        )
    )
    deferred_matches = _find_deferred_shared_groups(candidates, deferred, large_groups)
    grouped_pairs = candidates.unionByName(deferred_matches).groupBy("first", "second")
    return grouped_pairs.agg(F.sum("shared").alias("shared")).filter(
        col("shared") >= min_shared
    )


def _count_pairs(memberships: DataFrame) -> DataFrame:
    """Count shared groups per pair with a blocked self-join, spreading large groups over tasks."""
    member_block = pmod(xxhash64("member"), col("blocks"))
    all_blocks = explode(sequence(lit(0), col("blocks") - 1))
    left = memberships.select(
        "group", member_block.alias("row"), all_blocks.alias("column"), "member"
    )
    right = memberships.select(
        "group", all_blocks.alias("row"), member_block.alias("column"), "member"
    )
    pairs = lookup_join(
        left.withColumnRenamed("member", "first"),
        right.withColumnRenamed("member", "second"),
        ["group", "row", "column"],
    )
    ordered_pairs = pairs.filter("first < second")
    return ordered_pairs.groupBy("first", "second").agg(count("*").alias("shared"))


def _find_deferred_shared_groups(
    candidates: DataFrame, deferred: DataFrame, large_groups: DataFrame
) -> DataFrame:
    """Return one row per candidate pair and shared group where either membership was deferred."""
    deferred_groups = deferred.groupBy("member").agg(
        collect_list("group").alias("groups")
    )
    first_groups = deferred_groups.selectExpr(
        "member AS first", "groups AS first_groups"
    )
    second_groups = deferred_groups.selectExpr(
        "member AS second", "groups AS second_groups"
    )
    probes = lookup_join(
        lookup_join(candidates, first_groups, ["first"]), second_groups, ["second"]
    ).select(
        "first",
        "second",
        explode(array_union("first_groups", "second_groups")).alias("group"),
    )
    for member_col in ("first", "second"):
        probes = lookup_join(
            probes,
            large_groups.withColumnRenamed("member", member_col),
            ["group", member_col],
            "left_semi",
        )
    return probes.select("first", "second", lit(1).alias("shared"))
