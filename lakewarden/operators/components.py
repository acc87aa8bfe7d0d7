"""Connected components and reachability for a graph stored as an edge list."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    least,
    lit,
    struct,
    xxhash64,
)

from lakewarden.operators.joins import lookup_join, semi_join, union_all
from lakewarden.operators.keysets import key_set
from lakewarden.sources.scratch import materialize

MAX_BFS_STEPS = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` that has a neighbour with its `component`, identified by a member node.

    `edges` has the columns `left` and `right`. The graph is contracted until no edges remain:
    each node merges into the lowest-hash node in its neighbourhood, and then into that node's
    leader. Hash ordering shrinks even a long path by a constant factor per iteration, so there are
    O(log n) progressively cheaper iterations (Bögeholz, Brand and Todor, "In-database connected
    component analysis", 2020). Edges of high-degree nodes are only aggregated or lookup-joined.
    """
    graph = materialize(_simplify_edges(edges))
    leader_maps = []
    for step in count():
        if graph.isEmpty():
            break
        leader_maps.append(materialize(_choose_leaders(graph, step)))
        graph = materialize(
            _simplify_edges(
                _replace_with_leaders(
                    _replace_with_leaders(graph, "left", leader_maps[-1]),
                    "right",
                    leader_maps[-1],
                )
            )
        )

    if not leader_maps:
        return graph.selectExpr("left AS node", "right AS component")
    resolved = leader_maps.pop()
    for leader_map in reversed(leader_maps):
        resolved = _replace_with_leaders(leader_map, "leader", resolved)
    return resolved.withColumnRenamed("leader", "component")


def find_reachable_nodes(
    edges: DataFrame, start_nodes: DataFrame, max_steps: int = MAX_BFS_STEPS
) -> DataFrame:
    """Return each distinct non-null `node` in `start_nodes` or reachable from one of them.

    Runs a breadth-first search that filters the edges by the current frontier at each step. No
    edges are shuffled while the frontier is small. Paths longer than `max_steps` are resolved with
    connected components over the non-leaf nodes, so `max_steps` affects only performance.
    """
    graph = materialize(edges.filter("left <> right").select("left", "right"))
    directed_edges = graph.selectExpr(
        "stack(2, left, right, right, left) AS (node, next)"
    )

    def expand_frontier(nodes: DataFrame, visited: list[DataFrame]) -> DataFrame:
        with key_set(nodes, ["node"]) as keys:
            neighbours = (
                keys.within(directed_edges).selectExpr("next AS node").distinct()
            )
            return materialize(
                lookup_join(neighbours, union_all(visited), ["node"], "left_anti")
            )

    frontiers = [materialize(start_nodes.select("node").dropna().distinct())]
    for _ in range(max(max_steps, 1)):
        # An edge leads at most one BFS level back, so only the last two frontiers need checking.
        frontiers.append(expand_frontier(frontiers[-1], frontiers[-2:]))
        if frontiers[-1].isEmpty():
            return union_all(frontiers)

    non_leaf_flags = directed_edges.groupBy("node").agg(
        (F.min("next") < F.max("next")).alias("forks")
    )
    non_leaf_nodes = materialize(non_leaf_flags.filter("forks").select("node"))
    core_edges = graph
    for endpoint in ("left", "right"):
        core_edges = lookup_join(
            core_edges, non_leaf_nodes.toDF(endpoint), [endpoint], "left_semi"
        )
    components = materialize(connected_components(core_edges))
    reachable = semi_join(
        components, semi_join(components, frontiers[-1], ["node"]), ["component"]
    )
    frontiers.append(materialize(reachable.select("node")))
    return union_all(
        [*frontiers, expand_frontier(union_all(frontiers[-2:]), frontiers)]
    ).distinct()


def _simplify_edges(edges: DataFrame) -> DataFrame:
    normalized = edges.selectExpr(
        "least(left, right) AS left", "greatest(left, right) AS right"
    )
    return normalized.filter("left <> right").distinct()


def _choose_leaders(graph: DataFrame, step: int) -> DataFrame:
    min_endpoint = least(
        *(
            struct(
                xxhash64(endpoint, lit(step)).alias("rank"), col(endpoint).alias("node")
            )
            for endpoint in ("left", "right")
        )
    )
    candidates = graph.select(
        explode(array("left", "right")).alias("node"), min_endpoint.alias("first")
    )
    leaders = candidates.groupBy("node").agg(F.min("first")["node"].alias("leader"))
    return _replace_with_leaders(leaders, "leader", leaders)


def _replace_with_leaders(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in `column` with its leader, leaving nodes without one unchanged."""
    mapping = leaders.select(col("node").alias(column), col("leader").alias("_next"))
    joined = lookup_join(df, mapping, [column], "left")
    return joined.withColumn(column, coalesce("_next", column)).drop("_next")
