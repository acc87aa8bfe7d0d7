"""Tests comparing the skew-resistant operators with brute-force reference implementations."""

from __future__ import annotations

import operator
import random
import statistics
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations, groupby

import pytest

from lakewarden.operators import components, keysets
from lakewarden.operators.components import connected_components
from lakewarden.operators.cooccurrence import find_frequent_pairs
from lakewarden.operators.joins import as_of_join, split_into_chunks, repeat
from lakewarden.operators.medians import exact_median
from lakewarden.operators.sessions import with_session_start
from lakewarden.operators.streaks import longest_streak
from tests.compare import assert_rows_equal, collect_rows
from tests.helpers import get_executed_plan, make_df, settings

KEYS = ["hot"] * 6 + ["", None, *"abcdefg"]
START = datetime(1969, 12, 31, 22)
NO_COALESCE_CONFIG = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def _group_by_key(rows):
    groups = defaultdict(list)
    for key, *rest in rows:
        groups[key].append(rest)
    return groups


def test_exact_median(spark):
    rng = random.Random(1)
    samplers = [
        lambda: rng.gauss(0, 1000),
        lambda: float(rng.randint(-2, 2)),
        lambda: 1e9 + rng.random(),
        lambda: rng.choice([-0.0, 0.0, None, 1e300, -1e-300]),
    ]
    rows = [
        (f"g{n}", samplers[n % 4]())
        for n in range(120)
        for _ in range(rng.randint(1, 12))
    ]
    rows += [(None, rng.expovariate(1)) for _ in range(5000)] + [("no values", None)]
    rows += [("one narrow bin", 3 + rng.random() / 1e5) for _ in range(4000)]
    rows += [("one fine bin", 3 + rng.random() / 1e12) for _ in range(101)]
    values_by_key = _group_by_key(row for row in rows if row[1] is not None)
    medians = exact_median(
        make_df(spark, "key string, v double", rows), ["key"], "v", "median"
    )
    assert dict(collect_rows(medians)) == {
        key: statistics.median(value for value, in group)
        for key, group in values_by_key.items()
    }


@pytest.mark.parametrize("share_flagged", [0.0, 0.5, 0.995, 1.0])
def test_longest_streak_across_partitions(spark, share_flagged):
    rng = random.Random(2)
    rows = [(rng.choice(KEYS), i, rng.random() < share_flagged) for i in range(3000)]
    expected = {
        key: max(
            (len(list(run)) for flag, run in groupby(f for _, f in group) if flag),
            default=0,
        )
        for key, group in _group_by_key(rows).items()
    }
    rng.shuffle(rows)
    flags = make_df(spark, "key string, at int, flag boolean", rows)
    with settings(spark, {**NO_COALESCE_CONFIG, "spark.sql.shuffle.partitions": "40"}):
        assert (
            dict(
                collect_rows(longest_streak(flags, ["key"], ["at"], "flag", "longest"))
            )
            == expected
        )


def _random_timestamp(rng, span_minutes):
    return START + timedelta(
        minutes=rng.randrange(span_minutes), microseconds=rng.choice([0, 0, 1, -1])
    )


def test_session_starts(spark):
    rng, gap = random.Random(3), timedelta(minutes=10)
    rows = [(rng.choice(KEYS), _random_timestamp(rng, 2000)) for _ in range(900)]
    expected = []
    for key, group in _group_by_key(rows).items():
        previous = start = None
        for (time,) in sorted(group):
            start = time if previous is None or time - previous > gap else start
            expected.append((key, time, start))
            previous = time
    events = make_df(spark, "key string, time timestamp", rows)
    assert_rows_equal(
        with_session_start(events, ["key"], "time", gap, "start"), expected
    )


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join(spark, forward):
    rng = random.Random(4)
    left_rows = [
        (rng.choice([*KEYS, "unknown"]), _random_timestamp(rng, 240))
        for _ in range(800)
    ]
    versions = [
        (rng.choice(KEYS), _random_timestamp(rng, 240), n, rng.choice([n, None]))
        for n in range(400)
    ]
    history = _group_by_key(versions)
    pick_nearest, is_candidate = (min, operator.ge) if forward else (max, operator.le)
    expected = [
        (
            key,
            time,
            pick_nearest(
                (v for v in history[key] if is_candidate(v[0], time)), default=[None]
            )[-1],
        )
        for key, time in left_rows
    ]
    joined = as_of_join(
        make_df(spark, "key string, time timestamp", left_rows),
        make_df(spark, "key string, since timestamp, number int, value int", versions),
        ["key"],
        "time",
        ["since", "number"],
        ["value"],
        forward=forward,
    )
    assert_rows_equal(joined, expected)


def test_repeat(spark):
    copies = {"one": 1, "full chunk": 1024, "just over": 1025, "many": 50_000}
    df = make_df(spark, "name string, copies bigint", list(copies.items()))
    repeated = repeat(split_into_chunks(df, "copies"), "copies")
    assert dict(collect_rows(repeated.groupBy("name").count())) == copies


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(5)
    edges = [(f"chain{n:04}", f"chain{n + 1:04}") for n in range(2000)]
    edges += [("hub", f"spoke{n}") for n in range(1000)]
    edges += [
        (f"n{rng.randrange(1500)}", f"n{rng.randrange(1500)}") for _ in range(700)
    ]
    edges += [("loop", "loop"), *edges[:50]]
    expected = {}
    for left, right in edges:
        if left != right:
            merged = expected.get(left, {left}) | expected.get(right, {right})
            expected.update(dict.fromkeys(merged, merged))
    result = connected_components(make_df(spark, "left string, right string", edges))
    members = _group_by_key(
        (component, node) for node, component in collect_rows(result)
    )
    assert sum(map(len, members.values())) == len(expected)
    for component, nodes in members.items():
        assert {node for node, in nodes} == expected[component]


@pytest.mark.parametrize("steps", [1, 6])
def test_finds_reachable_nodes_regardless_of_path_length(spark, monkeypatch, steps):
    chain = [(i, i + 1) for i in range(5)]
    cycle = [(10, 11), (12, 11), (10, 12), (10, 10)]
    star = [(20, i) for i in range(21, 200)]
    unreachable = [(300, 301), (301, 302), (302, 303), (5, None), (None, 300)]
    edges = make_df(
        spark, "left int, right int", chain * 2 + cycle + star + unreachable
    )
    if steps > len(chain):
        monkeypatch.setattr(components, "connected_components", None)
    start_nodes = make_df(
        spark, "node int", [(0,), (0,), (11,), (199,), (999,), (None,)]
    )
    expected = [*range(6), 10, 11, 12, *range(20, 200), 999]
    assert_rows_equal(
        components.find_reachable_nodes(edges, start_nodes, steps),
        [(node,) for node in expected],
    )
    assert components.find_reachable_nodes(edges, start_nodes.limit(0), steps).isEmpty()


@pytest.mark.parametrize(
    ("min_shared", "large_group"), [(1, 3), (2, 1), (3, 5), (3, 64), (5, 2)]
)
def test_frequent_pairs(spark, min_shared, large_group):
    rng = random.Random(6)
    sizes = [rng.choice([1, 2, 3, 4, 6, 12]) for _ in range(150)] + [40, 40, 55]
    baskets = [sorted(rng.sample(range(60), size)) for size in sizes]
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    rows = [
        (group, member) for group, basket in enumerate(baskets) for member in basket
    ]
    pairs = find_frequent_pairs(
        make_df(spark, "group int, member int", rows), min_shared, large_group
    )
    assert_rows_equal(
        pairs,
        [(*pair, count) for pair, count in pair_counts.items() if count >= min_shared],
    )


def test_multi_block_groups_produce_no_duplicate_pairs(spark):
    members = spark.range(1200).selectExpr(
        "explode(array(1, 2, 3)) AS group", "id AS member"
    )
    counts = find_frequent_pairs(members, min_shared=3).groupBy("shared").count()
    assert_rows_equal(counts, [(3, 1200 * 1199 // 2)])


def test_large_groups_do_not_cause_pair_explosion(spark):
    # Enumerating all pairs in either of the two large groups would produce 20 billion rows.
    members = spark.range(200_000).withColumnRenamed("id", "member")
    group_expr = "explode(array(-1, -2, member DIV 2)) AS group"
    pairs = find_frequent_pairs(members.selectExpr(group_expr, "member"), min_shared=3)
    grouped = pairs.selectExpr("shared", "second - first AS distance").groupBy(
        "shared", "distance"
    )
    assert_rows_equal(grouped.count(), [(3, 1, 100_000)])


@pytest.mark.parametrize("limit", [keysets.BROADCAST_BYTES, 10])
def test_key_set_is_broadcast_only_below_size_threshold(spark, monkeypatch, limit):
    monkeypatch.setattr(keysets, "BROADCAST_BYTES", limit)
    df = make_df(spark, "key string", [("a",), ("b",), (None,), ("",)])
    changed_df = make_df(spark, "key string", [("a",), ("a",), (None,)])
    no_auto_broadcast_config = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with settings(spark, no_auto_broadcast_config), keysets.key_set(
        changed_df, ["key"]
    ) as changed_keys:
        assert_rows_equal(changed_keys.within(df), [("a",), (None,)])
        assert_rows_equal(changed_keys.outside(df), [("b",), ("",)])
        assert ("Broadcast" in get_executed_plan(changed_keys.within(df))) == (
            limit > 10
        )
