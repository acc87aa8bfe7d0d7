"""URL filtering matches a point-in-time replay of the blocklist as of each fetch date."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

from lakewarden.llm.url_filter import ACTIONS, filter_captures, build_validity_intervals
from tests.compare import assert_rows_equal
from tests.helpers import get_executed_plan, make_df
from tests.llm.texts import measure_shuffle_bytes

ENTRIES_SCHEMA = "pattern string, action string, listed_on date"
CAPTURES_SCHEMA = "id long, url string, fetched_at timestamp"
DATES = [date(2025, 1, 1) + timedelta(days) for days in range(30)]


def at(day, hour=12):
    return datetime(day.year, day.month, day.day, hour)


def reference_block_decision(entries, host, path, fetch_date):
    """Return whether the URL is blocked as of the fetch date, and the deciding pattern."""
    latest_actions = {}
    for pattern, action, listed_on in sorted(
        entries, key=lambda e: (e[2], ACTIONS.index(e[1]))
    ):
        if listed_on <= fetch_date:
            latest_actions[pattern] = action
    matches = []
    for pattern, action in latest_actions.items():
        domain, _, path_prefix = pattern.partition("/")
        path_matches = not path_prefix or f"{path}/".startswith(f"/{path_prefix}/")
        if action != "remove" and f".{host}".endswith(f".{domain}") and path_matches:
            matches.append((len(domain), len(path_prefix), action == "block", pattern))
    return max(matches)[2:] if matches else (False, None)


def test_random_blocklist_matches_point_in_time_replay(spark):
    rng = random.Random(1)
    hosts = ["a.example", "b.a.example", "c.b.a.example", "ba.example", "example"]
    paths = ["", "/x", "/x/y", "/xy", "/x/y/z"]
    entries = [
        (
            rng.choice(hosts[:4]) + rng.choice(paths[:4]),
            rng.choice(ACTIONS),
            rng.choice(DATES),
        )
        for _ in range(80)
    ]
    fetches = [
        (rng.choice(hosts), rng.choice(paths), rng.choice(DATES)) for _ in range(600)
    ]
    rows = [
        (row_id, f"https://{host}{path}", at(fetch_date, rng.choice([0, 23])))
        for row_id, (host, path, fetch_date) in enumerate(fetches)
    ]
    result_df = filter_captures(
        make_df(spark, CAPTURES_SCHEMA, rows),
        make_df(spark, ENTRIES_SCHEMA, entries * 2),
    )
    expected = [
        (row_id, *reference_block_decision(entries, *fetch))
        for row_id, fetch in enumerate(fetches)
    ]
    assert_rows_equal(result_df.select("id", "blocked", "pattern"), expected)
    assert "Python" not in get_executed_plan(
        result_df
    ) and "NestedLoop" not in get_executed_plan(result_df)


def test_builds_validity_intervals_from_entries(spark):
    entries = [
        ("Ads.Example", "block", DATES[0]),
        ("https://ads.example/", "BLOCK", DATES[2]),
        ("ads.example", "remove", DATES[4]),
        ("ads.example", "remove", DATES[6]),
        ("ads.example", "block", DATES[6]),
        ("ads.example", "ponder", DATES[8]),
        ("ads.example", None, DATES[8]),
        ("ads.example", "allow", None),
        (None, "block", DATES[0]),
    ]
    intervals_df = build_validity_intervals(make_df(spark, ENTRIES_SCHEMA, entries))
    assert_rows_equal(
        intervals_df.select("host", "path", "action", "valid_from", "valid_to"),
        [
            ("ads.example", "", "block", DATES[0], DATES[4]),
            ("ads.example", "", "block", DATES[6], None),
        ],
    )


def test_handles_edge_case_urls_duplicates_and_column_name_collisions(spark):
    blocked_urls = [
        "HTTP://user:made-up@WWW.Ads.Example.:8080/a?b#c",
        " ads.example",
        "//ads.example?x=/y",
        "https://" + "deep." * 20_000 + "ads.example" + "/long" * 20_000,
    ]
    allowed_urls = [
        None,
        "",
        "://",
        "//ads.example@safe.example/",
        "//safe.example/ads.example",
    ]
    rows = [
        (row_id, url, at(DATES[1]))
        for row_id, url in enumerate(blocked_urls + allowed_urls)
    ]
    rows += [rows[0], (None, "ads.example", None)]
    captures_df = make_df(spark, CAPTURES_SCHEMA, rows).selectExpr(
        "*", "'own' AS address", "'own' AS blocked"
    )
    result_df = filter_captures(
        captures_df,
        make_df(spark, ENTRIES_SCHEMA, [("ads.example", "block", DATES[0])]),
    )
    expected = [
        (row_id, "own", row_id is not None and row_id < len(blocked_urls))
        for row_id, _, _ in rows
    ]
    assert_rows_equal(result_df.select("id", "address", "blocked"), expected)

    empty_entries_df = make_df(spark, ENTRIES_SCHEMA, [])
    assert filter_captures(captures_df, empty_entries_df).filter(
        "NOT blocked"
    ).count() == len(rows)
    assert filter_captures(captures_df.limit(0), empty_entries_df).isEmpty()


def test_shuffle_size_is_bounded_for_deeply_nested_url_and_pattern(spark):
    segments = [str(number) for number in range(20_000)]
    deep_url = f"{'.'.join(segments)}.example/{'/'.join(segments)}"
    captures_df = make_df(
        spark,
        CAPTURES_SCHEMA,
        [(1, f"{deep_url}/x", at(DATES[1])), (2, deep_url[:-6], at(DATES[1]))],
    )
    entries_df = make_df(
        spark,
        ENTRIES_SCHEMA,
        [(deep_url, "block", DATES[0]), ("example", "allow", DATES[0])],
    )

    def run_filter():
        result_df = filter_captures(captures_df, entries_df).select(
            "id", "blocked", "pattern"
        )
        assert_rows_equal(result_df, [(1, True, deep_url), (2, False, "example")])

    assert measure_shuffle_bytes(spark, run_filter) < 30 * len(deep_url)
