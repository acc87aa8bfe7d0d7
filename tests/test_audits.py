"""Tests for audit queries, using small synthetic inputs and hand-computed results."""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta

import pytest

from lakewarden.commerce import ENTITIES
from lakewarden.queries.registry import all_queries
from tests import exports
from tests.compare import assert_rows_equal

NOON = datetime(2026, 3, 20, 12)
OLD = date(2025, 1, 1)
DAY_1 = date(2026, 3, 1)
DAY_2 = date(2026, 3, 4)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that writes the given tables to an export and runs a query on it.

    Each raw row lists its leading column values, then the load date. Other columns are null.
    """

    def run_query(name, **tables):
        for entity in ENTITIES:
            rows, num_columns = tables.pop(entity.name, []), len(entity.columns) + 1
            padded = [
                (*row[:-1], *[None] * (num_columns - len(row)), row[-1]) for row in rows
            ]
            tables[f"raw_{entity.name}"] = padded
        return all_queries()[name](spark, exports.write(tmp_path, tables))

    return run_query


def _minutes_after_noon(minutes):
    return NOON + timedelta(minutes=minutes)


def _make_upload_event(key, minutes):
    detail = {"bucket": {"name": "lake-raw"}, "object": {"key": key}}
    payload = {"source": "aws.s3", "detail-type": "Object Created", "detail": detail}
    return f"{key}-{minutes}", _minutes_after_noon(minutes), json.dumps(payload)


def _make_job_event(run_id, state, minutes):
    detail = {"jobName": "orders-etl", "jobRunId": run_id, "state": state}
    payload = {
        "source": "aws.glue",
        "detail-type": "Glue Job State Change",
        "detail": detail,
    }
    return f"{run_id}-{state}", _minutes_after_noon(minutes), json.dumps(payload)


def test_person_is_dormant_only_if_all_accounts_are_inactive(run):
    customers = [
        ("a", "idle", OLD),
        ("b", "idle", OLD),
        ("c", "buyer", OLD),
        ("d", "buyer", OLD),
    ]
    orders = [
        ("o1", "a", None, "2025-04-03", OLD),
        ("o2", "d", None, "2025-04-04", OLD),
    ]
    result = run(
        "dormant_persons", customers=[*customers, ("e", "new", DAY_1)], orders=orders
    )
    assert_rows_equal(result, [("idle", 2, date(2025, 4, 3), 365)])


def test_small_file_folders_use_latest_object_versions(run):
    sizes = {
        "small/a": 10,
        "small/b": 20,
        "large/a": 2**28,
        "large/b": 2**28,
        "single/a": 1,
    }
    objects = [(key, "lake-raw", key, size, NOON) for key, size in sizes.items()]
    objects.append(("older", "lake-raw", "single/a", 1, _minutes_after_noon(-1)))
    assert_rows_equal(
        run("small_file_folders", lake_objects=objects),
        [("lake-raw", "small", 2, 30, 1)],
    )


def test_detects_drift_in_load_with_decimal_commas(run):
    amounts = {
        OLD: ["10"] * 100,
        DAY_1: ["10"] * 100,
        DAY_2: ["10"] * 50 + ["10,5"] * 50,
    }
    payments = [
        ("o", "1", None, None, amount, day)
        for day in amounts
        for amount in amounts[day]
    ]
    result = run("load_amount_drift", payments=payments)
    assert_rows_equal(
        result.select("ingestion_date", "distance", "drifted"),
        [(OLD, None, None), (DAY_1, 0.0, False), (DAY_2, 0.5, True)],
    )


def test_detects_price_drift_in_two_loads_of_large_sample(spark, data_root):
    drifted_df = all_queries()["load_amount_drift"](
        spark, str(data_root / "sf0.1")
    ).filter("drifted")
    assert_rows_equal(drifted_df.select("column_name"), [("price",), ("price",)])


def test_only_closed_to_open_transition_is_flagged_as_reopened(run):
    transitions = [
        ("delivered", "shipped", True),
        ("delivered", "canceled", False),
        ("delivered", "DELIVERED", False),
        ("canceled", None, False),
        ("created", "shipped", False),
    ]
    orders = [
        (f"o{i}", "c", status, day)
        for i, transition in enumerate([*transitions, ("shipped", "shipped")])
        for status, day in zip(transition, (DAY_1, DAY_2))
    ]
    expected = [
        (before, after, 1, 3.0, reopened) for before, after, reopened in transitions
    ]
    assert_rows_equal(run("order_status_changes", orders=orders), expected)


def test_orphan_is_repairable_only_with_exactly_one_candidate_parent(run):
    customers = [(key, "u", DAY_1) for key in ("ab", "twin", "TWIN")]
    orders = [
        (f"o{i}", key, DAY_1)
        for i, key in enumerate([" AB", " AB", "Twin", "gone", "ab"])
    ]
    result = run("repairable_orphans", customers=customers, orders=orders)
    assert_rows_equal(result, [("orders", "customers", " AB", 2, "ab")])


def test_reports_objects_without_subsequent_upload_event(run):
    offsets = {"told": 5, "again": 20, "silent": 30, "before_the_events": -10}
    objects = [
        (key, "lake-raw", key, 1, _minutes_after_noon(minutes))
        for key, minutes in offsets.items()
    ]
    events = [
        _make_upload_event("first", 0),
        _make_upload_event("told", 6),
        _make_upload_event("again", 10),
        _make_upload_event("last", 60),
    ]
    result = run("unannounced_objects", lake_objects=objects, bus_events=events)
    assert_rows_equal(result.select("object_key"), [("again",), ("silent",)])


def test_refresh_delay_uses_successful_run_started_after_upload(run):
    runs = [
        ("early", -1, "SUCCEEDED", 4),
        ("bad", 5, "FAILED", 6),
        ("good", 10, "SUCCEEDED", 12),
    ]
    events = [
        _make_upload_event("orders/a", 0),
        _make_upload_event("orders/a", 0),
        _make_upload_event("orders/b", 8),
    ]
    events.append(_make_upload_event("orders/c", 11))
    for run_id, start, state, end in runs:
        events += [
            _make_job_event(run_id, "RUNNING", start),
            _make_job_event(run_id, state, end),
        ]
    result = run("upload_to_refresh_delay", bus_events=events)
    assert_rows_equal(result, [("orders", NOON.date(), 3, 1, 480.0, 720.0)])
