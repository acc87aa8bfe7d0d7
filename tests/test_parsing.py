"""Tests for parsing raw strings, CSV text columns and event payloads into typed values."""

from __future__ import annotations

import csv
import io
import random
from datetime import datetime

from pyspark.sql.functions import col

from lakewarden.functions.csv_text import (
    split_csv_fields,
    data_lines,
    extract_header_line,
)
from lakewarden.functions.parsing import to_amount, to_int, to_time
from lakewarden.sources.events import (
    JOB_FAILURE_PATTERN,
    extract_job_events,
    parse_events,
)
from tests.compare import assert_rows_equal, collect_rows
from tests.helpers import make_df


def _assert_parses(spark, parse_expr, cases):
    df = make_df(spark, "text string", [(text,) for text in cases])
    assert dict(collect_rows(df.select("text", parse_expr))) == cases


def test_parses_integers(spark):
    valid = {
        "7": 7,
        "007": 7,
        "+7": 7,
        "-7": -7,
        " \t7\r\n": 7,
        "-2147483648": -(2**31),
    }
    invalid = [
        "",
        " ",
        "1.0",
        "1e1",
        "2147483648",
        "７",
        "7 7",
        "+",
        "\x017",
        "\u00a07",
        None,
    ]
    _assert_parses(spark, to_int("text"), {**valid, **dict.fromkeys(invalid)})


def test_parses_amounts(spark):
    valid = {
        "12": 12.0,
        "1250e-2": 12.5,
        " .5 ": 0.5,
        "5.": 5.0,
        "-1": -1.0,
        "1e308": 1e308,
    }
    invalid = [
        "",
        "12,50",
        "NaN",
        "Infinity",
        "1e309",
        "1d",
        "0x10",
        "$1",
        ".",
        "1e",
        None,
    ]
    _assert_parses(spark, to_amount("text"), {**valid, **dict.fromkeys(invalid)})


def test_normalizes_negative_zero(spark):
    result = make_df(spark, "text string", [("-0.0",)]).select(
        to_amount("text").cast("string")
    )
    assert collect_rows(result) == [("0.0",)]


def test_parses_timestamps(spark):
    valid = {
        "2026-01-05": datetime(2026, 1, 5),
        " 2026-01-05T10:00:00 ": datetime(2026, 1, 5, 10),
        "2026-01-05 10:00:00.1234569": datetime(2026, 1, 5, 10, 0, 0, 123456),
        "2026-01-31T23:30:00-03:00": datetime(2026, 2, 1, 2, 30),
        "2026-01-05 10:00:00Z": datetime(2026, 1, 5, 10),
        "1969-12-31 23:59:59.5": datetime(1969, 12, 31, 23, 59, 59, 500000),
        "0001-01-01": datetime(1, 1, 1),
        "1582-10-10": datetime(1582, 10, 10),
        "9999-12-31 23:59:59.999999": datetime.max,
        "2025-10-05 02:15:00": datetime(2025, 10, 5, 2, 15),
    }
    invalid = [
        "2026",
        "2026-1-5",
        "2026-02-30",
        "2026-01-05 24:00:00",
        "10:00:00",
        "now",
        None,
    ]
    _assert_parses(spark, to_time("text"), {**valid, **dict.fromkeys(invalid)})


def test_parses_local_timestamps_across_dst_transitions(spark):
    cases = {
        "2026-01-05": datetime(2026, 1, 5, 5),
        "2025-07-01 12:00:00": datetime(2025, 7, 1, 16),
        "2025-11-02 01:30:00": datetime(2025, 11, 2, 5, 30),
        "2026-03-08 02:30:00": datetime(2026, 3, 8, 7, 30),
        "2026-03-08T02:30:00+01:00": datetime(2026, 3, 8, 1, 30),
    }
    _assert_parses(spark, to_time("text", "America/New_York"), cases)


def test_split_csv_fields_round_trips_csv_writer_output(spark):
    rng = random.Random(3)
    records = [
        [
            "".join(rng.choices('ab,"" é😀\\', k=rng.randrange(6)))
            for _ in range(rng.randint(2, 6))
        ]
        for _ in range(500)
    ]
    records.append(['"' * 50_000, "x" * 200_000, ","])
    lines = []
    for record in records:
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        ).writerow(record)
        lines.append((buffer.getvalue().removesuffix("\r\n"),))
    parsed = make_df(spark, "line string", lines).select(split_csv_fields(col("line")))
    assert_rows_equal(parsed, [(record,) for record in records])


def test_extracts_header_and_data_lines(spark):
    cases = [
        ("", None, []),
        ("\ufeff \r\n\n  ", None, []),
        ("h", "h", []),
        ("\ufeff\n  \r\nh \r\n\r\n a\n \nb", "h ", [" a", "b"]),
        ("h\n\t\n\ufeff\n", "h", ["\t", "\ufeff"]),
    ]
    files = make_df(spark, "content string", [case[:1] for case in cases])
    assert_rows_equal(
        files.select("content", extract_header_line("content"), data_lines("content")),
        cases,
    )


def _make_events_df(spark, payloads):
    rows = [(payload, datetime(2026, 3, 20), payload) for payload in payloads]
    return make_df(spark, "event_id string, event_time timestamp, payload string", rows)


def test_well_formed_payload_requires_single_complete_json_object(spark):
    valid = [
        "{}",
        ' {"a": [1, {"b": null}]}\n',
        '{"detail": 5}',
        '{"source": "a", "source": "b"}',
    ]
    invalid = [
        "",
        "null",
        "[{}]",
        "{",
        '{"a": 1',
        "{} {}",
        "{},{}",
        "{}]",
        "{'a': 1}",
        '{"a": NaN}',
    ]
    invalid += [
        '{}],"x":[',
        '{}],"closed":true}',
        '{}],"objects":[{},{}',
        '{},{"seal":"x"}]}',
    ]
    flags = parse_events(_make_events_df(spark, valid + invalid)).select(
        "event_id", "well_formed"
    )
    assert dict(collect_rows(flags)) == {
        **dict.fromkeys(valid, True),
        **dict.fromkeys(invalid, False),
    }


def test_job_events_decode_escapes_and_null_only_mistyped_fields(spark):
    # Synthetic event with a Unicode escape in its state and a string instead of a numeric run time.
    payload = (
        '{"detail": {"executionTime": "9", "state": "F\\u0041ILED", "message": "a\\nb"},'
        ' "source": "aws.glue", "detail-type": "Glue Job State Change"}'
    )
    failures = extract_job_events(
        _make_events_df(spark, [payload, payload[:-1]]), JOB_FAILURE_PATTERN
    )
    assert_rows_equal(
        failures.select("state", "message", "run_seconds"), [("FAILED", "a\nb", None)]
    )
