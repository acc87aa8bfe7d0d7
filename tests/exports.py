"""Generators for small test exports. All values are synthetic; many are deliberately malformed."""

from __future__ import annotations

import json
import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from lakewarden.commerce import CURATED_DATASETS, ENTITIES
from lakewarden.model import Entity
from lakewarden.sources.events import EVENT_COLUMNS
from lakewarden.sources.export import GRANT_COLUMNS, OBJECT_COLUMNS, REQUEST_COLUMNS
from lakewarden.sources.uploads import UPLOAD_COLUMNS

SCHEMAS = {
    **{f"raw_{entity.name}": entity.raw.columns for entity in ENTITIES},
    "upload_files": UPLOAD_COLUMNS,
    "lake_objects": OBJECT_COLUMNS,
    "bus_events": EVENT_COLUMNS,
    "access_grants": GRANT_COLUMNS,
    "erasure_requests": REQUEST_COLUMNS,
}

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", tz="UTC"),
    "array<string>": pa.list_(pa.string()),
}

LOAD_DATES = [
    date(2025, 11, 3),
    date(2025, 12, 31),
    date(2026, 1, 1),
    date(2026, 2, 28),
    date(2026, 3, 1),
    date(2026, 3, 4),
    date(2026, 3, 5),
    date(2026, 3, 11),
    date(2026, 4, 2),
    date(2026, 4, 9),
]

SINGLE_LINE_STRINGS = [
    *(
        None,
        "",
        " ",
        "\t",
        "a",
        "A",
        "a ",
        " a",
        "b,c",
        'say "hi"',
        '"',
        '""',
        "back\\slash",
    ),
    *("end\\", "#note", "é", "e\u0301", "\uffee", "\ufeffmark", "😀😀😀", "１２３４５"),
    *(
        "02041",
        "7",
        "REDACTED",
        "null",
        "delivered",
        "x" * 3000,
        "a\rb",
        "\x00",
        "a/b=c",
        "%41",
    ),
]
TEXT_STRINGS = [
    *SINGLE_LINE_STRINGS,
    "two\nlines",
    "cr\rlf\r\nmix",
    "\n",
    "\r",
    'q",\n"q',
]
INT_STRINGS = [
    *("1", "01", "+1", " 2 ", "\t3", "-1", "0", "-0", "2147483647", "-2147483648"),
    *(
        None,
        "",
        " ",
        "1.5",
        "1.0",
        "1e1",
        "n/a",
        "１",
        "2147483648",
        "1_0",
        "+",
        "0x1",
        "\x011",
    ),
]
AMOUNT_STRINGS = [
    *(
        "0",
        "-0",
        "-0.0",
        "-1",
        "-1e-3",
        "1250e-2",
        " 7.5 ",
        "+.5",
        "5.",
        "1E2",
        "0.00001",
    ),
    *(
        None,
        "",
        " ",
        "12,50",
        "NaN",
        "Infinity",
        "-inf",
        "1e999",
        "1d",
        "1f",
        "$5",
        ".",
        "e1",
    ),
    *(
        "1e",
        "0x10",
        "1_000",
        "1e-320",
        "1e+0000000000000000000002",
        "\x0b1\x0c",
        "\u0663",
    ),
    *(" 3,5\t", "1,250", "-1,50", "7,", "0,0"),
]
TIMESTAMP_STRINGS = [
    *("2025-12-31T23:30:00-03:00", "2026-02-01T00:30:00+09:00", "2026-03-01T00:00:00Z"),
    *("2025-11-01", " 2026-01-31 23:59:59.9999999 ", "2024-02-29 12:00:00.5"),
    *("2026-03-08 02:30:00", "2025-11-02 01:30:00", "2025-10-05 02:15:00"),
    *(
        None,
        "",
        " ",
        "unknown",
        "now",
        "2026",
        "2026-01",
        "2026-1-5",
        "10:30:00",
        "2026-02-30",
    ),
    *("0000-01-01", "2026-01-05 24:00:00", "2026-01-05 10:00:60", "2026-01-05 10:00"),
    *("2026-01-05Z", "2026-01-05 10:00:00 UTC", "2026-01-05 10:00:00+0100"),
    *("2026-01-05 10:00:00.", "2026-01-05t10:00:00", "2026-01-05 10:00:00+05:99"),
    *(
        "0001-01-01 12:00:00",
        "1582-10-10",
        "1969-12-31 23:59:59.5",
        "9999-12-30 23:59:59",
    ),
    *("2026-01-05 10:00:00+18:00", "2026-01-05 10:00:00-00:00", "\x0c2026-01-05\x0b"),
]
RUN_TIMES = [1, 2, 2.5, -3, 1e3, 0, "12", "NaN", None, [1], {"s": 1}, True]
JOB_NAMES = ["orders-etl", "orders-etl", "sales_metrics", "Sales_metrics", "", None]
OBJECT_KEYS = [
    "orders/a",
    "orders/é b",
    "payments/c",
    "payments/d",
    "orders",
    "/x",
    "Orders/a",
]
EDGE_CASE_PAYLOADS = [
    *(
        "",
        "null",
        "7",
        '"text"',
        "[]",
        "{",
        "{}",
        " {} ",
        "{} x",
        "{},{}",
        "{}}",
        "{}]",
    ),
    *(
        "{'source':'s'}",
        '[{"source":"s"}]',
        '{"source":"s","detail":"text"}',
        '{"source":tru}',
    ),
    *('{}],"x":[', '{}],"closed":true}', '{}],"objects":[{},{}', '{"seal":7}'),
    *(
        '{"source":["s"],"detail":7}',
        '{"source":"s" "detail":{}}',
        '{"a":1,"a":2}',
        '{"a":"\\q"}',
    ),
]


def write(output_dir: Path, tables: Mapping[str, Sequence[Sequence]]) -> str:
    """Write all export tables and return the directory. Tables missing from `tables` are empty."""
    for name in SCHEMAS:
        write_table(output_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(output_dir)


def write_table(path: Path, name: str, rows: Sequence[Sequence]) -> None:
    """Write rows to a Parquet file using the named export table's schema."""
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in SCHEMAS[name].items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def generate_adversarial_tables(seed: int) -> dict[str, list[Sequence]]:
    """Generate random rows with low-cardinality IDs so that keys repeat within and across loads."""
    rng = random.Random(seed)
    tables = {}
    for entity in ENTITIES:
        rows = [
            (*_random_file_row(rng, entity, TEXT_STRINGS), rng.choice(LOAD_DATES))
            for _ in range(260)
        ]
        redelivered_rows = [
            (*row[:-1], rng.choice(LOAD_DATES)) for row in rng.sample(rows, 30)
        ]
        tables[f"raw_{entity.name}"] = rows + redelivered_rows + rng.sample(rows, 20)
    events = [_random_event(rng, index) for index in range(500)]
    events += rng.choices(events, k=100)
    rng.shuffle(events)
    return {
        **tables,
        "upload_files": [_random_upload(rng, index) for index in range(120)],
        "lake_objects": [_random_object_version(rng, index) for index in range(150)],
        "bus_events": events,
        "access_grants": [_random_grant(rng) for _ in range(25)],
        "erasure_requests": [
            (index, rng.choice([row[1], row[1], row[0]]), rng.choice(LOAD_DATES))
            for index, row in enumerate(rng.sample(tables["raw_customers"], 12))
        ],
    }


def _random_file_row(
    rng: random.Random, entity: Entity, strings: Sequence[str | None]
) -> list[str | None]:
    return [
        _random_value(rng, column, dtype, strings)
        for column, dtype in entity.columns.items()
    ]


def _random_value(
    rng: random.Random, column: str, dtype: str, strings: Sequence[str | None]
) -> str | None:
    if rng.random() < (0.12 if column.endswith("_id") and dtype == "string" else 0.3):
        edge_cases = {
            "string": strings,
            "int": INT_STRINGS,
            "double": AMOUNT_STRINGS,
            "timestamp": TIMESTAMP_STRINGS,
        }
        return rng.choice(edge_cases[dtype])
    if dtype == "timestamp":
        return str(datetime(2025, 10, 20) + timedelta(hours=rng.randrange(0, 3700, 7)))
    if dtype == "double":
        return f"{rng.randrange(4000) / 4:.2f}"
    if dtype == "int":
        return str(rng.randint(1, 8))
    cardinalities = {
        "order_id": 50,
        "customer_id": 90,
        "customer_unique_id": 400,
        "product_id": 12,
    }
    return f"{column[0]}{rng.randrange(cardinalities.get(column, 3))}"


def _random_upload(rng: random.Random, index: int) -> tuple[str, str]:
    entity = rng.choice(ENTITIES)
    prefix = f"{entity.name}/ingestion_date={rng.choice(LOAD_DATES)}"
    invalid_prefixes = [
        "notes",
        entity.name,
        f"x/{prefix}",
        f"{prefix}/sub",
        prefix.upper(),
    ]
    invalid_prefixes.append(f"{entity.name}/ingestion_date=2026-02-30")
    key = f"{prefix if rng.random() < 0.85 else rng.choice(invalid_prefixes)}/file {index}é.csv"
    header = list(entity.columns)
    if rng.random() < 0.3:
        drifted_headers = [header[::-1], header[:-1], ["", *header]]
        drifted_headers += [
            [*header, "channel"],
            [*header, "channel"],
            [*header, header[0]],
        ]
        misformatted_headers = [
            [*map(str.upper, header)],
            [";".join(header)],
            [f"{header[0]} ", *header[1:]],
        ]
        header = rng.choice(drifted_headers + misformatted_headers)
    records = [header]
    for _ in range(rng.choice([0, 1, 3, 6])):
        fields = _random_file_row(rng, entity, SINGLE_LINE_STRINGS)
        records.append(
            rng.choice([fields, fields, fields, fields[:2], [*fields, "more"], [None]])
        )
    lines = [
        ",".join(_format_csv_field(rng, field) for field in record)
        for record in records
    ]
    lines.insert(rng.randrange(len(lines) + 1), rng.choice(["", "   "]))
    line_ending = rng.choice(["\n", "\r\n"])
    content = (
        rng.choice(["", "", "\ufeff"])
        + line_ending.join(lines)
        + rng.choice(["", line_ending])
    )
    return key, (
        content if rng.random() < 0.9 else rng.choice(["", "\ufeff", " \n\r\n", "  "])
    )


def _format_csv_field(rng: random.Random, value: str | None) -> str:
    text = value or ""
    if '"' in text or "," in text or rng.random() < 0.2:
        return '"' + text.replace('"', '""') + '"'
    return text


def _random_timestamp(rng: random.Random) -> datetime:
    """Return a timestamp near midnight UTC on one of two dates, often on a five-minute boundary."""
    midnight = datetime(2026, 3, rng.choice([21, 22]), tzinfo=timezone.utc)
    offset = timedelta(
        minutes=5 * rng.randint(-70, 70), microseconds=rng.choice([0, 0, 0, 1, -1])
    )
    return midnight + offset


def _random_event(rng: random.Random, index: int) -> tuple[str, datetime, str]:
    if rng.random() < 0.4:
        envelope = {"source": "aws.s3", "detail-type": "Object Created"}
        detail = {
            "bucket": rng.choice(
                [{"name": "lake-raw"}] * 6 + [{"name": "other"}, "lake-raw"]
            ),
            "object": rng.choice(
                [{"key": rng.choice(OBJECT_KEYS)}] * 8 + [{}, {"key": None}, []]
            ),
        }
    else:
        envelope = {"source": "aws.glue", "detail-type": "Glue Job State Change"}
        detail = {
            "executionTime": rng.choice(RUN_TIMES),
            "jobName": rng.choice(JOB_NAMES),
            "jobRunId": rng.choice([f"run{rng.randrange(80)}"] * 9 + ["", None]),
            "state": rng.choice(
                ["RUNNING", "SUCCEEDED", "FAILED", "TIMEOUT", "STOPPED", "failed"]
            ),
            "message": rng.choice(TEXT_STRINGS),
        }
        detail = {name: value for name, value in detail.items() if rng.random() < 0.95}
    payload = json.dumps(
        {"detail": detail, **envelope},
        ensure_ascii=rng.random() < 0.5,
        indent=rng.choice([None, 1]),
    )
    variants = [
        payload[: rng.randrange(len(payload))],
        payload + " trailing",
        payload.replace("aws.", "aws\\u002e"),
        payload.replace("source", "Source"),
        rng.choice(EDGE_CASE_PAYLOADS),
        rng.choice(EDGE_CASE_PAYLOADS),
    ]
    return (
        f"e{index}",
        _random_timestamp(rng),
        payload if rng.random() < 0.8 else rng.choice(variants),
    )


def _random_object_version(rng: random.Random, index: int) -> tuple:
    bucket = rng.choice(
        ["lake-raw", "lake-raw", "lake-processed", "lake-curated", "lake-results"]
    )
    age = timedelta(days=rng.choice([0, 0, 0, -20, 17, 18, 77, 78, 352, 353]))
    key = rng.choice(OBJECT_KEYS) if rng.random() < 0.7 else f"old/{index}"
    return (
        f"v{index}",
        bucket,
        key,
        rng.choice([0, 10, 2**40]),
        _random_timestamp(rng) - age,
    )


def _random_grant(rng: random.Random) -> tuple:
    return (
        rng.choice(["analyst", "Analyst", "a b", "a_b", "rôle`'\\", ""]),
        rng.choice(
            [
                "curated",
                "curated",
                "curated",
                "Curated",
                "raw",
                "processed",
                "reporting",
            ]
        ),
        rng.choice([None, "unknown", *(dataset.name for dataset in CURATED_DATASETS)]),
        rng.choice(
            [None, [], [None], ["customer_city"], ["total_orders", None, "price"]]
        ),
        rng.choice(
            [["SELECT"], ["SELECT"], ["ALL", None], ["select"], ["DESCRIBE"], []]
        ),
    )
