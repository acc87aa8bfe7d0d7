"""Helpers for comparing Spark results with DuckDB results or literal expected rows."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from datetime import datetime, timezone
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from lakewarden.queries import expected

Rows = DataFrame | Iterable[Sequence]

_DUCKDB_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp": "TIMESTAMP",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each exported table."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        source = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{source}')")
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as tuples, converting timestamps to naive UTC."""
    return list(
        zip(
            *(
                map(_normalize_value, column.to_pylist())
                for column in df.toArrow().columns
            )
        )
    )


def assert_rows_equal(actual_rows: Rows, expected_rows: Rows) -> None:
    """Assert that rows match in any order. Doubles use a tolerance to allow for summation order."""
    left, right = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else map(tuple, rows),
            key=_sort_key,
        )
        for rows in (actual_rows, expected_rows)
    )
    for got, want in zip(left, right):
        assert len(got) == len(want) and all(
            map(_values_match, got, want)
        ), f"{got} != {want}"
    assert len(left) == len(right), f"{len(left)} rows instead of {len(right)}"


def assert_matches_sql(actual_df: DataFrame, query_name: str, data_dir: str) -> None:
    """Assert that a DataFrame's schema and rows match the named reference query run in DuckDB."""
    with connect_duckdb(data_dir) as connection:
        result = connection.sql(expected.sql(query_name))
        schema = [(column, _DUCKDB_TYPES[dtype]) for column, dtype in actual_df.dtypes]
        assert schema == list(zip(result.columns, map(str, result.types)))
        assert_rows_equal(actual_df, result.fetchall())


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _sort_key(row: tuple) -> tuple:
    exact_values = [(value is None, value) for value in row if not _is_double(value)]
    return repr(exact_values), [
        float(f"{value:.9g}") for value in row if _is_double(value)
    ]


def _is_double(value: object) -> bool:
    return isinstance(value, float)


def _values_match(got: object, want: object) -> bool:
    if _is_double(got) and _is_double(want):
        return math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-9)
    return got == want
