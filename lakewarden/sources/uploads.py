"""Parse newly uploaded files, given as rows of `object_key` and full file `content`.

A table file has the key `TABLE/ingestion_date=YYYY-MM-DD/NAME`. It conforms if its header matches
the table's columns exactly and in order. The first non-blank line is the header, and the
remaining lines are data lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, regexp_extract, when

from lakewarden.functions.csv_text import (
    split_csv_fields,
    data_lines,
    extract_header_line,
)
from lakewarden.functions.parsing import DATE_PATTERN
from lakewarden.functions.rows import evaluate_once
from lakewarden.model import LOAD_DATE, Entity

UPLOAD_COLUMNS = {"object_key": "string", "content": "string"}

_TABLE_FILE_KEY_REGEX = rf"^([^/]+)/{LOAD_DATE}=({DATE_PATTERN})/[^/]+\z"


def get_expected_header(entities: Sequence[Entity]) -> Column:
    """Return the array of expected column names for the row's `table_name`."""
    when_clauses = (
        f"WHEN '{entity.name}' THEN {_names(entity)}" for entity in entities
    )
    return expr(f"CASE table_name {' '.join(when_clauses)} END")


def has_expected_header(entities: Sequence[Entity]) -> Column:
    """Return whether `header` matches any given schema version of the row's table; never null."""
    conditions = (
        f"(table_name <=> '{entity.name}' AND header <=> {_names(entity)})"
        for entity in entities
    )
    return expr(" OR ".join(conditions))


def parse_object_key(uploads_df: DataFrame, entities: Sequence[Entity]) -> DataFrame:
    """Add `table_name` and the load date from the key. The name is null for non-table files."""
    table_name = regexp_extract("object_key", _TABLE_FILE_KEY_REGEX, 1)
    load_date = regexp_extract("object_key", _TABLE_FILE_KEY_REGEX, 2).try_cast("date")
    is_table_file = (
        table_name.isin([entity.name for entity in entities]) & load_date.isNotNull()
    )
    return uploads_df.withColumns(
        {"table_name": when(is_table_file, table_name), LOAD_DATE: load_date}
    )


def with_header(uploads_df: DataFrame) -> DataFrame:
    """Add a `header` column with each file's header fields, or null if it has no header."""
    header_line_df = uploads_df.withColumn(
        "header", evaluate_once(extract_header_line("content"))
    )
    return header_line_df.withColumn(
        "header", evaluate_once(split_csv_fields(col("header")))
    )


def filter_table_files(uploads_df: DataFrame, entities: Sequence[Entity]) -> DataFrame:
    """Return the given entities' files that have a header, with the parsed `header` column."""
    files_df = parse_object_key(uploads_df, entities).filter(
        col("table_name").isNotNull()
    )
    return with_header(files_df).filter(col("header").isNotNull())


def read_by_header(uploads_df: DataFrame, entity: Entity) -> DataFrame:
    """Parse each data line of the entity's files into a row of strings, matching columns by name.

    Column positions come from each file's header. Unknown columns are ignored, missing columns
    are null, and duplicate names resolve to their first occurrence.
    """
    position_exprs = (f"array_position(header, '{name}')" for name in entity.columns)
    files_df = filter_table_files(uploads_df, [entity]).withColumn(
        "_positions", expr(f"CAST(array({', '.join(position_exprs)}) AS array<int>)")
    )
    index_exprs = [f"_positions[{i}] - 1" for i in range(len(entity.columns))]
    return _rows(files_df, entity, index_exprs)


def read_conforming(uploads_df: DataFrame, entity: Entity) -> DataFrame:
    """Parse each data line of the entity's files into strings, skipping non-conforming files."""
    files_df = filter_table_files(uploads_df, [entity]).filter(
        has_expected_header([entity])
    )
    return _rows(files_df, entity, [str(i) for i in range(len(entity.columns))])


def _names(entity: Entity) -> str:
    return f"array({', '.join(map(repr, entity.columns))})"


def _rows(files_df: DataFrame, entity: Entity, index_exprs: Sequence[str]) -> DataFrame:
    column_exprs = (
        f"nullif(get(_fields, {index}), '') AS `{name}`"
        for name, index in zip(entity.columns, index_exprs)
    )
    return (
        files_df.withColumn("_line", explode(data_lines("content")))
        .withColumn("_fields", evaluate_once(split_csv_fields(col("_line"))))
        .selectExpr("object_key", *column_exprs, LOAD_DATE)
    )
