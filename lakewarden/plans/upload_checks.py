"""Validation of uploaded files before ingestion into the raw layer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    col,
    concat,
    count,
    inline,
    lit,
    size,
    struct,
    transform,
    when,
)

from lakewarden.functions.csv_text import split_csv_fields, data_lines
from lakewarden.model import LOAD_DATE, Entity
from lakewarden.sources.uploads import (
    get_expected_header,
    has_expected_header,
    parse_object_key,
    filter_table_files,
    with_header,
)

ACCEPTED_STATUSES = ("ok", "header_only")


def validate_uploads(uploads: DataFrame, entities: Sequence[Entity]) -> DataFrame:
    """Return each file's table and status, with data and ragged line counts for accepted files.

    The status is the first match among `empty`, `stray` (not a table file), `bad_header`,
    `header_only` and `ok`. A line is ragged if its field count differs from the header's.
    """
    status = (
        when(col("content") == "", "empty")
        .when(col("table_name").isNull(), "stray")
        .when(~has_expected_header(entities), "bad_header")
        .when(size("data_lines") == 0, "header_only")
        .otherwise("ok")
    )
    ragged_lines = F.filter(
        "data_lines", lambda line: size(split_csv_fields(line)) != size("header")
    )

    def count_if_accepted(lines: Column) -> Column:
        return when(col("status").isin(*ACCEPTED_STATUSES), size(lines).cast("bigint"))

    return (
        with_header(parse_object_key(uploads, entities))
        .withColumn("data_lines", data_lines("content"))
        .withColumn("status", status)
        .select(
            "object_key",
            "table_name",
            "status",
            count_if_accepted(col("data_lines")).alias("data_lines"),
            count_if_accepted(ragged_lines).alias("ragged_lines"),
        )
    )


def detect_header_drift(uploads: DataFrame, entities: Sequence[Entity]) -> DataFrame:
    """Count the files in which a column is `unknown`, `missing` or `moved`, per table and column.

    Each row also has the first and last load dates on which the drift was seen.
    """

    def build_drift_record(name: Column, drift_type: Column) -> Column:
        return struct(name.alias("column_name"), drift_type.alias("drift"))

    def check_position(name: Column, expected_index: Column) -> Column:
        position = array_position("header", name)
        return build_drift_record(
            name,
            when(position == 0, "missing").when(
                position != expected_index + 1, "moved"
            ),
        )

    expected_header = get_expected_header(entities)
    unknown_cols = array_except("header", expected_header)
    drift_records = concat(
        transform(unknown_cols, lambda name: build_drift_record(name, lit("unknown"))),
        transform(expected_header, check_position),
    )
    drifted_files = filter_table_files(uploads, entities).filter(
        col("header") != expected_header
    )
    return (
        drifted_files.select("table_name", LOAD_DATE, inline(drift_records))
        .filter(col("drift").isNotNull())
        .groupBy("table_name", "column_name", "drift")
        .agg(
            count("*").alias("files"),
            F.min(LOAD_DATE).alias("first_seen"),
            F.max(LOAD_DATE).alias("last_seen"),
        )
    )
