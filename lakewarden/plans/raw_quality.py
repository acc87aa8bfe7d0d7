"""Data quality reports on an entity's raw rows, computed before cleaning removes the issues."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    struct,
)

from lakewarden.functions.parsing import is_non_empty, to_text
from lakewarden.functions.rows import explode_rows
from lakewarden.model import LOAD_DATE, Entity
from lakewarden.operators.cleaning import (
    conform_to_schema,
    rejection_reason,
    filter_not_null,
    filter_valid_rows,
)
from lakewarden.operators.joins import lookup_join, union_all

TableReport = Callable[[DataFrame, Entity], DataFrame]


def report_per_table(
    raw: Mapping[Entity, DataFrame], report_fn: TableReport
) -> DataFrame:
    """Run a report for each entity and union the results, with a leading `table_name` column."""
    return union_all(
        report_fn(df, entity).select(lit(entity.name).alias("table_name"), "*")
        for entity, df in raw.items()
    )


def missing_values(raw: DataFrame, entity: Entity) -> DataFrame:
    """Count null or empty values per column in a single scan."""
    non_empty_counts = (
        count_if(is_non_empty(name)).alias(name) for name in entity.columns
    )
    totals = raw.agg(count("*").alias("total_records"), *non_empty_counts)
    counts = totals.unpivot("total_records", None, "column_name", "non_null_records")
    return counts.selectExpr(
        "column_name",
        "total_records",
        "non_null_records",
        "total_records - non_null_records AS null_records",
    )


def type_violations(raw: DataFrame, entity: Entity) -> DataFrame:
    """Count non-empty values that fail to parse or are negative, per non-string column and load."""
    column_types = {
        name: dtype for name, dtype in entity.columns.items() if dtype != "string"
    }
    with_text = raw.withColumns(
        {f"{name}_text": to_text(name) for name in column_types}
    )
    typed = conform_to_schema(
        with_text, entity, keep=[f"{name}_text" for name in column_types]
    )
    column_checks = explode_rows(
        {
            "column_name": lit(name),
            "filled": expr(f"{name}_text IS NOT NULL"),
            "unreadable": expr(f"if({name} IS NULL, {name}_text, NULL)"),
            "negative": expr("false" if dtype == "timestamp" else f"{name} < 0"),
        }
        for name, dtype in column_types.items()
    )
    # min() on a string would make Spark sort every row, so defer it to a second, small aggregation.
    partial_counts = (
        typed.select(LOAD_DATE, column_checks)
        .groupBy("column_name", LOAD_DATE, "unreadable")
        .agg(count_if("filled").alias("filled"), count_if("negative").alias("negative"))
    )
    return partial_counts.groupBy("column_name", LOAD_DATE).agg(
        F.sum("filled").alias("filled_values"),
        expr("sum(if(unreadable IS NULL, 0, filled))").alias("unreadable_values"),
        F.sum("negative").alias("negative_values"),
        F.min("unreadable").alias("first_unreadable"),
    )


def repeated_keys(raw: DataFrame, entity: Entity) -> DataFrame:
    """Find duplicate keys and count their occurrences, loads and distinct row variants."""
    id_col, *sequence_cols = entity.key
    typed = conform_to_schema(filter_not_null(raw, [id_col]), entity)
    # Find the duplicate keys first so that most rows skip the expensive distinct counts.
    duplicate_keys = (
        typed.groupBy(*entity.key).count().filter("count > 1").drop("count")
    )
    counts = (
        lookup_join(typed, duplicate_keys, entity.key, "left_semi")
        .groupBy(*entity.key)
        .agg(
            count("*").alias("occurrences"),
            count_distinct(LOAD_DATE).alias("loads"),
            count_distinct(struct(*entity.attributes)).alias("variants"),
        )
    )
    return counts.select(
        col(id_col).alias("key_id"),
        (col(sequence_cols[0]) if sequence_cols else lit(None).cast("int")).alias(
            "key_number"
        ),
        "occurrences",
        "loads",
        "variants",
    )


def rejected_rows(raw: DataFrame, entity: Entity) -> DataFrame:
    """Return each row that fails validation, with its first failed check and full `record`."""
    record = expr(
        "map(" + ", ".join(f"'{name}', `{name}`" for name in entity.columns) + ")"
    )
    checked = raw.select(
        LOAD_DATE,
        to_text(entity.key[0]).alias("record_id"),
        rejection_reason(entity).alias("failure"),
        record.alias("record"),
    )
    failed = checked.filter(col("failure").isNotNull())
    return failed.select(LOAD_DATE, "record_id", "failure.*", "record")


def latest_load_per_key(raw: DataFrame, entity: Entity) -> DataFrame:
    """Return the latest load date among each key's valid rows.

    This is the load of the row that deduplication keeps, and finding it needs no tie-breaking.
    """
    return (
        filter_valid_rows(raw, entity)
        .groupBy(*entity.key)
        .agg(F.max(LOAD_DATE).alias(LOAD_DATE))
    )


def reconciliation(raw: DataFrame, entity: Entity) -> DataFrame:
    """Count the rows per load that were rejected, superseded during deduplication, or kept."""
    raw_counts = raw.groupBy(LOAD_DATE).agg(
        count("*").alias("raw_rows"),
        count(rejection_reason(entity)).alias("rejected_rows"),
    )
    kept_counts = (
        latest_load_per_key(raw, entity)
        .groupBy(LOAD_DATE)
        .agg(count("*").alias("kept_rows"))
    )
    counts = raw_counts.join(kept_counts, LOAD_DATE, "left").fillna(0, ["kept_rows"])
    return counts.selectExpr(
        LOAD_DATE,
        "raw_rows",
        "rejected_rows",
        "raw_rows - rejected_rows - kept_rows AS superseded_rows",
        "kept_rows",
    )


def compute_load_quality(
    raw: DataFrame, entity: Entity, max_rejected_share: float
) -> DataFrame:
    """Count rows with a missing ID or invalid amount per load, and flag loads over the threshold.

    This is a single aggregation, so it also supports streaming.
    """
    failures = raw.select(
        LOAD_DATE, rejection_reason(entity)["failed_column"].alias("failed_column")
    )
    counts = failures.groupBy(LOAD_DATE).agg(
        count("*").alias("raw_rows"),
        count_if(col("failed_column").isin(*entity.required)).alias("missing_id_rows"),
        count_if(col("failed_column").isin(*entity.amounts)).alias("bad_amount_rows"),
    )
    rejected_share = expr("(missing_id_rows + bad_amount_rows) / raw_rows")
    return counts.withColumns(
        {"rejected_share": rejected_share, "alert": rejected_share > max_rejected_share}
    )


def load_fingerprints(raw: DataFrame, entity: Entity) -> DataFrame:
    """Count rows, empty fields and characters per load, to verify the integrity of a copy."""
    length_exprs = [
        f"CAST(coalesce(length(`{name}`), 0) AS BIGINT)" for name in entity.columns
    ]
    empty_count_expr = " + ".join(f"int({length} = 0)" for length in length_exprs)
    return raw.groupBy(LOAD_DATE).agg(
        count("*").alias("row_count"),
        expr(f"sum({empty_count_expr})").alias("null_fields"),
        expr(f"sum({' + '.join(length_exprs)})").alias("text_chars"),
    )
