"""Compute the effects of withdrawing a load, repairing rejected rows or restoring a version."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    regexp_replace,
    struct,
    try_element_at,
    when,
)

from lakewarden.model import LOAD_DATE, Entity
from lakewarden.operators.cleaning import (
    rejection_reason,
    deduplicate_by_key,
    filter_valid_rows,
)
from lakewarden.operators.joins import lookup_join
from lakewarden.operators.keysets import KeySet
from lakewarden.plans.integrity import AMOUNT_TOLERANCE

# Match one or two digits after the comma. With three, it could be a thousands separator.
_DECIMAL_COMMA_PATTERN = r"^(\s*\d+),(\d{1,2}\s*)\z"

# Version diffs compare sums with a tolerance (floating-point error) and skip the excluded columns.
_SUM_COLUMNS = ("total_spent", "total_revenue")
_DIFF_EXCLUDED_COLUMNS = (LOAD_DATE, "avg_order_value")


def withdrawal_effects(
    raw: DataFrame, entity: Entity, load_date: date, load_keys: KeySet
) -> DataFrame:
    """Classify the effect of withdrawing a load on each key whose latest record comes from it.

    The action is `removed`, `reverted` or `unchanged`. `load_keys` holds the keys in that load,
    so that only their rows are shuffled.
    """
    valid = load_keys.within(filter_valid_rows(raw, entity))
    withdrawn, remaining = (
        valid.filter(condition)
        for condition in (col(LOAD_DATE) == load_date, col(LOAD_DATE) != load_date)
    )
    action = (
        when(col("after").isNull(), "removed")
        .when(_attributes_equal(entity), "unchanged")
        .otherwise("reverted")
    )
    return (
        lookup_join(
            _latest_values_per_key(withdrawn, entity, "before"),
            _latest_values_per_key(remaining, entity, "after"),
            entity.key,
            "left",
        )
        .filter(col("after").isNull() | (col(f"after.{LOAD_DATE}") < load_date))
        .select(
            *_key_columns(entity, "key_id"),
            action.alias("action"),
            col(f"after.{LOAD_DATE}").alias("restored_from"),
            _amount_column(entity, "after"),
        )
    )


def with_repaired_amounts(quarantined: DataFrame, entity: Entity) -> DataFrame:
    """Convert an entity's quarantined records to raw rows, replacing decimal commas with points.

    `valid` flags the rows that now pass validation; `entry` holds the original quarantine row.
    """
    fields = (
        _fix_decimal_comma(try_element_at("record", lit(name)), name, entity).alias(
            name
        )
        for name in entity.columns
    )
    return (
        quarantined.filter(col("table_name") == entity.name)
        .select(struct("*").alias("entry"), *fields, LOAD_DATE)
        .withColumn("valid", rejection_reason(entity).isNull())
    )


def exclude_repaired_rows(
    raw: DataFrame, repairs: DataFrame, entity: Entity
) -> DataFrame:
    """Return the raw rows whose repaired version is not in `repairs`."""
    columns = list(entity.raw.columns)
    repaired_row = struct(
        *(_fix_decimal_comma(col(name), name, entity).alias(name) for name in columns)
    )
    existing_repairs = repairs.select(struct(*columns).alias("_form"))
    return lookup_join(
        raw.withColumn("_form", repaired_row), existing_repairs, ["_form"], "left_anti"
    ).drop("_form")


def repair_effects(
    raw: DataFrame, repairs: DataFrame, entity: Entity, repaired_keys: KeySet
) -> DataFrame:
    """Return each key `inserted` or `updated` by the repairs, with its old and new amounts."""
    valid = repaired_keys.within(filter_valid_rows(raw, entity))
    after = _latest_values_per_key(
        valid.unionByName(filter_valid_rows(repairs, entity)), entity, "after"
    )
    return (
        lookup_join(
            after, _latest_values_per_key(valid, entity, "before"), entity.key, "left"
        )
        .filter(col("before").isNull() | ~_attributes_equal(entity))
        .select(
            *_key_columns(entity, entity.key[0]),
            when(col("before").isNull(), "inserted")
            .otherwise("updated")
            .alias("action"),
            _amount_column(entity, "before"),
            _amount_column(entity, "after"),
        )
    )


def restore_effects(replaced: DataFrame, restored: DataFrame) -> DataFrame:
    """Return a single row counting the rows found only in `replaced` and only in `restored`.

    Each extra duplicate of a row is counted, and a changed row counts on both sides.
    """
    exact_match_cols = [
        name
        for name in replaced.columns
        if name not in (*_SUM_COLUMNS, *_DIFF_EXCLUDED_COLUMNS)
    ]
    sum_col = coalesce(
        *(set(_SUM_COLUMNS) & set(replaced.columns)), lit(None).cast("double")
    )
    old, new = (
        df.select(
            *exact_match_cols,
            sum_col.alias("_sum"),
            lit(df is restored).alias("_restored"),
        )
        for df in (replaced, restored)
    )
    comparison = (
        old.union(new)
        .groupBy(*exact_match_cols)
        .agg(
            expr("count_if(NOT _restored) AS _old"),
            expr("count_if(_restored) AS _new"),
            expr("max(_sum) FILTER (WHERE NOT _restored) AS _old_sum"),
            expr("max(_sum) FILTER (WHERE _restored) AS _new_sum"),
        )
    )
    sums_match = (
        f"_old_sum <=> _new_sum OR abs(_old_sum - _new_sum) < {AMOUNT_TOLERANCE}"
    )
    return comparison.withColumn(
        "_both", expr(f"if({sums_match}, least(_old, _new), 0)")
    ).selectExpr(
        "coalesce(sum(_old - _both), 0) AS rows_undone",
        "coalesce(sum(_new - _both), 0) AS rows_restored",
    )


def _fix_decimal_comma(value: Column, col_name: str, entity: Entity) -> Column:
    return (
        regexp_replace(value, _DECIMAL_COMMA_PATTERN, "$1.$2")
        if col_name in entity.amounts
        else value
    )


def _latest_values_per_key(
    valid: DataFrame, entity: Entity, output_col: str
) -> DataFrame:
    values = struct(*entity.attributes, LOAD_DATE).alias(output_col)
    return deduplicate_by_key(valid, entity).select(*entity.key, values)


def _attributes_equal(entity: Entity) -> Column:
    return expr(
        " AND ".join(
            f"before.`{name}` <=> after.`{name}`" for name in entity.attributes
        )
    )


def _key_columns(entity: Entity, id_alias: str) -> list[Column]:
    id_col, *sequence_cols = entity.key
    return [
        col(id_col).alias(id_alias),
        (col(sequence_cols[0]) if sequence_cols else lit(None).cast("int")).alias(
            "key_number"
        ),
    ]


def _amount_column(entity: Entity, side: str) -> Column:
    amount = (
        col(side)[entity.amounts[0]] if entity.amounts else lit(None).cast("double")
    )
    return amount.alias(f"amount_{side}")
