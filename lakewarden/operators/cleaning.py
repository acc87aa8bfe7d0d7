"""Raw-to-processed transformations: cast, validate, deduplicate, mask and add partition columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, month, struct, when, year

from lakewarden.functions.masks import Mask
from lakewarden.functions.parsing import (
    UTC,
    is_non_empty,
    to_amount,
    to_text,
    cast_to_type,
)
from lakewarden.functions.rows import evaluate_once
from lakewarden.functions.times import today, utc_date
from lakewarden.model import LOAD_DATE, MONTH_KEYS, SOURCE_LOAD, Entity


def blanks_to_null(raw_df: DataFrame, entity: Entity) -> DataFrame:
    """Replace empty strings with null, leaving all other values unchanged."""
    return raw_df.withColumns({name: to_text(name) for name in entity.columns})


def conform_to_schema(
    raw_df: DataFrame, entity: Entity, keep: Sequence[str] = (), zone: str = UTC
) -> DataFrame:
    """Select the `keep` columns, the entity's columns cast to their types, and the load date.

    Timestamps without an offset are interpreted as local time in `zone`.
    """
    typed_cols = (
        cast_to_type(name, data_type, zone).alias(name)
        for name, data_type in entity.columns.items()
    )
    return raw_df.select(*keep, *typed_cols, LOAD_DATE)


def filter_not_null(raw_df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Keep rows where every listed string column is neither null nor empty."""
    for name in columns:
        raw_df = raw_df.filter(is_non_empty(name))
    return raw_df


def filter_non_negative(typed_df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Keep rows where every listed numeric column is non-negative."""
    for name in columns:
        typed_df = typed_df.withColumn(name, evaluate_once(col(name))).filter(
            col(name) >= 0
        )
    return typed_df


def filter_valid_rows(
    raw_df: DataFrame, entity: Entity, keep: Sequence[str] = ()
) -> DataFrame:
    """Return typed rows that pass the entity's checks, with the `keep` columns unchanged."""
    non_null_df = filter_not_null(raw_df, entity.required)
    return filter_non_negative(
        conform_to_schema(non_null_df, entity, keep), entity.amounts
    )


def rejection_reason(entity: Entity) -> Column:
    """Return (failed_column, reason, failed_value) if `filter_valid_rows` drops a row, or null."""

    def build_failure(name: str, reason: Column) -> Column:
        return struct(
            lit(name).alias("failed_column"),
            reason.alias("reason"),
            to_text(name).alias("failed_value"),
        )

    checks = [
        when(~is_non_empty(name), build_failure(name, lit("missing")))
        for name in entity.required
    ]
    for name in entity.amounts:
        amount = to_amount(name)
        reason = (
            when(~is_non_empty(name), "missing")
            .when(amount.isNull(), "unreadable")
            .otherwise("negative")
        )
        checks.append(
            when(coalesce(amount < 0, lit(True)), build_failure(name, reason))
        )
    return coalesce(*checks)


def deduplicate_by_key(
    typed_df: DataFrame,
    entity: Entity,
    *,
    per_load: bool = False,
    also: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Keep one row per key: latest load first, then smallest values in column order, nulls last.

    The row is selected with a `min` aggregate, so the result is independent of row order, partial
    results can be merged later, and duplicates of a hot key are combined before the shuffle.

    Args:
        per_load: Deduplicate within each load instead of across loads.
        also: Additional aggregates over all rows of each key, keyed by output column name.
    """
    also = also or {}
    sort_exprs = [f"-unix_date({LOAD_DATE}) AS age"]
    for name in entity.attributes:
        sort_exprs += [f"`{name}` IS NULL AS `{name}_absent`", f"`{name}`"]
    best_row = expr(f"min(struct({', '.join(sort_exprs)})) AS best")
    group_cols = (*entity.key, LOAD_DATE) if per_load else entity.key
    deduped_df = typed_df.groupBy(*group_cols).agg(
        best_row, *(agg.alias(name) for name, agg in also.items())
    )
    return deduped_df.selectExpr(
        *(
            f"`{name}`" if name in entity.key else f"best.`{name}`"
            for name in entity.columns
        ),
        LOAD_DATE if per_load else f"date_from_unix_date(-best.age) AS {LOAD_DATE}",
        *also,
    )


def apply_masks(df: DataFrame, masks: Mapping[str, Mask]) -> DataFrame:
    """Replace each listed column with its masked value."""
    return df.withColumns({name: mask.apply(name) for name, mask in masks.items()})


def with_month(df: DataFrame, time_column: str) -> DataFrame:
    """Add the UTC year and month of a timestamp column; both are null if the timestamp is null."""
    day = utc_date(time_column)
    return df.withColumns(dict(zip(MONTH_KEYS, (year(day), month(day)))))


def stamp(df: DataFrame, column: str, run_date: date) -> DataFrame:
    """Set a column to the run date."""
    return df.withColumn(column, lit(run_date))


def finalize_processed(
    deduped_df: DataFrame, entity: Entity, run_date: date | None = None
) -> DataFrame:
    """Mask deduplicated rows and set the partition columns of the processed table.

    Tables partitioned by month keep each row's load date. Other tables overwrite it with
    `run_date`, which defaults to the current UTC date.
    """
    masked_df = apply_masks(deduped_df, entity.masks)
    if entity.month_of:
        return with_month(masked_df, entity.month_of)
    return stamp(masked_df, LOAD_DATE, run_date or today())


def to_stored(
    deduped_df: DataFrame, entity: Entity, run_date: date | None = None
) -> DataFrame:
    """Apply `finalize_processed`, preserving the source load date for later deduplication."""
    return finalize_processed(
        deduped_df.withColumn(SOURCE_LOAD, col(LOAD_DATE)), entity, run_date
    )


def from_stored(stored_df: DataFrame, entity: Entity) -> DataFrame:
    """Convert stored rows to typed rows with their source load date, or the oldest date if null."""
    load_date = col(LOAD_DATE) if entity.month_of else col(SOURCE_LOAD)
    min_date = expr("DATE '0000-01-01'")
    return stored_df.select(
        *entity.columns, coalesce(load_date, min_date).alias(LOAD_DATE)
    )


def clean(raw_df: DataFrame, entity: Entity, run_date: date | None = None) -> DataFrame:
    """Validate, deduplicate and mask an entity's raw rows to produce its processed rows.

    Validation runs before deduplication, so an invalid update never replaces a valid row. Masking
    runs last, so ties are broken on the unmasked values.
    """
    return finalize_processed(
        deduplicate_by_key(filter_valid_rows(raw_df, entity), entity), entity, run_date
    )
