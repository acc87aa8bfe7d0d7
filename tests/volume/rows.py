"""Synthetic data generators for volume tests, using MD5 hashes as IDs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakewarden.model import Entity

NUM_ROWS = 60_000

# Size in bytes of NUM_ROWS IDs, in a shuffle or as plain text.
ID_BYTES = 32 * NUM_ROWS


def ids(spark: SparkSession, count: int = NUM_ROWS, step: int = 1) -> DataFrame:
    """Return every `step`th ID from a sequence of `count` order IDs."""
    return spark.range(0, count, step).selectExpr("md5(string(id)) AS order_id")


def raw_rows(
    spark: SparkSession, entity: Entity, count: int = NUM_ROWS, **values: str
) -> DataFrame:
    """Generate valid raw rows spread across three ingestion dates.

    `values` overrides columns with SQL expressions over the row number `id`.
    """
    defaults = dict.fromkeys(entity.amounts, "1") | dict.fromkeys(
        entity.required, "md5(string(id))"
    )
    column_exprs = (
        f"string({(defaults | values).get(name, 'NULL')}) AS {name}"
        for name in entity.columns
    )
    date_expr = "date_add(DATE '2026-04-01', int(id % 3)) AS ingestion_date"
    return spark.range(count, numPartitions=4).selectExpr(*column_exprs, date_expr)
