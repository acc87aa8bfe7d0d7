"""Column expressions and DataFrame helpers shared by several operators."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    from_json,
    inline,
    lit,
    shiftrightunsigned,
    transform,
    xxhash64,
)

# Sparse matrix entries: `cell` is the row-major index and `n` is the value to add to it.
CELL_SCHEMA = "cell long, n long"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` only once per row.

    Without this, Spark may inline the expression into a higher-order array function and
    re-evaluate it for every element.
    """
    return transform(array(value), body)[0]


def text_or_empty(column: str) -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def assign_fold(column: str, num_folds: int) -> Column:
    """Assign a deterministic fold to each ID: the CRC-32 of its string form, modulo `num_folds`."""
    return crc32(text_or_empty(column).cast("binary")) % num_folds


def hash_to_unit_interval(column: str) -> Column:
    """Hash a column to a deterministic, uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(xxhash64(column), 11) / float(2**53)


def literal_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Build a small DataFrame from a literal in the query plan, so reading it needs no Python worker."""
    column_names = [field.split()[0] for field in schema.split(",")]
    rows_json = json.dumps(
        [dict(zip(column_names, row)) for row in rows], separators=(",", ":")
    )
    parsed = from_json(lit(rows_json), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(inline(parsed))


def sum_cells(cells_df: DataFrame, shape: tuple[int, int]) -> np.ndarray:
    """Sum `CELL_SCHEMA` rows into a dense matrix. Only the fixed-size result reaches the driver."""
    totals = cells_df.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    matrix = np.zeros(shape)
    matrix.flat[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    return matrix
