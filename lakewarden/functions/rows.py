"""Column expressions for reshaping and labeling rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    bit_count,
    element_at,
    explode,
    grouping_id,
    inline,
    lit,
    struct,
)


def evaluate_once(value: Column) -> Column:
    """Evaluate `value` only once per row, however often it is referenced downstream.

    Predicate pushdown inlines a column's expression into every filter that references it, repeating
    expensive parsing. Catalyst does not push those filters through a generator, so a single-row
    generator acts as an optimization barrier.
    """
    return explode(array(value))


def explode_rows(rows: Iterable[Mapping[str, Column]]) -> Column:
    """Explode each input row into one output row per mapping of column names to values."""
    structs = (
        struct(*(value.alias(name) for name, value in row.items())) for row in rows
    )
    return inline(array(*structs))


def rollup_level(*level_names: str) -> Column:
    """Label each rollup row with its aggregation level, to distinguish subtotals from null keys.

    `level_names` are ordered from finest to coarsest.
    """
    return element_at(lit(list(level_names)), bit_count(grouping_id()) + 1)
