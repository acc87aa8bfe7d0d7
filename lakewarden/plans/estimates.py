"""Sketch-based estimates that use one pass and fixed memory per group, without shuffling values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    length,
    lit,
    percentile_approx,
    struct,
)

from lakewarden.functions.parsing import to_text
from lakewarden.functions.rows import explode_rows, rollup_level
from lakewarden.model import MONTH_KEYS, Entity

# 2^14 HyperLogLog registers give a standard error of 0.8% and exact counts for small sets.
_SKETCH_BITS = 14
# The rank error is at most 1/2000 of the group size.
_QUANTILE_ACCURACY = 2000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The count error is at most about 0.04% of the total number of values, regardless of cardinality.
_MAX_TRACKED_VALUES = 5000


def column_profile(raw: DataFrame, entity: Entity) -> DataFrame:
    """Profile each column's populated count, max length and approximate distinct count.

    The output does not expose any column values.
    """
    profiles = [
        struct(
            count(to_text(name)).alias("filled_values"),
            F.max(length(to_text(name))).alias("max_length"),
            hll_sketch_estimate(hll_sketch_agg(to_text(name), _SKETCH_BITS)).alias(
                "approx_distinct"
            ),
        ).alias(name)
        for name in entity.columns
    ]
    per_column = raw.agg(*profiles).unpivot([], None, "column_name", "profile")
    return per_column.select("column_name", "profile.*")


def find_heavy_hitters(
    raw: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Return the values that make up at least `min_share` of a column, with estimated row counts.

    The threshold is set 25% below `min_share` so that sketch error cannot hide a heavy hitter.
    """
    threshold = 0.75 * min_share
    top_k = int(2 / threshold)
    if top_k > _MAX_TRACKED_VALUES // 4:
        raise ValueError(
            f"a share of {min_share} is too small for the sketch to find reliably"
        )
    text_values = raw.select(*(to_text(name).alias(name) for name in columns))
    sketches = text_values.agg(
        *(count(name).alias(f"{name}_filled") for name in columns),
        *(
            expr(f"approx_top_k(`{name}`, {top_k}, {_MAX_TRACKED_VALUES})").alias(name)
            for name in columns
        ),
    )
    per_column = explode_rows(
        {
            "column_name": lit(name),
            "top": col(name),
            "filled_values": col(f"{name}_filled"),
        }
        for name in columns
    )
    return (
        sketches.select(per_column)
        .select(
            "column_name",
            inline("top").alias("id_value", "approx_rows"),
            "filled_values",
        )
        .filter(col("id_value").isNotNull())
        .filter(col("approx_rows") >= threshold * col("filled_values"))
    )


def payment_quantiles(payments: DataFrame) -> DataFrame:
    """Compute the payment count and approximate amount quantiles for each payment type."""
    estimates = percentile_approx(
        "payment_value", list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    by_payment_type = payments.groupBy("payment_type").agg(
        count("*").alias("payments"), estimates.alias("quantiles")
    )
    quantile_cols = (
        col("quantiles")[index].alias(name) for index, name in enumerate(QUANTILES)
    )
    return by_payment_type.select("payment_type", "payments", *quantile_cols)


def monthly_buyer_sketches(orders: DataFrame) -> DataFrame:
    """Compute the order count and a mergeable HyperLogLog sketch of buyers per purchase month."""
    monthly_sketches = orders.groupBy(*MONTH_KEYS).agg(
        count("*").alias("total_orders"),
        hll_sketch_agg("customer_id", _SKETCH_BITS).alias("buyers"),
    )
    return monthly_sketches.dropna(subset=list(MONTH_KEYS))


def estimate_active_customers(sketches: DataFrame) -> DataFrame:
    """Roll sketches up into order counts and estimated distinct buyers by month, year and overall."""
    periods = sketches.rollup(*MONTH_KEYS).agg(
        rollup_level("month", "year", "all").alias("level"),
        F.sum("total_orders").alias("total_orders"),
        hll_sketch_estimate(hll_union_agg("buyers")).alias("approx_customers"),
    )
    return periods.select("level", *MONTH_KEYS, "total_orders", "approx_customers")
