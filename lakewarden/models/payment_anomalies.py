"""Anomaly scores for order payments, used to prioritize orders for audit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    floor,
    greatest,
    lit,
    log,
    log2,
    signum,
    struct,
    when,
)

from lakewarden.operators.joins import lookup_join
from lakewarden.plans.integrity import AMOUNT_TOLERANCE, billed_per_order
from lakewarden.sources.scratch import materialize


def payment_anomaly_scores(
    orders: DataFrame, items: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return each paid order's totals, `anomaly_score` and top contributing `main_signal`.

    Uses the histogram-based outlier score (HBOS; Goldstein and Dengel, 2012). Each signal is
    binned, and an order scores the log ratio of the most frequent bin's count to its own bin's
    count, summed over all signals. A score of 0 is the least anomalous. The model is unsupervised,
    robust to outliers, and fitted in a single pass.
    """
    payment_stats = payments.groupBy("order_id").agg(
        count("*").alias("payments"),
        F.sum("payment_value").alias("paid_total"),
        F.max("payment_value").alias("largest"),
        F.min("payment_value").alias("smallest"),
        F.max(struct("payment_value", "payment_type", "payment_installments")).alias(
            "main"
        ),
    )
    order_facts = (
        orders.select("order_id", "order_status")
        .join(payment_stats, "order_id")
        .join(billed_per_order(items), "order_id", "left")
    )
    signals = _signal_bins()
    summary_cols = ["order_id", "payments", "paid_total", "items_total"]
    bins = (_bin_label(parts).alias(name) for name, parts in signals.items())
    binned = materialize(order_facts.select(*summary_cols, *bins))

    max_bin_count = F.max("count").over(Window.partitionBy("signal"))
    histogram = (
        binned.unpivot([], list(signals), "signal", "bin")
        .groupBy("signal", "bin")
        .count()
    )
    bin_scores = materialize(
        histogram.withColumn("rarity", log(max_bin_count / col("count")))
    )
    scored = binned
    for name in signals:
        signal_scores = bin_scores.filter(col("signal") == name).select(
            col("bin").alias(name), "rarity"
        )
        scored = (
            lookup_join(scored, signal_scores, [name])
            .withColumn(name, col("rarity"))
            .drop("rarity")
        )

    top_signal = greatest(
        *(
            struct(col(name).alias("rarity"), lit(name).alias("signal"))
            for name in signals
        )
    )
    return scored.select(
        *summary_cols,
        sum(col(name) for name in signals).alias("anomaly_score"),
        when(top_signal["rarity"] > 0, top_signal["signal"]).alias("main_signal"),
    )


def _signal_bins() -> dict[str, list[Column]]:
    """Return the expressions that define each signal's bin. Numeric values use log-scale bins."""
    difference = col("paid_total") - col("items_total")
    relative_diff = F.abs(difference) / greatest("items_total", lit(1.0))
    is_mismatch = F.abs(difference) >= AMOUNT_TOLERANCE
    sign = when(is_mismatch, signum(difference))
    magnitude = when(is_mismatch, _log2_bin(8 * relative_diff))
    return {
        "amount": [_log2_bin(col("paid_total"))],
        "billing_mismatch": [is_mismatch, sign, magnitude],
        "payment_count": [_log2_bin(col("payments"))],
        "repeated_amount": [expr("payments > 1 AND largest = smallest")],
        "method": [
            col("main.payment_type"),
            _log2_bin(col("main.payment_installments")),
        ],
        "order_status": [col("order_status")],
    }


def _log2_bin(value: Column) -> Column:
    return floor(log2(value + 1.0))


def _bin_label(parts: list[Column]) -> Column:
    return concat_ws("|", *(coalesce(part.cast("string"), lit("")) for part in parts))
