"""Integrity checks across processed tables and columns, for errors that row-level cleaning misses."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, lower, struct, trim, when

from lakewarden.commerce import (
    APPROVED_AT,
    DELIVERED,
    PAYMENTS,
    PURCHASED_AT,
    SHIPPED_AT,
)
from lakewarden.functions.rows import explode_rows
from lakewarden.functions.times import seconds_between
from lakewarden.model import LOAD_DATE, MONTH_KEYS, Entity
from lakewarden.operators.cleaning import clean, deduplicate_by_key, filter_valid_rows
from lakewarden.operators.joins import lookup_join, union_all
from lakewarden.plans.curated import payments_per_order, total_price

# Child table -> {parent table: foreign key column}.
FOREIGN_KEYS = {
    "orders": {"customers": "customer_id"},
    "order_items": {"orders": "order_id", "products": "product_id"},
    "payments": {"orders": "order_id"},
}

# Rule name -> timestamp columns. The rule is violated if the second precedes the first.
MILESTONE_ORDER = {
    "approved_before_purchase": (PURCHASED_AT, APPROVED_AT),
    "carrier_before_approval": (APPROVED_AT, SHIPPED_AT),
    "delivered_before_carrier": (SHIPPED_AT, DELIVERED),
}

AMOUNT_TOLERANCE = 0.005


def orphan_references(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return foreign key values with no parent row. The curated joins silently drop such rows."""
    references = union_all(
        tables[child].select(
            lit(child).alias("child_table"),
            explode_rows(
                {"parent_table": lit(parent), "missing_id": col(column)}
                for parent, column in parents.items()
            ),
        )
        for child, parents in FOREIGN_KEYS.items()
    )
    counts = references.groupBy(*references.columns).agg(count("*").alias("child_rows"))
    existing_ids = _parent_ids(tables).withColumnRenamed("id", "missing_id")
    return counts.join(existing_ids, existing_ids.columns, "left_anti").select(
        *counts.columns
    )


def repairable_orphans(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the orphans that match exactly one parent ID after trimming and lowercasing.

    Joins compare IDs exactly, so these rows are dropped even though their parent exists.
    `suggested_id` is the value the source should have sent.
    """

    def normalize_id(column: str) -> Column:
        return lower(trim(column))

    unambiguous_parents = (
        _parent_ids(tables)
        .groupBy("parent_table", normalize_id("id").alias("folded"))
        .agg(F.min("id").alias("suggested_id"), count("*").alias("parents"))
        .filter("parents = 1")
    )
    orphans = orphan_references(tables).withColumn("folded", normalize_id("missing_id"))
    return lookup_join(orphans, unambiguous_parents, ["parent_table", "folded"]).drop(
        "folded", "parents"
    )


def _parent_ids(tables: Mapping[str, DataFrame]) -> DataFrame:
    parent_keys = dict(
        foreign_key
        for parents in FOREIGN_KEYS.values()
        for foreign_key in parents.items()
    )
    return union_all(
        tables[parent].select(lit(parent).alias("parent_table"), col(key).alias("id"))
        for parent, key in parent_keys.items()
    )


def timeline_violations(orders: DataFrame) -> DataFrame:
    """Return one row per order and violated rule, with the gap between any out-of-order timestamps."""

    def build_check(
        rule: str, is_violated: Column, gap: Column | None = None
    ) -> dict[str, Column]:
        gap_seconds = lit(None).cast("double") if gap is None else gap
        return {"rule": lit(rule), "gap_seconds": gap_seconds, "broken": is_violated}

    missing_delivery_time = (col("order_status") == "delivered") & col(
        DELIVERED
    ).isNull()
    checks = [
        build_check("no_purchase_time", col(PURCHASED_AT).isNull()),
        *(
            build_check(rule, col(second) < col(first), seconds_between(second, first))
            for rule, (first, second) in MILESTONE_ORDER.items()
        ),
        build_check("delivered_without_time", missing_delivery_time),
    ]
    return (
        orders.select("order_id", explode_rows(checks)).filter("broken").drop("broken")
    )


def billed_per_order(items: DataFrame) -> DataFrame:
    """Sum item prices and freight per order as `items_total`."""
    return items.groupBy("order_id").agg(F.sum(total_price()).alias("items_total"))


def payment_reconciliation(
    orders: DataFrame, items: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return each order's billed and paid totals and whether they match to the cent."""
    paid = payments_per_order(payments).select(
        "order_id", col("paid").alias("paid_total")
    )
    totals = (
        orders.select("order_id")
        .join(billed_per_order(items), "order_id", "left")
        .join(paid, "order_id", "left")
    )
    difference = col("paid_total") - col("items_total")
    status = (
        when(col("items_total").isNull(), "no_items")
        .when(col("paid_total").isNull(), "unpaid")
        .when(F.abs(difference) < AMOUNT_TOLERANCE, "matched")
        .when(difference < 0, "underpaid")
        .otherwise("overpaid")
    )
    return totals.withColumn("status", status)


def payment_lineage(raw_payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute how much of each load's valid payment amount reaches each layer.

    Deduplicating resends and corrections reduces `valid_amount` to `processed_amount`. That splits
    into `orphaned_amount` (no matching order) and `published_amount`, whose sum over all loads
    equals the revenue in `sales_metrics`.
    """
    valid = filter_valid_rows(raw_payments, PAYMENTS)
    valid_totals = valid.groupBy(LOAD_DATE).agg(
        F.sum("payment_value").alias("valid_amount")
    )
    known_orders = orders.select("order_id", lit(True).alias("has_order"))
    processed_totals = (
        lookup_join(
            deduplicate_by_key(valid, PAYMENTS), known_orders, ["order_id"], "left"
        )
        .groupBy(LOAD_DATE)
        .agg(
            F.sum("payment_value").alias("processed_amount"),
            expr("sum(if(has_order, 0, payment_value)) AS orphaned_amount"),
            expr("sum(if(has_order, payment_value, 0)) AS published_amount"),
        )
    )
    return valid_totals.join(processed_totals, LOAD_DATE, "left").fillna(0.0)


def rebuild_differences(stored: DataFrame, raw: DataFrame, entity: Entity) -> DataFrame:
    """Compare a stored processed table with a rebuild from raw and return one row of key counts.

    Every count except `matching_keys` is 0 if the table is up to date and complete. The run date
    stamped on each row is ignored.
    """
    compared_values = struct(
        *entity.attributes, *((LOAD_DATE, *MONTH_KEYS) if entity.month_of else ())
    )
    versions = (
        df.select(*entity.key, compared_values.alias(name))
        for name, df in (("stored", stored), ("rebuilt", clean(raw, entity)))
    )
    per_key = (
        union_all(versions, fill_missing=True)
        .groupBy(*entity.key)
        .agg(
            count("stored").alias("copies"),
            F.min("stored").alias("stored"),
            F.min("rebuilt").alias("rebuilt"),
        )
    )
    return per_key.selectExpr(
        "count_if(copies = 1 AND stored = rebuilt) AS matching_keys",
        "count_if(copies = 1 AND stored <> rebuilt) AS different_keys",
        "count_if(copies = 1 AND rebuilt IS NULL) AS extra_keys",
        "count_if(copies = 0) AS missing_keys",
        "count_if(copies > 1) AS repeated_keys",
    )
