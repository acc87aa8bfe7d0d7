"""Recompute the curated rows affected by changes in the processed tables.

Each function takes a dataset's inputs and yields the affected keys and their new rows. Rows are
recomputed with the same plan as a full build, never by adding deltas to existing aggregates, so an
incremental update matches a rebuild and rounding errors do not accumulate.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, isnull

from lakewarden.commerce import CATEGORY, PURCHASED_AT, SUBTOTALS
from lakewarden.model import MONTH_KEYS
from lakewarden.operators.joins import union_all
from lakewarden.operators.keysets import KeySet, covering_set, key_set
from lakewarden.operators.multisets import net_changed_values
from lakewarden.plans import curated
from lakewarden.sources.scratch import cached
from lakewarden.sources.tables import partition_filter_sql, collect_partition_paths
from lakewarden.sources.versioned import VersionedTable, read_for_joins

Patch = Iterator[tuple[KeySet, DataFrame]]


@dataclass(frozen=True)
class IncrementalInput:
    """A processed table and the rows inserted into or deleted from it since the last update."""

    table: VersionedTable
    changes: DataFrame

    def changed(self, *columns: str) -> DataFrame:
        """Return the old and new values of rows that changed in any of the given columns."""
        return net_changed_values(self.changes, columns)

    def rows(self, keys: KeySet) -> DataFrame:
        """Read the current rows for the given keys."""
        return self.table.read_keys(keys)


@contextmanager
def customer_totals(
    customers: IncrementalInput, orders: IncrementalInput, payments: IncrementalInput
) -> Patch:
    """Recompute the order summaries of affected customers.

    Payment changes map to customers through their orders. A reassigned order affects both its old
    and its new customer.
    """
    with covering_set(
        payments.changed("order_id", "payment_value"), ["order_id"]
    ) as changed_payment_keys:
        customer_ids_df = _union_column(
            "customer_id",
            customers.changed("customer_id"),
            orders.changed("order_id", "customer_id"),
            orders.rows(changed_payment_keys),
        )
        with (
            covering_set(customer_ids_df, ["customer_id"]) as affected_keys,
            cached(
                orders.rows(affected_keys).select(
                    "order_id", "customer_id", PURCHASED_AT
                )
            ) as customer_orders_df,
            covering_set(customer_orders_df, ["order_id"]) as order_keys,
        ):
            input_dfs = (
                customers.rows(affected_keys),
                customer_orders_df,
                payments.rows(order_keys),
            )
            yield affected_keys, curated.customer_orders_summary(*input_dfs)


@contextmanager
def enriched_lines(
    orders: IncrementalInput,
    items: IncrementalInput,
    products: IncrementalInput,
    payments: IncrementalInput,
) -> Patch:
    """Recompute the enriched lines of affected orders.

    Payments matter only when added or removed, and products only when added, removed or
    recategorized.
    """
    with covering_set(
        products.changed("product_id", CATEGORY), ["product_id"]
    ) as changed_product_keys:
        order_ids_df = _union_column(
            "order_id",
            orders.changed("order_id", "customer_id", PURCHASED_AT),
            items.changed("order_id", "product_id", "price", "freight_value"),
            items.rows(changed_product_keys),
            payments.changed("order_id"),
        )
        with (
            covering_set(order_ids_df, ["order_id"]) as affected_keys,
            covering_set(items.rows(affected_keys), ["product_id"]) as product_keys,
        ):
            input_dfs = (
                orders.rows(affected_keys),
                items.rows(affected_keys),
                products.rows(product_keys),
            )
            yield affected_keys, curated.order_details_enriched(
                *input_dfs, payments.rows(affected_keys)
            )


@contextmanager
def monthly_sales(
    orders: IncrementalInput, payments: IncrementalInput, stored: VersionedTable
) -> Patch:
    """Re-aggregate the months in which an order was added or removed, or a payment changed.

    Only the buckets of those orders are read. Subtotals for other buckets are reused from `stored`.
    """
    order_changes_df = orders.changed("order_id", *MONTH_KEYS)
    order_ids_df = _union_column(
        "order_id", order_changes_df, payments.changed("order_id", "payment_value")
    )
    with (
        key_set(order_ids_df, ["order_id"]) as order_keys,
        key_set(
            order_changes_df.union(
                orders.rows(order_keys).select(order_changes_df.columns)
            ),
            MONTH_KEYS,
        ) as affected_keys,
    ):
        tables = [orders.table, payments.table]
        num_buckets = orders.table.current().buckets
        existing_df = stored.read_keys(affected_keys, internal=True)
        affected_buckets = order_keys.buckets("order_id", num_buckets)
        if (
            len(affected_buckets) < num_buckets
            and existing_df.filter(isnull(SUBTOTALS)).isEmpty()
        ):
            orders_df, payments_df = (
                table.read_buckets(affected_buckets, num_buckets) for table in tables
            )
        else:
            (orders_df, payments_df), _ = read_for_joins(tables, "order_id")
            existing_df = existing_df.limit(0)
        month_filter = partition_filter_sql(
            MONTH_KEYS, collect_partition_paths(affected_keys.rows, MONTH_KEYS)
        )
        recomputed_df = curated.sales_subtotals(
            orders_df.filter(month_filter), payments_df, num_buckets
        )
        unchanged_df = existing_df.select(*MONTH_KEYS, inline(SUBTOTALS)).filter(
            ~col("bucket").isin(affected_buckets)
        )
        yield affected_keys, curated.sales_from_subtotals(
            recomputed_df.unionByName(unchanged_df)
        )


def _union_column(column: str, *dfs: DataFrame) -> DataFrame:
    return union_all(df.select(column) for df in dfs)
