"""Person-level analytics. A person is a `customer_unique_id` and may have several accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    count,
    explode,
    first,
    lit,
    make_date,
    try_divide,
)

from lakewarden.commerce import ACCOUNTS
from lakewarden.functions.times import calendar_months_between
from lakewarden.model import MONTH_KEYS
from lakewarden.operators.cleaning import filter_not_null
from lakewarden.operators.components import connected_components
from lakewarden.operators.joins import lookup_join
from lakewarden.plans.curated import account_totals
from lakewarden.sources.scratch import materialize


def person_orders_summary(
    customers: DataFrame, orders: DataFrame, payments: DataFrame
) -> DataFrame:
    """Aggregate orders and spend across each person's accounts, with mean spend per paid order."""
    accounts = customers.join(account_totals(orders, payments), "customer_id", "left")
    return (
        accounts.fillna(0, ["total_orders", "paid_orders"])
        .groupBy("customer_unique_id")
        .agg(
            count("*").alias("accounts"),
            F.sum("total_orders").alias("total_orders"),
            F.sum("paid_orders").alias("paid_orders"),
            F.sum("total_spent").alias("total_spent"),
            try_divide(F.sum("total_spent"), F.sum("paid_orders")).alias(
                "spend_per_order"
            ),
            F.min("first_purchase").alias("first_purchase"),
            F.max("last_purchase").alias("last_purchase"),
        )
    )


def cohort_retention(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute the share of each first-purchase-month cohort that bought again N months later."""
    # collect_set stays small: it holds one entry per calendar month, regardless of order count.
    activity = (
        lookup_join(
            orders,
            customers.select("customer_id", "customer_unique_id"),
            ["customer_id"],
        )
        .groupBy("customer_unique_id")
        .agg(collect_set(make_date(*MONTH_KEYS, lit(1))).alias("months"))
        .select(
            array_min("months").alias("cohort_month"), explode("months").alias("month")
        )
        .groupBy(
            "cohort_month",
            calendar_months_between("cohort_month", "month").alias("months_since"),
        )
        .agg(count("*").alias("active_persons"))
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    return activity.withColumn(
        "cohort_persons", first("active_persons").over(cohort_window)
    ).withColumn("retention", col("active_persons") / col("cohort_persons"))


def resolve_identities(raw: DataFrame) -> DataFrame:
    """Assign each account to a group of accounts transitively linked by shared person IDs.

    Every raw row, including superseded ones, links an account to a person ID. Only accounts seen
    with multiple person IDs can merge groups, so only they enter the connected components search.
    """
    links = materialize(
        filter_not_null(raw, ACCOUNTS.required)
        .selectExpr("customer_id", "customer_unique_id AS node")
        .distinct()
    )
    min_person_ids = links.groupBy("customer_id").agg(
        F.min("node").alias("left"), count("*").alias("n")
    )
    edges = lookup_join(links, min_person_ids.filter("n > 1"), ["customer_id"])
    components = connected_components(edges.selectExpr("left", "node AS right"))
    labeled_links = lookup_join(links, components, ["node"], "left").selectExpr(
        "customer_id", "node", "coalesce(component, node) AS component"
    )
    members = labeled_links.select("customer_id", "component").distinct()
    account_counts = members.groupBy("component").agg(
        F.min("customer_id").alias("group_id"), count("*").alias("group_accounts")
    )
    person_counts = components.groupBy("component").agg(
        count("*").alias("group_person_ids")
    )
    groups = account_counts.join(person_counts, "component", "left").fillna(
        1, ["group_person_ids"]
    )
    return lookup_join(members, groups, ["component"]).drop("component")
