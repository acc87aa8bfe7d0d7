"""Privacy audits for masking compliance, re-identification risk and inactive customers."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    greatest,
    lit,
)

from lakewarden.commerce import ACCOUNTS, PURCHASED_AT, ZIP
from lakewarden.functions.times import utc_date
from lakewarden.model import LOAD_DATE, Entity
from lakewarden.operators.cleaning import deduplicate_by_key, filter_valid_rows
from lakewarden.operators.joins import union_all


def masking_compliance(layers: Mapping[str, DataFrame], entity: Entity) -> DataFrame:
    """Count the rows that expose more than the mask allows, per layer and masked column."""
    exposed_counts = [
        count_if(mask.exposes(name)).alias(name) for name, mask in entity.masks.items()
    ]
    return union_all(
        df.agg(count("*").alias("rows_checked"), *exposed_counts)
        .unpivot("rows_checked", None, "column_name", "exposed_rows")
        .select(
            lit(layer).alias("layer"), "column_name", "rows_checked", "exposed_rows"
        )
        for layer, df in layers.items()
    )


def masked_group_sizes(customers: DataFrame, min_persons: int = 5) -> DataFrame:
    """Count accounts and persons per state and masked zip, and flag k-anonymity violations.

    Groups with fewer than `min_persons` persons are at risk of re-identification.
    """
    groups = customers.groupBy("customer_state", ZIP).agg(
        count("*").alias("accounts"),
        count_distinct("customer_unique_id").alias("persons"),
    )
    return groups.withColumn("at_risk", col("persons") < min_persons)


def dormant_persons(
    raw_customers: DataFrame, orders: DataFrame, run_date: date, idle_days: int = 365
) -> DataFrame:
    """Find persons inactive for at least `idle_days`, whose data may be due for erasure.

    Activity is a purchase on any of a person's accounts, or a load that contains one of them.
    """
    accounts = deduplicate_by_key(filter_valid_rows(raw_customers, ACCOUNTS), ACCOUNTS)
    last_purchases = orders.groupBy("customer_id").agg(
        F.max(utc_date(PURCHASED_AT)).alias("bought")
    )
    persons = (
        accounts.join(last_purchases, "customer_id", "left")
        .groupBy("customer_unique_id")
        .agg(
            count("*").alias("accounts"),
            F.max(greatest("bought", LOAD_DATE)).alias("last_activity"),
        )
    )
    with_idle_days = persons.withColumn(
        "idle_days", datediff(lit(run_date), "last_activity")
    )
    return with_idle_days.filter(col("idle_days") >= idle_days)
