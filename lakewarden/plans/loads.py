"""Track changes between loads, derived from the immutable raw layer.

Rows are first deduplicated to one per key and load, so the window partition for a key is bounded
by the number of loads, no matter how often the key was sent.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    explode,
    expr,
    get,
    lag,
    lead,
    lit,
    max_by,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    unix_date,
)

from lakewarden.commerce import CUSTOMERS, PURCHASED_AT, PURCHASES, ZIP
from lakewarden.functions.rows import explode_rows
from lakewarden.functions.times import utc_date
from lakewarden.model import LOAD_DATE, Entity
from lakewarden.operators.cleaning import (
    apply_masks,
    conform_to_schema,
    deduplicate_by_key,
    filter_valid_rows,
)

CLOSED_STATUSES = ("delivered", "canceled", "unavailable")
OPEN_STATUSES = ("created", "approved", "shipped")

# Sampling noise between two samples of the same distribution is about 1 / sqrt(rows).
_DRIFT_NOISE_FACTOR = 1.5
_DRIFT_TOLERANCE = 0.05


def loaded_by(raw: DataFrame, day: date) -> DataFrame:
    """Return the raw rows loaded on or before `day`."""
    return raw.filter(col(LOAD_DATE) <= day)


def loaded_after(raw: DataFrame, day: date) -> DataFrame:
    """Return the raw rows loaded after `day`."""
    return raw.filter(col(LOAD_DATE) > day)


def compute_freshness(raw: DataFrame, run_date: date) -> DataFrame:
    """Return one row with the load count, the latest load's size and age, and the longest gap."""
    per_load = raw.groupBy(LOAD_DATE).count()
    summary = per_load.agg(
        sort_array(collect_list(LOAD_DATE)).alias("days"),
        F.max(LOAD_DATE).alias("latest_load"),
        coalesce(max_by("count", LOAD_DATE), lit(0)).alias("latest_load_rows"),
    )
    gaps = transform("days", lambda day, index: datediff(day, get("days", index - 1)))
    return summary.select(
        lit(run_date).alias("report_date"),
        size("days").cast("bigint").alias("loads"),
        "latest_load",
        "latest_load_rows",
        datediff(lit(run_date), "latest_load").alias("days_since_load"),
        array_max(gaps).alias("longest_gap_days"),
    )


def change_counts(raw: DataFrame, entity: Entity) -> DataFrame:
    """Count the keys in each load that are new, changed or resent unchanged."""
    states = _with_previous_state(
        _deduplicate_per_load(raw, entity), entity, entity.attributes
    )
    return states.groupBy(LOAD_DATE).agg(
        count_if(col("previous").isNull()).alias("new_keys"),
        count_if(col("previous") != col("state")).alias("changed_keys"),
        count_if(col("previous") == col("state")).alias("resent_keys"),
    )


def amount_drift(raw: DataFrame, entity: Entity) -> DataFrame:
    """Measure each amount column's distribution drift per load, relative to all earlier loads.

    Values are binned on a log scale, with separate bins for negative and invalid values.
    `distance` is the total variation distance: the share of the load that would have to change
    bins to match the earlier loads. It is null for the first load. A load is flagged as `drifted`
    if the distance is well above the sampling noise for its size, for example after a change of
    currency unit or decimal separator.
    """

    def log_bin(name: str) -> Column:
        return expr(f"if({name} < 0, -1, floor(log2({name} + 1)))")

    bins = explode_rows(
        {"column_name": lit(name), "bin": log_bin(name)} for name in entity.amounts
    )
    by_bin = (
        conform_to_schema(raw, entity)
        .select(LOAD_DATE, bins)
        .groupBy(LOAD_DATE, "column_name", "bin")
    )

    def sum_counts(*partition_cols: str, prior_loads: bool) -> Column:
        window = Window.partitionBy("column_name", *partition_cols).orderBy(
            unix_date(LOAD_DATE)
        )
        frame = (Window.unboundedPreceding, -1) if prior_loads else (0, 0)
        return F.sum("count").over(window.rangeBetween(*frame))

    baseline_share = coalesce(sum_counts("bin", prior_loads=True), lit(0)) / sum_counts(
        prior_loads=True
    )
    excess_share = col("count") / sum_counts(prior_loads=False) - baseline_share
    distances = (
        by_bin.count()
        .withColumn("excess", excess_share)
        .groupBy("column_name", LOAD_DATE)
        .agg(
            F.sum("count").alias("raw_rows"),
            expr("sum(abs(excess) + excess) / 2 AS distance"),
        )
    )
    tolerance = _DRIFT_TOLERANCE + _DRIFT_NOISE_FACTOR / sqrt("raw_rows")
    return distances.withColumn("drifted", col("distance") > tolerance)


def order_status_changes(raw: DataFrame) -> DataFrame:
    """Count order status transitions between loads and compute their mean duration in days.

    A transition from a closed to an open status is flagged `reopened`, which suggests stale resends.
    """
    load_window = _load_order_window(PURCHASES)
    transitions = _deduplicate_per_load(raw, PURCHASES).select(
        lag("order_status").over(load_window).alias("from_status"),
        col("order_status").alias("to_status"),
        datediff(LOAD_DATE, lag(LOAD_DATE).over(load_window)).alias("days"),
    )
    changes = (
        transitions.filter("days IS NOT NULL AND NOT from_status <=> to_status")
        .groupBy("from_status", "to_status")
        .agg(count("*").alias("changes"), avg("days").alias("avg_days_between_loads"))
    )
    reopened = col("from_status").isin(*CLOSED_STATUSES) & col("to_status").isin(
        *OPEN_STATUSES
    )
    return changes.withColumn("reopened", coalesce(reopened, lit(False)))


def customer_history(raw: DataFrame) -> DataFrame:
    """Build a masked SCD Type 2 history of each account, using load dates as validity ranges.

    Masking is applied before change detection, so the history does not reveal that a hidden value
    changed. `valid_to` is exclusive, and null for the current version.
    """
    tracked_cols = ["customer_unique_id", ZIP, "customer_state"]
    masked = apply_masks(_deduplicate_per_load(raw, CUSTOMERS), CUSTOMERS.masks)
    versions = _with_previous_state(masked, CUSTOMERS, tracked_cols).filter(
        "NOT previous <=> state"
    )
    valid_to = lead(LOAD_DATE).over(_load_order_window(CUSTOMERS))
    return versions.select(
        "customer_id",
        col(LOAD_DATE).alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
        *tracked_cols,
    )


def order_report_history(raw: DataFrame) -> DataFrame:
    """Reconstruct the order volume and freshness metrics as of each load.

    To avoid cleaning the orders once per date, each order version is treated as valid from its
    load date until the next version's. Versions with the same validity interval are aggregated
    before being exploded across the load dates in that interval.
    """
    versions = _deduplicate_per_load(raw, PURCHASES).withColumn(
        "until", lead(LOAD_DATE).over(_load_order_window(PURCHASES))
    )
    intervals = versions.groupBy(LOAD_DATE, "until").agg(
        count("*").alias("orders"),
        count_if(col(PURCHASED_AT).isNull()).alias("undated"),
        F.max(PURCHASED_AT).alias("latest"),
    )
    dates_in_interval = F.filter(
        "load_dates",
        lambda day: (day >= col(LOAD_DATE)) & coalesce(day < col("until"), lit(True)),
    )
    totals = (
        intervals.withColumn("load_dates", _load_dates(raw))
        .withColumn("report_date", explode(dates_in_interval))
        .groupBy("report_date")
        .agg(
            F.sum("orders").alias("total_orders"),
            F.sum("undated").alias("undated_orders"),
            F.max("latest").alias("latest_order_time"),
        )
    )
    report_dates = raw.select(col(LOAD_DATE).alias("report_date")).distinct()
    return report_dates.join(totals, "report_date", "left").fillna(
        0, ["total_orders", "undated_orders"]
    )


def late_order_arrivals(raw: DataFrame) -> DataFrame:
    """Count each load's new and late-arriving orders and compute their ingestion lag.

    An order is late if it was purchased before the previous load, which should have included it.
    """
    orders = deduplicate_by_key(
        filter_valid_rows(raw, PURCHASES),
        PURCHASES,
        also={"first_load": F.min(LOAD_DATE)},
    )
    daily_counts = orders.groupBy(
        "first_load", utc_date(PURCHASED_AT).alias("bought")
    ).count()
    previous_load = array_max(
        F.filter("load_dates", lambda day: day < col("first_load"))
    )
    with_lag = daily_counts.withColumn("load_dates", _load_dates(raw)).withColumns(
        {"lag": datediff("first_load", "bought"), "late": col("bought") < previous_load}
    )
    return with_lag.groupBy("first_load").agg(
        F.sum("count").alias("new_orders"),
        expr("sum(if(late, count, 0))").alias("late_orders"),
        expr("sum(lag * count) / sum(if(lag IS NULL, NULL, count))").alias(
            "avg_lag_days"
        ),
        F.max("lag").alias("max_lag_days"),
    )


def _deduplicate_per_load(raw: DataFrame, entity: Entity) -> DataFrame:
    return deduplicate_by_key(filter_valid_rows(raw, entity), entity, per_load=True)


def _load_order_window(entity: Entity) -> WindowSpec:
    return Window.partitionBy(*entity.key).orderBy(LOAD_DATE)


def _with_previous_state(
    df: DataFrame, entity: Entity, columns: Sequence[str]
) -> DataFrame:
    # Structs compare field by field and treat null fields as equal.
    states = df.withColumn("state", struct(*columns))
    return states.withColumn("previous", lag("state").over(_load_order_window(entity)))


def _load_dates(raw: DataFrame) -> Column:
    # Scalar subquery returning all load dates. The array stays small: at most one entry per day.
    return raw.select(LOAD_DATE).distinct().agg(collect_list(LOAD_DATE)).scalar()
