"""Tests that physical plans scale to large datasets."""

from __future__ import annotations

import re
from pathlib import Path

import pytest

from lakewarden.commerce import (
    CATEGORY,
    CURATED_DATASETS,
    CUSTOMERS,
    ENTITIES,
    ORDER_DETAILS_ENRICHED,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCT_CATEGORIES,
    PURCHASES,
)
from lakewarden.jobs.analyses import ANALYSES, AnalysisInputs
from lakewarden.jobs.curated import get_input_tables, build_dataset_plan
from lakewarden.jobs.processed import land
from lakewarden.jobs.refresh import refresh_lake
from lakewarden.operators.cleaning import clean
from lakewarden.parallel import parallel_map
from lakewarden.plans import curated, fulfilment, retention, sales
from lakewarden.queries.support import get_cleaned_tables, build_processed_lake
from lakewarden.sources.events import extract_storage_events
from lakewarden.sources.export import ExportReader
from lakewarden.streaming.events import gated
from tests.compare import assert_matches_sql
from tests.helpers import RUN_DATE, get_executed_plan, settings

# These settings make Spark plan small test inputs as it would large ones.
AT_SCALE_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.shuffle.partitions": "40",
    "spark.sql.maxMetadataStringLength": "2000",
}


@pytest.fixture
def at_scale(spark):
    with settings(spark, AT_SCALE_CONFIG):
        yield


def _get_scanned_columns(plan):
    return [
        re.findall(r"(\w+):", schema)
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]


def _raw(spark, entity, size, **values):
    """Build a cleaned DataFrame from SQL expressions over a row number, hashing IDs like real ones."""
    string_exprs = {
        name: f"string({values.get(name, 'NULL')})" for name in entity.columns
    }
    columns = (
        f"{f'md5({expr})' if name in entity.required else expr} AS {name}"
        for name, expr in string_exprs.items()
    )
    df = spark.range(size, numPartitions=16)
    return clean(
        df.selectExpr(*columns, "DATE '2026-01-01' AS ingestion_date"), entity, RUN_DATE
    )


@pytest.mark.parametrize("hot", ["order_id", "product_id"])
def test_skewed_join_key_is_split_across_tasks(spark, at_scale, hot):
    key_exprs = {"order_id": "id % 20000", "product_id": "id % 5000"}
    key_exprs[hot] = f"if(id % 3 = 0, 0, {key_exprs[hot]})"
    order_details = curated.order_details_per_item(
        _raw(spark, PURCHASES, 20_000, order_id="id", customer_id="id"),
        _raw(
            spark,
            ORDER_ITEMS,
            90_000,
            order_item_id="id",
            price="id",
            freight_value="1",
            **key_exprs,
        ),
        _raw(spark, PRODUCT_CATEGORIES, 5000, product_id="id", **{CATEGORY: "id % 9"}),
    )
    plan = get_executed_plan(sales.best_products_per_category(order_details))
    assert re.search(rf"SortMergeJoin\(skew=true\) \[coalesce\({hot}", plan)
    assert re.search(r"WindowGroupLimit .*Partial", plan)


def test_curated_jobs_join_bucketed_orders_without_shuffle(
    spark, hostile_export, buckets, at_scale
):
    lake = build_processed_lake(spark, hostile_export, *ENTITIES)
    for dataset in CURATED_DATASETS:
        df = build_dataset_plan(
            dataset, get_input_tables(spark, dataset, lake.processed)
        )
        plan = get_executed_plan(df)
        assert "SortMergeJoin [order_id" in plan and "Bucketed: true" in plan
        assert not re.search(r"Exchange hashpartitioning\((coalesce\()?order_id", plan)
        assert_matches_sql(df, dataset.name, hostile_export)
    order_payments = spark.table(lake.register(PAYMENTS.processed)).where(
        "order_id = 'o1'"
    )
    grouped = order_payments.groupBy("order_id").count()
    assert f"SelectedBucketsCount: 1 out of {buckets}" in get_executed_plan(grouped)


def test_hot_key_in_bucketed_table_uses_skew_join(lake, at_scale):
    skewed_exprs = {
        "order_id": "if(id % 3 = 0, 0, id % 20000)",
        "price": "id",
        "freight_value": "1",
    }
    for entity, size, values in (
        (PURCHASES, 20_000, {"order_id": "id", "customer_id": "id"}),
        (
            ORDER_ITEMS,
            90_000,
            {"order_item_id": "id", "product_id": "id % 5000", **skewed_exprs},
        ),
        (PRODUCT_CATEGORIES, 5000, {"product_id": "id"}),
        (PAYMENTS, 100, {"order_id": "id % 50 + 1", "payment_value": "1"}),
    ):
        lake.table(entity.processed).overwrite(
            _raw(lake.spark, entity, size, **values), buckets=16
        )
    inputs = get_input_tables(lake.spark, ORDER_DETAILS_ENRICHED, lake.processed)
    plan = get_executed_plan(
        build_dataset_plan(ORDER_DETAILS_ENRICHED, inputs).groupBy().sum("price")
    )
    assert re.search(r"SortMergeJoin\(skew=true\) \[coalesce\(order_id", plan)


def test_deduplication_partially_aggregates_before_single_shuffle(spark, sample_export):
    plan = get_executed_plan(*get_cleaned_tables(spark, sample_export, ORDER_ITEMS))
    assert plan.count("Exchange ") == 1
    assert plan.index("Exchange ") < plan.index("partial_min")


def test_cleaning_pushes_down_filters_and_prunes_columns(
    spark, sample_export, at_scale
):
    plan = get_executed_plan(*get_cleaned_tables(spark, sample_export, PURCHASES))
    assert _get_scanned_columns(plan) == [list(PURCHASES.raw.columns)]
    assert re.search(
        r"PushedFilters: \[.*IsNotNull\(order_id\).*IsNotNull\(customer_id\)", plan
    )


def test_sales_metrics_scan_only_key_and_amount_columns(lake, sample_export, at_scale):
    tables = [lake.table(entity.processed) for entity in (ORDERS, PAYMENTS)]
    for table, df in zip(
        tables, get_cleaned_tables(lake.spark, sample_export, ORDERS, PAYMENTS)
    ):
        table.overwrite(df)
    plan = get_executed_plan(curated.sales_metrics(*(table.read() for table in tables)))
    assert _get_scanned_columns(plan) == [["order_id"], ["order_id", "payment_value"]]
    assert plan.count("Exchange ") == 3 and "distinct" not in plan


def test_order_details_enriched_scans_each_table_once(spark, sample_export, at_scale):
    tables = get_cleaned_tables(
        spark, sample_export, PURCHASES, ORDER_ITEMS, PRODUCT_CATEGORIES, PAYMENTS
    )
    plan = get_executed_plan(curated.order_details_enriched(*tables))
    assert len(_get_scanned_columns(plan)) == 4 and plan.count("Join") == 3


def test_read_months_prunes_other_partitions(lake, sample_export):
    table = lake.table(ORDERS.processed)
    table.overwrite(*get_cleaned_tables(lake.spark, sample_export, ORDERS))
    expected_count = (
        table.read().where("order_year * 100 + order_month IN (202512, 202601)").count()
    )
    for path in Path(table.path).rglob("*.parquet"):
        if not re.search("2025/order_month=12/|2026/order_month=1/", str(path)):
            path.write_bytes(b"spoiled by the test")
    assert len(table.read_months((2025, 12), (2026, 1)).collect()) == expected_count > 0


def test_retention_prunes_ingestion_date_partitions(lake, sample_export):
    loads = lake.loads(PAYMENTS)
    loads.append(ExportReader(lake.spark, sample_export).raw(PAYMENTS))
    plan = get_executed_plan(retention.apply_retention(loads.read(), 30, RUN_DATE))
    assert re.search(r"PartitionFilters: \[.*ingestion_date#\d+ > 2026-03-04", plan)


def test_micro_batch_filters_object_listing_before_shuffle(
    spark, sample_export, at_scale
):
    reader = ExportReader(spark, sample_export)
    with gated(extract_storage_events(reader.events()), reader.objects()) as decisions:
        plan_lines = get_executed_plan(decisions).splitlines()
    scan_index = next(
        i
        for i, line in enumerate(plan_lines)
        if re.search("FileScan.*version_id", line)
    )
    downstream_ops = (
        line
        for line in reversed(plan_lines[:scan_index])
        if re.search("Join|Exchange", line)
    )
    assert re.search("BroadcastHashJoin.*LeftSemi", next(downstream_ops))


def test_exact_median_does_not_buffer_entire_groups(spark, sample_export):
    plan = get_executed_plan(
        fulfilment.delivery_performance(
            *get_cleaned_tables(spark, sample_export, CUSTOMERS, ORDERS)
        )
    )
    assert not re.search("percentile|median\\(|collect_list", plan)


def test_analyses_avoid_python_workers_cross_joins_and_broadcasts(
    lake, data_root, at_scale
):
    reader = ExportReader(lake.spark, str(data_root / "sf0.001"))
    land(lake, {entity: reader.raw(entity) for entity in ENTITIES}, "all")
    refresh_lake(lake, RUN_DATE)
    inputs = AnalysisInputs(lake, RUN_DATE)
    plans = parallel_map(
        lake.spark,
        ANALYSES.values(),
        lambda analysis: get_executed_plan(analysis(inputs)),
    )
    for name, plan in zip(ANALYSES, plans):
        assert not re.search("Python|Pandas|Cartesian|Broadcast", plan), name
