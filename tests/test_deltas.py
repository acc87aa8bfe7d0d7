"""Tests that uploads update curated datasets and reports incrementally, for affected keys only."""

from __future__ import annotations

import random
from datetime import date
from pathlib import Path

import pytest

from lakewarden.commerce import (
    CUSTOMER_ORDERS_SUMMARY,
    CUSTOMERS,
    ENTITIES,
    ORDER_DETAILS_ENRICHED,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REPORT_DATASETS,
    SALES_METRICS,
)
from lakewarden.jobs import corrections, curated, reporting, updates
from lakewarden.jobs.processed import land
from lakewarden.jobs.refresh import refresh_lake, refresh_table
from lakewarden.operators import keysets
from lakewarden.sources.export import ExportReader
from lakewarden.sources.versioned import VersionedTable
from tests import exports
from tests.compare import assert_rows_equal, collect_rows
from tests.helpers import RUN_DATE, get_changed_month_buckets, make_raw_df, unreadable
from tests.shop import ingest_uploads, assert_equals_rebuild, put_load, make_upload


@pytest.fixture
def recomputed(shop, buckets, monkeypatch):
    """Refresh the lake, disable full rebuilds, and record recomputed keys per curated dataset."""
    refresh_lake(shop, RUN_DATE)
    keys_by_dataset = {}
    original_replace_keys = VersionedTable.replace_keys

    def replace_keys_spy(table, affected_keys, *args, **kwargs):
        if table.dataset.layer == "curated":
            keys_by_dataset[table.dataset] = set(collect_rows(affected_keys.rows))
        original_replace_keys(table, affected_keys, *args, **kwargs)

    monkeypatch.setattr(VersionedTable, "replace_keys", replace_keys_spy)
    monkeypatch.setattr(curated, "build_dataset", None)
    return keys_by_dataset


def test_new_payment_updates_only_rows_derived_from_its_order(shop, recomputed):
    order_details = shop.table(ORDER_DETAILS_ENRICHED)
    previous_version = order_details.current()
    irrelevant_uploads = (
        make_upload(ORDERS, RUN_DATE, "o3,c2,delivered,2018-02-10 08:00:00,,,,")
        | make_upload(PRODUCTS, RUN_DATE, "p1,toys,11,,,,,,")
        | make_upload(PAYMENTS, RUN_DATE, "o2,1,wallet,2,50.00")
    )
    ingest_uploads(
        shop, make_upload(PAYMENTS, RUN_DATE, "o1,3,card,1,5") | irrelevant_uploads
    )

    assert recomputed == {
        ORDER_DETAILS_ENRICHED: {("o1",)},
        CUSTOMER_ORDERS_SUMMARY: {("c1",)},
        SALES_METRICS: {(2018, 1)},
    }
    changes = collect_rows(
        order_details.read_changes(
            order_details.change_sets_since(previous_version.number)
        )
    )
    assert_rows_equal(
        [(row[3], *row[-2:]) for row in changes], [("p1", 2, 3), ("p2", 2, 3)]
    )
    assert set(previous_version.folders) < set(order_details.current().folders)
    assert (
        len(get_changed_month_buckets(previous_version, order_details.current())) == 1
    )
    assert_equals_rebuild(shop)


def test_update_handles_changed_order_customer_and_month_and_late_arriving_parents(
    shop, recomputed
):
    next_day = date(2026, 4, 4)
    upload_files = (
        make_upload(ORDERS, next_day, "o3,c4,shipped,2017-12-01,,,,")
        | make_upload(CUSTOMERS, next_day, "c9,u9,1,x,SP")
        | make_upload(PRODUCTS, next_day, "p2,books,,,,,,,")
        | make_upload(ORDER_ITEMS, next_day, "o2,1,unknown,s2,,50,0")
    )
    ingest_uploads(shop, upload_files, next_day)
    assert recomputed == {
        CUSTOMER_ORDERS_SUMMARY: {("c2",), ("c4",), ("c9",)},
        ORDER_DETAILS_ENRICHED: {("o1",), ("o2",), ("o3",)},
        SALES_METRICS: {(2018, 2), (2017, 12)},
    }
    assert (
        shop.table(CUSTOMER_ORDERS_SUMMARY)
        .read()
        .filter("customer_id = 'c2'")
        .isEmpty()
    )
    assert_equals_rebuild(shop, next_day)

    recomputed.clear()
    ingest_uploads(shop, {}, date(2026, 4, 5))
    assert not recomputed
    assert_equals_rebuild(shop, date(2026, 4, 5))


def test_monthly_sales_update_reads_only_affected_order_bucket(shop, buckets):
    spark = shop.spark
    sales = shop.table(SALES_METRICS)
    input_entities = (ORDERS, PAYMENTS)
    put_load(shop, ORDERS, RUN_DATE, [f"n{i},c1,,2018-01-20,,,," for i in range(20)])
    put_load(shop, PAYMENTS, RUN_DATE, [f"n{i},1,card,1,{2**i}" for i in range(20)])
    for entity in input_entities:
        refresh_table(shop, entity, RUN_DATE)
    curated.build_dataset(spark, SALES_METRICS, shop.processed, shop.curated)

    def upsert_payment(order_id, amount):
        payment_df = make_raw_df(
            spark, PAYMENTS, [(order_id, "2", "card", "1", amount, RUN_DATE)]
        )
        updates.upsert_raw_rows(shop, PAYMENTS, payment_df, order_id, RUN_DATE)

    def assert_sales_match_rebuild():
        input_dfs = (shop.table(entity.processed).read() for entity in input_entities)
        assert_rows_equal(
            sales.read(), curated.BUILD_SPECS[SALES_METRICS].plan(*input_dfs)
        )

    upsert_payment("n0", "0.5")
    bucket_dir = (
        f"key_bucket={spark.sql('SELECT pmod(hash(?), ?)', ['n0', buckets]).first()[0]}"
    )
    data_files = Path(shop.processed).glob("*/table_version=*/**/*.parquet")
    with unreadable(path for path in data_files if path.parent.name != bucket_dir):
        curated.update_dataset(spark, SALES_METRICS, shop.processed, shop.curated)
    assert_sales_match_rebuild()

    # A month stored without its subtotals is re-aggregated from all buckets.
    sales.overwrite(sales.read(), notes=sales.current().notes)
    upsert_payment("n1", "0.25")
    curated.update_dataset(spark, SALES_METRICS, shop.processed, shop.curated)
    assert_sales_match_rebuild()


def test_adversarial_uploads_and_withdrawal_match_full_rebuild(
    lake, hostile_export, buckets, monkeypatch
):
    export = ExportReader(lake.spark, hostile_export)
    land(lake, {entity: export.raw(entity) for entity in ENTITIES}, "all")
    refresh_lake(lake, RUN_DATE)
    monkeypatch.setattr(curated, "build_dataset", None)
    monkeypatch.setattr(keysets, "BROADCAST_BYTES", 0)
    tables = exports.generate_adversarial_tables(seed=1)
    ingest_uploads(lake, dict(random.Random(2).sample(tables["upload_files"], 40)))
    corrections.withdraw(
        lake, ENTITIES, max(row[-1] for row in tables["raw_orders"]), RUN_DATE
    )
    assert_equals_rebuild(lake)


def test_reports_do_not_scan_source_data_files(shop):
    def publish_and_check():
        with unreadable(Path(shop.processed).glob("*/table_version=*/**/*.parquet")):
            for dataset in REPORT_DATASETS:
                reporting.publish_report(shop, dataset, RUN_DATE, refresh=True)
        for dataset, report in reporting.REPORTS.items():
            expected_df = report.scanned(shop.table(report.source.processed).read())
            assert_rows_equal(
                shop.table(dataset).read().select(expected_df.columns), expected_df
            )

    new_rows = {
        CUSTOMERS: [("c7", "u7", RUN_DATE), ("c1", "u9", RUN_DATE)],
        ORDERS: [
            ("o1", "c1", "", "9999-12-31 23:59:59.999999", RUN_DATE),
            ("o8", "c", RUN_DATE),
        ],
    }
    for entity in new_rows:
        refresh_table(shop, entity, RUN_DATE)
    publish_and_check()
    for entity, rows in new_rows.items():
        land(shop, {entity: make_raw_df(shop.spark, entity, rows)}, "new")
        updates.upsert_raw_rows(
            shop, entity, make_raw_df(shop.spark, entity, rows), "new", RUN_DATE
        )
    publish_and_check()
