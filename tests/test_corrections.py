"""Tests that withdrawals, repairs, added columns and erasures are durable and safe to retry."""

from __future__ import annotations

import shutil
from datetime import date

import pytest

from lakewarden import directory
from lakewarden.access import DEFAULT_POLICY, ENGINEER, Grant, Policy
from lakewarden.commerce import CUSTOMERS, ORDER_ITEMS, ORDERS, PAYMENTS, SALES_METRICS
from lakewarden.jobs import (
    analyses,
    audits,
    corrections,
    erasure,
    processed,
    upserts,
    views,
)
from lakewarden.jobs.incremental import OrderLinesJob
from lakewarden.jobs.refresh import build_inventory, refresh_lake, refresh_table
from lakewarden.jobs.restore import restore_release
from lakewarden.sources import files
from lakewarden.sources.raw import RawLoads
from lakewarden.sources.tables import Table, collect_partition_paths
from lakewarden.streaming import loads
from lakewarden.streaming.runner import await_all
from tests.compare import assert_rows_equal, collect_rows
from tests.helpers import (
    RUN_DATE,
    SimulatedCrash,
    list_data_files,
    make_df,
    find_files_containing,
    make_raw_df,
    stopping_after,
    uploads,
)
from tests.shop import assert_equals_rebuild, put_load, make_upload

DAY_1, DAY_2 = date(2026, 4, 1), date(2026, 4, 2)


def _get_total_revenue(lake):
    return lake.table(SALES_METRICS).read().selectExpr("sum(total_revenue)").first()[0]


def _list_raw_files(lake):
    return {
        name: mtime
        for name, mtime in list_data_files(lake.raw).items()
        if name.endswith(".csv")
    }


def _count_mismatched_keys(lake):
    report_df = lake.spark.table(
        analyses.publish_analysis(lake, "rebuild_differences", RUN_DATE)
    )
    return report_df.selectExpr(
        "sum(different_keys + extra_keys + missing_keys)"
    ).first()[0]


def test_withdrawn_load_is_excluded_from_refreshes_and_streams(shop):
    put_load(
        shop, PAYMENTS, DAY_2, ["o1,1,card,1,700", "o2,1,card,2,50", "o3,7,card,1,9"]
    )
    refresh_lake(shop, RUN_DATE)
    await_all(loads.start_ingest(shop, PAYMENTS, RUN_DATE))
    raw_files = _list_raw_files(shop)
    for _ in range(2):
        assert_rows_equal(
            corrections.withdraw_load(shop, [PAYMENTS], DAY_2, RUN_DATE),
            [
                ("payments", "o1", 1, "reverted", DAY_1, 70.0),
                ("payments", "o2", 1, "unchanged", DAY_1, 50.0),
                ("payments", "o3", 7, "removed", None, None),
            ],
        )
    assert (
        _get_total_revenue(shop) == 198
        and _list_raw_files(shop) == raw_files
        and _count_mismatched_keys(shop) == 0
    )
    late_uploads_df = uploads(
        shop.spark, make_upload(PAYMENTS, DAY_2, "o1,1,card,1,700")
    )
    assert upserts.merge_uploads(
        shop, PAYMENTS, late_uploads_df, "late", RUN_DATE
    ).isEmpty()

    put_load(shop, PAYMENTS, "2026-03-01", ["o1,1,card,1,1"])
    await_all(loads.start_ingest(shop, PAYMENTS, RUN_DATE))
    assert (
        shop.table(PAYMENTS.processed)
        .read()
        .filter("payment_value IN (1, 9, 700)")
        .isEmpty()
    )


def test_replay_moves_repaired_rows_from_quarantine_to_lake(shop):
    decimal_comma_rows = [
        'o3,1,card,1,"22,5"',
        'o2,1,card,2,"55,00"',
        'o4,2,card,1,"1,250"',
    ]
    put_load(shop, PAYMENTS, DAY_2, decimal_comma_rows)
    put_load(shop, PAYMENTS, "2026-03-01", ['o1,1,card,1,"1,00"'])
    refresh_lake(shop, RUN_DATE)
    quarantine = audits.quarantine_active_loads(shop)
    raw_files = _list_raw_files(shop)
    rejected_count = quarantine.read().count()
    with stopping_after(corrections, "update_lake", calls=1):
        corrections.replay_quarantine(shop, RUN_DATE)
    for _ in range(2):
        assert_rows_equal(
            corrections.replay_quarantine(shop, RUN_DATE),
            [
                ("payments", "o3", 1, "inserted", None, 22.5),
                ("payments", "o2", 1, "updated", 50.0, 55.0),
            ],
        )
    assert quarantine.read().count() == rejected_count - 3
    assert audits.quarantine_active_loads(shop).read().count() == rejected_count - 3
    assert _get_total_revenue(shop) == 225.5 and _list_raw_files(shop) == raw_files


def test_added_column_propagates_to_later_refreshes_streams_and_sql(shop):
    header = ",".join(ORDER_ITEMS.columns)
    partition_path = f"order_items/ingestion_date={DAY_2}"
    upload_files = [
        (
            f"{partition_path}/new.csv",
            f"{header},channel\no1,1,p1,s1,,60,10,web\no1,2,p2,s1,,25,5,",
        ),
        (f"{partition_path}/old.csv", f"{header}\no8,1,p1,s1,,1,1,surplus"),
        (f"{partition_path}/other.csv", f"{header},colour\no9,1,p1,s1,,1,1,red"),
    ]
    uploads_df = uploads(shop.spark, dict(upload_files))
    await_all(loads.start_ingest(shop, ORDER_ITEMS, RUN_DATE))
    files_before = _list_raw_files(shop)
    with stopping_after(files, "publish_file", calls=2):
        corrections.add_column(
            shop, ORDER_ITEMS, "channel", uploads_df, "first", RUN_DATE
        )
    table_name = corrections.add_column(
        shop, ORDER_ITEMS, "channel", uploads_df, "first", RUN_DATE
    )
    assert shop.history(ORDER_ITEMS).read().count() == 12
    assert files_before.items() <= _list_raw_files(shop).items()

    def read_channels():
        directory.register_all(shop)
        return shop.spark.table(table_name).filter("channel > '' OR price = 1")[
            ["order_id", "channel"]
        ]

    assert_rows_equal(read_channels(), [("o1", "web"), ("o8", None)])
    await_all(loads.start_ingest(shop, ORDER_ITEMS, RUN_DATE))
    assert_rows_equal(read_channels(), [("o1", "web"), ("o8", None)])
    refresh_table(shop, ORDER_ITEMS, RUN_DATE)
    assert_rows_equal(read_channels(), [("o1", "web"), ("o8", None)])
    with pytest.raises(ValueError, match="must be a new name"):
        corrections.add_column(
            shop, ORDER_ITEMS, "price", uploads_df, "second", RUN_DATE
        )


def test_merges_quality_checks_and_existing_views_handle_added_column(shop):
    policy = Policy(
        [*DEFAULT_POLICY.grants, Grant("clerk", "raw", "payments", ["order_id"])]
    )
    refresh_table(shop, PAYMENTS, RUN_DATE)
    views.publish_views(shop, policy, [PAYMENTS.raw, PAYMENTS.processed])
    evolved_entity = PAYMENTS.with_column("channel")
    upload_files = make_upload(
        evolved_entity, DAY_2, "o7,1,card,1,7,web"
    ) | make_upload(PAYMENTS, DAY_2, "o8,1,card,1,8")
    corrections.add_column(
        shop, PAYMENTS, "channel", uploads(shop.spark, upload_files), "a", RUN_DATE
    )
    upload_files = make_upload(
        evolved_entity, DAY_2, "o9,1,card,1,9,app"
    ) | make_upload(PAYMENTS, DAY_2, "o8,1,card,1,80")
    upserts.merge_uploads(
        shop, PAYMENTS, uploads(shop.spark, upload_files), "b", RUN_DATE
    )

    for dataset, expected_count, expected_new_rows in (
        (PAYMENTS.raw, 12, [("7", "web"), ("8", None)]),
        (PAYMENTS.processed, 8, [(7.0, "web"), (80.0, None), (9.0, "app")]),
    ):
        df = views.read_as_role(shop, policy, ENGINEER, dataset)
        assert df.count() == expected_count
        assert_rows_equal(
            df.filter("order_id > 'o6'").select("payment_value", "channel"),
            expected_new_rows,
        )
    assert views.read_as_role(shop, policy, "clerk", PAYMENTS.raw).columns == [
        "order_id"
    ]
    await_all(loads.start_load_quality(shop, PAYMENTS))
    quality_df = shop.table(loads.define_quality_dataset(PAYMENTS)).read()
    assert_rows_equal(
        quality_df.select("ingestion_date", "raw_rows"), [(DAY_1, 10), (DAY_2, 2)]
    )


def test_interrupted_erasure_completes_on_retry_and_removes_all_copies(
    shop, buckets, monkeypatch
):
    put_load(shop, CUSTOMERS, "2026-03-01", ["c1,u3,1,a,SP"])
    put_load(shop, PAYMENTS, DAY_2, ["o1,3,card,1,junk"])
    refresh_lake(shop, RUN_DATE)
    audits.quarantine_active_loads(shop)
    analyses.publish_analysis(shop, "person_orders_summary", RUN_DATE)
    duplicates_table = analyses.publish_analysis(shop, "duplicate_keys", RUN_DATE)
    assert shop.spark.table(duplicates_table).count() == 6
    order_lines_job = OrderLinesJob(shop)
    await_all(
        loads.start_ingest(shop, CUSTOMERS, RUN_DATE),
        loads.start_incremental(order_lines_job),
    )
    upserts.merge_orders(
        shop, make_raw_df(shop.spark, ORDERS, [("o1", "c1", DAY_2)]), "fix"
    )
    redelivered = {
        CUSTOMERS: make_raw_df(shop.spark, CUSTOMERS, [("c1", "u1", "80010", RUN_DATE)])
    }
    with stopping_after(files, "write_text", calls=1):
        processed.land(shop, redelivered, "stopped")
    ids_to_erase = {"u1", "u3", "c1", "c3", "o1", "o2", "o4"}
    product_files = list_data_files(f"{shop.raw}/products")
    assert (
        sum(
            "/_work/" in str(path) for path in find_files_containing(shop, ids_to_erase)
        )
        >= 4
    )
    request_rows = [
        ("u1", DAY_1),
        ("u1", DAY_2),
        ("u2", date(2026, 5, 1)),
        ("c2", DAY_1),
        (None, DAY_1),
    ]
    requests_df = make_df(
        shop.spark, "customer_unique_id string, request_date date", request_rows
    )

    def delete_loads_and_crash(raw_loads, df, folders):
        for folder in folders:
            shutil.rmtree(f"{raw_loads.path}/{folder}")
        raise SimulatedCrash

    def delete_partitions_and_crash(table, df, **_):
        for partition_path in collect_partition_paths(df, table.dataset.partition_by):
            shutil.rmtree(f"{table.path}/{partition_path}")
        raise SimulatedCrash

    for crash_point in (
        (RawLoads, "replace_loads", delete_loads_and_crash),
        (Table, "overwrite_partitions", delete_partitions_and_crash),
    ):
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(*crash_point)
            erasure.erase_persons(shop, requests_df, RUN_DATE)
    report_df = erasure.erase_persons(shop, requests_df, RUN_DATE)
    assert_rows_equal(
        report_df.filter("layer = 'raw'").select(
            "dataset", "rows_before", "rows_after"
        ),
        [
            ("customers", 9, 4),
            ("orders", 8, 3),
            ("order_items", 9, 4),
            ("products", 4, 4),
            ("payments", 11, 5),
        ],
    )
    for delivery_id in ("stopped", "later"):
        processed.land(shop, redelivered, delivery_id)
    assert not find_files_containing(shop, ids_to_erase)
    assert_rows_equal(
        shop.spark.table(duplicates_table).select("key_id"), [("p1",), ("o5",)]
    )
    assert_equals_rebuild(shop)
    assert list_data_files(f"{shop.raw}/products") == product_files

    inventory_after_erasure = collect_rows(build_inventory(shop))
    rerun_report_df = erasure.erase_persons(shop, requests_df, RUN_DATE)
    assert (
        rerun_report_df.filter(
            "rows_before = rows_after AND erased_rows_left = 0"
        ).count()
        == 16
    )
    assert_rows_equal(build_inventory(shop), inventory_after_erasure)

    restore_release(shop, 1)
    restored_df = shop.spark.table(f"{shop.name}_processed.orders")
    assert_rows_equal(restored_df.groupBy("order_id").count(), [("o3", 1), ("o5", 1)])
