"""End-to-end tests from CSV files to reports, on a small dataset with hand-computed results."""

from __future__ import annotations

import json
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from lakewarden.commerce import (
    CUSTOMER_ORDERS_SUMMARY,
    CUSTOMERS,
    DATA_FRESHNESS,
    ENTITIES,
    ORDER_DETAILS_ENRICHED,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    SALES_METRICS,
)
from lakewarden.jobs import analyses, audits, reporting
from lakewarden.jobs.curated import build_dataset
from lakewarden.jobs.processed import rebuild_table
from lakewarden.jobs.refresh import (
    RefreshFailed,
    build_inventory,
    refresh_dataset,
    refresh_lake,
    refresh_processed_layer,
    count_rows_per_step,
)
from lakewarden.operators.cleaning import clean
from lakewarden.sources import catalog
from lakewarden.sources.export import ExportReader
from lakewarden.sources.versioned import TableNotFoundError
from lakewarden.streaming.arrivals import (
    refresh_curated_on_arrival,
    start_refresh_trigger,
)
from lakewarden.streaming.runner import await_all
from tests import exports
from tests.compare import assert_rows_equal, collect_rows
from tests.helpers import (
    RUN_DATE,
    list_data_files,
    failing_write_tasks,
    list_current_files,
    get_rewritten_folders,
    settings,
)
from tests.shop import put_load


def test_refresh_builds_and_registers_all_datasets(shop):
    refresh_lake(shop, RUN_DATE)

    def select(columns, table):
        return shop.spark.sql(f"SELECT {columns} FROM {shop.name}_{table}")

    assert_rows_equal(
        select(
            "customer_id, customer_zip_code_prefix, customer_city",
            "processed.customers",
        ),
        [
            (c, z, "REDACTED")
            for c, z in [("c1", "80"), ("c2", "02"), ("c3", "7"), ("c4", None)]
        ],
    )
    assert_rows_equal(
        select("order_id, payment_value", "processed.payments"),
        [("o1", 70.0), ("o1", 30.0), ("o2", 50.0), ("o4", 8.0), ("o5", 40.0)],
    )
    assert_rows_equal(
        select("*", "curated.customer_orders_summary"),
        [("c1", 2, 150.0, 50.0), ("c2", 1, None, None), ("c3", 1, 8.0, 8.0)],
    )
    assert_rows_equal(
        select("order_id, product_id, total_price", "curated.order_details_enriched"),
        [
            *[("o1", "p1", 70.0), ("o1", "p2", 30.0)] * 2,
            ("o2", "p1", 50.0),
            ("o3", "p2", 22.5),
        ],
    )
    assert_rows_equal(
        select("*", "curated.sales_metrics"),
        [
            (140.0, 2, 140 / 3, 2018, 1),
            (50.0, 1, 50.0, 2018, 2),
            (8.0, 1, 8.0, None, None),
        ],
    )
    assert_rows_equal(
        select("*", "reporting.customer_data_quality"), [(RUN_DATE, 4, 4, 0)]
    )
    assert_rows_equal(
        select("*", "reporting.data_freshness"), [(RUN_DATE, datetime(2018, 2, 10, 8))]
    )
    assert_rows_equal(
        select("*", "reporting.orders_volume"),
        [(2018, 1, 2), (2018, 2, 2), (None, None, 1)],
    )


def test_rerun_on_later_date_creates_no_duplicates(shop):
    raw_files_before = list_data_files(shop.raw)
    refresh_lake(shop, RUN_DATE)
    initial_inventory = collect_rows(build_inventory(shop))
    with settings(shop.spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        refresh_lake(shop, date(2026, 4, 4))
    assert_rows_equal(build_inventory(shop), initial_inventory)
    current_files = list_current_files(shop.table(CUSTOMERS.processed))
    assert {name.split("/")[1] for name in current_files} == {
        "ingestion_date=2026-04-04"
    }
    assert list_data_files(shop.raw) == raw_files_before


def test_rebuild_removes_stale_month_partitions(shop):
    refresh_lake(shop, RUN_DATE)
    updated_orders = ["o2,c1,canceled,2018-03-01,,,,", "o3,c2,shipped,2018-03-02,,,,"]
    put_load(shop, ORDERS, "2026-04-02", updated_orders)
    refresh_lake(shop, RUN_DATE)
    for dataset in (ORDERS.processed, SALES_METRICS):
        assert not any(
            "order_month=2/" in name for name in list_current_files(shop.table(dataset))
        )


def test_processed_layer_stores_only_masked_locations(shop):
    table = rebuild_table(shop.spark, CUSTOMERS, shop.raw, shop.processed, RUN_DATE)
    for name in list_data_files(table.path):
        columns = pq.ParquetFile(f"{table.path}/{name}").read().to_pydict()
        assert set(columns["customer_city"]) == {"REDACTED"}
        assert all(len(code or "") <= 2 for code in columns["customer_zip_code_prefix"])


def test_masking_check_detects_unmasked_stored_rows(shop):
    raw_df = shop.loads(CUSTOMERS).read()
    shop.table(CUSTOMERS.processed).overwrite(raw_df)
    audit_df = audits.check_masking(shop, CUSTOMERS, raw_df).filter(
        "layer = 'processed'"
    )
    assert_rows_equal(audit_df.select("rows_checked", "exposed_rows"), [(7, 6), (7, 5)])


def test_stored_tables_are_reconciled_with_raw_loads(shop):
    refresh_lake(shop, RUN_DATE)
    put_load(shop, ORDERS, "2026-04-02", ["o1,c1,canceled,,,,,", "o7,c1,created,,,,,"])
    products = shop.table(PRODUCTS.processed)
    cleaned_df = clean(shop.loads(PRODUCTS).read(), PRODUCTS)
    products.overwrite(cleaned_df.union(cleaned_df.replace("p2", "p3")))

    table_name = analyses.publish_analysis(shop, "rebuild_differences", RUN_DATE)
    assert_rows_equal(
        shop.spark.table(table_name),
        [
            ("customers", 4, 0, 0, 0, 0),
            ("products", 1, 0, 1, 0, 1),
            ("orders", 4, 1, 0, 1, 0),
            ("order_items", 5, 0, 0, 0, 0),
            ("payments", 5, 0, 0, 0, 0),
        ],
    )


def test_payment_lineage_reconciles_raw_loads_with_revenue(shop):
    put_load(shop, PAYMENTS, "2026-04-02", ["o2,1,card,2,55.00", "o9,1,card,1,3.00"])
    refresh_lake(shop, RUN_DATE)
    lineage_df = shop.spark.table(
        analyses.publish_analysis(shop, "payment_lineage", RUN_DATE)
    )
    assert_rows_equal(
        lineage_df,
        [
            (date(2026, 4, 1), 207.0, 148.0, 0.0, 148.0),
            (date(2026, 4, 2), 58.0, 58.0, 3.0, 55.0),
        ],
    )
    revenue_df = shop.table(SALES_METRICS).read().selectExpr("sum(total_revenue)")
    assert_rows_equal(lineage_df.selectExpr("sum(published_amount)"), revenue_df)


def test_workflow_stops_at_failed_step_and_can_be_restarted(shop):
    reversed_header = ",".join(reversed(list(ORDERS.columns)))
    put_load(shop, ORDERS, "2026-04-02", [",,,,,,c1,o7"], header=reversed_header)
    with pytest.raises(RefreshFailed) as exc_info:
        refresh_processed_layer(shop, RUN_DATE)
    assert list(exc_info.value.failed) == ["orders"]
    assert exc_info.value.skipped == ["order_items", "payments"]
    built_tables = [
        entity.name
        for entity in ENTITIES
        if not shop.table(entity.processed).is_blank()
    ]
    assert built_tables == ["customers", "products"]

    put_load(shop, ORDERS, "2026-04-02", ["o7,c1,,,,,,"])
    refresh_processed_layer(shop, RUN_DATE)
    assert_rows_equal(
        count_rows_per_step(shop),
        [
            ("customers", 1, 7, 4),
            ("products", 2, 4, 2),
            ("orders", 3, 9, 6),
            ("order_items", 4, 9, 5),
            ("payments", 5, 10, 5),
        ],
    )


def test_failure_skips_only_downstream_datasets(shop):
    refresh_lake(shop, RUN_DATE)
    summary_files = list_data_files(shop.table(CUSTOMER_ORDERS_SUMMARY).path)
    put_load(shop, CUSTOMERS, "2026-04-03", ["x,y,z,v,w"], header="a,b,c,d,e")
    put_load(shop, ORDERS, "2026-04-03", ["o8,c1,created,2018-05-01,,,,"])
    with pytest.raises(RefreshFailed) as exc_info:
        refresh_lake(shop, RUN_DATE)
    assert list(exc_info.value.failed) == ["customers"]
    assert exc_info.value.skipped == [
        "customer_orders_summary",
        "customer_data_quality",
    ]
    assert list_data_files(shop.table(CUSTOMER_ORDERS_SUMMARY).path) == summary_files
    assert shop.table(CUSTOMERS.processed).read().count() == 4
    assert_rows_equal(
        shop.table(DATA_FRESHNESS).read(), [(RUN_DATE, datetime(2018, 5, 1))]
    )


def test_readers_and_jobs_see_last_committed_version_after_failed_write(shop):
    refresh_lake(shop, RUN_DATE)
    inventory = collect_rows(build_inventory(shop))
    files_before = (list_data_files(shop.processed), list_data_files(shop.curated))
    put_load(shop, ORDERS, "2026-04-03", ["o8,c1,created,2018-05-01,,,,"])
    with failing_write_tasks("orders"), pytest.raises(RefreshFailed):
        refresh_lake(shop, RUN_DATE, [ORDERS])
    assert (
        list_data_files(shop.processed),
        list_data_files(shop.curated),
    ) == files_before
    for dataset in (SALES_METRICS, DATA_FRESHNESS):
        refresh_dataset(shop, dataset, RUN_DATE)
    assert_rows_equal(build_inventory(shop), inventory)

    refresh_lake(shop, RUN_DATE, [ORDERS])
    assert ("orders", "processed", 6, None) in collect_rows(build_inventory(shop))


def test_uploads_propagate_to_curated_layer_and_restart_catches_up(shop, tmp_path):
    def upload_and_refresh(upload_id, entity, line):
        key = f"{entity.name}/ingestion_date=2026-04-03/{upload_id}.csv"
        content = line and f"{','.join(entity.columns)}\n{line}"
        path = tmp_path / "upload_files.parquet" / f"{upload_id}.parquet"
        exports.write_table(path, "upload_files", [(key, content)])
        uploads_df = ExportReader(shop.spark, str(tmp_path)).upload_stream()
        refresh_curated_on_arrival(shop, uploads_df, RUN_DATE)

    refresh_lake(shop, RUN_DATE)
    initial_files = list_data_files(shop.processed), list_data_files(shop.curated)
    upload_and_refresh(9, CUSTOMERS, "")
    assert (
        list_data_files(shop.processed),
        list_data_files(shop.curated),
    ) == initial_files
    upload_and_refresh(0, PRODUCTS, "p9,late,,,,,,,")
    with failing_write_tasks("sales_metrics"), pytest.raises(RefreshFailed):
        upload_and_refresh(1, PAYMENTS, "o3,1,card,1,22.50")
    files_before = list_data_files(str(tmp_path / "lake"))
    upload_and_refresh(2, ORDERS, "")
    rewritten_folders = get_rewritten_folders(
        files_before, list_data_files(str(tmp_path / "lake"))
    )
    assert {folder.split("/")[1] for folder in rewritten_folders} == {
        "sales_metrics",
        "upload_receipts",
    }

    incremental_inventory = collect_rows(build_inventory(shop))
    assert ("sales_metrics", "curated", 3, 220.5) in incremental_inventory
    refresh_lake(shop, RUN_DATE)
    assert_rows_equal(build_inventory(shop), incremental_inventory)


def _write_arrival_events(folder, batch_id, sizes):
    """Write a raw bucket listing with the given object sizes and a synthetic event per object."""
    now = datetime(2026, 4, 3, batch_id)
    objects = [
        (f"{key}-{batch_id}", "lake-raw", key, size, now) for key, size in sizes.items()
    ]
    envelope = {"source": "aws.s3", "detail-type": "Object Created"}
    details = {
        key: {"bucket": {"name": "lake-raw"}, "object": {"key": key}} for key in sizes
    }
    events = [
        (key, now, json.dumps({**envelope, "detail": details[key]})) for key in sizes
    ]
    for table, rows in (("lake_objects", objects), ("bus_events", events)):
        exports.write_table(
            folder / f"{table}.parquet" / f"{batch_id}.parquet", table, rows
        )


def test_upload_event_rebuilds_table_and_downstream_datasets(shop, tmp_path):
    reader = ExportReader(shop.spark, str(tmp_path / "bus"))
    root = str(tmp_path / "lake")
    refresh_lake(shop, RUN_DATE)
    put_load(shop, PRODUCTS, "2026-04-03", ["p9,late,,,,,,,"])
    files_before = list_data_files(root)

    def refresh_and_get_rebuilt_tables():
        await_all(
            start_refresh_trigger(shop, reader.event_stream(), reader.objects, RUN_DATE)
        )
        return {
            folder.split("/")[1]
            for folder in get_rewritten_folders(files_before, list_data_files(root))
        }

    _write_arrival_events(
        tmp_path / "bus", 0, {"orders/empty.csv": 0, "scripts/job.py": 9}
    )
    assert refresh_and_get_rebuilt_tables() == set()
    _write_arrival_events(
        tmp_path / "bus", 1, {"products/ingestion_date=2026-04-03/load.csv": 9}
    )
    assert refresh_and_get_rebuilt_tables() == {"products", "order_details_enriched"}
    order_lines_df = shop.table(ORDER_DETAILS_ENRICHED).read()
    assert order_lines_df.filter("product_category_name = 'late'").count() == 1


def test_curated_job_fails_without_processed_tables(shop):
    with pytest.raises(TableNotFoundError):
        build_dataset(shop.spark, SALES_METRICS, shop.processed, shop.curated)


def test_report_is_overwritten_only_with_refresh_flag(shop):
    rebuild_table(shop.spark, ORDERS, shop.raw, shop.processed)
    table_name = reporting.publish_report(shop, DATA_FRESHNESS, RUN_DATE)
    with pytest.raises(reporting.ReportExists):
        reporting.publish_report(shop, DATA_FRESHNESS, date(2026, 4, 4))
    assert shop.spark.table(table_name).first().report_date == RUN_DATE
    reporting.publish_report(shop, DATA_FRESHNESS, date(2026, 4, 4), refresh=True)
    assert_rows_equal(
        shop.spark.table(table_name).select("report_date"), [(date(2026, 4, 4),)]
    )
    assert all(
        file.endswith(".snappy.parquet") for file in list_data_files(shop.reporting)
    )


def test_report_cannot_overwrite_access_trail(lake):
    with pytest.raises(ValueError, match="one of the lake's own jobs"):
        reporting.publish(lake, "access_trail", lake.spark.range(1), refresh=True)


def test_registered_table_hides_columns_and_is_external(shop):
    table = rebuild_table(shop.spark, ORDERS, shop.raw, shop.processed)
    files_before = list_data_files(table.path)
    table_name = shop.register(ORDERS.processed)
    with pytest.raises(Exception, match="UNRESOLVED_COLUMN"):
        shop.spark.sql(f"SELECT order_approved_at FROM {table_name}")
    assert ("classification", "internal") in collect_rows(
        shop.spark.sql(f"SHOW TBLPROPERTIES {table_name}")
    )
    catalog.unregister_table(shop.spark, table_name)
    assert not shop.spark.catalog.tableExists(table_name)
    assert list_data_files(table.path) == files_before


def test_register_does_not_drop_managed_table_with_same_name(shop):
    table_name = catalog.quoted(shop.database("processed"), "orders")
    shop.spark.range(3).write.saveAsTable(table_name)
    rebuild_table(shop.spark, ORDERS, shop.raw, shop.processed)
    with pytest.raises(ValueError, match="not an external table"):
        shop.register(ORDERS.processed)
    assert shop.spark.table(table_name).count() == 3


def test_quarantine_stores_full_records_and_is_overwritten_on_rerun(shop):
    raw_dfs = {entity: shop.loads(entity).read() for entity in ENTITIES}
    for _ in range(2):
        table = audits.quarantine_rejected_rows(shop, raw_dfs)
    assert table.path.startswith(shop.raw)
    assert table.read().count() == 12
    rejected_row = (
        table.read().filter("reason = 'unreadable' AND table_name = 'payments'").first()
    )
    assert rejected_row.record == dict(
        zip(PAYMENTS.columns, ["o5", "2", "card", "1", "NaN"])
    )
