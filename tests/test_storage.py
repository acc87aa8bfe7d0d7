"""Tests for the raw layer, table merges and scratch storage, including crash recovery."""

from __future__ import annotations

import random
import shutil
from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame

from lakewarden.commerce import CUSTOMERS, ORDERS, PAYMENTS, SALES_METRICS
from lakewarden.jobs import incremental, processed, updates, upserts
from lakewarden.jobs.curated import build_dataset
from lakewarden.lake import Lake
from lakewarden.operators import keysets
from lakewarden.operators.cleaning import clean, filter_valid_rows
from lakewarden.sources import catalog, files, logs, merge, scratch
from lakewarden.sources.tables import IncompleteTableError, Table
from lakewarden.sources.versioned import VersionedTable
from tests.compare import assert_rows_equal, collect_rows
from tests.helpers import (
    RUN_DATE,
    SimulatedCrash,
    get_changed_month_buckets,
    list_data_files,
    failing_write_tasks,
    make_df,
    list_current_files,
    put_raw_file,
    make_raw_df,
    get_rewritten_folders,
    settings,
    stopping_after,
)

DAY_1 = date(2026, 3, 1)
DAY_2 = date(2026, 3, 2)
DAY_3 = date(2026, 3, 3)

STORED_ORDERS = [
    ("stays", "c", "created", "2026-01-10", DAY_1),
    ("moves", "c", "created", "2026-02-10", DAY_1),
    ("resent", "c", "created", "2026-03-10", DAY_1),
    ("bystander", "c", "created", "2026-03-11", DAY_1),
    ("spoiled", "c", "created", "2026-01-12", DAY_1),
]
NEW_ORDERS = [
    ("moves", "c", None, "2026-04-10", DAY_2),
    ("resent", "c", "created", "2026-03-10", DAY_2),
    ("spoiled", None, "canceled", "2026-01-12", DAY_2),
    ("undated", "c", "created", "soon", DAY_2),
]
TOUCHED_MONTHS = {f"order_year=2026/order_month={month}" for month in (2, 3, 4)} | {
    "order_year=__HIVE_DEFAULT_PARTITION__/order_month=__HIVE_DEFAULT_PARTITION__"
}
EXPECTED_ACTIONS = [
    ("stays", "kept"),
    ("moves", "updated"),
    ("resent", "updated"),
    ("bystander", "kept"),
    ("spoiled", "kept"),
    ("undated", "inserted"),
]


@pytest.mark.parametrize("single_line", [False, True])
def test_raw_layer_round_trips_arbitrary_text(lake, single_line):
    # Generate random text from characters that CSV readers and writers treat specially.
    rng = random.Random(5)
    line_breaks = "" if single_line else "\r\n\n"
    alphabet = f'a ,;""\'\\#\t{line_breaks}\x00\x1a\ufeff\u2028é😀'
    rows = [
        (
            *(
                "".join(rng.choices(alphabet, k=rng.randrange(5))) or None
                for _ in range(5)
            ),
            day,
        )
        for day in (DAY_1, DAY_2)
        for _ in range(1500)
    ]
    rows += [
        (*CUSTOMERS.columns, DAY_1),
        (*[None] * 5, DAY_1),
        (*["x" * 300_000] * 5, DAY_3),
    ]
    loads = lake.loads(replace(CUSTOMERS, single_line=single_line))
    loads.append(make_raw_df(lake.spark, CUSTOMERS, rows))
    assert_rows_equal(loads.read(), rows)


def test_large_single_line_csv_is_split_across_tasks(lake):
    lines = [",".join(PAYMENTS.columns), *(f"o{n},1,card,1,{n}" for n in range(20_000))]
    put_raw_file(lake, f"payments/ingestion_date={DAY_1}/large.csv", "\r\n".join(lines))
    loads = lake.loads(replace(PAYMENTS, single_line=True))
    with settings(lake.spark, {"spark.sql.files.maxPartitionBytes": "32k"}):
        assert loads.read().selectExpr("spark_partition_id()").distinct().count() > 10
        assert_rows_equal(loads.read(), lake.loads(PAYMENTS).read())
    with pytest.raises(Exception, match="payment_type holds a line break"):
        loads.append(
            make_raw_df(lake.spark, PAYMENTS, [("o", "1", "two\nlines", DAY_2)])
        )
    assert loads.read().count() == 20_000


def test_lake_path_supports_special_characters(spark, tmp_path):
    lake = Lake.at(spark, str(tmp_path / "it's a lake é"), name="awkward")
    processed.land(lake, {ORDERS: make_raw_df(spark, ORDERS, STORED_ORDERS)}, "first")
    processed.rebuild_table(spark, ORDERS, lake.raw, lake.processed)
    upserts.merge_orders(lake, make_raw_df(spark, ORDERS, NEW_ORDERS), "second")
    assert spark.table(lake.register(ORDERS.processed)).count() == len(EXPECTED_ACTIONS)


def test_delivery_is_idempotent_and_preserves_existing_files(lake):
    first_df = make_raw_df(lake.spark, PAYMENTS, [("a", DAY_1)])
    second_df = make_raw_df(
        lake.spark, PAYMENTS, [("b", DAY_1), ("c", DAY_2), ("d", DAY_3)]
    )
    processed.land(lake, {PAYMENTS: first_df}, "first")
    files_before = list_data_files(lake.raw)
    with stopping_after(files, "publish_file", calls=2):
        processed.land(lake, {PAYMENTS: second_df}, "second")
    for _ in range(2):
        processed.land(lake, {PAYMENTS: second_df}, "second")
    assert_rows_equal(lake.loads(PAYMENTS).read(), first_df.union(second_df))
    assert files_before.items() <= list_data_files(lake.raw).items()


def test_delivery_lands_exactly_once_after_crash_during_file_move(lake, monkeypatch):
    def copy_and_crash(_, staged, target):
        Path(target).parent.mkdir(parents=True)
        shutil.copy(staged, target)
        raise SimulatedCrash

    raw_df = make_raw_df(lake.spark, PAYMENTS, [("a", DAY_1), ("b", DAY_2)])
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(files, "publish_file", copy_and_crash)
        processed.land(lake, {PAYMENTS: raw_df}, "first")
    processed.land(lake, {PAYMENTS: raw_df}, "first")
    assert_rows_equal(lake.loads(PAYMENTS).read(), raw_df)


@pytest.mark.parametrize("name", ["", "..", "a/../../b", "_hidden"])
def test_unsafe_delivery_name_is_rejected(lake, name):
    raw_df = make_raw_df(lake.spark, ORDERS, STORED_ORDERS)
    with pytest.raises(ValueError, match="must be a letter or digit"):
        processed.land(lake, {ORDERS: raw_df}, name)
    with pytest.raises(ValueError, match="must be a letter or digit"):
        upserts.merge_orders(lake, raw_df, name)


def test_partition_discovery_is_idempotent(lake):
    loads = lake.loads(PAYMENTS)
    loads.append(make_raw_df(lake.spark, PAYMENTS, [("a,\n", DAY_1)]))
    table_name = catalog.register_loads(loads, lake.database("raw"))
    loads.append(make_raw_df(lake.spark, PAYMENTS, [("b", DAY_2)]))
    assert lake.spark.table(table_name).count() == 1
    for _ in range(2):
        catalog.discover_partitions(lake.spark, table_name)
        assert_rows_equal(lake.spark.table(table_name), loads.read())


@pytest.fixture
def orders(lake: Lake) -> VersionedTable:
    table = lake.table(ORDERS.processed)
    table.overwrite(clean(make_raw_df(lake.spark, ORDERS, STORED_ORDERS), ORDERS))
    return table


def _merge_and_check(lake: Lake) -> None:
    changes = upserts.merge_orders(
        lake, make_raw_df(lake.spark, ORDERS, NEW_ORDERS), "second"
    )
    result_df = upserts.with_merge_actions(lake, ORDERS, changes)
    expected_df = clean(
        make_raw_df(lake.spark, ORDERS, STORED_ORDERS + NEW_ORDERS), ORDERS
    )
    assert_rows_equal(result_df.drop("action"), expected_df)
    assert_rows_equal(result_df.select("order_id", "action"), EXPECTED_ACTIONS)


def test_merge_rewrites_only_affected_partitions_and_is_idempotent(lake, orders):
    version_before = orders.current()
    _merge_and_check(lake)
    version_after = orders.current()
    assert get_changed_month_buckets(version_before, version_after) == {
        f"{month}/key_bucket=0" for month in TOUCHED_MONTHS
    }
    _merge_and_check(lake)
    assert orders.current() == version_after


@pytest.mark.parametrize("markers", range(1, 5))
def test_merge_recovers_from_crash_at_any_marker(lake, orders, markers):
    with stopping_after(files, "write_text", calls=markers):
        _merge_and_check(lake)
    _merge_and_check(lake)


@pytest.fixture
def in_place(lake: Lake) -> Table:
    table = lake.table(replace(ORDERS.processed, versioned=False))
    table.overwrite(clean(make_raw_df(lake.spark, ORDERS, STORED_ORDERS), ORDERS))
    return table


def _upsert_and_check(table: Table) -> None:
    merge.upsert(
        table, clean(make_raw_df(table.spark, ORDERS, NEW_ORDERS), ORDERS), ORDERS.key
    )
    all_orders_df = make_raw_df(table.spark, ORDERS, STORED_ORDERS + NEW_ORDERS)
    assert_rows_equal(table.read(), clean(all_orders_df, ORDERS))


def test_in_place_upsert_rewrites_only_affected_partitions(in_place):
    files_before = list_data_files(in_place.path)
    _upsert_and_check(in_place)
    assert (
        get_rewritten_folders(files_before, list_data_files(in_place.path))
        == TOUCHED_MONTHS
    )
    assert not list(Path(in_place.path, "_staging").iterdir())


@pytest.mark.parametrize("markers", range(1, 9))
def test_in_place_upsert_recovers_from_crash_at_any_marker(in_place, markers):
    with stopping_after(files, "write_text", calls=markers):
        _upsert_and_check(in_place)
    _upsert_and_check(in_place)


def test_upsert_loses_no_data_after_crash_between_delete_and_move(
    in_place, monkeypatch
):
    def crash_during_commit(table, df, **_):
        shutil.rmtree(Path(table.path, "order_year=2026/order_month=3"))
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Table, "overwrite_partitions", crash_during_commit)
        _upsert_and_check(in_place)
    with pytest.raises(IncompleteTableError):
        in_place.read()
    _upsert_and_check(in_place)


def test_late_arriving_load_does_not_overwrite_newer_rows(lake):
    for name, rows in (("newer", NEW_ORDERS), ("older", STORED_ORDERS)):
        upserts.merge_orders(lake, make_raw_df(lake.spark, ORDERS, rows), name)
    expected_df = clean(
        make_raw_df(lake.spark, ORDERS, STORED_ORDERS + NEW_ORDERS), ORDERS
    )
    assert_rows_equal(lake.table(ORDERS.processed).read(), expected_df)


def test_uploaded_payments_overwrite_existing_rows_regardless_of_date(lake):
    existing_rows = [
        ("o", None, "card", "1", "5", DAY_3),
        ("o", "1", "card", "1", "6", DAY_3),
    ]
    table = lake.table(PAYMENTS.processed)
    table.overwrite(
        clean(make_raw_df(lake.spark, PAYMENTS, existing_rows), PAYMENTS, DAY_3)
    )
    content = "\n".join(
        [",".join(PAYMENTS.columns), "o,,card,1,7", "o,01,card,1,6.0", "o,2,,,-1"]
    )
    key = "payments/ingestion_date=2020-01-01/fix.csv"
    uploads_df = make_df(
        lake.spark, "object_key string, content string", [(key, content)]
    )
    for _ in range(2):
        changes = upserts.merge_uploads(lake, PAYMENTS, uploads_df, "fix", RUN_DATE)
        result_df = upserts.with_merge_actions(lake, PAYMENTS, changes)
        assert_rows_equal(
            result_df.select("payment_sequential", "payment_value", "action"),
            [(None, 7.0, "updated"), (1, 6.0, "resent")],
        )


def _initialize_sales(lake: Lake) -> None:
    payments = [
        (order, "1", "card", "1", "10", DAY_1)
        for order in ("stays", "moves", "undated")
    ]
    payments.append(("resent", "1", "card", "1", "1e20", DAY_1))
    raw_dfs = make_raw_df(lake.spark, ORDERS, STORED_ORDERS), make_raw_df(
        lake.spark, PAYMENTS, payments
    )
    incremental.update_sales(lake, *raw_dfs, "first")


def _update_sales_and_check(lake: Lake) -> None:
    payments_df = make_raw_df(
        lake.spark, PAYMENTS, [("resent", "1", "card", "1", "0.25", DAY_2)]
    )
    orders_df = make_raw_df(lake.spark, ORDERS, NEW_ORDERS)
    assert_rows_equal(
        incremental.update_sales(lake, orders_df, payments_df, "second"),
        [
            (2026, 1, 10.0, 1, 10.0, 10.0, 1),
            (2026, 2, None, None, None, 10.0, 1),
            (2026, 3, 0.25, 1, 0.25, 1e20, 1),
            (2026, 4, 10.0, 1, 10.0, None, None),
            (None, None, 10.0, 1, 10.0, None, None),
        ],
    )


def test_sales_update_recomputes_only_affected_months_and_is_idempotent(lake):
    _initialize_sales(lake)
    version_before = lake.table(SALES_METRICS).current()
    _update_sales_and_check(lake)
    assert (
        get_changed_month_buckets(version_before, lake.table(SALES_METRICS).current())
        == TOUCHED_MONTHS
    )
    _update_sales_and_check(lake)


@pytest.mark.parametrize(
    "stop",
    [(Table, "append", 1), (files, "publish_text", 1), (files, "publish_text", 2)],
)
def test_sales_update_recovers_from_crash(lake, stop):
    _initialize_sales(lake)
    with stopping_after(*stop):
        _update_sales_and_check(lake)
    _update_sales_and_check(lake)


def _build_sales_in_a_batch(lake: Lake) -> None:
    payments = [
        (order, "1", "card", "1", "10", DAY_1)
        for order in ("stays", "moves", "undated")
    ]
    payments.append(("resent", "1", "card", "1", "1e20", DAY_1))
    for entity, rows in ((ORDERS, STORED_ORDERS), (PAYMENTS, payments)):
        lake.loads(entity).append(make_raw_df(lake.spark, entity, rows))
        processed.rebuild_table(lake.spark, entity, lake.raw, lake.processed, RUN_DATE)
    build_dataset(lake.spark, SALES_METRICS, lake.processed, lake.curated)


def test_sales_update_applies_incrementally_to_batch_built_table(lake):
    _build_sales_in_a_batch(lake)
    version_before = lake.table(SALES_METRICS).current()
    _update_sales_and_check(lake)
    assert (
        get_changed_month_buckets(version_before, lake.table(SALES_METRICS).current())
        == TOUCHED_MONTHS
    )


def test_sales_update_rejects_table_with_unknown_lineage(lake):
    _build_sales_in_a_batch(lake)
    files_before = list_data_files(lake.curated)
    with pytest.raises(incremental.UnknownLineage):
        _update_sales_and_check(replace(lake, raw=f"{lake.raw}_elsewhere"))
    assert list_data_files(lake.curated) == files_before


def test_merge_rejects_incomplete_table_after_failed_overwrite(lake, in_place):
    updates_df = clean(make_raw_df(lake.spark, ORDERS, NEW_ORDERS), ORDERS)
    with failing_write_tasks("orders"), pytest.raises(
        Exception, match="broken on purpose"
    ):
        in_place.overwrite(updates_df)
    with pytest.raises(IncompleteTableError):
        merge.upsert(in_place, updates_df, ORDERS.key)


def test_materialize_writes_to_shared_folder(spark):
    df = scratch.materialize(spark.range(3))
    assert collect_rows(df.orderBy("id")) == [(0,), (1,), (2,)]
    shared_path = scratch.shared_folder(spark).removeprefix("file:")
    assert all(shared_path in name for name in df.inputFiles())


def test_cluster_without_shared_folder_is_rejected():
    cluster_session = SimpleNamespace(
        conf=SimpleNamespace(get=lambda key, default: default),
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(cluster_session)


def _make_payments(lake: Lake, id_range: range, day: date, amount: int) -> dict:
    payments_df = lake.spark.range(id_range.start, id_range.stop).selectExpr(
        "md5(string(id)) AS order_id",
        "1 AS payment_sequential",
        "'card' AS payment_type",
        "1 AS payment_installments",
        f"double({amount}) AS payment_value",
        f"DATE '{day}' AS ingestion_date",
    )
    return {PAYMENTS: payments_df}


def _deliver_payments(lake: Lake, id_range: range, day: date, amount: int) -> DataFrame:
    job = incremental.ProcessedTableJob(lake, PAYMENTS, run_date=day)
    job.update(f"on-{day}", _make_payments(lake, id_range, day, amount))
    return job.table.read().groupBy("ingestion_date", "payment_value").count()


@pytest.mark.parametrize("limit", [keysets.BROADCAST_BYTES, 0])
@pytest.mark.parametrize("size", [1, 8000])
def test_all_rows_have_run_date_after_delivery_of_any_size(
    lake, monkeypatch, size, limit
):
    monkeypatch.setattr(keysets, "BROADCAST_BYTES", limit)
    _deliver_payments(lake, range(10_000), DAY_1, amount=1)
    monkeypatch.setattr(incremental.ProcessedTableJob, "_rebuild", None)
    counts_df = _deliver_payments(lake, range(9999, 9999 + size), DAY_2, amount=2)
    assert_rows_equal(counts_df, [(DAY_2, 1.0, 9999), (DAY_2, 2.0, size)])


def test_new_keys_and_redelivered_rows_do_not_rewrite_files(lake):
    _deliver_payments(lake, range(10_000), DAY_1, amount=1)
    files_before = list_current_files(lake.table(PAYMENTS.processed))
    counts_df = _deliver_payments(lake, range(9000, 10_005), DAY_2, amount=1)
    assert_rows_equal(counts_df, [(DAY_2, 1.0, 10_005)])
    assert (
        files_before.items()
        < list_current_files(lake.table(PAYMENTS.processed)).items()
    )


@pytest.mark.parametrize("through_the_log", [False, True])
def test_late_arriving_load_does_not_overwrite_redelivered_row(lake, through_the_log):
    for day, amount in ((DAY_1, "5"), (DAY_3, "5"), (DAY_2, "1")):
        raw_df = make_raw_df(
            lake.spark, PAYMENTS, [("o", "1", "card", "1", amount, day)]
        )
        if through_the_log and day != DAY_2:
            job = incremental.ProcessedTableJob(lake, PAYMENTS, RUN_DATE)
            job.update(f"on-{day}", {PAYMENTS: filter_valid_rows(raw_df, PAYMENTS)})
        else:
            updates.upsert_raw_rows(lake, PAYMENTS, raw_df, f"on-{day}", RUN_DATE)
    assert_rows_equal(
        lake.table(PAYMENTS.processed).read().select("payment_value"), [(5.0,)]
    )


def test_log_file_count_stays_bounded_despite_interrupted_compaction(lake):
    version_log = logs.RowVersionLog.open(lake.spark, lake.raw, PAYMENTS)
    file_counts = []
    for batch_id in range(30):
        day = DAY_1 + timedelta(batch_id)
        batch_df = _make_payments(lake, range(batch_id, batch_id + 2), day, batch_id)[
            PAYMENTS
        ]
        if batch_id == logs.MAX_DELIVERIES + 1:
            with stopping_after(Table, "_set_state", calls=3):
                version_log.add(f"batch-{batch_id}", batch_df)
            shutil.rmtree(f"{version_log.table.path}/key_bucket=0")
            version_log = logs.RowVersionLog.open(lake.spark, lake.raw, PAYMENTS)
        version_log.add(f"batch-{batch_id}", batch_df)
        file_counts.append(len(list_data_files(version_log.table.path)))
    assert max(file_counts) == logs.MAX_DELIVERIES + 1
    assert_rows_equal(
        version_log.current().select("payment_value"),
        [(float(n),) for n in (*range(30), 29)],
    )


def test_failed_incremental_update_keeps_previous_version_and_can_be_retried(lake):
    _deliver_payments(lake, range(10_000), DAY_1, amount=1)
    with failing_write_tasks("payments", "processed"), pytest.raises(
        Exception, match="on purpose"
    ):
        _deliver_payments(lake, range(5), DAY_2, amount=2)
    assert (
        lake.table(PAYMENTS.processed).read().filter("payment_value = 1").count()
        == 10_000
    )
    counts_df = _deliver_payments(lake, range(5), DAY_2, amount=2)
    assert_rows_equal(counts_df, [(DAY_2, 1.0, 9995), (DAY_2, 2.0, 5)])
