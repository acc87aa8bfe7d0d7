"""Tests for versioned tables: update cost, reader isolation from failed writes, and restores."""

from __future__ import annotations

import random
import shutil
from collections import Counter
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from lakewarden.commerce import CUSTOMERS, DATASETS, ORDERS, PAYMENTS
from lakewarden.jobs import reporting, updates
from lakewarden.jobs.refresh import refresh_lake
from lakewarden.jobs.restore import restore_release, sql_at, list_superseded_folders
from lakewarden.model import Dataset, to_ddl
from lakewarden.operators.keysets import key_set
from lakewarden.parallel import parallel_map
from lakewarden.sources import buckets as bucketing
from lakewarden.sources import files, versioned
from lakewarden.sources.versioned import TableNotFoundError, VersionedTable
from lakewarden.streaming import loads
from lakewarden.streaming.runner import await_all
from tests.compare import assert_rows_equal, collect_rows
from tests.helpers import (
    RUN_DATE,
    get_changed_month_buckets,
    list_data_files,
    failing_write_tasks,
    make_df,
    put_raw_file,
    get_rewritten_folders,
    settings,
    stopping_after,
    unreadable,
)
from tests.shop import ingest_uploads, assert_equals_rebuild, put_load, make_upload

COLUMNS = {"id": "string", "amount": "double", "order_month": "int", "day": "date"}
BASE_DATASET = Dataset("sample", "curated", COLUMNS, versioned=True)
LAYOUTS = {
    "unpartitioned": BASE_DATASET,
    "by_month": replace(BASE_DATASET, partition_by=("order_month",), bucket_by="id"),
    "by_run_date": replace(
        BASE_DATASET, partition_by=("day",), stamped=True, bucket_by="id"
    ),
}


def _replace_keys(table, ids, rows, run_date=RUN_DATE):
    with key_set(
        make_df(table.spark, "id string", [(key,) for key in ids]), ["id"]
    ) as affected_keys:
        table.replace_keys(
            affected_keys, make_df(table.spark, to_ddl(COLUMNS), rows), run_date
        )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_catalog_table_shows_last_committed_version_after_failed_writes(lake, layout):
    table = lake.table(LAYOUTS[layout])
    old_rows = [("a", 1.0, 1, RUN_DATE), ("b", 2.0, None, RUN_DATE)]
    new_rows = [("a", 5.0, 2, RUN_DATE)]
    table.overwrite(make_df(lake.spark, to_ddl(COLUMNS), old_rows), buckets=2)
    table_name = lake.register(table.dataset)
    snapshot_df = lake.spark.table(table_name).select(*COLUMNS)

    def overwrite():
        table.overwrite(make_df(lake.spark, to_ddl(COLUMNS), new_rows), buckets=4)

    for write in (overwrite, lambda: _replace_keys(table, ["a"], new_rows)):
        with failing_write_tasks("sample"), pytest.raises(
            Exception, match="broken on purpose"
        ):
            write()
    with stopping_after(VersionedTable, "_write", calls=1):
        overwrite()
    assert_rows_equal(lake.spark.table(table_name).select(*COLUMNS), old_rows)

    overwrite()
    assert_rows_equal(lake.spark.table(table_name).select(*COLUMNS), new_rows)
    assert_rows_equal(snapshot_df, old_rows)
    assert_rows_equal(table.at(1).read(), old_rows)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_random_updates_preserve_duplicates_and_record_row_count_changes(
    lake, layout, monkeypatch
):
    monkeypatch.setattr(versioned, "_PATHS_LISTED_DIRECTLY", 2)
    rng = random.Random(layout)
    table = lake.table(LAYOUTS[layout])
    ids = [None, *"abcdefghijk"]

    def make_rows(keys, run_date):
        values = ([0.0, 1.5, None], [1, 2, None], [run_date])
        return [
            tuple(map(rng.choice, (keys, *values))) for _ in range(3 * len(keys))
        ] * 2

    expected = make_rows(ids, RUN_DATE)
    table.overwrite(make_df(lake.spark, to_ddl(COLUMNS), expected), buckets=4)
    table_name = lake.register(table.dataset)
    initial_count = len(expected)
    for run_date in (date(2026, 5, day) for day in range(1, 5)):
        affected_ids = rng.sample(ids, 3)
        new_rows = make_rows(affected_ids[1:], run_date)
        _replace_keys(table, affected_ids, new_rows, run_date)
        expected = [row for row in expected if row[0] not in affected_ids] + new_rows
        expected = (
            [(*row[:3], run_date) for row in expected]
            if table.dataset.stamped
            else expected
        )
        assert_rows_equal(table.read(), expected)
        assert_rows_equal(lake.spark.table(table_name).select(*COLUMNS), expected)
    changes = collect_rows(table.read_changes(table.change_sets_since(1)))
    assert (
        sum(after - before for *_, before, after in changes)
        == len(expected) - initial_count
    )


def test_compaction_limits_folder_count_of_growing_bucket(lake, monkeypatch):
    monkeypatch.setattr(versioned, "MAX_PIECES", 2)
    table = lake.table(BASE_DATASET)
    rows = [(str(n), 1.0, 1, RUN_DATE) for n in range(4)]
    table.overwrite(make_df(lake.spark, to_ddl(COLUMNS), rows[:1]))
    for row, expected_folder_count in zip(rows[1:], (2, 1, 2)):
        _replace_keys(table, row[:1], [row])
        assert len(table.current().folders) == expected_folder_count
    assert_rows_equal(table.read(), rows)


def _make_random_rows(prefix, count):
    rng = random.Random(prefix)
    return [(f"{prefix}{i}", rng.random(), 1, RUN_DATE) for i in range(count)]


def test_correcting_recent_batch_does_not_rewrite_older_rows_in_its_buckets(lake):
    table = lake.table(LAYOUTS["by_run_date"])
    old, recent, newest = (
        _make_random_rows(prefix, 40) for prefix in ("old", "recent", "newest")
    )
    table.overwrite(make_df(lake.spark, to_ddl(COLUMNS), old), buckets=4)
    # An orphaned folder from a killed writer forces the next write to use a longer folder name.
    Path(table.path, "table_version=2").mkdir()
    corrected = [(key, 0.0, *rest) for key, _, *rest in recent[:30]]
    for rows in (recent, newest, corrected):
        _replace_keys(table, [row[0] for row in rows], rows)

    folders_per_version = Counter(
        folder.split("/")[0] for folder in table.current().folders
    )
    assert folders_per_version == {
        f"table_version={version}": 4 for version in (1, 3, 4)
    }
    assert_rows_equal(table.read(), [*old, *corrected, *recent[30:], *newest])


def test_duplicate_rows_are_counted_across_folders(lake):
    table, (duplicate, *others) = lake.table(BASE_DATASET), _make_random_rows("k", 3)
    table.overwrite(make_df(lake.spark, to_ddl(COLUMNS), [duplicate, others[0]]))
    _replace_keys(table, ["k0", "k2"], [duplicate, duplicate, duplicate, others[1]])
    _replace_keys(table, ["k0", "k1"], [duplicate, duplicate, others[0], others[0]])
    assert_rows_equal(table.read(), [duplicate, duplicate, others[0], *others])


def test_small_batches_are_compacted_without_rewriting_base_folder(lake, monkeypatch):
    monkeypatch.setattr(versioned, "MAX_PIECES", 3)
    table = lake.table(BASE_DATASET)
    base_rows = _make_random_rows("old", 5000)
    new_rows = _make_random_rows("new", 5)
    table.overwrite(make_df(lake.spark, to_ddl(COLUMNS), base_rows))
    for row in new_rows:
        _replace_keys(table, row[:1], [row])
        assert (
            "table_version=1" in table.current().folders
            and len(table.current().folders) <= 3
        )
    assert_rows_equal(table.read(), base_rows + new_rows)


@pytest.mark.parametrize("bulk", [1, 1_000, 1_000_000])
def test_write_amplification_is_bounded_over_a_year_of_daily_batches(bulk):
    sizes, total_rewritten = {"bulk": bulk}, 0
    for day in range(365):
        to_compact = (
            versioned.select_folders_to_compact(sizes)
            if len(sizes) >= versioned.MAX_PIECES
            else []
        )
        compacted_size = sum(map(sizes.pop, to_compact))
        sizes[str(day)], total_rewritten = (
            compacted_size + 1,
            total_rewritten + compacted_size,
        )
        assert len(sizes) <= versioned.MAX_PIECES
    assert total_rewritten < 5 * 365


def test_concurrent_update_conflict_fails_second_commit_without_data_loss(
    lake, monkeypatch
):
    table = lake.table(BASE_DATASET)
    concurrent_row = ("a", 1.0, 1, RUN_DATE)
    table.overwrite(table.no_rows())

    def write_after_concurrent_commit(*args):
        monkeypatch.undo()
        _replace_keys(table, ["a"], [concurrent_row])
        return VersionedTable._write(*args)

    monkeypatch.setattr(VersionedTable, "_write", write_after_concurrent_commit)
    with pytest.raises(OSError, match="could not move"):
        _replace_keys(table, ["b"], [("b", 2.0, 1, RUN_DATE)])
    assert_rows_equal(table.read(), [concurrent_row])


def test_finds_last_sequence_number_without_listing_files(spark, tmp_path):
    for number in range(20):
        assert files.find_last_sequence_number(spark, str(tmp_path)) == number
        (tmp_path / str(number + 1)).touch()


def test_update_with_outdated_schema_is_rejected(lake):
    evolved_table = lake.table(
        replace(BASE_DATASET, columns={**COLUMNS, "channel": "string"})
    )
    evolved_table.overwrite(evolved_table.no_rows())
    with pytest.raises(ValueError, match="would lose channel"):
        _replace_keys(lake.table(BASE_DATASET), ["a"], [])


@pytest.mark.parametrize(
    ("entity", "line", "corrected"),
    [
        (PAYMENTS, "k{},1,card,1,5", "k7,1,card,1,4"),
        (CUSTOMERS, "k{},u,555,b,SP", "k7,u,555,a,XX"),
    ],
)
def test_single_row_correction_reads_and_rewrites_one_bucket(
    lake, buckets, entity, line, corrected
):
    put_load(lake, entity, "2026-04-01", [line.format(i) for i in range(200)])
    await_all(loads.start_ingest(lake, entity, RUN_DATE))
    table = lake.table(entity.processed)
    root = Path(lake.raw).parent
    (target_bucket,) = lake.spark.sql(
        f"SELECT concat('key_bucket=', pmod(hash('k7'), {buckets}))"
    ).first()
    version_before = table.current()
    files_before = list_data_files(table.path)
    other_files = [
        path for path in root.rglob("*.parquet") if path.parent.name != target_bucket
    ]

    with unreadable([*other_files, *root.rglob("*.csv")]):
        content = f"{','.join(entity.columns)}\n{corrected}"
        put_raw_file(lake, f"{entity.name}/ingestion_date=2026-04-01/fix.csv", content)
        await_all(loads.start_ingest(lake, entity, date(2026, 4, 4)))
    assert get_changed_month_buckets(version_before, table.current()) == {target_bucket}
    assert len(get_rewritten_folders(files_before, list_data_files(table.path))) == 1
    updated_rows = collect_rows(table.read())
    rebuilt_table = updates.rebuild_table(
        lake.spark, entity, lake.raw, lake.processed, date(2026, 4, 4)
    )
    assert_rows_equal(rebuilt_table.read(), updated_rows)


def test_bucket_count_doubles_as_lake_grows_and_never_decreases(shop, monkeypatch):
    table = shop.table(PAYMENTS.processed)
    updates.catch_up(shop, PAYMENTS, RUN_DATE)
    rows = collect_rows(table.read(internal=True))
    with monkeypatch.context() as patch:
        patch.setattr(
            bucketing, "BYTES_PER_BUCKET", files.size(shop.spark, shop.raw) // 3
        )
        updates.catch_up(shop, PAYMENTS, RUN_DATE)
    assert table.at(1).current().buckets == 1
    assert table.current().buckets == shop.bucket_count() == 4
    assert_rows_equal(table.read(internal=True), rows)
    with settings(shop.spark, {bucketing.BUCKETS_CONFIG_KEY: "6"}), pytest.raises(
        ValueError
    ):
        shop.bucket_count()


def _read_catalog_tables(lake):
    names = [f"{lake.name}_{dataset.layer}.{dataset.name}" for dataset in DATASETS]
    return parallel_map(
        lake.spark,
        names,
        lambda name: sorted(map(repr, collect_rows(lake.spark.table(name)))),
    )


def test_release_restore_needs_no_raw_files_and_is_reversible(shop):
    refresh_lake(shop, date(2026, 4, 2))
    first_snapshot = _read_catalog_tables(shop)
    ingest_uploads(shop, make_upload(ORDERS, RUN_DATE, "o1,c2,created,2019-01-01,,,,"))
    second_snapshot = _read_catalog_tables(shop)
    files_before = list_data_files(str(Path(shop.raw).parent))
    assert shop.releases.numbers() == [1, 2] and all(
        map(list.__ne__, first_snapshot, second_snapshot)
    )
    changed_orders_sql = (
        "SELECT order_id, earlier.customer_id, present.customer_id FROM processed_orders earlier "
        f"JOIN {shop.name}_processed.orders present USING (order_id) "
        "WHERE earlier.customer_id <> present.customer_id"
    )
    assert sql_at(shop, 1, changed_orders_sql).collect() == [("o1", "c1", "c2")]
    assert not shop.spark.catalog.tableExists("processed_orders")

    with unreadable(Path(shop.raw).rglob("*.csv")):
        with stopping_after(files, "publish_text", calls=4):
            restore_release(shop, 1)
        for _ in range(2):
            restore_release(shop, 1)
            assert _read_catalog_tables(shop) == first_snapshot
        summary_df = restore_release(shop, 2).filter(
            "dataset IN ('orders', 'payments')"
        )
    assert_rows_equal(
        summary_df.select("rows_undone", "rows_restored"), [(1, 1), (0, 0)]
    )
    assert (
        _read_catalog_tables(shop) == second_snapshot
        and list_data_files(str(Path(shop.raw).parent)) == files_before
    )

    restore_release(shop, 1)
    ingest_uploads(shop, make_upload(PAYMENTS, RUN_DATE, "o3,1,card,1,3"))
    for folder in list_superseded_folders(shop, keep=1):
        shutil.rmtree(folder)
    with pytest.raises(TableNotFoundError, match="are gone"):
        restore_release(shop, 1)
    with pytest.raises(TableNotFoundError, match="are gone"):
        sql_at(shop, 1, changed_orders_sql)
    assert_equals_rebuild(shop)


def test_catch_up_applies_missing_loads_after_merge_into_restored_table(lake):
    table = lake.table(PAYMENTS.processed)
    for day in (1, 2):
        put_load(lake, PAYMENTS, f"2026-04-0{day}", [f"o{day},1,card,1,5"])
        updates.rebuild_table(lake.spark, PAYMENTS, lake.raw, lake.processed, RUN_DATE)
    table.restore(1)
    table.replace_keys(
        None, table.read(internal=True).replace("card", "wallet"), RUN_DATE
    )
    updates.catch_up(lake, PAYMENTS, RUN_DATE)
    assert_rows_equal(table.read().select("order_id"), [("o1",), ("o2",)])
    assert not table.was_restored()


def test_superseded_folders_include_old_change_sets_and_tables_outside_releases(lake):
    reporting.publish(
        lake, "sample", make_df(lake.spark, to_ddl(COLUMNS), _make_random_rows("k", 1))
    )
    table = lake.table(replace(BASE_DATASET, layer="reporting"))
    for amount in (2.0, 3.0):
        _replace_keys(table, ["k0"], [("k0", amount, 1, RUN_DATE)])
    newer, older = table.change_sets_since(1)
    folders = list_superseded_folders(lake, keep=2)
    assert folders == [
        f"{table.path}/_changes/{older}",
        f"{table.path}/table_version=1",
    ]
    for folder in folders:
        shutil.rmtree(folder)
    assert table.change_sets_since(2) == [newer] and table.change_sets_since(1) is None
    assert_rows_equal(table.at(2).read(), [("k0", 2.0, 1, RUN_DATE)])
