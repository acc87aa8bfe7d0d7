"""Tests that purging expired loads removes their cleartext without changing downstream results."""

from __future__ import annotations

import shutil
from datetime import date

import pytest

from lakewarden.commerce import CUSTOMERS, ENTITIES, PAYMENTS
from lakewarden.jobs import audits, corrections, processed
from lakewarden.jobs.purge import expire_loads
from lakewarden.jobs.refresh import build_inventory, refresh_lake
from lakewarden.sources import files
from lakewarden.sources.logs import DeliveryLog
from lakewarden.streaming import loads
from lakewarden.streaming.runner import await_all
from tests.compare import assert_rows_equal, collect_rows
from tests.helpers import (
    RUN_DATE,
    list_data_files,
    find_files_containing,
    make_raw_df,
    stopping_after,
)
from tests.shop import ingest_uploads, assert_equals_rebuild, put_load, make_upload

EXPIRED, KEPT = date(2026, 4, 1), date(2026, 4, 2)
CLEARTEXT_VALUES = {
    "11310",
    "alpha",
    "02041",
    "delta",
    "epsilon",
    "40010",
    "aaa",
    "zzz",
    "77123",
    "staged",
}


def test_purge_removes_cleartext_and_keeps_incremental_updates_correct(shop):
    # The cleartext city is the deduplication tiebreaker; the masked city would select the other row.
    put_load(
        shop, CUSTOMERS, "2026-03-01", ["c6,u6,77123,aaa,ZZ", "c6,u6,77123,zzz,AA"]
    )
    refresh_lake(shop, RUN_DATE)
    audits.quarantine_active_loads(shop)
    await_all(loads.start_ingest(shop, CUSTOMERS, RUN_DATE))
    late_batch = {
        CUSTOMERS: make_raw_df(
            shop.spark, CUSTOMERS, [("c8", "u8", "1", "staged", EXPIRED)]
        )
    }
    with stopping_after(files, "write_text", calls=1):
        processed.land(shop, late_batch, "stopped")
    assert (
        sum(
            "/_work/" in str(path)
            for path in find_files_containing(shop, CLEARTEXT_VALUES)
        )
        == 2
    )
    inventory_before = collect_rows(build_inventory(shop))
    retained_dir = f"{shop.raw}/customers/ingestion_date={KEPT}"
    retained_files = list_data_files(retained_dir)

    with stopping_after(DeliveryLog, "add", calls=2):
        expire_loads(shop, 2, RUN_DATE)
    expired_dirs = expire_loads(shop, 2, RUN_DATE)
    assert len(expired_dirs) == 7 and all(
        files.exists(shop.spark, path) for path in expired_dirs
    )
    assert shop.spark.table(shop.register(CUSTOMERS.raw)).count() == 1
    for path in expired_dirs:
        shutil.rmtree(path)
    processed.land(shop, late_batch, "again")
    assert (
        not find_files_containing(shop, CLEARTEXT_VALUES)
        and expire_loads(shop, 2, RUN_DATE) == []
    )
    assert list_data_files(retained_dir) == retained_files
    assert_rows_equal(build_inventory(shop), inventory_before)
    with pytest.raises(ValueError, match="has expired"):
        corrections.withdraw(shop, ENTITIES, EXPIRED, RUN_DATE)

    ingest_uploads(
        shop,
        make_upload(CUSTOMERS, RUN_DATE, "c2,u2,99999,new,AM")
        | make_upload(CUSTOMERS, EXPIRED, "c3,a,0,too late,AA")
        | make_upload(PAYMENTS, RUN_DATE, "o1,1,card,1,1"),
    )
    corrections.withdraw(shop, [CUSTOMERS], KEPT, RUN_DATE)
    assert_rows_equal(
        shop.table(CUSTOMERS.processed).read().select("customer_id", "customer_state"),
        [("c1", "SP"), ("c2", "AM"), ("c3", "MG"), ("c4", "BA"), ("c6", "ZZ")],
    )
    assert_equals_rebuild(shop)
    assert not find_files_containing(shop, CLEARTEXT_VALUES)


def test_managed_folder_refuses_to_delete_external_paths(spark, tmp_path):
    folder = files.ManagedFolder(spark, str(tmp_path))
    for path in (str(tmp_path), f"{folder.path}/../other", f"{folder.path}-other"):
        with pytest.raises(ValueError, match="does not lie in"):
            folder.remove_parts([path])
    with pytest.raises(FileExistsError):
        files.ManagedFolder(spark, str(tmp_path), folder.name)
