"""Tests that a large batch selects the order lines to recompute without shuffling the logs."""

from __future__ import annotations

from lakewarden.commerce import ORDER_ITEMS
from lakewarden.jobs.incremental import OrderLinesJob
from lakewarden.operators import keysets
from lakewarden.operators.cleaning import filter_valid_rows
from lakewarden.sources.versioned import VersionedTable
from tests.volume.rows import raw_rows


def test_recomputing_unaffected_order_lines_leaves_them_unchanged(lake, monkeypatch):
    monkeypatch.setattr(keysets, "BROADCAST_BYTES", 1024)
    job = OrderLinesJob(lake)
    replace_keys = VersionedTable.replace_keys
    is_wide_flags = []

    def spy_replace_keys(table, affected_keys, *args):
        is_wide_flags.append(affected_keys.is_wide)
        replace_keys(table, affected_keys, *args)

    monkeypatch.setattr(VersionedTable, "replace_keys", spy_replace_keys)
    for batch_id, count, price in (("first", 2000, "5"), ("second", 200, "1")):
        raw_dfs = {entity: raw_rows(lake.spark, entity, count) for entity in job.inputs}
        raw_dfs[ORDER_ITEMS] = raw_rows(lake.spark, ORDER_ITEMS, count, price=price)
        job.update(
            batch_id,
            {entity: filter_valid_rows(df, entity) for entity, df in raw_dfs.items()},
        )
    assert is_wide_flags == [True]
    assert dict(job.table.read().groupBy("price").count().collect()) == {
        5: 1800,
        1: 200,
    }
