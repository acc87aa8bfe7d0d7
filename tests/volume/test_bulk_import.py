"""Tests that a bulk import writes compressed loads without a shuffle."""

from __future__ import annotations

import gzip
from pathlib import Path

from lakewarden.commerce import ORDER_ITEMS, PAYMENTS
from lakewarden.jobs.processed import land
from lakewarden.sources import files
from tests.llm.texts import measure_shuffle_bytes
from tests.volume.rows import NUM_ROWS, raw_rows


def test_bulk_import_writes_each_row_to_its_partition_without_shuffle(lake):
    loads = lake.loads(PAYMENTS)
    raw_df = raw_rows(lake.spark, PAYMENTS, 900)
    assert (
        measure_shuffle_bytes(lake.spark, lambda: loads.append(raw_df, gather=False))
        == 0
    )
    assert sorted(loads.read().collect()) == sorted(raw_df.collect())
    assert lake.spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_bulk_import_is_idempotent(lake):
    raw_dfs = {PAYMENTS: raw_rows(lake.spark, PAYMENTS, 900)}
    for _ in range(2):
        assert (
            measure_shuffle_bytes(
                lake.spark, lambda: land(lake, raw_dfs, "history", gather=False)
            )
            == 0
        )
    assert sorted(lake.loads(PAYMENTS).read().collect()) == sorted(
        raw_dfs[PAYMENTS].collect()
    )


def test_bulk_import_writes_gzipped_csv_under_half_the_uncompressed_size(lake):
    loads = lake.loads(ORDER_ITEMS)
    loads.append(raw_rows(lake.spark, ORDER_ITEMS), gather=False)
    contents = [
        gzip.decompress(path.read_bytes())
        for path in Path(loads.path).glob("*/*.csv.gz")
    ]
    assert {content.splitlines()[0].decode() for content in contents} == {
        ",".join(ORDER_ITEMS.columns)
    }
    assert sum(len(content.splitlines()) - 1 for content in contents) == NUM_ROWS
    assert files.size(lake.spark, loads.path) < 0.5 * sum(map(len, contents))
