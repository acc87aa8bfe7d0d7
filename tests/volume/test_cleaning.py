"""Tests that bucketed deduplication shuffles rows once and drops hot-key duplicates map-side."""

from __future__ import annotations

import pytest

from lakewarden.commerce import PAYMENTS
from lakewarden.jobs.processed import write_deduplicated_table
from lakewarden.operators.cleaning import filter_valid_rows
from tests.helpers import RUN_DATE, list_current_files
from tests.llm.texts import measure_shuffle_bytes
from tests.volume.rows import ID_BYTES, NUM_ROWS, raw_rows


@pytest.mark.parametrize(
    ("order", "keys"), [("id", NUM_ROWS), ("if(id % 10 = 0, id, 0)", NUM_ROWS // 10)]
)
def test_each_key_is_shuffled_about_once(lake, order, keys):
    spark = lake.spark
    table = lake.table(PAYMENTS.processed)
    raw_df = raw_rows(
        spark, PAYMENTS, order_id=f"md5(string({order}))", payment_value="id"
    )
    valid_df = filter_valid_rows(raw_df, PAYMENTS)
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: write_deduplicated_table(table, PAYMENTS, valid_df, RUN_DATE, 8)
    )
    assert shuffle_bytes < (2.2 if keys == NUM_ROWS else 0.5) * ID_BYTES
    assert table.read().count() == keys and len(list_current_files(table)) == 8
