"""Tests that tables are compressed efficiently on disk."""

from __future__ import annotations

from lakewarden.commerce import PAYMENTS
from lakewarden.operators.cleaning import clean
from lakewarden.sources import files
from tests.helpers import RUN_DATE
from tests.volume.rows import ID_BYTES, raw_rows


def test_table_of_hashed_ids_compresses_well_below_plain_text_size(lake):
    table = lake.table(PAYMENTS.processed)
    table.overwrite(
        clean(raw_rows(lake.spark, PAYMENTS), PAYMENTS, RUN_DATE), buckets=2
    )
    assert files.size(lake.spark, table.path) < 0.7 * ID_BYTES
