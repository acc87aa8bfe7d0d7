"""Tests that an update does not shuffle unchanged rows in the folders it rewrites."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pytest

from lakewarden.commerce import PAYMENTS
from lakewarden.operators import keysets
from lakewarden.operators.cleaning import clean
from lakewarden.sources.versioned import MAX_PIECES
from tests.helpers import RUN_DATE, list_current_files
from tests.llm.texts import measure_shuffle_bytes
from tests.volume.rows import ID_BYTES, NUM_ROWS, ids, raw_rows


@pytest.mark.parametrize("limit", [keysets.BROADCAST_BYTES, 4096])
def test_sparse_delete_across_all_buckets_avoids_full_shuffle(lake, monkeypatch, limit):
    monkeypatch.setattr(keysets, "BROADCAST_BYTES", limit)
    spark = lake.spark
    table = lake.table(PAYMENTS.processed)
    table.overwrite(clean(raw_rows(spark, PAYMENTS), PAYMENTS, RUN_DATE), buckets=4)
    with keysets.key_set(ids(spark, step=200), ["order_id"]) as deleted_keys:
        shuffle_bytes = measure_shuffle_bytes(
            spark, lambda: table.replace_keys(deleted_keys, table.no_rows(), RUN_DATE)
        )
    assert shuffle_bytes < ID_BYTES / 2
    retained_df = table.read_bucketed().select("order_id")
    assert retained_df.count() == NUM_ROWS - NUM_ROWS // 200
    assert ids(spark).subtract(ids(spark, step=200)).subtract(retained_df).isEmpty()


def test_file_count_per_bucket_stays_bounded(lake, monkeypatch):
    monkeypatch.setattr(
        "lakewarden.sources.versioned.MAX_PIECES", max_files := MAX_PIECES // 4
    )
    spark = lake.spark
    table = lake.table(PAYMENTS.processed)
    table.overwrite(
        clean(raw_rows(spark, PAYMENTS, 200), PAYMENTS, RUN_DATE), buckets=2
    )
    for batch in range(3):
        raw_df = raw_rows(
            spark, PAYMENTS, 20, order_id=f"md5(string(id + {20 * batch}))"
        )
        updates_df = clean(
            raw_df.replace("1", "2", "payment_value"), PAYMENTS, RUN_DATE
        )
        with keysets.key_set(updates_df, ["order_id"]) as affected_keys:
            table.replace_keys(affected_keys, updates_df, RUN_DATE)
        assert (
            max(
                Counter(
                    Path(name).parent for name in list_current_files(table)
                ).values()
            )
            <= max_files
        )
    assert tuple(table.read().selectExpr("count(*)", "sum(payment_value)").first()) == (
        200,
        260,
    )
