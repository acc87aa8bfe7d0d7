"""Tests that covering sets select the input rows to recompute without a shuffle."""

from __future__ import annotations

from lakewarden.operators import keysets
from tests.llm.texts import measure_shuffle_bytes
from tests.volume.rows import NUM_ROWS, ids


def test_covering_set_matches_all_keys_with_few_false_positives(spark, monkeypatch):
    monkeypatch.setattr(keysets, "BROADCAST_BYTES", 16384)
    keys_df, matched_rows = ids(spark, step=10), set()
    with keysets.covering_set(keys_df, ["order_id"]) as keys:
        assert (
            keys.outside(ids(spark)).count() + keys.within(ids(spark)).count()
            == NUM_ROWS
        )
        assert (
            measure_shuffle_bytes(
                spark, lambda: matched_rows.update(keys.within(ids(spark)).collect())
            )
            == 0
        )
    assert (
        matched_rows >= set(keys_df.collect()) and len(matched_rows) < 0.16 * NUM_ROWS
    )
