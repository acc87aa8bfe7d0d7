"""Tests that filtering by a large key set avoids both a key broadcast and a full table shuffle."""

from __future__ import annotations

from lakewarden.operators import keysets
from lakewarden.plans.erasure import (
    ACCOUNT,
    DIGEST_COLUMN,
    ORDER,
    hash_id,
    exclude_erased_rows,
)
from tests.helpers import make_df
from tests.llm.texts import measure_shuffle_bytes
from tests.volume.rows import ID_BYTES, NUM_ROWS, ids


def test_large_key_set_broadcasts_one_bloom_filter_word_per_eight_keys(spark):
    digests_df = ids(spark, 160_000).select(hash_id(ORDER).alias(DIGEST_COLUMN))
    with keysets.key_set(digests_df, [DIGEST_COLUMN]) as erased_keys:
        assert not erased_keys.is_small and erased_keys.sieve.words.count() <= 20_001


def test_erasure_shuffles_little_more_than_deleted_rows(spark, monkeypatch):
    monkeypatch.setattr(keysets, "BROADCAST_BYTES", 4096)
    orders_df = spark.range(NUM_ROWS).selectExpr(
        "id",
        "md5(string(id)) AS order_id",
        "md5(string(nullif(id - 1, 7))) AS customer_id",
    )
    erased_ids_df = ids(spark, step=200)
    digests_df = erased_ids_df.select(hash_id(ORDER)).union(
        erased_ids_df.toDF(ACCOUNT).select(hash_id(ACCOUNT))
    )
    with keysets.key_set(
        digests_df.toDF(DIGEST_COLUMN), [DIGEST_COLUMN]
    ) as erased_keys:
        retained_df = exclude_erased_rows(orders_df, erased_keys)
        retained_rows = []
        assert (
            measure_shuffle_bytes(
                spark, lambda: retained_rows.extend(retained_df.collect())
            )
            < ID_BYTES
        )
    assert sorted(row.id for row in retained_rows) == [
        n for n in range(NUM_ROWS) if n % 200 > 1
    ]


def test_bloom_filter_matches_null_keys_and_mixed_integer_types(spark, monkeypatch):
    monkeypatch.setattr(keysets, "BROADCAST_BYTES", 16)
    df = make_df(spark, "n bigint", [(1,), (2,), (None,), (2**40,)])
    with keysets.key_set(make_df(spark, "n int", [(1,), (None,)]), ["n"]) as keys:
        assert keys.sieve.width == 1
        assert {row.n for row in keys.within(df).collect()} == {1, None}
        assert {row.n for row in keys.outside(df).collect()} == {2, 2**40}
