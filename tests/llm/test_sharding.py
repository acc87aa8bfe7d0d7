"""The shard lookup table is balanced and stable, and determines each row's shard."""

from __future__ import annotations

import zlib
from collections import Counter
from itertools import cycle

import pytest
from xxhash import xxh64_intdigest

from lakewarden.llm import queries, sharding
from tests.compare import assert_rows_equal
from tests.helpers import get_executed_plan
from tests.llm.texts import EDGE_CASE_TEXTS, documents

SHARDS = sharding.generate_shard_names(7)


def test_lookup_table_matches_round_robin_over_preference_lists():
    size, shard_by_slot = 101, {}
    preferences = {}
    for shard in SHARDS:
        offset, stride = sharding.get_offset_and_stride(shard, size)
        preferences[shard] = [(offset + i * stride) % size for i in range(size)]
        assert sorted(preferences[shard]) == list(range(size))
    for shard, _ in zip(cycle(SHARDS), range(size)):
        shard_by_slot[
            next(slot for slot in preferences[shard] if slot not in shard_by_slot)
        ] = shard
    lookup_table = sharding.build_lookup_table([*SHARDS[::-1], SHARDS[0]], size)
    assert dict(enumerate(lookup_table)) == shard_by_slot


def test_shards_are_balanced_and_adding_one_remaps_few_slots():
    before, after = (
        sharding.build_lookup_table(sharding.generate_shard_names(n))
        for n in (100, 101)
    )
    slot_counts = Counter(before).values()
    assert max(slot_counts) - min(slot_counts) <= 1
    assert sum(old != new for old, new in zip(before, after)) < 0.02 * len(before)


@pytest.mark.parametrize(("count", "size"), [(0, 7), (7, 5), (7, 100), (7, 2**31 - 1)])
def test_rejects_invalid_shard_count_or_table_size(count, size):
    with pytest.raises(ValueError, match="prime size"):
        sharding.build_lookup_table(SHARDS[:count], size)


def test_shard_assignment_matches_lookup_table(spark):
    lookup_table = sharding.build_lookup_table(SHARDS, 101)
    rows = [*enumerate(EDGE_CASE_TEXTS), (1, EDGE_CASE_TEXTS[1]), (None, "one")]

    def get_slot(text):
        hash_value = 42 if text is None else xxh64_intdigest(text.encode(), 42)
        return (hash_value - (hash_value >> 63 << 64)) % 101

    docs_df = documents(spark, rows, ["slot", "Shard", "owner"])
    assigned_df = sharding.assign_shards(docs_df, "text", SHARDS, 101)
    assert_rows_equal(
        assigned_df.select("doc_id", "owner", "slot", "shard"),
        [
            (doc_id, "owner", get_slot(text), lookup_table[get_slot(text)])
            for doc_id, text in rows
        ],
    )
    assert sharding.assign_shards(documents(spark, []), "doc_id", SHARDS).isEmpty()


def test_shard_assignment_uses_broadcast_join_without_shuffle(spark):
    plan = get_executed_plan(
        sharding.assign_shards(spark.range(100), "id", SHARDS, 101)
    )
    assert (
        "BroadcastHashJoin" in plan
        and "ShuffleQueryStage" not in plan
        and "RDD" not in plan
    )


def test_written_shards_round_trip(spark, tmp_path):
    df = spark.range(500)
    path = str(tmp_path / "shards")
    sharding.write_shards(df, path, "id", SHARDS)
    expected_df = sharding.assign_shards(df, "id", SHARDS).select("id", "shard")
    assert_rows_equal(spark.read.parquet(path).drop("slot"), expected_df)
    assert sharding.write_shards(df.limit(0), f"{path}-none", "id", SHARDS).isEmpty()


def test_document_shards_query_stores_every_text(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, EDGE_CASE_TEXTS[3]),
        (None, "long " * 200_000),
    ]
    documents(spark, rows, ["shard"]).write.parquet(str(tmp_path / "documents.parquet"))
    stored_df = queries.document_shards(spark, str(tmp_path))
    checksums = [
        (doc_id, None if text is None else zlib.crc32(text.encode()))
        for doc_id, text in rows
    ]
    assert_rows_equal(stored_df.select("doc_id", "text_crc32"), checksums)
    lookup_table = sharding.build_lookup_table(
        sharding.generate_shard_names(queries.NUM_SHARDS)
    )
    assert all(row.shard == lookup_table[row.slot] for row in stored_df.collect())
