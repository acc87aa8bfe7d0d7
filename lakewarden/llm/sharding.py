"""Balanced, stable shard assignment using Maglev consistent hashing.

Each shard has its own preference order over the slots of a prime-sized lookup table, and the shards
claim their next free slot in round-robin order (Eisenbud et al., "Maglev", 2016). Slot counts
differ by at most one, and adding or removing a shard reassigns few of the other shards' slots.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable
from itertools import cycle, islice

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, posexplode, split, xxhash64

TABLE_SIZE = 65_537

# Capped because the table is broadcast. Supports 10,000 shards with 1% imbalance.
MAX_TABLE_SIZE = 1_048_583


def generate_shard_names(count: int) -> list[str]:
    """Return `count` shard names. Existing names stay the same when `count` increases."""
    return [f"shard-{index:05d}" for index in range(count)]


def build_lookup_table(
    shards: Iterable[str], table_size: int = TABLE_SIZE
) -> list[str]:
    """Return the shard that owns each slot. Input order and duplicate names have no effect."""
    names = sorted(set(shards))
    if not 0 < len(names) <= table_size <= MAX_TABLE_SIZE or not _is_prime(table_size):
        raise ValueError(
            f"need 1 to `size` shards and a prime size of at most {MAX_TABLE_SIZE}"
        )

    probe_state = {name: get_offset_and_stride(name, table_size) for name in names}
    owners = [None] * table_size
    for name in islice(cycle(names), table_size):
        slot, stride = probe_state[name]
        while owners[slot] is not None:
            slot = (slot + stride) % table_size
        owners[slot] = name
        probe_state[name] = slot, stride
    return owners


def get_offset_and_stride(shard: str, table_size: int) -> tuple[int, int]:
    """Return a shard's starting slot and stride. The prime table size makes it visit every slot."""
    digest = int.from_bytes(hashlib.sha256(shard.encode()).digest(), "big")
    quotient, offset = divmod(digest, table_size)
    return offset, quotient % (table_size - 1) + 1


def assign_shards(
    df: DataFrame, key_col: str, shards: Iterable[str], table_size: int = TABLE_SIZE
) -> DataFrame:
    """Add the `slot` that each row's key hashes to and the `shard` that owns that slot.

    No shuffle is needed. The full key is cast to string and hashed, so equal keys and duplicate
    rows map to the same shard regardless of key type, as do all null keys. Existing `slot` and
    `shard` columns are replaced. Empty input returns an empty result.
    """
    owners = build_lookup_table(shards, table_size)
    names = sorted(set(owners))
    index_by_name = {name: str(index) for index, name in enumerate(names)}
    owner_indices = split(lit(",".join(index_by_name[owner] for owner in owners)), ",")
    lookup_df = (
        df.sparkSession.range(1, numPartitions=1)
        .select(posexplode(owner_indices).alias("slot", "owner"))
        .select("slot", lit(names)[col("owner").cast("int")].alias("shard"))
    )
    slot = pmod(xxhash64(col(key_col).cast("string")), lit(table_size)).cast("int")
    return df.withColumn("slot", slot).drop("shard").join(broadcast(lookup_df), "slot")


def write_shards(
    df: DataFrame,
    path: str,
    key_col: str,
    shards: Iterable[str],
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Write the rows as Parquet to a new directory, partitioned by shard.

    Returns the data read back from `path`, with the schema of `assign_shards`. All columns, nulls
    and duplicate rows are preserved; empty input creates no partition directories. A shard skewed
    by a hot key is written by multiple tasks.
    """
    sharded_df = assign_shards(df, key_col, shards, table_size)
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
    return df.sparkSession.read.schema(sharded_df.schema).parquet(path)


def _is_prime(number: int) -> bool:
    return number > 1 and all(
        number % factor for factor in range(2, math.isqrt(number) + 1)
    )
