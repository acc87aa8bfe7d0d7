"""Key sets for filtering large tables down to the rows affected by an update."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    collect_set,
    concat_ws,
    expr,
    lit,
    octet_length,
    pmod,
)

from lakewarden.operators.joins import lookup_join
from lakewarden.sources.scratch import cached

# A key set passes through the driver again for every job that broadcasts it.
BROADCAST_BYTES = 8 * 2**20
_BYTES_PER_ROW = 16

# The Bloom filter's false positive rate is about 3%, and higher once it reaches its size limit.
_KEYS_PER_WORD, _BITS_PER_KEY = 8, 4

# A table's bucket count is a power of two, up to this limit.
MAX_BUCKETS = 4096


def bucket_id(column: str, buckets: int) -> Column:
    """Return the bucket ID for a column, matching the one assigned by Spark's `bucketBy`."""
    return pmod(F.hash(column), lit(buckets)) if buckets > 1 else lit(0)


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter of keys, stored as a size-bounded DataFrame of 64-bit words."""

    words: DataFrame
    width: int
    keys: Sequence[tuple[str, str]]

    @classmethod
    def of(cls, keys: DataFrame, width: int) -> BloomFilter:
        """Build a Bloom filter of `width` words from the keys."""
        template = cls(keys, width, keys.dtypes)
        word_index, bitmask = template._place()
        words = keys.groupBy(word_index.alias("_word")).agg(
            bit_or(bitmask).alias("_bits")
        )
        return replace(template, words=words)

    def mark(self, table: DataFrame, name: str) -> DataFrame:
        """Add a boolean column that is true for all matching rows and a few false positives."""
        word_index, bitmask = self._place()
        joined = table.join(broadcast(self.words), word_index == col("_word"), "left")
        might_contain = col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
        return joined.withColumn(name, might_contain).drop("_word", "_bits")

    def passing(self, table: DataFrame, passes: bool = True) -> DataFrame:
        """Return rows that may match a key or, if `passes` is false, those that cannot."""
        return (
            self.mark(table, "_passes").filter(col("_passes") == passes).drop("_passes")
        )

    def _place(self) -> tuple[Column, Column]:
        """Return a key's word index and bitmask. Keys are cast as the hash is type-dependent."""
        hash_expr = f"xxhash64({', '.join(f'try_cast(`{name}` AS {data_type})' for name, data_type in self.keys)})"
        bit_exprs = (
            f"shiftleft(1L, int({hash_expr} >> {6 * i} & 63))"
            for i in range(_BITS_PER_KEY)
        )
        word_expr = f"pmod({hash_expr} >> {6 * _BITS_PER_KEY}, {self.width})"
        return expr(word_expr), expr(" | ".join(bit_exprs))


@dataclass(frozen=True)
class KeySet:
    """A set of distinct keys that chooses a join strategy based on its measured size.

    A small set is broadcast, so a large table is filtered during the scan without a shuffle.
    Above `BROADCAST_BYTES`, only the Bloom filter (`sieve`) is broadcast, and only rows that pass
    it are shuffled for the exact join. `slots` holds the first key column's bucket IDs at
    `MAX_BUCKETS` buckets. If `is_wide`, the set includes false positives and shuffles no rows.
    """

    rows: DataFrame
    is_small: bool = False
    slots: Sequence[int] = range(MAX_BUCKETS)
    sieve: BloomFilter | None = None
    is_wide: bool = False

    @property
    def is_empty(self) -> bool:
        """Whether the set is known to be empty."""
        return not self.slots

    def buckets(self, column: str | None, count: int) -> set[int]:
        """Return the buckets that may hold these keys, given `count` buckets on `column`."""
        if column == self.rows.columns[0] or self.is_empty:
            return {bucket % count for bucket in self.slots}
        return set(range(count))

    def within(self, table: DataFrame) -> DataFrame:
        """Return the rows of `table` whose key is in this set."""
        candidates = self.sieve.passing(table) if self.sieve else table
        return candidates if self.is_wide else self._join(candidates, "left_semi")

    def outside(self, table: DataFrame) -> DataFrame:
        """Return the rows of `table` whose key is not in this set."""
        if not self.sieve:
            return self._join(table, "left_anti")
        unmatched = self.sieve.passing(table, False)
        candidates = self.sieve.passing(table)
        return (
            unmatched
            if self.is_wide
            else unmatched.unionByName(self._join(candidates, "left_anti"))
        )

    def _join(self, table: DataFrame, how: str) -> DataFrame:
        keys_df = broadcast(self.rows) if self.is_small else self.rows
        return lookup_join(table, keys_df, self.rows.columns, how)


@contextmanager
def key_set(rows: DataFrame, keys: Sequence[str]) -> Iterator[KeySet]:
    """Yield the distinct keys of `rows` as a `KeySet`, cached until the context exits."""
    with cached(rows.select(*keys).distinct()) as distinct_keys:
        key_string = concat_ws("", *(col(key).cast("string") for key in keys))
        key_count, size_bytes, bucket_ids = distinct_keys.agg(
            F.count("*"),
            F.sum(octet_length(key_string) + _BYTES_PER_ROW),
            collect_set(bucket_id(keys[0], MAX_BUCKETS)),
        ).first()
        is_small = (size_bytes or 0) <= BROADCAST_BYTES
        # The broadcast size limit also applies to the Bloom filter.
        width = min(key_count // _KEYS_PER_WORD + 1, BROADCAST_BYTES // _BYTES_PER_ROW)
        if is_small or not width:
            yield KeySet(distinct_keys, is_small, bucket_ids)
        else:
            with cached((bloom_filter := BloomFilter.of(distinct_keys, width)).words):
                yield KeySet(distinct_keys, False, bucket_ids, bloom_filter)


@contextmanager
def covering_set(rows: DataFrame, keys: Sequence[str]) -> Iterator[KeySet]:
    """Like `key_set`, for operations that tolerate extra keys, such as recomputing derived rows.

    A large set also includes its Bloom filter's false positives, which are the same in every table.
    """
    with key_set(rows, keys) as exact_set:
        yield (
            replace(exact_set, slots=range(MAX_BUCKETS), is_wide=True)
            if exact_set.sieve
            else exact_set
        )
