"""Annotate each token in a corpus with the corpus-wide counts of the n-grams ending at it.

A join with one row per token would shuffle many times the size of the corpus. Instead, documents
are grouped into blocks of several megabytes and the counts are exchanged as compressed arrays:

1. each block counts its n-grams locally and sends them to the shards that own their hashes;
2. each shard sums the counts from all blocks and responds to each block in request order;
3. each block maps the returned counts back to its tokens.

N-grams are deduplicated within each block and sharded by hash rather than by word, so frequent
words and passages do not cause skew. Counts are never pruned or collected to the driver.
N-grams are identified by 64-bit hashes.

The numbers of blocks and shards both grow with the corpus, so all-to-all messaging would grow
quadratically. Each sender therefore addresses at most `FAN_OUT` hash ranges. When there are more
shards, a relay merges the requests from a group of senders for one range, forwards them to its
subranges, and routes the responses back. One relay level scales to hundreds of terabytes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, pmod, xxhash64
from xxhash import xxh64_intdigest

from lakewarden.llm.batches import (
    coalesce_batches,
    with_small_arrow_batches,
    compress_ints,
    segment_starts,
    split_words,
    decompress_ints,
)
from lakewarden.sources.scratch import materialize

# Document roles. All documents are scored; only COUNTED and TUNING contribute to the counts.
SCORED, COUNTED, TUNING = 0, 1, 2

BLOCK_BYTES = 16 * 2**20
TOKENS_PER_SHARD = 1_500_000
FAN_OUT = 8_192

# A space can never be a word, so it is safe to use as the end-of-document token.
_END_TOKEN = b" "

_REQUEST_SCHEMA = (
    "shard long, n int, sender long, keys binary, counts binary, tuning binary"
)
_RESPONSE_SCHEMA = (
    "sender long, n int, shard long, counts binary, tuning binary, new_words long"
)
_BLOCK_SCHEMA = (
    "block long, tokens binary, hashes binary, docs array<long>, n_tokens array<long>"
)
_COUNTS_SCHEMA = "counts array<binary>, deleted array<binary>, new_words long"


class CorpusTotals(NamedTuple):
    """Number of documents and tokens that a set of counts was computed from."""

    docs: int
    tokens: int


class CountedCorpus(NamedTuple):
    """Per-block counts, corpus totals with and without the tuning set, and the vocabulary size.

    Each block holds the `doc_ids`, `roles` and `lengths` of its documents. For each n, `counts`
    has one count per token. `deleted` has one count per token of the tuning documents, computed
    with the tuning set held out.
    """

    blocks: DataFrame
    totals: CorpusTotals
    deleted_totals: CorpusTotals
    vocabulary: int


class RoutingTree(NamedTuple):
    """Recursive partitioning of the hash space, `levels` deep with `width` subranges per range."""

    width: int
    levels: int

    @classmethod
    def to(cls, num_shards: int, fan_out: int = FAN_OUT) -> RoutingTree:
        """Build the shallowest, then narrowest, tree with at least `num_shards` leaves."""
        if fan_out < 2:
            raise ValueError("the fan-out must be 2 or more")
        levels = next(levels for levels in count(1) if fan_out**levels >= num_shards)
        return cls(
            next(width for width in count(1) if width**levels >= num_shards), levels
        )

    def cut(self, keys: np.ndarray, level: int, parent: int) -> dict[int, slice]:
        """Split sorted hashes from the `parent` range into a slice per non-empty range at `level`."""
        shards = range(parent * self.width, (parent + 1) * self.width)
        lower_bounds = np.array(
            [shard * 2**64 // self.width**level for shard in shards], np.uint64
        )
        offsets = np.r_[np.searchsorted(keys, lower_bounds), len(keys)]
        return {
            shards[i]: slice(*offsets[i : i + 2])
            for i in np.flatnonzero(np.diff(offsets))
        }


class _HashCounts(NamedTuple):
    """Sorted distinct hashes with their counts in the full training set and its tuning subset."""

    keys: np.ndarray
    counts: np.ndarray
    tuning: np.ndarray

    def messages(
        self, sender: int, n: int, shard_slices: dict[int, slice]
    ) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "shard": list(shard_slices),
                "n": np.full(len(shard_slices), n, np.int32),
                "sender": np.full(len(shard_slices), sender),
                "keys": [
                    _pack_hashes(self.keys[part]) for part in shard_slices.values()
                ],
                "counts": [
                    compress_ints(self.counts[part]) for part in shard_slices.values()
                ],
                "tuning": [
                    compress_ints(self.tuning[part]) for part in shard_slices.values()
                ],
            }
        )


class _RequestGroup:
    """Requests received by one shard or relay for one n, with their counts summed in `merged`."""

    def __init__(self, asked: pa.Table) -> None:
        keys = [_unpack_hashes(packed) for packed in asked["keys"].to_pylist()]
        counts, tuning = _unpack_message_counts(asked)
        unique_keys, self._index = np.unique(np.concatenate(keys), return_inverse=True)
        self._asked, self._tunes = asked, tuning > 0
        self._bounds = np.cumsum([len(request_keys) for request_keys in keys])[:-1]
        sums = (
            np.bincount(self._index, weights).astype(np.int64)
            for weights in (counts, tuning)
        )
        self.merged = _HashCounts(unique_keys, *sums)

    def answers(
        self, counts: np.ndarray, tuning: np.ndarray, new_words: int
    ) -> pa.Table:
        """Return the totals each sender requested. Tuning totals are only sent where needed."""
        masked_tuning = tuning[self._index] * self._tunes
        return pa.table(
            {
                **{column: self._asked[column] for column in ("sender", "n", "shard")},
                "counts": [
                    compress_ints(part)
                    for part in np.split(counts[self._index], self._bounds)
                ],
                "tuning": [
                    compress_ints(part)
                    for part in np.split(masked_tuning, self._bounds)
                ],
                "new_words": np.r_[new_words, np.zeros(len(self._bounds), np.int64)],
            }
        )


def count_ngrams(
    docs: DataFrame,
    order: int,
    block_bytes: int = BLOCK_BYTES,
    tokens_per_shard: int = TOKENS_PER_SHARD,
    fan_out: int = FAN_OUT,
) -> CountedCorpus:
    """Count n-grams up to `order` in a DataFrame with `doc_id`, `text` and `role` columns.

    The sizing parameters only affect performance, not the counts.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    doc_schema = f"doc_ids array<{id_type}>, roles binary, lengths binary"
    texts_df = with_small_arrow_batches(docs)
    blocks_df = materialize(
        texts_df.mapInArrow(
            lambda batches: _encode_blocks(batches, block_bytes),
            f"{doc_schema}, {_BLOCK_SCHEMA}",
        )
    )
    role_totals = blocks_df.agg(
        *(
            coalesce(F.sum(col(column)[role]), lit(0))
            for role in (SCORED, COUNTED, TUNING)
            for column in ("docs", "n_tokens")
        )
    ).first()
    scored, counted, tuning = (CorpusTotals(*role_totals[i : i + 2]) for i in (0, 2, 4))
    num_shards = max(
        1,
        math.ceil((scored.tokens + counted.tokens + tuning.tokens) / tokens_per_shard),
    )

    tree = RoutingTree.to(num_shards, fan_out)
    requests_df = blocks_df.drop("doc_ids").mapInArrow(
        lambda batches: _build_count_requests(batches, order, tree), _REQUEST_SCHEMA
    )
    counts_df = materialize(
        blocks_df.groupBy("block")
        .cogroup(_exchange_counts(requests_df, tree).groupBy("sender"))
        .applyInArrow(
            lambda block_table, replies: _assemble_block_counts(
                block_table, replies, order
            ),
            f"{doc_schema}, {_COUNTS_SCHEMA}",
        )
    )
    totals = CorpusTotals(counted.docs + tuning.docs, counted.tokens + tuning.tokens)
    vocab_size = counts_df.agg(F.sum("new_words")).first()[0] or 0
    return CountedCorpus(counts_df, totals, counted, vocab_size)


def lag_within_documents(
    values: np.ndarray, lengths: np.ndarray, fill_value: int
) -> np.ndarray:
    """Return the previous token's value for each token, or `fill_value` at a document start."""
    shifted = np.roll(values, 1)
    shifted[segment_starts(lengths)] = fill_value
    return shifted


def unpack_counts(packed: bytes) -> np.ndarray:
    """Decode one element of a block's `counts` or `deleted` array."""
    encoded = decompress_ints(packed)
    return encoded[1 : 1 + encoded[0]][encoded[1 + encoded[0] :]]


def _pack_counts(counts: np.ndarray) -> bytes:
    """Dictionary-encode and compress counts, since large counts repeat with their words."""
    encoded = pc.dictionary_encode(pa.array(counts, pa.int64()))
    return compress_ints(
        np.r_[len(encoded.dictionary), encoded.dictionary, encoded.indices]
    )


def _pack_hashes(hashes: np.ndarray) -> bytes:
    """Delta-encode and compress hashes. Deltas of sorted hashes need fewer bits than the values."""
    return compress_ints(np.diff(hashes, prepend=np.uint64(0)))


def _unpack_hashes(packed: bytes) -> np.ndarray:
    return decompress_ints(packed).view(np.uint64).cumsum()


def _encode_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    first_block_id = TaskContext.get().partitionId() << 24
    for block_id, batch in enumerate(
        coalesce_batches(batches, block_bytes), start=first_block_id
    ):
        words = split_words(pc.ascii_lower(batch["text"]))
        pa.default_memory_pool().release_unused()
        vocabulary = [*words.vocabulary.cast(pa.binary()).to_pylist(), _END_TOKEN]
        tokens = np.insert(words.ids, words.lengths.cumsum(), len(vocabulary) - 1)
        hashes = np.fromiter(map(xxh64_intdigest, vocabulary), "<u8")
        # Assign token IDs by descending frequency, then by hash; both improve compression.
        vocab_order = np.lexsort((hashes, -np.bincount(tokens)))
        tokens = vocab_order.argsort().astype(np.int32)[tokens]
        hashes = hashes[vocab_order]
        roles = batch["role"].to_numpy()
        lengths = words.lengths + 1
        yield pa.record_batch(
            {
                "doc_ids": pa.ListArray.from_arrays([0, len(roles)], batch["doc_id"]),
                "roles": [compress_ints(roles)],
                "lengths": [compress_ints(lengths)],
                "block": [block_id],
                "tokens": [compress_ints(tokens)],
                "hashes": [_pack_hashes(hashes)],
                "docs": [np.bincount(roles, minlength=3)],
                "n_tokens": [np.bincount(roles, lengths, 3).astype(np.int64)],
            }
        )
    pa.default_memory_pool().release_unused()


def _hash_ngrams(block: dict, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n, yield the block's sorted distinct hashes and each token's index into them."""
    hashes = _unpack_hashes(block["hashes"])
    tokens = decompress_ints(block["tokens"]).astype(np.int32)
    unique_hashes, inverse = np.unique(hashes, return_inverse=True)
    yield unique_hashes, inverse[tokens]
    keys = hashes[tokens]
    for _ in range(1, order):
        keys = lag_within_documents(keys, decompress_ints(block["lengths"]), 1)
        keys ^= keys >> np.uint64(29)
        keys *= np.uint64(0x9E3779B97F4A7C15)
        keys += hashes[tokens]
        yield np.unique(keys, return_inverse=True)


def _token_roles(block: dict) -> np.ndarray:
    return (
        decompress_ints(block["roles"])
        .astype(np.int8)
        .repeat(decompress_ints(block["lengths"]))
    )


def _build_count_requests(
    batches: Iterator[pa.RecordBatch], order: int, tree: RoutingTree
) -> Iterator[pa.RecordBatch]:
    single_row_batches = (
        batch.slice(i, 1) for batch in batches for i in range(len(batch))
    )
    for (block,) in map(pa.RecordBatch.to_pylist, single_row_batches):
        roles = _token_roles(block)
        for n, (keys, inverse) in enumerate(_hash_ngrams(block, order), start=1):
            counts = np.bincount(inverse[roles != SCORED], minlength=len(keys))
            tuning = np.bincount(inverse[roles == TUNING], minlength=len(keys))
            yield _HashCounts(keys, counts, tuning).messages(
                block["block"], n, tree.cut(keys, 1, 0)
            )


def _exchange_counts(asked: DataFrame, tree: RoutingTree, level: int = 1) -> DataFrame:
    """Return one response for each request addressed to a hash range at `level`."""
    if level == tree.levels:
        return asked.groupBy("shard", "n").applyInArrow(
            _aggregate_shard_counts, _RESPONSE_SCHEMA
        )

    def forward_requests(key: tuple[pa.Scalar, ...], requests: pa.Table) -> pa.Table:
        (shard, n, relay), merged = (scalar.as_py() for scalar in key), _RequestGroup(
            requests
        ).merged
        return pa.table(
            merged.messages(relay, n, tree.cut(merged.keys, level + 1, shard))
        )

    num_relays = tree.width ** (tree.levels - level)
    routed_df = asked.withColumn("relay", pmod(xxhash64("sender"), lit(num_relays)))
    grouped_requests = routed_df.groupBy("shard", "n", "relay")
    responses_df = _exchange_counts(
        grouped_requests.applyInArrow(forward_requests, _REQUEST_SCHEMA),
        tree,
        level + 1,
    )
    with_parent_df = responses_df.withColumn("parent", expr(f"shard div {tree.width}"))
    return grouped_requests.cogroup(
        with_parent_df.groupBy("parent", "n", "sender")
    ).applyInArrow(_relay_responses, _RESPONSE_SCHEMA)


def _aggregate_shard_counts(asked: pa.Table) -> pa.Table:
    """Sum the requests for one shard and n, and respond with the corpus-wide totals."""
    request_group = _RequestGroup(asked)
    _, counts, tuning = request_group.merged
    new_words = np.count_nonzero(counts) if asked["n"][0].as_py() == 1 else 0
    return request_group.answers(counts, tuning, new_words)


def _relay_responses(asked: pa.Table, replies: pa.Table) -> pa.Table:
    new_words = pc.sum(replies["new_words"]).as_py()
    return _RequestGroup(asked).answers(
        *_unpack_message_counts(replies.sort_by("shard")), new_words
    )


def _unpack_message_counts(messages: pa.Table) -> Iterator[np.ndarray]:
    """Yield the concatenated `counts` of all messages, then their concatenated `tuning` counts."""
    for column in ("counts", "tuning"):
        yield np.concatenate(
            [decompress_ints(packed) for packed in messages[column].to_pylist()]
        )


def _assemble_block_counts(
    block_table: pa.Table, replies: pa.Table, order: int
) -> pa.Table:
    (block,) = block_table.to_pylist()
    is_tuning = _token_roles(block) == TUNING
    counts, deleted_counts = [], []
    for n, (_, inverse) in enumerate(_hash_ngrams(block, order), start=1):
        totals, tuning = _unpack_message_counts(
            replies.filter(pc.equal(replies["n"], n)).sort_by("shard")
        )
        counts.append(_pack_counts(totals[inverse]))
        deleted_counts.append(_pack_counts((totals - tuning)[inverse[is_tuning]]))
    return pa.table(
        {
            **{
                column: block_table[column]
                for column in ("doc_ids", "roles", "lengths")
            },
            "counts": [counts],
            "deleted": [deleted_counts],
            "new_words": [pc.sum(replies["new_words"]).as_py()],
        }
    )
