"""Array helpers for processing Arrow record batches on executors."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 2**20


class EncodedWords(NamedTuple):
    """Dictionary-encoded texts: the vocabulary, each word's index into it, and per-text word counts."""

    vocabulary: pa.Array
    ids: np.ndarray
    lengths: np.ndarray


def with_small_arrow_batches(df: DataFrame) -> DataFrame:
    """Lower the session's Arrow batch size, unless it is already configured, and return `df`.

    Spark's default suits narrow rows. With whole documents, both the JVM and the Python worker
    would hold several off-heap copies of a large batch.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        conf.set(_BATCH_BYTES_CONF_KEY, _BATCH_BYTES)
    return df


def coalesce_batches(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows to hold as close to `max_bytes` of `text` as possible without splitting a text."""
    remainder = []
    for batch in batches:
        combined = pa.concat_batches([*remainder, batch])
        *full_batches, last_batch = [
            combined[chunk] for chunk in chunk_by_bytes(combined["text"], max_bytes)
        ] or [combined]
        yield from full_batches
        remainder = [last_batch]
    yield from filter(len, remainder)


def chunk_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield slices of `texts` totaling at most `max_bytes`. An oversized text gets its own slice."""
    end_offsets = pc.binary_length(texts).fill_null(0).to_numpy().cumsum(dtype=np.int64)
    start = 0
    while start < len(end_offsets):
        limit = max_bytes + (end_offsets[start - 1] if start else 0)
        stop = max(start + 1, int(np.searchsorted(end_offsets, limit, side="right")))
        yield slice(start, stop)
        # Workers are reused, and Arrow's allocator would otherwise retain the last chunk's memory.
        pa.default_memory_pool().release_unused()
        start = stop


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts on ASCII whitespace and dictionary-encode the words. A null text has no words."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    encoded = pc.dictionary_encode(word_lists.flatten())
    lengths = pc.list_value_length(word_lists).fill_null(0).to_numpy().astype(np.int64)
    return EncodedWords(encoded.dictionary, encoded.indices.to_numpy(), lengths)


def to_byte_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values, and their start offsets plus the end offset."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from data and offset buffers. Inverse of `to_byte_buffers`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def segment_starts(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given lengths."""
    return lengths.cumsum() - lengths


def segment_indices(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated index ranges of the segments with the given starts and lengths."""
    return (starts - segment_starts(lengths)).repeat(lengths) + np.arange(lengths.sum())


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each consecutive segment of rows. Empty segments sum to 0."""
    sums = np.zeros((len(lengths), *values.shape[1:]), values.dtype)
    non_empty = lengths > 0
    sums[non_empty] = np.add.reduceat(values, segment_starts(lengths)[non_empty])
    return sums


def compress_ints(values: np.ndarray) -> bytes:
    """Compress non-negative integers by splitting them into byte planes and applying Zstandard."""
    byte_width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :byte_width].T
    return bytes([byte_width]) + zstandard.compress(planes.tobytes(), 1)


def decompress_ints(compressed: bytes) -> np.ndarray:
    """Decompress the output of `compress_ints` into an int64 array."""
    planes = np.frombuffer(zstandard.decompress(compressed[1:]), np.uint8).reshape(
        compressed[0], -1
    )
    value_bytes = np.zeros((planes.shape[1], 8), np.uint8)
    value_bytes[:, : compressed[0]] = planes.T
    return value_bytes.view("<i8").ravel()
