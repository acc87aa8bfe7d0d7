"""Pack tokenized documents into fixed-length sequences with little padding.

A document is split only if it is longer than the context window. Only the histogram of piece
lengths is collected to the driver, where `packing_plan` decides which lengths share a sequence.
Each piece is then assigned a slot based on its rank among pieces of the same length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    row_number,
    rpad,
    sort_array,
    struct,
    xxhash64,
)

from lakewarden.llm.batches import (
    from_byte_buffers,
    with_small_arrow_batches,
    chunk_by_bytes,
    segment_starts,
)
from lakewarden.llm.expressions import literal_table
from lakewarden.llm.packing_plan import PackingPlan, plan_packing
from lakewarden.llm.tokens import ID_BYTES, Encoder
from lakewarden.sources.scratch import materialize

WINDOW = 1024

# The number of three-length combinations, and thus the planning cost, is quadratic in the window.
MAX_WINDOW = 8192

_CHUNK_BYTES = 4 * 2**20
_PIECES_PER_BUCKET = 20_000
_MIN_BUCKETS = 64


def tokenize_and_split(
    docs_df: DataFrame, tokenizer: str, window: int = WINDOW, eos_id: int = 0
) -> DataFrame:
    """Tokenize each `text`, append `eos_id`, and split the IDs into full windows and a remainder.

    Returns one row per piece with `doc_id`, `start` (token offset within the document), `length`,
    `doc_tokens` (token count of the document) and `ids` (little-endian uint32 values). `tokenizer`
    is the content of a tokenizer file. Null or empty text yields only the EOS token, and very long
    text is tokenized in full. Duplicate rows each produce their own pieces. Other columns are
    ignored.
    """

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer)
        for batch in batches:
            for chunk in chunk_by_bytes(batch["text"], _CHUNK_BYTES):
                ids, doc_lengths = encoder.encode(batch["text"][chunk])
                ids = np.insert(ids, doc_lengths.cumsum(), eos_id)
                doc_lengths = doc_lengths + 1
                pieces_per_doc = -(-doc_lengths // window)
                doc_index = np.arange(len(doc_lengths)).repeat(pieces_per_doc)
                start = (
                    np.arange(len(doc_index))
                    - segment_starts(pieces_per_doc)[doc_index]
                ) * window
                length = np.minimum(doc_lengths[doc_index] - start, window)
                offsets = np.r_[0, length.cumsum()] * ID_BYTES
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][chunk].take(doc_index),
                        "start": start,
                        "length": length,
                        "doc_tokens": doc_lengths[doc_index],
                        "ids": from_byte_buffers(ids.view(np.uint8), offsets),
                    }
                )

    id_type = docs_df.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, start long, length long, doc_tokens long, ids binary"
    texts_df = with_small_arrow_batches(docs_df).select(
        "doc_id", col("text").cast("string")
    )
    return texts_df.mapInArrow(tokenize_partition, schema)


def pack_pieces(pieces_df: DataFrame, window: int = WINDOW) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` within that sequence.

    `pieces_df` must have `doc_id`, `start` and a `length` between 1 and `window`; other columns
    are passed through. Sequences are numbered from 0 and filled contiguously from offset 0. The
    layout is independent of row order, and empty input produces an empty result.

    Pieces of equal length are ranked within hash buckets to avoid skew on the most common length.
    """
    if window > MAX_WINDOW:
        raise ValueError(f"the window must be at most {MAX_WINDOW}")
    input_df = pieces_df.drop("sequence_id", "offset")
    materialized_df = materialize(input_df)
    histogram = dict(materialized_df.groupBy("length").count().collect())
    slots_df = literal_table(
        pieces_df.sparkSession,
        list(_assign_slots(plan_packing(histogram, window))),
        "length long, first_rank long, end_rank long, copies long, sequence long, offset long",
    )

    num_buckets = max(
        _MIN_BUCKETS, max(histogram.values(), default=0) // _PIECES_PER_BUCKET
    )
    bucket = pmod(xxhash64("doc_id", "start"), lit(num_buckets)).alias("bucket")
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("bucket"))
    bucket_sizes_df = materialized_df.groupBy("length", bucket).count()
    bucket_window = Window.partitionBy("length", "bucket").orderBy(
        "piece.doc_id", "piece.start"
    )
    return (
        materialized_df.select(struct("*").alias("piece"), "length", bucket)
        .join(
            bucket_sizes_df.withColumn("before", running_total - col("count")),
            ["length", "bucket"],
        )
        .withColumn("rank", col("before") + row_number().over(bucket_window) - 1)
        .join(broadcast(slots_df), "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "piece.*",
            "sequence + (rank - first_rank) div copies AS sequence_id",
            "offset + (rank - first_rank) % copies * length AS offset",
        )
    )


def build_padded_sequences(packed_df: DataFrame, window: int = WINDOW) -> DataFrame:
    """Return one row per `sequence_id` with `ids` zero-padded to `window`, and `piece_lengths`.

    `packed_df` is the output of `pack_pieces`: each piece must have its own slot and non-null
    `ids`. Empty input produces no sequences.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            rpad(concatenated_ids, window * ID_BYTES, lit(b"\0")).alias("ids"),
            col("pieces.length").alias("piece_lengths"),
        )
    )


def _assign_slots(plan: PackingPlan) -> Iterator[tuple[int, ...]]:
    """Allocate the next range of piece ranks to each length in each combination."""
    next_rank, sequence_id = Counter(), 0
    for lengths, repeats in sorted(plan.items(), reverse=True):
        offset = 0
        for length, copies in Counter(lengths).items():
            yield length, next_rank[length], next_rank[
                length
            ] + copies * repeats, copies, sequence_id, offset
            next_rank[length] += copies * repeats
            offset += copies * length
        sequence_id += repeats
