"""Vector utilities: validation, matrix conversion, sharding and distributed shard queries.

A search splits its rows into shards of bounded size and stores each as one row of packed arrays.
Queries are then shuffled to the shards and streamed in batches. Neither side is broadcast or
collected.
"""

from __future__ import annotations

import io
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
)

# Limits on the vector components per shard and the queries that one task runs against a shard.
SHARD_COMPONENTS = 2**22
QUERIES_PER_TASK = 2**20

# Above this limit, each task processes several shards sequentially.
_MAX_TASKS = 2**17

PACKED_SCHEMA = "shard int, arrays binary"

Arrays = dict[str, np.ndarray]
ShardQueryFn = Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]]


class VectorShape(NamedTuple):
    """The number of valid vectors in a table and their dimensionality."""

    rows: int
    dimensions: int


@dataclass(frozen=True)
class QuantizationGrid:
    """Quantizes a component c to the integer floor(scale * c) + offset."""

    scale: float
    offset: int = 0

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """Quantize the vectors. Out-of-range values raise OverflowError rather than wrap around."""
        scaled = np.floor(vectors.astype(np.float64) * self.scale)
        if np.abs(scaled).max(initial=0) + abs(self.offset) >= 2**60:
            raise OverflowError(
                f"a component is too large for a grid of scale {self.scale}"
            )
        return scaled.astype(np.int64) + self.offset


def is_valid_vector(vector_col: str, dimensions: int | None = None) -> Column:
    """Check that a vector is non-empty, finite and, if specified, of length `dimensions`."""
    # The NaN check evaluates to null if a component is null, which also filters out the row.
    is_finite = ~array_contains(vector_col, lit(math.nan).cast("float"))
    is_finite &= (array_min(vector_col) > -math.inf) & (
        array_max(vector_col) < math.inf
    )
    return (
        is_finite
        if dimensions is None
        else is_finite & (size(vector_col) == dimensions)
    )


def infer_shape(df: DataFrame, vector_col: str) -> VectorShape:
    """Return the most common length among valid vectors and its row count.

    Ties go to the greater length. Vectors of any other length come from a different model and are
    not comparable.
    """
    length_counts = (
        df.filter(is_valid_vector(vector_col))
        .groupBy(size(vector_col).alias("length"))
        .count()
    )
    return VectorShape(
        *length_counts.agg(F.max(struct("count", "length"))).first()[0] or (0, 1)
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length vectors to a matrix with one row per vector."""
    combined = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return combined.flatten().to_numpy().reshape(len(combined), -1)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array. This is the inverse of `to_matrix`."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def iter_row_slices(num_rows: int, width: int, max_cells: int) -> Iterator[slice]:
    """Yield row slices of at most `max_cells` cells each, but always at least one row."""
    rows_per_slice = max(1, max_cells // max(width, 1))
    return (
        slice(start, start + rows_per_slice)
        for start in range(0, num_rows, rows_per_slice)
    )


def argsort_and_deduplicate(ids: np.ndarray, *columns: np.ndarray) -> np.ndarray:
    """Return row indices sorted by id, keeping one index for each set of identical rows."""
    order = np.argsort(ids)
    if (np.diff(ids[order]) != 0).all():
        return order
    content_ids = np.unique(np.column_stack(columns), axis=0, return_inverse=True)[1]
    return np.unique(
        np.column_stack([ids, content_ids.ravel()]), axis=0, return_index=True
    )[1]


def shard_size(
    df: DataFrame, shape: VectorShape, max_components: int = SHARD_COMPONENTS
) -> int:
    """Return the rows per shard: enough to fill `max_components`, or fewer to use every core."""
    rows_per_core = math.ceil(
        shape.rows / df.sparkSession.sparkContext.defaultParallelism
    )
    return max(1, min(rows_per_core, max_components // shape.dimensions))


def pack_shards(
    df: DataFrame, shards: int, build_arrays: Callable[[pa.Table], Arrays]
) -> DataFrame:
    """Group rows by `shard` and serialize each group's `build_arrays` result into `arrays`."""

    def pack_group(table: pa.Table) -> pa.Table:
        return pa.table(
            {"shard": table["shard"][:1], "arrays": [pack_arrays(build_arrays(table))]}
        )

    partitioned_df = df.repartitionById(max(1, shards), "shard")
    return partitioned_df.groupBy("shard").applyInArrow(pack_group, PACKED_SCHEMA)


def pack_arrays(arrays: Arrays) -> bytes:
    """Serialize named arrays to bytes in NPZ format."""
    buffer = io.BytesIO()
    np.savez(buffer, **arrays)
    return buffer.getvalue()


def unpack_shard(arrays: pa.Scalar) -> Arrays:
    """Deserialize the arrays of one packed shard."""
    return dict(np.load(io.BytesIO(arrays.as_py())))


def replicate_to_shards(
    queries_df: DataFrame, shards: int, first_shard: int = 0
) -> DataFrame:
    """Replicate each query for every `shard` from `first_shard` to `shards - 1`."""
    return queries_df.withColumn(
        "shard", explode(sequence(lit(first_shard), lit(shards - 1)))
    )


def query_shards(
    packed_df: DataFrame,
    shards: int,
    queries_df: DataFrame,
    num_queries: int,
    open_shard: Callable[[Arrays], ShardQueryFn],
    schema: str,
) -> DataFrame:
    """Run queries against packed shards. `queries_df` has a row per query `id` and target `shard`.

    A task opens a shard once and holds only that shard and one batch of queries in memory. If
    `num_queries` exceeds the per-task limit, queries are distributed across replicas of each shard.
    """
    num_replicas = max(1, math.ceil(num_queries / QUERIES_PER_TASK))
    replicas_df = packed_df.withColumn(
        "copy", explode(sequence(lit(0), lit(num_replicas - 1)))
    )
    salted_queries_df = queries_df.withColumn(
        "copy", pmod(F.hash("id"), lit(num_replicas))
    )
    num_tasks = min(max(1, shards) * num_replicas, _MAX_TASKS)
    partition_id = (col("shard").cast("long") * num_replicas + col("copy")) % num_tasks

    def query_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_shard, query_fn = None, None
        for batch in batches:
            shard_ids, starts = np.unique(batch["shard"].to_numpy(), return_index=True)
            for shard_id, start, stop in zip(
                shard_ids, starts, [*starts[1:], len(batch)]
            ):
                if batch["arrays"][start].is_valid:
                    current_shard = shard_id
                    query_fn = open_shard(unpack_shard(batch["arrays"][start]))
                query_count = batch["arrays"][start:stop].null_count
                if query_count and shard_id == current_shard:
                    yield from query_fn(batch[stop - query_count : stop])

    return (
        replicas_df.unionByName(salted_queries_df, allowMissingColumns=True)
        .repartitionById(num_tasks, partition_id.cast("int"))
        .sortWithinPartitions("shard", "copy", col("arrays").isNull())
        .mapInArrow(query_partition, schema)
    )


def to_record_batches(
    results: list[tuple[np.ndarray, ...]], schema: str
) -> Iterator[pa.RecordBatch]:
    """Concatenate query results, each a tuple of column arrays, into a single record batch."""
    if results:
        names = [field.split()[0] for field in schema.split(",")]
        yield pa.record_batch(
            [np.concatenate(column) for column in zip(*results)], names
        )


def top_k_per_group(
    df: DataFrame, group_cols: list[str], score: str, tiebreaker: str, count: int
) -> DataFrame:
    """Return the `count` highest-scoring rows per group, with a 1-based `rank`.

    Ties go to the smaller `tiebreaker`. Spark applies the per-group limit within each task before
    the shuffle.
    """
    window = Window.partitionBy(*group_cols).orderBy(desc(score), tiebreaker)
    return df.withColumn("rank", row_number().over(window)).filter(col("rank") <= count)
