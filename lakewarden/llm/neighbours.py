"""Approximate nearest neighbour search by inner product, using a permutation index.

Each vector is represented by an ordered list of its nearest pivots and added to their inverted
files (see `pivot_files`). Its nearest pivot also determines its shard. A query probes the shards of
its nearest pivots, ranks their rows by footrule distance, and scores only the top candidates exactly.

The number of shards and candidates needed depends on the data, so both are tuned: a sample of the
queries is first answered by brute force, and the search parameters are set to reach a target recall.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrow_udf,
    avg,
    coalesce,
    col,
    explode,
    lit,
    xxhash64,
)

from lakewarden.llm import vectors
from lakewarden.llm.batches import segment_indices, segment_starts
from lakewarden.llm.corpus import publish_table
from lakewarden.llm.pivot_files import InvertedFile, Pivots, build_inverted_file
from lakewarden.sources import files
from lakewarden.sources.scratch import materialize

NUM_PIVOTS = 2048
PREFIX_LENGTH = 64
TARGET_RECALL = 0.96

# Sample sizes: rows per pivot for pivot selection, and queries to answer by brute force.
SAMPLED_ROWS_PER_PIVOT = 2
SAMPLED_QUERIES = 128

# Fraction of the allowed misses that may come from shards a query does not probe.
_ROUTING_MISS_FRACTION = 0.2

_RESULT_SCHEMA = "query_id long, vec_id long, score double"

# Table name of a saved index, and the sentinel shard id of the row that stores its layout.
_SAVED, _LAYOUT_ROW = "shards", -1


@dataclass(frozen=True)
class ShardLayout:
    """A range partitioning of rows into equal-sized shards, ordered by nearest pivot.

    `counts` holds the row count per pivot. A pivot with many rows spans several shards.
    """

    pivots: Pivots
    counts: np.ndarray
    shard_size: int

    @property
    def shards(self) -> int:
        """The number of shards."""
        return math.ceil(self.counts.sum() / self.shard_size)

    def place(self, points: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Assign each vector to one of its nearest pivot's shards, chosen by its hash."""
        pivot_ids = self.pivots.nearest(points, 1)[:, 0]
        return (
            segment_starts(self.counts)[pivot_ids] + hashes % self.counts[pivot_ids]
        ) // self.shard_size

    def spans(self, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last shard of each pivot."""
        starts = segment_starts(self.counts)[pivots]
        return (
            starts // self.shard_size,
            (starts + self.counts[pivots] - 1) // self.shard_size,
        )


@dataclass(frozen=True)
class VectorIndex:
    """A layout and its stored shards, each with its vectors and their inverted file."""

    layout: ShardLayout
    packed: DataFrame


@dataclass(frozen=True)
class SearchParams:
    """A query probes the shards of its `reach` nearest pivots and scores `depth` rows in each."""

    reach: int
    depth: int


def build_index(
    df: DataFrame,
    pivots: int = NUM_PIVOTS,
    prefix: int = PREFIX_LENGTH,
    shard_components: int = vectors.SHARD_COMPONENTS,
) -> VectorIndex:
    """Index all rows of `vec_id` and `embedding`, materialised in the shared checkpoint directory.

    Only pivot selection uses a sample, of `SAMPLED_ROWS_PER_PIVOT` rows per pivot. A row is
    excluded if its id is null, or its vector is null, empty, zero, of an unexpected dimension, or
    has a null or non-finite component. Exact duplicates count once; distinct vectors sharing an id
    are all indexed. Other columns are ignored. Vectors may be of any length, and empty input gives
    an index that returns no results.
    """
    shape = vectors.infer_shape(_filter_valid_vectors(df), "embedding")
    valid_df = _filter_valid_vectors(df, shape.dimensions)
    sample = _sample_by_hash(valid_df, pivots * SAMPLED_ROWS_PER_PIVOT).toArrow()[
        "embedding"
    ]
    points = (
        vectors.to_matrix(sample) if len(sample) else np.ones((1, shape.dimensions))
    )
    selected_pivots = Pivots.spread_over(points, pivots, prefix)

    @arrow_udf("int")
    def assign_pivot(embeddings: pa.Array) -> pa.Array:
        return pa.array(selected_pivots.nearest(vectors.to_matrix(embeddings), 1)[:, 0])

    pivot_counts = (
        valid_df.groupBy(assign_pivot("embedding").alias("home")).count().toArrow()
    )
    counts = np.ones(len(selected_pivots.units), np.int64)
    counts[pivot_counts["home"].to_numpy()] = pivot_counts["count"].to_numpy()
    layout = ShardLayout(
        selected_pivots, counts, vectors.shard_size(df, shape, shard_components)
    )

    @arrow_udf("int")
    def assign_shard(embeddings: pa.Array, hashes: pa.Array) -> pa.Array:
        return pa.array(
            layout.place(vectors.to_matrix(embeddings), hashes.to_numpy()), pa.int32()
        )

    def index_shard(table: pa.Table) -> vectors.Arrays:
        ids = table["id"].to_numpy()
        points = vectors.to_matrix(table["embedding"])
        order = vectors.argsort_and_deduplicate(ids, points)
        return build_inverted_file(ids[order], points[order], selected_pivots)

    sharded_df = valid_df.withColumn("shard", assign_shard("embedding", xxhash64("id")))
    return VectorIndex(
        layout, materialize(vectors.pack_shards(sharded_df, layout.shards, index_shard))
    )


def save_index(index: VectorIndex, path: str) -> None:
    """Save an index atomically for use by later applications. Fails if one already exists.

    The layout is stored as an extra row alongside the shards, so a single commit covers both.
    """
    spark = index.packed.sparkSession
    layout = index.layout
    if files.exists(spark, f"{path}/{_SAVED}"):
        raise FileExistsError(f"{path} already holds an index")
    sizes = np.array([layout.pivots.prefix, layout.shard_size])
    arrays = {"units": layout.pivots.units, "counts": layout.counts, "sizes": sizes}
    layout_row = pa.table(
        {"shard": [_LAYOUT_ROW], "arrays": [vectors.pack_arrays(arrays)]}
    )
    publish_table(
        index.packed.union(spark.createDataFrame(layout_row, vectors.PACKED_SCHEMA)),
        path,
        _SAVED,
    )


def load_index(spark: SparkSession, path: str) -> VectorIndex:
    """Load an index written by `save_index`. Only the layout is read eagerly."""
    stored_df = spark.read.schema(vectors.PACKED_SCHEMA).parquet(f"{path}/{_SAVED}")
    is_layout = col("shard") == _LAYOUT_ROW
    arrays = vectors.unpack_shard(stored_df.filter(is_layout).toArrow()["arrays"][0])
    prefix, shard_size = arrays["sizes"].tolist()
    layout = ShardLayout(Pivots(arrays["units"], prefix), arrays["counts"], shard_size)
    return VectorIndex(layout, stored_df.filter(~is_layout))


def search(
    index: VectorIndex, queries: DataFrame, k: int, params: SearchParams | None = None
) -> DataFrame:
    """Find each query's `k` approximate nearest neighbours.

    Returns `query_id`, `rank` (1-based), `vec_id` and `score`. The score is the double-precision
    inner product of the original vectors, with ties broken by the smaller id. A query never matches
    its own id, and returns all other rows if there are fewer than `k`. `queries` has `vec_id` and
    `embedding` and is filtered like the indexed rows; if several vectors share an id, the smallest
    is used. If `params` is omitted, it is chosen by `tune_search_params`.
    """
    params = params or tune_search_params(index, queries, k)
    layout = index.layout
    queries_df = _prepare_queries(index, queries)
    prefix = layout.pivots.prefix
    # Each pivot is an indexed row, so these minimums give enough candidates for any `params`.
    reach = max(params.reach, k + 1)
    depth = max(params.depth, k + 1)

    @arrow_udf("struct<listed array<int>, shards array<int>>")
    def route(embeddings: pa.Array) -> pa.Array:
        num_pivots = min(max(reach, prefix), len(layout.counts))
        nearest = layout.pivots.nearest(vectors.to_matrix(embeddings), num_pivots)
        spans = zip(*layout.spans(nearest[:, :reach]))
        shards = [
            np.unique(segment_indices(first, last - first + 1)) for first, last in spans
        ]
        fields = vectors.to_list_array(nearest[:, :prefix]), pa.array(
            shards, pa.list_(pa.int32())
        )
        return pa.StructArray.from_arrays(fields, ["listed", "shards"])

    def rerank(
        inverted_file: InvertedFile, batch: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        results = []
        for (query_id, query), pivot_ids in zip(
            _iter_query_vectors(batch), vectors.to_matrix(batch["listed"])
        ):
            rows, scores = inverted_file.best(
                query, query_id, inverted_file.candidates(pivot_ids, depth), k
            )
            results.append(
                (query_id.repeat(len(rows)), inverted_file.ids[rows], scores)
            )
        return vectors.to_record_batches(results, _RESULT_SCHEMA)

    routed_df = queries_df.withColumn("route", route("embedding")).select(
        "id", "embedding", "route.listed", explode("route.shards").alias("shard")
    )
    results_df = _search_shards(
        index, routed_df, queries_df.count(), rerank, _RESULT_SCHEMA, k
    )
    return results_df.select("query_id", "rank", "vec_id", "score")


def tune_search_params(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    target_recall: float = TARGET_RECALL,
    sample_size: int = SAMPLED_QUERIES,
) -> SearchParams:
    """Return search parameters that achieve `target_recall` on a sample of the queries."""
    costs = (
        _find_exact_neighbours(index, queries, k, sample_size)
        .select("reach", "depth")
        .toArrow()
    )
    if not len(costs):
        return SearchParams(1, 1)
    reaches, depths = (costs[name].to_numpy() for name in ("reach", "depth"))
    reach = np.quantile(
        reaches, 1 - (1 - target_recall) * _ROUTING_MISS_FRACTION, method="inverted_cdf"
    )
    depth = np.sort(depths[reaches <= reach])[
        : math.ceil(target_recall * len(depths))
    ].max(initial=1)
    return SearchParams(int(reach), int(depth))


def measure_recall(
    index: VectorIndex,
    queries: DataFrame,
    results_df: DataFrame,
    k: int,
    sample_size: int = SAMPLED_QUERIES,
) -> float:
    """Measure recall@k of `results_df` on a different query sample than `tune_search_params` uses."""
    ground_truth_df = _find_exact_neighbours(index, queries, k, sample_size, draw=1)
    retrieved_df = results_df.select(
        "query_id", "vec_id", lit(1).alias("hit")
    ).distinct()
    hits_df = ground_truth_df.join(retrieved_df, ["query_id", "vec_id"], "left").fillna(
        0, ["hit"]
    )
    return hits_df.agg(coalesce(avg("hit"), lit(1.0))).first()[0]


def _find_exact_neighbours(
    index: VectorIndex, queries: DataFrame, k: int, sample_size: int, draw: int = 0
) -> DataFrame:
    """Find sampled queries' exact neighbours, with the `reach` and `depth` needed to find each."""
    layout = index.layout

    def search_brute_force(
        inverted_file: InvertedFile, batch: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        results, shard = [], batch["shard"][0].as_py()
        permutations = layout.pivots.nearest(
            vectors.to_matrix(batch["embedding"]), len(layout.counts)
        )
        for (query_id, query), permutation in zip(
            _iter_query_vectors(batch), permutations
        ):
            rows, scores = inverted_file.best(
                query, query_id, inverted_file.contenders(query, query_id, k), k
            )
            first, last = layout.spans(permutation)
            reach = 1 + ((first <= shard) & (shard <= last)).argmax()
            costs = reach.repeat(len(rows)), inverted_file.depths(
                permutation[: layout.pivots.prefix], rows
            )
            results.append(
                (query_id.repeat(len(rows)), inverted_file.ids[rows], scores, *costs)
            )
        return vectors.to_record_batches(results, schema)

    schema = f"{_RESULT_SCHEMA}, reach long, depth long"
    routed_df = vectors.replicate_to_shards(
        _sample_by_hash(_prepare_queries(index, queries), sample_size, draw),
        layout.shards,
    )
    return _search_shards(index, routed_df, sample_size, search_brute_force, schema, k)


def _search_shards(
    index: VectorIndex,
    routed_df: DataFrame,
    num_queries: int,
    query_fn: Callable,
    schema: str,
    k: int,
) -> DataFrame:
    prefix = index.layout.pivots.prefix

    def open_shard(arrays: vectors.Arrays) -> vectors.ShardQueryFn:
        return partial(query_fn, InvertedFile(arrays, prefix))

    num_shards = index.layout.shards
    candidates_df = vectors.query_shards(
        index.packed, num_shards, routed_df, num_queries, open_shard, schema
    )
    return vectors.top_k_per_group(candidates_df, ["query_id"], "score", "vec_id", k)


def _filter_valid_vectors(df: DataFrame, dimensions: int | None = None) -> DataFrame:
    non_null_df = df.select(
        col("vec_id").cast("long").alias("id"), "embedding"
    ).dropna()
    return non_null_df.filter(
        vectors.is_valid_vector("embedding", dimensions) & _is_not_zero("embedding")
    )


def _is_not_zero(vector_col: str) -> Column:
    return (array_min(vector_col) < 0) | (array_max(vector_col) > 0)


def _prepare_queries(index: VectorIndex, queries: DataFrame) -> DataFrame:
    valid_df = _filter_valid_vectors(queries, index.layout.pivots.units.shape[1])
    return valid_df.groupBy("id").agg(F.min("embedding").alias("embedding"))


def _sample_by_hash(df: DataFrame, sample_size: int, draw: int = 0) -> DataFrame:
    return df.orderBy(xxhash64("id", lit(draw)), "embedding").limit(sample_size)


def _iter_query_vectors(batch: pa.RecordBatch) -> Iterator[tuple[np.int64, np.ndarray]]:
    return zip(
        batch["id"].to_numpy(), vectors.to_matrix(batch["embedding"]).astype(np.float64)
    )
