"""Mine hard negatives for contrastive training: high-scoring rows with a different label.

Vectors are quantised to an integer grid and scored by exact inner product (see `residues`), so
results are deterministic across machines and partitionings. Anchors query the shards in two passes:
one to find their positives, and one to find negatives within a score window below each positive.
The upper bound excludes rows so similar that they are probably mislabelled, and the lower bound
excludes easy negatives.

Negatives are searched in shard batches of increasing size. Results from earlier batches set a
minimum score for the next, so most shards of a large table return nothing and no negative is missed.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    lit,
    pmod,
    struct,
    xxhash64,
)

from lakewarden.llm import residues, vectors
from lakewarden.llm.batches import segment_indices
from lakewarden.llm.vectors import Arrays, QuantizationGrid
from lakewarden.operators.joins import union_all
from lakewarden.sources.scratch import materialize

# Size of the first shard batch, and the factor by which each later batch grows the total searched.
WAVE_GROWTH = 16

# Sentinel below any score that the residue primes can represent.
_NO_MIN_SCORE = -(2**62)

# Number of pairs scored at a time.
_PAIRS_PER_BATCH = 2**19

_PAIR_COLUMNS = ["anchor_id", "positive_id", "positive_score"]
_POSITIVES_SCHEMA = "anchor_id long, positive_id long, positive_score long"
_NEGATIVES_SCHEMA = f"{_POSITIVES_SCHEMA}, negative_id long, negative_score long"


@dataclass(frozen=True)
class MiningConfig:
    """Mining settings, including the number of positives per anchor and negatives per positive.

    A negative must score between `low_percent` and `high_percent` of its positive, inclusive.
    """

    positives: int = 5
    negatives: int = 10
    low_percent: int = 30
    high_percent: int = 90
    grid: QuantizationGrid = QuantizationGrid(256)

    def __post_init__(self) -> None:
        if min(self.positives, self.negatives) < 1:
            raise ValueError("need at least one positive and one negative")
        if not 0 <= self.low_percent <= self.high_percent <= 100:
            raise ValueError("the window must run upwards, within 0 and 100 percent")

    def window(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the inclusive integer score bounds for negatives, given their positives' scores."""
        quotient, remainder = np.divmod(scores, 100)
        low = quotient * self.low_percent + (remainder * self.low_percent + 99) // 100
        return low, quotient * self.high_percent + remainder * self.high_percent // 100


DEFAULT_MINING_CONFIG = MiningConfig()


def mine_negatives(
    df: DataFrame,
    is_anchor: Column,
    config: MiningConfig = DEFAULT_MINING_CONFIG,
    shard_components: int = vectors.SHARD_COMPONENTS,
) -> DataFrame:
    """Find the hardest negatives per anchor and positive in rows of `vec_id`, `embedding`, `label`.

    Returns `anchor_id`, `positive_id`, `rank` (1-based), `negative_id`, `positive_score` and
    `negative_score`. Positives are the highest-scoring other rows with the anchor's label. Results
    are ranked by descending score, with ties broken by the smaller id. A positive with no negatives
    in its window produces no rows; a score below zero has an empty window unless both bounds are
    equal.

    A row is excluded if its id or label is null, or its vector is null, empty, of an unexpected
    dimension, or has a null or non-finite component. Exact duplicates count once. Distinct rows
    sharing an id are all candidates, and the smallest is used as the anchor. Other columns are
    ignored, and empty input gives an empty result. Vectors may be of any length; scores beyond
    4e18 raise an error. `shard_components` affects performance only.
    """
    label = col("label").cast("string").alias("label")
    input_df = df.select(
        col("vec_id").cast("long").alias("id"),
        "embedding",
        label,
        is_anchor.alias("is_anchor"),
    ).dropna(subset=["id", "label"])
    shape = vectors.infer_shape(input_df, "embedding")
    valid_df = input_df.filter(vectors.is_valid_vector("embedding", shape.dimensions))
    shards = max(
        1, math.ceil(shape.rows / vectors.shard_size(df, shape, shard_components))
    )
    sharded_df = valid_df.withColumn(
        "shard", pmod(xxhash64("id"), lit(shards)).cast("int")
    )
    packed_df = materialize(
        vectors.pack_shards(
            sharded_df, shards, lambda table: _build_shard_arrays(table, config.grid)
        )
    )

    min_row = F.min(struct("label", "embedding")).alias("least")
    anchors_df = materialize(
        valid_df.filter("is_anchor").groupBy("id").agg(min_row).select("id", "least.*")
    )
    num_anchors = anchors_df.count()

    def query_batch(
        shard_batch: range, queries_df: DataFrame, query_fn: Callable, schema: str
    ) -> DataFrame:
        def open_shard(arrays: Arrays) -> vectors.ShardQueryFn:
            return partial(query_fn, _CandidateShard(arrays, config))

        shards_df = packed_df.filter(
            col("shard").between(shard_batch[0], shard_batch[-1])
        )
        routed_df = vectors.replicate_to_shards(
            queries_df, shard_batch.stop, shard_batch.start
        )
        return vectors.query_shards(
            shards_df, len(shard_batch), routed_df, num_anchors, open_shard, schema
        )

    def find_top_negatives(
        shard_batch: range, bounded_pairs_df: DataFrame, *previous_dfs: DataFrame
    ) -> DataFrame:
        positives = collect_set(struct("positive_id", "positive_score", "floor"))
        positives_df = bounded_pairs_df.groupBy(col("anchor_id").alias("id")).agg(
            positives.alias("positives")
        )
        candidates_df = query_batch(
            shard_batch,
            anchors_df.join(positives_df, "id"),
            _CandidateShard.negatives,
            _NEGATIVES_SCHEMA,
        )
        combined_df = union_all([candidates_df, *previous_dfs])
        return vectors.top_k_per_group(
            combined_df,
            _PAIR_COLUMNS,
            "negative_score",
            "negative_id",
            config.negatives,
        )

    same_label_df = query_batch(
        range(shards), anchors_df, _CandidateShard.positives, _POSITIVES_SCHEMA
    )
    pairs_df = vectors.top_k_per_group(
        same_label_df,
        _PAIR_COLUMNS[:1],
        "positive_score",
        "positive_id",
        config.positives,
    )
    first_batch, *remaining_batches = _iter_shard_batches(shards)
    pairs_df = materialize(pairs_df) if remaining_batches else pairs_df
    negatives_df = find_top_negatives(
        first_batch, pairs_df.withColumn("floor", lit(_NO_MIN_SCORE))
    )
    for shard_batch in remaining_batches:
        negatives_df = materialize(negatives_df)
        cutoffs_df = negatives_df.filter(col("rank") == config.negatives).select(
            *_PAIR_COLUMNS, "negative_score"
        )
        min_score = coalesce("negative_score", lit(_NO_MIN_SCORE))
        bounded_pairs_df = pairs_df.join(cutoffs_df, _PAIR_COLUMNS, "left").withColumn(
            "floor", min_score
        )
        negatives_df = find_top_negatives(
            shard_batch, bounded_pairs_df, negatives_df.drop("rank")
        )
    return negatives_df.select(
        "anchor_id",
        "positive_id",
        "rank",
        "negative_id",
        "positive_score",
        "negative_score",
    )


def _iter_shard_batches(shards: int) -> Iterator[range]:
    start, stop = 0, WAVE_GROWTH
    while start < shards:
        yield range(start, min(stop, shards))
        start, stop = stop, stop * WAVE_GROWTH


def _build_shard_arrays(table: pa.Table, grid: QuantizationGrid) -> Arrays:
    ids = table["id"].to_numpy()
    points = grid.of(vectors.to_matrix(table["embedding"]))
    encoded_labels = table["label"].combine_chunks().dictionary_encode()
    labels = encoded_labels.indices.to_numpy()
    order = vectors.argsort_and_deduplicate(ids, labels, points)
    min_dtype = np.min_scalar_type(-int(np.abs(points).max()) - 1)
    label_names = np.frombuffer(
        json.dumps(encoded_labels.dictionary.to_pylist()).encode(), np.uint8
    )
    return {
        "ids": ids[order],
        "points": points[order].astype(min_dtype),
        "labels": labels[order],
        "label_names": label_names,
    }


class _CandidateShard:
    """A shard of candidates, sorted by id, that answers top-k queries for batches of anchors."""

    def __init__(self, arrays: Arrays, config: MiningConfig) -> None:
        self._mining = config
        self._ids = arrays["ids"]
        self._labels = arrays["labels"]
        self._points = arrays["points"].astype(np.int64)
        self._longest = residues.longest(self._points)
        label_names = json.loads(arrays["label_names"].tobytes())
        self._codes = {name: code for code, name in enumerate(label_names)}
        self._residues = np.empty((0, *self._points.shape), np.float32)

    def positives(self, anchors: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Return each anchor's top rows with the same label. Other labels are not scored."""
        labels = self._labels_of(anchors)
        anchor_ids = anchors["id"].to_numpy()
        results = []
        for label in np.unique(labels[labels >= 0]):
            anchor_rows = np.flatnonzero(labels == label)
            candidate_rows = np.flatnonzero(self._labels == label)
            ids = self._ids[candidate_rows]
            embeddings = anchors["embedding"].take(anchor_rows)
            for anchor, scores in zip(
                anchor_rows, self._scores(embeddings, candidate_rows)
            ):
                top_k = _top_k_indices(
                    scores, ids != anchor_ids[anchor], self._mining.positives
                )
                results.append(
                    (anchor_ids[anchor].repeat(len(top_k)), ids[top_k], scores[top_k])
                )
        return vectors.to_record_batches(results, _POSITIVES_SCHEMA)

    def negatives(self, anchors: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Return each anchor-positive pair's top negatives in its window, at or above `floor`."""
        labels = self._labels_of(anchors)
        anchor_ids = anchors["id"].to_numpy()
        results = []
        end_offsets = anchors["positives"].value_lengths().to_numpy().cumsum()
        fields = (
            field.to_numpy() for field in anchors["positives"].flatten().flatten()
        )
        positive_ids, positive_scores, min_scores = (
            np.split(field, end_offsets) for field in fields
        )
        for anchor, scores in enumerate(
            self._scores(anchors["embedding"], slice(None))
        ):
            low, high = self._mining.window(positive_scores[anchor])
            low = np.maximum(low, min_scores[anchor])
            eligible = (scores >= low.min()) & (scores <= high.max())
            eligible &= self._labels != labels[anchor]
            # Only the top k rows at or below the lowest upper bound can be selected, so the rest
            # need not be sorted.
            num_needed = (
                np.count_nonzero(eligible & (scores > high.min()))
                + self._mining.negatives
            )
            ranked = _top_k_indices(scores, eligible, num_needed)
            negated_scores = -scores[ranked]
            start = negated_scores.searchsorted(-high)
            stop = negated_scores.searchsorted(-low, "right")
            num_selected = (stop - start).clip(0, self._mining.negatives)
            top_k = ranked[segment_indices(start, num_selected)]
            positive_cols = (
                values[anchor].repeat(num_selected)
                for values in (positive_ids, positive_scores)
            )
            results.append(
                (
                    anchor_ids[anchor].repeat(len(top_k)),
                    *positive_cols,
                    self._ids[top_k],
                    scores[top_k],
                )
            )
        return vectors.to_record_batches(results, _NEGATIVES_SCHEMA)

    def _labels_of(self, anchors: pa.RecordBatch) -> np.ndarray:
        return np.array(
            [self._codes.get(name, -1) for name in anchors["label"].to_pylist()]
        )

    def _scores(
        self, embeddings: pa.Array, candidate_rows: np.ndarray | slice
    ) -> Iterator[np.ndarray]:
        """Yield each embedding's exact inner products with the selected candidates."""
        points = self._mining.grid.of(vectors.to_matrix(embeddings))
        primes = residues.select_primes(residues.longest(points) * self._longest)
        if len(primes) > len(self._residues):
            self._residues = residues.to_residues(self._points, primes)
        left = residues.to_residues(points, primes)
        right = self._residues[: len(primes), candidate_rows]
        for row_slice in vectors.iter_row_slices(
            len(points), right.shape[1], _PAIRS_PER_BATCH
        ):
            yield from residues.inner_products(left[:, row_slice], right, primes)


def _top_k_indices(scores: np.ndarray, eligible: np.ndarray, count: int) -> np.ndarray:
    """Return the indices of the `count` highest eligible scores, breaking ties by lower index."""
    indices = np.flatnonzero(eligible)
    if len(indices) > count:
        indices = indices[
            scores[indices] >= np.partition(scores[indices], -count)[-count]
        ]
    return indices[np.argsort(-scores[indices], kind="stable")[:count]]
