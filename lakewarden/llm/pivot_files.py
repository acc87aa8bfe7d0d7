"""Per-shard inverted file that indexes each vector by a ranked list of its nearest pivots.

Vectors with similar directions rank the pivots in a similar order. Rankings are compared with
Spearman's footrule: the sum of each pivot's absolute rank difference, where a pivot missing from a
list is ranked just past its end (Amato and Savino, "Approximate similarity search in metric
spaces using inverted files", 2008).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from lakewarden.llm.batches import (
    compress_ints,
    segment_indices,
    segment_starts,
    decompress_ints,
)
from lakewarden.llm.vectors import Arrays, iter_row_slices

_MAX_PRODUCTS_PER_BATCH = 2**19
_DUPLICATE_COSINE_THRESHOLD = 1 - 1e-5


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale non-zero vectors to unit length, avoiding overflow and underflow."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)


@dataclass(frozen=True)
class Pivots:
    """Unit-length pivots and the number used to represent a vector, ranked by cosine similarity."""

    units: np.ndarray
    prefix: int

    @classmethod
    def spread_over(cls, sample: np.ndarray, count: int, prefix: int) -> Pivots:
        """Select up to `count` pivots from the sample by farthest-first traversal.

        A cluster of near-duplicates thus yields a single pivot and does not dominate the rankings
        of nearby vectors. Pivots are ordered along a path so that adjacent indices are similar.
        """
        unit_vectors = normalize_vectors(sample)
        selected = [0]
        max_similarity = unit_vectors @ unit_vectors[0]
        while (
            len(selected) < count and max_similarity.min() < _DUPLICATE_COSINE_THRESHOLD
        ):
            selected.append(max_similarity.argmin())
            max_similarity = np.maximum(
                max_similarity, unit_vectors @ unit_vectors[selected[-1]]
            )
        return cls(
            _order_by_proximity(unit_vectors[selected]), min(prefix, len(selected))
        )

    def nearest(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """Return the indices of each vector's `count` nearest pivots, nearest first."""
        unit_vectors = normalize_vectors(vectors)
        rankings = np.empty((len(vectors), count), np.int32)
        for row_slice in iter_row_slices(
            len(vectors), len(self.units), _MAX_PRODUCTS_PER_BATCH
        ):
            distances = -unit_vectors[row_slice] @ self.units.T
            if count == 1:
                rankings[row_slice, 0] = distances.argmin(axis=1)
            else:
                top_k = np.argpartition(distances, count - 1, axis=1)[:, :count]
                order = np.take_along_axis(distances, top_k, axis=1).argsort(axis=1)
                rankings[row_slice] = np.take_along_axis(top_k, order, axis=1)
        return rankings


def _order_by_proximity(unit_vectors: np.ndarray) -> np.ndarray:
    path = [0]
    visited_penalty = np.zeros(len(unit_vectors))
    while len(path) < len(unit_vectors):
        visited_penalty[path[-1]] = np.inf
        path.append((unit_vectors @ unit_vectors[path[-1]] - visited_penalty).argmax())
    return unit_vectors[path]


def build_inverted_file(ids: np.ndarray, vectors: np.ndarray, pivots: Pivots) -> Arrays:
    """Build the arrays of an `InvertedFile`, with a (row, position) posting list per pivot."""
    pivot_ids = pivots.nearest(vectors, pivots.prefix).ravel()
    postings = np.argsort(
        pivot_ids.astype(np.min_scalar_type(len(pivots.units))), kind="stable"
    )
    rows, positions = np.divmod(postings, pivots.prefix)
    gaps = np.diff(rows, prepend=0) % len(ids)
    return {
        "ids": ids,
        "points": vectors,
        "sizes": np.frombuffer(
            compress_ints(np.bincount(pivot_ids, minlength=len(pivots.units))), np.uint8
        ),
        "gaps": np.frombuffer(compress_ints(gaps), np.uint8),
        "positions": np.frombuffer(compress_ints(positions), np.uint8),
    }


class InvertedFile:
    """Index for one shard: sorted `ids`, their vectors (`points`) and a posting list per pivot."""

    def __init__(self, arrays: Arrays, prefix: int) -> None:
        self.ids = arrays["ids"]
        self.points = arrays["points"]
        self._prefix = prefix
        self._sizes = decompress_ints(arrays["sizes"].tobytes())
        self._starts = segment_starts(self._sizes)
        self._rows = (
            decompress_ints(arrays["gaps"].tobytes()).cumsum() % len(self.ids)
        ).astype(np.int32)
        self._leads = (prefix - decompress_ints(arrays["positions"].tobytes())).astype(
            np.int16
        )

    def footrule(self, query_pivots: np.ndarray) -> np.ndarray:
        """Compute the footrule distance to every row from the posting lists of `query_pivots`.

        Disjoint rankings have the maximum distance. Each shared pivot reduces it by twice the
        smaller of its two weights, where the weight is `prefix` minus the pivot's position.
        """
        sizes = self._sizes[query_pivots]
        postings = segment_indices(self._starts[query_pivots], sizes)
        query_weights = np.arange(self._prefix, 0, -1, dtype=np.int16).repeat(sizes)
        weights = np.minimum(self._leads.take(postings), query_weights)
        overlap = np.bincount(self._rows.take(postings), weights, len(self.ids)).astype(
            np.int64
        )
        return self._prefix * (self._prefix + 1) - 2 * overlap

    def candidates(self, query_pivots: np.ndarray, count: int) -> np.ndarray:
        """Return the `count` nearest rows by footrule, in row order. Ties go to the earlier row."""
        count = min(count, len(self.ids))
        return np.sort(
            np.partition(self._turns(query_pivots), count - 1)[:count] % len(self.ids)
        )

    def depths(self, query_pivots: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return the number of candidates needed to retrieve each of `rows`."""
        sort_keys = self._turns(query_pivots)
        return np.sort(sort_keys).searchsorted(sort_keys[rows], "right")

    def contenders(self, query: np.ndarray, query_id: int, count: int) -> np.ndarray:
        """Find the top `count` rows by brute force, plus any within rounding error of the cutoff."""
        approx_scores = np.where(self.ids == query_id, -np.inf, self._doubles @ query)
        cutoff = np.partition(approx_scores, -min(count, len(approx_scores)))[
            -min(count, len(approx_scores))
        ]
        return np.flatnonzero(
            approx_scores >= cutoff - 1e-9 * self._largest * np.abs(query).sum()
        )

    def best(
        self, query: np.ndarray, query_id: int, rows: np.ndarray, count: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top `count` of `rows` by inner product and their scores, excluding `query_id`.

        `rows` must be in ascending order. Each inner product is summed independently, so duplicate
        vectors tie exactly regardless of their position.
        """
        rows = rows[self.ids[rows] != query_id]
        scores = np.einsum("ij,j->i", self.points[rows].astype(np.float64), query)
        order = np.argsort(-scores, kind="stable")[:count]
        return rows[order], scores[order]

    @cached_property
    def _doubles(self) -> np.ndarray:
        return self.points.astype(np.float64)

    @cached_property
    def _largest(self) -> float:
        return float(np.abs(self.points).max())

    def _turns(self, query_pivots: np.ndarray) -> np.ndarray:
        return self.footrule(query_pivots) * len(self.ids) + np.arange(len(self.ids))
