"""Tests for the permutation index: exact Spearman footrule ranking and recall against brute force."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lakewarden.llm import neighbours, queries, vectors
from lakewarden.llm.pivot_files import InvertedFile, Pivots, build_inverted_file
from tests.compare import assert_rows_equal
from tests.llm.points import (
    embeddings,
    make_vector_rows,
    random_vectors,
    make_invalid_rows,
)


def _brute_force(points, query_ids, k):
    points = points.astype(float)
    for query_id in query_ids:
        scores = (points * points[query_id]).sum(axis=1)
        ranked = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id
        ]
        for rank, vec_id in enumerate(ranked[:k], start=1):
            yield query_id, rank, vec_id, float(scores[vec_id])


def _compute_recall(results, points, query_ids, k):
    """Return recall@k, asserting that each query has k correctly ranked results with exact scores."""
    hits = defaultdict(list)
    for row in sorted(results):
        hits[row.query_id].append((-row.score, row.vec_id))
        exact_score = points[row.query_id].astype(float) @ points[row.vec_id].astype(
            float
        )
        assert row.rank == len(hits[row.query_id]) and row.score == pytest.approx(
            exact_score, rel=1e-12
        )
    assert all(
        len(hits[query_id]) == k and hits[query_id] == sorted(hits[query_id])
        for query_id in query_ids
    )
    ground_truth = {(row[0], row[2]) for row in _brute_force(points, query_ids, k)}
    return len(ground_truth & {(row.query_id, row.vec_id) for row in results}) / len(
        ground_truth
    )


def test_footrule_from_posting_lists_matches_dense_computation():
    points = random_vectors(200, 6)
    pivots = Pivots.spread_over(points[:80], count=40, prefix=7)
    similarities = points @ pivots.units.T
    prefixes = np.argsort(-similarities, axis=1)[:, :7].tolist()
    assert pivots.nearest(points, 7).tolist() == prefixes

    ranks = [
        [prefix.index(p) if p in prefix else 7 for p in range(40)]
        for prefix in prefixes
    ]
    expected = np.abs(np.subtract(ranks, ranks[5])).sum(axis=1)
    inverted_file = InvertedFile(build_inverted_file(np.arange(200), points, pivots), 7)
    assert inverted_file.footrule(np.array(prefixes[5])).tolist() == expected.tolist()
    nearest = np.argsort(expected, kind="stable")[:30]
    assert inverted_file.candidates(np.array(prefixes[5]), 30).tolist() == sorted(
        nearest
    )


def _with_duplicates(points):
    points[::3] = points[0]
    points[1::6] = points[1] + 0.01 * points[1::6]
    return points


def _with_random_norms(points):
    return (points * np.random.default_rng(1).lognormal(size=(len(points), 1))).astype(
        np.float32
    )


@pytest.mark.parametrize("shaped", [np.copy, _with_duplicates, _with_random_norms])
def test_recall_exceeds_90_percent_and_matches_measured_recall(spark, shaped):
    points = shaped(random_vectors(8000, 32))
    embeddings_df = embeddings(spark, make_vector_rows(points))
    index = neighbours.build_index(embeddings_df)
    queries_df = embeddings_df.filter("vec_id % 11 = 0")
    results_df = neighbours.search(index, queries_df, 20).cache()
    recall = _compute_recall(results_df.collect(), points, range(0, 8000, 11), 20)
    assert recall >= 0.93
    assert neighbours.measure_recall(
        index, queries_df, results_df, 20
    ) == pytest.approx(recall, abs=0.04)
    results_df.unpersist()
    shard_sizes = [
        len(vectors.unpack_shard(shard)["ids"])
        for shard in index.packed.toArrow()["arrays"]
    ]
    assert sum(shard_sizes) == 8000 and max(shard_sizes) < 1.2 * index.layout.shard_size


def test_search_on_clustered_data_probes_few_shards_and_rows(spark):
    points = random_vectors(60, 32).repeat(100, axis=0) + 0.3 * random_vectors(
        6000, 32, seed=1
    )
    embeddings_df = embeddings(spark, make_vector_rows(points))
    index = neighbours.build_index(embeddings_df, shard_components=32 * 300)
    queries_df = embeddings_df.filter("vec_id % 20 = 0")
    search_params = neighbours.tune_search_params(index, queries_df, 10)
    assert (
        index.layout.shards >= 20
        and search_params.reach < 40
        and search_params.depth <= 100
    )
    results = neighbours.search(index, queries_df, 10, search_params).collect()
    assert _compute_recall(results, points, range(0, 6000, 20), 10) >= 0.9


@pytest.mark.parametrize(("dimensions", "kind"), [(3, "float"), (4000, "double")])
def test_small_index_returns_each_neighbour_once_and_breaks_ties_by_id(
    spark, dimensions, kind
):
    points = random_vectors(12, dimensions)
    points[4:9] = points[0]
    rows = make_vector_rows(points)
    invalid_rows = [
        (50, [0.0] * dimensions, 1),
        (None, rows[0][1], 1),
        *make_invalid_rows(dimensions),
    ]
    embeddings_df = embeddings(spark, [*rows, *rows[:3], *invalid_rows], kind)
    results_df = neighbours.search(
        neighbours.build_index(embeddings_df), embeddings_df, 20
    )
    assert_rows_equal(results_df, _brute_force(points, range(12), 20))


@pytest.mark.parametrize("rows", [[], [(0, [1.0, 2.0], None)]])
def test_empty_or_single_row_index_returns_no_neighbours(spark, rows):
    embeddings_df = embeddings(spark, rows)
    assert (
        neighbours.search(
            neighbours.build_index(embeddings_df), embeddings_df, 5
        ).collect()
        == []
    )


def test_nearest_neighbours_queries_every_twentieth_vector(spark, data_root):
    source = pq.read_table(data_root / "sf0.1" / "embeddings.parquet").sort_by("vec_id")
    results = queries.nearest_neighbours(spark, str(data_root / "sf0.1")).collect()
    assert (
        _compute_recall(
            results,
            vectors.to_matrix(source["embedding"]),
            range(0, len(source), 20),
            20,
        )
        >= 0.9
    )


def test_index_save_load_round_trip_preserves_search_results(spark, tmp_path):
    points = np.random.default_rng(9).normal(size=(200, 6)).tolist()
    embeddings_df = spark.createDataFrame(
        pa.table({"vec_id": range(200), "embedding": points})
    )
    built_index = neighbours.build_index(embeddings_df, pivots=16, prefix=4)
    neighbours.save_index(built_index, str(tmp_path))
    loaded_index = neighbours.load_index(spark, str(tmp_path))
    assert all(str(tmp_path) in path for path in loaded_index.packed.inputFiles())
    expected, actual = (
        sorted(
            neighbours.search(
                index, embeddings_df, 3, neighbours.SearchParams(4, 8)
            ).collect()
        )
        for index in (built_index, loaded_index)
    )
    assert expected == actual and len(expected) == 600
    with pytest.raises(FileExistsError):
        neighbours.save_index(built_index, str(tmp_path))
