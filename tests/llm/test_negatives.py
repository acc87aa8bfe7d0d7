"""Tests that residue-based inner products are exact and hard negative mining matches brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from lakewarden.llm import negatives, residues, vectors
from lakewarden.llm.negatives import MiningConfig, mine_negatives
from tests.compare import assert_rows_equal
from tests.helpers import get_executed_plan, settings
from tests.llm.points import (
    embeddings,
    make_vector_rows,
    random_vectors,
    make_invalid_rows,
)
from tests.llm.texts import measure_shuffle_bytes

EVERY_TENTH_FILTER = "vec_id % 10 = 0"


def _brute_force(rows, config):
    quantized = {
        row[0]: [math.floor(config.grid.scale * x) for x in row[1]] for row in rows
    }
    labels = {row[0]: row[2] for row in rows}
    percent_range = (config.low_percent, config.high_percent)
    for anchor in (vec_id for vec_id in quantized if vec_id % 10 == 0):
        scores = {
            vec_id: sum(map(int.__mul__, quantized[anchor], quantized[vec_id]))
            for vec_id in quantized
        }
        ranked = sorted(
            quantized.keys() - {anchor}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )
        same_label = [vec_id for vec_id in ranked if labels[vec_id] == labels[anchor]]
        for positive in same_label[: config.positives]:
            low, high = (percent * scores[positive] for percent in percent_range)
            hard_negatives = [
                n
                for n in ranked
                if n not in same_label and low <= 100 * scores[n] <= high
            ]
            for rank, negative in enumerate(
                hard_negatives[: config.negatives], start=1
            ):
                yield anchor, positive, rank, negative, scores[positive], scores[
                    negative
                ]


@pytest.mark.parametrize(
    ("largest", "length"), [(1, 1), (125, 5000), (256, 64), (10**8, 300)]
)
def test_inner_products_are_exact_beyond_float32_precision(largest, length):
    rng = np.random.default_rng(length)
    left, right = (rng.integers(-largest, largest + 1, (9, length)) for _ in range(2))
    left[0], right[0], right[1] = largest, largest, -largest
    primes = residues.select_primes(residues.longest(left) * residues.longest(right))
    operands = [residues.to_residues(matrix, primes) for matrix in (left, right)]
    assert operands[0].dtype == np.float32
    expected = left.astype(object) @ right.astype(object).T
    assert residues.inner_products(*operands, primes).tolist() == expected.tolist()


def test_raises_overflow_when_scores_cannot_be_exact():
    with pytest.raises(OverflowError):
        residues.select_primes(2.0**63)
    with pytest.raises(OverflowError):
        vectors.QuantizationGrid(256).of(np.array([[3e38]], np.float32))


@pytest.mark.parametrize(
    ("mining", "shard_components", "per_task"),
    [
        (MiningConfig(), 2**22, 2**20),
        (MiningConfig(2, 3, 0, 100, vectors.QuantizationGrid(3)), 200, 16),
    ],
)
def test_negatives_match_brute_force(
    spark, monkeypatch, mining, shard_components, per_task
):
    monkeypatch.setattr(vectors, "QUERIES_PER_TASK", per_task)
    monkeypatch.setattr(vectors, "_MAX_TASKS", 7)
    monkeypatch.setattr(negatives, "WAVE_GROWTH", 3)
    points = random_vectors(400, 8)
    points[::3], points[20], points[50] = points[1], 0, 1000 * points[50]
    rows = [*make_vector_rows(points, labels=4), (-10, points[7].tolist(), 99)]
    invalid_rows = [
        (500, points[5].tolist(), None),
        (None, points[5].tolist(), 1),
        *make_invalid_rows(8),
    ]
    embeddings_df = embeddings(spark, [*rows, *rows[:30], *invalid_rows])
    expected = list(_brute_force(rows, mining))
    assert len(expected) > 200
    assert_rows_equal(
        mine_negatives(
            embeddings_df, expr(EVERY_TENTH_FILTER), mining, shard_components
        ),
        expected,
    )


def test_mining_in_waves_reduces_shuffle_without_changing_results(spark, monkeypatch):
    embeddings_df = embeddings(
        spark, make_vector_rows(random_vectors(4000, 4), labels=10)
    )
    results = []

    def run_mining():
        negatives_df = mine_negatives(
            embeddings_df, expr(EVERY_TENTH_FILTER), shard_components=4 * 160
        )
        results.append(sorted(negatives_df.collect()))

    def measure_mining_shuffle(growth):
        monkeypatch.setattr(negatives, "WAVE_GROWTH", growth)
        return measure_shuffle_bytes(spark, run_mining)

    multi_wave_bytes = measure_mining_shuffle(5)
    single_wave_bytes = measure_mining_shuffle(25)
    assert multi_wave_bytes < 0.7 * single_wave_bytes
    assert results[0] == results[1] and len(results[0]) > 10_000


def test_score_range_is_inclusive_and_positive_scoring_below_zero_has_no_negatives(
    spark,
):
    values = [
        (0, 1, 0),
        (1, 10, 0),
        (2, -10, 0),
        *((20 + v, v, 1) for v in (-5, 2, 3, 9, 11)),
    ]
    embeddings_df = embeddings(
        spark, [(vec_id, [value / 256], label) for vec_id, value, label in values]
    )
    negatives_df = mine_negatives(embeddings_df, col("vec_id") == 0)
    assert_rows_equal(negatives_df, [(0, 1, 1, 29, 10, 9), (0, 1, 2, 23, 10, 3)])


def test_scores_high_dimensional_vectors_without_truncation_or_broadcast(spark):
    rows = make_vector_rows(
        np.abs(random_vectors(30, 5000))
        * np.linspace(1, 3, 30, dtype=np.float32)[:, None]
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        negatives_df = mine_negatives(embeddings(spark, rows), expr(EVERY_TENTH_FILTER))
        plan = get_executed_plan(negatives_df)
    assert "Broadcast" not in plan and "Cartesian" not in plan
    assert_rows_equal(negatives_df.collect(), _brute_force(rows, MiningConfig()))


@pytest.mark.parametrize("rows", [[], [(1, [1.0], 1), (2, None, 1)]])
def test_returns_empty_result_without_anchors(spark, rows):
    assert (
        mine_negatives(embeddings(spark, rows), expr(EVERY_TENTH_FILTER)).collect()
        == []
    )
