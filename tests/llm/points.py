"""Synthetic vectors for testing the embedding operators."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tests.helpers import make_df


def embeddings(
    spark: SparkSession, rows: list[tuple], element_type: str = "float"
) -> DataFrame:
    """Create an (ID, vector, label) DataFrame plus columns that collide with operator internals."""
    df = make_df(
        spark, f"vec_id long, embedding array<{element_type}>, label int", rows
    )
    colliding_columns = (
        "id",
        "shard",
        "arrays",
        "rank",
        "score",
        "is_anchor",
        "whitened",
        "deviation",
    )
    return df.repartition(3).selectExpr(
        "*", *(f"'x' AS {name}" for name in colliding_columns)
    )


def random_vectors(count: int, dimensions: int, seed: int = 0) -> np.ndarray:
    """Generate isotropic Gaussian vectors with approximately unit norm."""
    vectors = np.random.default_rng(seed).normal(size=(count, dimensions)) / math.sqrt(
        dimensions
    )
    return vectors.astype(np.float32)


def make_vector_rows(vectors: np.ndarray, labels: int = 3) -> list[tuple]:
    """Convert vectors to rows with sequential IDs and round-robin labels."""
    return [(i, vector.tolist(), i % labels) for i, vector in enumerate(vectors)]


def make_invalid_rows(dimensions: int) -> list[tuple]:
    """Return rows whose vectors are null, empty, too short, or have a null or non-finite value."""
    tail = [0.5] * (dimensions - 1)
    invalid_vectors = [
        [value, *tail] for value in (None, math.nan, math.inf, -math.inf)
    ]
    return [
        (10**6 + 100 * i, vector, 1)
        for i, vector in enumerate([None, [], tail, *invalid_vectors])
    ]
