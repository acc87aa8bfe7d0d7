"""PCA whitening: centres embeddings and scales their principal components to unit variance.

The covariance matrix is computed from variances alone, using the polarisation identity
2 cov(a, b) = var(a + b) - var(a) - var(b). In floating point that subtraction would suffer
catastrophic cancellation, so vectors are quantized to an integer grid. All sums are then exact and
each matrix entry is rounded once, at the end. The fit is independent of row order and partitioning.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from lakewarden.llm import vectors
from lakewarden.llm.corpus import publish_table
from lakewarden.llm.vectors import QuantizationGrid
from lakewarden.sources import files

DEFAULT_GRID = QuantizationGrid(1024)

_EXACT_DECIMAL_TYPE = "decimal(38,0)"
_ARROW_DECIMAL_TYPE = pa.decimal128(38, 0)

# Compute pairwise sums in batches of this many rows so that they fit in the CPU cache.
_ROWS_PER_BATCH = 1024

_MODEL_DIR = "transform"


@dataclass(frozen=True)
class Centroid:
    """The exact mean of `count` points, stored as the integer point `near` plus `rest / count`."""

    count: int
    near: np.ndarray
    rest: np.ndarray

    def deviations(self, points: np.ndarray) -> np.ndarray:
        """Return each point's squared distance from the mean times `count**2`, as an integer."""
        offsets = points - self.near
        max_offset = _max_abs(offsets)
        offsets = _upcast_for_bound(
            offsets,
            offsets.shape[1] * max_offset * max(max_offset, _max_abs(self.rest)),
        )
        squared_norms, cross_terms = (
            (offsets * other).sum(axis=1).astype(object)
            for other in (offsets, self.rest)
        )
        constant = (self.rest.astype(object) ** 2).sum()
        return self.count**2 * squared_norms - 2 * self.count * cross_terms + constant


@dataclass(frozen=True)
class WhiteningModel:
    """A fitted whitening transform.

    `axes` holds the unit principal axes as columns, ordered by descending `variances`.
    """

    grid: QuantizationGrid
    centre: Centroid
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> list[float]:
        """The explained variance ratio of each component, or 0 if the total variance is zero."""
        return (self.variances / (self.total_variance or 1)).tolist()

    def apply(self, points: np.ndarray) -> np.ndarray:
        """Whiten quantized points. Zero-variance components map to 0."""
        centred = (points - self.centre.near) - self.centre.rest / max(
            self.centre.count, 1
        )
        return centred @ (
            self.axes / np.sqrt(np.where(self.variances > 0, self.variances, np.inf))
        )


def fit_whitening(
    df: DataFrame,
    num_components: int | None = None,
    grid: QuantizationGrid = DEFAULT_GRID,
    vector_col: str = "embedding",
) -> WhiteningModel:
    """Fit the top `num_components` (all by default) on every valid vector, without sampling.

    Vectors are skipped if they are null or empty, differ from the most common length, or have a
    null or non-finite component. Duplicate rows are all counted. Each axis is oriented so that its
    largest-magnitude entry is positive; components with equal variance get arbitrary orthogonal
    axes. Empty input produces a model with no components.

    The input is scanned three times and never shuffled. Task memory and collected data grow
    quadratically with the vector length and do not depend on the row count.
    """
    count, dimensions = vectors.infer_shape(df, vector_col)
    if not count:
        origin = np.zeros(0, np.int64)
        return WhiteningModel(
            grid, Centroid(0, origin, origin), np.zeros((0, 0)), np.zeros(0), 0.0
        )
    valid_df = df.filter(vectors.is_valid_vector(vector_col, dimensions)).select(
        vector_col
    )

    def sum_points(points: np.ndarray) -> np.ndarray:
        return _upcast_for_bound(points, len(points) * _max_abs(points)).sum(axis=0)

    total = _aggregate_exact(valid_df, grid, sum_points)
    rounded_mean = (2 * total + count) // (2 * count)
    centroid = Centroid(
        count,
        rounded_mean.astype(np.int64),
        (total - count * rounded_mean).astype(np.int64),
    )
    sums_of_squares = _aggregate_exact(
        valid_df, grid, lambda points: _sum_pairwise_squares(points - centroid.near)
    )
    covariance = _covariance_from_squares(sums_of_squares, centroid)

    variances, axes = np.linalg.eigh(covariance)
    tolerance = variances[-1] * dimensions * np.finfo(float).eps
    variances = variances[::-1][:num_components]
    axes = axes[:, ::-1][:, :num_components]
    signs = np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(axes.shape[1])])
    variances = np.where(variances > tolerance, variances, 0.0)
    return WhiteningModel(
        grid, centroid, axes * signs, variances, float(covariance.trace())
    )


def whiten(
    df: DataFrame, model: WhiteningModel, vector_col: str = "embedding"
) -> DataFrame:
    """Add `whitened` and `deviation` columns, keeping only valid vectors of the model's length.

    `whitened` holds the transformed coordinates. `deviation` is the exact squared distance from the
    mean in quantized space, times the squared training row count. Existing columns with those names
    are overwritten; other columns and duplicate rows are preserved.
    """

    @arrow_udf(f"struct<whitened array<double>, deviation {_EXACT_DECIMAL_TYPE}>")
    def transform(embeddings: pa.Array) -> pa.Array:
        points = model.grid.of(vectors.to_matrix(embeddings))
        fields = vectors.to_list_array(model.apply(points)), _to_decimal_array(
            model.centre.deviations(points)
        )
        return pa.StructArray.from_arrays(fields, ["whitened", "deviation"])

    transformed = transform(vector_col)
    valid_df = df.filter(_matches_model_dimensions(model, vector_col))
    return valid_df.withColumns(
        {name: transformed[name] for name in ("whitened", "deviation")}
    )


def identity_error(
    df: DataFrame, model: WhiteningModel, vector_col: str = "embedding"
) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity.

    On training data this checks numerical accuracy; on other data it measures drift. Zero-variance
    components are ignored. Returns 0 if there are no components or no valid rows.
    """
    has_variance = model.variances > 0
    size = int(has_variance.sum()) + 1

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            whitened = model.apply(model.grid.of(vectors.to_matrix(batch[0])))[
                :, has_variance
            ]
            augmented = np.column_stack([np.ones(len(batch)), whitened])
            total += augmented.T @ augmented
        yield pa.record_batch({"cell": np.arange(total.size), "value": total.ravel()})

    valid_df = df.filter(_matches_model_dimensions(model, vector_col)).select(
        vector_col
    )
    total = _collect_cell_sums(
        valid_df.mapInArrow(compute_moments, "cell long, value double")
    )
    if not total or not total[0]:
        return 0.0
    means = np.reshape(total, (size, size)) / total[0]
    covariance = means[1:, 1:] - np.outer(means[0, 1:], means[0, 1:])
    return float(np.abs(covariance - np.eye(size - 1)).max(initial=0))


def save_whitening(spark: SparkSession, model: WhiteningModel, folder: str) -> None:
    """Save a model losslessly, so that later vectors are projected into the same space.

    The write is atomic. Raises FileExistsError if the folder already contains a model.
    """
    if files.exists(spark, f"{folder}/{_MODEL_DIR}"):
        raise FileExistsError(f"{folder} already holds a transform")
    fitted_params = {
        "axes": model.axes,
        "variances": model.variances,
        "total": model.total_variance,
    }
    packed = vectors.pack_arrays(
        {**vars(model.grid), **vars(model.centre), **fitted_params}
    )
    publish_table(
        spark.createDataFrame(pa.table({"arrays": [packed]})), folder, _MODEL_DIR
    )


def load_whitening(spark: SparkSession, folder: str) -> WhiteningModel:
    """Load a model saved by `save_whitening`."""
    saved = vectors.unpack_shard(
        spark.read.parquet(f"{folder}/{_MODEL_DIR}").toArrow()["arrays"][0]
    )
    return WhiteningModel(
        QuantizationGrid(saved["scale"].item(), saved["offset"].item()),
        Centroid(saved["count"].item(), saved["near"], saved["rest"]),
        saved["axes"],
        saved["variances"],
        saved["total"].item(),
    )


def _matches_model_dimensions(model: WhiteningModel, vector_col: str) -> Column:
    return vectors.is_valid_vector(vector_col, len(model.axes))


def _sum_pairwise_squares(offsets: np.ndarray) -> np.ndarray:
    """Return sums of squares for each dimension and pairwise sum, as a row-major upper triangle."""
    columns = np.ascontiguousarray(
        _upcast_for_bound(offsets, len(offsets) * (2 * _max_abs(offsets)) ** 2).T
    )
    triangle = []
    for i, column in enumerate(columns):
        pair_sums = columns[i:] + column
        pair_sums[0] = column
        triangle.append(np.einsum("ij,ij->i", pair_sums, pair_sums))
    return np.concatenate(triangle)


def _covariance_from_squares(
    sums_of_squares: np.ndarray, centroid: Centroid
) -> np.ndarray:
    """Compute the covariance matrix from `_sum_pairwise_squares` totals around the rounded mean."""
    remainder = centroid.rest.astype(object)
    i, j = np.triu_indices(len(remainder))
    is_diagonal = i == j
    # Shifting from the rounded mean to the exact mean gives the variances times count squared.
    scaled_var = (
        centroid.count * sums_of_squares
        - np.where(is_diagonal, remainder[i], remainder[i] + remainder[j]) ** 2
    )
    diagonal = scaled_var[is_diagonal]
    scaled_cov = np.where(
        is_diagonal, 2 * scaled_var, scaled_var - diagonal[i] - diagonal[j]
    )
    covariance = np.zeros((len(remainder), len(remainder)))
    covariance[i, j] = covariance[j, i] = scaled_cov / (2 * centroid.count**2)
    return covariance


def _aggregate_exact(
    valid_df: DataFrame,
    grid: QuantizationGrid,
    batch_fn: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Apply `batch_fn` to batches of quantized points and sum its integer results exactly."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matrices = (grid.of(vectors.to_matrix(batch[0])) for batch in batches)
        total = sum(
            batch_fn(points[start : start + _ROWS_PER_BATCH]).astype(object)
            for points in matrices
            for start in range(0, len(points), _ROWS_PER_BATCH)
        )
        if np.ndim(total):
            yield pa.record_batch(
                {"cell": np.arange(len(total)), "value": _to_decimal_array(total)}
            )

    totals = _collect_cell_sums(
        valid_df.mapInArrow(sum_partition, f"cell long, value {_EXACT_DECIMAL_TYPE}")
    )
    return np.array([int(value) for value in totals], object)


def _collect_cell_sums(cells_df: DataFrame) -> list:
    sums_df = cells_df.groupBy("cell").agg(F.sum("value").alias("value"))
    return sums_df.toArrow().sort_by("cell")["value"].to_pylist()


def _to_decimal_array(values: np.ndarray) -> pa.Array:
    return pa.array(map(Decimal, values), _ARROW_DECIMAL_TYPE, size=len(values))


def _max_abs(values: np.ndarray) -> int:
    return int(np.abs(values).max(initial=0))


def _upcast_for_bound(values: np.ndarray, bound: int) -> np.ndarray:
    """Upcast to Python integers if results as large as `bound` would overflow int64."""
    return values if bound < 2**63 else values.astype(object)
