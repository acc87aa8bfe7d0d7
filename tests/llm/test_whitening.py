"""Whitening matches a reference covariance matrix computed directly with exact arithmetic."""

from __future__ import annotations

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from lakewarden.llm import queries, whitening
from lakewarden.llm.vectors import QuantizationGrid
from lakewarden.llm.whitening import fit_whitening, identity_error, whiten
from tests.llm.points import (
    embeddings,
    make_vector_rows,
    random_vectors,
    make_invalid_rows,
)


def _reference_covariance(vectors, grid):
    """Return the centred, quantized points scaled by their count, and the unscaled covariance."""
    quantized = [
        [math.floor(grid.scale * c) + grid.offset for c in vector] for vector in vectors
    ]
    points = np.array(quantized, object)
    centred = len(points) * points - points.sum(axis=0)
    return centred, (centred.T @ centred / len(points) ** 3).astype(float)


@pytest.mark.parametrize(
    "grid",
    [
        QuantizationGrid(1024),
        QuantizationGrid(1024, 10**17),
        QuantizationGrid(1e12, -5),
    ],
)
def test_fit_matches_exact_covariance_regardless_of_mean_offset(spark, grid):
    points = random_vectors(300, 6) @ random_vectors(6, 6, seed=1)
    points[::3] = points[0]
    rows = make_vector_rows(points)
    rows += [*rows[:5], (None, rows[7][1], None)]
    df = embeddings(spark, [*rows, *make_invalid_rows(6)])
    centred, covariance = _reference_covariance([row[1] for row in rows], grid)

    model = fit_whitening(df, grid=grid)
    assert model.variances.tolist() == np.linalg.eigh(covariance)[0][::-1].tolist()
    assert np.allclose(covariance @ model.axes, model.axes * model.variances)
    assert identity_error(df, model) < 1e-9

    whitened_rows = whiten(df, model).collect()
    centred_by_id = {row[0]: vector for row, vector in zip(rows, centred)}
    assert len(whitened_rows) == len(rows)
    for row in whitened_rows:
        projected = (centred_by_id[row.vec_id] / len(rows)).astype(float) @ model.axes
        assert np.allclose(row.whitened, projected / np.sqrt(model.variances))
        assert (
            row.deviation == (centred_by_id[row.vec_id] ** 2).sum() and row.score == "x"
        )


def test_fit_is_partition_independent_and_identity_error_detects_drift(spark):
    df = embeddings(spark, make_vector_rows(random_vectors(3000, 5)))
    model, partitioned_model = (fit_whitening(df.repartition(n), 3) for n in (1, 11))
    assert (
        model.axes.shape == (5, 3)
        and model.axes.tolist() == partitioned_model.axes.tolist()
    )
    doubled_df = embeddings(spark, make_vector_rows(2 * random_vectors(3000, 5)))
    assert identity_error(doubled_df, model) == pytest.approx(3, abs=0.01)


@pytest.mark.parametrize(
    ("vectors", "explained"),
    [([[1.0, 2.0]] * 3, [0, 0]), ([[0.0] * 700, [1.0] * 700], [1, 0])],
)
def test_zero_variance_component_whitens_to_zero(spark, vectors, explained):
    df = embeddings(spark, make_vector_rows(np.array(vectors)))
    model = fit_whitening(df, 2)
    assert (
        model.explained == pytest.approx(explained) and identity_error(df, model) < 1e-9
    )
    for row in whiten(df, model).collect():
        assert np.abs(row.whitened) == pytest.approx(explained)


def test_reloaded_model_whitens_new_vectors_identically(spark, tmp_path):
    model = fit_whitening(
        embeddings(spark, make_vector_rows(random_vectors(50, 4))),
        3,
        QuantizationGrid(0.5e4, 10**17),
    )
    whitening.save_whitening(spark, model, str(tmp_path))
    loaded = whitening.load_whitening(spark, str(tmp_path))
    new_df = embeddings(spark, make_vector_rows(random_vectors(9, 4, seed=1)))
    assert sorted(whiten(new_df, loaded).collect()) == sorted(
        whiten(new_df, model).collect()
    )
    assert loaded.explained == model.explained and loaded.grid == model.grid
    with pytest.raises(FileExistsError):
        whitening.save_whitening(spark, model, str(tmp_path))


def test_input_without_valid_rows_returns_empty_result(spark, tmp_path):
    embeddings(spark, [(1, None, 1)]).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    assert queries.whitened_embeddings(spark, str(tmp_path)).collect() == []
    empty_df = embeddings(spark, [])
    assert whiten(empty_df, fit_whitening(empty_df)).collect() == []


def test_query_whitens_every_sample_vector(spark, sample_export):
    source = pq.read_table(f"{sample_export}/embeddings.parquet").sort_by("vec_id")
    centred, covariance = _reference_covariance(
        source["embedding"].to_pylist(), queries.WHITENING_GRID
    )
    variances, axes = (
        array[..., ::-1][..., :8] for array in np.linalg.eigh(covariance)
    )
    expected = (centred / len(centred)).astype(float) @ axes / np.sqrt(variances)

    result_pdf = queries.whitened_embeddings(spark, sample_export).toPandas()
    result_pdf = result_pdf.sort_values(["vec_id", "component"])
    whitened = result_pdf.whitened.to_numpy().reshape(-1, 8)
    assert np.allclose(whitened, expected * np.sign(expected[0] * whitened[0]))
    assert result_pdf.component.tolist() == list(range(1, 9)) * len(centred)
    assert result_pdf.deviation[::8].tolist() == (centred**2).sum(axis=1).tolist()
    assert np.allclose(result_pdf.explained[:8], variances / covariance.trace())
    assert (
        set(result_pdf.n) == {len(centred)} and result_pdf.identity_error.max() < 1e-9
    )
