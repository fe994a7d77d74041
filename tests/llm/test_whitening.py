"""Test whitening against a dense eigendecomposition."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import make_df, simulate_executor_loss
from vigilog.llm import whitening
from vigilog.llm.subspace import compute_top_eigenpairs
from vigilog.llm.whitening import fit_whitening, whiten

SPECTRA = {
    "nearly_flat": np.linspace(1.07, 0.93, 64),
    "one_giant": np.r_[1e7, np.linspace(2, 1, 99)],
    "steep": 0.5 ** np.arange(80),
    "tied": np.r_[[5.0] * 3, [2.0] * 40, np.linspace(1, 0, 30)],
    "tight_cluster": np.r_[1 - 1e-9 * np.arange(60), np.linspace(0.99, 0, 60)],
    "low_outliers": np.r_[np.linspace(1.1, 1, 297), 0.5, 0.1, 0],
    "low_rank": np.r_[3.0, 2, 1, np.zeros(61)],
    "isotropic": np.ones(50),
    "zero": np.zeros(40),
}
INVALID_VECTORS = [
    None,
    [],
    [1.0, None, 2.0],
    [float("nan"), 1.0, 2.0],
    [1.0, float("-inf"), 2.0],
    [1.0],
]


def embeddings(spark, vectors):
    df = make_df(spark, "vec_id long, embedding array<double>", enumerate(vectors))
    return df.repartition(3, "vec_id")


def whitened(df, model):
    return [row.whitened for row in whiten(df, model).orderBy("vec_id").collect()]


@pytest.mark.parametrize("name", SPECTRA)
def test_subspace_iteration_finds_top_eigenpairs(name):
    eigenvalues, block_widths = SPECTRA[name], []
    basis = np.linalg.qr(
        np.random.default_rng(1).normal(size=(len(eigenvalues),) * 2)
    ).Q
    matrix = basis * eigenvalues @ basis.T

    def matmul(block):
        block_widths.append(block.shape[1])
        return matrix @ block

    eigenpairs = compute_top_eigenpairs(
        matmul, len(eigenvalues), 8, whitening.TOLERANCE
    )
    tolerances = {"rtol": 0, "atol": 1e-12 * eigenvalues[0]}
    np.testing.assert_allclose(eigenpairs.values, eigenvalues[:8], **tolerances)
    np.testing.assert_allclose(
        matrix @ eigenpairs.vectors,
        eigenpairs.vectors * eigenpairs.values,
        **tolerances
    )
    np.testing.assert_allclose(
        eigenpairs.vectors.T @ eigenpairs.vectors, np.eye(8), atol=1e-13
    )
    if name == "nearly_flat":
        assert len(block_widths) < 40 and max(block_widths) == 24


def test_whitening_matches_dense_solution_with_offset_and_duplicates(spark):
    vectors = (
        np.random.default_rng(0).normal(size=(900, 40)) * 0.9 ** np.arange(40) + 1e6
    )
    vectors[:300] = vectors[0]
    df = embeddings(spark, vectors.tolist())
    model = fit_whitening(df, 5)

    centred = vectors - vectors.mean(axis=0)
    eigenvalues, eigenvectors = np.linalg.eigh(centred.T @ centred / len(vectors))
    expected = (centred @ eigenvectors / np.sqrt(eigenvalues))[:, :-6:-1]
    actual = np.array(whitened(df, model))
    np.testing.assert_allclose(
        actual, expected * np.sign(actual[0] * expected[0]), atol=1e-7
    )
    np.testing.assert_allclose(
        model.explained, eigenvalues[:-6:-1] / eigenvalues.sum(), rtol=1e-10
    )
    np.testing.assert_allclose(np.cov(actual.T, bias=True), np.eye(5), atol=1e-10)
    assert model.n_vectors == 900 and max(model.residual, model.identity_error) < 1e-12


def test_invalid_vectors_are_excluded_from_fit_and_whiten_to_null(spark):
    collinear_vectors = [[0.0, 0.0, 7.0], [3.0, 4.0, 7.0]] * 2
    df = embeddings(spark, [*collinear_vectors, *INVALID_VECTORS])
    df = df.withColumns(
        {name: F.lit("own") for name in ("vector", "size", "a.b", "WHITENED")}
    )
    model = fit_whitening(df, 8)
    assert model.n_vectors == 4 and model.explained == pytest.approx([1])
    np.testing.assert_allclose(model.components.T, [[0.6, 0.8, 0]], atol=1e-15)

    actual = whitened(df, model)
    np.testing.assert_allclose(actual[:4], [[-1], [1]] * 2)
    assert actual[4:] == [None] * len(INVALID_VECTORS)
    assert whiten(df, model).columns == [*df.columns[:-1], "whitened"]


def test_fit_prefers_larger_dimension_on_tie_and_handles_equal_variances(spark):
    unit_vectors = [[1.0, 0.0], [-1.0, 0.0], [0.0, 1.0], [0.0, -1.0]]
    df = embeddings(spark, [*unit_vectors, *[[5.0]] * 4])
    actual = whitened(df, fit_whitening(df, 2))
    np.testing.assert_allclose(
        np.cov(np.transpose(actual[:4]), bias=True), np.eye(2), atol=1e-14
    )


@pytest.mark.parametrize(
    "vectors, expected", [([], []), ([None], [None]), ([[0.1, 0.7]] * 3, [[]] * 3)]
)
def test_zero_variance_yields_no_components(spark, vectors, expected):
    df = embeddings(spark, vectors)
    model = fit_whitening(df, 2)
    assert whitened(df, model) == expected
    assert (len(model.explained), model.identity_error) == (0, 0)


def test_high_dimensional_fit_recovers_from_executor_loss_before_each_pass(
    spark, monkeypatch
):
    vectors = np.random.default_rng(0).normal(size=(6, 3000))
    original_average = whitening._average

    def average_after_executor_loss(*args):
        simulate_executor_loss(spark)
        return original_average(*args)

    monkeypatch.setattr(whitening, "_average", average_after_executor_loss)
    model = fit_whitening(embeddings(spark, vectors.tolist()), 8)
    singular_values = np.linalg.svd(vectors - vectors.mean(axis=0), compute_uv=False)
    np.testing.assert_allclose(model.eigenvalues, singular_values[:5] ** 2 / 6)
