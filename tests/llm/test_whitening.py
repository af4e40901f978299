"""Test spectrum slicing and whitening against NumPy's eigensolver."""

import math

import numpy as np
import pytest

from leadwise.llm import queries, whitening
from leadwise.llm.spectrum import Tridiagonal, leading_eigenpairs
from leadwise.session import create_local_df
from tests.llm.support import sample_rows, with_conflicting_columns
from tests.support import collect_sorted_tuples

VECTORS_SCHEMA = "vec_id long, embedding array<double>"
SPECTRA = {
    "spread": np.linspace(50, 1, 40),
    "repeated": [9, 9, 9, 4, 4, 1, 1, 1],
    "all equal": [2] * 12,
    "nearly equal": [3, 1 + 1e-9, 1 + 1e-13, 1 + 1e-15, 1, 0.5],
    "steep": np.logspace(4, -4, 9),
    "low rank": [5, 2, 0, 0, 0],
    "one dimension": [7],
}


def embeddings(spark, vectors):
    return with_conflicting_columns(
        create_local_df(spark, enumerate(vectors), VECTORS_SCHEMA)
    )


def test_inertia_counts_eigenvalues_above_any_shift():
    matrix = np.random.default_rng(1).normal(size=(20, 20))
    eigenvalues = np.linalg.eigvalsh(matrix + matrix.T)
    tridiagonal = Tridiagonal(matrix + matrix.T)
    for shift in [*np.linspace(-15, 15, 61), tridiagonal.diagonal[0]]:
        assert tridiagonal.count_above(shift) == np.count_nonzero(eigenvalues > shift)


@pytest.mark.parametrize("is_rotated", [True, False])
@pytest.mark.parametrize("name", SPECTRA)
def test_eigenpairs_are_accurate_orthonormal_and_sorted(name, is_rotated):
    spectrum = np.array(SPECTRA[name], float)
    size = len(SPECTRA[name])
    rotation = np.linalg.qr(np.random.default_rng(2).normal(size=(size, size)))[0]
    basis = rotation if is_rotated else np.eye(size)[::-1]
    matrix = basis * spectrum @ basis.T
    eigenvalues, eigenvectors = leading_eigenpairs(matrix, 32)
    tolerance = 1e-13 * spectrum.sum()
    assert eigenvalues == pytest.approx(spectrum[spectrum > 0][:32], abs=tolerance)
    assert eigenvectors @ matrix == pytest.approx(
        eigenvalues[:, None] * eigenvectors, abs=tolerance
    )
    assert eigenvectors @ eigenvectors.T == pytest.approx(
        np.eye(len(eigenvalues)), abs=1e-13
    )


def test_drops_invalid_vectors_and_preserves_precision_with_large_mean(spark):
    valid = np.random.default_rng(3).normal(size=(60, 4)) * [5, 3, 1, 0] + 1e7
    valid = np.vstack([valid, valid[:5]])
    invalid = [
        None,
        [],
        [1.0] * 3,
        *([1.0, 2.0, 3.0, x] for x in (None, math.nan, math.inf, 1e300)),
    ]
    df = embeddings(spark, valid.tolist() + invalid).repartition(5)
    model = whitening.fit_whitening(df)
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(valid.T, bias=True))
    assert model.count == 65 and model.variances == pytest.approx(
        eigenvalues[:0:-1], rel=1e-9
    )

    whitened_df = whitening.whiten(df, model)
    assert whitened_df.columns == [*df.columns, "whitened"]
    ids, actual = zip(
        *collect_sorted_tuples(whitened_df, "vec_id", "whitened"), strict=True
    )
    expected = (
        (valid - valid.mean(axis=0))
        @ eigenvectors[:, :0:-1]
        / np.sqrt(eigenvalues[:0:-1])
    )
    assert ids == tuple(range(65))
    assert actual * np.sign(actual[0] * expected[0]) == pytest.approx(
        expected, abs=1e-7
    )
    assert whitening.identity_error(df, model) < 1e-9
    scaled_df = embeddings(spark, (2 * valid - 1e7).tolist())
    assert whitening.identity_error(scaled_df, model) == pytest.approx(3)


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]] * 2])
def test_zero_variance_yields_no_components(spark, tmp_path, vectors):
    embeddings(spark, vectors).write.parquet(f"{tmp_path}/embeddings.parquet")
    result = queries.whitened_embeddings(spark, str(tmp_path))
    assert result.isEmpty() and "identity_error" in result.columns


@pytest.mark.parametrize("odd", [math.nan, -math.inf, math.inf, None])
def test_vector_with_non_finite_element_is_not_quantized(spark, tmp_path, odd):
    valid = [[0.0, 1.0], [0.5, -1.0], [2.0, 0.25]]
    embeddings(spark, [*valid, [odd, 1.0]]).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    codes = np.floor(64 * np.array(valid)).astype(int)
    deviations = ((3 * codes - codes.sum(axis=0)) ** 2).sum(axis=1)
    result = queries.whitened_embeddings(spark, str(tmp_path))
    assert collect_sorted_tuples(result, "vec_id", "component", "n", "deviation") == [
        (vec_id, component, 3, deviations[vec_id])
        for vec_id in range(3)
        for component in (1, 2)
    ]


def test_whitened_sample_embeddings_match_numpy(spark, small_dir):
    rows = sorted(sample_rows(small_dir, "embeddings"), key=lambda row: row["vec_id"])
    codes = (
        np.floor(64 * np.array([row["embedding"] for row in rows])).astype(int)
        + 1_000_000
    )
    n = len(codes)
    centred = codes - codes.sum(axis=0) / len(codes)
    eigenvalues, eigenvectors = np.linalg.eigh(centred.T @ centred / n)
    expected = (centred @ eigenvectors / np.sqrt(eigenvalues))[:, :-33:-1]

    result = queries.whitened_embeddings(spark, small_dir).toArrow()
    result = result.sort_by([("vec_id", "ascending"), ("component", "ascending")])
    actual = {
        name: result[name].to_numpy().reshape(n, 32) for name in result.column_names
    }
    assert (actual["component"] == np.arange(1, 33)).all() and (actual["n"] == n).all()
    assert (
        actual["deviation"].T == ((n * codes - codes.sum(axis=0)) ** 2).sum(axis=1)
    ).all()
    signs = np.sign(actual["whitened"][0] * expected[0])
    assert abs(actual["whitened"] * signs - expected).max() < 1e-9
    assert actual["explained"][0] == pytest.approx(
        eigenvalues[:-33:-1] / eigenvalues.sum(), rel=1e-12
    )
    assert actual["identity_error"].max() < 1e-12
