"""Test the eigensolver against LAPACK and whitening against a NumPy reference. All vectors are synthetic."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airshed.llm.queries import read_table, whitening_report
from airshed.llm.spectral import leading_eigenpairs, polar_factor
from airshed.llm.whitening import (
    fit_whitening,
    identity_error,
    compute_moments,
    whiten,
    compute_whitened_components,
)
from tests.llm.support import with_conflicting_columns
from tests.support import collect_tuples

SPECTRA = {
    "spread": np.linspace(-3, 5, 64),
    "graded": 10.0 ** -np.arange(30),
    "clustered": 1 + 1e-13 * np.arange(20),
    "tied": np.repeat([7.0, 2.0, 0.0], [3, 4, 30]),
    "equal": np.ones(9),
    "zero": np.zeros(4),
    "single": np.array([3.0]),
}


def make_embeddings(spark, vectors):
    return spark.createDataFrame(
        list(enumerate(vectors)), "vec_id bigint, embedding array<float>"
    )


def assert_valid_eigendecomposition(matrix: np.ndarray, count: int) -> None:
    values, vectors = leading_eigenpairs(matrix, count)
    tolerance = 1e-13 * np.linalg.norm(matrix)
    np.testing.assert_allclose(
        values, np.linalg.eigvalsh(matrix)[::-1][:count], rtol=0, atol=tolerance
    )
    np.testing.assert_allclose(
        matrix @ vectors, vectors * values, rtol=0, atol=tolerance
    )
    np.testing.assert_allclose(
        vectors.T @ vectors, np.eye(len(values)), rtol=0, atol=1e-13
    )


def assert_matches_reference_whitening(
    result_df, vectors: dict[int, list], components: int
) -> None:
    quantised = np.array(
        [
            [math.floor(1024 * entry) + 100_000 for entry in vector]
            for vector in vectors.values()
        ],
        object,
    )
    count = len(quantised)
    centred = (quantised - quantised.mean(axis=0)).astype(float)
    eigenvalues, eigenvectors = np.linalg.eigh(centred.T @ centred / count)
    leading = slice(-1, -components - 1, -1)
    expected = centred @ eigenvectors[:, leading] / np.sqrt(eigenvalues[leading])
    deviations = ((count * quantised - quantised.sum(axis=0)) ** 2).sum(axis=1)

    rows = collect_tuples(
        result_df,
        "vec_id",
        "component",
        "n",
        "deviation",
        "whitened",
        "explained",
        "identity_error",
    )
    assert [row[:4] for row in rows] == [
        (vec_id, k + 1, count, deviation)
        for vec_id, deviation in zip(vectors, deviations)
        for k in range(components)
    ]
    whitened, explained, errors = np.array([row[4:] for row in rows]).T.reshape(
        3, count, components
    )
    np.testing.assert_allclose(
        whitened * np.sign((whitened * expected).sum(axis=0)), expected, atol=1e-9
    )
    np.testing.assert_allclose(
        explained,
        np.tile(eigenvalues[leading] / eigenvalues.sum(), (count, 1)),
        rtol=1e-10,
    )
    assert len(np.unique(errors)) == 1 and errors[0, 0] < 1e-10


def test_polar_factor_matches_svd():
    matrix = np.random.default_rng(1).standard_normal((40, 40))
    left, _, right = np.linalg.svd(matrix)
    np.testing.assert_allclose(polar_factor(matrix), left @ right, atol=1e-12)


@pytest.mark.parametrize("name", SPECTRA)
@pytest.mark.parametrize("count", [3, 100])
def test_eigensolver_reaches_double_precision_on_difficult_spectra(name, count):
    basis = np.linalg.qr(
        np.random.default_rng(2).standard_normal((len(SPECTRA[name]),) * 2)
    ).Q
    assert_valid_eigendecomposition(basis * SPECTRA[name] @ basis.T, count)


@given(
    st.integers(1, 6).flatmap(
        lambda n: st.lists(st.integers(-2, 2), min_size=n * n, max_size=n * n)
    )
)
@settings(max_examples=400, deadline=None, derandomize=True)
def test_eigensolver_handles_small_integer_matrices_when_shifts_equal_eigenvalues(
    entries,
):
    matrix = np.array(entries, float).reshape(math.isqrt(len(entries)), -1)
    assert_valid_eigendecomposition(matrix + matrix.T, len(matrix))


def test_whitening_report_matches_reference(spark, data_dir):
    vectors = dict(
        collect_tuples(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding")
    )
    valid = {
        n: vector
        for n, vector in vectors.items()
        if vector and np.isfinite(np.array(vector, float)).all()
    }
    assert_matches_reference_whitening(whitening_report(spark, data_dir), valid, 8)


def test_drops_invalid_vectors_and_zero_variance_components(spark):
    valid = [
        [0.5, 1.0, -2.0, 0.25],
        [3.0, 1.0, 0.0, 0.25],
        [-1.0, 4.0, 0.125, 0.25],
        [0.5, 1.0, -2.0, 0.25],
    ]
    invalid = [
        None,
        [],
        [1.0],
        [1.0] * 9_000,
        *([entry, 0.0, 0.0, 0.0] for entry in (None, math.nan, -math.inf, 1e38)),
    ]
    result_df = compute_whitened_components(
        with_conflicting_columns(make_embeddings(spark, valid + invalid)),
        8,
        1_024,
        100_000,
    )
    assert_matches_reference_whitening(result_df, dict(enumerate(valid)), 2)


@pytest.mark.parametrize("vectors", [[], [None, []], [[0.1, 0.7]] * 3])
def test_input_without_variance_returns_no_rows(spark, vectors):
    assert compute_whitened_components(
        make_embeddings(spark, vectors), 8, 1_024
    ).isEmpty()


def test_deviation_is_exact_until_overflow(spark):
    df = make_embeddings(spark, [[-(2.0**30)], [2.0**30], [0.0], [1.0]]).selectExpr(
        "bigint(NULL) AS vec_id", "embedding"
    )
    assert collect_tuples(compute_whitened_components(df, 1, 1), "deviation") == [
        (1,),
        (9,),
        (None,),
        (None,),
    ]
    near_limit_df = compute_whitened_components(
        make_embeddings(spark, [[0.0], [1.0]]), 1, 3_037_000_499
    )
    assert collect_tuples(near_limit_df, "deviation") == [(3_037_000_499**2,)] * 2


@pytest.mark.parametrize("kind, limit", [("bigint", 2**63), ("tinyint", 2**7)])
def test_integer_sums_stay_exact_beyond_input_type_range(spark, kind, limit):
    vectors = [[limit - 1 - n % 3, -limit + n % 5, n % 7 - 3] for n in range(500)]
    rows = [(vector,) for vector in [*vectors, [1, 2], [], None, [1, None, 3]]]
    moments = compute_moments(spark.createDataFrame(rows, f"embedding array<{kind}>"))
    assert (moments.count, moments.sums) == (
        500,
        [sum(entries) for entries in zip(*vectors)],
    )


def test_model_whitens_held_out_vectors(spark):
    rng = np.random.default_rng(3)
    vectors = (
        rng.standard_normal((6_000, 5)) @ rng.standard_normal((5, 5)) + 1_000
    ).tolist()
    train_df = make_embeddings(spark, vectors[:4_000])
    test_df = with_conflicting_columns(make_embeddings(spark, vectors[4_000:]))
    model = fit_whitening(train_df)
    assert (
        identity_error(whiten(train_df, model))
        < 1e-9
        < identity_error(whiten(test_df, model))
        < 0.15
    )
    assert whiten(test_df, model).columns == test_df.columns
