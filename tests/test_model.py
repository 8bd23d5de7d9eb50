"""Tests for model parameters and per-batch linear algebra. No Spark session is required."""

import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mixwell import Mixture
from mixwell.functions import arrow, kernels
from mixwell.operators.em import Em
from tests.brute_force import Model

problems = given(st.integers(0, 2**32), st.integers(1, 4), st.integers(1, 5))
deterministic_settings = settings(deadline=None, database=None, derandomize=True)


def _make_model_and_points(seed: int, k: int, dim: int) -> tuple[Mixture, np.ndarray]:
    rng = np.random.default_rng(seed)
    factors = rng.normal(size=(k, dim, dim))
    covs = factors @ factors.mT + np.eye(dim)
    model = Mixture(rng.dirichlet(np.full(k, 5)), rng.normal(size=(k, dim)), covs)
    return model, 3 * rng.normal(size=(dim, 200))


@pytest.mark.parametrize("cov", [4, [4, 4], [[4, 0], [0, 4]]])
def test_scalar_diagonal_and_matrix_covariances_are_equivalent(cov):
    assert Mixture.gaussian([1, 2], cov).covs.tolist() == [[[4, 0], [0, 4]]]


def test_gaussian_defaults_to_zero_mean_and_unit_variance():
    standard_normal = {
        "weights": [1],
        "means": [[0]],
        "covs": [[[1]]],
        "cutoff": 1e6 * 2.0**-52,
    }
    assert Mixture.gaussian().as_row() == standard_normal
    assert Mixture.gaussian(cov=[1, 2, 3]).means.tolist() == [[0, 0, 0]]


@pytest.mark.parametrize(
    ("mean", "cov", "message"),
    [
        ([0, 0], [1, 1, 1], "shapes"),
        ([0, 0], [[1, 0, 0], [0, 1, 0]], "shapes"),
        ([[0, 0]], 1, "shapes"),
        ([], 1, "shapes"),
        ([math.nan], 1, "finite"),
        ([0, 0], [[1, 0], [2, 1]], "negative eigenvalue"),
    ],
)
def test_rejects_invalid_parameters(mean, cov, message):
    with pytest.raises(ValueError, match=message):
        Mixture.gaussian(mean, cov)


def test_eigenvalue_cutoff_is_relative_and_configurable():
    cov = np.diag([1e9, 1e-3])
    assert kernels.factorise(cov).rank == 1
    assert kernels.factorise(cov, cutoff=1e-15).rank == 2
    assert kernels.factorise(1e-30 * np.eye(2)).rank == 2
    zero_factors = kernels.factorise(np.zeros((2, 2)))
    assert (zero_factors.rank, zero_factors.log_pdet, zero_factors.precision.any()) == (
        0,
        0,
        False,
    )


@deterministic_settings
@problems
def test_em_update_matches_reference_and_never_decreases_likelihood(seed, k, dim):
    model, x = _make_model_and_points(seed, k, dim)
    sums = Em().sums(model, model.means, x, None)
    updated = Em().update(model, model.means, sums).validated()
    for actual, expected in zip(
        Model.of(updated.as_row()), Model.of(model.as_row()).update(x.T)
    ):
        assert np.allclose(actual, expected)
    assert np.array_equal(updated.covs, updated.covs.mT)
    assert (
        Em().sums(updated, updated.means, x, None).log_likelihood >= sums.log_likelihood
    )


@deterministic_settings
@problems
def test_responsibilities_sum_to_one_when_densities_underflow(seed, k, dim):
    model, x = _make_model_and_points(seed, k, dim)
    log_density, responsibilities = kernels.posterior(model.log_joint(1e4 * x))
    assert np.isfinite(log_density).all() and np.allclose(
        responsibilities.sum(axis=0), 1
    )


def test_arrays_round_trip_through_arrow_columns_and_slices():
    values = np.arange(24.0).reshape(4, 2, 3)
    assert arrow.from_dense(values).to_pylist() == values.tolist()
    assert np.array_equal(
        arrow.to_dense(arrow.from_dense(values)[1:3], 2, 3), values[1:3]
    )
    assert arrow.lengths(pa.array([[1.0], None, []])).tolist() == [1, 0, 0]
