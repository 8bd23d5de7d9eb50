import numpy as np
import pytest

from mixwell.functions import kernels
from mixwell.model import Mixture
from mixwell.operators.em import Em


def _make_mixture(rng: np.random.Generator, k: int, dim: int) -> Mixture:
    factors = rng.normal(size=(k, dim, dim))
    covs = factors @ factors.mT + np.eye(dim)
    return Mixture(rng.dirichlet(np.ones(k)), 1e6 + 3 * rng.normal(size=(k, dim)), covs)


def _reference_sums(model: Mixture, x: np.ndarray) -> tuple[np.ndarray, ...]:
    log_density, responsibilities = kernels.posterior(model.log_joint(x))
    moments = kernels.weighted_sums(
        kernels.offsets_from(model.means, x), responsibilities
    )
    return x.shape[1], log_density.sum(), *moments


@pytest.mark.parametrize(("k", "dim"), [(1, 1), (2, 1), (3, 3), (5, 6)])
def test_low_dimensional_sums_skip_per_component_offsets(k, dim, monkeypatch):
    rng = np.random.default_rng(k)
    model = _make_mixture(rng, k, dim)
    x = 1e6 + 4 * rng.normal(size=(dim, 1003))
    x[:, :40] += 300 * rng.normal(size=(dim, 40))
    expected_sums = _reference_sums(model, x)
    monkeypatch.delattr(kernels, "offsets_from")
    for actual, expected in zip(Em().sums(model, model.means, x, None), expected_sums):
        np.testing.assert_allclose(actual, expected, rtol=1e-9)


@pytest.mark.parametrize(("gap", "spread"), [(1e7, 1.0), (60.3, 0.0), (60.3, 1e-9)])
def test_sums_preserve_precision_for_distant_and_low_variance_clusters(gap, spread):
    model = Mixture.around([[0.1, 0.7], [gap, -gap]])
    noise = spread * np.random.default_rng(1).normal(size=(2, 100))
    x = model.means.T.repeat(50, axis=1) + noise
    for actual, expected in zip(
        Em().sums(model, model.means, x, None), _reference_sums(model, x)
    ):
        np.testing.assert_array_equal(actual, expected)
