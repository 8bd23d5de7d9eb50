"""Gaussian mixture model parameters: ``k`` weights, means and covariances."""

from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import Row

from mixwell.functions import kernels, quadratic

PARAMETERS = ("weights", "means", "covs")
PARAMETER_SCHEMA = "weights array<double>, means array<array<double>>, covs array<array<array<double>>>"
MIXTURE_SCHEMA = f"{PARAMETER_SCHEMA}, cutoff double"


@dataclass(frozen=True, eq=False)
class Mixture:
    """A Gaussian mixture with ``weights (k,)``, ``means (k, d)`` and ``covs (k, d, d)``.

    Covariances may be singular: eigenvalues up to ``cutoff`` times the largest are dropped, and
    densities use the resulting pseudo-inverse and pseudo-determinant. If all three arrays have an
    extra leading axis, the object represents a stack of independent mixtures.
    """

    weights: np.ndarray
    means: np.ndarray
    covs: np.ndarray
    cutoff: float = kernels.EIGENVALUE_CUTOFF

    def __post_init__(self) -> None:
        for name in PARAMETERS:
            object.__setattr__(
                self, name, np.asarray(getattr(self, name), dtype=np.float64)
            )
        if (
            self.means.ndim < 2
            or 0 in self.means.shape[-2:]
            or self.weights.shape != self.means.shape[:-1]
            or self.covs.shape != (*self.means.shape, self.dim)
        ):
            shapes = ", ".join(
                f"{name} {getattr(self, name).shape}" for name in PARAMETERS
            )
            raise ValueError(f"these shapes do not form a mixture: {shapes}")

    @classmethod
    def around(cls, means: ArrayLike) -> "Mixture":
        """Create an initial model with the given ``means``, equal weights and identity covariances."""
        k, dim = np.shape(means)
        return cls(np.full(k, 1 / k), means, np.tile(np.eye(dim), (k, 1, 1)))

    @classmethod
    def gaussian(
        cls, mean: ArrayLike | None = None, cov: ArrayLike | None = None
    ) -> "Mixture":
        """Create a single Gaussian. ``cov`` is a full matrix, a diagonal or a scalar variance.

        The mean defaults to zero and the covariance to the identity.
        """
        sigma = np.asarray(1.0 if cov is None else cov, dtype=np.float64)
        mu = (
            np.zeros(len(np.atleast_1d(sigma))) if mean is None else np.atleast_1d(mean)
        )
        if sigma.ndim < 2:
            sigma = np.diag(sigma if sigma.ndim else np.full(len(mu), sigma))
        return cls([1.0], [mu], [sigma]).validated()

    def validated(self) -> "Mixture":
        """Return this mixture, or raise ``ValueError`` if it is not a valid distribution."""
        if not self.is_finite:
            raise ValueError("mixture parameters must be finite")
        if (self.weights < 0).any() or not np.allclose(
            self.weights.sum(axis=-1), 1, atol=1e-3
        ):
            raise ValueError("mixture weights must be non-negative and sum to 1")
        if not self.factors.semidefinite.all():
            raise ValueError("a covariance has a negative eigenvalue")
        return self

    @property
    def k(self) -> int:
        """The number of components."""
        return self.means.shape[-2]

    @property
    def dim(self) -> int:
        """The number of features."""
        return self.means.shape[-1]

    @property
    def n_parameters(self) -> int:
        """The number of free parameters, assuming full covariance matrices."""
        return self.k * (1 + self.dim + self.dim * (self.dim + 1) // 2) - 1

    @property
    def is_finite(self) -> np.ndarray:
        """Whether all parameters are finite numbers."""
        return (
            np.isfinite(self.weights).all(axis=-1)
            & np.isfinite(self.means).all(axis=(-2, -1))
            & np.isfinite(self.covs).all(axis=(-3, -2, -1))
        )

    @cached_property
    def factors(self) -> kernels.CovarianceFactors:
        """The factorised covariance matrices."""
        return kernels.factorise(self.covs, self.cutoff)

    @cached_property
    def whitening(self) -> np.ndarray:
        """Per-component whitening matrices, which map Mahalanobis to Euclidean distance."""
        return self.factors.whitening

    @cached_property
    def log_peaks(self) -> np.ndarray:
        """``log(weight * density)`` for each component, evaluated at its mean."""
        return kernels.log_peaks(self.weights, self.factors.log_pdet, self.dim)

    @cached_property
    def expanded(self) -> quadratic.QuadraticForm | None:
        """The expanded quadratic form, or None if it is not applicable.

        Speeds up the E-step for a single low-dimensional mixture.
        """
        if self.means.ndim > 2 or (self.factors.rank < self.dim).any():
            return None
        return quadratic.build_quadratic_form(
            self.log_peaks, self.means, self.covs, self.whitening
        )

    def distances_sq(self, x: np.ndarray) -> np.ndarray:
        """Return squared Mahalanobis distances ``(k, n)`` for a batch ``(d, n)``."""
        return kernels.squared_norms(
            self.whitening @ kernels.offsets_from(self.means, x)
        )

    def log_joint(self, x: np.ndarray) -> np.ndarray:
        """Return ``log(weight * density)`` with shape ``(k, n)`` for a batch ``(d, n)``."""
        return self.log_joint_at(kernels.offsets_from(self.means, x))

    def log_joint_at(self, offsets: np.ndarray) -> np.ndarray:
        """Compute ``log_joint`` given a batch's offsets ``(k, d, n)`` from the means."""
        return self.log_peaks[..., None] - 0.5 * kernels.squared_norms(
            self.whitening @ offsets
        )

    def with_cutoff(self, cutoff: float | None) -> "Mixture":
        """Return a copy with the given ``cutoff``, or this mixture if ``cutoff`` is None."""
        return self if cutoff is None else replace(self, cutoff=cutoff)

    def take(self, indices: np.ndarray) -> "Mixture":
        """Select the mixtures at ``indices`` from a stack."""
        return replace(
            self, **{name: getattr(self, name)[indices] for name in PARAMETERS}
        )

    def as_row(self) -> dict:
        """Serialise the parameters (as nested lists) and cutoff to a ``MIXTURE_SCHEMA`` row."""
        return {name: getattr(self, name).tolist() for name in PARAMETERS} | {
            "cutoff": self.cutoff
        }

    @classmethod
    def from_row(cls, row: Row | dict) -> "Mixture":
        """Deserialise a row from ``as_row``. A missing or null cutoff falls back to the default."""
        has_cutoff = "cutoff" in row and row["cutoff"] is not None
        cutoff = row["cutoff"] if has_cutoff else kernels.EIGENVALUE_CUTOFF
        return cls(*(row[name] for name in PARAMETERS), cutoff)
