"""The linear algebra that a task applies to one batch of rows.

A batch ``x`` has shape ``(d, n)``, one column per point, so the long axis is contiguous. Every
function also accepts leading axes, which lets one call serve many independent models.
"""

import math
from typing import NamedTuple

import numpy as np

LOG_2PI = math.log(2 * math.pi)

# Eigenvalues at or below this share of the largest one count as zero.
EIGENVALUE_CUTOFF = 1e6 * 2.0**-52

# A difference this small beside its operands is what is left of an exact zero.
CANCELLATION_TOLERANCE = 1e-12


class CovarianceFactors(NamedTuple):
    """A covariance in its eigenbasis. Rows of ``axes`` are eigenvectors, zero where dropped."""

    axes: np.ndarray
    scales: np.ndarray
    rank: np.ndarray
    log_pdet: np.ndarray
    semidefinite: np.ndarray

    @property
    def whitening(self) -> np.ndarray:
        """``W`` such that ``W'W`` is the pseudo-inverse of the covariance."""
        return self.axes / self.scales[..., None]

    @property
    def colouring(self) -> np.ndarray:
        """``A`` such that ``AA'`` is the covariance."""
        return (self.axes * self.scales[..., None]).mT

    @property
    def precision(self) -> np.ndarray:
        """The pseudo-inverse of the covariance."""
        whitening = self.whitening
        return whitening.mT @ whitening


def factorise(covs: np.ndarray, cutoff: float = EIGENVALUE_CUTOFF) -> CovarianceFactors:
    """Decompose symmetric matrices, singular ones included, reading their lower triangles."""
    values, vectors = np.linalg.eigh(covs)
    floor = cutoff * np.abs(values).max(axis=-1, keepdims=True)
    kept = values > floor
    variances = np.where(kept, values, 1.0)
    return CovarianceFactors(
        axes=vectors.mT * kept[..., None],
        scales=np.sqrt(variances),
        rank=kept.sum(axis=-1),
        log_pdet=np.log(variances).sum(axis=-1),
        semidefinite=(values >= -floor).all(axis=-1),
    )


def log_peaks(
    weights: np.ndarray, log_pdet: np.ndarray, dim: int | np.ndarray
) -> np.ndarray:
    """The log of weight times density at each component's own mean; ``-inf`` at weight 0."""
    with np.errstate(divide="ignore"):
        return np.log(weights) - 0.5 * (dim * LOG_2PI + log_pdet)


def offsets_from(centres: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Every point minus every centre, shaped ``(k, d, n)``."""
    return x[..., None, :, :] - centres[..., None]


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    """The squared length of each column."""
    return np.einsum("...dn,...dn->...n", vectors, vectors)


def posterior(log_joint: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log densities ``(n,)`` and responsibilities ``(k, n)``, safe from underflow."""
    best = log_joint.max(axis=-2, keepdims=True)
    shares = log_joint - best
    np.exp(shares, out=shares)
    total = shares.sum(axis=-2, keepdims=True)
    shares /= total
    return (best + np.log(total))[..., 0, :], shares


def weighted_sums(offsets: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, ...]:
    """Per component: the total weight, and the weighted sums of offsets and of their products."""
    weighted = offsets * weights[..., None, :]
    return weights.sum(axis=-1), weighted.sum(axis=-1), weighted @ offsets.mT


def central_moments(
    counts: np.ndarray, first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The mean offset and the covariance behind ``weighted_sums``; zeros where the count is 0."""
    divisor = np.where(counts > 0, counts, 1.0)[..., None]
    shift = first / divisor
    raw = (second + second.mT) / (2 * divisor[..., None])
    covs = raw - shift[..., :, None] * shift[..., None, :]
    return shift, np.where(
        np.abs(covs) < CANCELLATION_TOLERANCE * np.abs(raw), 0.0, covs
    )
