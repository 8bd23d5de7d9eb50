"""E-step for low-dimensional vectors, computed as matrix products over monomial features.

A Gaussian's log density is linear in 1, the features and their pairwise products, which are also
EM's sufficient statistics. Centring them on a common origin lets all components share them. This
loses precision when a component's spread is small relative to its distance from the origin, so
such cases return None.
"""

from typing import NamedTuple

import numpy as np

# The number of monomials grows quadratically with the dimension.
MAX_DIM = 6

# Maximum ratio of a term to the result after cancellation: a loss of 4 of 16 significant digits.
MAX_CANCELLATION = 1e4

# Rescale a point's odds if their log exceeds this, so a product of four totals cannot overflow.
_MAX_LOG_ODDS = 150.0


class QuadraticForm(NamedTuple):
    """A mixture represented as coefficients of monomials centred on ``origin``.

    ``base`` gives the log joint density of the reference component, which has the largest
    covariance determinant. ``log_odds`` gives that of each other component relative to it.
    ``places`` maps each component to its index in that order. ``recentring`` shifts a component's
    monomial sums from the origin to its mean, and ``products`` maps each pair of features to the
    index of their product monomial.
    """

    origin: np.ndarray
    base: np.ndarray
    log_odds: np.ndarray
    places: np.ndarray
    recentring: np.ndarray
    products: np.ndarray

    def sums(self, x: np.ndarray) -> tuple[np.ndarray, ...] | None:
        """Return a batch's log-likelihood and mean-centred ``weighted_sums``; None if imprecise."""
        monomials = self._monomials(x)
        log_total_odds, responsibilities = self._posterior(monomials)
        raw_sums = (monomials @ responsibilities[..., None]).take(self.places, axis=0)
        centred_sums = (self.recentring @ raw_sums)[..., 0]
        is_precise = raw_sums[..., 0] < MAX_CANCELLATION * centred_sums
        if not is_precise.take(self.products.diagonal(), axis=1).all():
            return None
        log_likelihood = (self.base @ raw_sums).sum() + log_total_odds
        counts = centred_sums[:, 0]
        first = centred_sums[:, 1 : len(x) + 1]
        return log_likelihood, counts, first, centred_sums.take(self.products, axis=1)

    def _monomials(self, x: np.ndarray) -> np.ndarray:
        """Build a row of ones, ``d`` rows of offsets from the origin and their product rows."""
        dim, n_points = x.shape
        monomials = np.empty((len(self.base), n_points))
        monomials[0] = 1
        offsets = np.subtract(x, self.origin[:, None], out=monomials[1 : dim + 1])
        for i, row in enumerate(self.products.diagonal().tolist()):
            np.multiply(offsets[i], offsets[i:], out=monomials[row : row + dim - i])
        return monomials

    def _posterior(self, monomials: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the summed log total odds and the responsibilities, reference component first."""
        odds = np.empty((len(self.places), monomials.shape[1]))
        odds[0], other_odds = 1, odds[1:]
        np.matmul(self.log_odds[:, None], monomials, out=other_odds[:, None])
        max_log_odds = other_odds.max(axis=0, initial=0)
        rescale_indices = np.flatnonzero(max_log_odds > _MAX_LOG_ODDS)
        if len(rescale_indices):
            other_odds[:, rescale_indices] -= max_log_odds[rescale_indices]
            odds[0, rescale_indices] = np.exp(-max_log_odds[rescale_indices])
        np.exp(other_odds, out=other_odds)
        total = odds.sum(axis=0)
        odds /= total
        remainder = len(total) % 4
        partial_products = np.concatenate(
            [total[:remainder], total[remainder:].reshape(4, -1).prod(axis=0)]
        )
        return (
            np.log(partial_products).sum() + max_log_odds[rescale_indices].sum(),
            odds,
        )


def build_quadratic_form(
    log_peaks: np.ndarray, means: np.ndarray, covs: np.ndarray, whitening: np.ndarray
) -> QuadraticForm | None:
    """Return the quadratic form of full-rank components, or None if too slow or imprecise."""
    k, dim = means.shape
    if dim > MAX_DIM or not np.isfinite(log_peaks).all():
        return None
    origin = np.median(means, axis=0)
    mean_offsets = means - origin
    extents = np.abs(mean_offsets) + np.sqrt(np.linalg.diagonal(covs))
    largest_terms = np.square(np.abs(whitening) @ extents[..., None]).sum(axis=1)
    if not (largest_terms <= MAX_CANCELLATION).all():
        return None
    left, right = np.triu_indices(dim)
    pair_indices = 1 + dim + np.arange(len(left))
    products = np.empty((dim, dim), np.intp)
    products[left, right] = products[right, left] = pair_indices
    recentring = np.tile(np.eye(pair_indices[-1] + 1), (k, 1, 1))
    recentring[:, 1:, 0] = np.hstack(
        [-mean_offsets, mean_offsets[:, left] * mean_offsets[:, right]]
    )
    recentring[:, pair_indices, 1 + left] -= mean_offsets[:, right]
    recentring[:, pair_indices, 1 + right] -= mean_offsets[:, left]
    quadratic_coeffs = (whitening.mT @ whitening)[:, left, right] * np.where(
        left == right, -0.5, -1.0
    )
    centred_coeffs = np.hstack(
        [log_peaks[:, None], np.zeros((k, dim)), quadratic_coeffs]
    )
    order = np.argsort(-np.linalg.slogdet(covs).logabsdet)
    sorted_coeffs = (centred_coeffs[:, None] @ recentring)[order, 0]
    log_odds = sorted_coeffs[1:] - sorted_coeffs[0]
    return QuadraticForm(
        origin, sorted_coeffs[0], log_odds, np.argsort(order), recentring, products
    )
