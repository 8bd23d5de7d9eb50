"""Fit Gaussian mixtures to a table by expectation-maximisation (EM).

Each pass over the data computes the current model's log-likelihood and the sufficient statistics
for the next, so a fit of ``T`` updates takes ``T + 1`` passes. Several fits can share each pass.
"""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Row

from mixwell.functions import kernels
from mixwell.functions.vectors import with_features
from mixwell.model import MIXTURE_SCHEMA, PARAMETER_SCHEMA, Mixture
from mixwell.operators.blocks import Blocks

log = logging.getLogger(__name__)

SHAPES = ("full", "diagonal", "scalar")

RUNNING = "running"
CONVERGED = "converged"
AT_LIMIT = "at_limit"
NO_POINTS = "no_points"
COLLAPSED = "collapsed"
OVERFLOWED = "overflowed"
_FAILURE_MESSAGES = {
    NO_POINTS: "there are no points to fit",
    COLLAPSED: "a covariance collapsed to zero; regularise it with reg or use fewer components",
    OVERFLOWED: "the features are too large for double precision; rescale them",
}

FIT_SCHEMA = (
    f"{MIXTURE_SCHEMA}, previous struct<{PARAMETER_SCHEMA}>, "
    "log_likelihoods array<double>, n_points bigint, status string"
)

# Recompute the sums if any feature's squared mean shift exceeds this multiple of its variance.
_MAX_MEAN_SHIFT = 1e4


class FitError(ValueError):
    """Raised when a mixture cannot be fitted to the given points."""


class Sums(NamedTuple):
    """Sufficient statistics of a pass, with ``first`` and ``second`` about component centres."""

    n_points: np.ndarray
    log_likelihood: np.ndarray
    counts: np.ndarray
    first: np.ndarray
    second: np.ndarray
    background: np.ndarray | float = 0.0

    def is_off_centre(self, reg: float = 0.0) -> bool:
        """Return whether a mean is so far from its centre that the covariance loses precision."""
        shift, covs = kernels.central_moments(self.counts, self.first, self.second)
        return (
            np.square(shift) > _MAX_MEAN_SHIFT * (np.linalg.diagonal(covs) + reg)
        ).any()

    def flattened(self) -> np.ndarray:
        """Flatten all statistics into one vector so they can be merged by addition."""
        return np.concatenate([np.ravel(part) for part in self])

    @classmethod
    def from_flat(cls, values: np.ndarray, model: Mixture) -> "Sums":
        """Rebuild the statistics from ``flattened`` output, using the shapes of ``model``."""
        batch_dims = model.weights.shape[:-1]
        shapes = (
            batch_dims,
            batch_dims,
            model.weights.shape,
            model.means.shape,
            model.covs.shape,
        )
        *parts, background = np.split(
            values, np.cumsum([math.prod(shape) for shape in shapes])
        )
        return cls(
            *(part.reshape(shape) for part, shape in zip(parts, shapes)), background
        )


@dataclass(frozen=True, kw_only=True)
class Em:
    """The configuration and steps of an EM fit. Subclasses override the E-step.

    A fit stops after the first update that gains at most ``10 ** -order`` times the first update's
    log-likelihood gain, or after ``max_iter`` updates. Each updated covariance is constrained to
    ``shape`` and has ``reg`` added to its diagonal. A component whose total responsibility is zero
    or below ``min_count`` keeps its mean and covariance and gets weight 0.

    The fit fails if a covariance collapses to zero. With ``allow_collapse``, a warning is logged
    instead and the covariance is treated as singular with rank 0.
    """

    order: float = 6
    max_iter: int | None = None
    reg: float = 0.0
    shape: str = "full"
    min_count: float = 0.0
    allow_collapse: bool = False

    def __post_init__(self) -> None:
        if self.shape not in SHAPES:
            raise ValueError(f"shape must be one of {SHAPES}, not {self.shape!r}")
        if self.reg < 0:
            raise ValueError("reg must not be negative")

    def blocks(self, points: DataFrame, dim: int) -> Blocks:
        """Build blocks from the columns of ``points`` that ``sums`` needs."""
        return Blocks(points, dim)

    def sums(
        self, model: Mixture, centres: np.ndarray, x: np.ndarray, tags: np.ndarray
    ) -> Sums:
        """Run the E-step on one block and return its sufficient statistics about ``centres``."""
        use_fast_path = (
            type(self).expect is Em.expect and centres is model.means and x.ndim == 2
        )
        if use_fast_path and model.expanded and (sums := model.expanded.sums(x)):
            return Sums(x.shape[-1], *sums)
        offsets = kernels.offsets_from(model.means, x)
        n_points, log_likelihood, resp = self.expect(model.log_joint_at(offsets), tags)
        if centres is not model.means:
            offsets = kernels.offsets_from(centres, x)
        return Sums(n_points, log_likelihood, *kernels.weighted_sums(offsets, resp))

    def expect(self, log_joint: np.ndarray, tags: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return a block's point count, log-likelihood and per-point responsibilities."""
        log_density, resp = kernels.posterior(log_joint)
        return log_joint.shape[-1], log_density.sum(axis=-1), resp

    def update(self, model: Mixture, centres: np.ndarray, sums: Sums) -> Mixture:
        """Run the M-step and return the updated model."""
        shift, covs = kernels.central_moments(sums.counts, sums.first, sums.second)
        identity = np.eye(model.dim)
        if self.shape == "diagonal":
            covs = covs * identity
        elif self.shape == "scalar":
            covs = np.linalg.trace(covs)[..., None, None] / model.dim * identity
        is_active = (sums.counts > 0) & (sums.counts >= self.min_count)
        return replace(
            model,
            weights=is_active * sums.counts / np.asarray(sums.n_points)[..., None],
            means=np.where(is_active[..., None], centres + shift, model.means),
            covs=np.where(
                is_active[..., None, None], covs + self.reg * identity, model.covs
            ),
        )

    def status(self, log_likelihoods: np.ndarray) -> np.ndarray:
        """Return the fit status, given the log-likelihoods of the initial model and each update."""
        gains = np.diff(log_likelihoods, axis=-1)
        n_updates = gains.shape[-1]
        has_converged = (
            n_updates > 0 and gains[..., -1] <= gains[..., 0] * 10.0**-self.order
        )
        fallback = (
            AT_LIMIT
            if self.max_iter is not None and n_updates >= self.max_iter
            else RUNNING
        )
        status = np.where(has_converged, CONVERGED, fallback)
        return np.where(np.isfinite(log_likelihoods[..., -1]), status, OVERFLOWED)


@dataclass(frozen=True, kw_only=True)
class WeightedEm(Em):
    """EM with per-point frequency weights from the ``weight`` column."""

    weight: str = "weight"

    def blocks(self, points: DataFrame, dim: int) -> Blocks:
        return Blocks(points, dim, tag=self.weight)

    def expect(self, log_joint: np.ndarray, tags: np.ndarray) -> tuple[np.ndarray, ...]:
        log_density, resp = kernels.posterior(log_joint)
        return (
            tags.sum(axis=-1),
            (tags * log_density).sum(axis=-1),
            resp * tags[..., None, :],
        )


@dataclass(frozen=True)
class Fit:
    """The state of a running or finished fit.

    ``previous`` is the model before the latest update, used for that update's E-step.
    ``log_likelihoods`` starts with the initial model's value; once the fit has finished, it
    includes the value for ``model``.
    """

    model: Mixture
    previous: Mixture
    log_likelihoods: tuple[float, ...] = ()
    n_points: int = 0
    status: str = RUNNING

    @classmethod
    def starting_from(cls, initial_model: Mixture) -> "Fit":
        """Create the initial state, before any pass over the data."""
        return cls(initial_model, initial_model)

    @property
    def running(self) -> bool:
        """Whether the fit needs another pass."""
        return self.status == RUNNING

    @property
    def failed(self) -> bool:
        """Whether the fit failed, in which case ``model`` is the last valid model."""
        return self.status in _FAILURE_MESSAGES

    @property
    def iterations(self) -> int:
        """The number of updates that produced ``model``."""
        return len(self.log_likelihoods) - (not self.running)

    @property
    def log_likelihood(self) -> float:
        """The most recent total log-likelihood."""
        return self.log_likelihoods[-1]

    def or_raise(self) -> "Fit":
        """Return this fit, or raise ``FitError`` with the reason if it failed."""
        if self.failed:
            raise FitError(
                f"{_FAILURE_MESSAGES[self.status]} (after {self.iterations} updates)"
            )
        return self

    def as_row(self) -> dict:
        """Serialise the full state to a dict matching ``FIT_SCHEMA``."""
        return self.model.as_row() | {
            "previous": self.previous.as_row(),
            "log_likelihoods": list(self.log_likelihoods),
            "n_points": self.n_points,
            "status": self.status,
        }

    @classmethod
    def from_row(cls, row: Row | dict) -> "Fit":
        """Deserialise a fit from the output of ``as_row``."""
        model = Mixture.from_row(row)
        previous = Mixture.from_row(row["previous"]).with_cutoff(model.cutoff)
        return cls(
            model,
            previous,
            tuple(row["log_likelihoods"]),
            row["n_points"],
            row["status"],
        )


def run_em_iteration(blocks: Blocks, runs: Sequence[tuple[Fit, Em]]) -> list[Fit]:
    """Run one shared pass that either finishes or updates each running fit."""
    e_steps = [
        partial(em.sums, fit.model, fit.model.means) for fit, em in runs if fit.running
    ]
    totals = iter(blocks.sum_each(e_steps, max(fit.model.k for fit, _ in runs)))
    return [
        _update_fit(blocks, fit, em, Sums(*next(totals))) if fit.running else fit
        for fit, em in runs
    ]


def _update_fit(blocks: Blocks, fit: Fit, em: Em, sums: Sums) -> Fit:
    history = (*fit.log_likelihoods, float(sums.log_likelihood))
    status = str(em.status(np.array(history))) if sums.n_points > 0 else NO_POINTS
    fit = replace(
        fit,
        log_likelihoods=history,
        n_points=int(np.rint(sums.n_points)),
        status=status,
    )
    log.info(
        "log-likelihood %.6f after %d updates (%s)",
        history[-1],
        len(history) - 1,
        status,
    )
    if not fit.running:
        return fit
    updated = em.update(fit.model, fit.model.means, sums)
    if sums.is_off_centre(em.reg):
        recentred = Sums(
            *blocks.sum(partial(em.sums, fit.model, updated.means), updated.k)
        )
        updated = em.update(fit.model, updated.means, recentred)
    if not updated.is_finite:
        return replace(fit, status=OVERFLOWED)
    if not (updated.factors.rank.all() and updated.factors.semidefinite.all()):
        if not em.allow_collapse:
            return replace(fit, status=COLLAPSED)
        log.warning("update %d: %s", len(history), _FAILURE_MESSAGES[COLLAPSED])
    return replace(fit, model=updated, previous=fit.model)


def run_fits_to_completion(blocks: Blocks, runs: Sequence[tuple[Fit, Em]]) -> list[Fit]:
    """Iterate until all fits have finished. A failed fit does not stop the others."""
    fits = [fit for fit, _ in runs]
    while any(fit.running for fit in fits):
        fits = run_em_iteration(blocks, [(fit, em) for fit, (_, em) in zip(fits, runs)])
    for fit_number, fit in enumerate(fits, 1):
        if fit.failed:
            log.warning("fit %d of %d broke off: %s", fit_number, len(fits), fit.status)
    return fits


def fit_each(blocks: Blocks, fit_specs: Sequence[tuple[Mixture, Em]]) -> list[Fit]:
    """Run independent fits in shared passes."""
    return run_fits_to_completion(
        blocks, [(Fit.starting_from(model), em) for model, em in fit_specs]
    )


def fit_blocks(blocks: Blocks, initial_model: Mixture, em: Em = Em()) -> Fit:
    """Run one fit to completion, raising ``FitError`` if it fails."""
    return fit_each(blocks, [(initial_model, em)])[0].or_raise()


def fit_mixture(
    points: DataFrame,
    initial_model: Mixture,
    em: Em = Em(),
    *,
    features: str = "features",
    cutoff: float | None = None,
) -> Fit:
    """Fit a mixture to an array or numeric column, which must be valid for ``initial_model``.

    The fitted model keeps the initial model's eigenvalue cutoff unless ``cutoff`` overrides it.
    """
    with em.blocks(
        with_features(points, features), initial_model.dim
    ).cached() as blocks:
        return fit_blocks(blocks, initial_model.with_cutoff(cutoff), em)


def compute_cluster_sizes(blocks: Blocks, model: Mixture) -> list[int]:
    """Count the points per cluster, assigning each point to its most probable component."""

    def count_assignments(x: np.ndarray, _tags: np.ndarray | None) -> list[np.ndarray]:
        log_joint = model.log_joint(x)
        return [np.bincount(log_joint.argmax(axis=0), minlength=len(log_joint))]

    return blocks.sum(count_assignments, model.k)[0].astype(int).tolist()
