"""Reduce a large set of weighted Gaussians to a small mixture (Goldberger and Roweis, 2004)."""

from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from mixwell.functions import kernels
from mixwell.functions.density import apply_to_vector_batches
from mixwell.model import Mixture
from mixwell.operators.blocks import Blocks
from mixwell.operators.em import Em, Sums

# Flatten a Gaussian into one vector: its mean followed by its covariance in row-major order.
_FLAT_PARAMS_SQL = "concat(mean, flatten(cov))"


class MergeResult(NamedTuple):
    """The merged ``model`` and the mixture used for the final assignment step (``judge``)."""

    model: Mixture
    judge: Mixture
    n_parts: list[int]
    rounds: int

    def place(self, gaussians: DataFrame) -> DataFrame:
        """Add a ``joined`` column with the component assigned to each Gaussian."""
        model = self.judge
        width = model.dim * (1 + model.dim)
        nearest = apply_to_vector_batches(
            lambda x: 1.0 * _nearest(model, x)[None], _FLAT_PARAMS_SQL, width, model.k
        )
        return gaussians.withColumn("joined", nearest[0].cast("int"))


def merge_gaussians(gaussians: DataFrame, initial_model: Mixture) -> MergeResult:
    """Cluster Gaussians given by ``mass``, ``mean`` and ``cov``, starting from ``initial_model``.

    Each iteration assigns every Gaussian to the component with the smallest KL divergence, breaking
    ties by lowest index. Components are then updated by moment matching; empty ones get weight 0.
    Each iteration takes one pass over the data, and the loop stops when no assignment changes.
    """
    flat_df = gaussians.select(expr(_FLAT_PARAMS_SQL).alias("features"), "mass")
    model, previous = initial_model, initial_model
    with Blocks(
        flat_df, initial_model.dim * (1 + initial_model.dim), tag="mass"
    ).cached() as blocks:
        for iteration in count(1):
            n_reassigned, counts, *moments = blocks.sum(
                partial(_reassign_gaussians, model, previous), initial_model.k
            )
            model, previous = (
                Em().update(model, model.means, Sums(1.0, 0.0, *moments)),
                model,
            )
            if iteration > 1 and not n_reassigned:
                return MergeResult(
                    model, previous, counts.astype(int).tolist(), iteration
                )


def _nearest(model: Mixture, parts: np.ndarray) -> np.ndarray:
    """Return the component that minimises KL(Gaussian || component) for each Gaussian.

    Terms that depend only on the input Gaussian do not affect the argmin and are omitted.
    """
    means, covs = np.split(parts, [model.dim])
    traces = model.factors.precision.reshape(model.k, -1) @ covs
    return (
        traces + model.distances_sq(means) + model.factors.log_pdet[:, None]
    ).argmin(axis=0)


def _reassign_gaussians(
    model: Mixture, previous: Mixture, parts: np.ndarray, masses: np.ndarray
) -> tuple:
    nearest, (means, covs) = _nearest(model, parts), np.split(parts, [model.dim])
    membership = nearest == np.arange(model.k)[:, None]
    offsets = kernels.offsets_from(model.means, means)
    weights = membership * masses
    mass, first, between_scatter = kernels.weighted_sums(offsets, weights)
    within_scatter = (weights @ covs.T).reshape(model.covs.shape)
    n_reassigned = np.count_nonzero(nearest != _nearest(previous, parts))
    return (
        n_reassigned,
        membership.sum(axis=1),
        mass,
        first,
        between_scatter + within_scatter,
    )
