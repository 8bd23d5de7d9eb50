"""EM variants with a custom E-step: held-out folds, known labels, or uniform background noise."""

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame

from mixwell.functions import kernels
from mixwell.model import Mixture
from mixwell.operators.blocks import Blocks
from mixwell.operators.em import Em, Sums


@dataclass(frozen=True, kw_only=True)
class HeldOutEm(Em):
    """EM on the points whose ``fold`` column differs from ``held_out``."""

    held_out: int
    fold: str = "fold"

    def blocks(self, points: DataFrame, dim: int) -> Blocks:
        return Blocks(points, dim, tag=self.fold)

    def sums(
        self, model: Mixture, centres: np.ndarray, x: np.ndarray, tags: np.ndarray
    ) -> Sums:
        return super().sums(
            model, centres, x.compress(tags != self.held_out, axis=1), tags
        )

    def evaluate(
        self, model: Mixture, x: np.ndarray, tags: np.ndarray
    ) -> tuple[int, float]:
        """Return the count and total log-likelihood of the held-out points in a block."""
        x_held_out = x.compress(tags == self.held_out, axis=1)
        return (
            x_held_out.shape[1],
            kernels.posterior(model.log_joint(x_held_out))[0].sum(),
        )


@dataclass(frozen=True, kw_only=True)
class SemiSupervisedEm(Em):
    """EM that hard-assigns each point whose ``label`` is a component index to that component."""

    label: str = "label"

    def blocks(self, points: DataFrame, dim: int) -> Blocks:
        return Blocks(points, dim, tag=self.label)

    def expect(self, log_joint: np.ndarray, tags: np.ndarray) -> tuple[np.ndarray, ...]:
        one_hot = tags == np.arange(len(log_joint))[:, None]
        return super().expect(
            np.where(one_hot | ~one_hot.any(axis=0), log_joint, -np.inf), tags
        )


@dataclass(frozen=True, eq=False, kw_only=True)
class NoisyMixture(Mixture):
    """A Gaussian mixture with a uniform noise component that takes the remaining weight.

    ``log_joint`` returns the noise component as an extra first row.
    """

    noise_weight: float
    noise_log_density: float

    @classmethod
    def covering(
        cls, points: DataFrame, model: Mixture, noise_weight: float
    ) -> "NoisyMixture":
        """Add uniform noise over the points' bounding box; a zero-length side counts as 1."""
        range_exprs = (
            f"max(features[{i}]) - min(features[{i}])" for i in range(model.dim)
        )
        side_lengths = [
            length or 1.0 for length in points.selectExpr(*range_exprs).first()
        ]
        return cls(
            model.weights * (1 - noise_weight),
            model.means,
            model.covs,
            model.cutoff,
            noise_weight=noise_weight,
            noise_log_density=-float(np.log(side_lengths).sum()),
        )

    def without_noise(self) -> Mixture:
        """Return a mixture of only the Gaussian components, with renormalised weights."""
        return Mixture(
            self.weights / self.weights.sum(), self.means, self.covs, self.cutoff
        )

    def log_joint(self, x: np.ndarray) -> np.ndarray:
        with np.errstate(divide="ignore"):
            noise_log_joint = np.log(self.noise_weight) + self.noise_log_density
        return np.vstack([np.full(x.shape[1], noise_log_joint), super().log_joint(x)])


@dataclass(frozen=True, kw_only=True)
class NoiseEm(Em):
    """EM for a ``NoisyMixture``. The noise weight is learned, while the noise density is fixed."""

    def sums(
        self, model: Mixture, centres: np.ndarray, x: np.ndarray, tags: np.ndarray
    ) -> Sums:
        log_density, resp = kernels.posterior(model.log_joint(x))
        moments = kernels.weighted_sums(kernels.offsets_from(centres, x), resp[1:])
        return Sums(x.shape[1], log_density.sum(), *moments, background=resp[0].sum())

    def update(self, model: Mixture, centres: np.ndarray, sums: Sums) -> Mixture:
        updated = super().update(model, centres, sums)
        return replace(updated, noise_weight=float(sums.background / sums.n_points))
