"""Model selection and search strategies that improve on a single EM run.

Candidate fits share passes over the data, so extra candidates add computation but no extra scans.
"""

import math
from collections.abc import Sequence
from dataclasses import asdict
from functools import partial
from itertools import combinations, product
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from mixwell.functions import kernels
from mixwell.model import Mixture
from mixwell.operators.blocks import Blocks
from mixwell.operators.em import SHAPES, Em, Fit, fit_each
from mixwell.operators.em_variants import HeldOutEm


def select_best_fit(fits: Sequence[Fit], tolerance: float = 1e-9) -> Fit:
    """Return the first successful fit within a relative tolerance of the highest log-likelihood."""
    successful = [fit for fit in fits if not fit.failed] or [fits[0].or_raise()]
    highest = max(fit.log_likelihood for fit in successful)
    return next(
        fit
        for fit in successful
        if highest - fit.log_likelihood <= tolerance * abs(highest)
    )


def bic(fit: Fit) -> float:
    """Return the Bayesian information criterion; lower is better."""
    return fit.model.n_parameters * math.log(fit.n_points) - 2 * fit.log_likelihood


def aic(fit: Fit) -> float:
    """Return the Akaike information criterion; lower is better."""
    return 2 * fit.model.n_parameters - 2 * fit.log_likelihood


def k_means(blocks: Blocks, centres: np.ndarray, sweeps: int) -> np.ndarray:
    """Run ``sweeps`` k-means iterations. Centres of empty clusters are left unchanged."""

    def compute_cluster_sums(
        centres: np.ndarray, x: np.ndarray, _tags: np.ndarray | None
    ) -> list[np.ndarray]:
        offsets = kernels.offsets_from(centres, x)
        nearest = kernels.squared_norms(offsets).argmin(axis=0)
        membership = nearest == np.arange(len(centres))[:, None]
        return [membership.sum(axis=1), (offsets * membership[:, None]).sum(axis=2)]

    for _ in range(sweeps):
        counts, offsets = blocks.sum(
            partial(compute_cluster_sums, centres), len(centres)
        )
        centres = centres + offsets / np.maximum(counts, 1)[:, None]
    return centres


class FoldResult(NamedTuple):
    """A fit for one covariance shape, evaluated on its held-out fold."""

    shape: str
    fold: int
    fit: Fit
    n_test: int
    test_log_likelihood: float


def cross_validate_shapes(
    points: DataFrame, initial_model: Mixture, em: Em, n_folds: int
) -> list[FoldResult]:
    """Fit every covariance shape once per fold. ``points`` needs a zero-based ``fold`` column."""
    estimators = [
        HeldOutEm(**asdict(em) | {"shape": shape}, held_out=fold)
        for shape, fold in product(SHAPES, range(n_folds))
    ]
    with estimators[0].blocks(points, initial_model.dim).cached() as blocks:
        fits = fit_each(
            blocks, [(initial_model, estimator) for estimator in estimators]
        )
        test_scores = blocks.sum_each(
            [partial(e.evaluate, fit.model) for e, fit in zip(estimators, fits)]
        )
    return [
        FoldResult(
            estimator.shape, estimator.held_out, fit, int(n_test), float(log_likelihood)
        )
        for estimator, fit, (n_test, log_likelihood) in zip(
            estimators, fits, test_scores
        )
    ]


class SplitMergeMove(NamedTuple):
    """Merge component ``freed`` into ``kept``, and reuse its index for one half of ``split``."""

    kept: int
    freed: int
    split: int


def split_and_merge(
    blocks: Blocks, fit: Fit, em: Em, min_gain: float = 1e-6
) -> list[tuple[SplitMergeMove, Fit]]:
    """Escape local optima with split-and-merge EM (Ueda, Nakano, Ghahramani and Hinton, 2000).

    Run a full refit for every candidate move, in shared passes, and continue from the best. Stop
    when no move gains more than ``min_gain`` nats per point; this threshold distinguishes a better
    optimum from reconvergence to the same one. Return the accepted moves and their resulting fits.
    """
    history: list[tuple[SplitMergeMove, Fit]] = []
    while moves := _list_candidate_moves(fit.model):
        refits = fit_each(
            blocks, [(_apply_move(fit.model, move), em) for move in moves]
        )
        threshold = fit.log_likelihood + min_gain * fit.n_points
        improvements = [
            (m, r)
            for m, r in zip(moves, refits)
            if not r.failed and r.log_likelihood > threshold
        ]
        if not improvements:
            break
        move, fit = max(improvements, key=lambda candidate: candidate[1].log_likelihood)
        history.append((move, fit))
    return history


def _list_candidate_moves(model: Mixture) -> list[SplitMergeMove]:
    return [
        SplitMergeMove(*pair, split)
        for pair in combinations(range(model.k), 2)
        for split in np.flatnonzero(model.weights).tolist()
        if split not in pair
    ]


def _apply_move(model: Mixture, move: SplitMergeMove) -> Mixture:
    """Apply a split-and-merge move, preserving the mixture's overall mean and covariance."""
    weights = model.weights.copy()
    means = model.means.copy()
    covs = model.covs.copy()
    merge_pair = [move.kept, move.freed]
    split_pair = [move.split, move.freed]
    if pair_weight := weights[merge_pair].sum():
        fractions = weights[merge_pair] / pair_weight
        delta = means[move.kept] - means[move.freed]
        covs[move.kept] = np.tensordot(
            fractions, covs[merge_pair], 1
        ) + fractions.prod() * np.outer(delta, delta)
        weights[move.kept], means[move.kept] = (
            pair_weight,
            fractions @ means[merge_pair],
        )
    offset = math.sqrt(2 / math.pi) * model.factors.colouring[move.split, :, -1]
    weights[split_pair] = weights[move.split] / 2
    means[split_pair] = means[move.split] + [offset, -offset]
    covs[split_pair] = covs[move.split] - np.outer(offset, offset)
    return Mixture(weights, means, covs, model.cutoff)
