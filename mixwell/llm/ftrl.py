"""Sparse multinomial logistic regression trained with FTRL, and temperature scaling."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from mixwell.llm.arrays import sizes_to_bounds, concat_ranges


class SparseRows(NamedTuple):
    """A matrix in compressed sparse row (CSR) format."""

    bounds: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def take(self, indices: np.ndarray) -> "SparseRows":
        """Return a matrix of the rows at ``indices``."""
        sizes = self.bounds[indices + 1] - self.bounds[indices]
        entries = concat_ranges(self.bounds[indices], sizes)
        return SparseRows(
            sizes_to_bounds(sizes), self.columns[entries], self.values[entries]
        )

    def logits(self, weights: Sequence[np.ndarray]) -> np.ndarray:
        """Multiply by each class's weights to get logits of shape (n_rows, n_classes)."""
        non_empty = np.diff(self.bounds) > 0
        result = np.zeros((len(non_empty), len(weights)))
        for label, class_weights in enumerate(weights):
            products = class_weights.take(self.columns) * self.values
            result[non_empty, label] = np.add.reduceat(
                products, self.bounds[:-1][non_empty]
            )
        return result


@dataclass(frozen=True)
class ScatteredRows:
    """A sparse matrix that references non-contiguous rows as (columns, values) array pairs."""

    rows: Sequence[tuple[np.ndarray, np.ndarray]]

    def subset(self, indices: np.ndarray) -> "ScatteredRows":
        """Select the rows at ``indices`` without copying their data."""
        return ScatteredRows([self.rows[i] for i in indices])

    def take(self, indices: np.ndarray) -> SparseRows:
        """Copy the rows at ``indices``, which must be non-empty, into a CSR matrix."""
        columns, values = zip(*self.subset(indices).rows)
        bounds = sizes_to_bounds(list(map(len, columns)))
        return SparseRows(bounds, np.concatenate(columns), np.concatenate(values))

    def logits(self, weights: Sequence[np.ndarray], batch_rows: int = 16) -> np.ndarray:
        """Compute ``SparseRows.logits`` in batches of ``batch_rows`` rows."""
        result = np.zeros((len(self.rows), len(weights)))
        for start in range(0, len(result), batch_rows):
            batch_indices = np.arange(start, min(start + batch_rows, len(result)))
            result[batch_indices] = self.take(batch_indices).logits(weights)
        return result


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimiser with per-coordinate learning rates (McMahan et al., 2013).

    FTRL stands for follow-the-regularised-leader. ``l1`` and ``l2`` are the elastic net penalties.
    A weight is exactly 0 while the magnitude of its accumulated gradient is at most ``l1``.
    """

    alpha: float = 0.5
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01
    epochs: int = 3
    batch_rows: int = 16
    seed: int = 1

    def fit(
        self,
        features: SparseRows | ScatteredRows,
        labels: np.ndarray,
        shape: tuple[int, int],
    ) -> np.ndarray:
        """Fit and return weights of ``shape`` (n_classes, n_features). Labels are zero-based."""
        z = np.zeros(shape, np.float32)
        squared_grads = np.zeros(shape, np.float32)
        rng = np.random.default_rng(self.seed)
        order = np.concatenate(
            [rng.permutation(len(labels)) for _ in range(self.epochs)]
        )
        for start in range(0, len(order), self.batch_rows):
            batch_indices = order[start : start + self.batch_rows]
            batch = features.take(batch_indices)
            active_columns, local_columns = np.unique(
                batch.columns, return_inverse=True
            )
            old_squared_grads = squared_grads[:, active_columns]
            weights = self._weights(z[:, active_columns], old_squared_grads)
            errors = np.exp(
                log_softmax(batch._replace(columns=local_columns).logits(weights))
            )
            errors[np.arange(len(batch_indices)), labels[batch_indices]] -= 1
            entry_grads = (
                np.repeat(errors.T, np.diff(batch.bounds), axis=1) * batch.values
            )
            gradient = np.array(
                [np.bincount(local_columns, grads) for grads in entry_grads]
            )
            squared_grads[:, active_columns] = new_squared_grads = (
                old_squared_grads + gradient**2
            )
            sigma = (
                np.sqrt(new_squared_grads) - np.sqrt(old_squared_grads)
            ) / self.alpha
            z[:, active_columns] += gradient - sigma * weights
        return self._weights(z, squared_grads)

    def _weights(self, z: np.ndarray, squared_grads: np.ndarray) -> np.ndarray:
        soft_thresholded = z - np.clip(z, -self.l1, self.l1)
        return -soft_thresholded / (
            (self.beta + np.sqrt(squared_grads)) / self.alpha + self.l2
        )


def log_softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to log probabilities."""
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Find the temperature that minimises log loss on held-out logits (Guo et al., 2017).

    Return 1 for empty input. Label smoothing, equivalent to one extra row with a random label,
    keeps the temperature above 0 when every prediction is correct.
    """
    if not len(labels):
        return 1.0
    smoothing = 1 / (len(labels) + 1)
    targets = (
        np.eye(logits.shape[1])[labels] * (1 - smoothing) + smoothing / logits.shape[1]
    )
    low, high = 0.01, 100.0
    while high / low > 1.0001:
        middle = np.sqrt(low * high)
        overconfident = (
            np.sum((np.exp(log_softmax(logits / middle)) - targets) * logits) > 0
        )
        low, high = (middle, high) if overconfident else (low, middle)
    return float(high)
