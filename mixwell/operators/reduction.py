"""Dimensionality reduction by principal component analysis (PCA)."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import get

from mixwell.functions.barrier import with_computed_once
from mixwell.functions.density import apply_to_vector_batches
from mixwell.functions.kernels import squared_norms
from mixwell.functions.vectors import literal
from mixwell.operators.gaussians import fit_gaussian


class Projection(NamedTuple):
    """A PCA projection: a mean and orthonormal axes, stored as rows by descending variance."""

    mean: np.ndarray
    axes: np.ndarray

    @classmethod
    def principal(cls, points: DataFrame, dim: int, n_axes: int) -> "Projection":
        """Fit a projection onto the top ``n_axes`` principal axes of the valid points."""
        gaussian = fit_gaussian(points, dim)
        return cls(
            gaussian.means[0], np.linalg.eigh(gaussian.covs[0])[1].T[::-1][:n_axes]
        )

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """Project a small in-memory array of row vectors."""
        return (vectors - self.mean) @ self.axes.T

    def apply(self, points: DataFrame) -> DataFrame:
        """Project valid ``features`` and add the squared reconstruction error, ``residual_sq``."""
        mean, axes = self

        def project(x: np.ndarray) -> np.ndarray:
            projected = axes @ (centred := x - mean[:, None])
            return np.vstack([projected, squared_norms(centred - axes.T @ projected)])

        projected_df = with_computed_once(
            points, features=apply_to_vector_batches(project, "features", len(mean))
        )
        return projected_df.withColumns(
            {
                "residual_sq": get("features", len(axes)),
                "features": F.slice("features", 1, len(axes)),
            }
        )

    def as_columns(self) -> dict[str, Column]:
        """Serialise to literal columns, to save with a model fitted to the projected points."""
        return {
            f"projection_{name}": literal(value)
            for name, value in self._asdict().items()
        }

    @classmethod
    def from_row(cls, row: Row | dict) -> "Projection":
        """Deserialise a projection from the columns produced by ``as_columns``."""
        return cls(*(np.array(row[f"projection_{name}"]) for name in cls._fields))
