"""Distances and densities for Gaussians whose parameters are constant across rows.

Small models are unrolled into SQL arithmetic, which whole-stage codegen compiles with the scan.
Larger ones would exceed the JVM's JIT limits, so their matrix products run on Arrow batches.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import Column
from pyspark.sql.functions import array, arrow_udf, exp, expr, when

from mixwell.functions import arrow
from mixwell.functions.vectors import is_valid_vector, literal_sql
from mixwell.model import Mixture

MAX_UNROLLED_PRODUCTS = 100


def can_unroll(k: int, dim: int) -> bool:
    """Return whether a model with ``k`` components of dimension ``dim`` can be unrolled."""
    return k * (dim * dim + 3) <= MAX_UNROLLED_PRODUCTS


def coordinates_sql(vector: str, dim: int) -> list[str]:
    """Build non-nullable SQL for each vector element, avoiding null checks in generated code."""
    return [f"coalesce(get({vector}, {i}), 0D)" for i in range(dim)]


def linear_forms_sql(
    x: Sequence[str], origin: np.ndarray, matrix: np.ndarray
) -> list[str]:
    """Build SQL for each element of ``matrix @ (x - origin)``."""
    offsets = [f"({value} - {literal_sql(centre)})" for value, centre in zip(x, origin)]
    return [
        " + ".join(
            f"{offset} * {literal_sql(c)}" for offset, c in zip(offsets, row) if c
        )
        or "0D"
        for row in matrix
    ]


def mahalanobis_sq_sql(
    x: Sequence[str], mean: np.ndarray, whitening: np.ndarray
) -> str:
    """Build SQL for the squared norm of ``whitening @ (x - mean)``."""
    return " + ".join(
        f"pow({form}, 2D)" for form in linear_forms_sql(x, mean, whitening)
    )


def apply_to_vector_batches(
    function: Callable[[np.ndarray], np.ndarray], vector: str, dim: int, k: int = 1
) -> Column:
    """Apply a ``(d, n) -> (m, n)`` function to valid vectors; return ``[]`` for invalid ones."""

    @arrow_udf("array<double>")
    def apply_to_batch(vectors: pa.Array) -> pa.Array:
        x = arrow.to_dense(vectors.drop_null(), dim).T
        chunks = arrow.chunks(max(x.shape[1], 1), k * dim, arrow.OFFSET_VALUES)
        results = [function(x[:, chunk]) for chunk in chunks]
        values = np.concatenate(results, axis=1)
        return arrow.to_list_array(
            pa.array(values.T.ravel()), (arrow.lengths(vectors) > 0) * len(values)
        )

    return apply_to_batch(when(is_valid_vector(vector, dim), expr(vector)))


def linear_map(
    origin: np.ndarray, matrix: np.ndarray, vector: str = "features"
) -> Column:
    """Return ``matrix @ (vector - origin)``, or null if the vector is invalid."""
    dim = len(origin)
    if can_unroll(1, dim):
        forms = linear_forms_sql(coordinates_sql(vector, dim), origin, matrix)
        mapped = array(*map(expr, forms))
    else:
        mapped = apply_to_vector_batches(
            lambda x: matrix @ (x - origin[:, None]), vector, dim
        )
    return when(is_valid_vector(vector, dim), mapped)


def distances_sq(model: Mixture, vector: str = "features") -> Column:
    """Return the squared Mahalanobis distance to each component, or null for an invalid vector.

    ``vector`` is a SQL expression: a column name, or ``array(x)`` for a scalar numeric column.
    """
    if can_unroll(model.k, model.dim):
        x = coordinates_sql(vector, model.dim)
        distance_exprs = [
            mahalanobis_sq_sql(x, *pair) for pair in zip(model.means, model.whitening)
        ]
        distances = array(*map(expr, distance_exprs))
    else:
        distances = apply_to_vector_batches(
            model.distances_sq, vector, model.dim, model.k
        )
    return when(is_valid_vector(vector, model.dim), distances)


def mahalanobis_sq(
    mean: ArrayLike | None = None,
    cov: ArrayLike | None = None,
    vector: str = "features",
) -> Column:
    """Return the squared Mahalanobis distance to ``Mixture.gaussian(mean, cov)``."""
    gaussian = Mixture.gaussian(mean, cov)
    if not can_unroll(1, gaussian.dim):
        return distances_sq(gaussian, vector)[0]
    x = coordinates_sql(vector, gaussian.dim)
    distance = expr(mahalanobis_sq_sql(x, gaussian.means[0], gaussian.whitening[0]))
    return when(is_valid_vector(vector, gaussian.dim), distance)


def normal_logpdf(
    mean: ArrayLike | None = None,
    cov: ArrayLike | None = None,
    vector: str = "features",
) -> Column:
    """Return the Gaussian log density, ignoring distance in a singular covariance's null space."""
    log_peak = float(Mixture.gaussian(mean, cov).log_peaks[0])
    return log_peak - 0.5 * mahalanobis_sq(mean, cov, vector)


def normal_pdf(
    mean: ArrayLike | None = None,
    cov: ArrayLike | None = None,
    vector: str = "features",
) -> Column:
    """Return the Gaussian probability density."""
    return exp(normal_logpdf(mean, cov, vector))
