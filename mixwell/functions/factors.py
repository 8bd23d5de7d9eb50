"""Column expressions for Gaussians and mixtures with per-row parameters.

Spark has no eigendecomposition, so a model table is factorised once on Arrow batches, before
it is joined to the points for scoring.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, expr, lit, transform

from mixwell.functions import arrow, kernels
from mixwell.functions.vectors import dot, literal, subtract, total
from mixwell.model import Mixture

_MATRIX = "array<array<double>>"
_FACTOR_TYPES = {
    "rank": ("int", np.int32),
    "log_pdet": ("double", np.float64),
    "semidefinite": ("boolean", np.bool_),
    "whitening": (_MATRIX, np.float64),
    "colouring": (_MATRIX, np.float64),
    "precision": (_MATRIX, np.float64),
}
MAX_UNROLLED_DIM = 4


def _factor_columns(
    covs: pa.Array, names: Sequence[str], cutoff: float
) -> list[pa.Array]:
    """Compute the named ``CovarianceFactors`` fields for square matrices, batched by dimension."""
    dims = arrow.lengths(covs)
    values = arrow.flat_values(covs)
    starts = np.cumsum(dims**2) - dims**2
    matrix_fields = {name for name in names if _FACTOR_TYPES[name][0] == _MATRIX}
    buffers = {
        name: np.zeros(
            len(values if name in matrix_fields else dims), _FACTOR_TYPES[name][1]
        )
        for name in names
    }
    for (dim,), row_indices in arrow.group_row_indices(dims):
        if dim:
            flat_indices = starts[row_indices, None, None] + np.arange(
                dim * dim
            ).reshape(dim, dim)
            factors = kernels.factorise(values[flat_indices], cutoff)
            for name in names:
                buffers[name][
                    flat_indices if name in matrix_fields else row_indices
                ] = getattr(factors, name)
    columns = {name: pa.array(buffers[name]) for name in names}
    for name in matrix_fields:
        columns[name] = arrow.to_list_array(
            arrow.to_list_array(columns[name], np.repeat(dims, dims)), dims
        )
    return list(columns.values())


def covariance_factors(
    cov: Column | str, *names: str, cutoff: float = kernels.EIGENVALUE_CUTOFF
) -> Column:
    """Return a struct of the named ``CovarianceFactors`` fields of a finite covariance matrix.

    The result is undefined for null input.
    """

    @arrow_udf(", ".join(f"{name} {_FACTOR_TYPES[name][0]}" for name in names))
    def factorise(covs: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(_factor_columns(covs, names, cutoff), names)

    return factorise(cov)


def iter_model_stacks(
    weights: pa.Array, means: pa.Array, covs: pa.Array, cutoffs: pa.Array
) -> Iterator[tuple[np.ndarray, Mixture]]:
    """Yield row indices and a stacked ``Mixture`` for each distinct ``(k, dim, cutoff)``."""
    ks = arrow.lengths(weights)
    dims = arrow.lengths(means.flatten())[np.cumsum(ks) - ks]
    unique_cutoffs, cutoff_indices = np.unique(cutoffs.to_numpy(), return_inverse=True)
    for (k, dim, cutoff_index), row_indices in arrow.group_row_indices(
        ks, dims, cutoff_indices
    ):
        columns = zip((weights, means, covs), ((k,), (k, dim), (k, dim, dim)))
        parameters = (
            arrow.to_dense(column.take(row_indices), *shape)
            for column, shape in columns
        )
        yield row_indices, Mixture(*parameters, float(unique_cutoffs[cutoff_index]))


def get_cutoff_column(models: DataFrame) -> Column:
    """Return each model's ``cutoff``, using the default if it is null or the column is missing."""
    default = lit(kernels.EIGENVALUE_CUTOFF)
    return coalesce("cutoff", default) if "cutoff" in models.columns else default


def mixture_terms(cutoff: Column | float = kernels.EIGENVALUE_CUTOFF) -> Column:
    """Factorise and pack each row's ``weights``, ``means`` and ``covs`` for scoring.

    The result is a flat array, which is cheap to join to every point. For each component it
    contains the weighted log density at the mean, the mean and the row-major whitening matrix.
    """
    return _apply_per_mixture(_pack_terms, "array<double>", cutoff)


def mixture_ranks(cutoff: Column | float = kernels.EIGENVALUE_CUTOFF) -> Column:
    """Return the rank of each covariance matrix in the row's ``covs``."""
    return _apply_per_mixture(
        lambda stack: stack.factors.rank.astype(np.int32), "array<int>", cutoff
    )


def _apply_per_mixture(
    function: Callable[[Mixture], np.ndarray], return_type: str, cutoff: Column | float
) -> Column:
    @arrow_udf(return_type)
    def apply_to_stacks(*columns: pa.Array) -> pa.Array:
        row_indices, stacks = zip(*iter_model_stacks(*columns))
        results = pa.concat_arrays(
            [arrow.from_dense(function(stack)) for stack in stacks]
        )
        return results.take(np.argsort(np.concatenate(row_indices)))

    return apply_to_stacks("weights", "means", "covs", lit(cutoff))


def constant_terms(model: Mixture) -> Column:
    """Return a fixed model's ``mixture_terms`` as a literal, for rows without their own model."""
    return literal(_pack_terms(model))


def term_size(dim: int) -> int:
    """Return the number of values per component in ``mixture_terms``."""
    return 1 + dim + dim * dim


def _pack_terms(model: Mixture) -> np.ndarray:
    whitening = model.whitening.reshape(*model.weights.shape, -1)
    terms = np.concatenate(
        [model.log_peaks[..., None], model.means, whitening], axis=-1
    )
    return terms.reshape(*terms.shape[:-2], -1)


def unpack_terms(
    terms: pa.Array, dim: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack equal-length ``mixture_terms`` into ``log_peaks``, means and whitening matrices."""
    values = arrow.to_dense(terms, -1, term_size(dim))
    whitening = values[..., 1 + dim :].reshape(len(terms), -1, dim, dim)
    return values[..., 0], values[..., 1 : 1 + dim], whitening


def term_log_joint_sql(x: Sequence[str], terms: str, start: str) -> str:
    """Build SQL for the log joint density of ``x`` and the component at ``terms[start]``.

    The expression is null if ``start`` is past the end of the row's ``terms``.
    """
    dim = len(x)
    log_peak, *params = (f"get({terms}, {start} + {i})" for i in range(term_size(dim)))
    mean, *whitening = (params[i : i + dim] for i in range(0, len(params), dim))
    return f"{log_peak} - 0.5D * ({_mahalanobis_sq_sql(x, mean, whitening)})"


def row_mahalanobis_sq(dim: int) -> Column:
    """Compute the squared Mahalanobis distance using ``features``, ``mean`` and ``whitening``."""
    if dim > MAX_UNROLLED_DIM:
        offset = subtract("features", "mean")
        return total(transform("whitening", lambda axis: dot(axis, offset) ** 2))
    vectors = "features", "mean", *(f"whitening[{axis}]" for axis in range(dim))
    x, mean, *whitening = (
        [f"get({vector}, {i})" for i in range(dim)] for vector in vectors
    )
    return expr(_mahalanobis_sq_sql(x, mean, whitening))


def _mahalanobis_sq_sql(
    x: Sequence[str], mean: Sequence[str], whitening: Sequence[Sequence[str]]
) -> str:
    forms = (
        " + ".join(f"{c} * ({a} - {b})" for c, a, b in zip(row, x, mean))
        for row in whitening
    )
    return " + ".join(f"pow({form}, 2D)" for form in forms)


def log_density(dim: int | Column, log_pdet: Column, distance_sq: Column) -> Column:
    """Return a Gaussian's log density at the given squared Mahalanobis distance."""
    return -0.5 * (dim * kernels.LOG_2PI + log_pdet + distance_sq)


def entropy(dim: int | Column, log_pdet: Column) -> Column:
    """Return a Gaussian's differential entropy in nats."""
    return 0.5 * (dim * (kernels.LOG_2PI + 1) + log_pdet)
