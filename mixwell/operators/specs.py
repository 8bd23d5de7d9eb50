"""Expand and validate a table of manually entered Gaussian specs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_repeat,
    array_size,
    coalesce,
    col,
    expr,
    lit,
    when,
)

from mixwell.functions.vectors import OK, all_finite
from mixwell.operators.gaussians import with_factors

_FULL_COVARIANCE_SQL = """
    transform(sequence(0, dim - 1), i -> transform(sequence(0, dim - 1), j -> CASE
        WHEN cov_matrix IS NOT NULL THEN cov_matrix[greatest(i, j)][least(i, j)]
        WHEN i != j THEN 0D
        ELSE coalesce(cov_diag[i], cov_scalar, 1D)
    END))
"""
_INVALID_SHAPE_SQL = """
    dim = 0 OR CASE
        WHEN cov_matrix IS NOT NULL
        THEN size(cov_matrix) != dim OR exists(cov_matrix, line -> NOT array_size(line) <=> dim)
        ELSE coalesce(array_size(cov_diag), dim) != dim
    END
"""


def expand_specs(specs: DataFrame, *factors: str) -> DataFrame:
    """Add ``dim``, ``status`` and, for ``ok`` specs, ``cov`` and the named ``CovarianceFactors``.

    The covariance is the first non-null of ``cov_matrix`` (its lower triangle), ``cov_diag`` and
    ``cov_scalar``, defaulting to the identity. A valid spec's ``mean`` defaults to zeros. The error
    statuses are ``bad_shape``, ``not_finite`` and ``not_psd``, checked in that order.
    """
    dim = coalesce(*map(array_size, ("mean", "cov_matrix", "cov_diag")), lit(1))
    cov_values = expr(
        "coalesce(flatten(cov_matrix), cov_diag, array(coalesce(cov_scalar, 1D)))"
    )
    full_mean = coalesce("mean", array_repeat(lit(0.0), "dim"))
    initial_status = (
        when(expr(_INVALID_SHAPE_SQL), "bad_shape")
        .when(~(all_finite(full_mean) & all_finite(cov_values)), "not_finite")
        .otherwise(OK)
    )
    is_valid = col("status") == OK
    expanded = (
        specs.withColumn("dim", dim)
        .withColumn("status", initial_status)
        .withColumn("cov", when(is_valid, expr(_FULL_COVARIANCE_SQL)))
    )
    status = when(is_valid & ~col("semidefinite"), "not_psd").otherwise(col("status"))
    return (
        with_factors(expanded, "semidefinite", *factors)
        .withColumn("status", status)
        .withColumns({name: when(is_valid, col(name)) for name in ("cov", *factors)})
        .withColumn("mean", when(is_valid, full_mean).otherwise(col("mean")))
        .drop("semidefinite")
    )
