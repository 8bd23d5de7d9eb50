"""Fit and apply a single Gaussian for a whole table, or one per group."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, expr, lit, size, transform, when

from mixwell.functions import factors, kernels
from mixwell.functions.aggregates import sum_arrays_elementwise
from mixwell.functions.barrier import with_computed_once
from mixwell.functions.density import can_unroll
from mixwell.functions.vectors import subtract
from mixwell.model import Mixture
from mixwell.operators.em import Sums
from mixwell.operators.joins import LookupTable
from mixwell.operators.moments import (
    collect_sums,
    update_model,
    compute_weighted_sums,
    with_estimates,
)

# Maximum number of covariance entries in a model that is applied to every row.
MAX_MODEL_VALUES = 2**22


def mean_vector(dim: int) -> Column:
    """Return an aggregate expression for the element-wise mean of ``features``."""
    if dim <= 32:
        return expr(f"array({', '.join(f'avg(features[{i}])' for i in range(dim))})")
    return transform(
        sum_arrays_elementwise("features"), lambda value: value / count("*")
    )


def fit_gaussian(points: DataFrame, dim: int) -> Mixture:
    """Estimate the mean and population covariance of valid points, or zeros for empty input.

    Offsets are summed about an arbitrary point, and again about the mean if it was an outlier.
    """
    first_row = points.select("features").first()
    if first_row is None:
        return Mixture.gaussian(np.zeros(dim), 0.0)
    unit_weighted = points.withColumn("_one", array(lit(1.0)))

    def estimate(initial_model: Mixture) -> tuple[Mixture, Sums]:
        sums = collect_sums(
            compute_weighted_sums(unit_weighted, "_one", initial_model.means)
        )
        return update_model(initial_model, sums), sums

    gaussian, sums = estimate(Mixture.around([first_row["features"]]))
    return estimate(gaussian)[0] if sums.is_off_centre() else gaussian


def fit_gaussians_by_key(
    points: DataFrame, dim: int, key: str, row_id: str
) -> DataFrame:
    """Compute ``n_points``, ``mean`` and ``cov`` over the valid points of each non-null key.

    One aggregation finds each group's mean and a second sums the offsets from it. One-pass
    formulas introduce enough rounding error to change the rank of a near-constant group.
    """
    keyed_points = points.filter(col(key).isNotNull()).select(key, row_id, "features")
    means = LookupTable(
        keyed_points.groupBy(key).agg(mean_vector(dim).alias("_anchor")), [key]
    )
    if can_unroll(1, dim):
        offset = array(*(expr(f"features[{i}] - _anchor[{i}]") for i in range(dim)))
    else:
        offset = subtract("features", "_anchor")
    offsets = means.attach_to(keyed_points, row_id).select(
        key, offset.alias("features"), array(lit(1.0)).alias("_one")
    )
    sums = compute_weighted_sums(offsets, "_one", np.zeros((1, dim)), [key]).join(
        means.table, key
    )
    estimates = with_estimates(sums.withColumn("centre", col("_anchor")))
    return estimates.select(key, "n_points", "mean", "cov")


def with_factors(
    gaussians: DataFrame, *names: str, cutoff: float = kernels.EIGENVALUE_CUTOFF
) -> DataFrame:
    """Add the named ``CovarianceFactors`` of each row's ``cov``, e.g. ``rank`` or ``precision``."""
    # Spark cannot run a Python UDF directly on nested lambda expressions, which ``cov`` often is.
    precomputed = with_computed_once(gaussians, cov=col("cov"))
    factors_col = factors.covariance_factors("cov", *names, cutoff=cutoff)
    return with_computed_once(precomputed, _factors=factors_col).select(
        *gaussians.columns, "_factors.*"
    )


def with_entropy(gaussians: DataFrame) -> DataFrame:
    """Add ``rank`` and the entropy of each row's ``cov``.

    ``entropy`` uses the pseudo-determinant and is finite. ``entropy_strict`` uses the determinant
    and is negative infinity for a singular covariance.
    """
    dim = size("cov")
    entropy = factors.entropy(dim, col("log_pdet"))
    entropy_strict = when(col("rank") == dim, entropy).otherwise(-np.inf)
    return with_factors(gaussians, "rank", "log_pdet").withColumns(
        {"entropy": entropy, "entropy_strict": entropy_strict}
    )


def score_by_key(
    points: DataFrame, gaussians: DataFrame, dim: int, key: str, row_id: str
) -> DataFrame:
    """Add ``distance_sq`` and ``log_density`` to each valid point, using its key's Gaussian.

    ``gaussians`` must contain the join key, ``mean``, ``whitening`` and ``log_pdet``; any other
    columns are passed through. Points with no matching Gaussian are dropped.
    """
    joined = LookupTable(gaussians, [key]).attach_to(points, row_id)
    with_distance = with_computed_once(
        joined, distance_sq=factors.row_mahalanobis_sq(dim)
    )
    log_density = factors.log_density(dim, col("log_pdet"), col("distance_sq"))
    return with_distance.withColumn("log_density", log_density).drop(
        "mean", "whitening", "log_pdet"
    )


def fit_class_mixture(
    points: DataFrame, dim: int, label: str, row_id: str, reg: float = 0.0
) -> tuple[list, Mixture | None]:
    """Return the class labels in ascending order and a mixture with one component per class.

    Weights are the class proportions among labelled points. The mixture is None if there are none.
    """
    max_classes = MAX_MODEL_VALUES // (dim * dim)
    rows = (
        fit_gaussians_by_key(points, dim, label, row_id)
        .orderBy(label)
        .take(max_classes + 1)
    )
    if len(rows) > max_classes:
        raise ValueError(
            f"{label} has more than {max_classes} values, too many to be classes"
        )
    if not rows:
        return [], None
    sizes, means, covs = (
        np.array([r[name] for r in rows]) for name in ("n_points", "mean", "cov")
    )
    return [r[label] for r in rows], Mixture(
        sizes / sizes.sum(), means, covs + reg * np.eye(dim)
    )


def compute_zca_matrix(model: Mixture, component: int = 0) -> np.ndarray:
    """Return the ZCA (minimal-rotation) whitening matrix, the square root of the pseudo-inverse."""
    return model.factors.axes[component].T @ model.whitening[component]
